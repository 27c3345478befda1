"""Monitor ledger feed health by ingestion date and source system."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lastro.folders import Scratch
from lastro.functions.lineage import load_day
from lastro.functions.values import value_of
from lastro.model import raw
from lastro.model.run import Run
from lastro.model.table import Table, required
from lastro.operators.joins import semi_join
from lastro.operators.shaping import union_by_name
from lastro.session import run_concurrently
from lastro.sources.feeds import Feeds
from lastro.sources.warehouse import Warehouse
from lastro.streaming.watching import WatchConfig, start_feed_stream

BACKDATED_AFTER_DAYS = 60

_COUNT_COLUMNS = ("n_rows", "n_deliveries", "n_unreadable", "n_backdated")

FEED_HEALTH = Table(
    "marts",
    "monitor_ingestao",
    "Volume, copies, unreadable values and late entries per load day and source",
    (
        required("load_day", "date"),
        required("source_system"),
        *(required(name, "bigint") for name in _COUNT_COLUMNS),
        required("last_load", "timestamp"),
    ),
    grain=("load_day", "source_system"),
)

COUNTED_DELIVERIES = Table(
    "control",
    "entregas_contadas",
    "The deliveries that the monitor has counted",
    (required("ingestion_id"), required("ingestion_ts", "timestamp")),
    grain=("ingestion_id",),
    period_of="ingestion_ts",
)


def follow_feed_health(warehouse: Warehouse, watch: WatchConfig) -> StreamingQuery:
    """Update ``FEED_HEALTH`` from a stream of ledger deliveries."""
    load = partial(count_batch, warehouse)
    return start_feed_stream(warehouse, "feed_health", [raw.TRANSACTIONS], watch, load)


def count_batch(warehouse: Warehouse, batch: Feeds, run: Run) -> None:
    """Add a batch to the counts. Duplicates of earlier batches' deliveries only increase ``n_rows``.

    The counts are published first, together with the batch ID. A replayed batch leaves them
    unchanged and only records its deliveries, in case the previous attempt failed before that step.
    """
    df = batch[raw.TRANSACTIONS]
    # Duplicates share an ingestion timestamp, so only the batch's partitions need to be read.
    periods = warehouse.layout.partitions_in(df, COUNTED_DELIVERIES)
    counted = semi_join(
        warehouse.read(COUNTED_DELIVERIES, periods), df.select("ingestion_id")
    )
    counted_flags = counted.select("ingestion_id", F.lit(True).alias("counted"))
    with Scratch(warehouse.spark) as scratch:
        deliveries = scratch.keep(
            _summarize_deliveries(df).join(counted_flags, "ingestion_id", "left")
        )
        new_deliveries = deliveries.where("counted IS NULL")
        jobs = [
            partial(warehouse.stage, COUNTED_DELIVERIES, new_deliveries, replacing=())
        ]
        metadata = {"batch_id": run.batch_id}
        if warehouse.version(FEED_HEALTH).notes != metadata:
            counts = _merge_delivery_counts(warehouse.read(FEED_HEALTH), deliveries)
            jobs.insert(
                0, lambda: warehouse.stage(FEED_HEALTH, counts).amend(notes=metadata)
            )
        warehouse.publish(*run_concurrently(warehouse.spark, *jobs))


def _summarize_deliveries(df: DataFrame) -> DataFrame:
    """Return one row per delivery, with its row count and data quality flags."""
    feed = raw.TRANSACTIONS
    parsed_values = [
        value_of(field)
        for field in feed.payload
        if field.meaning in (raw.DATE, raw.AMOUNT)
    ]
    age_days = F.datediff(load_day(), value_of(feed["data_transacao"]))
    return df.groupBy(
        "ingestion_id",
        "ingestion_ts",
        "source_system",
        F.greatest(*map(F.isnull, parsed_values)).alias("unreadable"),
        (age_days > BACKDATED_AFTER_DAYS).alias("backdated"),
    ).agg(F.count("*").alias("n_rows"))


def _merge_delivery_counts(
    stored_counts: DataFrame, deliveries: DataFrame
) -> DataFrame:
    increments = deliveries.withColumn("load_day", load_day()).selectExpr(
        *FEED_HEALTH.grain,
        "n_rows",
        "IF(counted IS NULL, 1, 0) AS n_deliveries",
        "IF(counted IS NULL AND unreadable, 1, 0) AS n_unreadable",
        "IF(counted IS NULL AND backdated, 1, 0) AS n_backdated",
        "ingestion_ts AS last_load",
    )
    return (
        union_by_name([stored_counts, increments])
        .groupBy(*FEED_HEALTH.grain)
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.max("last_load").alias("last_load"),
        )
    )
