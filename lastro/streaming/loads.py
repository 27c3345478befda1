"""Run the batch loaders as streaming queries.

The loaders are idempotent and accept out-of-order deliveries, so results do not depend on batch
boundaries or restarts.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lastro.model import raw
from lastro.model.run import Run
from lastro.plans.entries import load_transactions
from lastro.plans.ingestion import ingest_files
from lastro.plans.masters import load_partners
from lastro.sources.landing import read_landing
from lastro.sources.warehouse import Warehouse
from lastro.streaming.watching import WatchConfig, start, start_feed_stream


def stream_landing_files(
    warehouse: Warehouse, watch: WatchConfig, read_manifest: Callable[[], DataFrame]
) -> StreamingQuery:
    """Append each new landing file to its raw table, exactly once.

    Spark's file source skips empty and hidden files and emits the others only once, even if their
    manifest row arrives later. A rate source is used to poll instead: each micro-batch reconciles
    the folder with a fresh manifest from ``read_manifest`` and with the log of processed files.
    """

    def load_batch(trigger_df: DataFrame, run: Run) -> None:
        files = read_landing(warehouse.spark, watch.folder, read_manifest())
        ingest_files(warehouse, files, run, each_file_is_a_load=True)

    rate_stream = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(warehouse, "landing", rate_stream, watch, load_batch)


def stream_transactions(warehouse: Warehouse, watch: WatchConfig) -> StreamingQuery:
    """Update trusted transactions and their quarantine from a stream of ledger entries."""
    load = partial(load_transactions, warehouse)
    return start_feed_stream(warehouse, "transactions", [raw.TRANSACTIONS], watch, load)


def follow_partners(warehouse: Warehouse, watch: WatchConfig) -> StreamingQuery:
    """Update partner history from streams of partner changes and credit reviews."""
    load = partial(load_partners, warehouse)
    return start_feed_stream(
        warehouse, "partners", [raw.PARTNERS, raw.CREDIT_REVIEWS], watch, load
    )
