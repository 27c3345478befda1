"""Trace the lineage of ledger entries through all three layers, with each delivery's status."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.folders import materialize
from lastro.functions.text import natural_id
from lastro.functions.values import value_of
from lastro.model import raw, refined, trusted
from lastro.model.sides import SETTLEMENT_SIDES
from lastro.model.support import FACT_QUARANTINE, QUARANTINE
from lastro.model.table import Table
from lastro.operators.joins import flag_matches
from lastro.operators.shaping import union_by_name
from lastro.operators.skipping import build_pushdown_filters
from lastro.plans.entities import TRANSACTION_ID
from lastro.plans.increments import loaded_version
from lastro.plans.searching import KeyLookup, rows_with
from lastro.plans.withdrawn import is_withdrawn
from lastro.session import run_concurrently
from lastro.sources.warehouse import FILE_COLUMN, Warehouse

_LINEAGE_PATHS = (
    (raw.TRANSACTIONS, trusted.TRANSACTIONS, refined.FACT_TRANSACTIONS),
    *((side.feed, side.table, side.fact) for side in SETTLEMENT_SIDES),
)


def trace_entries(warehouse: Warehouse, ids: Sequence[str | None]) -> DataFrame:
    """Return one row per delivery of the given entries and their settlements, with its status.

    The ``fate`` column holds "published" (in the star schema), "trusted_only", "superseded",
    "rejected", "withdrawn" or "pending" (not yet loaded). Ids are normalized, so source formatting
    is accepted. Every table is looked up by id across all dates, and none is modified.
    """
    raw_ids_df = warehouse.spark.createDataFrame(
        pa.table({"id": pa.array([*ids, None], pa.string())})
    )
    asked = raw_ids_df.select(natural_id(F.col("id")).alias(TRANSACTION_ID))
    conditions = build_pushdown_filters(asked)
    tasks = (
        partial(_trace_feed, warehouse, asked, conditions, *lineage_path)
        for lineage_path in _LINEAGE_PATHS
    )
    return union_by_name(run_concurrently(warehouse.spark, *tasks))


def _trace_feed(
    warehouse: Warehouse,
    asked: DataFrame,
    conditions: Sequence[Column],
    feed: raw.Feed,
    table: Table,
    fact: Table,
) -> DataFrame:
    raw_table = raw.STORED_FEEDS[feed]
    version_range = loaded_version(warehouse, feed), warehouse.version(raw_table).number
    pending_dirs = {
        path.partition("/")[0]
        for path in warehouse.appended_folders(raw_table, *version_range)
    }
    deliveries_df = materialize(
        KeyLookup(warehouse, raw_table, asked, conditions=conditions)
        .rows()
        .select(
            TRANSACTION_ID,
            F.lit(feed.name).alias("tabela"),
            "ingestion_id",
            value_of(feed.id_field).alias("natural_id"),
            "ingestion_ts",
            value_of(feed[table.period_of]).alias("data"),
            value_of(feed[table.amount]).alias("valor"),
            is_withdrawn(warehouse).alias("withdrawn"),
            F.substring_index(FILE_COLUMN, "/", 1)
            .isin(list(pending_dirs))
            .alias("pending"),
        )
        .transform(_deduplicate_deliveries)
    )

    def lookup_ingestion_ids(target_table: Table) -> DataFrame:
        return rows_with(warehouse, target_table, asked, conditions).select(
            "ingestion_id"
        )

    fact_quarantine_df = rows_with(
        warehouse, FACT_QUARANTINE[fact], deliveries_df.select("natural_id")
    )
    rows = flag_matches(
        deliveries_df,
        "ingestion_id",
        lookup_ingestion_ids(QUARANTINE[feed]),
        "rejected",
    )
    rows = flag_matches(rows, "ingestion_id", lookup_ingestion_ids(table), "published")
    rows = flag_matches(
        rows, "natural_id", fact_quarantine_df.select("natural_id"), "set_aside"
    )
    rows = rows.withColumn("trusted_only", F.col("published") & F.col("set_aside"))
    status_flags = ("withdrawn", "rejected", "trusted_only", "published", "pending")
    status = F.coalesce(
        *(F.when(F.col(name), name) for name in status_flags), F.lit("superseded")
    )
    return rows.withColumn("fate", status).drop(*status_flags, "set_aside")


def _deduplicate_deliveries(rows: DataFrame) -> DataFrame:
    """Deduplicate deliveries, marking one as pending only if all of its duplicates are pending."""
    return rows.groupBy(rows.drop("pending").columns).agg(
        F.min("pending").alias("pending")
    )
