"""Quarantine rejected deliveries, find retry candidates, and count violations by rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.values import value_of
from lastro.model.raw import Feed
from lastro.model.run import Run
from lastro.model.support import QUARANTINE, RULE_COUNTS
from lastro.operators.changes import SIGN
from lastro.operators.joins import prefilter_by_keys
from lastro.operators.shaping import union_by_name
from lastro.plans.merging import UpstreamChanges, create, merge
from lastro.plans.searching import KeyLookup, lookup_by_any_key
from lastro.sources.warehouse import Draft, Warehouse


def quarantine(
    warehouse: Warehouse, feed: Feed, judged: DataFrame, rejected: DataFrame, run: Run
) -> Draft:
    """Stage a quarantine update that upserts ``rejected`` and removes the rest of ``judged``.

    A disjoint run adds its duplicate counts to the stored ones, unless the same batch has already
    been applied. Any other run may be a replay, so the higher count is kept.
    """
    table = QUARANTINE[feed]
    lookup_fields = (
        field for field in feed.payload if field.read_name in table.searched_by
    )
    rejected = rejected.withColumns(
        {field.read_name: value_of(field) for field in lookup_fields}
    )
    if not warehouse.exists(table):
        return create(warehouse, table, rejected, run)
    existing = KeyLookup(warehouse, table, judged.select("ingestion_id")).rows()
    should_increment = (F.col("etl_batch_id") != run.batch_id) & F.lit(run.disjoint)
    stored_counts = existing.select(
        "ingestion_id", F.col("n_copies").alias("held"), should_increment.alias("adds")
    )
    copy_count = F.expr("IF(adds, held + n_copies, greatest(held, n_copies))")
    updated = rejected.join(stored_counts, "ingestion_id", "left").withColumn(
        "n_copies", copy_count
    )
    return merge(warehouse, table, updated, run, existing)


def prefilter_quarantined(
    warehouse: Warehouse, feed: Feed, deliveries: DataFrame
) -> DataFrame:
    """Filter to quarantined deliveries without a shuffle, allowing a few false positives.

    This scans every id in the quarantine, so it is only worthwhile for bulk batches.
    """
    quarantined_ids = warehouse.read(QUARANTINE[feed]).select("ingestion_id")
    return prefilter_by_keys(deliveries, F.col("ingestion_id"), quarantined_ids)[0]


def find_retry_candidates(
    warehouse: Warehouse, feed: Feed, new_parent_ids: Sequence[DataFrame]
) -> DataFrame:
    """Return the quarantined deliveries that reference a newly arrived parent.

    Each DataFrame in ``new_parent_ids`` holds the natural ids of one parent type. ``n_copies`` is
    set to zero so that a retry does not count as a duplicate.
    """
    candidates = lookup_by_any_key(warehouse, QUARANTINE[feed], new_parent_ids)
    return candidates.selectExpr(*feed.columns, "0L AS n_copies")


def count_rules(warehouse: Warehouse) -> DataFrame:
    """Store and return quarantined delivery counts per table, source system and rule.

    Counts are updated incrementally from quarantine changes, so earlier deliveries are not reread.
    """
    tables = [table for table in QUARANTINE.values() if warehouse.exists(table)]
    upstream = UpstreamChanges(warehouse, RULE_COUNTS, tables)
    if changed_tables := list(filter(upstream.has_changed, tables)):
        deltas = union_by_name(
            upstream.signed_changes(table).selectExpr(
                f"'{table.name}' AS tabela",
                "source_system",
                "reasons",
                f"{SIGN} AS n_deliveries",
                f"{SIGN} * n_copies AS n_rows",
            )
            for table in changed_tables
        )
        deltas_by_rule = deltas.withColumn("rule", F.explode(F.split("reasons", ",")))
        counts = (
            union_by_name([deltas_by_rule, warehouse.read(RULE_COUNTS)])
            .groupBy(*RULE_COUNTS.grain)
            .agg(*(F.sum(name).alias(name) for name in ("n_deliveries", "n_rows")))
            .where("n_deliveries > 0")
        )
        warehouse.publish(
            warehouse.stage(RULE_COUNTS, counts).amend(notes=upstream.notes)
        )
    return warehouse.read(RULE_COUNTS)
