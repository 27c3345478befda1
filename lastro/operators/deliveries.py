"""Deduplication of replayed, corrected and exactly duplicated records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.model.raw import RECENCY_ORDER


def latest(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    columns: Sequence[str] | None = None,
    order: Sequence[str] = RECENCY_ORDER,
) -> DataFrame:
    """Return the latest row per key, plus any ``aggregates`` computed over all rows of that key.

    Uses an aggregation rather than a window, so each task shuffles at most one row per key.
    Spark cannot prune columns through it, so pass ``columns`` if only some are needed.
    """
    value_cols = [name for name in columns or df.columns if name not in keys]
    # Structs compare field by field, so the maximum struct belongs to the latest row.
    fields = dict.fromkeys([*order, *value_cols])
    grouped_df = df.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join(fields)})) AS _latest"), *aggregates
    )
    return grouped_df.selectExpr(
        "* EXCEPT (_latest)", *(f"_latest.{name}" for name in value_cols)
    )
