"""Running totals, lag values and quantiles over groups too large for one task.

A window function processes each group in a single task. Here the rows are range-partitioned into
chunks of similar size, regardless of group boundaries. Windows run within each chunk, and a group
that spans chunks carries a single row of state into the next one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.folders import materialize
from lastro.operators.joins import lookup

_CHUNK = "_chunk"
_CARRY_IN = "_carried"


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum for each entry in ``amounts``, named after its key.

    The amounts must be non-null, and ``order_by`` must be unique within a group.
    """
    chunks_df = _range_partition(df, group_by, order_by)
    sums_df = chunks_df.groupBy(_CHUNK, *group_by).agg(
        *(F.sum(a).alias(n) for n, a in amounts.items())
    )
    preceding_chunks = _across_chunks_window(group_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_in = F.when(
        F.count("*").over(preceding_chunks) > 0,
        F.struct(*(F.sum(name).over(preceding_chunks).alias(name) for name in amounts)),
    )
    running_window = _within_chunk_window(group_by, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        name: F.sum(amount).over(running_window)
        + F.coalesce(f"{_CARRY_IN}.{name}", F.lit(0))
        for name, amount in amounts.items()
    }
    return (
        _join_carry_in(chunks_df, sums_df, group_by, carry_in)
        .withColumns(totals)
        .drop(_CHUNK, _CARRY_IN)
    )


def with_previous_row(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns``; null for a group's first row.

    ``order_by`` must be unique within a group.
    """
    chunks_df = _range_partition(df, group_by, order_by)
    values = F.struct(*columns)
    last_rows_df = chunks_df.groupBy(_CHUNK, *group_by).agg(
        F.max_by(values, F.struct(*order_by)).alias("_end")
    )
    carry_in = F.lag("_end").over(_across_chunks_window(group_by))
    previous = F.coalesce(
        F.lag(values).over(_within_chunk_window(group_by, order_by)), _CARRY_IN
    )
    joined_df = _join_carry_in(chunks_df, last_rows_df, group_by, carry_in)
    return joined_df.withColumn("previous", previous).drop(_CHUNK, _CARRY_IN)


def exact_quantiles(
    df: DataFrame, group_by: Sequence[str], value_col: str, parts: int
) -> DataFrame:
    """Return the value at rank ceil(k * n / parts) for each group and ``k`` from 1 to parts - 1.

    Null values are ignored, and group columns must be non-null. ``parts=2`` gives the lower median.
    """
    counts_df = (
        df.where(F.isnotnull(value_col))
        .groupBy(*group_by, value_col)
        .agg(F.count("*").alias("_n"))
    )
    counts_df = materialize(counts_df)
    ranked_df = with_running_totals(
        counts_df, group_by, [value_col], {"_reach": F.col("_n")}
    )
    with_size_df = lookup(
        ranked_df,
        counts_df.groupBy(*group_by).agg(F.sum("_n").alias("_size")),
        group_by,
    )
    first_k = F.expr(f"(_reach - _n) * {parts} DIV _size + 1")
    last_k = F.expr(f"least(_reach * {parts} DIV _size, {parts - 1})")
    k = F.explode(F.sequence(first_k, last_k)).alias("k")
    return with_size_df.where(first_k <= last_k).select(*group_by, k, value_col)


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give every consumer the same chunks.
    partitioned_df = df.repartitionByRange(*group_by, *order_by)
    return materialize(partitioned_df.withColumn(_CHUNK, F.spark_partition_id()))


def _within_chunk_window(group_by: Sequence[str], order_by: Sequence[str]):
    return Window.partitionBy(_CHUNK, *group_by).orderBy(*order_by)


def _across_chunks_window(group_by: Sequence[str]):
    """Return a window over a group's summary rows, of which there is at most one per chunk."""
    return Window.partitionBy(*group_by).orderBy(_CHUNK)


def _join_carry_in(
    chunks_df: DataFrame,
    summaries_df: DataFrame,
    group_by: Sequence[str],
    carry_in: Column,
) -> DataFrame:
    # Only a chunk's first group can start in an earlier chunk, so at most one row per chunk is broadcast.
    join_key = F.struct(_CHUNK, *group_by)
    state_df = summaries_df.select(join_key.alias("_place"), carry_in.alias(_CARRY_IN))
    state_df = state_df.where(F.isnotnull(_CARRY_IN))
    return chunks_df.join(
        F.broadcast(state_df), join_key == F.col("_place"), "left"
    ).drop("_place")
