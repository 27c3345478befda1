"""Surrogate key generation without a central sequence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.operators.ordered import with_running_totals

KEY_BUCKETS = 1 << 16


def generate_surrogate_key(grain: Sequence[str], above: int) -> Column:
    """Generate unique, non-consecutive keys greater than ``above`` for rows unique on ``grain``.

    Rows are hashed into buckets, and bucket i assigns the offsets i, i + KEY_BUCKETS,
    i + 2 * KEY_BUCKETS and so on. Buckets need no coordination, and the keys are deterministic:
    they depend only on the data, not on partitioning or task retries.
    """
    columns = ", ".join(grain)
    bucket = f"pmod(xxhash64({columns}), {KEY_BUCKETS})"
    row_index = (
        f"bigint(row_number() OVER (PARTITION BY {bucket} ORDER BY {columns})) - 1"
    )
    return F.expr(f"({row_index}) * {KEY_BUCKETS} + {bucket} + {above + 1}")


def assign_sequential_keys(
    df: DataFrame, key_col: str, order_by: Sequence[str], above: int
) -> DataFrame:
    """Add consecutive keys starting at ``above + 1``, in ``order_by`` order."""
    numbered_df = with_running_totals(df, (), order_by, {key_col: F.lit(1)})
    return numbered_df.withColumn(key_col, F.col(key_col) + above)
