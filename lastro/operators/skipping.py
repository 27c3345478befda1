"""Convert keys into predicates that can be pushed down to a Parquet scan for data skipping.

A join on the keys does not prune the scan. An IN list is checked against each row group's Bloom
filter or dictionary, and a range against the min/max statistics of each row group and page.
"""

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys listed from each end of the range. With more, a Bloom filter would rarely rule them all out.
MAX_LISTED_KEYS = 500
# Prefix length used to estimate the distance between two strings.
_LEADING_BYTES = 64


def build_pushdown_filters(
    keys_df: DataFrame, max_listed: int = MAX_LISTED_KEYS
) -> list[Column]:
    """Build one or two disjoint predicates that cover every id in the single-column ``keys_df``.

    The lowest and highest ids go in an IN list, and a range covers everything between them. This
    suits a typical batch: a dense run of new ids plus a few scattered corrections. Run one scan per
    predicate, because Parquet cannot skip data when they are combined with OR.

    Scanning for ids near the range would reread the same rows, so the range is extended to ids
    within half its width and only outliers stay in the IN list. If there are none, Spark eliminates
    that scan.
    """
    [(name, dtype)] = keys_df.dtypes
    values_df = keys_df.dropna().select(
        F.col(name).cast("binary" if dtype == "string" else dtype)
    )
    lowest_df, highest_df = (
        values_df.distinct().orderBy(direction(name)).limit(max_listed)
        for direction in (F.asc, F.desc)
    )
    values_by_literal = {
        sql_literal(value): value
        for (value,) in sorted(lowest_df.union(highest_df).collect())
    }
    literals, ranges = list(values_by_literal), []
    if len(literals) == 2 * max_listed:
        positions = _to_ordered_ints(list(values_by_literal.values()))
        margin = (positions[max_listed] - positions[max_listed - 1]) // 2
        start = bisect_left(positions, positions[max_listed - 1] - margin)
        stop = bisect_right(positions, positions[max_listed] + margin)
        ranges.append(f"{name} >= {literals[start]} AND {name} <= {literals[stop - 1]}")
        del literals[start:stop]
    return list(
        map(
            F.expr,
            [f"{name} IN ({', '.join(literals)})" if literals else "false", *ranges],
        )
    )


def _to_ordered_ints(values: list[bytes] | list[int]) -> list[int]:
    """Map values to integers, preserving order. Strings use their observed bytes as digits."""
    if isinstance(values[0], int):
        return values
    digits = {byte: digit for digit, byte in enumerate(sorted(set(b"".join(values))))}
    weights = [len(digits) ** power for power in reversed(range(_LEADING_BYTES))]
    return [
        sum(digits[byte] * weight for byte, weight in zip(text, weights))
        for text in values
    ]


def sql_literal(value: bytes | int) -> str:
    """Return a SQL literal for an integer, or for an arbitrary string given as bytes."""
    if isinstance(value, int):
        return f"{value}L"
    # A thousand casts are slow to parse and plan, and most ids do not need one.
    return (
        f"'{value.decode()}'"
        if value.isalnum()
        else f"CAST(X'{value.hex()}' AS string)"
    )
