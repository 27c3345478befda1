"""Joins that tolerate skewed keys.

Input tables get no broadcast hint. Adaptive query execution (AQE) broadcasts a side that proves
small at runtime, and otherwise shuffles both sides and splits the skewed partitions.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.operators.shaping import union_by_name

# Bloom filter size in 64-bit words, suitable for about 20 million keys.
_FILTER_WORDS = 1 << 21


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join rows with possibly skewed keys to a lookup table that has few rows per key.

    AQE splits a skewed join only if both sides come directly from a shuffle. A table that was just
    grouped by the join key would reuse its partitioning, leaving the hot key in one task. Joining
    on an expression equivalent to the key hides that partitioning from the planner.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    conditions = [
        f"{key} = greatest({alias}, {alias})" for key, alias in aliases.items()
    ]
    join_condition = F.expr(" AND ".join([*conditions, f"({where})"]))
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def lookup_in_place(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    keys: DataFrame,
    crowd: int = 1_000_000,
    most: int = 2_000_000,
) -> DataFrame:
    """Left join to a table bucketed by the join key, shuffling only ``rows``.

    Spark cannot split skewed partitions in a bucketed join, so the rows' ``keys`` are counted
    first. Hot keys, those with more than ``crowd`` rows, use a regular ``lookup``, or skip the join
    if null. Above ``most`` rows in total, all rows fall back to a regular ``lookup``.
    """
    n_rows = keys.count()
    if n_rows > most:
        return lookup(rows, table, on)
    hot_keys_df = keys.groupBy(on).count().where(F.col("count") > crowd).drop("count")
    if n_rows <= crowd or hot_keys_df.isEmpty():
        return rows.join(table, on, "left")
    non_null_df = rows.where(F.isnotnull(on))
    regular_df, skewed_df = (
        lookup(non_null_df, hot_keys_df, on, how) for how in ("left_anti", "left_semi")
    )
    skewed_joined_df = lookup(skewed_df, semi_join(table, hot_keys_df), on)
    return union_by_name(
        [regular_df.join(table, on, "left"), skewed_joined_df, rows.where(F.isnull(on))]
    )


def flag_matches(
    rows: DataFrame, column: str, known_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true where ``column`` has a match in the single-column ``known_df``."""
    values_df = known_df.toDF(column).distinct().withColumn(flag_col, F.lit(True))
    return lookup(rows, values_df, column).withColumn(flag_col, F.isnotnull(flag_col))


def flag_matches_by_exclusion(
    rows: DataFrame, column: str, missing_df: DataFrame, flag_col: str
) -> DataFrame:
    """Like ``flag_matches``, but given the unmatched values. Avoids a shuffle if they are few."""
    flagged_df = flag_matches(rows, column, missing_df, flag_col)
    return flagged_df.withColumn(flag_col, F.isnotnull(column) & ~F.col(flag_col))


def find_missing_keys(known_df: DataFrame, referenced_df: DataFrame) -> DataFrame:
    """Return the distinct values of the single-column ``referenced_df`` absent from ``known_df``.

    Avoids an anti join, which Spark would push below the deduplication, shuffling every duplicate.
    """
    flagged_df = flag_matches(
        referenced_df.distinct(), referenced_df.columns[0], known_df, "_known"
    )
    return flagged_df.where("NOT _known").drop("_known")


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys`` on all of its columns. Duplicate keys have no effect."""
    return lookup(rows, keys.distinct(), keys.columns, "left_semi")


def semi_join_any(rows: DataFrame, keys: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows in which at least one column matches the values given for it in ``keys``."""
    flag_cols = [f"_among_{column}" for column in keys]
    for (column, values_df), flag_col in zip(keys.items(), flag_cols):
        rows = flag_matches(rows, column, values_df, flag_col)
    return rows.where(" OR ".join(flag_cols) or "false").drop(*flag_cols)


def prefilter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches without shuffling them.

    Only the possible matches need a join. The single-column ``keys``, which must have the same type
    as ``key``, is broadcast as a Bloom filter of bounded size. More keys only raise the false
    positive rate.
    """

    def bloom_position(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        one = F.lit(1).cast("long")
        shifts = (
            F.shiftright(hashed, start).bitwiseAND(63).cast("int")
            for start in (32, 40, 48)
        )
        a, b, c = (F.call_function("shiftleft", one, shift) for shift in shifts)
        return F.pmod(hashed, _FILTER_WORDS), a.bitwiseOR(b).bitwiseOR(c)

    word_col, bits_col = (f"_{name}_{uuid.uuid4().hex}" for name in ("word", "bits"))
    build_word, build_bits = bloom_position(keys[0])
    bloom_df = keys.groupBy(build_word.alias(word_col)).agg(
        F.bit_or(build_bits).alias(bits_col)
    )
    probe_word, probe_bits = bloom_position(key)
    probed_df = rows.join(F.broadcast(bloom_df), probe_word == F.col(word_col), "left")
    might_match = F.col(bits_col).bitwiseAND(probe_bits).eqNullSafe(probe_bits)
    return probed_df.where(might_match).drop(word_col, bits_col), probed_df.where(
        ~might_match
    ).drop(word_col, bits_col)


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows exactly into those that match ``keys`` and the rest, shuffling few of the latter.

    The key columns must have the same types on both sides. Uses an outer join because Spark would
    push a semi or anti join below the Bloom filter.
    """
    key = F.struct(*keys.columns)
    candidates_df, unmatched_df = prefilter_by_keys(
        rows, key, keys.select(key.alias("key"))
    )
    flagged_df = lookup(
        candidates_df, keys.distinct().withColumn("_named", F.lit(True)), keys.columns
    )
    matched_df, false_positives_df = (
        flagged_df.where(check("_named")).drop("_named")
        for check in (F.isnotnull, F.isnull)
    )
    return matched_df, unmatched_df.unionByName(false_positives_df)
