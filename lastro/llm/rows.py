"""Helpers for keying and indexing rows, independent of the rest of the schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.folders import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_INDEX_BITS = 33


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Returns null for null text."""
    return F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Return a non-null key that identifies a row by its ID and text hash.

    Keys sort by ID, with null IDs last.
    """
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based ``index_col`` in the given order and return the DataFrame and its row count.

    Sorted range partitions are indexed independently and materialized, then offset by the row count
    of the preceding partitions. Ties are spread across partitions by their source partition ID.
    """
    temp_cols = [f"c{position}" for position in range(len(df.columns))]
    keyed = df.select("*", F.struct(*order_by), F.spark_partition_id())
    keyed = keyed.toDF(*temp_cols, "key", "origin")
    sorted_df = keyed.repartitionByRange("key", "origin").sortWithinPartitions(
        "key", "origin"
    )
    partitioned = materialize(
        sorted_df.select(*temp_cols, F.monotonically_increasing_id().alias("at"))
    )

    partitioned = partitioned.withColumn("chunk", F.shiftright("at", _INDEX_BITS))
    preceding_rows = F.sum("count").over(Window.orderBy("chunk")) - F.col("count")
    offsets = (
        partitioned.groupBy("chunk")
        .count()
        .select("chunk", preceding_rows.alias("before"))
    )
    row_index = F.col("before") + F.col("at") % (1 << _INDEX_BITS)
    # Safe to broadcast: there is only one offset per shuffle partition.
    indexed = partitioned.join(F.broadcast(offsets), "chunk").select(
        *temp_cols, row_index
    )
    return indexed.toDF(*df.columns, index_col), partitioned.count()
