"""Count tokens per document in unindexed flat files of token ids by scanning for separators.

Files are split into blocks that are scanned independently, so even a single large file is processed
in parallel. A prefix scan over per-block summaries then gives each block the number of preceding
documents and the start offset of its first document, which may be many blocks earlier.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.folders import materialize
from lastro.sources.files import open_file

_DOCUMENT_ENDS_SCHEMA = (
    "path string, block long, index long, start long, end long, terminated boolean"
)


@dataclass(frozen=True)
class TokenFormat:
    """Token file layout: a header, then ids of one NumPy dtype. Any separator ends a document."""

    separators: Sequence[int]
    dtype: str = "<u2"
    header_bytes: int = 0


def count_tokens(
    files_df: DataFrame, token_format: TokenFormat, block_tokens: int = 1 << 23
) -> DataFrame:
    """Return one row per document in the files given by ``path`` and ``length`` (see ``list_files``).

    The output columns are path, document (0-based index within the file), start (offset in tokens),
    n_tokens (excluding the separator) and terminated. Consecutive separators delimit an empty
    document. Tokens after a file's last separator form an unterminated document, and trailing bytes
    too short for a token id are ignored. Duplicate paths are read once. Files with a null path, a
    null length or no tokens produce no rows.
    """
    if block_tokens < 1:
        raise ValueError("block_tokens must be at least 1")
    token_count_sql = f"(length - {token_format.header_bytes}) DIV {np.dtype(token_format.dtype).itemsize}"
    files_df = (
        files_df.where("path IS NOT NULL")
        .groupBy("path")
        .agg(F.expr(f"max({token_count_sql}) AS tokens"))
    )
    block_index = F.expr(f"explode(sequence(0, (tokens - 1) DIV {block_tokens}))")
    blocks_df = materialize(
        files_df.where("tokens > 0").withColumn("block", block_index)
    )
    # These rows are tiny regardless of block size, so Spark cannot size the partitions itself.
    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism, blocks_df.count() // 8
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _scan_block(
                    row["path"], row["tokens"], row["block"], block_tokens, token_format
                )

    ends_df = materialize(
        blocks_df.repartition(num_partitions, "path", "block").mapInArrow(
            scan_partition, _DOCUMENT_ENDS_SCHEMA
        )
    )
    by_block = ends_df.groupBy("path", "block")
    summaries_df = by_block.agg(F.count("*").alias("n"), F.max("end").alias("last"))
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = summaries_df.select(
        "path",
        "block",
        F.coalesce(F.sum("n").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last").over(preceding_window) + 1, F.lit(0)).alias(
            "first_start"
        ),
    )
    start = F.coalesce("start", "first_start")
    return ends_df.join(offsets_df, ["path", "block"]).select(
        "path",
        (F.col("documents_before") + F.col("index")).alias("document"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        "terminated",
    )


def _scan_block(
    path: str,
    file_tokens: int,
    block_index: int,
    block_tokens: int,
    token_format: TokenFormat,
) -> Iterator[pa.RecordBatch]:
    """Yield the documents that end in one block. The first document's ``start`` is null."""
    token_bytes = np.dtype(token_format.dtype).itemsize
    block_start = block_index * block_tokens
    num_tokens = min(block_tokens, file_tokens - block_start)
    with open_file(path) as file:
        data = file.read_at(
            num_tokens * token_bytes,
            token_format.header_bytes + block_start * token_bytes,
        )
    is_separator = np.isin(
        np.frombuffer(data, token_format.dtype, num_tokens),
        token_format.separators,
        kind="sort",
    )
    ends = block_start + np.flatnonzero(is_separator)
    if block_start + num_tokens == file_tokens and not is_separator[-1]:
        ends = np.append(ends, file_tokens)
    for offset in range(0, len(ends), 1 << 16):
        index = np.arange(offset, min(offset + (1 << 16), len(ends)))
        yield pa.record_batch(
            {
                "path": pa.repeat(path, len(index)),
                "block": np.full(len(index), block_index),
                "index": index,
                "start": pa.array(ends[index - 1] + 1, mask=index == 0),
                "end": ends[index],
                "terminated": ends[index] < file_tokens,
            }
        )
