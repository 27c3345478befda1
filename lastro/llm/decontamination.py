"""Benchmark decontamination using suffix arrays over the training documents.

Each task splits its documents into shards, builds a word-level suffix array per shard and
binary-searches it for every suffix of every benchmark item, so no document text is shuffled. The
benchmark is written to shared storage in blocks of bounded size, which are streamed for each shard.
Documents are therefore read and indexed once, regardless of the benchmark's size.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from lastro.folders import Location, Scratch
from lastro.llm.arrays import (
    expand_ranges,
    run_start_mask,
    split_words,
    slice_by_text_bytes,
)
from lastro.llm.rows import text_bytes
from lastro.llm.suffix_array import UNKNOWN_WORD, SEPARATOR, SuffixArray
from lastro.sources.files import open_file

SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.string(),
        "item_start": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
    }
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "matches": pa.list_(_MATCH_TYPE),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "ids": pa.list_(pa.string()),
        "vocabulary": pa.list_(pa.binary()),
        "words": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SearchConfig:
    """Overlap search settings. A match needs at least ``window`` words, or all of a shorter item.

    ``shard_bytes`` (documents) and ``block_bytes`` (benchmark items) limit memory use and do not
    affect the result. A text that exceeds the limit gets its own shard or block.
    """

    window: int = 10
    shard_bytes: int = 4 << 20
    block_bytes: int = 8 << 20


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find exact word overlaps between each document and a benchmark of ``item_id`` and ``text``.

    Returns doc_id, n_words, n_hit (the number of words in any match), spans (end-exclusive ranges
    covering exactly those words) and matches: for each matching item, its item_id as a string and
    the item_start, start and length of its longest match, with ties going to the earliest.

    Null and empty texts have no words and match nothing. Duplicate documents each get the same
    result, whereas benchmark items are deduplicated. A null item_id becomes an empty string.
    """
    overlaps = docs.select("doc_id", _overlap_column(benchmark, config).alias("found"))
    n_hit = F.expr(
        "aggregate(found.spans, 0L, (n, span) -> n + span.end - span.start) AS n_hit"
    )
    matches = F.sort_array("found.matches").alias("matches")
    return overlaps.select("doc_id", "found.n_words", n_hit, "found.spans", matches)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows with no ``find_overlaps`` match, unchanged and including duplicates."""
    return docs.where(F.size(_overlap_column(benchmark, config)["matches"]) == 0)


def _write_blocks(benchmark: DataFrame, block_bytes: int) -> list[str]:
    """Write item IDs and dictionary-encoded words as one Parquet file per block; return the URIs."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items in (
                batch[block_slice]
                for block_slice in slice_by_text_bytes(batch["text"], block_bytes)
            ):
                words, word_counts = split_words(items["text"], SEPARATORS)
                encoded = words.dictionary_encode()
                arrays = (
                    items["id"],
                    encoded.dictionary,
                    encoded.indices,
                    pa.array(word_counts),
                )
                list_columns = [
                    pa.ListArray.from_arrays([0, len(array)], array) for array in arrays
                ]
                yield pa.record_batch(list_columns, _BLOCK_SCHEMA.names).cast(
                    _BLOCK_SCHEMA
                )

    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(item_id.alias("id"), text_bytes().alias("text")).distinct()
    output_dir = Location(
        benchmark.sparkSession, Scratch(benchmark.sparkSession).path("blocks")
    )
    blocks = items.mapInArrow(encode_blocks, from_arrow_schema(_BLOCK_SCHEMA))
    blocks.write.option("maxRecordsPerFile", 1).parquet(output_dir.uri)
    base_uri = output_dir.qualified()
    return [
        f"{base_uri}/{name}" for name in output_dir.names() if name.endswith(".parquet")
    ]


def _read_blocks(block_uris: list[str]) -> Iterator[list[pa.Array]]:
    for uri in block_uris:
        with open_file(uri) as file:
            table = pq.ParquetFile(file).read(use_threads=False)
        yield from ([cell.values for cell in row] for row in zip(*table.columns))


def _overlap_column(benchmark: DataFrame, config: SearchConfig) -> Column:
    block_uris = _write_blocks(benchmark, config.block_bytes)

    @F.arrow_udf(from_arrow_type(_OVERLAP_TYPE))
    def overlap_udf(texts: pa.Array) -> pa.Array:
        shards = (
            texts[shard_slice]
            for shard_slice in slice_by_text_bytes(texts, config.shard_bytes)
        )
        shard_results = (
            _search_shard(shard, _read_blocks(block_uris), config.window)
            for shard in shards
        )
        return pa.array([row for rows in shard_results for row in rows], _OVERLAP_TYPE)

    return overlap_udf(text_bytes())


def _search_shard(
    texts: pa.Array, blocks: Iterable[list], window: int
) -> Iterator[tuple]:
    """Return the word count, matched spans and longest matches for each document in a shard."""
    words, word_counts = split_words(texts, SEPARATORS)
    encoded = words.dictionary_encode()
    shard, doc_starts = _concat_with_sentinels(
        encoded.indices.to_numpy() + 1, word_counts, SEPARATOR
    )
    index = SuffixArray(shard)
    vocabulary = encoded.dictionary.cast(pa.binary())

    matches = [[] for _ in word_counts]
    coverage_deltas = np.zeros(len(shard), np.int64)
    for block in blocks:
        for item_id, item_offsets, starts, lengths in _find_item_matches(
            index, vocabulary, block, window
        ):
            np.add.at(coverage_deltas, starts, 1)
            np.add.at(coverage_deltas, starts + lengths, -1)
            doc_indices, starts = _locate_positions(starts, doc_starts)
            order = np.lexsort((item_offsets, starts, -lengths, doc_indices))
            candidates = np.column_stack([doc_indices, item_offsets, starts, lengths])
            for doc_index, *match in candidates[
                order[run_start_mask(doc_indices[order])]
            ].tolist():
                matches[doc_index].append((item_id, *match))
    return zip(
        word_counts.tolist(),
        _mask_to_spans(np.cumsum(coverage_deltas) > 0, doc_starts),
        matches,
    )


def _find_item_matches(
    index: SuffixArray, vocabulary: pa.Array, block: list[pa.Array], window: int
) -> Iterator[tuple]:
    """Yield each matching item's ID with its matches' item offsets, shard offsets and lengths."""
    item_ids, block_vocabulary, word_ids, word_counts = block
    shard_word_ids = pc.add(pc.index_in(block_vocabulary, vocabulary), 1).fill_null(
        UNKNOWN_WORD
    )
    word_counts = word_counts.to_numpy()
    query, item_starts = _concat_with_sentinels(
        shard_word_ids.take(word_ids).to_numpy(), word_counts, UNKNOWN_WORD
    )

    min_lengths = np.minimum(word_counts, window)
    item_indices, suffixes = expand_ranges(
        item_starts, (word_counts - min_lengths + 1) * (word_counts > 0)
    )
    low, high = index.search(query, suffixes, min_lengths[item_indices])
    hits = np.flatnonzero(low < high)
    for item_hits in np.split(hits, np.flatnonzero(run_start_mask(item_indices[hits])))[
        1:
    ]:
        item_index = item_indices[item_hits[0]]
        matches = index.maximal_matches(
            query,
            suffixes[item_hits],
            low[item_hits],
            high[item_hits],
            min_lengths[item_index],
        )
        yield item_ids[item_index].as_py(), matches[0] - item_starts[
            item_index
        ], *matches[1:]


def _concat_with_sentinels(
    word_ids: np.ndarray, word_counts: np.ndarray, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert the sentinel ``end`` after each text; return the word IDs and each text's new offset."""
    return (
        np.insert(word_ids, np.cumsum(word_counts), end),
        np.cumsum(word_counts + 1) - word_counts - 1,
    )


def _locate_positions(
    positions: np.ndarray, doc_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each shard position to a document index and an offset within that document."""
    doc_indices = np.searchsorted(doc_starts, positions, side="right") - 1
    return doc_indices, positions - doc_starts[doc_indices]


def _mask_to_spans(
    match_mask: np.ndarray, doc_starts: np.ndarray
) -> list[list[tuple[int, int]]]:
    """Convert a mask of matched words into (start, end) spans for each document."""
    spans = [[] for _ in doc_starts]
    doc_indices, boundaries = _locate_positions(
        np.flatnonzero(np.diff(match_mask, prepend=False)), doc_starts
    )
    for doc_index, start, end in zip(
        doc_indices[::2].tolist(), boundaries[::2].tolist(), boundaries[1::2].tolist()
    ):
        spans[doc_index].append((start, end))
    return spans
