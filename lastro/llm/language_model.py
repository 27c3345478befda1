"""Score texts with a byte-level context-tree weighting (CTW) model and a word unigram baseline.

Both models grow with the corpus, so neither is broadcast. As in Brants et al., "Large Language
Models in Machine Translation" (2007), lookups are batched: texts are stored in blocks, and each
block is joined to the model entries for only its distinct n-grams and words. This avoids skew, as
even a very frequent word produces just one row per block.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.folders import materialize
from lastro.llm.arrays import WHITESPACE, sum_runs, split_words, slice_by_text_bytes
from lastro.llm.context_tree import MAX_DEPTH, extract_ngrams, compute_ctw_log_probs
from lastro.llm.rows import text_bytes
from lastro.operators.joins import lookup

# Additive smoothing constant for the unigram baseline.
SMOOTHING = 0.1
_MAX_PACK_BYTES = 1 << 20
# Maximum number of partial count tables to buffer before merging them.
_MAX_PENDING_COUNTS = 8
_PACKS_SCHEMA = "task long, turn long, trained long, pack binary"
_SCORES_SCHEMA = """doc_id long, trained_on boolean, n_bytes long, score double,
    n_tokens long, n_known long, log_counts double"""

# Tokenizes binary texts; returns the flattened tokens and the token count per text.
_Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def score_texts(
    docs: DataFrame, train_on: Column, depth: int = 4, block_bytes: int = 24 << 20
) -> DataFrame:
    """Train on the rows where ``train_on`` is true and score every row, lowercasing A-Z first.

    Returns one row per input row, with doc_id, trained_on and:

    - n_bytes: the text length in bytes.
    - score: the log10 probability of the bytes and the end-of-text symbol, using contexts of up to
      ``depth`` bytes.
    - bits_per_byte: the code length per byte, counting the end-of-text symbol as a byte.
    - n_tokens: the number of words, split on ASCII whitespace, plus one end-of-text token.
    - n_known: the number of those tokens seen in training.
    - train_tokens: the total number of training tokens.
    - base_score: the log10 probability of the tokens under the smoothed unigram model.

    A null text is treated as empty, so only its end-of-text symbol is scored. A null ``train_on``
    is treated as false. Duplicate rows are each counted and scored. Without training data, every
    binary decision costs one bit.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")

    def split_ngrams(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        ngrams, counts = extract_ngrams(
            [text.lower() for text in texts.to_pylist()], depth
        )
        return pa.array(ngrams), counts

    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(train_on, F.lit(False)).alias("trained_on"),
        text_bytes().alias("text"),
    )
    packs = materialize(
        rows.mapInArrow(
            lambda batches: _pack_batches(batches, block_bytes), _PACKS_SCHEMA
        )
    )
    packs, n_blocks, n_train_texts = _assign_block_ids(packs)

    ngram_counts = materialize(
        _count_by_block(packs, split_ngrams, "gram", pa.int64(), "long")
    )
    model = compute_ctw_log_probs(
        ngram_counts.groupBy("gram").agg(F.sum("n").alias("n")), depth
    )
    vocabularies = _build_block_vocabularies(
        _count_by_block(packs, _split_words, "word", pa.binary(), "binary")
    )
    n_train_words, n_distinct_words = (
        vocabularies.where("first").agg(F.sum("total"), F.count("*")).first()
    )

    model_entries = lookup(ngram_counts.drop("n"), model, "gram", "inner")
    model_entries = model_entries.unionByName(
        vocabularies.drop("first"), allowMissingColumns=True
    )
    # Each partition holds exactly one block, so rows need no sorting and can arrive in small batches.
    blocks = packs.unionByName(model_entries, allowMissingColumns=True)
    blocks = blocks.repartitionById(max(n_blocks, 1), "block").drop("block")
    scored = blocks.mapInArrow(
        lambda batches: _score_block(batches, split_ngrams, n_train_texts),
        _SCORES_SCHEMA,
    )

    train_tokens = (n_train_words or 0) + n_train_texts
    # Reserve one extra vocabulary entry for all out-of-vocabulary tokens.
    smoothed_total = train_tokens + SMOOTHING * (
        n_distinct_words + (n_train_texts > 0) + 1
    )
    return scored.withColumns(
        {
            "bits_per_byte": -F.col("score") / math.log10(2) / (F.col("n_bytes") + 1),
            "train_tokens": F.lit(train_tokens).cast("long"),
            "base_score": F.col("log_counts")
            - F.col("n_tokens") * math.log10(smoothed_total),
        }
    ).drop("log_counts")


def _build_block_vocabularies(block_counts: DataFrame) -> DataFrame:
    """Return each block's words that were seen in training, with their ``total`` training count.

    ``first`` flags exactly one row per word. The counts are pre-aggregated by block, so a single
    shuffle both computes the totals and attaches them to each block.
    """
    word_window = Window.partitionBy("word").orderBy("block")
    unbounded_window = word_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_totals = block_counts.withColumns(
        {
            "total": F.sum("n").over(unbounded_window),
            "first": F.row_number().over(word_window) == 1,
        }
    )
    return materialize(with_totals.where("total > 0").drop("n"))


def _assign_block_ids(packs: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the packs with contiguous ``block`` ids, the block count and the training text count.

    Tasks produce different numbers of blocks, so each task's ids are offset by the block count of
    the preceding tasks. This collects one row per task to the driver.
    """
    by_task = packs.groupBy("task").agg(F.max("turn") + 1, F.sum("trained"))
    task_stats = {
        task: (block_count, n_train) for task, block_count, n_train in by_task.collect()
    }
    block_counts = [
        task_stats.get(task, (0, 0))[0]
        for task in range(max(task_stats, default=0) + 1)
    ]
    *offsets, n_blocks = accumulate(block_counts, initial=0)
    offset = F.get(
        F.from_json(F.lit(str(offsets)), "array<int>"), F.col("task").cast("int")
    )
    indexed_packs = packs.select(
        (offset + F.col("turn")).cast("int").alias("block"), "pack"
    )
    return indexed_packs, n_blocks, sum(n_train for _, n_train in task_stats.values())


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(texts, WHITESPACE)


def _pack_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition into packs: compressed Arrow batches small enough to vectorize over.

    The ``turn`` column is the block index within the partition.
    """
    partition_id = TaskContext.get().partitionId()
    block_index = 0
    current_bytes = 0
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in batches:
        for row_slice in slice_by_text_bytes(
            batch["text"], min(_MAX_PACK_BYTES, block_bytes)
        ):
            rows = batch[row_slice]
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
                stream.write(rows)
            yield pa.record_batch(
                {
                    "task": [partition_id],
                    "turn": [block_index],
                    "trained": [rows["trained_on"].true_count],
                    "pack": [sink.getvalue().to_pybytes()],
                }
            )
            current_bytes += rows.nbytes
            if current_bytes >= block_bytes:
                block_index, current_bytes = block_index + 1, 0


def _unpack_batch(pack: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(pack.as_py()).read_next_batch()


def _count_by_block(
    packs: DataFrame,
    tokenize: _Splitter,
    token_col: str,
    arrow_type: pa.DataType,
    sql_type: str,
) -> DataFrame:
    """Return each block's distinct tokens with ``n``, their count in the block's training texts."""

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(partial_counts)
            .group_by(token_col, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return pa.table({token_col: sums[token_col], "n": sums["n_sum"]})

    def count_tokens(block_packs: Iterable[pa.BinaryScalar]) -> pa.Table:
        partial_counts = []
        for rows in map(_unpack_batch, block_packs):
            tokens, tokens_per_text = tokenize(rows["text"])
            encoded = tokens.dictionary_encode()
            train_mask = np.repeat(
                rows["trained_on"].to_numpy(zero_copy_only=False), tokens_per_text
            )
            n = np.bincount(
                encoded.indices.to_numpy()[train_mask],
                minlength=len(encoded.dictionary),
            )
            if len(partial_counts) == _MAX_PENDING_COUNTS:
                partial_counts = [merge_counts(partial_counts)]
            partial_counts.append(
                pa.table({token_col: encoded.dictionary.cast(arrow_type), "n": n})
            )
        return merge_counts(partial_counts)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["pack"])
        )
        for block_id, block_rows in groupby(rows, key=lambda row: row[0]):
            token_counts = count_tokens(pack for _, pack in block_rows)
            block_ids = pa.repeat(pa.scalar(block_id, pa.int32()), len(token_counts))
            yield from token_counts.append_column("block", block_ids).to_batches(
                1 << 16
            )
            pa.default_memory_pool().release_unused()

    return packs.mapInArrow(
        count_partition, f"{token_col} {sql_type}, n long, block int"
    )


def _score_block(
    batches: Iterator[pa.RecordBatch], split_ngrams: _Splitter, n_train_texts: int
) -> Iterator[pa.RecordBatch]:
    """Score one block, whose input mixes packs, n-gram log probabilities and word counts."""
    column_groups = ["pack"], ["gram", "log10_p"], ["word", "total"]
    split_batches = [
        [batch.select(columns).drop_null() for columns in column_groups]
        for batch in batches
    ]
    if not split_batches:
        return
    packs, model, vocabulary = map(pa.Table.from_batches, zip(*split_batches))
    # Deduplicate n-grams, which can repeat if several tasks read the block's stored packs.
    unique_ngrams, first_indices = np.unique(
        model["gram"].to_numpy(), return_index=True
    )
    ngram_index = pd.Index(unique_ngrams)
    log_probs = model["log10_p"].to_numpy()[first_indices]
    log_end_count = math.log10(n_train_texts + SMOOTHING)

    def score_batch(
        rows: pa.RecordBatch, train_counts: np.ndarray, words_per_text: np.ndarray
    ) -> pa.RecordBatch:
        ngrams, symbols_per_text = split_ngrams(rows["text"])
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "trained_on": rows["trained_on"],
                "n_bytes": symbols_per_text - 1,
                "score": sum_runs(
                    log_probs[ngram_index.get_indexer(ngrams.to_numpy())],
                    symbols_per_text,
                ),
                "n_tokens": words_per_text + 1,
                "n_known": sum_runs((train_counts > 0).astype(np.int64), words_per_text)
                + (n_train_texts > 0),
                "log_counts": sum_runs(
                    np.log10(train_counts + SMOOTHING), words_per_text
                )
                + log_end_count,
            }
        )

    for pack, word_stats in zip(
        packs["pack"], _lookup_word_counts(packs["pack"], vocabulary)
    ):
        yield score_batch(_unpack_batch(pack), *word_stats)
    # Arrow would otherwise retain this memory while the worker processes its next block.
    pa.default_memory_pool().release_unused()


def _lookup_word_counts(
    packs: pa.ChunkedArray, vocabulary: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each pack, yield the training count of each word and the number of words per text.

    Every lookup hashes the whole vocabulary, so the distinct words of all packs are batched into
    a single lookup.
    """
    tokenized = (_split_words(_unpack_batch(pack)["text"]) for pack in packs)
    encoded = [
        (words.dictionary_encode(), words_per_text)
        for words, words_per_text in tokenized
    ]
    lookup_keys = pa.chunked_array(
        [words.dictionary for words, _ in encoded], pa.large_binary()
    )
    vocab_indices = pc.index_in(
        lookup_keys, vocabulary["word"].combine_chunks().cast(pa.large_binary())
    )
    train_counts = vocabulary["total"].take(vocab_indices).fill_null(0).to_numpy()
    for words, words_per_text in encoded:
        yield train_counts[words.indices.to_numpy()], words_per_text
        train_counts = train_counts[len(words.dictionary) :]
