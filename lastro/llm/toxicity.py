"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (2012). N-grams are hashed into a
fixed number of features, so model size is independent of the corpus and scoring is a single pass
over the texts with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.folders import Scratch, materialize
from lastro.llm.logistic import fit_logistic, sigmoid
from lastro.llm.rows import text_bytes
from lastro.operators.joins import lookup, prefilter_by_keys

DEFAULT_THRESHOLD = 0.7
NGRAM_SIZES = range(3, 7)
FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS

_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
_PUNCTUATION_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_CHARS = 1 << 19
# Counts are summed in fixed point (units of 1/16), so totals do not depend on partitioning.
_COUNT_SCALE = 16
_PRIOR_COUNT = 10
_SHRINKAGE_STD_ERRORS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Per-feature log-count ratios, plus the weights and bias fitted on the scaled features."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def join_labels(docs: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return ``text`` and ``label`` for documents with a (doc_id, label) row in ``labels_df``.

    Documents are prefiltered by id so that few unlabelled texts are shuffled. No texts are shuffled
    if the labels are small enough for Spark to broadcast.
    """
    doc_id = F.col("doc_id").cast("long")
    labels_df = materialize(labels_df.select(doc_id, "label").dropna().distinct())
    candidates_df, _ = prefilter_by_keys(
        docs.select(doc_id, "text"), doc_id, labels_df.select("doc_id")
    )
    return lookup(candidates_df, labels_df, "doc_id", "inner").drop("doc_id")


def train_classifier(
    labelled_df: DataFrame, sample_values: int = 2_000_000, penalty: float = 0.1
) -> ToxicityModel:
    """Train a model from ``text`` and ``label`` columns (1 for toxic, 0 for clean).

    Log-count ratios are computed over all rows. The weights are then fitted on a hash-based
    stratified sample of rows, with at most about ``sample_values`` non-zero values per label.

    Rows with a null or any other label are ignored. Texts are deduplicated, and a text with both
    labels counts as toxic. If either class is missing, every text scores
    (toxic rows + 1) / (rows + 2).
    """
    train_df = labelled_df.where(F.col("label").cast("double").isin(0, 1))
    train_df = train_df.select(text_bytes().alias("text"), F.col("label").cast("int"))
    train_df = train_df.groupBy("text").agg(F.max("label").alias("label"))
    weights = np.zeros(NUM_FEATURES, np.float32)
    with Scratch(labelled_df.sparkSession) as scratch:
        train_df = scratch.keep(train_df)
        num_clean, num_toxic = train_df.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)"
        ).first()
        if not (num_clean and num_toxic):
            return ToxicityModel(
                weights, weights, float(np.log((num_toxic + 1) / (num_clean + 1)))
            )
        counts = _aggregate_feature_counts(train_df)
        ratios = _log_count_ratios(counts)
        # Each text adds at least 1 per feature it contains, so this bounds the non-zeros per label.
        max_nonzeros = counts[:, ratios != 0].sum(axis=1) + (num_clean, num_toxic)
        sample = _build_scaled_features(
            _stratified_sample(train_df, sample_values / max_nonzeros), ratios
        ).toArrow()
        sample = sample.sort_by([("label", "ascending"), ("lot", "ascending")])

    features = sample["features"].combine_chunks()
    active_features, col_indices = np.unique(
        features.flatten().to_numpy(), return_inverse=True
    )
    weights[active_features], bias = fit_logistic(
        pc.list_parent_indices(features).to_numpy(),
        col_indices,
        pc.list_flatten(sample["values"]).to_numpy(),
        sample["label"].to_numpy(),
        penalty,
    )
    return ToxicityModel(ratios, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, from 0 (clean) to 1 (toxic), computed from the text alone.

    Null, empty and punctuation-only texts have no n-grams, so only the bias sets their score.
    """
    return docs.withColumn("score", _score_column(docs, model))


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.where(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        model.ratios * model.weights
    )
    bias = model.bias

    def compute_margin(text: bytes) -> float:
        code_points = _normalize_to_code_points(text)
        total = sum(
            broadcast_weights.value[chunk].sum(dtype=np.float64)
            for chunk in _hash_ngrams(code_points)
        )
        return bias + total / _length_scale(code_points)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                np.array([compute_margin(text.as_py()) for text in texts], np.float64)
            )
        )

    return score(text_bytes())


def _aggregate_feature_counts(df: DataFrame) -> np.ndarray:
    """Return total feature counts for clean texts (row 0) and toxic texts (row 1)."""
    partial_counts_df = df.mapInArrow(
        _count_features, "feature int, clean long, toxic long"
    )
    sums = partial_counts_df.groupBy("feature").sum("clean", "toxic").toArrow()
    counts = np.zeros((2, NUM_FEATURES))
    counts[:, sums[0].to_numpy()] = np.array([sums[1], sums[2]]) / _COUNT_SCALE
    return counts


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each feature's frequency in toxic versus clean text.

    Each ratio is shrunk towards zero by two standard errors. Otherwise, noise from the thousands of
    harmless n-grams in a long text would outweigh the few informative ones.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    smoothed = counts + _PRIOR_COUNT * totals / totals.sum()
    log_clean, log_toxic = np.log(smoothed / totals)
    shrinkage = _SHRINKAGE_STD_ERRORS * np.sqrt((1 / smoothed).sum(axis=0))
    return (
        log_toxic - log_clean - np.clip(log_toxic - log_clean, -shrinkage, shrinkage)
    ).astype(np.float32)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features by label in one partition, using the square root of each term frequency."""
    counts = np.zeros((2, NUM_FEATURES), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            features, term_freqs = _count_ngrams(
                _normalize_to_code_points(text.as_py())
            )
            counts[label, features] += np.rint(
                _COUNT_SCALE * np.sqrt(term_freqs)
            ).astype(np.int64)
    seen = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {"feature": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _build_scaled_features(df: DataFrame, ratios: np.ndarray) -> DataFrame:
    broadcast_ratios = df.sparkSession.sparkContext.broadcast(ratios)
    sparse_vector_type = pa.struct(
        {"features": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
    )

    def vectorize(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        code_points = _normalize_to_code_points(text)
        features, term_freqs = _count_ngrams(code_points)
        values = (
            broadcast_ratios.value[features] * term_freqs / _length_scale(code_points)
        )
        return features[values != 0].astype(np.int32), values[values != 0].astype(
            np.float32
        )

    @F.arrow_udf("features array<int>, values array<float>")
    def vectorize_udf(texts: pa.Array) -> pa.Array:
        return pa.array([vectorize(text.as_py()) for text in texts], sparse_vector_type)

    return df.withColumn("vector", vectorize_udf("text")).select(
        "label", "lot", "vector.*"
    )


def _stratified_sample(df: DataFrame, fractions: np.ndarray) -> DataFrame:
    """Sample a fraction of each label's rows by text hash (``lot``), keeping at least one each."""
    df = df.withColumn("lot", F.xxhash64("text") / 2.0**64 + 0.5)
    min_hash_by_label = dict(df.groupBy("label").agg(F.min("lot")).collect())
    thresholds = [
        max(float(fraction), min_hash_by_label[label])
        for label, fraction in enumerate(fractions)
    ]
    return df.where(F.col("lot") <= F.get(F.lit(thresholds), F.col("label")))


def _normalize_to_code_points(text: bytes) -> np.ndarray:
    """Return lowercase code points, with ASCII punctuation as spaces and one space around words."""
    normalized = text.translate(_PUNCTUATION_TO_SPACE).decode(errors="replace").lower()
    code_points = np.frombuffer(f" {normalized} ".encode("utf-32-le"), np.uint32)
    is_non_space = code_points != ord(" ")
    return code_points[np.append(True, is_non_space[1:] | is_non_space[:-1])]


def _hash_ngrams(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashed feature index of every n-gram in a text, in chunks of bounded size."""
    for start in range(0, len(code_points), _CHUNK_CHARS):
        chunk = code_points[start : start + _CHUNK_CHARS + NGRAM_SIZES[-1]].astype(
            np.uint64
        )
        hashes = chunk * _HASH_MULTIPLIER
        ngram_hashes = []
        for n in range(2, NGRAM_SIZES[-1] + 1):
            hashes = (hashes[:-1] + chunk[n - 1 :]) * _HASH_MULTIPLIER
            if n in NGRAM_SIZES:
                ngram_hashes.append(hashes[:_CHUNK_CHARS])
        yield (np.concatenate(ngram_hashes) >> np.uint64(64 - FEATURE_BITS)).view(
            np.int64
        )


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct features and their term frequencies."""
    chunks = _hash_ngrams(code_points)
    features, term_freqs = np.unique(next(chunks), return_counts=True)
    for chunk in chunks:
        totals = np.bincount(chunk, minlength=NUM_FEATURES)
        totals[features] += term_freqs
        features = np.flatnonzero(totals)
        term_freqs = totals[features]
    return features, term_freqs


def _length_scale(code_points: np.ndarray) -> float:
    """Return the length normalizer (1 at 900 characters), since noise grows with sqrt(length)."""
    return ((len(code_points) + 100) / 1000) ** 0.5
