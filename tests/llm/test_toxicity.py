import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lastro.llm import queries, toxicity
from lastro.llm.logistic import fit_logistic, sigmoid
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_rows,
    random_text,
    run_sql,
)
from tests.support.plans import total_shuffle_bytes

# Synthetic words that stand in for real insults.
INSULTS = ("grawlix", "snotwy", "jyxwad")


def make_toxic_text(seed: int) -> str:
    words = [*random_text(seed, 80).split(), *random.Random(seed).choices(INSULTS, k=3)]
    return " ".join(random.Random(seed).sample(words, len(words)))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(make_toxic_text(n), 1) for n in range(30)] + [
        (random_text(n, 80), 0) for n in range(100, 300)
    ]
    edge_cases = [
        (None, 0),
        ("", 0),
        (make_toxic_text(0), None),
        (make_toxic_text(1), 7),
        rows[0],
    ]
    return spark.createDataFrame(rows + edge_cases, "text string, label int")


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.train_classifier(labelled)


def test_holdout_recall_and_precision_exceed_thresholds(spark, large_folder):
    labels = dict(run_sql("SELECT doc_id, toxic FROM labels", large_folder))
    rows = queries.toxicity_scores(spark, large_folder).collect()
    assert [(len(rows),)] == run_sql("SELECT count(*) FROM documents", large_folder)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.9
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.95


def test_removes_unseen_toxic_texts_and_keeps_edge_case_rows(spark, model):
    clean = [(n, random_text(n, 80), "a") for n in range(500, 540)] + edge_case_rows()
    toxic = [
        (n, make_toxic_text(n).upper().replace(" ", "!! "), "a")
        for n in range(600, 620)
    ]
    docs_df = documents(spark, clean + toxic)
    filtered_df = toxicity.remove_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted_rows(filtered_df.select("doc_id", "text", "source")) == sorted_rows(
        clean
    )


def test_texts_without_letters_are_scored_by_bias_only(spark, model):
    scored_df = toxicity.score_toxicity(
        documents(spark, [(1, None), (2, ""), (3, "?!")]), model
    )
    assert [row.score for row in scored_df.collect()] == [
        sigmoid(np.float64(model.bias))
    ] * 3
    assert toxicity.score_toxicity(documents(spark, []), model).count() == 0


def test_model_is_independent_of_partitioning(labelled, model, many_partitions):
    retrained_model = toxicity.train_classifier(labelled.repartition(5))
    assert np.array_equal(retrained_model.ratios, model.ratios)
    assert np.allclose(retrained_model.weights, model.weights, atol=1e-6)


def test_small_sample_changes_weights_but_not_ratios(spark, labelled, model):
    sampled_model = toxicity.train_classifier(labelled, sample_values=300)
    assert np.array_equal(sampled_model.ratios, model.ratios)
    assert not np.array_equal(sampled_model.weights, model.weights)
    docs_df = documents(spark, [(1, make_toxic_text(700)), (2, random_text(700, 80))])
    assert sorted_rows(
        toxicity.remove_toxic(docs_df, sampled_model).select("doc_id")
    ) == [(2,)]


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([0, 0], 0.25), ([1, None], 2 / 3)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    rows = [(random_text(n, 9), label) for n, label in enumerate(labels)]
    model = toxicity.train_classifier(
        spark.createDataFrame(rows, "text string, label int")
    )
    scored_df = toxicity.score_toxicity(documents(spark, [(1, "any text")]), model)
    assert scored_df.first().score == pytest.approx(score)


def reference_ngram_features(text: str) -> tuple[Counter, float]:
    """Return a text's hashed n-gram counts and length scale, computed character by character."""
    normalized = "".join(
        " " if c.isascii() and not c.isalnum() else c for c in text
    ).lower()
    normalized = re.sub(" +", " ", f" {normalized} ")
    features = Counter()
    for ngram_size in toxicity.NGRAM_SIZES:
        for start in range(len(normalized) - ngram_size + 1):
            hashed = 0
            for character in normalized[start : start + ngram_size]:
                hashed = (hashed + ord(character)) * 0x9E3779B97F4A7C15 % 2**64
            features[hashed >> 44] += 1
    return features, math.sqrt((len(normalized) + 100) / 1000)


def test_ratios_and_scores_match_reference_implementation(spark, labelled, model):
    counts = [Counter(), Counter()]
    for text, label in {
        (text or "", label) for text, label in sorted_rows(labelled) if label in (0, 1)
    }:
        for feature, frequency in reference_ngram_features(text)[0].items():
            counts[label][feature] += round(16 * math.sqrt(frequency)) / 16
    totals = [class_counts.total() + 1 for class_counts in counts]
    ratios = np.zeros(toxicity.NUM_FEATURES)
    for feature in counts[0] | counts[1]:
        clean, toxic = (
            class_counts[feature] + 10 * n / sum(totals)
            for class_counts, n in zip(counts, totals)
        )
        ratio = math.log(toxic / totals[1] / (clean / totals[0]))
        shrunk = max(abs(ratio) - 2 * math.sqrt(1 / clean + 1 / toxic), 0)
        ratios[feature] = math.copysign(shrunk, ratio)
    assert ratios.any() and np.allclose(model.ratios, ratios, atol=1e-5)

    texts = [make_toxic_text(800), random_text(801, 300), "GRAWLIX, ação 😀!", "ab"]
    for row in toxicity.score_toxicity(
        documents(spark, list(enumerate(texts))), model
    ).collect():
        features, scale = reference_ngram_features(row.text)
        margin = (
            sum(ratios[f] * model.weights[f] * n for f, n in features.items()) / scale
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-margin - model.bias)), abs=1e-5
        )


def test_text_with_conflicting_labels_counts_once_as_toxic(spark, labelled, model):
    conflicting_df = labelled.union(
        spark.createDataFrame([(make_toxic_text(3), 0)], labelled.schema)
    )
    assert np.array_equal(
        toxicity.train_classifier(conflicting_df).ratios, model.ratios
    )


def test_unlabelled_texts_are_not_shuffled_when_labels_cannot_be_broadcast(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text_expr = "array_join(transform(sequence(1, 80), n -> sha2(concat(id, ' ', n), 256)), ' ') AS text"
    docs_df = spark.range(2000).selectExpr("id AS doc_id", text_expr)
    labels_df = spark.range(0, 2000, 20).selectExpr("int(id) AS doc_id", "1 AS label")
    bytes_before = total_shuffle_bytes(spark)
    assert len(toxicity.join_labels(docs_df, labels_df).collect()) == 100
    assert total_shuffle_bytes(spark) - bytes_before < 0.1 * 2000 * 80 * 64


@pytest.mark.parametrize("limit", ["-1", "10MB"])
def test_joins_labels_with_and_without_broadcast(spark, settings, limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    labels_df = spark.range(3).select(
        F.col("id").alias("doc_id"), (F.col("id") % 2).alias("label")
    )
    docs_df = documents(spark, [(1, "a"), (2, None), (None, "c"), (9, "d")])
    assert sorted_rows(toxicity.join_labels(docs_df, labels_df.union(labels_df))) == [
        ("a", 1),
        (None, 0),
    ]


def test_logistic_fit_converges_to_zero_gradient():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(60, 4))
    labels = (matrix[:, 0] + rng.normal(size=60) > 1).astype(int)
    rows, columns = np.nonzero(matrix)
    weights, bias = fit_logistic(
        rows, columns, matrix[rows, columns], labels, penalty=2.0
    )
    errors = (sigmoid(matrix @ weights + bias) - labels) * (30 / np.bincount(labels))[
        labels
    ]
    assert np.allclose(
        [*(matrix.T @ errors + 2.0 * weights), errors.sum()], 0, atol=1e-2
    )
