import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lastro.llm import queries
from lastro.llm.context_tree import END, extract_ngrams, compute_ctw_log_probs
from lastro.llm.language_model import score_texts
from tests.llm.corpus import (
    documents,
    lower,
    edge_case_rows,
    random_text,
    run_sql,
    words,
)


def binary_decisions(text, depth):
    """Yield (code prefix, context, bit) for each encoded bit, with the context ordered newest first."""
    symbols = [*[END] * depth, *lower(text).encode(), END]
    for i in range(depth, len(symbols)):
        code = "1" if symbols[i] == END else f"{symbols[i]:09b}"
        context = tuple(reversed(symbols[i - depth : i]))
        yield from ((code[:n], context, bit) for n, bit in enumerate(code))


def weighted(events):
    """Recursively compute the context tree weighting (CTW) probability of (context, bit) events as a Fraction."""
    kt_estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


def reference_score(text, train_texts, depth):
    events_by_prefix = defaultdict(list)
    for train_text in train_texts:
        for prefix, *event in binary_decisions(train_text, depth):
            events_by_prefix[prefix].append(event)
    return sum(
        math.log10(
            weighted([*events_by_prefix[prefix], event])
            / weighted(events_by_prefix[prefix])
        )
        for prefix, *event in binary_decisions(text, depth)
    )


def assert_baseline_scores(scored_rows, texts, train_texts):
    counts = Counter(token for text in train_texts for token in [*words(text), None])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for row in scored_rows:
        token_counts = [counts[token] for token in [*words(texts[row.doc_id]), None]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.train_tokens == counts.total()
        expected = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        assert row.base_score == pytest.approx(expected, rel=1e-9, abs=1e-9)
        assert -math.inf < row.score < 0


@pytest.mark.parametrize("depth", [0, 2, 6])
def test_scores_match_reference_ctw(spark, depth):
    train_texts = ["abracadabra", "Abra cadabra abra", "", "çadabra", "abracadabra"]
    texts = [*train_texts, "cadabra abraca", "unseen\x00", None]
    docs = documents(spark, list(enumerate(texts)))
    actual = sorted(
        score_texts(docs, F.col("doc_id") < 5, depth, block_bytes=20).collect()
    )
    expected = [reference_score(text, train_texts, depth) for text in texts]
    assert [row.score for row in actual] == pytest.approx(expected, rel=1e-8)
    assert_baseline_scores(actual, texts, train_texts)


def test_scores_match_reference_when_block_spans_multiple_files(spark, settings):
    texts = ["ab", "ab a", "b", "ab", "", "a b"]
    docs = documents(spark, list(enumerate(texts))).coalesce(1)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    settings({"spark.sql.files.maxRecordsPerFile": "3"})
    actual = sorted(score_texts(docs, F.lit(True), depth=0).collect())
    expected = [reference_score(text, texts, 0) for text in texts]
    assert [row.score for row in actual] == pytest.approx(expected, rel=1e-8)
    assert_baseline_scores(actual, texts, texts)


def test_conditional_probabilities_sum_to_one(spark):
    counts = Counter(extract_ngrams([random_text(1, 3000).encode()], 2)[0].tolist())
    context = counts.most_common(1)[0][0] >> 9
    context_ngrams = (context << 9 | symbol for symbol in range(END + 1))
    rows = [(gram, counts[gram] * 10**6) for gram in {*counts, *context_ngrams}]
    model = compute_ctw_log_probs(spark.createDataFrame(rows, "gram long, n long"), 2)
    probs = [10**row.log10_p for row in model.collect() if row.gram >> 9 == context]
    assert len(probs) == 257 and sum(probs) == pytest.approx(1)


def test_job_trains_on_90_percent_split(spark, sample_folder):
    texts = dict(run_sql("SELECT doc_id, text FROM documents", sample_folder))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts}
    actual = queries.language_model_scores(spark, sample_folder).collect()
    assert sorted((row.doc_id, row.held_out) for row in actual) == sorted(
        held_out.items()
    )
    assert_baseline_scores(
        actual, texts, [text for doc_id, text in texts.items() if not held_out[doc_id]]
    )


def test_scores_edge_case_rows_and_penalizes_scrambled_text(spark):
    unseen_text = random_text(1, 300)
    rows = [
        *edge_case_rows(),
        (1, unseen_text),
        (2, "".join(random.Random(1).sample(unseen_text, len(unseen_text)))),
    ]
    actual = score_texts(documents(spark, rows), F.col("doc_id") > 900).collect()
    assert len(actual) == len(rows)
    train_texts = [row[1] for row in rows if (row[0] or 0) > 900]
    assert_baseline_scores(actual, {row[0]: row[1] for row in rows}, train_texts)
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in actual}
    assert bits_per_byte[1] < 2.2 and bits_per_byte[2] > 8


def test_empty_training_set_costs_one_bit_per_decision(spark):
    actual = score_texts(
        documents(spark, [(1, "abc")]), F.lit(False), depth=1
    ).collect()
    assert actual[0].score == pytest.approx(-(3 * 9 + 1) * math.log10(2))
    assert_baseline_scores(actual, {1: "abc"}, [])
    assert score_texts(documents(spark, []), F.lit(True), depth=1).count() == 0
