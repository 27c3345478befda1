"""All keys, tokens and passwords here are made up for the tests."""

import hashlib
import itertools
import random
import re
import string

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from lastro.llm import crf, queries, secret_scan
from lastro.llm.secret_features import tokenize
from lastro.llm.secret_scan import BASE_KINDS, base_spans, predict_secret_spans
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_rows,
    random_text,
    run_sql,
)


def reference_spans(text: str) -> list[tuple]:
    assign_prefix = (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    rules = {
        "assign": (rf"(?ai){assign_prefix}([A-Za-z0-9+/_.=-]+)", 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (regex, group, min_length) in rules.items()
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *" =:'\"é😀\n",
    "token",
    "API_key",
    "ſecret",
    "toKen",
    "AKIA",
    "X7" * 4,
    "ab12" * 3,
    "x.y",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
)
def test_base_spans_match_reference_regexes(text):
    assert [span[:3] for span in base_spans(text)] == reference_spans(text)


@pytest.mark.parametrize("seed", range(25))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = [5, 1, 3]
    emissions = rng.normal(size=(9, 3)) * 3
    transitions = rng.normal(size=(3, 3)) * (1 + seed % 3)
    is_start = np.array([i == 0 for length in lengths for i in range(length)])
    best_tags = []
    log_z = 0
    marginals = []
    counts = np.zeros((3, 3))
    for seq_emissions in np.split(emissions, np.cumsum(lengths)[:-1]):
        paths = list(itertools.product(crf.TAGS, repeat=len(seq_emissions)))
        edges = [((0, *tags), (*tags, 0)) for tags in paths]
        scores = [
            seq_emissions[range(len(seq_emissions)), t].sum() + transitions[e].sum()
            for t, e in zip(paths, edges)
        ]
        probs = np.exp(scores) / np.exp(scores).sum()
        best_tags += paths[np.argmax(scores)]
        log_z += np.log(np.exp(scores).sum())
        marginals.append(np.tensordot(probs, np.eye(3)[paths], 1))
        for prob, path_edges in zip(probs, edges):
            np.add.at(counts, path_edges, prob)
    assert crf.viterbi(emissions, transitions, is_start).tolist() == best_tags
    for actual, expected in zip(
        crf.forward_backward(emissions, transitions, is_start),
        (log_z, marginals, counts),
    ):
        assert np.allclose(
            actual, np.vstack(expected) if expected is marginals else expected
        )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["key=", "Ab3xé 😀!\nz", "", " ", "= 7", "last"]
    unbatched_features = np.hstack([tokenize([text]).features for text in texts])
    tokens = tokenize(texts)
    assert np.array_equal(tokens.features, unbatched_features)
    token_strings = [
        texts[n][a:b] for n, a, b in zip(tokens.texts, tokens.starts, tokens.ends)
    ]
    assert token_strings == ["key", "=", "Ab3x", "é", "😀", "!", "z", "=", "7", "last"]


@pytest.fixture(scope="module")
def model(spark, sample_folder):
    docs = queries.read_table(spark, sample_folder, "documents")
    return secret_scan.train_tagger(secret_scan.generate_weak_labels(docs))


def random_alphanumeric(rng: random.Random, length: int) -> str:
    return "".join(rng.choices(string.ascii_letters + string.digits, k=length))


def test_detects_secrets_in_unseen_formats_and_contexts(model):
    rng, texts, expected = random.Random(3), [], []
    templates = [
        "use {} to sign in",
        "X-Service-Key: {}",
        "login(user, '{}');",
        "SIGNING_SALT={}",
    ]
    for n in range(200):
        value = rng.choice(["", "acme_", "tok-"]) + random_alphanumeric(
            rng, rng.randint(24, 44)
        )
        texts.append(
            f"{random_text(n, 40)} {templates[n % 4].format(value)} {random_text(-n, 400)}"
        )
        expected.append((texts[-1].index(value), texts[-1].index(value) + len(value)))
    actual = [
        [span[1:3] for span in spans] for spans in predict_secret_spans(texts, model)
    ]
    assert sum(spans == [span] for spans, span in zip(actual, expected)) >= 180
    assert (
        sum(
            [end for _, end in spans] == [span[1]]
            for spans, span in zip(actual, expected)
        )
        > 194
    )


def test_short_value_detection_depends_on_preceding_keyword(model):
    def detection_rate(keywords: str) -> float:
        cases = list(
            itertools.product(keywords.split(), ["Tulipa2041", "lontra22", "x8Kq2LpZ"])
        )
        texts = [
            f"{random_text(1, 30)} {keyword}: {value} {random_text(2, 30)}"
            for keyword, value in cases
        ]
        return sum(map(len, predict_secret_spans(texts, model))) / len(cases)

    assert detection_rate("pwd password pass key secret") >= 0.7
    assert detection_rate("model version user host colour") == 0


def test_secret_spanning_chunk_boundary_is_detected_once(model, monkeypatch):
    rng = random.Random(8)
    text = " ".join(
        f"{random_text(n, 70)} ghp_{random_alphanumeric(rng, 36)}" for n in range(40)
    )
    expected = [match.span() for match in re.finditer(r"ghp_\w+", text)]
    monkeypatch.setattr(secret_scan, "_AT_ONCE", expected[3][0] + 20)
    assert [
        span[1:3] for span in predict_secret_spans(["", text], model)[1]
    ] == expected


def test_no_false_positives_on_secret_like_values(model):
    values = (
        """123e4567-e89b-42d3-a456-426614174000 4111111111111111 192.168.10.200 v10.2.33
        ana.41@mail2.example.org getElementsByTagName https://example.net/docs/2031/index.html
        DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT python3 2031-05-17""".split()
    )
    assert not any(
        predict_secret_spans(
            [f"{random_text(1, 30)} {v} {random_text(2, 30)}" for v in values], model
        )
    )


def test_tagger_learns_custom_labels_from_bounded_sample(spark):
    def make_text(n: int) -> str:
        return f"{random_text(n, 9)} room {n + 1000} {random_text(n + 1, 3)} pin {n + 3000}"

    rows = [
        (make_text(n), [(len(make_text(n)) - 4, len(make_text(n)))]) for n in range(300)
    ]
    edge_cases = [(None, None), ("", [(0, 9)]), ("a", [None, (None, 1)]), rows[0]]
    schema = "text string, secrets array<struct<start: int, end: int>>"
    tagger = secret_scan.train_tagger(
        spark.createDataFrame(rows + edge_cases, schema), sample_tokens=3000
    )
    assert [
        make_text(777)[a:b]
        for _, a, b, _ in predict_secret_spans([make_text(777)], tagger)[0]
    ] == ["3777"]


def test_job_hashes_base_spans_and_crf_tags_their_values(spark, large_folder):
    texts = dict(run_sql("SELECT doc_id, text FROM documents", large_folder))
    rows = queries.secret_spans(spark, large_folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = (
            reference_spans(texts[row.doc_id])
            if re.search("[0-9]", texts[row.doc_id])
            else []
        )
        serialized = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span[:1] not in "t"
        ] == serialized
        assert row.n_tagged >= row.n_assign
        for start, end in re.findall(r"tagged:(\d+):(\d+)", row.spans):
            assert re.fullmatch(
                "[0-9A-Fa-f]{40}", texts[row.doc_id][int(start) : int(end)]
            )


def test_edge_case_rows_are_fully_scanned_and_redacted(spark, model):
    key = "ghp_" + random_alphanumeric(random.Random(1), 36)
    long_text = f"{random_text(5, 70_000)} 😀 {key}"
    expected_by_input = {
        "é Password: 'made-up-1'": "é Password: '<secret>'",
        f"token={'ab12' * 8} ok": "token=<secret> ok",
        long_text: long_text.replace(key, "<secret>"),
    }
    docs = documents(
        spark,
        [*edge_case_rows(), *[(None, text, "a") for text in expected_by_input] * 2],
    )
    actual = secret_scan.find_secrets(docs, model).collect()
    kinds = sorted([span.kind for span in row.spans] for row in actual if row.spans)
    assert kinds == sorted([["assign"], ["assign", "hex"], ["tagged"]] * 2)
    assert len(actual) == docs.count()
    redacted = secret_scan.redact_secrets(docs, model)
    assert redacted.columns == docs.columns
    expected = [
        *edge_case_rows(),
        *[(None, text, "a") for text in expected_by_input.values()] * 2,
    ]
    assert sorted_rows(redacted.select("doc_id", "text", "source")) == sorted_rows(
        expected
    )


@pytest.mark.parametrize(
    "rows", [[], edge_case_rows(), [(1, None)] * 5000], ids=["empty", "odd", "same"]
)
def test_tagger_trains_on_degenerate_corpus(spark, rows):
    docs = documents(spark, rows)
    tagger = secret_scan.train_tagger(
        secret_scan.generate_weak_labels(docs, examples=400)
    )
    assert [row.spans for row in secret_scan.find_secrets(docs, tagger).collect()] == [
        []
    ] * len(rows)
