"""All addresses, numbers and handles here are made up for the test."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings, strategies

from lastro.llm import queries
from lastro.llm.mentions import BASE_KINDS, find_base_spans, find_mentions
from lastro.llm.pii import find_pii, redact
from tests.llm.corpus import sorted_rows, documents, edge_case_rows, run_sql


def passes_luhn(digits):
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def reference_spans(text):
    regexes = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def is_valid(kind, value):
        digits = re.findall("[0-9]", value)
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, m) for kind, regex in regexes.items() for m in re.finditer(regex, text)
    )
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid(k, m[0])), key=lambda s: s[1]
    )


CARD = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    *"@.-+ (a0é😀",
    "x.y",
    "a@b.c",
    "1.2.3",
    "256",
    "0255",
    CARD,
    "+1 555 0100",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
)
def test_base_spans_match_reference_regexes(text):
    assert find_base_spans(text) == reference_spans(text)


def test_long_repetitive_input_runs_in_linear_time():
    for fragment in ("a", "1", "1 ", "@", "a@", "+1", "1.", "_", "(1 "):
        find_mentions(fragment * 100_000 + " 7")


def test_job_hashes_base_spans_and_adds_no_spans_without_evidence(spark, large_folder):
    expected = []
    for doc_id, text in run_sql("SELECT doc_id, text FROM documents", large_folder):
        spans = reference_spans(text) if re.search("[0-9@]", text) else []
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sorted_rows(queries.personal_data(spark, large_folder)) == sorted_rows(
        expected
    )


def bootstrap_identifiers(spark, texts, **options):
    result = find_pii(documents(spark, list(enumerate(texts))), **options)
    spans = (
        (row.doc_id, span) for row in result.documents.collect() for span in row.spans
    )
    return (
        sorted(texts[n][s.start : s.end] for n, s in spans if s.kind == "identifier"),
        result,
    )


def test_bootstrap_learns_new_patterns_from_discovered_identifiers(spark):
    handles = [f"user{n}(at)example.org" for n in range(20)]
    texts = [
        *(f"Please write to user{n}@example.org today." for n in range(200)),
        *(f"Please write to {handle}, thanks." for handle in handles),
        *(f"Forum login: {handle}" for handle in handles),
        "Forum login: night_owl77.",
        *(f"Serial number SN{n:06} shipped." for n in range(50)),
    ]
    assert bootstrap_identifiers(spark, texts, iterations=1)[0] == sorted(handles * 2)
    values, result = bootstrap_identifiers(spark, texts)
    assert values == sorted([*handles * 2, "night_owl77"])
    patterns = sorted_rows(result.patterns.drop("confidence"))
    assert {("write to _", "email"), ("login _", "email")} <= set(patterns)


def reference_bootstrap(texts):
    """Return the confidence of each accepted pattern and instance, assuming all seeds are emails."""
    mentions = [mention for text in set(texts) for mention in find_mentions(text)]
    values_by_pattern = defaultdict(set)
    n_mentions = Counter(mention[3] for mention in mentions)
    for *_, value, mention_patterns in mentions:
        for pattern in mention_patterns:
            values_by_pattern[pattern].add(value)
    instances = {value: 1.0 for kind, _, _, value, _ in mentions if kind == "email"}
    prev_count = 0
    while len(instances) > prev_count:
        prev_count, patterns, confidences_by_value = (
            len(instances),
            {},
            defaultdict(list),
        )
        for pattern, values in values_by_pattern.items():
            hits = sum(instances.get(value, 0) for value in values)
            size = len(values)
            wilson_lower_bound = (
                hits + 2 - 2 * math.sqrt(hits * (1 - hits / size) + 1)
            ) / (size + 4)
            patterns |= (
                {pattern: wilson_lower_bound} if wilson_lower_bound >= 0.5 else {}
            )
        for *_, value, mention_patterns in mentions:
            confidences_by_value[value] += sorted(
                patterns[p] for p in mention_patterns if p in patterns
            )[-1:]
        for value, confidences in confidences_by_value.items():
            if len(confidences) >= n_mentions[value] / 4:
                instances[value] = max(
                    instances.get(value, 0), sum(confidences) / len(confidences)
                )
    return patterns, instances


def test_bootstrap_converges_on_long_pattern_chain(spark):
    cues = "mail forum chat game shop bank".split()
    texts = [f"{cue} user{n}@example.org" for cue in cues for n in range(100)]
    for step in range(5):
        texts += [
            f"{cue} name{step}_{n}" for cue in cues[step : step + 2] for n in range(50)
        ]
    expected_patterns, expected_instances = reference_bootstrap(texts)
    assert "name4_0" in expected_instances
    result = bootstrap_identifiers(spark, texts)[1]
    assert (
        result.converged
        and not bootstrap_identifiers(spark, texts, iterations=2)[1].converged
    )
    assert dict(sorted_rows(result.patterns.drop("kind"))) == pytest.approx(
        expected_patterns
    )
    assert dict(sorted_rows(result.instances.drop("kind"))) == pytest.approx(
        expected_instances
    )


def test_single_pattern_match_does_not_flag_common_value(spark):
    texts = [f"Please write to user{n}@example.org today." for n in range(200)]
    texts += [
        "Please write to python3 today.",
        *(f"Run python3 on day {n}." for n in range(50)),
    ]
    assert bootstrap_identifiers(spark, texts)[0] == []


def test_detects_short_seed_identifier(spark):
    seeds = spark.createDataFrame(
        [("K9", "customer"), ("", "customer")], ["value", "kind"]
    )
    assert bootstrap_identifiers(spark, ["ask k9, not k8"], more_seeds=seeds)[0] == [
        "k9"
    ]


def test_seed_access_tokens_recover_held_out_tokens_without_false_positives(
    spark, large_folder
):
    texts = dict(run_sql("SELECT doc_id, text FROM documents", large_folder))
    tokens = sorted(
        set(re.findall(r'token = "([0-9a-f]{40})"', " ".join(texts.values())))
    )
    seed_rows = [(token.upper(), "secret") for n, token in enumerate(tokens) if n % 4]
    seeds = spark.createDataFrame(
        [*seed_rows, (None, "secret"), ("x", None)], ["value", "kind"]
    )
    docs = queries.read_table(spark, large_folder, "documents")
    result = find_pii(docs, more_seeds=seeds)
    assert len(tokens) > len(seed_rows) > 50
    patterns = dict(sorted_rows(result.patterns.select("pattern", "kind")))
    assert patterns["token _"] == "secret" and all(
        "token _" in pattern for pattern in patterns
    )
    values = {
        texts[row.doc_id][span.start : span.end].lower()
        for row in result.documents.collect()
        for span in row.spans
        if span.kind == "identifier"
    }
    assert values >= set(tokens) and all(
        re.fullmatch("[0-9a-f]{40}", value) for value in values
    )


def test_redact_replaces_only_pii_spans(spark):
    expected_by_input = {
        "😀 a@example.org, or 10.0.0.1": "😀 <email>, or <ip>",
        f"{CARD}: é": "<card>: é",
        "(me@10.0.0.1.example.org)": "(<email>)",
    }
    docs = documents(
        spark,
        [*edge_case_rows(), *[(None, text, "a") for text in expected_by_input] * 2],
    )
    redacted = redact(docs, find_pii(docs))
    assert redacted.columns == docs.columns
    expected = [
        *edge_case_rows(),
        *[(None, text, "a") for text in expected_by_input.values()] * 2,
    ]
    assert sorted_rows(redacted.select("doc_id", "text", "source")) == sorted_rows(
        expected
    )


def test_duplicate_passages_count_once_as_evidence(spark):
    assert (
        bootstrap_identifiers(
            spark, ["write to a@example.org"] * 300 + ["write to part-123456"]
        )[0]
        == []
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*edge_case_rows(), *[(None, "😀 a@example.org")] * 2, (907, "10.0.0.1")]
    actual = find_pii(documents(spark, rows)).documents.collect()
    expected = [
        (row[0], reference_spans(row[1]) if len(row) == 2 else []) for row in rows
    ]
    assert sorted_rows(
        (row.doc_id, list(map(tuple, row.spans))) for row in actual
    ) == sorted_rows(expected)
    empty_result = find_pii(documents(spark, []))
    assert (
        empty_result.documents.count()
        == redact(documents(spark, []), empty_result).count()
        == 0
    )
