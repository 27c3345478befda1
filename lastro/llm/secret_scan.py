"""Secret scanning with regex rules and a conditional random field (CRF).

The CRF assigns each token a BIO tag (begin, inside or outside a secret) based on its shape, the
surrounding words and the file type. It is trained on a bounded sample and its size is independent
of the corpus, so a scan is a single pass over the texts with no shuffle.
"""

import random
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lastro.folders import Scratch, materialize
from lastro.llm.arrays import slice_by_size, run_start_mask, slice_by_text_bytes
from lastro.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainModel, fit_crf, viterbi
from lastro.llm.mentions import replace_spans
from lastro.llm.rows import text_bytes
from lastro.llm.secret_examples import generate_example_segments
from lastro.llm.secret_features import NUM_FEATURES, Tokens, tokenize

BASE_KINDS = ("assign", "access", "hex")
# Span kind for secrets predicted by the CRF.
TAGGED = "tagged"
KINDS = (*BASE_KINDS, TAGGED)

_ASSIGNMENT_RE = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_KEY_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
_LONG_TOKEN_RE = re.compile(r"[A-Za-z0-9]{16,}")

_PASSAGE_CHARS = 800
_WINDOW_TOKENS = 12
# Characters tagged per batch, and characters of context on each side of a section.
_AT_ONCE, _MARGIN = 1 << 18, 1 << 12

_RANGE_FIELDS = {"start": pa.int64(), "end": pa.int64()}
_EXAMPLE_TYPE = pa.struct(
    {"text": pa.string(), "secrets": pa.list_(pa.struct(_RANGE_FIELDS))}
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), **_RANGE_FIELDS, "value_start": pa.int64()})
)
_SCAN_RESULT_TYPE = pa.struct({"spans": _SPANS_TYPE, "n_tagged": pa.int64()})
_WINDOWS_SCHEMA = "stratum long, tags binary, features binary"

# (kind, start, end, value_start), where value_start is the offset of the secret value itself.
Span = tuple[str, int, int, int]


def base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost regex matches of sufficient length, sorted by start, then kind.

    An assignment's span covers the whole match, including the name.
    """
    assignments = _ASSIGNMENT_RE.finditer(text) if "=" in text or ":" in text else ()
    spans = [
        ("assign", *m.span(), m.start(1))
        for m in assignments
        if len(m[1]) >= _MIN_ASSIGNED_VALUE_LENGTH
    ]
    for kind, pattern in _KEY_PATTERNS.items():
        spans += [
            (kind, *match.span(), match.start()) for match in pattern.finditer(text)
        ]
    return sorted(spans, key=_span_sort_key)


def generate_weak_labels(
    docs: DataFrame, examples: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate roughly ``examples`` rows for ``train_tagger`` from passages of sampled texts.

    Base span values and injected synthetic credentials are labeled as secrets. Texts are
    deduplicated, null is treated as empty text, and an empty table produces no examples.
    """
    texts = docs.select(text_bytes().alias("text"))
    texts = texts.withColumn("lot", _hash_fraction(F.lit(seed), "text"))
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.keep(
            texts.where(F.col("lot") * docs.count() <= examples).distinct()
        )
        if not (sample_size := sample.count()):
            sample, sample_size = (
                texts.limit(1).selectExpr("X'' AS text", f"{seed} AS lot"),
                1,
            )
        examples_per_text = max(1, round(examples / sample_size))

        def generate_examples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = zip(
                    _decode_texts(batch["text"]),
                    map(random.Random, batch["lot"].to_pylist()),
                )
                generated = [
                    _build_training_example(text, rng)
                    for text, rng in rows
                    for _ in range(examples_per_text)
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(generated, _EXAMPLE_TYPE)
                )

        return materialize(
            sample.mapInArrow(generate_examples, from_arrow_type(_EXAMPLE_TYPE))
        )


def train_tagger(
    labeled_df: DataFrame,
    sample_tokens: int = 120_000,
    penalty: float = 0.5,
    rarity: float = 10,
) -> ChainModel:
    """Train the CRF on ``text`` and its ``secrets``, each with a start and end in code points.

    Executors split the texts into short windows in three strata: containing a secret, containing
    other unusual tokens, or plain. The CRF is fitted on a hash-based stratified sample of up to
    about ``sample_tokens`` tokens, one third per stratum. Secrets are assumed to be ``rarity``
    times less frequent at inference time than in that sample.

    Null texts and lists are treated as empty, secrets with a null offset are ignored, and rows are
    deduplicated. If there are no tokens, the returned model tags nothing.
    """
    spans = F.transform("secrets", lambda span: F.array(span["start"], span["end"]))
    training_df = labeled_df.select(
        text_bytes().alias("text"), spans.cast("array<array<long>>").alias("at")
    )
    with Scratch(labeled_df.sparkSession) as scratch:
        windows = scratch.keep(
            training_df.mapInArrow(_build_training_windows, _WINDOWS_SCHEMA).distinct()
        )
        stratum_sizes = dict(
            windows.groupBy("stratum").agg(F.sum(F.length("tags"))).collect()
        )
        stratum_size = F.get(
            F.lit([float(stratum_sizes.get(stratum, 0)) for stratum in range(3)]),
            "stratum",
        )
        sample = windows.where(
            _hash_fraction("features") * stratum_size <= sample_tokens / 3
        ).toArrow()
    if not len(sample):
        return ChainModel(
            np.zeros((2, NUM_FEATURES), np.float32), np.diag([1.0, 0.0, 0.0])
        )

    sample = sample.sort_by([("features", "ascending"), ("tags", "ascending")])
    tags = np.frombuffer(b"".join(sample["tags"].to_pylist()), np.int8)
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.int32)
    is_seq_start = run_start_mask(
        np.repeat(np.arange(len(sample)), pc.binary_length(sample["tags"]))
    )
    model = fit_crf(
        features.reshape(len(tags), -1).T, tags, is_seq_start, NUM_FEATURES, penalty
    )
    return model.rarer(rarity)


def find_secrets(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Return doc_id, base_spans, spans (a superset of base_spans) and n_tagged for each row.

    A span has a kind, a start, an exclusive end and a value_start where the secret itself begins,
    with offsets in code points. ``n_tagged`` counts all CRF predictions; those not covered by a
    base span are added with kind "tagged". Spans are sorted by start, then in ``KINDS`` order.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and rows
    with null IDs each get a result, other columns are ignored, and an empty table returns no rows.
    """
    scan_result = _scan(
        docs, model, lambda text, spans, n_tagged: (spans, n_tagged), _SCAN_RESULT_TYPE
    )
    scanned = docs.select("doc_id", scan_result.alias("found")).select(
        "doc_id", "found.*"
    )
    base_spans_col = F.filter("spans", lambda span: span["kind"] != TAGGED).alias(
        "base_spans"
    )
    return scanned.select("doc_id", base_spans_col, "spans", "n_tagged")


def redact_secrets(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Replace each secret's value with ``<secret>``, leaving everything else unchanged."""

    def redact_text(text: str, spans: list[Span], n_tagged: int) -> str | None:
        value_ranges = sorted((start, end) for _, _, end, start in spans)
        redactions = [
            {"kind": "secret", "start": start, "end": end}
            for start, end in value_ranges
        ]
        return replace_spans(text, redactions) if redactions else None

    return docs.withColumn(
        "text", F.coalesce(_scan(docs, model, redact_text, pa.string()), "text")
    )


def predict_secret_spans(texts: list[str], model: ChainModel) -> list[list[Span]]:
    """Return the spans that the CRF tags as secrets in each text.

    Texts are tagged in sections of bounded length, each with a margin of surrounding context.
    Overlapping predictions from adjacent sections are merged.
    """
    sections = [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(0, len(text), _AT_ONCE)
    ]
    section_sizes = np.array(
        [min(len(texts[i]) - offset, _AT_ONCE) for i, offset in sections]
    )
    spans = [[] for _ in texts]
    for batch in (
        sections[batch_slice] for batch_slice in slice_by_size(section_sizes, _AT_ONCE)
    ):
        section_texts = [
            texts[i][max(offset - _MARGIN, 0) : offset + _AT_ONCE + _MARGIN]
            for i, offset in batch
        ]
        for section_idx, *bounds in _decode_secret_spans(section_texts, model).tolist():
            i, offset = batch[section_idx]
            start, end = (position + max(offset - _MARGIN, 0) for position in bounds)
            if offset < end and start < offset + _AT_ONCE:
                while spans[i] and start < spans[i][-1][2]:
                    _, prev_start, prev_end, _ = spans[i].pop()
                    start = min(start, prev_start)
                    end = max(end, prev_end)
                spans[i].append((TAGGED, start, end, start))
    return spans


def _decode_secret_spans(texts: list[str], model: ChainModel) -> np.ndarray:
    """Run Viterbi decoding and return a (text index, start, end) row for each predicted secret."""
    tokens = tokenize(texts)
    is_seq_start = run_start_mask(tokens.texts)
    tags = viterbi(model.scores(tokens.features), model.transitions, is_seq_start)
    is_continuation = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE) & ~is_seq_start
    is_first, is_last = (
        (tags != OUTSIDE) & ~mask
        for mask in (is_continuation, np.roll(is_continuation, -1))
    )
    return np.column_stack(
        [tokens.texts[is_first], tokens.starts[is_first], tokens.ends[is_last]]
    )


def _scan(
    docs: DataFrame, model: ChainModel, report: Callable, return_type: pa.DataType
) -> Column:
    """Build a column that scans each text and returns ``report(text, spans, n_tagged)``."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.transitions)
    )

    @F.arrow_udf(from_arrow_type(return_type))
    def scan(batch: pa.Array) -> pa.Array:
        results = []
        for batch_slice in slice_by_text_bytes(batch, _AT_ONCE):
            texts = _decode_texts(batch[batch_slice])
            for text, tagged in zip(
                texts, predict_secret_spans(texts, ChainModel(*broadcast_model.value))
            ):
                results.append(
                    report(text, _merge_spans(base_spans(text), tagged), len(tagged))
                )
        return pa.array(results, return_type)

    return scan(text_bytes())


def _merge_spans(base: list[Span], tagged: list[Span]) -> list[Span]:
    starts = [span[1] for span in base]
    max_ends = [0, *accumulate((span[2] for span in base), max)]
    uncovered = (
        span for span in tagged if max_ends[bisect_right(starts, span[1])] < span[2]
    )
    return sorted([*base, *uncovered], key=_span_sort_key)


def _build_training_example(
    source: str, rng: random.Random
) -> tuple[str, list[tuple[int, int]]]:
    """Build a labeled passage from a text, dropping long tokens that may be unlabeled secrets."""

    def drop_if_ambiguous(match: re.Match) -> str:
        return (
            match[0]
            if match[0].isalpha() or match[0].isdigit() or base_spans(match[0])
            else ""
        )

    length = rng.randint(0, _PASSAGE_CHARS)
    offset = rng.randint(0, max(len(source) - _PASSAGE_CHARS, 0))
    passage = _LONG_TOKEN_RE.sub(drop_if_ambiguous, source[offset : offset + length])
    text, secrets = "", []
    for segment, is_secret in generate_example_segments(passage, rng):
        segment_spans = (
            [(0, len(segment))]
            if is_secret
            else [(start, end) for _, _, end, start in base_spans(segment)]
        )
        secrets += [
            (len(text) + start, len(text) + end) for start, end in segment_spans
        ]
        text += segment
    return text, secrets


def _build_training_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split labeled texts into windows of tags and features, only between ``OUTSIDE`` tokens."""
    for batch in batches:
        for batch_slice in slice_by_text_bytes(batch["text"], _AT_ONCE):
            tokens = tokenize(_decode_texts(batch["text"][batch_slice]))
            tags = _tag_tokens(tokens, batch["at"][batch_slice].to_pylist())
            positions = np.arange(len(tags)) - np.searchsorted(
                tokens.texts, tokens.texts
            )
            can_split = (tags == OUTSIDE) & (np.roll(tags, 1) == OUTSIDE)
            starts = np.flatnonzero(
                (positions == 0) | (can_split & (positions % _WINDOW_TOKENS == 0))
            )
            windows = list(map(slice, starts, [*starts[1:], len(tags)]))
            strata = np.maximum.reduceat(
                np.where(tags == OUTSIDE, ~tokens.plain, 2), starts
            )
            token_arrays = tags, tokens.features.T.astype(np.int32)
            serialized = (
                [values[window].tobytes() for window in windows]
                for values in token_arrays
            )
            columns = [
                strata,
                *(pa.array(values, pa.binary()) for values in serialized),
            ]
            yield pa.record_batch(columns, ["stratum", "tags", "features"])


def _tag_tokens(tokens: Tokens, secrets: list[list | None]) -> np.ndarray:
    """Convert each text's secret (start, end) offsets to per-token BIO tags."""
    tags = np.zeros(len(tokens.texts), np.int8)
    text_bounds = np.searchsorted(tokens.texts, np.arange(len(secrets) + 1))
    for low, high, spans in zip(text_bounds, text_bounds[1:], secrets):
        for start, end in sorted(
            (span for span in spans or () if None not in span), reverse=True
        ):
            first_token = low + np.searchsorted(tokens.ends[low:high], start, "right")
            span_tags = tags[
                first_token : low + np.searchsorted(tokens.starts[low:high], end)
            ]
            span_tags[:1], span_tags[1:] = BEGIN, INSIDE
    return tags


def _hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic value between 0 and 1."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])
