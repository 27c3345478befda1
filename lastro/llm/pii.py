"""PII detection: rule-based spans, extended by bootstrapping from their context patterns.

The seeds are email addresses, IP addresses, card numbers and phone numbers, plus any identifiers
supplied by the caller. The surrounding words form patterns, which link the seeds to other
identifier-like tokens in a pattern-instance graph. As in Agichtein and Gravano's Snowball (2000),
confidence propagates from seeds to patterns, from high-confidence patterns to new instances, and
from those to further patterns.

The texts are scanned once. The graph has one edge per distinct (pattern, value) pair, so duplicate
passages count as evidence only once. The graph is never collected to the driver.
"""

from dataclasses import dataclass
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lastro.folders import materialize
from lastro.llm.mentions import (
    IDENTIFIER,
    MIN_CANDIDATE_LENGTH,
    find_mentions,
    replace_spans,
)
from lastro.llm.rows import document_key, unused_column_name, text_bytes
from lastro.operators.joins import lookup

_MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "instance": pa.string(),
            "patterns": pa.list_(pa.string()),
        }
    )
)
_WILSON_Z_SCORE = 2.0


@dataclass(frozen=True)
class PiiResult:
    """Detected PII spans, with the patterns and instances that support them.

    documents: key, doc_id, base_spans and spans (a superset of base_spans) for each input row. A
        span has a kind, a start and an exclusive end, in code points. Bootstrapped spans have kind
        "identifier".
    patterns: each accepted pattern, the seed kind it predicts, and its confidence.
    instances: each seed and discovered value, lowercased, with its kind and confidence.
    converged: whether the last iteration discovered no new instances.
    """

    documents: DataFrame
    patterns: DataFrame
    instances: DataFrame
    converged: bool


def find_pii(
    docs: DataFrame,
    iterations: int | None = None,
    min_confidence: float = 0.5,
    more_seeds: DataFrame | None = None,
    min_support: float = 0.25,
) -> PiiResult:
    """Find the base spans in each text and add identifiers discovered by high-confidence patterns.

    A pattern's confidence is a lower bound on the fraction of its distinct instances that belong to
    one kind, weighted by instance confidence. A candidate value is evaluated over all its mentions
    in distinct texts. If accepted patterns match at least a ``min_support`` fraction of them, the
    value is assigned their mean confidence and every occurrence is marked. Bootstrapping runs until
    convergence, unless ``iterations`` sets a limit.

    ``more_seeds`` lists known identifiers, such as customer numbers, by ``value`` and ``kind``;
    rows containing nulls are ignored. These seeds match case-insensitively and at any length, but
    must be tokens containing a digit, an underscore or an at sign. Discovered values must also be
    at least six characters long.

    Null and empty texts have no spans, and duplicate rows each get the same result.
    """
    if iterations is not None and iterations < 1:
        raise ValueError("iterations must be at least 1")
    min_length = MIN_CANDIDATE_LENGTH
    if more_seeds is not None:
        more_seeds = more_seeds.selectExpr(
            "lower(string(value)) AS value", "string(kind)"
        ).dropna()
        min_seed_length_df = more_seeds.where("value != ''").agg(
            F.min(F.length("value"))
        )
        min_length = min(min_length, min_seed_length_df.first()[0] or min_length)

    @F.arrow_udf(from_arrow_type(_MENTIONS_TYPE))
    def extract_mentions(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_mentions(_decode_text(text), min_length) for text in texts],
            _MENTIONS_TYPE,
        )

    doc_mentions = docs.select(
        document_key().alias("key"), extract_mentions(text_bytes()).alias("mentions")
    )
    doc_mentions = materialize(doc_mentions)
    mentions = doc_mentions.select("key", F.posexplode("mentions")).select(
        "key", "pos", "col.*"
    )
    is_base = F.col("kind") != IDENTIFIER
    seeds = mentions.where(is_base).select("instance", "kind")
    seeds = seeds if more_seeds is None else seeds.union(more_seeds)
    instances = _select_most_confident(seeds.withColumn("confidence", F.lit(1.0)))

    evidence = mentions.where(
        is_base | (F.col("end") - F.col("start") >= MIN_CANDIDATE_LENGTH)
    )
    edges = _build_pattern_edges(evidence, min_confidence)
    contexts = _count_contexts(evidence.where(~is_base))
    for _ in islice(count(), iterations):
        patterns = _select_confident_patterns(edges, instances, min_confidence)
        prev_count = instances.count()
        instances = _select_most_confident(
            instances.union(_discover_instances(contexts, patterns, min_support))
        )
        if converged := instances.count() == prev_count:
            break

    pii_mentions = lookup(
        mentions, instances.select("instance"), "instance", "left_semi"
    )
    pii_positions = pii_mentions.groupBy("key").agg(
        F.sort_array(F.collect_set("pos")).alias("chosen")
    )
    positions = F.coalesce("chosen", F.array().cast("array<int>"))
    spans = F.transform(
        positions,
        lambda position: F.get("mentions", position).dropFields("instance", "patterns"),
    )
    documents = lookup(doc_mentions, pii_positions, "key").select(
        "key", spans.alias("spans")
    )
    base_spans = F.filter("spans", lambda span: span["kind"] != IDENTIFIER).alias(
        "base_spans"
    )
    documents = documents.select("key", "key.doc_id", base_spans, "spans")
    return PiiResult(documents, patterns, instances, converged)


def redact(docs: DataFrame, pii_result: PiiResult) -> DataFrame:
    """Return all rows with each detected span replaced by its kind, such as ``<email>``.

    Overlapping spans are merged and take the kind of the first. Texts without spans (including
    null texts) and all other columns are unchanged.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans.to_pylist())
        return pa.array(
            [
                row_spans and replace_spans(_decode_text(text), row_spans)
                for text, row_spans in rows
            ],
            "utf8",
        )

    key_col = unused_column_name(docs, "key")
    spans_col = unused_column_name(docs, "spans")
    doc_spans = (
        pii_result.documents.where("size(spans) > 0").select("key", "spans").distinct()
    )
    joined = lookup(
        docs.withColumn(key_col, document_key()),
        doc_spans.toDF(key_col, spans_col),
        key_col,
    )
    redacted_text = redact_texts(
        F.when(F.isnotnull(spans_col), text_bytes()), spans_col
    )
    return joined.withColumn("text", F.coalesce(redacted_text, "text")).drop(
        key_col, spans_col
    )


def _decode_text(text: pa.BinaryScalar) -> str:
    return text.as_py().decode(errors="replace")


def _build_pattern_edges(mentions: DataFrame, min_confidence: float) -> DataFrame:
    """Return distinct (pattern, instance) pairs, with each pattern's instance count as ``size``.

    Prunes patterns that could not reach ``min_confidence`` even if all their instances were seeds.
    """
    edges = mentions.select(
        F.explode("patterns").alias("pattern"), "instance"
    ).distinct()
    pattern_sizes = edges.groupBy("pattern").agg(F.count("instance").alias("size"))
    pattern_sizes = pattern_sizes.where(
        _wilson_lower_bound(F.col("size"), F.col("size")) >= min_confidence
    )
    return materialize(lookup(edges, pattern_sizes, "pattern", "inner"))


def _count_contexts(mentions: DataFrame) -> DataFrame:
    """Count mentions per instance and pattern list, counting duplicate texts once."""
    deduplicated = mentions.select(
        "instance", "patterns", "key.text_hash", "pos"
    ).distinct()
    return materialize(
        deduplicated.groupBy("instance", "patterns").agg(F.count("*").alias("n"))
    )


def _select_confident_patterns(
    edges: DataFrame, instances: DataFrame, min_confidence: float
) -> DataFrame:
    confidence = _wilson_lower_bound(F.sum("confidence"), F.col("size")).alias(
        "confidence"
    )
    grouped = lookup(edges, instances, "instance", "inner").groupBy(
        "pattern", "size", "kind"
    )
    patterns = grouped.agg(confidence).where(F.col("confidence") >= min_confidence)
    return materialize(patterns.drop("size"))


def _discover_instances(
    contexts: DataFrame, patterns: DataFrame, min_support: float
) -> DataFrame:
    """Return instances that meet ``min_support``, scoring each mention by its best pattern."""
    exploded = contexts.withColumn("pattern", F.explode("patterns"))
    matched = (
        lookup(exploded, patterns, "pattern", "inner")
        .groupBy(contexts.columns)
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .groupBy("instance")
        .agg(
            F.expr("max(best).kind AS kind"),
            F.expr("sum(n * best.confidence) / sum(n) AS confidence"),
            F.sum("n").alias("n_announced"),
        )
    )
    candidates = matched.join(
        contexts.groupBy("instance").agg(F.sum("n").alias("n")), "instance"
    )
    supported = candidates.where(F.col("n_announced") >= min_support * F.col("n"))
    return supported.select("instance", "kind", "confidence")


def _select_most_confident(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy("instance").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return materialize(best.select("instance", "best.kind", "best.confidence"))


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for ``successes / trials``."""
    z_squared = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * F.sqrt(
        successes * (1 - successes / trials) + z_squared / 4
    )
    return (successes + z_squared / 2 - margin) / (trials + z_squared)
