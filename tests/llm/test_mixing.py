import math
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from lastro.llm import mixing, queries
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_rows,
    random_text,
    run_sql,
    words,
)


def reference_capped_targets(sizes, weights, epochs=3):
    """Compute per-source token targets, redistributing the excess until none exceeds its epoch cap."""
    capped = {}
    while True:
        uncapped = [
            source for source in sizes if source not in capped and weights.get(source)
        ]
        remaining, total_weight = sum(sizes.values()) - sum(capped.values()), sum(
            map(weights.get, uncapped)
        )
        targets = {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        newly_capped = {
            s: epochs * sizes[s] for s in uncapped if targets[s] > epochs * sizes[s]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0) | targets | capped
        capped |= newly_capped


def assert_sequential_mix(actual, rows, tolerance):
    sizes, sampled_tokens = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_capped_targets(
        sizes, dict(zip(sorted_sources, cycle((5, 2, 1))))
    )
    assert sorted_rows((r.doc_id, r.size) for r in actual) == sorted_rows(
        (r[0], len(words(r[1]))) for r in rows
    )
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_tokens[row.source] += row.taken
    assert dict(sampled_tokens) == pytest.approx(targets, rel=tolerance)
    partial_doc_counts = Counter(
        row.source for row in actual if row.size and row.taken % row.size
    )
    assert max(partial_doc_counts.values(), default=0) <= 2


def test_job_meets_targets_and_is_deterministic(spark, sample_folder, settings):
    mixed_df = queries.source_mix(spark, sample_folder)
    actual = mixed_df.collect()
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )
    rows = run_sql("SELECT doc_id, text, source FROM documents", sample_folder)
    assert_sequential_mix(actual, rows, 0.005)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sorted_rows(queries.source_mix(spark, sample_folder)) == sorted_rows(actual)


def test_edge_case_rows_and_small_sources_are_capped_at_three_epochs(
    spark, many_partitions
):
    rows = [
        *edge_case_rows(),
        (1, None, "wordless"),
        *((n, random_text(n, 50), "d") for n in range(2, 500)),
    ]
    docs = documents(spark, rows)
    mix = queries.mix_with_cyclic_weights(docs)
    assert_sequential_mix(mix.documents.collect(), rows, 0.005)
    sampled_df = mixing.sample_documents(docs, mix)
    assert sampled_df.columns == docs.columns
    copy_counts = dict(sampled_df.groupBy("doc_id").count().collect())
    assert (copy_counts[907], copy_counts[908], copy_counts[None]) == (6, 3, 3)
    assert not {1, 901, 902, 903} & copy_counts.keys()


def test_shard_quotas_match_sainte_lague_apportionment(spark, many_partitions):
    weights = {"a": 7.31, "b": 2.17, "c": 1.03}
    sizes = mixing.measure_documents(
        documents(spark, [(n, random_text(n, 40), "abcd"[n % 4]) for n in range(600)])
    )
    weights_df = spark.createDataFrame(
        [*weights.items(), ("d", -1.0), ("e", 9.0)], ["source", "weight"]
    )
    mix = mixing.mix_sources(
        sizes, weights_df, mixing.MixConfig(block_tokens=8, shards=5, seed=3)
    )
    assert mix.block_tokens == 8

    blocks_per_source = Counter()
    quotas = Counter()
    num_blocks = 600 * 40 // 8
    for block_index in range(num_blocks):
        next_source = max(
            weights,
            key=lambda source: weights[source] / (2 * blocks_per_source[source] + 1),
        )
        blocks_per_source[next_source] += 1
        quotas[block_index * 5 // num_blocks, next_source] += 1
    assert sorted_rows(mix.quotas) == sorted_rows(
        (*key, blocks) for key, blocks in quotas.items()
    )

    spans = mix.spans.collect()
    tokens_per_block = Counter(
        span.seat for span in spans for _ in range(span.start, span.end)
    )
    assert tokens_per_block == dict.fromkeys(range(num_blocks), 8)
    token_counts = Counter(
        (s.source, s.doc_id, token) for s in spans for token in range(s.start, s.end)
    )
    for (source, *_), count in token_counts.items():
        assert count <= math.ceil(blocks_per_source[source] * 8 / 6000)


def test_tiny_weight_does_not_change_block_size(spark):
    sources = ["a", "b", "tiny"]
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.lit("x").alias("text"),
        F.get(F.lit(sources), F.expr("int(id % 3)")).alias("source"),
    )
    weights_df = spark.createDataFrame(
        list(zip(sources, (2.0, 1.0, 1e-7))), ["source", "weight"]
    )
    mix = mixing.mix_sources(
        mixing.measure_documents(docs, F.col("doc_id") * 1_000_000), weights_df
    )
    totals = mix.documents.groupBy("source", "target").agg(F.sum("taken")).collect()
    assert mix.block_tokens == 1024 and len(totals) == 3
    assert all(
        taken % 1024 == 0 and abs(taken - target) < 1024 for _, target, taken in totals
    )


def test_reallocates_blocks_from_exhausted_sources(spark):
    rows = [(n, random_text(n, 300 + n), f"s{n:02}") for n in range(20)] + [
        (99, random_text(9, 20_000), "z")
    ]
    weights_df = spark.createDataFrame(
        [(r[2], 1e-3 if r[0] == 99 else 1.0) for r in rows]
    )
    config = mixing.MixConfig(share=0.72, block_tokens=10, shards=3)
    sizes = mixing.measure_documents(documents(spark, rows))
    mix = mixing.mix_sources(sizes, weights_df.toDF("source", "weight"), config)
    actual = mix.documents.collect()
    assert all(row.taken == 3 * row.size for row in actual if row.source != "z")
    span_tokens_by_doc = dict(
        mix.spans.groupBy("doc_id").agg(F.expr("sum(end - start)")).collect()
    )
    assert span_tokens_by_doc == {row.doc_id: row.taken for row in actual}
    assert all(abs(row.taken - row.target) <= 10 for row in actual)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_samples_no_tokens(spark, rows):
    mix = queries.mix_with_cyclic_weights(documents(spark, rows))
    assert sorted_rows(mix.documents.select("target", "taken")) == [(0.0, 0)] * len(
        rows
    )
