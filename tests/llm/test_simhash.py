import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lastro.llm import queries, simhash
from lastro.llm.anchors import HammingCode, assign_tiles, link_fingerprints
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_rows,
    random_text,
    run_sql,
    words,
)


def reference_fingerprint(text):
    tokens = words(text)
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(1 << bit for bit in range(64) if 2 * bits[:, bit].sum() > len(hashes))


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def all_pairs_components(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return connected_components(fingerprints, edges)


def reference_groups(rows):
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    components = all_pairs_components({fp for _, fp in fingerprints}, 3)
    ids_by_component = defaultdict(list)
    for doc_id, fp in fingerprints:
        ids_by_component[components[fp]] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, fp, min(ids_by_component[components[fp]], default=None))
        for doc_id, fp in fingerprints
    ]


def test_job_matches_all_pairs_reference(spark, sample_folder):
    expected = reference_groups(
        run_sql("SELECT doc_id, text FROM documents", sample_folder)
    )
    actual = queries.near_duplicates(spark, sample_folder)
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, f"{fp:016x}", min_id) for doc_id, fp, min_id in expected
    )


def test_within_two_returns_exactly_the_codewords_within_hamming_distance_two():
    code, all_words = HammingCode(7), np.arange(128)
    codewords = all_words[code.syndromes(all_words) == 0].tolist()
    distances = {
        (word, c): (word ^ c).bit_count() for word in range(128) for c in codewords
    }
    actual = [
        (*pair, is_nearest)
        for *pairs, is_nearest in code.within_two(all_words)
        for pair in zip(*pairs)
    ]
    assert sorted(actual) == [
        (*pair, distance <= 1) for pair, distance in distances.items() if distance <= 2
    ]
    assert sum(is_nearest for *_, is_nearest in actual) == 128


@pytest.mark.parametrize(
    "max_distance, tile_rows", [(1, 512), (3, 512), (3, 16), (6, 64)]
)
def test_components_match_all_pairs_with_skewed_anchors(
    spark, settings, max_distance, tile_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "777"})
    rng, fingerprints = random.Random(max_distance), set()
    for _ in range(400):
        fp = rng.getrandbits(64)
        flipped_bits = rng.sample(
            range(64), rng.randint(max_distance, max_distance + 1)
        )
        fingerprints |= {fp, fp ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints |= {rng.getrandbits(22) << 42 for _ in range(400)}
    fingerprints = {fp - 2**63 for fp in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, max_distance, tile_rows).collect()
    assert connected_components(fingerprints, edges) == all_pairs_components(
        fingerprints, max_distance
    )


@pytest.mark.parametrize("tile_rows, most_copies", [(100, 2), (25, 8)])
def test_skewed_anchor_splits_into_small_tiles_with_bounded_replication(
    spark, tile_rows, most_copies
):
    members = spark.range(1600).selectExpr(
        "7L anchor", "id fingerprint", "id % 16 = 0 at_home"
    )
    replicas = assign_tiles(members, tile_rows).toPandas()
    joined = replicas[replicas.asks].merge(replicas[replicas.offered], on="tile")
    pairs = sorted(zip(joined.fingerprint_x, joined.fingerprint_y))
    assert pairs == [
        (query, candidate) for query in range(0, 1600, 16) for candidate in range(1600)
    ]
    assert len(replicas) <= most_copies * 1600
    assert replicas.tile.value_counts().max() <= 3 * tile_rows


def test_deduplication_keeps_one_row_per_group(spark):
    original = random_text(1, 3000)
    edited = original.replace("a", "A").replace(" ", "\n")
    duplicates = [
        (n, original if n % 2 else f"{edited} w{n}", "a") for n in range(10, 40)
    ]
    rows = [*edge_case_rows(), *duplicates, (None, original, "a")]
    docs = documents(spark, rows)
    groups = simhash.find_near_duplicate_groups(docs).collect()
    assert sorted_rows(
        (i, fp % 2**64, min_id) for i, fp, min_id in groups
    ) == sorted_rows(reference_groups(rows))

    deduplicated_df = simhash.remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        row[:2]
        for row, group in zip(rows, reference_groups(rows))
        if row[0] == group[2]
    }
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == sorted_rows(
        expected
    )
    assert {10, 901, 907, None} <= dict(expected).keys() and 11 not in dict(expected)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).count() == 0
