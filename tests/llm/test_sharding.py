import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lastro.llm import queries
from lastro.llm.rows import document_key, add_row_index
from lastro.llm.sharding import Permutation, assign_shards, sort_by_shard
from tests.llm.corpus import sorted_rows, documents, edge_case_rows, run_sql


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 64, 65, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=-7)
    positions = permutation.forward(range(size))
    assert sorted(positions) == list(range(size))
    assert list(permutation.backward(positions)) == list(range(size))


def reference_position(index: int, size: int, seed: int = 0) -> int:
    """Permute one index with an eight-round SplitMix64 Feistel network, cycle-walking until it is below `size`."""

    def splitmix64(value: int) -> int:
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    modulus = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    left, right = divmod(index, modulus)
    for round_index in range(8):
        left, right = (
            right,
            left
            ^ splitmix64(right + splitmix64(splitmix64(seed) + round_index)) % modulus,
        )
    position = right * modulus + left
    return position if position < size else reference_position(position, size, seed)


@pytest.mark.parametrize("size, seed", [(1, 0), (17, -7), (1000, 3), (10**13, 2**40)])
def test_permutation_matches_scalar_feistel_reference(size, seed):
    indices = range(0, size, -(-size // 200))
    expected = [reference_position(index, size, seed) for index in indices]
    assert Permutation(size, seed).forward(indices).tolist() == expected


def test_permutation_decorrelates_adjacent_indices_and_depends_on_seed():
    indices = np.arange(20_000)
    first, second = (Permutation(10**13, seed).forward(indices) for seed in (0, 1))
    assert list(Permutation(10**13).backward(first)) == list(indices)
    for other in (indices, second, np.roll(first, 1)):
        assert abs(np.corrcoef(first, other)[0, 1]) < 0.03
    with pytest.raises(ValueError):
        Permutation(5).forward([5])


def test_job_assigns_shard_and_slot_from_permuted_row_index(
    spark, sample_folder, many_partitions
):
    rows = run_sql(
        "SELECT doc_id, encode(text) FROM documents ORDER BY doc_id", sample_folder
    )
    positions = [reference_position(index, len(rows)) for index in range(len(rows))]
    assert sorted_rows(queries.shard_assignment(spark, sample_folder)) == sorted_rows(
        (
            doc_id,
            len(text) + 8,
            zlib.crc32(text),
            "rows",
            position % 24,
            position // 24,
            None,
        )
        for (doc_id, text), position in zip(rows, positions)
    )


def test_edge_case_and_duplicate_rows_get_unique_deterministic_slots(
    spark, many_partitions
):
    docs = documents(spark, [*edge_case_rows(), *[(5, "again", "a")] * 40])
    docs = docs.withColumns(
        {"Slot": F.lit("old"), "a.b": F.create_map(F.lit(1), F.lit(2))}
    )
    assigned = assign_shards(docs, [document_key()], 4, seed=1)
    shard_slots = [(row.shard, row.slot) for row in sort_by_shard(assigned).collect()]
    assert shard_slots == sorted(
        (position % 4, position // 4) for position in range(51)
    )
    assert sorted_rows(assigned.drop("shard", "slot")) == sorted_rows(docs.drop("slot"))
    assert sorted_rows(
        assign_shards(docs.coalesce(1), [document_key()], 4, seed=1)
    ) == sorted_rows(assigned)


def test_add_row_index_spreads_skewed_key_across_partitions(spark, many_partitions):
    skewed_df = spark.range(0, 8000, numPartitions=8).select(F.lit(1).alias("same"))
    indexed_df, count = add_row_index(skewed_df, ["same"], "n")
    actual = indexed_df.select("n", F.spark_partition_id()).collect()
    assert sorted(n for n, _ in actual) == list(range(count))
    assert max(Counter(partition for _, partition in actual).values()) <= 3000


def test_empty_input_returns_no_assignments(spark):
    assert assign_shards(documents(spark, []), ["doc_id"], 3).count() == 0
