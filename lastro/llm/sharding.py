"""Sharding: a deterministic shuffle using a Feistel permutation of global row indices.

The permutation is never materialized. A row's shard and slot are computed from its index, the row
count and the seed, and a data loader can invert the permutation to find the row in a given slot.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.llm.rows import add_row_index, unused_column_name

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A seeded bijection on the integers in ``[0, size)``.

    A balanced Feistel network permutes a domain rounded up to the next even power of two.
    Out-of-range results are permuted again until they are in range, which takes fewer than four
    passes on average. This is cycle walking, from Black and Rogaway, "Ciphers with Arbitrary
    Finite Domains" (2002).
    """

    size: int
    seed: int = 0

    def forward(self, indices: Sequence[int] | np.ndarray) -> np.ndarray:
        """Map indices to their permuted positions."""
        return self._walk(indices, range(_FEISTEL_ROUNDS))

    def backward(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Map permuted positions back to their original indices."""
        return self._walk(positions, range(_FEISTEL_ROUNDS)[::-1])

    def _walk(self, indices: Sequence[int] | np.ndarray, rounds: range) -> np.ndarray:
        values = np.array(indices, np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must be below {self.size}")
        seed = _mix_bits(np.array([self.seed % 2**64], np.uint64))
        network = _build_feistel_network(
            _mix_bits(seed + np.array(rounds, np.uint64)), self.size
        )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = network(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, order_by: Sequence[Column | str], num_shards: int, seed: int = 0
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot`` (the row's position within its shard).

    Row n in ``order_by`` order maps to position p = ``Permutation(row_count, seed).forward(n)``,
    which is slot p // num_shards of shard p % num_shards. Slots are therefore contiguous, and shard
    sizes differ by at most one row. Nulls sort first. Tied rows, including duplicates, each get a
    distinct position; the result is deterministic up to the order of tied rows.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    pos_col = unused_column_name(df, "position")
    indexed_df, row_count = add_row_index(df, order_by, pos_col)
    permutation = Permutation(row_count, seed)

    @F.arrow_udf("long")
    def permute(indices: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(indices.to_numpy()))

    shard_cols = {
        "shard": (F.col(pos_col) % num_shards).cast("int"),
        "slot": F.expr(f"{pos_col} DIV {num_shards}"),
    }
    return (
        indexed_df.withColumn(pos_col, permute(pos_col))
        .withColumns(shard_cols)
        .drop(pos_col)
    )


def sort_by_shard(sharded_df: DataFrame) -> DataFrame:
    """Sort rows by shard and slot, ready for ``write.partitionBy("shard")``.

    Rows are range-partitioned, so a large shard is written as multiple consecutive files.
    """
    return sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def _build_feistel_network(
    round_keys: np.ndarray, size: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Feistel network wide enough for ``size``. Reversing the round keys inverts it."""
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1

    def network(values: np.ndarray) -> np.ndarray:
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (_mix_bits(right + key) & mask)
        return (right << half_bits) | left

    return network


def _mix_bits(values: np.ndarray) -> np.ndarray:
    # Constants from the SplitMix64 generator.
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
