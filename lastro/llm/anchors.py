"""Hamming-distance similarity join on 64-bit fingerprints using the anchor points algorithm.

Follows Afrati et al., "Fuzzy Joins Using MapReduce" (2012). The anchors are the codewords of a
covering code, so each bit string has a home (nearest) anchor within the covering radius. A string
is replicated to every anchor within that radius plus the distance threshold, which co-locates it
with each of its neighbours at that neighbour's home anchor.

Covering all 64 bits would require about ten thousand replicas per fingerprint. Instead, the
fingerprint is split into enough parts that two neighbours differ by at most one bit in at least one
part, and each part is covered by a Hamming code, which has radius 1. A distance of 3 needs two
parts, each with 2^26 anchors and 16 replicas.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.folders import materialize
from lastro.llm.arrays import slice_by_size, expand_ranges, run_start_mask
from lastro.operators.joins import lookup


@dataclass(frozen=True)
class HammingCode:
    """Hamming code of length 2^m - 1. The 1-based positions of a codeword's set bits XOR to 0."""

    length: int

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        """Return each word's syndrome: the bit position to flip to get a codeword, or 0 if none."""
        syndromes = np.zeros_like(words)
        for bit in range(self.length):
            syndromes ^= ((words >> bit) & 1) * (bit + 1)
        return syndromes

    def within_two(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield all codewords within Hamming distance 2 as (row indices, codewords, is_nearest).

        Flipping positions i and j gives a codeword if i XOR j equals the syndrome. Position 0
        means no flip.
        """
        flip_masks = np.array([0, *(1 << bit for bit in range(self.length))])
        syndromes = self.syndromes(words)
        for first in range(self.length + 1):
            second = syndromes ^ first
            indices = np.flatnonzero((second > first) | (first == 0))
            yield indices, words[indices] ^ flip_masks[first] ^ flip_masks[
                second[indices]
            ], first == 0


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges (a, b) spanning the connected components of the ``max_distance`` neighbour graph.

    The ``fingerprint`` column must contain distinct values. Each edge links two fingerprints in the
    same component; tasks emit a spanning forest rather than every matching pair. To limit skew, an
    anchor with more than ``tile_rows`` members is split into tiles that are compared independently.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    replicas = fingerprints.select("fingerprint").mapInArrow(
        lambda batches: _replicate_to_anchors(batches, parts=max_distance // 2 + 1),
        "anchor long, fingerprint long, at_home boolean",
    )
    tiled = assign_tiles(replicas, tile_rows).repartition("anchor", "tile")
    return tiled.sortWithinPartitions("anchor", "tile").mapInArrow(
        lambda batches: _compare_within_tiles(
            _align_batches_to_tiles(batches), max_distance
        ),
        "a long, b long",
    )


def _replicate_to_anchors(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    part_bits = 64 // parts
    # Use the longest code that fits in a part. Leftover bits are ignored until the comparison.
    code = HammingCode(2 ** ((part_bits + 1).bit_length() - 1) - 1)
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for part in range(parts):
            words = (fingerprints >> (part * part_bits)) & ((1 << code.length) - 1)
            for indices, codewords, is_nearest in code.within_two(words):
                yield pa.record_batch(
                    {
                        "anchor": codewords * parts + part,
                        "fingerprint": fingerprints[indices],
                        "at_home": np.full(len(indices), is_nearest),
                    }
                )


def assign_tiles(replicas: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each anchor's members to tiles as probes (``asks``), candidates (``offered``) or both.

    The tiles form a grid with one row per hash bucket of ``at_home`` members and one column per
    hash bucket of all members. Each member is a candidate in every tile of its column and, if
    ``at_home``, a probe in every tile of its row. Few members are ``at_home``, so the grid has few
    rows and most members need no further replication.
    """
    grid_sizes = replicas.groupBy("anchor").agg(
        F.greatest(F.ceil(F.count_if("at_home") / tile_rows), F.lit(1)).alias("height"),
        F.ceil(F.count("*") / tile_rows).alias("width"),
    )
    with_grid_size = lookup(
        replicas, materialize(grid_sizes.where("width > 1")), "anchor"
    )
    exploded = with_grid_size.fillna({"height": 1, "width": 1}).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), width) AS x",
        "pmod(xxhash64(fingerprint, anchor), height) AS y",
        "explode(sequence(IF(at_home, 1 - width, 0), height - 1)) AS step",
    )
    # Non-negative steps cover the member's grid column; negative steps cover the rest of its row.
    return exploded.selectExpr(
        "anchor",
        "IF(step < 0, y * width + pmod(x + step, width), step * width + x) AS tile",
        "fingerprint",
        "at_home AND (step < 0 OR step = y) AS asks",
        "step >= 0 AS offered",
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk sorted batches so that no tile spans a batch boundary."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        last_tile_start = int(np.flatnonzero(_tile_start_mask(combined)).max(initial=0))
        yield combined[:last_tile_start]
        carryover = [combined[last_tile_start:]]
    yield from carryover


def _tile_start_mask(batch: pa.RecordBatch) -> np.ndarray:
    return run_start_mask(batch["anchor"].to_numpy(), batch["tile"].to_numpy())


def _compare_within_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare probes with candidates in each tile and yield spanning forests of the matches."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        tile_ids = np.cumsum(_tile_start_mask(batch))
        is_probe, is_candidate = (
            batch[role].to_numpy(zero_copy_only=False) for role in ("asks", "offered")
        )
        probes = fingerprints[is_probe]
        candidates = fingerprints[is_candidate]
        starts = np.searchsorted(tile_ids[is_candidate], tile_ids[is_probe])
        sizes = (
            np.searchsorted(tile_ids[is_candidate], tile_ids[is_probe], side="right")
            - starts
        )
        for chunk in slice_by_size(sizes, 1 << 20):
            probe_indices, candidate_indices = expand_ranges(
                starts[chunk], sizes[chunk]
            )
            a = probes[chunk][probe_indices]
            b = candidates[candidate_indices]
            is_match = (a < b) & (
                np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            )
            if is_match.any():
                yield pa.record_batch(
                    _spanning_forest(a[is_match], b[is_match]), ["a", "b"]
                )


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Reduce the edges to one per non-root node, linking it to its component's smallest node."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return [nodes[roots[is_non_root]], nodes[is_non_root]]
