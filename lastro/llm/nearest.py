"""Exact top-k maximum inner product search, implemented as a Voronoi kNN join.

The join follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce"
(2012). Queries and data are assigned to the cell of their nearest pivot. Per-cell statistics bound
the search radius of each cell's queries, and a data row is replicated only to the cell groups whose
results it could affect. Each group is scored by matrix multiplication, in blocks so that no task
receives an entire skewed cell.

Pruning requires a distance metric, so the data is mapped onto the unit sphere with an extra
coordinate and the queries are normalized to unit length. A higher inner product then means a
shorter distance. Scores are computed exactly from the original integers, however large.

To reduce shuffle size, vectors are serialized without padding in the narrowest integer type that
fits, and duplicate data vectors are dropped unless they could win the tie-break.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.folders import Scratch, materialize

# Well above the rounding error of a distance on the unit sphere.
_DISTANCE_TOLERANCE = 1e-5
# The first byte of a packed vector is the index of its dtype in this tuple.
_COMPONENT_DTYPES = ("i1", "<i2", "<i4", "<i8", "<f8")
_INT64_INFO = np.iinfo(np.int64)
_ROUTES_SCHEMA = (
    "cell long, group long, nearest double, query_blocks long, data_blocks long"
)
_SCORES_SCHEMA = "query_id long, id long, score long, overflow long"
_TASK_KEY = ("group", "query_block", "data_block")


@dataclass(frozen=True)
class _SphericalTransform:
    """Maps vectors to fixed-width points that preserve their spherical embedding's pivot distances.

    Pivots are zero beyond the first ``width`` components, so all remaining components can be
    collapsed into one coordinate.
    """

    width: int
    radius: float

    def lift(self, vectors: pa.Array, norms: pa.Array, as_query: bool) -> np.ndarray:
        norms = norms.to_numpy()[:, None]
        scale = np.maximum(norms, 1) if as_query else self.radius
        truncated = _truncate_vectors(vectors, self.width) / scale
        squared_norms = (norms / scale) ** 2
        tail_squared = squared_norms - (truncated**2).sum(axis=1, keepdims=True)
        extra_dim_squared = (1 - squared_norms) * (not as_query)
        return np.hstack(
            [truncated, *np.sqrt(np.maximum([extra_dim_squared, tail_squared], 0))]
        )


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x) as a double, or to null if that is not finite."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        # Doubles of larger magnitude are already integral.
        floored = F.when(F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double"))
        return floored.when(F.abs(scaled) < math.inf, scaled)

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int = 256,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` data rows with the highest inner product for each query.

    Both inputs have an integer ``id`` and a ``vector`` of integers, or of integral doubles as
    produced by ``quantize``. Returns query_id, rank (1-based), id and score. Ties are broken by the
    smaller id, and a query never matches its own id. Scores are exact at any magnitude, and the job
    fails only if a returned score overflows a long.

    Rows with a null id, vector or component are ignored. Shorter vectors, including empty ones, are
    treated as zero-padded, and a long vector adds no overhead to the others. Duplicate ids are
    deduplicated by keeping the smallest vector. ``pivots`` and ``block_rows`` affect only
    performance.
    """
    if min(k, pivots, block_rows) < 1:
        raise ValueError("k, pivots and block_rows must be at least 1")
    # Search for k + 1 neighbors, since one of them may be the query's own row.
    n_neighbors = k + 1
    with Scratch(data.sparkSession) as scratch:
        queries = scratch.keep(_filter_valid_vectors(queries))
        data = scratch.keep(
            _limit_duplicate_vectors(_filter_valid_vectors(data), n_neighbors)
        )
        transform, centres = _sample_pivots(data, pivots)
        queries = materialize(_assign_cells(queries, transform, centres, as_query=True))
        data = materialize(_assign_cells(data, transform, centres, as_query=False))

    query_routes, data_routes = _plan(queries, data, centres, n_neighbors, block_rows)
    # Both routing tables are safe to broadcast: they have at most one row per pair of pivots.
    queries = _replicate_to_blocks(
        queries.join(F.broadcast(query_routes), "cell"), "query", "data"
    )
    routed_data = data.join(F.broadcast(data_routes), "cell").where(
        "distance >= nearest"
    )
    blocks = queries.groupBy(*_TASK_KEY).cogroup(
        _replicate_to_blocks(routed_data, "data", "query").groupBy(*_TASK_KEY)
    )
    candidates = blocks.applyInArrow(
        lambda left, right: _find_top_k_candidates(left, right, k), _SCORES_SCHEMA
    )
    score_window = Window.partitionBy("query_id").orderBy(
        F.desc("overflow"), F.desc("score"), "id"
    )
    top_k = candidates.withColumn("rank", F.row_number().over(score_window)).where(
        F.col("rank") <= k
    )
    error_message = F.format_string(
        "the score of query %d and row %d exceeds a long", "query_id", "id"
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    return top_k.select("query_id", "rank", "id", score.alias("score"))


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Drop rows containing nulls, deduplicate by id and add each vector's L2 norm as ``length``."""
    is_floating = rows.schema["vector"].dataType.elementType.typeName() in (
        "float",
        "double",
    )
    vector = F.col("vector").cast("array<double>" if is_floating else "array<long>")
    rows = rows.select(F.col("id").cast("long"), vector)
    rows = rows.where(F.isnotnull("id") & ~F.exists("vector", F.isnull))
    norm = F.least(
        F.aggregate("vector", F.lit(0.0), F.hypot), F.lit(sys.float_info.max)
    )
    return (
        rows.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("length", norm)
    )


def _limit_duplicate_vectors(data: DataFrame, wanted: int) -> DataFrame:
    """Keep the ``wanted`` smallest ids per vector, since other duplicates always lose the tie-break.

    Each task applies the limit before the shuffle, so a frequent vector does not cause skew.
    """
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        data.withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= wanted)
        .drop("copy")
    )


def _sample_pivots(
    data: DataFrame, pivots: int
) -> tuple[_SphericalTransform, np.ndarray]:
    """Return the data's transform and hash-sampled pivots, truncated to their median dimension."""
    sample = (
        data.orderBy(F.xxhash64("id"))
        .limit(pivots)
        .select("vector", "length")
        .toArrow()
    )
    vectors, norms = (column.combine_chunks() for column in sample.columns)
    width = int(np.median(pc.list_value_length(vectors))) if len(sample) else 0
    transform = _SphericalTransform(
        max(width, 1), data.agg(F.max("length")).first()[0] or 1
    )
    centres = transform.lift(vectors, norms, False) if len(sample) else np.zeros((1, 3))
    centres[:, -1] = 0
    return transform, np.unique(centres, axis=0)


def _assign_cells(
    rows: DataFrame, transform: _SphericalTransform, centres: np.ndarray, as_query: bool
) -> DataFrame:
    """Return each id with its nearest pivot's ``cell`` and ``distance``, and its packed vector."""

    @F.arrow_udf("cell long, distance double, packed binary")
    def nearest_pivot(vectors: pa.Array, norms: pa.Array) -> pa.Array:
        distances = _pairwise_distances(
            transform.lift(vectors, norms, as_query), centres
        )
        fields = [
            distances.argmin(axis=1),
            distances.min(axis=1),
            _pack_vectors(vectors),
        ]
        return pa.StructArray.from_arrays(fields, ["cell", "distance", "packed"])

    return rows.withColumn("pivot", nearest_pivot("vector", "length")).select(
        "id", "pivot.*"
    )


def _plan(
    queries: DataFrame,
    data: DataFrame,
    centres: np.ndarray,
    wanted: int,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Build routing tables from query cells to their group and data cells to groups needing them.

    A data route's ``nearest`` is the minimum distance from its own pivot at which a row can affect
    the group's results.
    """
    query_counts, query_radii = _compute_cell_stats(queries, len(centres))
    data_counts, data_radii = _compute_cell_stats(data, len(centres))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    closest = data.select("cell", "distance", rank.alias("rank")).where(
        F.col("rank") <= wanted
    )
    closest = closest.toArrow()

    pivot_distances = _pairwise_distances(centres, centres)
    upper_bounds = np.sort(
        pivot_distances[:, closest["cell"].to_numpy()] + closest["distance"].to_numpy(),
        axis=1,
    )
    search_radii = query_radii + (
        upper_bounds[:, wanted - 1] if len(closest) >= wanted else np.inf
    )
    lower_bounds = (
        pivot_distances - (query_radii + search_radii + _DISTANCE_TOLERANCE)[:, None]
    )

    query_routes, data_routes = [], []
    for group, query_cells in enumerate(
        _group_cells(pivot_distances, query_counts, block_rows)
    ):
        group_bounds = lower_bounds[query_cells].min(axis=0)
        data_cells = np.flatnonzero(
            (data_counts > 0) & (data_radii >= group_bounds)
        ).tolist()
        row_counts = query_counts[query_cells].sum(), data_counts[data_cells].sum()
        block_counts = [max(1, math.ceil(n_rows / block_rows)) for n_rows in row_counts]
        query_routes += [(cell, group, 0.0, *block_counts) for cell in query_cells]
        data_routes += [
            (cell, group, float(group_bounds[cell]), *block_counts)
            for cell in data_cells
        ]
    spark = data.sparkSession
    return spark.createDataFrame(query_routes, _ROUTES_SCHEMA), spark.createDataFrame(
        data_routes, _ROUTES_SCHEMA
    )


def _compute_cell_stats(rows: DataFrame, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's row count and radius (the maximum distance from its pivot)."""
    counts = np.zeros(n_cells, np.int64)
    radii = np.zeros(n_cells)
    for cell, count, radius in (
        rows.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _group_cells(
    apart: np.ndarray, query_counts: np.ndarray, block_rows: int
) -> list[list[int]]:
    """Greedily pack neighboring query cells, which need similar data, into block-sized groups."""
    groups = []
    remaining = np.flatnonzero(query_counts)
    while len(remaining):
        remaining = remaining[np.argsort(apart[remaining[0], remaining], kind="stable")]
        group_size = max(
            1,
            np.searchsorted(
                np.cumsum(query_counts[remaining]), block_rows, side="right"
            ),
        )
        groups.append(remaining[:group_size].tolist())
        remaining = remaining[group_size:]
    return groups


def _replicate_to_blocks(rows: DataFrame, side: str, other_side: str) -> DataFrame:
    """Hash each row to one block of ``side`` and replicate it to every block of ``other_side``."""
    return rows.selectExpr(
        "id",
        "packed",
        "group",
        f"pmod(xxhash64(id), {side}_blocks) AS {side}_block",
        f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
    )


def _find_top_k_candidates(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Return a superset of each query's top ``k`` matches within one data block.

    Scores outside the range of a long are clipped, and ``overflow`` holds the sign of the excess.
    """
    candidates = [np.empty((4, 0), np.int64)]
    data_matrices = list(_unpack_vectors(data.sort_by("id")))
    for query_ids, query_matrix in _unpack_vectors(queries):
        for data_ids, data_matrix in data_matrices:
            query_vectors, data_vectors, sentinel = _cast_to_exact_dtype(
                query_matrix, data_matrix
            )
            for start in range(0, len(query_vectors), 256):
                batch_ids = query_ids[start:][:256]
                scores = query_vectors[start:][:256] @ data_vectors.T
                scores[batch_ids[:, None] == data_ids] = sentinel
                for _ in range(min(k, len(data_ids))):
                    best_indices = np.arange(len(scores)), scores.argmax(axis=1)
                    exact = _to_python_ints(scores[best_indices])
                    clipped = exact.clip(_INT64_INFO.min, _INT64_INFO.max)
                    rows = np.array(
                        [
                            batch_ids,
                            data_ids[best_indices[1]],
                            clipped,
                            np.sign(exact - clipped),
                        ]
                    )
                    candidates.append(rows[:, exact != sentinel].astype(np.int64))
                    scores[best_indices] = sentinel
    return pa.table(
        list(np.hstack(candidates)), ["query_id", "id", "score", "overflow"]
    )


def _pack_vectors(vectors: pa.Array) -> pa.Array:
    values = vectors.flatten().to_numpy()
    sizes = pc.list_value_length(vectors).to_numpy()
    component_codes = np.searchsorted(
        [2**7, 2**15, 2**31], np.abs(values.astype(np.float64)), "right"
    )
    dtype_codes = np.zeros(len(sizes), np.int64)
    np.maximum.at(dtype_codes, np.repeat(np.arange(len(sizes)), sizes), component_codes)
    dtype_codes[dtype_codes == 3] = _COMPONENT_DTYPES.index(values.dtype.str)
    rows = zip(dtype_codes.tolist(), np.split(values, np.cumsum(sizes)))
    packed = [
        bytes([code]) + row.astype(_COMPONENT_DTYPES[code]).tobytes()
        for code, row in rows
    ]
    return pa.array(packed, pa.binary())


def _unpack_vectors(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (ids, matrix) for each group of packed vectors with the same dtype and dimension."""
    packed = rows["packed"].to_pylist()
    positions_by_layout = defaultdict(list)
    for position, vector in enumerate(packed):
        positions_by_layout[vector[0], len(vector)].append(position)
    for (code, _), positions in positions_by_layout.items():
        components = np.frombuffer(
            b"".join(packed[p][1:] for p in positions), _COMPONENT_DTYPES[code]
        )
        yield rows["id"].to_numpy()[positions], components.reshape(len(positions), -1)


def _cast_to_exact_dtype(*matrices: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Cast both matrices to the fastest dtype that keeps their product exact.

    Also returns a sentinel that is less than every entry of the product.
    """
    width = min(matrix.shape[1] for matrix in matrices)
    left, right = (matrix[:, :width] for matrix in matrices)
    max_magnitudes = (
        max(int(m.max(initial=1)), -int(m.min(initial=0))) for m in (left, right)
    )
    bound = width * math.prod(max_magnitudes) + 1
    for dtype, bits in ((np.float32, 24), (np.float64, 53), (np.int64, 63)):
        if bound < 2**bits:
            return left.astype(dtype), right.astype(dtype), -bound
    return _to_python_ints(left), _to_python_ints(right), -bound


def _to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert integral values to arbitrary-precision Python ints."""
    return np.frompyfunc(int, 1, 1)(values)


def _truncate_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    truncated = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width))
    sizes = pc.list_value_length(truncated).to_numpy()
    matrix[np.arange(width) < sizes[:, None]] = truncated.flatten().to_numpy()
    return matrix


def _pairwise_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (centres**2).sum(axis=1)
        - 2 * points @ centres.T
    )
    return np.sqrt(np.maximum(squared, 0))
