import itertools
import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lastro.llm import nearest, queries, statements
from tests.llm.corpus import sorted_rows, run_sql
from tests.support.plans import plan_operators, total_shuffle_bytes


def table(spark, rows):
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    return vectors.withColumns(
        {name: F.lit("extra") for name in ("cell", "score", "squared")}
    )


def brute_force_neighbors(query_rows, candidate_rows, k):
    neighbors = []
    for query_id, query in query_rows:
        scores = [
            (-sum(map(math.prod, zip(query, v))), i)
            for i, v in candidate_rows
            if i != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        neighbors += [(query_id, rank, i, -neg_score) for rank, (neg_score, i) in top_k]
    return sorted_rows(neighbors)


def make_clustered_vectors(n_rows):
    rng = random.Random(5)
    centroids = [
        [1000 * (axis == n % 4) * (-1) ** (n // 4) for axis in range(4)]
        for n in range(8)
    ]
    return [
        (n, [x + rng.randint(-9, 9) for x in centroids[n % 8]]) for n in range(n_rows)
    ]


def test_job_matches_reference_sql(spark, large_folder):
    actual = queries.nearest_embeddings(spark, large_folder)
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted_rows(actual) == sorted_rows(
        run_sql(statements.NEAREST_EMBEDDINGS_SQL, large_folder)
    )


def test_clustered_data_is_pruned_and_still_exact(spark, monkeypatch):
    plans, original_plan = [], nearest._plan
    monkeypatch.setattr(
        nearest, "_plan", lambda *args: plans.append(original_plan(*args)) or plans[0]
    )
    data = make_clustered_vectors(800)
    actual = nearest.top_inner_products(
        table(spark, data[::5]), table(spark, data), 4, 40, 20
    )
    assert sorted_rows(actual) == brute_force_neighbors(data[::5], data, 4)
    assignments, routes = plans[0]
    assert routes.count() < 0.4 * 40 * assignments.select("group").distinct().count()


@pytest.mark.parametrize("pivots, block_rows", [(1, 1000), (12, 25)])
def test_results_are_exact_with_ties_duplicates_and_mixed_dimensions(
    spark, pivots, block_rows
):
    rng = random.Random(2)
    data = [
        (n, [rng.randint(-3, 3) * 10 ** (n % 3) for _ in range(n % 4)])
        for n in range(200)
    ]
    data += [(n, [200, 100, -300]) for n in range(200, 300)]
    query_rows = [*data[::7], (999, [0, 0, 0]), (998, [1, 2, 3, 4, 5])]
    input_dfs = table(spark, query_rows), table(spark, data)
    actual = nearest.top_inner_products(*input_dfs, 5, pivots, block_rows)
    assert sorted_rows(actual) == brute_force_neighbors(query_rows, data, 5)


def test_duplicate_vectors_are_limited_before_shuffle(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=4).selectExpr(
        "id", "array(7, id % 2) AS vector"
    )
    limited_df = nearest._limit_duplicate_vectors(duplicates_df, 3)
    assert sorted(row.id for row in limited_df.collect()) == list(range(6))
    (shuffle,) = (
        node for node in plan_operators(limited_df) if node.nodeName() == "Exchange"
    )
    assert shuffle.metrics().apply("shuffleRecordsWritten").value() == 4 * 6


@pytest.mark.parametrize(
    "x",
    [
        127,
        128,
        2895,
        4097,
        32767,
        32768,
        2**26 - 1,
        2**27 + 1,
        2**31 - 1,
        2**63 - 1,
        2.0**200,
    ],
)
def test_packed_inner_products_are_exact_at_dtype_boundaries(x):
    vectors = [[x], [-x], [1, 1], [x, x], []]
    packed = pa.table(
        {"id": range(5), "packed": nearest._pack_vectors(pa.array(vectors))}
    )
    for (rows, left), (columns, right) in itertools.product(
        nearest._unpack_vectors(packed), repeat=2
    ):
        left, right, _ = nearest._cast_to_exact_dtype(left, right)
        assert (left @ right.T).tolist() == [
            [
                sum(int(p) * int(q) for p, q in zip(vectors[a], vectors[b]))
                for b in columns
            ]
            for a in rows
        ]


def test_ignores_invalid_rows_and_preserves_large_score_precision(spark):
    valid_rows = [
        (1, [2**30 + 1, 3]),
        (2, [2**30 + 3, 1]),
        (3, [-5, 0]),
        (6, [0, 2**60 + 1]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1, None]),
        (None, [1, 1]),
        valid_rows[0],
        (3, [9, 9]),
    ]
    df = table(spark, valid_rows + invalid_rows)
    assert sorted_rows(nearest.top_inner_products(df, df, 5)) == brute_force_neighbors(
        valid_rows, valid_rows, 5
    )


def test_job_keeps_finite_vectors_of_any_magnitude(spark, tmp_path):
    vectors = {
        0: [1, 0],
        1: [0.5, 0],
        2: [1e7, 0],
        50: [0, 1e7],
        3: [0, 0, 2**127],
        4: [math.inf],
    }
    rows = [(n, list(map(float, vector))) for n, vector in vectors.items()]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    quantized = [(n, [math.floor(256 * x) for x in vector]) for n, vector in rows[:-1]]
    actual = sorted_rows(queries.nearest_embeddings(spark, str(tmp_path)))
    assert len(actual) == 8 and actual == brute_force_neighbors(
        [quantized[0], quantized[3]], quantized, 5
    )


def test_long_overflow_raises_only_for_returned_scores(spark):
    query_df = table(spark, [(0, [2**40, 2**40])])
    candidate_df = table(spark, [(1, [2**40, 1 - 2**40]), (2, [-(2**40), 0])])
    assert sorted_rows(nearest.top_inner_products(query_df, candidate_df, 1)) == [
        (0, 1, 1, 2**40)
    ]
    with pytest.raises(Exception, match="query 0 and row 2 exceeds a long"):
        nearest.top_inner_products(query_df, candidate_df, 2).collect()


def test_high_dimensional_outlier_does_not_inflate_shuffle(spark):
    data = [*make_clustered_vectors(3000), (9000, [1] * 300_000)]
    query_rows = data[::1000]
    shuffle_bytes_before = total_shuffle_bytes(spark)
    actual = nearest.top_inner_products(table(spark, query_rows), table(spark, data), 3)
    assert sorted_rows(actual) == brute_force_neighbors(query_rows, data, 3)
    assert total_shuffle_bytes(spark) - shuffle_bytes_before < 1 << 20


@pytest.mark.parametrize(
    "asked, offered", [([], []), ([(1, [1])], []), ([], [(1, [1])])]
)
def test_empty_queries_or_candidates_return_no_rows(spark, asked, offered):
    assert (
        nearest.top_inner_products(
            table(spark, asked), table(spark, offered), 3
        ).count()
        == 0
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = F.lit([0.5, -0.001, math.nan, math.inf, None, 3e38])
    quantized = spark.range(1).select(nearest.quantize(vector, 256)).first()[0]
    assert quantized == [128, -1, None, None, None, 256 * 3e38]
