"""Data skipping in key lookups, joins and filters, verified with Spark's scan metrics."""

import itertools
import math
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lastro.model import refined, trusted
from lastro.model.run import Run
from lastro.model.table import Field, Table, required
from lastro.operators.curves import hilbert_sql
from lastro.operators.joins import lookup_in_place, prefilter_by_keys
from lastro.operators.shaping import apply_defaults
from lastro.operators.skipping import build_pushdown_filters
from lastro.plans.merging import merge, stored_rows
from lastro.plans.searching import (
    KeyLookup,
    filter_by_ids,
    rows_with,
    lookup_by_any_key,
)
from lastro.sources.catalog import SqlCatalog
from lastro.sources.layout import Layout
from lastro.sources.warehouse import Warehouse
from tests.support.comparing import values
from tests.support.deliveries import make_df
from tests.support.plans import (
    counting_reads,
    is_shuffled_before_its_join,
    plan_operators,
    find_scans,
)

_FIELDS = (required("id"), required("day", "date"), Field("amount", "int"))
DATED = Table(
    "marts", "dated", "", _FIELDS, grain=("id",), period_of="day", order=("id",)
)
SEARCHED = replace(DATED, searched_by=("id",))
JOINED = replace(SEARCHED, joined_by="id")


def make_dated_rows(ids_df, amount: int = 0):
    """Build rows whose day is uncorrelated with their id."""
    day_expr = "make_date(2024, 1 + pmod(hash(id, 1), 3), 1) AS day"
    return ids_df.selectExpr("string(id) AS id", day_expr, f"{amount} AS amount")


@pytest.mark.parametrize("n_keys", [0, 1, 5, 6, 7, 12])
def test_each_key_matches_exactly_one_pushdown_filter(spark, n_keys):
    strings = [
        "7",
        "it's",
        "${env:HOME}",
        "back\\slash",
        "",
        "😀",
        "￿",
        "a\nb",
        "70",
        *"xyz",
    ]
    for key_type, key_values in (
        ("string", strings),
        ("bigint", [-(2**63), 2**63 - 1, *range(10)]),
    ):
        keys_df = make_df(
            spark,
            f"id {key_type}",
            [(key,) for key in [*key_values[:n_keys] * 2, None]],
        )
        matches = values(
            keys_df.dropna().select(
                F.array(*build_pushdown_filters(keys_df, 3)).alias("met")
            ),
            "met",
        )
        assert [sum(row) for row in matches] == [1] * 2 * n_keys


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("nullif(id, 1) AS id")
    candidates_df, unmatched_df = prefilter_by_keys(
        df, F.col("id"), spark.range(0, 50_000, 100)
    )
    assert set(range(0, 50_000, 100)) <= set(values(candidates_df, "id"))
    assert (
        candidates_df.count() < 510
        and candidates_df.count() + unmatched_df.count() == 50_000
    )


@pytest.mark.parametrize("table", [SEARCHED, JOINED], ids=["searched", "joined"])
def test_key_lookup_reads_do_not_scale_with_table_size(spark, tmp_path, table):
    batch_df = make_dated_rows(spark.range(0, 200_000, 2000), amount=1)
    read_counts = []
    for size in (200_000, 2_000_000):
        warehouse = Warehouse(spark, str(tmp_path / str(size)), Layout(group_rows=500))
        warehouse.write(table, make_dated_rows(spark.range(size)))
        with counting_reads(spark) as rows_read:
            existing_df = stored_rows(warehouse, table, batch_df.select("id"))
            assert values(existing_df, "id") == values(batch_df, "id")
        read_counts.append(rows_read())
    assert read_counts[0] < 100_000 and read_counts[1] < 1.3 * read_counts[0]


def test_merge_rewrites_files_of_bounded_size(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), Layout(file_rows=1000, group_rows=500))
    warehouse.write(JOINED, make_dated_rows(spark.range(100_000)))
    batch_df = make_dated_rows(spark.range(7, 125_000, 25_000), amount=1)
    with counting_reads(spark) as rows_read:
        existing_df = stored_rows(warehouse, JOINED, batch_df.select("id"))
        warehouse.publish(merge(warehouse, JOINED, batch_df, Run(), existing_df))
    assert rows_read() < 9000
    assert warehouse.read(JOINED).selectExpr("count(*)", "sum(amount)").first() == (
        100_001,
        5,
    )


def test_dense_keys_with_outliers_use_range_and_in_list_filters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), Layout(group_rows=500))
    warehouse.write(SEARCHED, make_dated_rows(spark.range(100_000, 400_000)))
    ids = (*range(395_000, 410_000), *range(100_000, 390_000, 29_000))
    keys_df = make_df(spark, "id string", [(str(key),) for key in ids])
    with counting_reads(spark) as rows_read:
        assert rows_with(warehouse, SEARCHED, keys_df).count() == 5010
    assert rows_read() < 40_000


@pytest.mark.parametrize("ids", [[], [None], ["7", "7", None, "", "07", "it's", "19"]])
def test_small_key_lookup_avoids_join(spark, tmp_path, ids):
    warehouse = Warehouse(spark, str(tmp_path), Layout(join_bytes=1))
    ids_df = spark.range(20).selectExpr("nullif(id, 0) AS id")
    warehouse.write(
        SEARCHED, make_dated_rows(ids_df).union(make_dated_rows(ids_df, amount=1))
    )
    keys_df = make_df(spark, "id string", [(id,) for id in ids])
    expected_ids = sorted({"7", "19"}.intersection(ids))
    for lookup_fn in (rows_with, stored_rows):
        result_df = lookup_fn(warehouse, SEARCHED, keys_df)
        assert not any(
            node.nodeName().endswith("Join") for node in plan_operators(result_df)
        )
        assert values(result_df, "id") == sorted(expected_ids * 2)
        composite_keys_df = keys_df.withColumn("amount", F.lit(1))
        assert (
            values(lookup_fn(warehouse, SEARCHED, composite_keys_df), "id")
            == expected_ids
        )


def test_uniformly_distributed_keys_need_at_most_one_full_scan(spark, warehouse):
    warehouse.write(SEARCHED, make_dated_rows(spark.range(100_000, 150_000)))
    expected_ids = [str(key) for key in range(100_000, 150_000, 10)]
    keys_df = make_df(
        spark, "id string", [(id,) for id in (*expected_ids, *expected_ids, None, "")]
    )
    result_df = rows_with(warehouse, SEARCHED, keys_df)
    with counting_reads(spark) as rows_read:
        assert values(result_df, "id") == sorted(expected_ids)
    assert rows_read() <= 50_000


@pytest.mark.parametrize("written", ["id", "string(id)", "concat('NF-2024/ç', id)"])
def test_in_list_filter_holds_only_outliers_of_large_key_set(spark, written):
    def count_in_list_keys(ids_df) -> int:
        keys_df = ids_df.selectExpr(f"{written} AS id")
        in_list_filter, range_filter = build_pushdown_filters(keys_df, 3)
        assert keys_df.where(in_list_filter == range_filter).isEmpty()
        return keys_df.where(in_list_filter).count()

    contiguous_df = spark.range(199_900, 200_100)
    assert count_in_list_keys(contiguous_df) == 0
    assert (
        count_in_list_keys(contiguous_df.union(spark.range(100_000, 900_000, 700_000)))
        == 2
    )


def test_ledger_lookup_by_partner_or_employee_skips_row_groups(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), Layout(group_rows=500))
    table = trusted.TRANSACTIONS
    df = spark.range(60_000).selectExpr(
        "string(id) AS id_transacao_natural",
        "DATE '2024-03-04' AS data_transacao",
        "string(id * 7919 % 30000) AS id_parceiro_natural",
        "nullif(string(id * 7919 % 20000), '15000') AS funcionario_informado",
    )
    stored_df = warehouse.write(table, apply_defaults(df, table, Run()))
    key_dfs = [
        make_df(spark, f"{name} string", [("5000",)] * 2) for name in df.columns[2:]
    ]
    for keys_df, n_entries in zip(key_dfs, (2, 3)):
        with counting_reads(spark) as rows_read:
            assert filter_by_ids(stored_df, keys_df).count() == n_entries
        assert rows_read() <= 500 * n_entries
    expected_df = df.where("'5000' IN (id_parceiro_natural, funcionario_informado)")
    result_df = lookup_by_any_key(warehouse, table, key_dfs[::-1])
    assert values(result_df, table.natural_id) == values(expected_df, table.natural_id)


def test_bucketed_table_is_joined_without_shuffle(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    warehouse = Warehouse(spark, str(tmp_path / "it's 100% odd"))
    keys_df = make_dated_rows(spark.range(0, 9000, 3)).select("id")
    for table, expect_shuffle in ((SEARCHED, True), (JOINED, False)):
        warehouse.write(table, make_dated_rows(spark.range(6000)))
        key_lookup = KeyLookup(warehouse, table, keys_df)
        for result_df in (
            key_lookup.rows(),
            lookup_in_place(keys_df, key_lookup.candidates(), "id", keys_df),
        ):
            assert sum(row.amount == 0 for row in result_df.collect()) == 2000
            assert (
                is_shuffled_before_its_join(result_df, "/marts/dated/")
                == expect_shuffle
            )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("lastro_")
    ]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 3), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = "xyzw"[:dimensions]
    cells = itertools.product(range(1 << bits), repeat=dimensions)
    grid_df = make_df(spark, ", ".join(f"{axis} int" for axis in axes), cells)
    path = values(
        grid_df.withColumn("place", F.expr(hilbert_sql(axes, bits))), "place", *axes
    )
    assert [cell[0] for cell in path] == list(range(len(path)))
    assert {math.dist(a[1:], b[1:]) for a, b in itertools.pairwise(path)} == {1}


def test_fact_table_sql_skips_most_row_groups_for_each_dimension_filter(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), Layout(group_rows=500))
    fact = refined.FACT_TRANSACTIONS
    cardinalities = {"area": 25, "parceiro": 5000, "categoria": 46}
    df = spark.range(200_000).selectExpr(
        "string(id) AS id_transacao_natural",
        "make_date(2024, 1 + int(id % 2), 1 + int(id % 27)) AS data",
        *(
            f"pmod(xxhash64(id, {n}), {n}) AS {name}_sk"
            for name, n in cardinalities.items()
        ),
        *(f"string({name}_sk * 7) AS id_{name}_natural" for name in cardinalities),
    )
    files = warehouse.write(fact, apply_defaults(df, fact, Run())).inputFiles()
    assert sum(pq.read_metadata(file).num_row_groups for file in files) >= 400
    catalog = SqlCatalog(warehouse, prefix="clustered_")
    catalog.register(fact)
    for name in cardinalities:
        for condition in (f"id_{name}_natural = '91'", f"{name}_sk = 13"):
            filtered_df = spark.sql(
                f"SELECT * FROM {catalog.name(fact)} WHERE {condition}"
            )
            assert len(filtered_df.collect()) == df.where(condition).count() > 0
            [scan] = find_scans(filtered_df, fact.name)
            assert (
                scan.metrics().apply("numOutputRows").value() < 0.3 * 200_000
            ), condition
