"""Test the generic operators against brute-force implementations or hand-computed examples."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lastro.model import raw
from lastro.operators.balances import aggregate_daily_flows, running_balances
from lastro.operators.components import connected_components
from lastro.operators.deliveries import latest
from lastro.operators.joins import semi_join, semi_join_any
from lastro.operators.keys import generate_surrogate_key, assign_sequential_keys
from lastro.operators.ordered import with_running_totals, with_previous_row
from tests.support.comparing import values
from tests.support.deliveries import make_delivery, make_feeds, make_df

SERIES_SCHEMA = "data date, id_area_natural string, codigo_iso string"
AMOUNT_COLUMNS = ("saldo_inicial", "entradas", "saidas", "saldo_final")


def test_latest_orders_by_timestamp_then_row_seq_then_ingestion_id(spark):
    def make_area(
        area_id: int, name: str, at: str, row_seq: int | None, ingestion_id: str
    ):
        return make_delivery(
            raw.AREAS,
            area_id,
            at,
            nome_area=name,
            row_seq=row_seq,
            ingestion_id=ingestion_id,
        )

    feeds = make_feeds(
        spark,
        make_area(1, "wins", "2024-01-02", 1, "a"),
        make_area(1, "loses", "2024-01-01", 9, "b"),
        make_area(2, "wins", "2024-01-01", -5, "c"),
        make_area(2, "loses", "2024-01-01", None, "d"),
        make_area(3, "wins", "2024-01-01", None, "f"),
        make_area(3, "zloses", "2024-01-01", None, "F"),
    )
    assert (
        values(latest(feeds[raw.AREAS], ["id_area_raw"]), "nome_area") == ["wins"] * 3
    )


def test_semi_join_keeps_duplicate_rows_and_ignores_duplicate_and_null_keys(spark):
    df = make_df(spark, "a string, b bigint", [("x", 1), ("x", 1), ("y", 2), (None, 3)])
    string_keys_df = make_df(spark, "a string", [("x",), ("x",), (None,)])
    numeric_keys_df = make_df(spark, "b bigint", [(1,), (3,)])
    assert values(semi_join(df, string_keys_df), "b") == [1, 1]
    assert values(
        semi_join_any(df, {"a": string_keys_df, "b": numeric_keys_df}), "b"
    ) == [1, 1, 3]
    assert semi_join_any(df, {}).isEmpty()


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    def generate_keys(num_partitions: int) -> list:
        df = spark.range(100_000, numPartitions=num_partitions)
        return (
            df.withColumn("key", generate_surrogate_key(["id"], above=500))
            .toArrow()
            .sort_by("id")["key"]
        )

    assert generate_keys(1) == generate_keys(7)
    keys = generate_keys(3).to_pylist()
    assert len(set(keys)) == len(keys) and min(keys) > 500


def test_sequential_keys_are_consecutive_across_partitions(spark, many_partitions):
    keyed_df = assign_sequential_keys(
        spark.range(1000).repartition(5), "key", ["id"], above=10
    )
    assert values(keyed_df, "id", "key") == [(n, n + 11) for n in range(1000)]


@pytest.fixture
def lines():
    """Skewed rows: about half share a group key and so span several partitions. One key is null."""
    rng = random.Random(3)
    groups = ["hot"] * 10 + [None] * 4 + list("abcxyz")
    return [(rng.choice(groups), n, rng.randint(-9, 9)) for n in range(600)]


def test_running_totals_carry_across_partition_boundaries(
    spark, many_partitions, lines
):
    df = make_df(spark, "g string, n int, amount int", reversed(lines))
    result_df = with_running_totals(
        df, ["g"], ["n"], {"total": F.col("amount"), "number": F.lit(1)}
    )
    window_amounts = [
        [a for h, m, a in lines if h == g and m <= n] for g, n, _ in lines
    ]
    expected = [
        (n, sum(amounts), len(amounts)) for n, amounts in enumerate(window_amounts)
    ]
    assert values(result_df, "n", "total", "number") == expected


def test_previous_row_is_found_across_partition_boundaries(
    spark, many_partitions, lines
):
    df = make_df(spark, "g string, n int, amount int", reversed(lines))
    result_df = with_previous_row(df, ["g"], ["n"], ["n"]).selectExpr(
        "n", "previous.n AS before"
    )
    expected = [
        max((m for h, m, _ in lines if h == g and m < n), default=None)
        for g, n, _ in lines
    ]
    assert values(result_df, "n", "before") == list(enumerate(expected))


def test_running_totals_handle_empty_input(spark):
    assert with_running_totals(spark.range(0), (), ["id"], {"n": F.lit(1)}).isEmpty()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1999, n) for n in range(1000, 1400)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )

    result_df = connected_components(make_df(spark, "a bigint, b bigint", edges * 2))
    assert values(result_df, "node", "root") == expected


def test_connected_components_handle_empty_input(spark):
    assert connected_components(spark.range(0).select("id", "id")).isEmpty()


@pytest.fixture
def flows(spark):
    cash_flows = [(4, 100, 0), (4, 50, 0), (4, 0, 30), (6, 0, 200), (9, 1, 0)]
    rows = [
        (date(2024, 3, day), "1", "BRL", *map(Decimal, amounts))
        for day, *amounts in cash_flows
    ]
    return aggregate_daily_flows(
        make_df(
            spark, f"{SERIES_SCHEMA}, entrada decimal(18,2), saida decimal(18,2)", rows
        )
    )


def test_balances_forward_fill_missing_days_and_stop_at_end_date(flows):
    assert values(
        running_balances(flows, date(2024, 3, 7)), "data", *AMOUNT_COLUMNS
    ) == [
        (date(2024, 3, 4), 0, 150, 30, 120),
        (date(2024, 3, 5), 120, 0, 0, 120),
        (date(2024, 3, 6), 120, 0, 200, -80),
        (date(2024, 3, 7), -80, 0, 0, -80),
    ]
    assert running_balances(flows, date(2024, 3, 3)).isEmpty()


def test_opening_balances_initialize_series_with_and_without_flows(spark, flows):
    opening_rows = [
        (date(2024, 3, 3), "1", "BRL", 1000),
        (date(2024, 3, 4), "2", "USD", 7),
    ]
    openings_df = make_df(
        spark, f"{SERIES_SCHEMA}, saldo_inicial decimal(18,2)", opening_rows
    )
    balances_df = running_balances(flows, date(2024, 3, 4), openings_df)
    assert values(balances_df, "id_area_natural", "data", *AMOUNT_COLUMNS) == [
        ("1", date(2024, 3, 3), 1000, 0, 0, 1000),
        ("1", date(2024, 3, 4), 1000, 150, 30, 1120),
        ("2", date(2024, 3, 4), 7, 0, 0, 7),
    ]
