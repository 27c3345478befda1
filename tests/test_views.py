"""Materialized views and revision history are maintained incrementally from signed deltas."""

import random
from dataclasses import replace
from datetime import date

import pytest

from lastro.model.run import Run
from lastro.model.table import Field, Table, required
from lastro.plans import revisions
from lastro.plans.merging import merge, stored_rows
from lastro.plans.views import DerivedColumn, AggregateView, refresh_view
from lastro.sources.catalog import SqlCatalog
from tests.support.comparing import assert_rows_equal, values
from tests.support.deliveries import make_df
from tests.support.plans import counting_reads

_FIELDS = (required("id"), Field("shop"), Field("amount", "int"))
SALES = Table("marts", "sales", "", _FIELDS, grain=("id",))
BY_SHOP = AggregateView(
    "by_shop",
    "",
    SALES,
    (DerivedColumn("shop", "string", "upper(shop)"),),
    (DerivedColumn("total", "bigint", "amount"),),
    where="amount IS DISTINCT FROM 13",
)


@pytest.fixture
def change(spark, warehouse):
    def apply_changes(rows: list[tuple], delete_ids: str = "") -> None:
        keys_df = make_df(
            spark, "id string", [(row[0],) for row in (*rows, *delete_ids)]
        )
        existing_df = stored_rows(warehouse, SALES, keys_df)
        warehouse.publish(
            merge(warehouse, SALES, make_df(spark, SALES.ddl, rows), Run(), existing_df)
        )

    return apply_changes


def test_refreshed_view_matches_full_recompute_after_random_changes(
    spark, warehouse, change
):
    rng = random.Random(4)
    catalog = SqlCatalog(warehouse, prefix="summed_")
    catalog.register(SALES)
    assert refresh_view(warehouse, BY_SHOP, Run()).isEmpty()
    for step in range(6):
        ids = rng.sample("abcdefghij", 7)
        rows = [
            (id, rng.choice([*"xXyz", None]), rng.choice([1, 5, 13, None]))
            for id in ids
        ]
        if step == 3:
            warehouse.write(SALES, make_df(spark, SALES.ddl, rows))
        else:
            change(rows[:5], delete_ids=ids[5:])
        if step != 2:
            expected_df = spark.sql(BY_SHOP.query(catalog.name(SALES)))
            assert_rows_equal(refresh_view(warehouse, BY_SHOP, Run()), expected_df)


def test_refresh_reads_only_changes_and_drops_empty_groups(spark, warehouse, change):
    sales_df = spark.range(50_000).selectExpr(
        "id", "IF(id = 7, 'a', 'b') AS shop", "1 AS amount"
    )
    warehouse.write(SALES, sales_df)
    refresh_view(warehouse, BY_SHOP, Run())
    change([("7", "c", 2), ("8", "b", 13)], delete_ids="9")
    with counting_reads(spark) as rows_read:
        refreshed_df = refresh_view(warehouse, BY_SHOP, Run())
    assert rows_read() < 100
    assert values(refreshed_df, "shop", "n_rows", "total") == [
        ("B", 49_997, 49_997),
        ("C", 1, 2),
    ]

    version = warehouse.version(BY_SHOP.table)
    refresh_view(warehouse, BY_SHOP, Run())
    assert warehouse.version(BY_SHOP.table) == version
    redefined_df = refresh_view(warehouse, replace(BY_SHOP, where="amount > 1"), Run())
    assert values(redefined_df, "shop", "total") == [("B", 13), ("C", 2)]


def test_floating_point_sums_are_rejected():
    with pytest.raises(ValueError, match="total"):
        replace(BY_SHOP, sums=(DerivedColumn("total", "double", "amount"),))
