"""Scalability tests for shuffle volume, storage size and join parallelism."""

import base64
import random

import pytest
from pyspark.sql import functions as F

from lastro.folders import Scratch
from lastro.model import raw, trusted
from lastro.model.run import Run
from lastro.model.table import Table, required
from lastro.operators import joins
from lastro.plans import layers
from lastro.plans.entries import load_transactions
from lastro.plans.ledger import RawLedger
from lastro.plans.merging import merge, stored_rows
from lastro.plans.searching import rows_with
from lastro.reports.results import PARTNER_ID, result_by_dimensions
from lastro.sources.layout import Layout
from lastro.sources.warehouse import Warehouse
from tests.support.comparing import assert_rows_equal, values
from tests.support.deliveries import make_delivery, make_feeds, masters
from tests.support.plans import plan_operators, total_shuffle_bytes

_FIELDS = (required("id"), required("text"))
BUCKETED = Table(
    "marts", "bucketed", "", _FIELDS, grain=("id",), order=("id",), joined_by="id"
)


@pytest.fixture
def no_broadcasts(settings, many_partitions):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def texts(ids_df, edition: int = 1):
    """Return one row per ID, with a SHA-512 digest of the ID and ``edition`` as its text."""
    return ids_df.selectExpr(
        "string(id) AS id", f"sha2(concat(id, '/{edition}'), 512) AS text"
    )


def count_nonempty_partitions(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_key_and_description_add_no_transaction_shuffles(spark, warehouse):
    layers.load_masters(
        warehouse, make_feeds(spark, *masters(), make_delivery(raw.EMPLOYEES)), Run()
    )
    # A synthetic, incompressible invoice number that is much larger than all other columns.
    invoice_number = base64.b64encode(random.Random(1).randbytes(750_000)).decode()
    batch = make_feeds(
        spark,
        make_delivery(raw.TRANSACTIONS, descricao="superseded"),
        *[make_delivery(raw.TRANSACTIONS, at="2024-02-01", descricao="latest")] * 2,
        make_delivery(
            raw.TRANSACTIONS, at="2024-03-01", descricao="refused", valor_bruto=None
        ),
        make_delivery(raw.BOOKKEEPING, numero_documento=invoice_number),
    )
    bytes_before = total_shuffle_bytes(spark)
    load_transactions(warehouse, batch, Run())
    # One shuffle each for the journal write, the join to the transaction and the table write.
    assert round((total_shuffle_bytes(spark) - bytes_before) / len(invoice_number)) == 3
    stored_df = warehouse.read(trusted.TRANSACTIONS)
    assert values(stored_df, "descricao_limpa", "numero_documento") == [
        ("latest", invoice_number)
    ]


def test_merge_parallelism_exceeds_bucket_count(spark, warehouse, no_broadcasts):
    df = texts(spark.range(2000))
    warehouse.write(BUCKETED, df)
    stored_df = stored_rows(warehouse, BUCKETED, df.select("id"))
    assert count_nonempty_partitions(stored_df) > warehouse.layout.join_buckets


def test_large_table_lookup_runs_in_parallel_without_shuffling_table(
    spark, tmp_path, no_broadcasts
):
    warehouse = Warehouse(spark, str(tmp_path), Layout(join_bytes=100_000))
    df = texts(spark.range(30_000))
    batch_df = texts(spark.range(0, 33_000, 30), edition=2)
    warehouse.write(BUCKETED, df)
    ids_df = batch_df.select("id")
    assert (
        count_nonempty_partitions(rows_with(warehouse, BUCKETED, ids_df))
        > warehouse.layout.join_buckets
    )
    stored_df = stored_rows(warehouse, BUCKETED, ids_df)
    bytes_before = total_shuffle_bytes(spark)
    assert len(stored_df.collect()) == 1000
    assert total_shuffle_bytes(spark) - bytes_before < 0.2 * 30_000 * 128
    warehouse.publish(merge(warehouse, BUCKETED, batch_df, Run(), stored_df))
    assert_rows_equal(
        warehouse.read(BUCKETED), df.join(ids_df, "id", "left_anti").union(batch_df)
    )


def test_split_by_keys_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 4)
    df = spark.range(1000).selectExpr(
        "id", "nullif(id % 500, 0) AS a", "string(id % 2) AS b"
    )
    matched_df, unmatched_df = joins.split_by_keys(
        df, df.where("id % 5 = 0").select("a", "b")
    )
    assert values(matched_df, "id") == [
        n for n in range(1000) if n % 5 == 0 and n % 500
    ]
    assert values(unmatched_df, "id") == [
        n for n in range(1000) if n % 5 or n % 500 == 0
    ]


def test_hex_digests_compress_to_about_half_size_on_disk(spark, warehouse):
    df = texts(spark.range(20_000))
    with Scratch(spark) as scratch:
        for stored_df in (warehouse.write(BUCKETED, df), scratch.keep(df)):
            files_df = stored_df.select(
                "_metadata.file_path", "_metadata.file_size"
            ).distinct()
            assert sum(values(files_df, "file_size")) < 0.7 * 20_000 * 128


def test_cube_counts_distinct_partners_without_grouping_by_cell_and_partner(spark):
    transactions = (
        make_delivery(
            raw.TRANSACTIONS, str(n), id_area_raw=area, id_fornecedor_raw=partner
        )
        for n, (area, partner) in enumerate(("11", "11", "21", "22"))
    )
    extra_masters = make_delivery(raw.AREAS, 2, codigo_area="RH"), make_delivery(
        raw.PARTNERS, 2
    )
    cube_df = result_by_dimensions(
        RawLedger(make_feeds(spark, *masters(), *extra_masters, *transactions))
    )
    cells = {
        (r.rolled_up, r.codigo_area): (r.n_transactions, r.n_partners)
        for r in cube_df.collect()
    }
    by_area = {
        (n, area): (2, count)
        for n in range(8)
        for area, count in (("FIN", 1), ("RH", 2))
    }
    assert cells == by_area | {(n, None): (4, 2) for n in range(8, 16)}
    aggregates = (
        node
        for node in plan_operators(cube_df)
        if node.nodeName().endswith("Aggregate")
    )
    grouping_keys = [node.groupingExpressions().toString() for node in aggregates]
    assert grouping_keys and not any(
        "rolled_up" in keys and PARTNER_ID in keys for keys in grouping_keys
    )


def test_large_input_lookup_parallelism_exceeds_bucket_count(
    spark, warehouse, no_broadcasts
):
    warehouse.write(BUCKETED, texts(spark.range(1000)))
    stored_df = warehouse.read_located(BUCKETED).select(BUCKETED.columns)
    df = spark.range(2_100_000).selectExpr("string(id % 2000) AS id")
    joined_df = joins.lookup_in_place(df, stored_df, "id", df)
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("text"))
        .collect()
    )
    _, row_counts, match_counts = zip(*partition_counts)
    assert (sum(row_counts), sum(match_counts)) == (2_100_000, 1_050_000)
    assert len(partition_counts) > warehouse.layout.join_buckets
