"""The supporting steps of a load avoid unnecessary shuffles and scans."""

import base64
import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from lastro.model import raw, refined, trusted
from lastro.model.run import Run
from lastro.model.sides import RECEIPTS
from lastro.model.support import JOURNAL, QUARANTINE
from lastro.model.table import Table, foreign_key, required
from lastro.operators.constraints import ConstraintError, enforce_constraints
from lastro.operators.history import build_history
from lastro.operators.joins import lookup_in_place
from lastro.operators.shaping import apply_defaults
from lastro.plans import layers
from lastro.plans.entries import load_settlements, load_transactions
from lastro.plans.masters import draft_journal
from lastro.plans.searching import rows_with
from lastro.sources.feeds import Feeds
from lastro.sources.layout import Layout
from lastro.sources.warehouse import Warehouse
from tests.support.comparing import assert_rows_equal, values
from tests.support.deliveries import (
    make_delivery,
    make_feeds,
    masters,
    write_raw_tables,
)
from tests.support.plans import (
    is_shuffled_before_its_join,
    recorded_writes,
    find_scans,
    total_shuffle_bytes,
)

# Synthetic, incompressible text that is much larger than all other columns.
LARGE_PAYLOAD = base64.b64encode(random.Random(1).randbytes(600_000)).decode()


@pytest.fixture
def bulk(spark, tmp_path) -> Warehouse:
    """A warehouse that treats two or more deliveries as a bulk batch."""
    return Warehouse(spark, str(tmp_path / "bulk"), Layout(batch_rows=1))


def measure_shuffle_bytes(spark, action, *args) -> int:
    bytes_before = total_shuffle_bytes(spark)
    action(*args)
    return total_shuffle_bytes(spark) - bytes_before


def test_bulk_load_looks_up_only_candidate_ids_in_quarantine(spark, bulk, tmp_path):
    rejected = make_delivery(raw.TRANSACTIONS, "2", valor_bruto=None)
    initial_batch = make_feeds(
        spark, *masters(), make_delivery(raw.TRANSACTIONS), rejected
    )
    layers.load_trusted(bulk, initial_batch, Run(), sides=())
    superseded = make_delivery(
        raw.TRANSACTIONS, at="2024-02-01", ingestion_id=LARGE_PAYLOAD
    )
    correction = make_delivery(raw.TRANSACTIONS, at="2024-03-01", descricao="Nova")
    input_dir = write_raw_tables(
        tmp_path / "raw", [superseded, correction, rejected, rejected]
    )
    batch = Feeds.from_folder(spark, input_dir).only(raw.TRANSACTIONS)
    assert (
        measure_shuffle_bytes(spark, load_transactions, bulk, batch, Run())
        < len(LARGE_PAYLOAD) / 2
    )
    assert values(bulk.read(trusted.TRANSACTIONS), "descricao_limpa") == ["Nova"]
    assert values(bulk.read(QUARANTINE[raw.TRANSACTIONS]), "n_copies") == [2]


def test_constraints_on_adjacent_keys_are_exact_with_minimal_shuffle(spark):
    parent = Table(
        "trusted", "parent", "", (required("parent_sk", "bigint"),), key="parent_sk"
    )
    child = Table(
        "trusted",
        "child",
        "",
        (required("sk", "bigint"), foreign_key(parent)),
        key="sk",
    )
    keys_df = spark.range(-100, 200_000, numPartitions=2).where("id != 127")
    child_df = keys_df.selectExpr("id AS sk", "id AS parent_sk")

    def validate(*extra_rows: tuple[int, int]) -> int:
        extra_df = spark.createDataFrame(list(extra_rows), child.ddl)
        return enforce_constraints(
            child_df.union(extra_df), child, lambda _: keys_df.toDF("parent_sk")
        )

    assert measure_shuffle_bytes(spark, validate) < 200_000
    assert validate() == 199_999
    assert validate((2**63 - 1, -1), (-(2**63), 63)) == 2**63 - 1
    for row, expected_counts in [
        ((63, 1), {"sk:primary_key": 2}),
        ((-1, 1), {"sk:primary_key": 2}),
        ((127, 127), {"parent_sk:foreign_key": 1}),
        ((127, -101), {"parent_sk:foreign_key": 1}),
        ((None, 1), {"sk:not_null": 1}),
    ]:
        with pytest.raises(ConstraintError) as error:
            validate(row)
        assert error.value.counts == expected_counts


def test_clustered_write_evaluates_input_once(spark, warehouse):
    fact = refined.FACT_TRANSACTIONS
    eval_count = spark.sparkContext.accumulator(0)
    cluster_exprs = (
        f"string(id % {n}) AS {name}"
        for n, name in zip((7, 500, 11), fact.clustered_by)
    )
    df = spark.range(1000, numPartitions=1).selectExpr(
        "DATE '2024-03-04' AS data", *cluster_exprs
    )
    instrumented_df = df.withColumn(
        "numero_documento", F.udf(lambda: eval_count.add(1))()
    )
    stored_df = warehouse.write(fact, apply_defaults(instrumented_df, fact, Run()))
    assert eval_count.value == 1000
    assert_rows_equal(stored_df.select(df.columns), df)


@pytest.mark.parametrize("limit", [1000, 1_000_000])
def test_choosing_join_strategy_by_key_count_does_not_shuffle_keys(spark, limit):
    df = spark.range(100_000)
    lookup_df = spark.range(10).selectExpr("id", "id AS found")
    join = partial(lookup_in_place, df, lookup_df, "id", df, crowd=limit, most=limit)
    assert measure_shuffle_bytes(spark, join) < 10_000
    assert values(
        join().selectExpr("count(*) AS n", "count(found) AS m"), "n", "m"
    ) == [(100_000, 10)]


def test_large_initial_batch_is_written_to_journal_without_shuffle(
    spark, warehouse, tmp_path
):
    feed = raw.BOOKKEEPING
    journal = JOURNAL[raw.BOOKKEEPING]
    deliveries = [make_delivery(feed, id) for id in range(2, 17_000)]
    input_dir = write_raw_tables(
        tmp_path / "raw",
        [*deliveries, make_delivery(feed, 1, numero_documento=LARGE_PAYLOAD)],
    )
    batch = Feeds.from_folder(spark, input_dir)

    def append_to_journal() -> None:
        warehouse.publish(draft_journal(warehouse, batch, feed))

    assert measure_shuffle_bytes(spark, append_to_journal) < len(LARGE_PAYLOAD) / 2
    append_to_journal()
    assert_rows_equal(warehouse.read(journal), batch[feed])
    matched_df = rows_with(
        warehouse, journal, spark.range(1, 2).toDF(feed.id_field.name)
    )
    assert values(matched_df, "numero_documento") == [LARGE_PAYLOAD]


def test_build_history_shuffles_lineage_only_for_daily_deduplication(spark, tmp_path):
    deliveries = [
        make_delivery(
            raw.AREAS, at="2024-02-01", nome_area="Antes", ingestion_id=LARGE_PAYLOAD
        ),
        make_delivery(raw.AREAS, at="2024-03-01", nome_area="Depois"),
    ]
    areas_df = Feeds.from_folder(spark, write_raw_tables(tmp_path / "raw", deliveries))[
        raw.AREAS
    ]
    history_df = build_history("id_area_raw", (areas_df, ["nome_area"]))
    assert (
        round(measure_shuffle_bytes(spark, history_df.collect) / len(LARGE_PAYLOAD))
        == 1
    )
    assert values(history_df, "nome_area", "is_current") == [
        ("Antes", False),
        ("Depois", True),
    ]


def test_bulk_settlements_skip_bucketed_join_with_small_transactions_table(
    spark, bulk, settings
):
    initial_batch = make_feeds(spark, *masters(), make_delivery(raw.TRANSACTIONS))
    layers.load_trusted(bulk, initial_batch, Run(), sides=())
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batch = make_feeds(
        spark,
        make_delivery(raw.RECEIPTS),
        make_delivery(raw.RECEIPTS, 2, id_transacao_raw=9),
    )
    with recorded_writes() as writes:
        load_settlements(bulk, batch, Run(), RECEIPTS)
    transactions_uri = bulk.data_folder(trusted.TRANSACTIONS).uri
    [joined_df] = (df for df in writes if find_scans(df, transactions_uri))
    assert is_shuffled_before_its_join(joined_df, transactions_uri)
    assert not any(
        scan.bucketedScan() for scan in find_scans(joined_df, transactions_uri)
    )
    assert values(bulk.read(trusted.RECEIPTS), RECEIPTS.id) == ["1"]


def test_descriptions_are_shuffled_without_ingestion_ids(spark, bulk):
    layers.load_masters(bulk, make_feeds(spark, *masters()), Run())
    batch = make_feeds(
        spark,
        make_delivery(raw.TRANSACTIONS, row_seq=1, ingestion_id="a", descricao="Velha"),
        make_delivery(
            raw.TRANSACTIONS,
            row_seq=1,
            ingestion_id=f"b{LARGE_PAYLOAD}",
            descricao="Nova",
        ),
    )
    assert (
        round(
            measure_shuffle_bytes(spark, load_transactions, bulk, batch, Run())
            / len(LARGE_PAYLOAD)
        )
        == 2
    )
    assert values(bulk.read(trusted.TRANSACTIONS), "descricao_limpa") == ["Nova"]
