"""Bulk loads produce the same tables as small batches, without unnecessary shuffles or scans."""

import base64
import random
from functools import partial

import pytest
from lastro.model import raw, refined, trusted
from lastro.model.run import Run
from lastro.model.sides import RECEIPTS
from lastro.model.support import JOURNAL, QUARANTINE
from lastro.operators.shaping import apply_defaults
from lastro.plans import layers
from lastro.plans.entries import load_settlements, load_transactions
from lastro.session import run_concurrently
from lastro.sources.layout import Layout
from lastro.sources.warehouse import Warehouse
from tests.support.comparing import assert_rows_equal, values
from tests.support.deliveries import make_delivery, make_feeds, masters
from tests.support.messy import make_messy_deliveries
from tests.support.plans import (
    plan_operators,
    recorded_writes,
    find_scans,
    total_shuffle_bytes,
)

# Synthetic, incompressible text that is much larger than all other columns.
LARGE_PAYLOAD = base64.b64encode(random.Random(1).randbytes(3_000_000)).decode()


@pytest.fixture
def bulk(spark, tmp_path) -> Warehouse:
    """A warehouse that treats two or more deliveries as a bulk batch and every table as large."""
    return Warehouse(spark, str(tmp_path / "bulk"), Layout(batch_rows=1, join_bytes=1))


def count_payload_shuffles(spark, load_fn, *args) -> int:
    """Run a load and estimate how many times it shuffles ``LARGE_PAYLOAD``."""
    bytes_before = total_shuffle_bytes(spark)
    load_fn(*args)
    return round((total_shuffle_bytes(spark) - bytes_before) / len(LARGE_PAYLOAD))


def test_partner_join_does_not_shuffle_transactions(spark, bulk, settings):
    partners = (make_delivery(raw.PARTNERS, id) for id in range(2, 5000))
    layers.load_masters(bulk, make_feeds(spark, *masters(), *partners), Run())
    settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    batch = make_feeds(
        spark,
        make_delivery(raw.TRANSACTIONS, raw_row_hash=LARGE_PAYLOAD),
        make_delivery(raw.TRANSACTIONS, at="2024-02-01", id_fornecedor_raw="5000"),
    )
    assert count_payload_shuffles(spark, load_transactions, bulk, batch, Run()) == 0
    partner_df = bulk.read(trusted.PARTNERS).where("id_parceiro_natural = '1'")
    assert values(bulk.read(trusted.TRANSACTIONS), "parceiro_sk") == values(
        partner_df, "parceiro_sk"
    )
    quarantine_df = bulk.read(QUARANTINE[raw.TRANSACTIONS])
    assert values(quarantine_df, "reasons") == ["id_fornecedor_raw:orphan"]


def test_upsert_scans_existing_rows_once(spark, warehouse):
    initial_batch = make_feeds(spark, *masters(), make_delivery(raw.TRANSACTIONS))
    layers.load_trusted(warehouse, initial_batch, Run(), sides=())
    correction = make_delivery(raw.TRANSACTIONS, at="2024-02-01", descricao="Nova")
    with recorded_writes() as writes:
        load_transactions(warehouse, make_feeds(spark, correction), Run())
    transactions_uri = warehouse.data_folder(trusted.TRANSACTIONS).uri
    assert sum(len(find_scans(df, transactions_uri)) for df in writes) == 1
    assert values(warehouse.read(trusted.TRANSACTIONS), "descricao_limpa") == ["Nova"]


def test_small_page_size_does_not_inflate_journal_files(spark, tmp_path):
    deliveries = (make_delivery(raw.BOOKKEEPING, id) for id in range(5000))
    df = make_feeds(spark, *deliveries)[raw.BOOKKEEPING]

    def measure_table_bytes(layout: Layout) -> int:
        warehouse = Warehouse(spark, str(tmp_path / str(layout.page_rows)), layout)
        stored_df = warehouse.write(JOURNAL[raw.BOOKKEEPING], df)
        files_df = stored_df.select(
            "_metadata.file_path", "_metadata.file_size"
        ).distinct()
        return sum(values(files_df, "file_size"))

    assert measure_table_bytes(Layout(page_rows=32)) < 1.05 * measure_table_bytes(
        Layout()
    )


def test_transaction_join_does_not_shuffle_settlements(spark, bulk, settings):
    transactions = (make_delivery(raw.TRANSACTIONS, str(id)) for id in range(1, 20_000))
    layers.load_trusted(
        bulk, make_feeds(spark, *masters(), *transactions), Run(), sides=()
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "5k"})
    batch = make_feeds(
        spark,
        make_delivery(raw.RECEIPTS, raw_row_hash=LARGE_PAYLOAD),
        make_delivery(raw.RECEIPTS, at="2024-02-01", id_transacao_raw=20_000),
    )
    assert (
        count_payload_shuffles(spark, load_settlements, bulk, batch, Run(), RECEIPTS)
        == 0
    )
    transaction_df = bulk.read(trusted.TRANSACTIONS).where("id_transacao_natural = '1'")
    inherited_cols = ("transacao_sk", "moeda_sk", "codigo_iso")
    assert values(bulk.read(trusted.RECEIPTS), *inherited_cols) == values(
        transaction_df, *inherited_cols
    )
    assert values(bulk.read(QUARANTINE[raw.RECEIPTS]), "reasons") == [
        "id_transacao_raw:orphan"
    ]


def test_bulk_and_small_batches_produce_same_rows_and_keys(spark, warehouse, bulk):
    deliveries = make_messy_deliveries(seed=2)
    # The second batch has late-arriving parents, older deliveries and duplicates from the first.
    loads = [
        (make_feeds(spark, *part), Run())
        for part in (deliveries[::2], deliveries[1::2] + deliveries[::6])
    ]

    def load_batches(target: Warehouse) -> None:
        for batch, run in loads:
            layers.load_trusted(target, batch, run, sides=[RECEIPTS])

    run_concurrently(
        spark, partial(load_batches, warehouse), partial(load_batches, bulk)
    )
    quarantine_tables = (QUARANTINE[feed] for feed in (raw.TRANSACTIONS, raw.RECEIPTS))
    for table in (trusted.TRANSACTIONS, trusted.RECEIPTS, *quarantine_tables):
        assert not bulk.read(table).isEmpty()
        assert_rows_equal(bulk.read(table), warehouse.read(table))


def test_clustering_curve_index_avoids_interpreted_lambdas(spark, warehouse):
    fact = refined.FACT_TRANSACTIONS
    cluster_exprs = (
        f"string(id % {n}) AS {name}"
        for n, name in zip((7, 500, 11), fact.clustered_by)
    )
    df = spark.range(1000).selectExpr("DATE '2024-03-04' AS data", *cluster_exprs)
    with recorded_writes() as writes:
        stored_df = warehouse.write(fact, apply_defaults(df, fact, Run()))
    [written_df] = writes
    assert not any(
        "lambda" in node.expressions().toString() for node in plan_operators(written_df)
    )
    assert_rows_equal(stored_df.select(df.columns), df)


def test_employee_join_does_not_shuffle_transactions(spark, bulk, settings):
    layers.load_masters(
        bulk, make_feeds(spark, *masters(), make_delivery(raw.EMPLOYEES)), Run()
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    load_transactions(bulk, make_feeds(spark, make_delivery(raw.TRANSACTIONS)), Run())
    with recorded_writes() as writes:
        load_transactions(
            bulk, make_feeds(spark, make_delivery(raw.BOOKKEEPING)), Run()
        )
    exchange_outputs = [
        node.output().toString()
        for df in writes
        for node in plan_operators(df)
        if node.simpleString(100).startswith(
            "Exchange hashpartitioning(funcionario_informado"
        )
    ]
    assert exchange_outputs and not any(
        "valor_liquido" in columns for columns in exchange_outputs
    )
    assert values(bulk.read(trusted.TRANSACTIONS), "id_funcionario_natural") == ["1"]


def test_initial_load_shuffles_only_to_deduplicate_and_write(spark, bulk):
    initial_batch = make_feeds(spark, *masters(), make_delivery(raw.TRANSACTIONS))
    layers.load_trusted(bulk, initial_batch, Run(), sides=())
    batch = make_feeds(
        spark,
        make_delivery(raw.RECEIPTS, comprovante=LARGE_PAYLOAD),
        make_delivery(raw.RECEIPTS, 2, ingestion_id="1", valor_recebido=None),
    )
    assert (
        count_payload_shuffles(spark, load_settlements, bulk, batch, Run(), RECEIPTS)
        == 2
    )
    assert values(bulk.read(trusted.RECEIPTS), RECEIPTS.id, "comprovante") == [
        ("1", LARGE_PAYLOAD)
    ]
    assert values(bulk.read(QUARANTINE[raw.RECEIPTS]), "ingestion_id") == ["1"]
