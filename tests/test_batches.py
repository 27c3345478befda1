"""Tests that the cost of an incremental load scales with the changed data, not warehouse size."""

from datetime import date

import pytest

from lastro.model import raw, refined, trusted
from lastro.model.run import Calendar, Run
from lastro.model.sides import RECEIPTS
from lastro.model.support import JOURNAL, QUARANTINE
from lastro.operators.balances import aggregate_daily_flows, running_balances
from lastro.plans import layers, star
from lastro.plans.entries import load_settlements, load_transactions
from lastro.plans.ledger import StoredLedger
from lastro.plans.resizing import split_buckets
from lastro.session import run_concurrently
from lastro.sources.catalog import SqlCatalog
from lastro.sources.layout import Layout
from lastro.sources.warehouse import Warehouse
from tests.support.comparing import assert_rows_equal, index_by_key, to_records, values
from tests.support.deliveries import make_delivery, make_feeds, masters
from tests.support.plans import (
    counting_reads,
    is_shuffled_before_its_join,
    recorded_writes,
    find_scans,
)
from tests.support.stopping import stopping_after

CALENDAR = Calendar(date(2024, 3, 1), date(2024, 4, 30))
SIZES = (2100, 21_000)


def load(warehouse: Warehouse, *deliveries) -> None:
    layers.load_through_facts(
        warehouse, make_feeds(warehouse.spark, *deliveries), Run(), [RECEIPTS]
    )
    star.load_balances(warehouse, Run())


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    """Build one warehouse per size, scaling ledger, receipts, journal, partners and quarantines."""

    def build_warehouse(size: int) -> Warehouse:
        root = str(tmp_path_factory.mktemp("batches"))
        deliveries = [*masters(), make_delivery(raw.AREAS, 2)]
        for n in range(1, size):
            day = f"2024-0{3 + n % 2}-{10 + n % 17}"
            area = str(1 + n % 3 // 2)
            deliveries += [
                make_delivery(
                    raw.TRANSACTIONS, str(n), data_transacao=day, id_area_raw=area
                ),
                make_delivery(
                    raw.RECEIPTS, n, id_transacao_raw=n, data_recebimento=day
                ),
                make_delivery(raw.BOOKKEEPING, n),
                (
                    make_delivery(raw.PARTNERS, n),
                    make_delivery(raw.TRANSACTIONS, f"refused-{n}", valor_bruto=None),
                    make_delivery(raw.RECEIPTS, -n, id_transacao_raw=-n),
                )[n % 3],
            ]
        layout = Layout(buckets=2, join_buckets=2, file_rows=500, group_rows=100)
        load(warehouse := Warehouse(spark, root, layout, CALENDAR), *deliveries)
        return warehouse

    return run_concurrently(
        spark, *(lambda size=size: build_warehouse(size) for size in SIZES)
    )


def test_incremental_load_scans_similar_row_count_in_10x_warehouse(spark, filled):
    batch = [
        make_delivery(
            raw.TRANSACTIONS, "1500", "2024-05-01", id_area_raw="2", moeda="???"
        ),
        make_delivery(raw.TRANSACTIONS, "90000", "2024-05-01"),
        make_delivery(raw.BOOKKEEPING, 90000, "2024-05-01"),
        make_delivery(raw.RECEIPTS, 2000, "2024-05-01", id_transacao_raw=90000),
        make_delivery(raw.RECEIPTS, 90001, "2024-05-01", id_transacao_raw=90001),
    ]
    rows_read = []
    for size, warehouse in zip(SIZES, filled):
        with counting_reads(spark) as get_rows_read:
            load(warehouse, *batch)
        rows_read.append(get_rows_read())
        ledger = StoredLedger(warehouse)
        assert ledger.entries().count() == size
        updated_df = ledger.settlement_facts(RECEIPTS).where("codigo_iso = 'XXX'")
        assert values(updated_df, RECEIPTS.id, "id_area_natural") == [("1500", "2")]
        rebuilt_df = running_balances(
            aggregate_daily_flows(ledger.cash_movements()), CALENDAR.end
        )
        assert_rows_equal(ledger.daily_balances(), rebuilt_df)
    assert rows_read[1] < 1.3 * rows_read[0], rows_read


def test_settlement_join_does_not_shuffle_stored_ledger(spark, filled, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse = filled[0]
    batch = make_feeds(spark, make_delivery(raw.RECEIPTS, 70000, id_transacao_raw=9))
    with recorded_writes() as written_dfs:
        load_settlements(warehouse, batch, Run(), RECEIPTS)
        star.load_settlement_fact(warehouse, Run(), RECEIPTS)
    ledger_uri = warehouse.data_folder(trusted.TRANSACTIONS).uri
    joined_dfs = [df for df in written_dfs if find_scans(df, ledger_uri)]
    assert len(joined_dfs) == 2
    assert not any(is_shuffled_before_its_join(df, ledger_uri) for df in joined_dfs)


def test_late_receipt_recomputes_only_affected_series_from_receipt_date(
    filled, monkeypatch
):
    warehouse = filled[0]
    table = refined.FACT_BALANCES
    recomputed = []
    star.load_balances(warehouse, Run())
    before = index_by_key(warehouse.read(table), *table.grain)

    def spy_running_balances(*args):
        recomputed.extend(to_records(running_balances(*args)))
        return running_balances(*args)

    monkeypatch.setattr(star, "running_balances", spy_running_balances)
    late_receipt = make_delivery(
        raw.RECEIPTS, 80000, id_transacao_raw=2, data_recebimento="2024-04-01"
    )
    load(warehouse, late_receipt)
    april_keys = [("2", "BRL", date(2024, 4, day)) for day in range(1, 31)]
    assert values(recomputed, *table.grain) == april_keys
    after = index_by_key(warehouse.read(table), *table.grain)
    assert sorted(key for key in after if after[key] != before[key]) == april_keys
    assert {
        after[key]["saldo_final"] - before[key]["saldo_final"] for key in april_keys
    } == {100}


def test_rebucketed_ledger_preserves_rows_and_supports_upserts_by_id(filled):
    warehouse, table = filled[0], trusted.TRANSACTIONS
    rows = to_records(warehouse.read(table))
    fact_version = warehouse.version(refined.FACT_TRANSACTIONS)
    split_buckets(warehouse, join_buckets=6)
    assert_rows_equal(warehouse.read(table), rows)
    star.load_transaction_fact(warehouse, Run())
    assert warehouse.version(refined.FACT_TRANSACTIONS) == fact_version
    updates = (
        make_delivery(raw.TRANSACTIONS, id, "2024-06-01", descricao="new")
        for id in "12345678"
    )
    layers.load_trusted(
        warehouse, make_feeds(warehouse.spark, *updates), Run(), sides=()
    )
    counts_df = warehouse.read(table).selectExpr(
        "count(*)", "count_if(descricao_limpa = 'new')"
    )
    assert counts_df.first() == (len(rows), 8) and warehouse.version(table).buckets == 6


def test_late_arriving_master_data_scans_only_referencing_transactions(spark, filled):
    early_feeds = make_feeds(
        spark,
        make_delivery(raw.TRANSACTIONS, "95000", moeda="USD"),
        make_delivery(raw.BOOKKEEPING, 95000, id_funcionario_raw=77),
        make_delivery(
            raw.TRANSACTIONS, "95001", id_area_raw="3", id_fornecedor_raw=" 99999 "
        ),
    )
    late_feeds = make_feeds(
        spark,
        make_delivery(raw.AREAS, 3, codigo_area="RH"),
        make_delivery(raw.EMPLOYEES, 77, departamento="RH"),
        make_delivery(raw.PARTNERS, 99999),
        make_delivery(raw.CURRENCIES, "USD"),
    )

    def prepare(warehouse: Warehouse) -> None:
        load_transactions(warehouse, early_feeds, Run())
        layers.load_masters(warehouse, late_feeds, Run())

    run_concurrently(
        spark, *(lambda target=target: prepare(target) for target in filled)
    )
    rows_read = []
    id_filter = "id_transacao_natural IN ('95000', '95001')"
    for warehouse in filled:
        assert (
            warehouse.read(QUARANTINE[raw.TRANSACTIONS]).where(id_filter).count() == 1
        )
        with counting_reads(spark) as get_rows_read:
            load_transactions(warehouse, late_feeds, Run())
        rows_read.append(get_rows_read())
        transactions_df = warehouse.read(trusted.TRANSACTIONS).where(id_filter)
        foreign_keys = values(
            transactions_df,
            "id_parceiro_natural",
            "id_funcionario_natural",
            "codigo_iso",
        )
        assert foreign_keys == [("1", "77", "USD"), ("99999", "-1", "BRL")]
        assert warehouse.read(QUARANTINE[raw.TRANSACTIONS]).where(id_filter).isEmpty()
    assert rows_read[1] < 1.3 * rows_read[0], rows_read


def test_rebucketing_master_tables_from_8_to_64_resumes_after_failure(spark, warehouse):
    def load_partners(*deliveries) -> None:
        layers.load_masters(warehouse, make_feeds(spark, *deliveries), Run())
        star.load_dimension(warehouse, Run(), trusted.PARTNERS)

    tables = (trusted.PARTNERS, refined.DIM_PARTNER, JOURNAL[raw.PARTNERS])
    load_partners(*(make_delivery(raw.PARTNERS, n) for n in range(1000)))
    initial_rows = to_records(warehouse.read(trusted.PARTNERS))
    with stopping_after(warehouse, trusted.PARTNERS):
        split_buckets(warehouse, 64)
    assert_rows_equal(warehouse.read(trusted.PARTNERS), initial_rows)
    load_partners(
        make_delivery(raw.PARTNERS, 5, "2024-02-01", nome_fornecedor="Loja Nova")
    )

    warehouse = Warehouse(spark, warehouse.root.uri)
    split_buckets(warehouse)
    versions = {table: warehouse.version(table) for table in tables}
    load_partners(
        make_delivery(raw.PARTNERS, 7, "2024-02-01", nome_fornecedor="Loja Nova")
    )
    for table, version in versions.items():
        assert len({bucket for _, bucket in version.parts}) == version.buckets == 64
        assert len(warehouse.changed_partitions(table, version.number)) == 1
        assert warehouse.read(table).count() == 1002
    first_versions_df = warehouse.read(refined.DIM_PARTNER).where("is_first")
    assert values(first_versions_df, "parceiro_sk", "criado_em") == values(
        initial_rows, "parceiro_sk", "criado_em"
    )
    catalog = SqlCatalog(warehouse, prefix="split_")
    catalog.register(refined.DIM_PARTNER)
    assert (
        catalog.scan(refined.DIM_PARTNER).where("id_parceiro_natural = '7'").count()
        == 2
    )
