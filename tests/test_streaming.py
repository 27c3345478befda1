"""Streaming results match the batch results regardless of arrival order or point of failure."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from lastro.model import raw, trusted
from lastro.model.run import Run
from lastro.model.sides import RECEIPTS
from lastro.model.support import JOURNAL, QUARANTINE
from lastro.operators.history import find_history_violations
from lastro.plans.layers import load_trusted
from lastro.plans.merging import stored_rows
from lastro.sources.feeds import Feeds
from lastro.sources.layout import Layout
from lastro.sources.warehouse import Warehouse
from lastro.streaming.flows import DAILY_FLOWS, update_daily_flows
from lastro.streaming.links import RECEIPT_LINKS, SEEN_ENTRIES, follow_receipt_links
from lastro.streaming.loads import follow_partners
from lastro.streaming.monitor import FEED_HEALTH, follow_feed_health
from lastro.streaming.watching import WatchConfig, start_feed_stream
from tests.support.comparing import assert_rows_equal, expected_records, values
from tests.support.deliveries import to_arrow_table, make_delivery, make_feeds, masters
from tests.support.plans import counting_reads, recorded_writes, find_scans
from tests.support.stopping import stopping_after


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), Layout(months=12))


@pytest.fixture
def stream(warehouse, tmp_path):
    """Run a stream after each input batch. The last run fails partway through and is retried."""
    watch_config = WatchConfig(str(tmp_path / "incoming"))

    def run_stream(
        start_query, batches: list[dict], fails_after, after_each=lambda: None
    ):
        for batch_number, tables in enumerate(batches, start=1):
            for feed, arrow_table in tables.items():
                (tmp_path / "incoming" / feed.name).mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    arrow_table,
                    tmp_path / "incoming" / feed.name / f"{batch_number}.parquet",
                )
            if batch_number == len(batches):
                with stopping_after(warehouse, fails_after):
                    start_query(warehouse, watch_config).awaitTermination()
            start_query(warehouse, watch_config).awaitTermination()
            after_each()

    return run_stream


def split_into_two_batches(folder: str, *feeds: raw.Feed) -> list[dict]:
    """Split each feed into two batches of alternating rows. The source rows are unordered."""
    tables = {feed: pq.read_table(f"{folder}/{feed.name}.parquet") for feed in feeds}
    return [
        {feed: table[offset::2] for feed, table in tables.items()} for offset in (0, 1)
    ]


def make_batch(*deliveries) -> dict:
    return {feed: to_arrow_table(feed, deliveries) for feed, _ in deliveries}


def read_quarantine(warehouse, feed: raw.Feed):
    return warehouse.read(QUARANTINE[feed]).select(
        "ingestion_id", "reasons", "n_copies"
    )


def test_partner_history_is_valid_after_every_batch(warehouse, stream, messy_folder):
    def assert_valid_history():
        assert find_history_violations(
            warehouse.read(trusted.PARTNERS), "id_parceiro_natural"
        ).isEmpty()

    batches = split_into_two_batches(messy_folder, raw.PARTNERS, raw.CREDIT_REVIEWS)
    stream(follow_partners, batches, JOURNAL[raw.PARTNERS], assert_valid_history)
    assert_rows_equal(
        warehouse.read(trusted.PARTNERS),
        expected_records("trusted_partners", messy_folder),
    )
    rejects = expected_records("master_rejects", messy_folder)
    partner_rejects = [row for row in rejects if row["tabela"] == raw.PARTNERS.name]
    assert_rows_equal(partner_rejects, read_quarantine(warehouse, raw.PARTNERS))


def test_daily_flows_rewrite_only_partitions_affected_by_changed_entry(
    spark, warehouse
):
    def load(*deliveries) -> None:
        load_trusted(warehouse, make_feeds(spark, *deliveries), Run(), sides=[RECEIPTS])
        update_daily_flows(warehouse)

    later_receipt = make_delivery(
        raw.RECEIPTS, 2, id_transacao_raw=2, data_recebimento="2025-01-01"
    )
    entries = (make_delivery(raw.TRANSACTIONS, id) for id in "12")
    load(*masters(), *entries, make_delivery(raw.RECEIPTS), later_receipt)
    load(make_delivery(raw.TRANSACTIONS, "2", "2024-02-01", moeda=None))
    expected_flows = [(date(2024, 3, 4), "BRL"), (date(2025, 1, 1), "XXX")]
    assert values(warehouse.read(DAILY_FLOWS), "data", "codigo_iso") == expected_flows
    assert warehouse.changed_partitions(DAILY_FLOWS, since=1) == {202501}


def test_daily_flows_apply_corrections_without_rescanning_settlements(spark, warehouse):
    def load(*deliveries) -> None:
        load_trusted(warehouse, make_feeds(spark, *deliveries), Run(), sides=[RECEIPTS])

    def make_receipt(receipt_id: int | None, ingested_at: str, day: int, **columns):
        return make_delivery(
            raw.RECEIPTS,
            receipt_id,
            ingested_at,
            data_recebimento=f"2024-03-0{day}",
            **columns,
        )

    initial_receipts = make_receipt(1, "2024-01-01", 4), make_receipt(
        2, "2024-01-01", 5
    )
    load(*masters(), make_delivery(raw.TRANSACTIONS), *initial_receipts)
    update_daily_flows(warehouse)
    correction = make_receipt(1, "2024-02-01", 5, valor_recebido="7,00")
    invalid_receipts = make_receipt(None, "2024-02-01", 6), make_receipt(
        3, "2024-02-01", 6, id_transacao_raw=None
    )
    load(correction, correction, *initial_receipts, *invalid_receipts)
    with recorded_writes() as writes:
        update_daily_flows(warehouse)
    assert not any(
        find_scans(df, warehouse.data_folder(trusted.RECEIPTS).uri) for df in writes
    )
    update_daily_flows(warehouse)
    totals = values(
        warehouse.read(DAILY_FLOWS), "data", "n_movements", "entradas", "saidas"
    )
    assert totals == [(date(2024, 3, 5), 2, 107, 0)]


def test_daily_flows_handle_concurrent_entry_change(spark, warehouse, monkeypatch):
    def load(*deliveries) -> None:
        load_trusted(warehouse, make_feeds(spark, *deliveries), Run(), sides=[RECEIPTS])

    def lookup_after_concurrent_change(*args, **kwargs):
        monkeypatch.undo()
        load(make_delivery(raw.TRANSACTIONS, at="2024-02-01", moeda=None))
        return stored_rows(*args, **kwargs)

    load(*masters(), make_delivery(raw.TRANSACTIONS), make_delivery(raw.RECEIPTS))
    update_daily_flows(warehouse)
    load(make_delivery(raw.RECEIPTS, at="2024-02-01", data_recebimento="2024-03-05"))
    monkeypatch.setattr(
        "lastro.streaming.flows.stored_rows", lookup_after_concurrent_change
    )
    update_daily_flows(warehouse)
    assert values(warehouse.read(DAILY_FLOWS), "data", "codigo_iso") == [
        (date(2024, 3, 5), "XXX")
    ]


def test_reading_one_feed_of_micro_batch_does_not_scan_other_feeds(
    spark, warehouse, tmp_path
):
    null_receipt = raw.RECEIPTS, dict.fromkeys(raw.RECEIPTS.columns)
    input_batch = make_batch(
        null_receipt,
        null_receipt,
        *(make_delivery(raw.PAYMENTS, id) for id in range(50)),
    )
    for feed, arrow_table in input_batch.items():
        (tmp_path / feed.name).mkdir()
        pq.write_table(arrow_table, tmp_path / feed.name / "1.parquet")
    counts_by_feed = {}

    def record_counts(batch: Feeds, run: Run) -> None:
        for feed in raw.LEDGER_FEEDS:
            with counting_reads(spark) as rows_read:
                rows = batch[feed].collect()
            counts_by_feed[feed] = len(rows), rows_read()

    watch_config = WatchConfig(str(tmp_path))
    start_feed_stream(
        warehouse, "counted", raw.LEDGER_FEEDS, watch_config, record_counts
    ).awaitTermination()
    assert counts_by_feed == {
        raw.TRANSACTIONS: (0, 0),
        raw.PAYMENTS: (50, 50),
        raw.RECEIPTS: (2, 2),
    }


def test_receipt_links_handle_late_arriving_and_redelivered_entries(warehouse, stream):
    def make_receipt(receipt_id: int, entry_id: int | None):
        return make_delivery(
            raw.RECEIPTS, receipt_id, "2024-02-01", id_transacao_raw=entry_id
        )

    def make_entry(entry_id: str, ingested_at: str, partner_id: str | None):
        return make_delivery(
            raw.TRANSACTIONS, entry_id, ingested_at, id_fornecedor_raw=partner_id
        )

    duplicate, *others = (
        make_receipt(1, 7),
        make_receipt(2, 8),
        make_receipt(3, 9),
        make_receipt(4, None),
    )
    batches = [
        make_batch(duplicate, *others, make_entry("8", "2024-03-01", "5")),
        make_batch(
            make_entry(" 007 ", "2024-03-01", "1"),
            make_entry("7", "2024-04-01", None),
            duplicate,
        ),
        make_batch(make_entry("8", "2024-01-01", "6"), make_receipt(5, 7)),
    ]
    stream(follow_receipt_links, batches, SEEN_ENTRIES)
    output_columns = (
        "id_recebimento_natural",
        "status",
        "id_parceiro_natural",
        "linked_at",
        "came_early",
    )
    assert values(warehouse.read(RECEIPT_LINKS), *output_columns) == [
        ("1", "linked", None, datetime(2024, 3, 1), True),
        ("2", "linked", "5", datetime(2024, 2, 1), False),
        ("3", "waiting", None, None, None),
        ("5", "linked", None, datetime(2024, 3, 1), True),
    ]


def test_monitor_detects_duplicates_across_batches_and_is_idempotent_on_retry(
    warehouse, stream
):
    def make_entry(ingested_at: str, **columns):
        return make_delivery(raw.TRANSACTIONS, at=ingested_at, **columns)

    malformed = make_entry("2024-05-03 09:00", valor_bruto="12.34")
    batches = [
        make_batch(malformed, malformed, make_entry("2025-01-01", data_transacao=None)),
        make_batch(malformed, make_entry("2024-05-03 23:59"), make_entry("2024-05-04")),
    ]
    stream(follow_feed_health, batches, FEED_HEALTH)
    output_columns = (
        "load_day",
        "n_rows",
        "n_deliveries",
        "n_unreadable",
        "n_backdated",
        "last_load",
    )
    assert values(warehouse.read(FEED_HEALTH), *output_columns) == [
        (date(2024, 5, 3), 4, 2, 1, 0, datetime(2024, 5, 3, 23, 59)),
        (date(2024, 5, 4), 1, 1, 0, 1, datetime(2024, 5, 4)),
        (date(2025, 1, 1), 1, 1, 1, 0, datetime(2025, 1, 1)),
    ]
