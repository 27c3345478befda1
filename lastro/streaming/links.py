"""Link streaming receipts to streaming ledger entries, regardless of arrival order."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lastro.folders import Scratch
from lastro.functions.values import value_of
from lastro.model import raw
from lastro.model.run import Run
from lastro.model.table import Field, Table, required
from lastro.model.trusted import DELIVERY_COLUMNS
from lastro.operators.deliveries import latest
from lastro.operators.joins import lookup
from lastro.operators.shaping import union_by_name
from lastro.plans.entities import TRANSACTION_ID
from lastro.plans.merging import merge, stored_rows
from lastro.session import run_concurrently
from lastro.sources.feeds import Feeds
from lastro.sources.warehouse import Warehouse
from lastro.streaming.watching import WatchConfig, start_feed_stream

SEEN_ENTRIES = Table(
    "control",
    "lancamentos_vistos",
    "When each entry id was first delivered, and the partner of its latest delivery",
    (
        required(TRANSACTION_ID),
        required("first_seen", "timestamp"),
        Field("id_parceiro_natural"),
        *(raw.TRANSACTIONS[name] for name in DELIVERY_COLUMNS),
    ),
    grain=(TRANSACTION_ID,),
    period_of="first_seen",
    order=(TRANSACTION_ID,),
    searched_by=(TRANSACTION_ID,),
)

RECEIPT_LINKS = Table(
    "marts",
    "vinculos_recebimentos",
    "Every receipt delivery, linked to its entry or waiting for it",
    (
        required("ingestion_id"),
        required("ingestion_ts", "timestamp"),
        Field("id_recebimento_natural"),
        required(TRANSACTION_ID),
        required("status"),
        Field("id_parceiro_natural"),
        Field("linked_at", "timestamp"),
        Field("came_early", "boolean"),
    ),
    grain=("ingestion_id",),
    period_of="ingestion_ts",
    order=(TRANSACTION_ID,),
    searched_by=(TRANSACTION_ID,),
)


def follow_receipt_links(warehouse: Warehouse, watch: WatchConfig) -> StreamingQuery:
    """Start a stream that updates ``RECEIPT_LINKS``. Unmatched receipts never expire."""
    load = partial(link_receipts, warehouse)
    return start_feed_stream(
        warehouse, "receipt_links", [raw.RECEIPTS, raw.TRANSACTIONS], watch, load
    )


def link_receipts(warehouse: Warehouse, batch: Feeds, run: Run) -> None:
    """Link the batch's receipts and relink stored receipts whose transaction ID is in the batch."""
    receipts = batch[raw.RECEIPTS].select(
        *_id_columns(raw.RECEIPTS, "id_recebimento_raw", "id_transacao_raw"),
        "ingestion_id",
        "ingestion_ts",
    )
    deliveries = batch[raw.TRANSACTIONS].select(
        *_id_columns(raw.TRANSACTIONS, "id_transacao_raw", "id_fornecedor_raw"),
        F.col("ingestion_ts").alias("first_seen"),
        *DELIVERY_COLUMNS,
    )
    with Scratch(warehouse.spark) as scratch:
        transaction_ids = union_by_name(
            df.select(TRANSACTION_ID) for df in (receipts, deliveries)
        )
        transaction_ids = scratch.keep(transaction_ids.distinct())

        def read_matching_rows(table: Table) -> DataFrame:
            return scratch.keep(stored_rows(warehouse, table, transaction_ids))

        stored_entries, stored_links = run_concurrently(
            warehouse.spark,
            partial(read_matching_rows, SEEN_ENTRIES),
            partial(read_matching_rows, RECEIPT_LINKS),
        )
        entries = latest(
            union_by_name([deliveries, stored_entries]).where(
                F.isnotnull(TRANSACTION_ID)
            ),
            [TRANSACTION_ID],
            F.min("first_seen").alias("first_seen"),
            columns=["id_parceiro_natural", *DELIVERY_COLUMNS],
        )
        known_receipts = union_by_name(
            [receipts, stored_links.select(receipts.columns)]
        )
        links = _link_receipts(
            known_receipts.where(F.isnotnull(TRANSACTION_ID)).distinct(), entries
        )
        warehouse.publish(
            *run_concurrently(
                warehouse.spark,
                partial(merge, warehouse, SEEN_ENTRIES, entries, run, stored_entries),
                partial(merge, warehouse, RECEIPT_LINKS, links, run, stored_links),
            )
        )


def _id_columns(feed: raw.Feed, *names: str) -> list[Column]:
    return [value_of(feed[name]).alias(feed[name].read_name) for name in names]


def _link_receipts(receipts: DataFrame, entries: DataFrame) -> DataFrame:
    entry_lookup = entries.select(TRANSACTION_ID, "first_seen", "id_parceiro_natural")
    is_linked = F.isnotnull("first_seen")
    return lookup(receipts, entry_lookup, TRANSACTION_ID).withColumns(
        {
            "status": F.when(is_linked, "linked").otherwise("waiting"),
            "linked_at": F.when(is_linked, F.greatest("ingestion_ts", "first_seen")),
            "came_early": F.col("ingestion_ts") < F.col("first_seen"),
        }
    )
