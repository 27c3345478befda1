"""Pipeline support tables: quarantine, journals, holidays and opening balances."""

from dataclasses import replace

from lastro.model import raw, refined
from lastro.model.table import MONEY, ETL_METADATA_FIELDS, Field, Table, required

_SMALL_FEEDS = (raw.AREAS, raw.CATEGORIES, raw.CURRENCIES)


def _unconstrained_fields(feed: raw.Feed) -> tuple[Field, ...]:
    return tuple(Field(field.name, field.type) for field in feed.fields)


def _build_quarantine_table(feed: raw.Feed) -> Table:
    """Define a feed's quarantine table. Ledger rows are looked up by transaction and parent IDs."""
    entry_id_columns = (raw.ENTRY_ID_FIELD.name,) if feed in raw.LEDGER_FEEDS else ()
    parent_id_columns = (
        field.read_name for field in feed.payload[1:] if field.meaning is raw.ID
    )
    lookup_columns = tuple(dict.fromkeys((*entry_id_columns, *parent_id_columns)))
    rejection_fields = required("reasons"), required("n_copies", "bigint")
    return Table(
        "quarantine",
        feed.name,
        f"Deliveries of {feed.full_name} that the trusted layer refuses, untouched",
        (
            *_unconstrained_fields(feed),
            *rejection_fields,
            *ETL_METADATA_FIELDS,
            *map(Field, lookup_columns),
        ),
        grain=("ingestion_id",),
        order=entry_id_columns,
        searched_by=("ingestion_id", *lookup_columns) if lookup_columns else (),
    )


QUARANTINE = {
    feed: _build_quarantine_table(feed) for feed in (*raw.TABLES, raw.CURRENCIES)
}

FACT_QUARANTINE = {
    fact: Table(
        "quarantine",
        fact.name,
        f"Trusted rows that {fact.full_name} cannot take",
        (
            required("natural_id"),
            required("data", "date"),
            required("valor", MONEY),
            required("reason"),
            *ETL_METADATA_FIELDS,
        ),
        grain=("natural_id",),
        searched_by=("natural_id",),
    )
    for fact in (
        refined.FACT_TRANSACTIONS,
        refined.FACT_PAYMENTS,
        refined.FACT_RECEIPTS,
    )
}

RULE_COUNTS = Table(
    "quarantine",
    "contagem_por_regra",
    "Quarantined deliveries per table, source system and broken rule",
    (
        required("tabela"),
        required("source_system"),
        required("rule"),
        required("n_deliveries", "bigint"),
        required("n_rows", "bigint"),
    ),
    grain=("tabela", "source_system", "rule"),
)

# SCD2 history drops no-op updates, but a backdated row can turn one into a real change.
# Supplementary records can also arrive before the record they enrich. Journals retain both.
JOURNAL = {
    feed: replace(
        feed,
        layer="journal",
        comment=f"Deliveries of {feed.full_name} that the trusted layer has seen",
        fields=_unconstrained_fields(feed),
        period_of=None,
        bucket_of=None if feed in _SMALL_FEEDS else feed.id_field.name,
        order=(feed.id_field.name,),
        searched_by=(
            (feed.id_field.name, "ingestion_id") if feed is raw.BOOKKEEPING else ()
        ),
    )
    for feed in raw.FEEDS
    if feed not in raw.LEDGER_FEEDS
}

HOLIDAYS = Table(
    "control",
    "feriados",
    "The days that are holidays",
    (required("data", "date"),),
    grain=("data",),
)

OPENING_BALANCES = Table(
    "control",
    "saldos_abertura",
    "The balance that an area and currency opens with, where it is not zero",
    (
        required("id_area_natural"),
        required("codigo_iso"),
        required("data", "date"),
        required("saldo_inicial", MONEY),
    ),
    grain=("id_area_natural", "codigo_iso"),
)
