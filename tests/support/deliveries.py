"""Builders for raw deliveries. All names, tax numbers and contacts are made up for the tests."""

import itertools
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lastro.model import raw
from lastro.model.table import RATE
from lastro.sources.feeds import Feeds

Delivery = tuple[raw.Feed, dict]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    RATE: pa.decimal128(18, 6),
}
_ingestion_id_counter = itertools.count(1)

VALID_PAYLOADS = {
    raw.AREAS: (1, "FIN", "Finanças", "Ana", None),
    raw.CATEGORIES: (1, "Vendas", "RECEITA", "4.1.01"),
    raw.PARTNERS: (1, "Loja Um", "CLIENTE", None, None, None),
    raw.EMPLOYEES: (
        1,
        "Rui",
        "000.111.222-33",
        "Analista",
        "FIN",
        "2020-01-02",
        "10,00",
        "CLT",
    ),
    raw.CURRENCIES: ("BRL", "Real", "R$", "Brasil"),
    raw.TRANSACTIONS: (
        "1",
        "2024-03-04",
        "2024-03-01",
        "1",
        "1",
        "RECEITA",
        "110,00",
        "100,00",
        "BRL",
        "Venda",
        "1",
        "Pix",
        "Pendente",
    ),
    raw.PAYMENTS: (1, 1, "2024-03-04", "100,00", "Pix", None),
    raw.RECEIPTS: (1, 1, "2024-03-04", "100,00", "Pix", None),
    raw.BOOKKEEPING: (1, 1, None, "Apurado", "NF-1"),
    raw.CREDIT_REVIEWS: (1, "Varejo", "A"),
    raw.TERMINATION_NOTICES: (1, "2025-06-30"),
    raw.HOLIDAYS: ("2024-03-04", "Dia de Folga", "NACIONAL"),
}


def make_delivery(
    feed: raw.Feed, id=..., at: str | datetime = "2024-01-01", **columns
) -> Delivery:
    """Build a valid record with a new ingestion id, ingestion time ``at`` and column overrides."""
    row = dict(zip(feed.payload_columns, VALID_PAYLOADS[feed]))
    if id is not ...:
        row[feed.id_field.name] = id
    ingestion_ts = datetime.fromisoformat(at) if isinstance(at, str) else at
    lineage = {
        "ingestion_id": str(uuid.UUID(int=next(_ingestion_id_counter))),
        "ingestion_ts": ingestion_ts.replace(tzinfo=UTC),
        "source_system": "ERP",
        "source_entity": feed.name,
    }
    assert set(columns) <= set(feed.columns)
    return feed, {**row, **lineage, **columns}


def masters() -> list[Delivery]:
    """Return the area, category, partner and currency that the default transaction references."""
    return [
        make_delivery(feed)
        for feed in (raw.AREAS, raw.CATEGORIES, raw.PARTNERS, raw.CURRENCIES)
    ]


def to_arrow_table(feed: raw.Feed, deliveries: Iterable[Delivery]) -> pa.Table:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in feed.fields]
    )
    return pa.Table.from_pylist(
        [row for row_feed, row in deliveries if row_feed is feed], schema
    )


def make_feeds(spark: SparkSession, *deliveries: Delivery) -> Feeds:
    source_feeds = {feed for feed, _ in deliveries}
    dfs_by_feed = {
        feed: spark.createDataFrame(to_arrow_table(feed, deliveries))
        for feed in source_feeds
    }
    return Feeds.of(spark, dfs_by_feed)


def write_raw_tables(folder: Path, deliveries: list[Delivery]) -> str:
    """Write one Parquet file per raw table, in the layout the jobs expect."""
    folder.mkdir(exist_ok=True)
    for feed in (*raw.FEEDS, raw.HOLIDAYS):
        pq.write_table(
            to_arrow_table(feed, deliveries), folder / f"{feed.name}.parquet"
        )
    return str(folder)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame through Arrow, so that evaluating it needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
