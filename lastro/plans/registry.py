"""Key registry for consumers that need surrogate keys to increase in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.values import value_of
from lastro.model import raw
from lastro.model.table import Table, required
from lastro.operators.keys import assign_sequential_keys
from lastro.sources.warehouse import Warehouse

TRANSACTION_KEYS = Table(
    "control",
    "chaves_transacoes",
    "A key for every entry id ever delivered, in order of first delivery",
    (
        required("id_transacao_natural"),
        required("first_seen", "timestamp"),
        required("load_number", "int"),
        required("transacao_sk", "bigint"),
    ),
    key="transacao_sk",
    grain=("id_transacao_natural",),
)


def register_entries(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Assign keys above the stored maximum to new entry ids. The registry is append-only."""
    table = TRANSACTION_KEYS
    id_column = TRANSACTION_KEYS.natural_id
    version = warehouse.version(table)
    new_entries = (
        deliveries.groupBy(value_of(raw.TRANSACTIONS.id_field).alias(id_column))
        .agg(F.min("ingestion_ts").alias("first_seen"))
        .where(F.isnotnull(id_column))
        .join(warehouse.read(table).select(id_column, table.key), id_column, "left")
        .where(F.isnull(table.key))
        .select(id_column, "first_seen", F.lit(version.number + 1).alias("load_number"))
    )
    keyed_entries = assign_sequential_keys(
        new_entries, table.key, ["first_seen", id_column], above=version.last_key
    )
    draft = warehouse.stage(table, keyed_entries, replacing=())
    # Keys are contiguous, so the highest key equals the row count, read from Parquet footers.
    warehouse.publish(
        draft.amend(last_key=warehouse.read(table, version=draft.version).count())
    )
    return warehouse.read(table)
