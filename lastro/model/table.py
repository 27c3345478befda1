"""Classes and helpers for declaring table schemas, constraints and storage layout."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
RATE = "decimal(18,6)"

PLACEHOLDER_KEY = -1
PLACEHOLDER_ID = "-1"
INTERNAL_SOURCE_SYSTEM = "SISTEMA"


class RunDefault(Enum):
    """Column defaults taken from the run, not the system clock, so retries are deterministic."""

    BATCH_ID = "batch_id"
    TIME = "time"
    DAY = "day"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. Nulls pass every constraint except ``required``.

    ``bulky`` columns are excluded from the before image of a change record.
    """

    name: str
    type: str = "string"
    required: bool = False
    allowed: tuple = ()
    between: tuple[int, int] | None = None
    width: int | None = None
    uuid: bool = False
    parent: "Table | None" = None
    default: object = None
    bulky: bool = False

    @property
    def cast(self) -> str:
        """The SQL expression that casts this column to its declared type."""
        return f"CAST({self.name} AS {self.type}) AS {self.name}"


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A warehouse table definition.

    key: the surrogate key.
    grain: the business key columns that uniquely identify a row.
    unique: additional column sets that must be unique.
    amount: the main monetary column, whose sum is the table's control total.
    period_of: the date or timestamp column used to partition the table by month.
    daily: whether to partition ``period_of`` by day instead.
    bucket_of: the ID column used to hash-partition a table that has no date partitioning.
    subfolder_of: a string column used for subpartitioning.
    order: the sort order within files, which enables data skipping via Parquet statistics.
    clustered_by: string columns to cluster by instead of sorting, for equal data skipping on each.
    short_pages: whether to write small Parquet pages, worthwhile when filters skip within files.
    searched_by: ID columns used for point lookups, written with Bloom filters.
    joined_by: a unique ID column used to bucket the files in each partition, so that a join on it
        does not shuffle the table.
    unaudited: metadata columns whose changes do not count as row updates.
    placeholder: the column values of the "unknown" dimension member.
    """

    layer: str
    name: str
    comment: str
    fields: tuple[Field, ...]
    key: str | None = None
    grain: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    amount: str | None = None
    period_of: str | None = None
    daily: bool = False
    bucket_of: str | None = None
    subfolder_of: str | None = None
    order: tuple[str, ...] = ()
    clustered_by: tuple[str, ...] = ()
    short_pages: bool = False
    searched_by: tuple[str, ...] = ()
    joined_by: str | None = None
    unaudited: tuple[str, ...] = ()
    placeholder: Mapping[str, object] | None = None

    def __repr__(self) -> str:
        return self.full_name

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def natural_id(self) -> str:
        """The natural key column, which identifies an entity across all its versions."""
        return self.grain[0]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


def required(name: str, type: str = "string", **kwargs) -> Field:
    """Define a non-nullable field."""
    return Field(name, type, required=True, **kwargs)


def foreign_key(parent: Table, required: bool = True) -> Field:
    """Define a foreign key field named after the parent table's surrogate key."""
    return Field(parent.key, "bigint", required=required, parent=parent)


VALIDITY_FIELDS = (
    required("vigencia_inicio", "date", default=RunDefault.DAY),
    Field("vigencia_fim", "date"),
    required("is_current", "boolean", default=True),
)

ETL_METADATA_FIELDS = (
    Field("etl_batch_id", uuid=True, default=RunDefault.BATCH_ID),
    required("criado_em", "timestamp", default=RunDefault.TIME),
    required("atualizado_em", "timestamp", default=RunDefault.TIME),
)

AUDIT_FIELDS = (*ETL_METADATA_FIELDS, required("source_system"))
INTERNAL_AUDIT_FIELDS = (
    *ETL_METADATA_FIELDS,
    required("source_system", default=INTERNAL_SOURCE_SYSTEM),
)
