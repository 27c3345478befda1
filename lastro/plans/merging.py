"""Idempotent writes to stored tables, so a load can safely be repeated or restarted.

Write functions return drafts. A loader stages several concurrently and publishes them in an order
that makes a failure between any two of them safe.
"""

import uuid
from collections.abc import Collection, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.folders import COMPRESSION_OPTIONS
from lastro.model.run import Run
from lastro.model.table import PLACEHOLDER_KEY, Table
from lastro.operators.changes import (
    ACTION,
    DELETED,
    FORMER,
    INSERTED,
    REWRITTEN,
    SIGN,
    to_signed_rows,
    find_changes,
    before_image_fields,
)
from lastro.operators.constraints import enforce_constraints
from lastro.operators.deliveries import latest
from lastro.operators.joins import semi_join, lookup
from lastro.operators.keys import generate_surrogate_key
from lastro.operators.shaping import apply_defaults, union_by_name
from lastro.plans.searching import (
    KeyLookup,
    collect_file_paths,
    rows_with,
    read_unmatched_rows,
)
from lastro.session import run_concurrently
from lastro.sources.warehouse import FILE_COLUMN, Draft, Part, TableVersion, Warehouse


def read_members(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a table, excluding its placeholder row."""
    return drop_placeholder(warehouse.read(table), table)


def drop_placeholder(rows: DataFrame, table: Table) -> DataFrame:
    return (
        rows.where(f"{table.key} != {PLACEHOLDER_KEY}") if table.placeholder else rows
    )


def stored_rows(
    warehouse: Warehouse, table: Table, keys: DataFrame, keys_first: bool = True
) -> DataFrame:
    """Return the stored rows matching ``keys`` with their file paths, as ``merge`` expects."""
    return drop_placeholder(
        KeyLookup(warehouse, table, keys).located(keys_first), table
    )


def merge(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    run: Run,
    replacing: DataFrame | None = None,
) -> Draft:
    """Stage a merge in which ``rows`` replace those in ``replacing``, or the whole table if None.

    Rows are matched on the table's grain, so ``replacing`` (see ``stored_rows``) must contain every
    stored row that matches ``rows``. Matched rows keep their surrogate key and creation time, and
    new rows get keys above the highest ever used. Constraints are enforced on tables with a
    surrogate key. Only files containing an updated or deleted row are rewritten.
    """
    if not warehouse.exists(table):
        return create(warehouse, table, rows, run)

    if replacing is None:
        replacing = drop_placeholder(warehouse.read_located(table), table)
    changes = find_changes(replacing, rows, table, run, FILE_COLUMN)
    if table.key and table.key not in rows.columns:
        changes = assign_surrogate_keys(warehouse, table, changes)
    change_set_id = uuid.uuid4().hex
    changes.write.options(**COMPRESSION_OPTIONS).parquet(
        _changes_folder(warehouse, table, change_set_id)
    )
    changes = _read_changes(warehouse, table, change_set_id)
    if not (affected_files := collect_file_paths(changes)):
        return warehouse.unchanged(table)
    affected_files.discard(None)
    upserts = changes.where(F.col(ACTION) != DELETED).selectExpr(*table.columns)
    unchanged_rows = read_unmatched_rows(
        warehouse, table, affected_files, changes.select(*table.grain)
    )
    draft, last_key = run_concurrently(
        warehouse.spark,
        lambda: warehouse.stage(
            table, unchanged_rows.unionByName(upserts), replacing=()
        ),
        lambda: _verify_constraints(warehouse, table, upserts, few_rows=True),
    )
    return warehouse.without_files(draft, affected_files).amend(
        changes=change_set_id, last_key=last_key
    )


def assign_surrogate_keys(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> DataFrame:
    """Fill in missing surrogate keys with values above the highest the table has ever used."""
    key = generate_surrogate_key(table.grain, warehouse.version(table).last_key)
    if table.key in rows.columns:
        key = F.coalesce(table.key, key)
    return rows.withColumn(table.key, key)


def join_surrogate_keys(
    warehouse: Warehouse, table: Table, rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Like ``assign_surrogate_keys``, but preserve the partitioning of ``rows`` by their grain.

    Only ``new_rows`` is shuffled to generate keys. It must contain the grain of each row without a
    key exactly once. Any additional columns are a parent's key followed by its related columns,
    which are filled in on the rows missing that parent key.
    """
    parent_columns = [name for name in new_rows.columns if name not in table.grain]
    keyed_rows = assign_surrogate_keys(warehouse, table, new_rows)
    key_lookup = keyed_rows.select(
        *table.grain, F.struct(table.key, *parent_columns).alias("_fresh")
    )

    def fill_missing(name: str, key: str) -> Column:
        has_column = name in rows.columns
        return F.expr(
            f"IF({key} IS NULL, _fresh.{name}, {name})"
            if has_column
            else f"_fresh.{name}"
        )

    columns = {table.key: fill_missing(table.key, table.key)} | {
        n: fill_missing(n, parent_columns[0]) for n in parent_columns
    }
    return (
        rows.join(key_lookup, list(table.grain), "left")
        .withColumns(columns)
        .drop("_fresh")
    )


def create(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    run: Run,
    clustered: bool = False,
    partitions: Collection[int] | None = None,
) -> Draft:
    """Stage and validate an overwrite of the table or the given partitions.

    Surrogate keys, default values and the placeholder row are added as needed.
    """
    if table.key and table.key not in rows.columns:
        rows = assign_surrogate_keys(warehouse, table, rows)
    dfs = (
        [rows, _build_placeholder_row(warehouse, table)]
        if table.placeholder
        else [rows]
    )
    output_rows = union_by_name(apply_defaults(df, table, run) for df in dfs)
    if partitions is not None:
        partition_column = warehouse.layout_of(table).partition_column(table)
        output_rows = output_rows.where(partition_column.isin(list(partitions)))
    draft = warehouse.stage(table, output_rows, partitions, clustered)
    staged_rows = warehouse.read(table, partitions, draft.version)
    return draft.amend(last_key=_verify_constraints(warehouse, table, staged_rows))


def _build_placeholder_row(warehouse: Warehouse, table: Table) -> DataFrame:
    if warehouse.exists(table):
        return warehouse.read(table).where(f"{table.key} = {PLACEHOLDER_KEY}")
    values = {table.key: PLACEHOLDER_KEY, **table.placeholder}
    literals = (F.lit(value).alias(name) for name, value in values.items())
    return warehouse.spark.sql("SELECT 1").select(*literals)


def filter_new_rows(
    warehouse: Warehouse, table: Table, rows: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose key is not already in the table."""
    if not warehouse.exists(table):
        return rows
    if key in table.searched_by:
        existing = rows_with(warehouse, table, rows.select(key))
    else:
        # Duplicates of a delivery are identical in every column, so they share a partition.
        layout = warehouse.layout_of(table)
        partitions = (
            layout.partitions_in(rows, table) if key == "ingestion_id" else None
        )
        existing = semi_join(warehouse.read(table, partitions), rows.select(key))
    return lookup(rows, existing.select(key).distinct(), key, "left_anti")


def append_new(warehouse: Warehouse, table: Table, rows: DataFrame, key: str) -> Draft:
    """Stage an append of the rows whose key is not already in the table."""
    return warehouse.stage(
        table, filter_new_rows(warehouse, table, rows, key), replacing=()
    )


def read_changes_since(
    warehouse: Warehouse, table: Table, version: int
) -> DataFrame | None:
    """Return the latest change for each row inserted, updated or deleted after ``version``.

    The result has the table's columns plus ``action``. Return None if nothing changed.
    """
    if version == 0 and warehouse.exists(table):
        return read_members(warehouse, table).withColumn(ACTION, F.lit(INSERTED))
    if not (change_sets := _read_change_sets(warehouse, table, version)):
        return None
    changes = (
        change_sets[0]
        if len(change_sets) == 1
        else latest(union_by_name(change_sets), table.grain, order=["_version"])
    )
    return changes.drop("_version", FORMER, FILE_COLUMN)


def read_signed_changes_since(
    warehouse: Warehouse, table: Table, version: int
) -> DataFrame:
    """Return the delta from ``version`` to the current version as rows with a ``sign`` column.

    An update produces two rows. Large columns are omitted. Merges use their stored change set;
    for any other write, the delta is the rows of the files it removed and added.
    """

    def read_signed_parts(parts: Collection[Part], sign: int) -> DataFrame:
        rows = warehouse.read(table, version=TableVersion(parts=tuple(sorted(parts))))
        return rows.selectExpr(
            *(field.name for field in before_image_fields(table)), f"{sign} AS {SIGN}"
        )

    current = warehouse.version(table)
    if version == 0:
        return read_signed_parts(current.parts, 1)
    versions = (
        warehouse.version(table, number)
        for number in range(version, current.number + 1)
    )
    deltas = []
    for before, after in pairwise(versions):
        old_parts = set(before.parts)
        new_parts = set(after.parts)
        if after.changes:
            deltas.append(
                to_signed_rows(_read_changes(warehouse, table, after.changes), table)
            )
        elif old_parts != new_parts and not after.same_as:
            deltas += read_signed_parts(old_parts - new_parts, -1), read_signed_parts(
                new_parts - old_parts, 1
            )
    return union_by_name(deltas or [read_signed_parts((), 1)])


class UpstreamChanges:
    """Track changes to a table's sources since the table was last loaded.

    The processed source versions are committed together with the loaded rows, so an interrupted
    load sees the same changes on retry. Any change to ``settings`` requires a full reload.
    """

    def __init__(
        self, warehouse: Warehouse, table: Table, sources: Sequence[Table], **settings
    ):
        self._warehouse = warehouse
        self._recorded = warehouse.version(table).notes
        self.notes = {
            "sources": {
                source.full_name: warehouse.version(source).last_load
                for source in sources
            },
            "settings": {name: str(value) for name, value in settings.items()},
        }
        self.unchanged = self.notes == self._recorded
        self.from_scratch = self.notes["settings"] != self._recorded.get("settings")

    def _seen(self, source: Table) -> int:
        return self._recorded.get("sources", {}).get(source.full_name, 0)

    def has_changed(self, source: Table) -> bool:
        return self._seen(source) != self.notes["sources"][source.full_name]

    def changes(self, source: Table) -> DataFrame | None:
        return read_changes_since(self._warehouse, source, self._seen(source))

    def signed_changes(self, source: Table) -> DataFrame:
        return read_signed_changes_since(self._warehouse, source, self._seen(source))

    def changed_partitions(self, source: Table) -> set[int]:
        return self._warehouse.changed_partitions(source, self._seen(source))


def _changes_folder(warehouse: Warehouse, table: Table, change_set_id: str) -> str:
    return (warehouse.folder(table) / "changes" / change_set_id).uri


def _read_changes(warehouse: Warehouse, table: Table, change_set_id: str) -> DataFrame:
    before_image_ddl = ", ".join(
        f"{field.name}: {field.type}" for field in before_image_fields(table)
    )
    schema = f"{table.ddl}, {ACTION} string, {FORMER} struct<{before_image_ddl}>, {FILE_COLUMN} string"
    return warehouse.spark.read.schema(schema).parquet(
        _changes_folder(warehouse, table, change_set_id)
    )


def _read_change_sets(
    warehouse: Warehouse, table: Table, since_version: int
) -> list[DataFrame]:
    version_numbers = range(since_version + 1, warehouse.version(table).number + 1)
    return [
        _read_changes(warehouse, table, version.changes)
        .where(F.col(ACTION) != REWRITTEN)
        .withColumn("_version", F.lit(version.number))
        for version in (warehouse.version(table, number) for number in version_numbers)
        if version.changes
    ]


def _verify_constraints(
    warehouse: Warehouse, table: Table, rows: DataFrame, few_rows: bool = False
) -> int:
    """Enforce constraints on new and changed rows and return the highest surrogate key used."""
    if table.key is None:
        return 0

    def read_parent_rows(parent: Table) -> DataFrame:
        for column in (parent.key, parent.natural_id) if few_rows else ():
            if column in parent.searched_by:
                return rows_with(warehouse, parent, rows.select(column))
        return warehouse.read(parent)

    return max(
        enforce_constraints(rows, table, read_parent_rows),
        warehouse.version(table).last_key,
    )
