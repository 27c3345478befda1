"""Key lookups on stored tables that avoid a full table scan.

Partitions and buckets that cannot contain a key are pruned. For the rest, key filters are pushed
down to the scan, where Parquet statistics and Bloom filters skip row groups with no matching keys.
"""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.model.table import Table
from lastro.operators.joins import semi_join, split_by_keys, lookup
from lastro.operators.shaping import union_by_name
from lastro.operators.skipping import build_pushdown_filters
from lastro.session import run_concurrently
from lastro.sources.warehouse import FILE_COLUMN, Warehouse


class KeyLookup:
    """Look up the rows of a table that match ``keys``, which may contain duplicates.

    For a bucketed read, only the keys are shuffled, not the table. Set ``selective`` to False when
    predicate pushdown would not help, such as on an initial load. The join is skipped when the
    pushdown filter lists every key. Lookups on the same keys can share the ``conditions`` returned
    by ``build_pushdown_filters``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        keys: DataFrame,
        selective: bool = True,
        conditions: Sequence[Column] = (),
    ):
        self._warehouse = warehouse
        self._table = table
        self._keys = keys
        self._conditions: Sequence[Column] = [F.lit(True)]
        self._partitions, self._all_listed = None, False
        if not (selective and warehouse.version(table).parts):
            return
        if table.bucket_of in keys.columns:
            self._partitions = warehouse.layout_of(table).partitions_in(keys, table)
        if lookup_columns := [
            name for name in table.searched_by if name in keys.columns
        ]:
            self._conditions = conditions or build_pushdown_filters(
                keys.select(lookup_columns[0])
            )
            self._all_listed = len(self._conditions) == len(keys.columns) == 1

    def rows(self) -> DataFrame:
        """Return the matching rows with their file paths. Each use rechecks all file footers."""
        return self._matching(
            self._warehouse.read_located(self._table, self._partitions)
        )

    def candidates(self) -> DataFrame:
        """Return the matching rows, possibly with false positives for a later join to remove."""
        if len(self._conditions) > 1:
            # A union of two scans loses its bucketing in Spark, so join the keys to each scan first.
            return self.rows().drop(FILE_COLUMN)
        stored_df = self._warehouse.read_located(self._table, self._partitions)
        return stored_df.where(self._conditions[0]).drop(FILE_COLUMN)

    def located(self, prune_files: bool = True) -> DataFrame:
        """Return ``rows``, reading only the files in which a preliminary key scan found matches.

        The read is not bucketed, since that would limit a merge's joins to one task per bucket.
        ``prune_files`` is not worth the extra scan if only a few narrow columns are read once.
        """
        parts = self._warehouse.version(self._table).parts
        if not parts or self._partitions is not None:
            return self.rows()
        files = (
            collect_file_paths(self.rows())
            if prune_files
            else [path for path, _ in parts]
        )
        stored_df = self._warehouse.read_files(self._table, files)
        if self._all_listed or not self._warehouse.is_large(self._table, files):
            return self._matching(stored_df)
        keys = self._keys.selectExpr(
            *(self._table[name].cast for name in self._keys.columns)
        )
        return split_by_keys(
            union_by_name(map(stored_df.where, self._conditions)), keys
        )[0]

    def _matching(self, stored_df: DataFrame) -> DataFrame:
        if self._all_listed:
            return stored_df.where(self._conditions[0])
        return union_by_name(
            semi_join(stored_df.where(condition), self._keys)
            for condition in self._conditions
        )


def rows_with(
    warehouse: Warehouse,
    table: Table,
    keys: DataFrame,
    conditions: Sequence[Column] = (),
) -> DataFrame:
    """Return the stored rows that match the given keys."""
    return (
        KeyLookup(warehouse, table, keys, conditions=conditions)
        .rows()
        .drop(FILE_COLUMN)
    )


def read_unmatched_rows(
    warehouse: Warehouse, table: Table, files: Collection[str], keys: DataFrame
) -> DataFrame:
    """Return the rows in ``files`` that match no key. Key types must match the table schema."""
    stored_df = warehouse.read_files(table, files).drop(FILE_COLUMN)
    if warehouse.is_large(table, files):
        return split_by_keys(stored_df, keys)[1]
    return stored_df.join(keys, keys.columns, "left_anti")


def lookup_by_any_key(
    warehouse: Warehouse, table: Table, keys: Sequence[DataFrame]
) -> DataFrame:
    """Return the stored rows that match at least one of the key DataFrames, without duplicates.

    Each DataFrame is looked up separately, since a combined filter would defeat data skipping.
    """

    def lookup_key_set(index: int) -> DataFrame:
        matched_df = rows_with(warehouse, table, keys[index])
        for previous_keys in keys[:index]:
            matched_df = lookup(
                matched_df, previous_keys.distinct(), previous_keys.columns, "left_anti"
            )
        return matched_df

    return union_by_name(
        run_concurrently(
            warehouse.spark, *(partial(lookup_key_set, i) for i in range(len(keys)))
        )
    )


def filter_by_ids(stored_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter a Parquet scan to the given ids, matching on the column of the same name."""
    return union_by_name(
        semi_join(stored_df.where(condition), ids)
        for condition in build_pushdown_filters(ids)
    )


def collect_file_paths(df: DataFrame) -> set[str | None]:
    """Collect the rows' distinct file paths. The result is bounded by the table's file count."""
    return {file for (file,) in df.select(FILE_COLUMN).distinct().collect()}
