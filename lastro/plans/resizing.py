"""Increase a warehouse's bucket counts without changing rows, keys or audit timestamps.

Each table version records its own bucket count. Tables can therefore be rebucketed one at a time,
reads and loads stay correct during the migration, and an interrupted split resumes when rerun.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from lastro.model import refined, trusted
from lastro.model.run import Run
from lastro.model.support import JOURNAL
from lastro.plans.star import load_dimension
from lastro.sources.warehouse import Warehouse

_BUCKETED_TABLES = [
    t for t in (*trusted.TABLES, *JOURNAL.values()) if t.bucket_of or t.joined_by
]


def split_buckets(
    warehouse: Warehouse, buckets: int | None = None, join_buckets: int | None = None
) -> DataFrame:
    """Rebucket master tables into ``buckets`` and ledger tables into ``join_buckets``.

    If the new count is a multiple of the old one, each bucket splits independently and no shuffle
    is needed. Downstream tables see no change, and dimensions are copied again. Return the
    resulting bucket count of each table.
    """
    requested = {"buckets": buckets, "join_buckets": join_buckets}
    overrides = {name: count for name, count in requested.items() if count is not None}
    warehouse.change_layout(replace(warehouse.layout, **overrides))
    tables = list(filter(warehouse.exists, _BUCKETED_TABLES))
    for table in tables:
        version = warehouse.version(table)
        target_buckets = warehouse.layout.buckets_of(table)
        if version.buckets != target_buckets:
            is_multiple = target_buckets % version.buckets == 0
            draft = warehouse.stage(table, warehouse.read(table), clustered=is_multiple)
            warehouse.publish(draft.amend(same_as=version.last_load))
        if table in refined.DIMENSION_BY_MASTER and warehouse.exists(
            refined.DIMENSION_BY_MASTER[table]
        ):
            load_dimension(warehouse, Run(), table)
    bucket_counts = [
        (table.full_name, warehouse.version(table).buckets) for table in tables
    ]
    return warehouse.spark.createDataFrame(bucket_counts, "tabela string, buckets int")
