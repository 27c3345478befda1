"""Compaction of the small files produced by frequent loads.

Compaction publishes a version with the same rows, keys and audit timestamps. Later loads skip that
version, so it triggers no downstream reprocessing. It is a regular writer, so run it between loads.
The replaced files remain until a retention policy expires them.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from lastro.model import raw, refined, trusted
from lastro.model.support import FACT_QUARANTINE, JOURNAL, QUARANTINE
from lastro.model.table import Table
from lastro.plans.increments import loaded_version
from lastro.plans.ingestion import LANDED_FILES, REJECTED_RECORDS
from lastro.sources.warehouse import FILE_COLUMN, Warehouse

# Well below the output size of a full task, so large compacted files are not compacted again.
SMALL_FILE_BYTES = 8 << 20

GROWING_TABLES = (
    *raw.STORED_FEEDS.values(),
    *trusted.TABLES,
    *refined.TABLES,
    *JOURNAL.values(),
    *QUARANTINE.values(),
    *FACT_QUARANTINE.values(),
    LANDED_FILES,
    REJECTED_RECORDS,
)


def compact_tables(
    warehouse: Warehouse,
    tables: Iterable[Table] = GROWING_TABLES,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Compact each of the tables that exists and return its file counts before and after."""
    file_counts = [
        (table.full_name, *compact_table(warehouse, table, small_file_bytes))
        for table in filter(warehouse.exists, tables)
    ]
    schema = "tabela string, files_before bigint, files_after bigint"
    return warehouse.spark.createDataFrame(file_counts, schema)


def compact_table(
    warehouse: Warehouse, table: Table, small_file_bytes: int = SMALL_FILE_BYTES
) -> tuple[int, int]:
    """Merge the small files within each partition and return the file counts before and after.

    No other files are read. Raw files that have not been loaded yet stay in place so the next load
    can find them. A new version is published only if it reduces the file count.
    """
    version = warehouse.version(table)
    sizes = warehouse.file_sizes(table, (path for path, _ in version.parts))
    pending_folders = set()
    if table in raw.STORED_FEEDS.values():
        last_loaded_version = loaded_version(warehouse, table)
        pending_folders = set(
            warehouse.appended_folders(table, last_loaded_version, version.number)
        )
    eligible_sizes = {
        file: size
        for file, size in sizes.items()
        if file.rpartition("/")[0] not in pending_folders
    }
    if not (files := _find_compaction_candidates(eligible_sizes, small_file_bytes)):
        return len(sizes), len(sizes)

    staged = warehouse.stage(
        table, warehouse.read_files(table, files).drop(FILE_COLUMN), replacing=()
    )
    new_parts = set(staged.version.parts) - set(version.parts)
    n_files_saved = len(files) - len(
        warehouse.file_sizes(table, (path for path, _ in new_parts))
    )
    if n_files_saved > 0:
        warehouse.publish(
            warehouse.without_files(staged, files).amend(same_as=version.last_load)
        )
    return len(sizes), len(sizes) - max(n_files_saved, 0)


def _find_compaction_candidates(
    sizes: Mapping[str, int], small_file_bytes: int
) -> set[str]:
    """Return the small files of each partition or subfolder where they span multiple writes."""
    by_folder = defaultdict(lambda: defaultdict(list))
    for file, size in sizes.items():
        if size < small_file_bytes:
            write_dir, *folder, _ = file.split("/")
            by_folder[tuple(folder)][write_dir].append(file)
    fragmented_folders = (
        by_write for by_write in by_folder.values() if len(by_write) > 1
    )
    return {
        file
        for by_write in fragmented_folders
        for files in by_write.values()
        for file in files
    }
