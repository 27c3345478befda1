"""Versioned Parquet warehouse tables that follow the write-audit-publish pattern.

Data is stored in ``<root>/<layer>/<table>/data/write=<id>/period=<yyyyMM>``, or ``bucket=<n>``. A
table version lists these directories, or the remaining live files where a merge has replaced part
of a directory. A load therefore writes only what it changes and reuses the other files.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cache, lru_cache, partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from lastro.folders import Location
from lastro.model.run import Calendar
from lastro.model.table import Table
from lastro.operators.shaping import conform_to_schema, empty_dataframe
from lastro.sources import parquet
from lastro.sources.layout import Layout, partition_name, subfolder_of
from lastro.sources.versions import VersionLog

# The column that holds the path of each row's data file.
FILE_COLUMN = "stored_in"

# The storage format version of tables and their change data.
_FORMAT_VERSION = 3

# A directory or file path, relative to the table's data directory, and its partition value.
Part = tuple[str, int]


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table. Version 0 is the empty table before its first load.

    parts: the directories and files that hold its rows.
    last_key: the highest surrogate key ever assigned.
    changes: the directory with the change data of the merge that produced this version.
    notes: loader metadata, such as the versions of its sources.
    same_as: for a compaction, the earlier version that has the same rows.
    buckets: the bucket count that the data was written with.
    """

    number: int = 0
    parts: tuple[Part, ...] = ()
    last_key: int = 0
    changes: str | None = None
    notes: dict = field(default_factory=dict)
    same_as: int | None = None
    buckets: int = 0

    @property
    def last_load(self) -> int:
        """The latest version number, up to and including this one, that was not a compaction."""
        return self.same_as or self.number


@dataclass(frozen=True)
class Draft:
    """A staged version whose files are fully written but not yet visible to readers."""

    table: Table
    version: TableVersion

    def amend(self, **updates) -> "Draft":
        return Draft(self.table, replace(self.version, **updates))


class Warehouse:
    """The tables stored under one root directory. Each table has a single writer at a time.

    Settings are persisted. ``layout`` applies only to a new warehouse, whereas ``calendar``
    overrides the stored calendar and takes effect with the next load.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Layout = Layout(),
        calendar: Calendar | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self._settings = VersionLog(self.root / "control" / "settings")
        if stored_settings := self._settings[self._settings.latest()]:
            if stored_settings.get("format") != _FORMAT_VERSION:
                raise ValueError(
                    f"{root} is stored in an earlier format; load a new warehouse"
                )
            layout = Layout(**stored_settings["layout"])
            calendar = calendar or Calendar.from_span(stored_settings["calendar"])
        self.layout = layout
        self.calendar = calendar or Calendar()
        self.change_layout(layout)
        self.on_publish: list[Callable[[Table], None]] = []
        self._log = cache(lambda table: VersionLog(self.folder(table)))
        self._scan = lru_cache(maxsize=128)(self._scan_paths)
        self._sizes = lru_cache(maxsize=4096)(self._sizes_in)

    def change_layout(self, layout: Layout) -> None:
        """Set the layout for future writes. Tables keep their bucket count until a full rewrite."""
        if layout.months != self.layout.months:
            raise ValueError("the periods of a warehouse cannot change")
        settings = {
            "format": _FORMAT_VERSION,
            "layout": asdict(layout),
            "calendar": self.calendar.span,
        }
        if settings != self._settings[latest_version := self._settings.latest()]:
            self._settings.add(latest_version + 1, settings)
        self.layout = layout

    def layout_of(self, table: Table) -> Layout:
        """Return the layout with the table's current bucket count."""
        n_buckets = self.version(table).buckets
        return (
            replace(self.layout, buckets=n_buckets, join_buckets=n_buckets)
            if n_buckets
            else self.layout
        )

    def folder(self, table: Table) -> Location:
        return self.root / table.layer / table.name

    def data_folder(self, table: Table) -> Location:
        return self.folder(table) / "data"

    def version(self, table: Table, number: int | None = None) -> TableVersion:
        """Return the given version of a table, by default the current one."""
        log = self._log(table)
        entry = log[log.latest() if number is None else number]
        return TableVersion(
            **{**entry, "parts": tuple(map(tuple, entry.get("parts", ())))}
        )

    def exists(self, table: Table) -> bool:
        return self.version(table).number > 0

    def read(
        self,
        table: Table,
        partitions: Collection[int] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later loads do not affect it."""
        return self._scan(
            table,
            _paths_in_partitions((version or self.version(table)).parts, partitions),
        )

    def read_located(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Like ``read``, but add each row's file path as ``FILE_COLUMN`` and enable bucketed joins.

        A bucketed join runs one task per bucket, regardless of size. A large table is therefore
        read without bucketing if a shuffle would give more parallelism.
        """
        version = self.version(table)
        paths = tuple(sorted(_paths_in_partitions(version.parts, partitions)))
        n_buckets = version.buckets if table.joined_by else 0
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        skip_bucketing = 0 < n_buckets < shuffle_partitions and self.is_large(
            table, paths
        )
        return self._scan(table, paths, True, 0 if skip_bucketing else n_buckets)

    def read_files(self, table: Table, files: Collection[str]) -> DataFrame:
        """Read the given files or directories without bucketing, and add ``FILE_COLUMN``."""
        return self._scan(table, tuple(sorted(files)), True, 0)

    def is_large(self, table: Table, paths: Iterable[str]) -> bool:
        """Check whether the total size of the given paths exceeds the layout's ``join_bytes``."""
        return sum(self.file_sizes(table, paths).values()) > self.layout.join_bytes

    def read_around(
        self,
        table: Table,
        start: date | None,
        end: date | None,
        subpartition_values: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the partitions that overlap a date range, optionally pruned by subpartition."""
        paths = _paths_in_partitions(
            self.version(table).parts, self.layout.periods_between(table, start, end)
        )
        if table.subfolder_of and subpartition_values is not None:
            subpartition_dirs = set(map(subfolder_of, subpartition_values))
            paths = tuple(
                path
                for path in paths
                if subpartition_dirs.intersection(path.split("/"))
            )
        return self._scan(table, paths)

    def read_between(
        self, table: Table, column: str, start: date, end: date
    ) -> DataFrame:
        """Read rows in an inclusive date range, with pruning if partitioned by ``column``."""
        can_prune = column == table.period_of
        df = self.read_around(table, start, end) if can_prune else self.read(table)
        return df.where(f"{column} BETWEEN DATE '{start}' AND DATE '{end}'")

    def read_appended(self, table: Table, since: int, until: int) -> DataFrame | None:
        """Return the rows added to an append-only table between two versions, or None if none."""
        appended_paths = self.appended_folders(table, since, until)
        return self._scan(table, appended_paths) if appended_paths else None

    def appended_folders(self, table: Table, since: int, until: int) -> tuple[str, ...]:
        """Return the directories added to an append-only table between two versions."""
        loads = self._loads(table, since, until)
        return tuple(
            path for before, after in loads for path, _ in sorted(after - before)
        )

    def _loads(
        self, table: Table, since: int, until: int
    ) -> Iterator[tuple[set[Part], set[Part]]]:
        """Yield the parts before and after each commit in a version range, skipping compactions."""
        versions = (self.version(table, number) for number in range(since, until + 1))
        return (
            (set(prev.parts), set(curr.parts))
            for prev, curr in pairwise(versions)
            if not curr.same_as
        )

    def _scan_paths(
        self,
        table: Table,
        paths: tuple[str, ...],
        include_file_path: bool = False,
        n_buckets: int = 0,
    ) -> DataFrame:
        if paths:
            df = parquet.read_files(self.data_folder(table), paths, table, n_buckets)
            file_expr = "substring_index(_metadata.file_path, '/data/', -1)"
        else:
            df = empty_dataframe(self.spark, table)
            file_expr = "string(NULL)"
        return (
            df.selectExpr("*", f"{file_expr} AS {FILE_COLUMN}")
            if include_file_path
            else df
        )

    def stage(
        self,
        table: Table,
        rows: DataFrame,
        replacing: Collection[int] | None = None,
        clustered: bool = False,
    ) -> Draft:
        """Write a draft that overwrites the given partitions, by default the whole table.

        Set ``clustered`` to skip the shuffle if each task has many rows per partition it writes.
        """
        layout = self.layout if replacing is None else self.layout_of(table)
        write_dir = f"write=w{uuid.uuid4().hex}"
        output_path = (self.data_folder(table) / write_dir).uri
        parquet.write_files(
            conform_to_schema(rows, table), table, layout, output_path, clustered
        )
        current_parts = () if replacing is None else self.version(table).parts
        retained_parts = (part for part in current_parts if part[1] not in replacing)
        parts = (*retained_parts, *self._parts_of(table, write_dir))
        return self.unchanged(table).amend(
            parts=parts, buckets=layout.buckets_of(table)
        )

    def without_files(self, draft: Draft, files: Collection[str]) -> Draft:
        """Return a copy of the draft that excludes the given files."""
        data_dir = self.data_folder(draft.table)
        affected_dirs = {file.rpartition("/")[0] for file in files}
        parts = (
            (path, partition)
            for part_path, partition in draft.version.parts
            for path in (
                _list_data_files(data_dir, part_path)
                if part_path in affected_dirs
                else [part_path]
            )
            if path not in files
        )
        return draft.amend(parts=tuple(parts))

    def _parts_of(self, table: Table, write_dir: str) -> Iterator[Part]:
        data_dir = self.data_folder(table)
        partition_col = partition_name(table)
        for partition in (data_dir / write_dir).partitions(partition_col):
            path = f"{write_dir}/{partition_col}={partition}"
            if table.subfolder_of:
                yield from (
                    (f"{path}/{subdir}", int(partition))
                    for subdir in (data_dir / path).names()
                )
            else:
                yield path, int(partition)

    def unchanged(self, table: Table) -> Draft:
        """Return a draft with the current data, for a load that may only update metadata."""
        current = self.version(table)
        return Draft(
            table,
            replace(current, number=current.number + 1, changes=None, same_as=None),
        )

    def publish(self, *drafts: Draft) -> None:
        """Commit drafts in order. A draft with no changes does not create a new version."""
        for draft in drafts:
            previous = self.version(draft.table, draft.version.number - 1)
            is_unchanged = (previous.parts, previous.notes) == (
                draft.version.parts,
                draft.version.notes,
            )
            if previous.number and is_unchanged:
                continue
            self._log(draft.table).add(draft.version.number, asdict(draft.version))
            for listener in self.on_publish:
                listener(draft.table)

    def write(
        self, table: Table, rows: DataFrame, replacing: Collection[int] | None = None
    ) -> DataFrame:
        """Overwrite the table or the given partitions, and return the published table."""
        self.publish(self.stage(table, rows, replacing))
        return self.read(table)

    def changed_partitions(self, table: Table, since: int) -> set[int]:
        """Return the partitions that loads rewrote, appended to or emptied after version ``since``."""
        loads = self._loads(table, since, self.version(table).number)
        return {partition for before, after in loads for _, partition in before ^ after}

    def file_sizes(self, table: Table, paths: Iterable[str]) -> dict[str, int]:
        """Return the size in bytes of each data file in the given file or directory paths."""
        list_sizes, sizes = partial(self._sizes, table), {}
        for path in paths:
            if path.endswith(".parquet"):
                folder, _, name = path.rpartition("/")
                sizes[path] = list_sizes(folder)[name]
            else:
                sizes |= {
                    f"{path}/{name}": size for name, size in list_sizes(path).items()
                }
        return {file: size for file, size in sizes.items() if file.endswith(".parquet")}

    def _sizes_in(self, table: Table, folder: str) -> dict[str, int]:
        return (self.data_folder(table) / folder).sizes()

    def superseded_files(self, table: Table) -> list[str]:
        """List data files not referenced by the current version, for a retention policy to expire."""
        data_dir = self.data_folder(table)
        live_paths = {path for path, _ in self.version(table).parts}
        folders = (
            path
            for write_dir in data_dir.names()
            for path, _ in self._parts_of(table, write_dir)
        )
        files = (
            file
            for path in folders
            if path not in live_paths
            for file in _list_data_files(data_dir, path)
        )
        return [(data_dir / file).uri for file in files if file not in live_paths]


def _paths_in_partitions(
    parts: tuple[Part, ...], partitions: Collection[int] | None
) -> tuple[str, ...]:
    return tuple(
        path
        for path, partition in parts
        if partitions is None or partition in partitions
    )


def _list_data_files(data_dir: Location, folder: str) -> list[str]:
    return [
        f"{folder}/{name}"
        for name in (data_dir / folder).names()
        if name.endswith(".parquet")
    ]
