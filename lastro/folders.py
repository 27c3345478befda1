"""Hadoop file system paths and scratch directories for intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Hex ids and hashes make up much of each row. Zstandard halves their size, while Snappy does not.
COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


@dataclass(frozen=True)
class Location:
    """A file or directory on any Hadoop file system: local, HDFS or an object store."""

    spark: SparkSession
    uri: str
    _ancestor: "Location | None" = field(default=None, repr=False, compare=False)

    def __truediv__(self, name: str) -> "Location":
        return Location(
            self.spark, f"{self.uri.rstrip('/')}/{name}", self._ancestor or self
        )

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        if self._ancestor:
            return self._ancestor._file_system
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, in the form Spark uses for input file paths."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def create_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file directly under this directory, keyed by name."""
        statuses = self._file_system.listStatus(self._path)
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def partitions(self, column: str) -> list[str]:
        """Return the partition values of ``column`` under this directory."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        with closing(self._file_system.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.rename(self)

    def rename(self, target: "Location") -> None:
        """Rename this file or directory. The target must not already exist."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(target.uri)


_checkpoint_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave it unset and get a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        uri = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not uri:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="lastro-"))
            uri = sc.getCheckpointDir()
    return Location(spark, uri)


class Scratch:
    """A temporary directory under the shared checkpoint directory.

    It is deleted on exit when used as a context manager, and otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._root = get_checkpoint_dir(spark) / f"lastro-{uuid.uuid4().hex}"
        self._root.create_folder()
        self._root._file_system.deleteOnExit(self._root._path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._root._file_system.cancelDeleteOnExit(self._root._path)
        self._root._file_system.delete(self._root._path, True)

    def path(self, name: str) -> str:
        return (self._root / name).uri

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back.

        The result survives executor loss, supports column pruning and has a known size, so
        Spark can decide at planning time whether to broadcast it in a join.
        """
        output_dir = self.path(uuid.uuid4().hex)
        df.write.partitionBy(*partition_by).options(**COMPRESSION_OPTIONS).parquet(
            output_dir
        )
        return self.spark.read.schema(df.schema).parquet(output_dir)

    def keep_in_buckets(self, df: DataFrame, join_key: str) -> DataFrame:
        """Like ``keep``, but bucketed by ``join_key``, for large data already shuffled on it."""
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.write.bucketBy(num_buckets, join_key).options(**COMPRESSION_OPTIONS)
        with passing_name(self.spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=self.path(uuid.uuid4().hex))
            return self.spark.table(table_name)


@contextmanager
def passing_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, dropped on exit without deleting its files."""
    name = f"spark_catalog.default.lastro_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def list_partition_values(materialized_df: DataFrame, column: str) -> set[str]:
    """Return the partition values of a ``Scratch.keep`` result without running a Spark job."""
    return {
        file.rpartition(f"/{column}=")[2].partition("/")[0]
        for file in materialized_df.inputFiles()
    }


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to scratch space that lasts until the application ends.

    Use this when a lazily evaluated result still needs the data after the caller has returned.
    """
    return Scratch(df.sparkSession).keep(df)
