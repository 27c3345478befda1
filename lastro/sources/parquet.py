"""Parquet reads and writes optimized for data skipping and shuffle-free bucketed joins.

Spark supports bucketing only through its catalog, so bucketed files are written and read through a
temporary external table. The table is dropped immediately, which leaves the files intact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.folders import COMPRESSION_OPTIONS, Location, passing_name
from lastro.model.table import Table
from lastro.operators.curves import hilbert_bucket, with_hilbert_index
from lastro.sources.layout import Layout, is_partitioned

# Pages are compressed individually; below this size, a stronger codec isn't worth its setup cost.
_LONG_PAGE_ROWS = 1000
# Small enough that Spark need not split a range across tasks, which would write overlapping files.
_ROWS_PER_CURVE_RANGE = 250_000


def write_files(
    df: DataFrame, table: Table, layout: Layout, output_path: str, skip_shuffle: bool
) -> None:
    """Write a DataFrame with the table's partitioning, bucketing and sort order.

    Rows are rebalanced by partition and bucket, which splits large ones across tasks and coalesces
    small ones. Use ``skip_shuffle`` if the existing distribution already yields well-sized files.
    A clustered table is always split into Hilbert curve ranges to allow file-level skipping too.
    """
    partition_cols = layout.folder_columns(table)
    partitioned_df = df.withColumns(partition_cols)
    sort_cols = table.order
    if table.clustered_by:
        partitioned_df = _cluster_by_curve(
            partitioned_df, table.clustered_by, list(partition_cols)
        )
        sort_cols = ["_at"]
    elif table.joined_by and not skip_shuffle:
        bucket = F.pmod(F.hash(table.joined_by), layout.join_buckets)
        partitioned_df = partitioned_df.withColumn("_at", bucket).hint(
            "rebalance", *partition_cols, "_at"
        )
    elif not skip_shuffle:
        partitioned_df = partitioned_df.hint(
            "rebalance", *(partition_cols if is_partitioned(table) else ())
        )

    sorted_df = partitioned_df.sortWithinPartitions(*partition_cols, *sort_cols).drop(
        "_at"
    )
    writer = sorted_df.write.partitionBy(*partition_cols).options(
        **_writer_options(table, layout)
    )
    if not table.joined_by:
        writer.parquet(output_path)
        return
    with passing_name(df.sparkSession) as temp_table:
        writer = writer.bucketBy(layout.join_buckets, table.joined_by).sortBy(
            *table.order
        )
        writer.saveAsTable(temp_table, "parquet", path=output_path)


def _cluster_by_curve(
    df: DataFrame, cluster_cols: Sequence[str], partition_cols: Sequence[str]
) -> DataFrame:
    """Add the Hilbert index as ``_at`` and rebalance by partition and index range.

    Coordinates are ranks, so equal-width ranges hold about the same number of rows. Spark's own
    range partitioning would recompute all rows and their indexes to sample the boundaries.
    """
    stats = (
        df.groupBy(*partition_cols).count().agg(F.sum("count"), F.max("count")).first()
    )
    n_rows, max_partition_rows = (count or 0 for count in stats)
    range_id = hilbert_bucket(
        "_at", len(cluster_cols), max_partition_rows // _ROWS_PER_CURVE_RANGE + 1
    )
    indexed_df = with_hilbert_index(df, cluster_cols, "_at", n_rows).withColumn(
        "_stretch", range_id
    )
    return indexed_df.hint("rebalance", *partition_cols, "_stretch").drop("_stretch")


def read_files(
    data_dir: Location, paths: Sequence[str], table: Table, n_buckets: int = 0
) -> DataFrame:
    """Read the given files and directories of a table. ``n_buckets`` enables bucketed joins."""
    spark = data_dir.spark
    if not n_buckets:
        reader = spark.read.schema(table.ddl).option("recursiveFileLookup", True)
        return reader.parquet(*((data_dir / path).uri for path in paths))
    with passing_name(spark) as temp_table:
        spark.sql(
            f"CREATE TABLE {temp_table} ({table.ddl}) USING parquet OPTIONS (recursiveFileLookup 'true')"
            f" CLUSTERED BY ({table.joined_by}) INTO {n_buckets} BUCKETS"
            f" LOCATION {quote_sql_string(build_glob_pattern(data_dir, paths))}"
        )
        return spark.table(temp_table)


def build_glob_pattern(data_dir: Location, paths: Sequence[str]) -> str:
    """Build a single glob pattern that matches the given paths under a directory."""
    return f"{data_dir.qualified()}/{{{','.join(paths)}}}"


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _writer_options(table: Table, layout: Layout) -> dict[str, object]:
    page_rows = layout.page_rows_of(table)
    options = {
        **(COMPRESSION_OPTIONS if page_rows >= _LONG_PAGE_ROWS else {}),
        "maxRecordsPerFile": layout.file_rows,
        "parquet.block.row.count.limit": layout.group_rows,
        "parquet.page.row.count.limit": page_rows,
        "parquet.page.size.row.check.min": min(page_rows, 100),
        # Size each Bloom filter to the number of distinct keys in its row group.
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 1
        << max(5 * layout.group_rows, 4000).bit_length(),
    }
    for column in table.searched_by:
        options[f"parquet.bloom.filter.enabled#{column}"] = True
        options[f"parquet.bloom.filter.candidates.number#{column}"] = 10
        # The false positive rate applies per lookup key; each one reads a row group needlessly.
        options[f"parquet.bloom.filter.fpp#{column}"] = "0.000001"
    return options
