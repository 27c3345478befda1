"""Table partitioning: how rows map to numbered partition directories.

Tables that grow over time are partitioned by period, and tables looked up by id by hash bucket.
"""

import re
from dataclasses import astuple, dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.functions.dates import date_key, to_utc_date
from lastro.model.table import Table

PERIOD = "period"
BUCKET = "bucket"
SUBFOLDER = "part"
WHOLE_TABLE = 0

# Out-of-range dates are clamped to these periods so that mistyped years don't add partitions.
FIRST_PERIOD, LAST_PERIOD = 199912, 205001

# Values that are not safe directory names share one fallback subpartition.
_PLAIN_NAME = "[A-Za-z0-9][A-Za-z0-9_-]{0,63}"
_OTHER_NAME = "other"


@dataclass(frozen=True)
class Layout:
    """Partitioning, bucketing and file size settings.

    months: the length of a period. Each period is named yyyyMM after its first month.
    buckets: hash partitions per master data table. Use about one per gigabyte of the largest.
    join_buckets: files per ledger period, and hence the parallelism of a join on the entry id.
    file_rows: maximum rows per file, which bounds the rewrite for a single-row update.
    group_rows: maximum rows per row group, which bounds the read for a point lookup.
    page_rows: rows per page, the smallest unit a filter can skip. Small pages make files larger and
        full scans slower, so values below the default apply only to tables that opt in.
    join_bytes: maximum table size that a merge shuffles in full, or that is joined with only a few
        bucket tasks.
    batch_rows: maximum records in a batch that is shuffled in full to join with parent tables.
    """

    months: int = 1
    buckets: int = 8
    join_buckets: int = 4
    file_rows: int = 1_000_000
    group_rows: int = 100_000
    page_rows: int = 2_000
    join_bytes: int = 32 << 20
    batch_rows: int = 100_000

    def __post_init__(self):
        if self.months < 1 or 12 % self.months:
            raise ValueError(f"periods of {self.months} months do not divide a year")
        if min(astuple(self)) < 1:
            raise ValueError("all numbers of buckets and rows must be at least 1")

    def buckets_of(self, table: Table) -> int:
        """Return a table's number of join buckets or hash partitions, or 0 if it is unbucketed."""
        return (
            self.join_buckets
            if table.joined_by
            else self.buckets if table.bucket_of else 0
        )

    def page_rows_of(self, table: Table) -> int:
        return (
            self.page_rows
            if table.short_pages
            else max(self.page_rows, Layout.page_rows)
        )

    def period_of(self, table: Table, value: date) -> int:
        if isinstance(value, datetime):
            value = value.astimezone(UTC)
        year_month = value.year * 100 + value.month
        if table.daily:
            return year_month * 100 + value.day
        return min(
            max(year_month - (value.month - 1) % self.months, FIRST_PERIOD), LAST_PERIOD
        )

    def periods_between(
        self, table: Table, start: date | None, end: date | None
    ) -> range:
        start_period = self.period_of(table, start or date.min)
        return range(start_period, self.period_of(table, end or date.max) + 1)

    def bucket_sql(self, key_expr: str) -> str:
        """Build SQL for a key's hash bucket. A number and its string form get the same bucket."""
        return f"int(pmod(xxhash64(string({key_expr})), {self.buckets}))"

    def days_sql(self) -> str:
        """Build SQL for a calendar of in-range dates: ``day``, ``number`` (yyyyMMdd) and period."""
        start = date(FIRST_PERIOD // 100 + 1, 1, 1)
        end = date(LAST_PERIOD // 100, 1, 1)
        year_month = "year(day) * 100 + month(day)"
        return (
            f"SELECT day, bigint(({year_month}) * 100 + dayofmonth(day)) AS number,"
            f" {year_month} - (month(day) - 1) % {self.months} AS {PERIOD}"
            f" FROM (SELECT DATE '{start}' + int(id) AS day FROM range({(end - start).days}))"
        )

    def partition_column(self, table: Table) -> Column:
        """Return the expression that computes each row's partition value."""
        if table.bucket_of:
            return F.expr(self.bucket_sql(table.bucket_of))
        if table.period_of is None:
            return F.lit(WHOLE_TABLE)
        date_col = F.col(table.period_of)
        if table[table.period_of].type == "timestamp":
            date_col = to_utc_date(date_col)
        if table.daily:
            return date_key(date_col).cast("int")
        period = (
            F.year(date_col) * 100
            + F.month(date_col)
            - (F.month(date_col) - 1) % self.months
        )
        return F.least(F.greatest(period, F.lit(FIRST_PERIOD)), F.lit(LAST_PERIOD))

    def partitions_in(self, df: DataFrame, table: Table) -> set[int]:
        """Collect the distinct partition values in ``df``. There are a few hundred at most."""
        if not is_partitioned(table):
            return {WHOLE_TABLE}
        partitions_df = df.select(self.partition_column(table)).distinct()
        return {partition for (partition,) in partitions_df.collect()}

    def fills_buckets(self, df: DataFrame, table: Table) -> bool:
        """Check whether the average task can fill a page per hash partition without a shuffle."""
        if not table.bucket_of:
            return False
        avg_rows_per_task = (
            df.groupBy(F.spark_partition_id()).count().agg(F.avg("count")).first()[0]
        )
        return (avg_rows_per_task or 0) >= self.buckets * self.page_rows_of(table)

    def folder_columns(self, table: Table) -> dict[str, Column]:
        """Return the partition and subpartition expressions for a write, keyed by column name."""
        columns = {partition_name(table): self.partition_column(table)}
        if table.subfolder_of:
            subpartition_col = F.col(table.subfolder_of)
            is_safe_name = subpartition_col.rlike(rf"\A{_PLAIN_NAME}\z")
            columns[SUBFOLDER] = F.when(is_safe_name, subpartition_col).otherwise(
                _OTHER_NAME
            )
        return columns


def is_partitioned(table: Table) -> bool:
    return bool(table.period_of or table.bucket_of)


def partition_name(table: Table) -> str:
    return BUCKET if table.bucket_of else PERIOD


def subfolder_of(text: str) -> str:
    """Return the name of the subpartition directory for a column value."""
    return f"{SUBFOLDER}={text if re.fullmatch(_PLAIN_NAME, text) else _OTHER_NAME}"
