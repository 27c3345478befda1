"""Access to the raw feeds that loads and reports use as input."""

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.folders import Location
from lastro.model import raw
from lastro.model.raw import Feed
from lastro.operators.shaping import empty_dataframe


class Feeds:
    """A lazily loaded DataFrame per raw feed. A missing feed reads as an empty DataFrame."""

    def __init__(
        self, spark: SparkSession, read_feed: Callable[[Feed], DataFrame | None]
    ):
        self.spark = spark
        self._open = cache(read_feed)

    @classmethod
    def of(cls, spark: SparkSession, dfs_by_feed: Mapping[Feed, DataFrame]) -> "Feeds":
        return cls(spark, dfs_by_feed.get)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Feeds":
        """Read ``<folder>/<table>.parquet`` with declared schemas. Auxiliary feeds are optional."""

        def read_feed(feed: Feed) -> DataFrame | None:
            location = Location(spark, folder) / f"{feed.name}.parquet"
            if feed not in raw.TABLES and not location.exists():
                return None
            return spark.read.schema(feed.ddl).parquet(location.uri)

        return cls(spark, read_feed)

    def __contains__(self, feed: Feed) -> bool:
        return self._open(feed) is not None

    def __getitem__(self, feed: Feed) -> DataFrame:
        return self._open(feed) if feed in self else empty_dataframe(self.spark, feed)

    def only(self, *feeds: Feed) -> "Feeds":
        return Feeds(
            self.spark, lambda feed: self._open(feed) if feed in feeds else None
        )

    def replacing(self, target_feed: Feed, df: DataFrame) -> "Feeds":
        return Feeds(
            self.spark, lambda feed: df if feed is target_feed else self._open(feed)
        )

    def where(self, condition: Column, feeds: Iterable[Feed] = raw.FEEDS) -> "Feeds":
        """Filter the given feeds on their lineage columns and leave the others unchanged."""
        feeds_to_filter = set(feeds)

        def read_feed(feed: Feed) -> DataFrame | None:
            df = self._open(feed)
            return (
                df.where(condition)
                if df is not None and feed in feeds_to_filter
                else df
            )

        return Feeds(self.spark, read_feed)


def loaded_between(after: datetime | None, until: datetime | None) -> Column:
    """Build a filter for ingestion timestamps in ``(after, until]``.

    The interval is half-open so that adjacent ranges have no gaps or overlaps.
    """
    condition = F.lit(True)
    if after is not None:
        condition &= F.col("ingestion_ts") > after
    if until is not None:
        condition &= F.col("ingestion_ts") <= until
    return condition
