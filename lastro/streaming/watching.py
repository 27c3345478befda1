"""Watch folders for new files and pass each micro-batch to a loader."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lastro.folders import Location, Scratch
from lastro.model.raw import Feed
from lastro.model.run import Run
from lastro.operators.shaping import union_by_name
from lastro.sources.feeds import Feeds
from lastro.sources.warehouse import Warehouse


@dataclass(frozen=True)
class WatchConfig:
    """Source folder, trigger interval and rate limit for a stream.

    Without an ``interval`` such as ``"5 minutes"``, the stream processes the available files and
    stops. The next run resumes from its checkpoint. ``files_per_batch`` limits the batch size of
    Parquet streams; a landing folder is always processed in full.
    """

    folder: str
    interval: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        # By default Spark ignores files last modified more than a week before the newest one.
        return spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d", **rate_limit
        )

    @property
    def trigger(self) -> dict:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    watch: WatchConfig,
    load: Callable[[DataFrame, Run], None],
) -> StreamingQuery:
    """Run ``load`` on each micro-batch, storing the checkpoint alongside the target tables.

    After a failure, Spark replays the last batch with the same batch ID.
    """
    checkpoint_dir = warehouse.root / "control" / "streams" / name

    def load_batch(batch_df: DataFrame, epoch_id: int) -> None:
        stream_id = (checkpoint_dir / "metadata").read_text()
        batch_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{stream_id}/{epoch_id}")
        load(batch_df, Run(str(batch_id), disjoint=True))

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir.qualified())
    return writer.foreachBatch(load_batch).trigger(**watch.trigger).start()


def start_feed_stream(
    warehouse: Warehouse,
    name: str,
    feeds: Sequence[Feed],
    watch: WatchConfig,
    load: Callable[[Feeds, Run], None],
) -> StreamingQuery:
    """Start a single stream over the Parquet files in ``<folder>/<feed>`` for all given feeds.

    The feeds share a checkpoint, so they advance together and each table has a single writer.
    """
    spark = warehouse.spark

    def read_feed_stream(feed: Feed) -> DataFrame:
        folder = Location(spark, watch.folder) / feed.name
        folder.create_folder()
        df = watch.reader(spark).schema(feed.ddl).parquet(folder.uri)
        return df.select(F.struct("*").alias(feed.name))

    def load_feeds(batch_df: DataFrame, run: Run) -> None:
        # Materialize the batch so that the source is read once, its size is known, and it belongs
        # to the warehouse's session, where adaptive query execution is enabled.
        with Scratch(spark) as scratch:
            # Parquet can skip other feeds' files by filtering on a plain column, but not on a null struct.
            feed_name = F.coalesce(
                *(F.when(F.isnotnull(f.name), f.name) for f in feeds)
            )
            batch_df = scratch.keep(batch_df.withColumn("feed", feed_name))
            feed_dfs = {
                f: batch_df.where(F.col("feed") == f.name).select(f"{f.name}.*")
                for f in feeds
            }
            load(Feeds.of(spark, feed_dfs), run)

    return start(
        warehouse, name, union_by_name(map(read_feed_stream, feeds)), watch, load_feeds
    )
