"""Profile the volumes, replays and cardinalities of the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.values import value_of
from lastro.model import raw
from lastro.model.raw import Feed
from lastro.operators.deliveries import latest
from lastro.operators.shaping import union_by_name
from lastro.sources.feeds import Feeds

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def get_latest_per_key(feeds: Feeds) -> DataFrame:
    """Return the latest delivery for each id, with counts of deliveries and distinct payloads."""
    lineage_columns = ["ingestion_id", "ingestion_ts", "row_seq", "source_system"]
    key_columns = ["tabela", "natural_id"]
    keyed_df = _digest_deliveries(feeds).where("natural_id IS NOT NULL")
    deduplicated_df = keyed_df.select(
        *key_columns, "payload", *lineage_columns
    ).distinct()
    per_payload_df = latest(
        deduplicated_df, [*key_columns, "payload"], F.count("*").alias("n")
    )
    count_exprs = F.sum("n").alias("n_deliveries"), F.count("*").alias("n_payloads")
    return latest(
        per_payload_df, key_columns, *count_exprs, columns=lineage_columns
    ).select(*key_columns, *lineage_columns, "n_deliveries", "n_payloads")


def profile_ingestion(feeds: Feeds) -> DataFrame:
    """Return exact row, key and replay counts and the load time range per table and source."""
    delivery_count = F.count_distinct("ingestion_id")
    return (
        _digest_deliveries(feeds)
        .groupBy("tabela", "source_system", "source_entity")
        .agg(
            F.count("*").alias("n_rows"),
            delivery_count.alias("n_deliveries"),
            F.count_if(F.isnull("natural_id")).alias("n_null_ids"),
            F.count_distinct("natural_id").alias("n_keys"),
            F.count_distinct("raw_row_hash").alias("n_hashes"),
            (delivery_count - F.count_distinct("payload")).alias("n_replays"),
            F.min("ingestion_ts").alias("first_load"),
            F.max("ingestion_ts").alias("last_load"),
        )
    )


def _digest_deliveries(feeds: Feeds) -> DataFrame:
    """Return the id and lineage of all raw rows, replacing the wide payload with a SHA-256 digest.

    ``raw_row_hash`` is unsuitable: it can be missing or wrong, and may cover only two columns.
    """
    return union_by_name(
        feeds[feed].select(
            F.lit(feed.name).alias("tabela"),
            value_of(feed.id_field).alias("natural_id"),
            F.unhex(F.sha2(F.to_json(F.struct(*feed.payload_columns)), 256)).alias(
                "payload"
            ),
            *(field.name for field in raw.LINEAGE_FIELDS),
        )
        for feed in raw.TABLES
    )


def profile_columns(feeds: Feeds) -> DataFrame:
    """Return the null count, maximum length and approximate distinct count per payload column.

    Each task reduces its rows to one fixed-size sketch per column, so no rows are shuffled.
    """
    return union_by_name(_profile_feed(feeds[feed], feed) for feed in raw.TABLES)


def _profile_feed(df: DataFrame, feed: Feed) -> DataFrame:
    def build_stats_sql(name: str) -> str:
        # The sketch ignores empty strings, so hash the value first.
        sketch = (
            f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {SKETCH_BITS})"
        )
        return (
            f"struct('{name}' AS column_name, count(*) AS n_rows,"
            f" count(*) - count({name}) AS n_null, max(length(string({name}))) AS max_length,"
            f" hll_sketch_estimate({sketch}) AS approx_distinct)"
        )

    stats_df = df.selectExpr(
        f"array({', '.join(map(build_stats_sql, feed.payload_columns))}) AS columns"
    )
    return stats_df.selectExpr(f"'{feed.name}' AS tabela", "inline(columns)")
