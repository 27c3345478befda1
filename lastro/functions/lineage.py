"""Column expressions for raw record lineage: ingestion date, hashes and ids."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.functions.dates import to_utc_date
from lastro.functions.text import ColumnOrName
from lastro.model.raw import Feed

NULL_MARKER = r"\N"


def load_day() -> Column:
    return to_utc_date("ingestion_ts")


@cache
def payload_hash(feed: Feed) -> Column:
    """Return the MD5 hash of all raw payload values, concatenated with ``|``."""
    values = (F.col(name).cast("string") for name in feed.payload_columns)
    return F.md5(
        F.concat_ws("|", *(F.coalesce(value, F.lit(NULL_MARKER)) for value in values))
    )


def row_hash(feed: Feed) -> Column:
    """Compute the expected value of ``raw_row_hash``.

    For areas and accounts it covers only name and code, so it cannot be used for change detection.
    """
    return (
        F.md5(F.concat(*feed.fingerprint)) if feed.fingerprint else payload_hash(feed)
    )


def name_based_uuid(*cols: ColumnOrName) -> Column:
    """Derive a version 3 UUID from the columns. Unlike a random one, it is stable on task retry."""
    digest = F.md5(F.to_json(F.struct(*cols)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
