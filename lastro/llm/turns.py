"""Conversation tables: one row per turn, with columns conv_id (an integer), turn, role and text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_turns(turns_df: DataFrame) -> DataFrame:
    """Select the four turn columns, fill null role and text with "", and drop null conv_ids."""
    filled_cols = (
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
        for c in ("role", "text")
    )
    normalized_df = turns_df.select(F.col("conv_id").cast("long"), "turn", *filled_cols)
    return normalized_df.where("conv_id IS NOT NULL")


def turn_digest() -> Column:
    """Return a 16-byte hash of a normalized turn's role and text."""
    hash_input = F.concat_ws(":", F.octet_length("role"), "role", "text")
    return F.unhex(F.substring(F.sha2(hash_input, 256), 1, 32))
