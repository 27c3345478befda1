"""Near-duplicate detection using SimHash fingerprints and an anchor-point similarity join."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.folders import materialize
from lastro.llm.anchors import link_fingerprints
from lastro.llm.rows import document_key, unused_column_name, text_bytes
from lastro.operators.components import connected_components
from lastro.operators.joins import lookup, prefilter_by_keys

HASH_SEED = 42
# The largest batch whose per-bit counts cannot overflow uint16.
_SHINGLE_BATCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Texts match if their fingerprints differ in at most ``max_distance`` bits.

    ``tile_rows`` limits the work per comparison and does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    tile_rows: int = 512


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned 64-bit SimHash of a text.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. The text is split
    on ASCII whitespace and only A-Z is lowercased. Repeated shingles count once per occurrence. A
    text shorter than ``shingle_words`` is a single shingle, and one with no words hashes to 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (as a signed long) and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if every
    id in the component is null. Null and empty texts have fingerprint 0 and are matched like any
    other text. Fingerprints are deduplicated first, so exact duplicates add no search cost.
    """
    fingerprints_df = _compute_fingerprints(docs, config)
    clustered_df = lookup(
        fingerprints_df,
        _cluster_fingerprints(fingerprints_df, config).drop("key"),
        "fingerprint",
    )
    return clustered_df.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def remove_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``find_near_duplicate_groups`` group.

    Null ids sort last, and rows with the same id and text are deduplicated. A prefilter separates
    rows that are known to be kept and need no deduplication, so their texts are not shuffled.
    """
    fingerprints_df = _compute_fingerprints(docs, config)
    representatives_df = _cluster_fingerprints(fingerprints_df, config).select(
        "fingerprint", "first"
    )
    key_counts_df = lookup(
        fingerprints_df.groupBy("key", "fingerprint").count(),
        representatives_df,
        "fingerprint",
    )
    duplicates_df = key_counts_df.selectExpr(
        "key", "key != first AS goes", "count"
    ).where("goes OR count > 1")
    duplicates_df = materialize(duplicates_df)
    key_col = unused_column_name(docs, "key")
    candidates_df, passthrough_df = prefilter_by_keys(
        docs, document_key(), duplicates_df.select("key")
    )
    deduped_df = candidates_df.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    drop_keys_df = duplicates_df.where("goes").select(F.col("key").alias(key_col))
    return passthrough_df.union(
        deduped_df.join(drop_keys_df, key_col, "left_anti").drop(key_col)
    )


def _compute_fingerprints(docs: DataFrame, config: SimHash) -> DataFrame:
    fingerprint_col = _signed_fingerprint(config.shingle_words)
    return materialize(
        docs.select(document_key().alias("key"), fingerprint_col.alias("fingerprint"))
    )


def _signed_fingerprint(shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        unsigned = [fingerprint(text.as_py(), shingle_words) for text in texts]
        return pa.array(unsigned, pa.uint64()).view(pa.int64())

    return fingerprint_udf(text_bytes())


def _cluster_fingerprints(fingerprints_df: DataFrame, config: SimHash) -> DataFrame:
    """Return each distinct fingerprint's minimum ``key`` and its component's minimum, ``first``."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    edges_df = link_fingerprints(distinct_df, config.max_distance, config.tile_rows)
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    components_df = distinct_df.join(roots_df, "fingerprint", "left")
    components_df = components_df.withColumn("root", F.coalesce("root", "fingerprint"))
    return lookup(
        components_df,
        components_df.groupBy("root").agg(F.min("key").alias("first")),
        "root",
    )
