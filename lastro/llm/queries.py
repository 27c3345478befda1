"""Job entry points that run on a directory of corpus tables with production settings.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as
``<table>.parquet``. The token file and conversation jobs take DataFrames as input instead.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.folders import Scratch
from lastro.llm import (
    decontamination,
    mentions,
    mixing,
    nearest,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    warc,
)
from lastro.llm.conversation_repair import repair_conversations
from lastro.llm.conversation_trie import build_trie
from lastro.llm.folding import concat_sha256
from lastro.llm.language_model import score_texts
from lastro.llm.pii import find_pii
from lastro.llm.rows import document_key, text_bytes
from lastro.llm.token_counts import TokenFormat, count_tokens

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 24
# Small blocks cost no more than large ones and let even small sources get close to their target.
MIX_CONFIG = mixing.MixConfig(block_tokens=16, shards=NUM_SHARDS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labeled documents, holding out one third."""
    labels = read_table(spark, data_dir, "labels").where(~_in_fold(3, 1))
    labels = labels.select("doc_id", F.col("toxic").alias("label"))
    docs = read_table(spark, data_dir, "documents")
    return toxicity.train_classifier(toxicity.join_labels(docs, labels))


def mix_with_cyclic_weights(docs: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix, assigning the weights 5, 2 and 1 to sources round-robin."""
    doc_sizes = mixing.measure_documents(docs)
    weights = mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    return mixing.mix_sources(doc_sizes, weights, MIX_CONFIG)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, fit_toxicity(spark, data_dir)).select(
        "doc_id",
        _in_fold(3, 1).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product matches for every 50th embedding, quantized to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"),
        nearest.quantize(F.col("embedding"), 256).alias("vector"),
    )
    neighbors = nearest.top_inner_products(vectors.where("id % 50 = 0"), vectors, k=5)
    return neighbors.withColumnRenamed("id", "vec_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts and digest, along with all its spans."""
    pii_result = find_pii(read_table(spark, data_dir, "documents"))
    return pii_result.documents.select(
        "doc_id", *_span_summary_columns(mentions.BASE_KINDS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    documents = mix_with_cyclic_weights(
        read_table(spark, data_dir, "documents")
    ).documents
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def token_counts(
    files: DataFrame, token_format: TokenFormat, id_mapping: DataFrame
) -> DataFrame:
    """Return the doc_id, token count and terminated flag of each document in flat token files.

    ``id_mapping`` maps a ``file`` name and a ``document`` index within that file to a doc_id.
    Unmapped documents get a null ID, and duplicate mapping rows are deduplicated. Documents that
    are empty, span multiple blocks or share an ID are each counted. Empty input returns no rows.
    """
    counts = count_tokens(files, token_format).withColumn(
        "file", F.substring_index("path", "/", -1)
    )
    doc_ids = id_mapping.groupBy("file", "document").agg(
        F.min("doc_id").alias("doc_id")
    )
    return counts.join(doc_ids, ["file", "document"], "left").select(
        "doc_id", "n_tokens", "terminated"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum.

    The size includes an 8-byte length prefix. Shards are balanced by row count, so adding a shard
    reassigns nearly every row and ``grown_shard`` is left null.
    """
    records = read_table(spark, data_dir, "documents").select(
        document_key().alias("key"),
        (F.octet_length(text_bytes()).cast("long") + 8).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    return sharding.assign_shards(records, ["key"], NUM_SHARDS).select(
        "key.doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and group (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payloads deduplicated, then describe the records read back."""
    pages = read_table(spark, data_dir, "pages").selectExpr(
        "page_id AS id", "url", "html AS payload"
    )
    headers, chunks = warc.chunk_pages(pages, captured=datetime.now(UTC))
    archives = warc.write_archives(headers, chunks, Scratch(spark).path("archives"))
    return warc.describe_records(warc.read_chunks(archives)).selectExpr(
        "id AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on 90% of the documents."""
    scored = score_texts(
        read_table(spark, data_dir, "documents"), train_on=~_in_fold(10, 0)
    )
    return scored.select(
        "doc_id",
        (~F.col("trained_on")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap, matching word 10-grams or whole shorter items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_distinct("matches.item_id")
    return decontamination.find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base secret span counts and digest, along with all its spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = secret_scan.find_secrets(
        docs, secret_scan.train_tagger(secret_scan.generate_weak_labels(docs))
    )
    return detections.select(
        "doc_id", *_span_summary_columns(secret_scan.BASE_KINDS), "n_tagged"
    )


def conversation_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return each node of the conversation prefix trie, with a digest of the IDs ending there."""
    trie = build_trie(turns, conv_ids)
    node_key = ["conv_id", "depth"]
    # Collect each node's IDs in bounded-size parts, then stream the parts through the digest.
    sorted_ids = F.sort_array(F.collect_list("member")).cast("array<string>")
    by_part = trie.ends.groupBy(
        F.struct(*node_key).alias("node"), F.expr("member >> 16 AS part")
    )
    parts = by_part.agg(F.array_join(sorted_ids, ",").alias("text"))
    digests = concat_sha256(parts, "node", ",").select("node.*", "sha256")
    return trie.nodes.join(digests, node_key, "left").selectExpr(
        *node_key,
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "coalesce(sha256, sha2('', 256)) AS ends_sha256",
    )


def conversation_repair(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return each conversation's errors, minimum-cost repair and digest of the repaired turns."""
    return repair_conversations(turns, conv_ids).report


def _span_summary_columns(kinds: Sequence[str]) -> list[Column]:
    """Build columns for per-kind ``base_spans`` counts, their digest and serialized ``spans``."""

    def serialize_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return [
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(serialize_spans("base_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    ]


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes (CRC32) to the given fold. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
