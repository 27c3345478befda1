"""Pipeline that turns a table of documents into shuffled training shards.

Each stage takes a session, the previous stage's output and the directory of corpus tables. Rows
pass through unchanged, including any extra columns, and null text is treated as empty. No stage
truncates long documents. Empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from lastro.folders import Location, Scratch
from lastro.llm import decontamination, mixing, queries, sharding, simhash, toxicity
from lastro.llm.rows import document_key


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled texts in ``sf_dir``.

    Documents are scored on all of their n-grams. Those with none are scored by the bias term alone.
    """
    return toxicity.remove_toxic(docs, queries.fit_toxicity(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id per group.

    All shingles of a document contribute to its fingerprint. Documents with no words form one group.
    """
    return simhash.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item.

    The full text is searched. Documents with no words are kept.
    """
    return decontamination.remove_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that every source, including null, meets its target.

    Documents are never split. Those with no words do not count toward a target and are dropped.
    """
    return mixing.sample_documents(docs, queries.mix_with_cyclic_weights(docs))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including duplicates, and sort by them.

    Existing columns with those names are replaced. Each row takes one slot regardless of length.
    """
    return sharding.sort_by_shard(
        sharding.assign_shards(docs, [document_key()], queries.NUM_SHARDS)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet for the next stage.

    Results are written to ``<output>/<stage>``, or to scratch space if ``output`` is not set. Each
    stage writes to a staging directory that is renamed on success, so an interrupted run resumes
    after its last completed stage. Raises ``ValueError`` if ``output`` was created from a different
    input directory.
    """
    root = Location(spark, output or Scratch(spark).path("stages"))
    input_marker = root / "_input"
    input_uri = Location(spark, sf_dir).qualified()
    if not input_marker.exists():
        input_marker.create_text(input_uri)
    if input_marker.read_text() != input_uri:
        raise ValueError(f"{root.uri} holds the stages of {input_marker.read_text()}")

    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (root / name).exists():
            staging_dir = root / f"draft-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_dir.uri)
            staging_dir.rename(root / name)
        docs = spark.read.parquet((root / name).uri)
    return docs
