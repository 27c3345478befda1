from collections import Counter

import pytest

import corpus_pipeline
from lastro.folders import materialize
from lastro.llm import queries, simhash
from tests.llm.corpus import sorted_rows, documents, edge_case_rows


def run_stages(spark, docs, input_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, input_dir))
        )
    assert [result.columns for result in results[:-1]] == [docs.columns] * 4
    assert sorted_rows(results[-1].select(docs.columns)) == sorted_rows(results[-2])
    positions = sorted(
        row.slot * queries.NUM_SHARDS + row.shard for row in results[-1].collect()
    )
    assert positions == list(range(len(positions)))
    return results


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def run_with_failure_and_resume(spark, input_dir, output_dir, monkeypatch):
    """Inject a failure while the fourth stage is writing, then resume the pipeline."""

    def failing_stage(spark, docs, sf_dir):
        return docs.where("raise_error('stopped by the test') IS NULL")

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], *failing_stages[3:]])
    with pytest.raises(Exception, match="stopped by the test"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    with pytest.raises(ValueError, match="holds the stages"):
        corpus_pipeline.run(spark, f"{input_dir}/another", output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*failing_stages[:3], *stages[3:]])
    return corpus_pipeline.run(spark, input_dir, output_dir)


def test_each_stage_consumes_previous_stage_output(
    spark, sample_folder, tmp_path, monkeypatch
):
    docs = queries.read_table(spark, sample_folder, "documents")
    non_toxic, deduplicated, decontaminated, mixed, sharded = run_stages(
        spark, docs, sample_folder
    )
    assert (
        ids(docs)
        > ids(non_toxic)
        > ids(deduplicated)
        > ids(decontaminated)
        > ids(mixed)
    )
    assert ids(non_toxic) == ids(
        queries.toxicity_scores(spark, sample_folder).where("predicted = 0")
    )
    assert ids(deduplicated) == ids(
        simhash.find_near_duplicate_groups(non_toxic).where("doc_id = component_id")
    )
    contaminated = queries.benchmark_overlap(spark, sample_folder).where("contaminated")
    assert ids(decontaminated) == ids(deduplicated) - ids(contaminated)
    copy_counts = Counter(sorted_rows(mixed))
    assert (
        copy_counts.keys() <= set(sorted_rows(decontaminated))
        and 1 < max(copy_counts.values()) <= 3
    )
    resumed = run_with_failure_and_resume(
        spark, sample_folder, str(tmp_path), monkeypatch
    )
    assert sorted_rows(resumed) == sorted_rows(sharded)


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_handles_edge_case_rows_and_preserves_extra_columns(spark, sample_folder, rows):
    *_, sharded = run_stages(spark, documents(spark, rows), sample_folder)
    copy_counts = Counter(row.doc_id for row in sharded.collect())
    assert copy_counts[907] == copy_counts[None] == (3 if rows else 0)
    assert copy_counts[908] == copy_counts[901] == 0
