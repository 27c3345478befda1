import random
import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from lastro.llm import decontamination, queries, statements
from lastro.llm.decontamination import SearchConfig, find_overlaps, remove_contaminated
from lastro.llm.suffix_array import SEPARATOR, SuffixArray
from tests.llm.corpus import (
    sorted_rows,
    documents,
    lower,
    edge_case_rows,
    random_text,
    run_sql,
)
from tests.support.plans import plan_operators


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def reference_overlap(text, items, window):
    """Return the word count, matched word positions and each item's longest match, by brute force."""

    def tokenize(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(value))

    doc_words = tokenize(text)
    hit_positions = set()
    longest_matches = {}
    for item_id, item_words in (
        (str(item_id), tokenize(item)) for item_id, item in items
    ):
        for start in range(len(doc_words)):
            for item_start in range(len(item_words)):
                match_flags = [
                    *(
                        a == b
                        for a, b in zip(doc_words[start:], item_words[item_start:])
                    ),
                    False,
                ]
                if (length := match_flags.index(False)) >= min(window, len(item_words)):
                    hit_positions.update(range(start, start + length))
                    if length > longest_matches.get(item_id, [0])[-1]:
                        longest_matches[item_id] = (item_id, item_start, start, length)
    return len(doc_words), hit_positions, sorted(longest_matches.values())


@settings(max_examples=300, deadline=None, database=None)
@given(
    strategies.lists(strategies.sampled_from([SEPARATOR, 1, 2, 2**30]), max_size=25),
    strategies.integers(1, 9),
)
def test_suffixes_are_sorted(pattern, repeats):
    words = [*pattern * repeats, SEPARATOR]
    expected = sorted(range(len(words)), key=lambda start: words[start:])
    assert SuffixArray(np.array(words)).order.tolist() == expected


def test_benchmark_overlap_matches_reference_sql(spark, sample_folder):
    actual = queries.benchmark_overlap(spark, sample_folder).collect()
    assert any(row.contaminated for row in actual)
    assert sorted_rows(actual) == sorted_rows(
        run_sql(statements.BENCHMARK_OVERLAP_SQL, sample_folder)
    )


@pytest.mark.parametrize(
    "search", [SearchConfig(5), SearchConfig(5, shard_bytes=300, block_bytes=150)]
)
def test_overlaps_match_brute_force_reference(spark, search):
    rng = random.Random(3)

    def make_text(n_words):
        return "".join(
            rng.choice("aAbéÉ") + rng.choice([" ", "_", "-\n"]) for _ in range(n_words)
        )

    items = [
        (n, make_text(size))
        for n, size in enumerate([0, 3, 4, 5, 6, 9, 14, 20, 20, 30, 30])
    ]
    items += [(11, None), (12, "a " * 12), (100, items[9][1])]
    texts = [*(make_text(n) for n in range(60)), "a " * 40, items[8][1] * 2, None]
    docs = documents(spark, list(enumerate(texts)))
    overlaps = find_overlaps(
        docs, make_benchmark_df(spark, items * 2), search
    ).collect()
    assert len(overlaps) == len(texts)
    for row in overlaps:
        n_words, hit_positions, longest_matches = reference_overlap(
            texts[row.doc_id], items, search.window
        )
        assert (row.n_words, row.n_hit) == (n_words, len(hit_positions))
        assert {
            position for span in row.spans for position in range(*span)
        } == hit_positions
        assert list(map(tuple, row.matches)) == longest_matches
    clean_docs = remove_contaminated(docs, make_benchmark_df(spark, items), search)
    assert clean_docs.columns == docs.columns
    assert sorted_rows(clean_docs.select("doc_id")) == sorted_rows(
        (row.doc_id,) for row in overlaps if not row.n_hit
    )


def test_multi_block_benchmark_scans_documents_once(spark, sample_folder):
    docs, items = (
        queries.read_table(spark, sample_folder, t) for t in ("documents", "benchmark")
    )
    search = SearchConfig(block_bytes=800)
    assert len(decontamination._write_blocks(items, search.block_bytes)) > 10
    overlaps = find_overlaps(docs, items, search)
    assert sorted_rows(overlaps) == sorted_rows(find_overlaps(docs, items))
    for result in (overlaps, remove_contaminated(docs, items, search)):
        operators = [node.nodeName().strip() for node in plan_operators(result)]
        assert (
            operators.count("Scan parquet"),
            operators.count("ArrowEvalPython"),
        ) == (1, 1)
        assert "Exchange" not in operators


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(spark, [(1, "a b c d e"), (1, "f g h i j")]).coalesce(1)
    assert (
        remove_contaminated(
            docs, make_benchmark_df(spark, [(1, "a b c d e f g h i j")])
        ).count()
        == 2
    )


def test_handles_edge_case_rows_and_long_or_repetitive_items(spark):
    rows = [*edge_case_rows(), *[(1, "ha " * 200_000)] * 2]
    items = [
        (None, "WITHOUT an id"),
        (2, random_text(905, 50_000)),
        (3, "ha " * 50_000),
    ]
    overlaps = find_overlaps(
        documents(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    assert len(overlaps) == len(rows)
    assert {
        r.doc_id: (r.n_hit, *map(tuple, r.matches)) for r in overlaps if r.n_hit
    } == {
        None: (3, ("", 0, 2, 3)),
        905: (50_000, ("2", 0, 0, 50_000)),
        1: (200_000, ("3", 0, 0, 50_000)),
    }


def test_handles_empty_tables(spark):
    assert (
        find_overlaps(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    docs = documents(spark, [(1, "a b"), (1, "a b"), (2, None)])
    overlaps = find_overlaps(docs, make_benchmark_df(spark, []))
    assert sorted_rows(overlaps) == [
        (1, 2, 0, [], []),
        (1, 2, 0, [], []),
        (2, 0, 0, [], []),
    ]
    assert sorted_rows(
        remove_contaminated(docs, make_benchmark_df(spark, []))
    ) == sorted_rows(docs)
