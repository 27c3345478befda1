"""All chat turns here are made up for the tests."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings, strategies

from lastro.llm import centroids, queries
from lastro.llm.conversation_trie import build_trie
from tests.llm.chats import (
    sorted_turns_by_conversation,
    reference_trie,
    random_turns,
    sha256,
    make_turns_df,
)
from tests.llm.corpus import sorted_rows, random_text
from tests.support.deliveries import make_df

COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


@settings(max_examples=300, deadline=None, database=None)
@given(strategies.lists(strategies.integers(0, 6), max_size=70))
def test_centroid_decomposition_covers_each_subtree_once_in_logarithmic_depth(
    parent_offsets,
):
    parents = [
        None,
        *(max(0, node - offset) for node, offset in enumerate(parent_offsets)),
    ]
    ancestors = [{0}]
    for node, parent in enumerate(parents[1:], start=1):
        ancestors.append({node} | ancestors[parent])
    decomposition = list(centroids.decompose_by_centroid(parents))
    pairs = sorted(
        (node, ancestor)
        for nodes, path in decomposition
        for node in nodes
        for ancestor in path
    )
    assert pairs == sorted(
        (node, ancestor) for node, path in enumerate(ancestors) for ancestor in path
    )
    levels = Counter(node for nodes, path in decomposition for node in {*nodes, *path})
    assert max(levels.values()) <= math.log2(len(parents)) + 1


@pytest.mark.parametrize("task_nodes", [1, 20, 4096])
def test_trie_is_independent_of_task_size(spark, task_nodes):
    rows = random_turns(
        1, 60, 6, ["user"] * 5 + ["assistant"], ["a b", "a b", "c", "d e f"]
    )
    trie = build_trie(make_turns_df(spark, rows), task_nodes=task_nodes)
    chats = sorted_turns_by_conversation(rows)
    nodes = reference_trie(chats)
    assert sorted_rows(trie.nodes.select(COLUMNS)) == sorted_rows(
        node[:-1] for node in nodes
    )
    assert sorted_rows(trie.texts) == sorted_rows(
        (c, d, *chats[c][d - 1][1:]) for c, d, *_ in nodes if d
    )


def test_long_conversation_is_halved_at_each_level(spark, monkeypatch, many_partitions):
    split_calls, original_split = [], centroids._split
    monkeypatch.setattr(
        centroids,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    rows = [
        (c, n, "user", "again")
        for c, length in ((9, 400), (4, 150))
        for n in range(length)
    ]
    trie = build_trie(make_turns_df(spark, rows), task_nodes=100)
    assert sorted_rows(trie.nodes.select(COLUMNS)) == sorted_rows(
        node[:-1] for node in reference_trie(sorted_turns_by_conversation(rows))
    )
    assert 2 <= len(split_calls) <= 3


def test_handles_edge_case_rows_and_empty_conversations(spark):
    long_text = random_text(1, 70_000)
    rows = [
        *((c, None, None, None) for c in (1, 70_000, -3, 2**62)),
        (2, 5, "", ""),
        *((c, 7, "user", long_text) for c in (1, 2)),
        *[(3, 0, "user", "twice 😀\x00")] * 2,
        (4, 0, "user", "twice 😀\x00"),
        (5, 1, "a:", "b"),
        (6, 1, "a", ":b"),
        (7, 1, "user", "tied"),
        (7, 1, "system", "tied"),
        (None, 0, "user", "of nobody"),
    ]
    conv_ids = make_df(spark, "conv_id long", [(10,), (9,), (9,), (1,), (None,)])
    actual = queries.conversation_trie(make_turns_df(spark, rows), conv_ids)
    assert actual.dtypes == [
        *((name, "bigint") for name in COLUMNS),
        ("ends_sha256", "string"),
    ]
    assert sorted_rows(actual) == sorted_rows(
        reference_trie(sorted_turns_by_conversation(rows, [9, 10]))
    )


def test_root_node_requires_at_least_one_conversation(spark):
    empty_df = make_turns_df(spark, [])
    conv_ids = make_df(spark, "conv_id long", [(8,)])
    assert sorted_rows(queries.conversation_trie(empty_df)) == []
    assert sorted_rows(queries.conversation_trie(empty_df, conv_ids)) == [
        (8, 0, None, 1, 0, 1, 0, sha256("8"))
    ]
