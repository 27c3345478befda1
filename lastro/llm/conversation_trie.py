"""Build a prefix trie of conversations to measure how many tokens a prefix cache would save.

Texts are read once and reduced to a digest and a word count. A prefix is identified by a 128-bit
running sum of the hashes of its turns and their depths, so row size does not grow with conversation
length, and no task needs a whole conversation or all members of a node. Subtree totals are computed
by centroid decomposition.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.folders import Scratch, materialize
from lastro.llm.centroids import compute_subtree_totals
from lastro.llm.rows import add_row_index, word_count
from lastro.llm.turns import normalize_turns, turn_digest
from lastro.operators.joins import lookup
from lastro.operators.ordered import with_running_totals

_NODE_KEY = ["conv_id", "depth"]


@dataclass(frozen=True)
class Trie:
    """A trie with one node per distinct turn prefix. Conversations with that prefix are its members.

    nodes: conv_id (the smallest member ID) and depth, which form the node key; parent_conv_id;
        n_convs; n_tokens, the word count of its last text; n_children; and the subtree totals
        n_leaves and saved_tokens, the sum of (n_convs - 1) * n_tokens.
    ends: for each conversation (``member``), the conv_id and depth of its terminal node.
    texts: for each non-root node, its conv_id and depth and the role and text of its last turn.
    """

    nodes: DataFrame
    ends: DataFrame
    texts: DataFrame


def build_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, task_nodes: int = 512
) -> Trie:
    """Build the trie of all conversations' (role, text) sequences, with the root at depth 0.

    ``turn`` may be any orderable type. Nulls sort first, and ties are broken by role and then by
    text digest. A null role or text is treated as empty, texts are never truncated, and duplicate
    rows count as separate turns. Rows with a null conv_id and any extra columns are ignored.
    ``conv_ids`` may list additional conversations, which have no turns and end at the root. If
    there are no conversations, the trie has no nodes, not even a root.

    ``task_nodes`` limits how much of the trie each task holds and does not affect the result.
    """
    turns = normalize_turns(turns).withColumn("said", turn_digest())
    with Scratch(turns.sparkSession) as scratch:
        turn_metadata = turns.select(
            "conv_id", "turn", "role", "said", word_count().alias("n_tokens")
        )
        numbered_turns, lengths = _number_turns(scratch.keep(turn_metadata), conv_ids)
        memberships = materialize(
            _resolve_prefix_nodes(
                scratch.keep(_compute_prefixes(numbered_turns, lengths)), scratch
            )
        )

    representatives = memberships.where("conv_id = node")
    child_counts = representatives.groupBy(
        F.col("parent").alias("conv_id"), F.expr("depth - 1 AS depth")
    ).count()
    nodes = representatives.join(child_counts, _NODE_KEY, "left").selectExpr(
        "conv_id AS path",
        "depth",
        "parent",
        "n_convs",
        "n_tokens",
        "coalesce(count, 0) AS n_children",
        "bigint(count IS NULL) AS n_leaves",
        "(n_convs - 1) * n_tokens AS saved_tokens",
        "0 AS root",
        "weight",
    )
    ancestors = memberships.selectExpr("conv_id AS path", "depth", "node", "parent")
    subtree_totals = compute_subtree_totals(
        nodes, ancestors, ["n_leaves", "saved_tokens"], task_nodes
    )

    terminal_nodes = memberships.where("depth = length").selectExpr(
        "conv_id AS member", "node AS conv_id", "depth"
    )
    distinct_turns = turns.drop("turn").dropDuplicates(["conv_id", "said"])
    texts = lookup(
        numbered_turns.join(representatives, _NODE_KEY, "left_semi"),
        distinct_turns,
        ["conv_id", "said"],
    )
    return Trie(
        subtree_totals.withColumnsRenamed(
            {"path": "conv_id", "parent": "parent_conv_id"}
        ),
        terminal_nodes,
        texts.select(*_NODE_KEY, "role", "text"),
    )


def _number_turns(
    turns: DataFrame, conv_ids: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the turns with ``depth`` and conversation ``length``, and each conversation's length."""
    indexed, _ = add_row_index(turns, ["conv_id", "turn", "role", "said"], "number")
    row_indices = indexed.select("conv_id", "number")
    if conv_ids is not None:
        row_indices = row_indices.union(
            conv_ids.selectExpr("bigint(conv_id)", "NULL")
        ).dropna(subset="conv_id")
    aggregations = F.min("number").alias("first"), F.count("number").alias("length")
    lengths = materialize(row_indices.groupBy("conv_id").agg(*aggregations))
    with_depth = lookup(indexed, lengths, "conv_id").withColumn(
        "depth", F.expr("number - first + 1")
    )
    return with_depth.select(*_NODE_KEY, "length", "n_tokens", "said"), lengths


def _compute_prefixes(numbered_turns: DataFrame, lengths: DataFrame) -> DataFrame:
    """Compute the ``prefix`` hash of each conversation at every depth, starting from 0."""
    hash_halves = {
        half: F.xxhash64(F.lit(half), "depth", "said").cast("decimal(19,0)")
        for half in ("high", "low")
    }
    running_sums = with_running_totals(
        numbered_turns, ["conv_id"], ["depth"], hash_halves
    )
    prefix = F.unhex(F.md5(F.concat_ws(":", "depth", *hash_halves))).alias("prefix")
    roots = lengths.selectExpr("conv_id", "0L", "length", "0L", "X''")
    return running_sums.select(*_NODE_KEY, "length", "n_tokens", prefix).union(roots)


def _resolve_prefix_nodes(prefixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace each prefix hash with the smallest member IDs of its ``node`` and its ``parent``.

    ``weight`` is the number of (conversation, depth) rows in the node's subtree, which can be
    derived from the lengths of the node's own members.
    """
    nodes = prefixes.groupBy("prefix").agg(
        F.min("conv_id").alias("node"),
        F.count("*").alias("n_convs"),
        F.expr("sum(length - depth + 1) AS weight"),
    )
    memberships = scratch.keep(lookup(prefixes, nodes, "prefix").drop("prefix"))
    parents = memberships.selectExpr("conv_id", "depth + 1 AS depth", "node AS parent")
    return memberships.join(parents, _NODE_KEY, "left")
