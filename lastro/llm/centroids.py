"""Subtree aggregation over a parent-pointer forest using centroid decomposition.

Removing a component's centroid splits it into the centroid's child subtrees and one remaining part
above it, each at most half the component's size. The total of the centroid's subtree is added to
every node on the path from the centroid to the component's root, and each part is then processed
recursively. The number of levels is therefore logarithmic in the size of the forest, regardless of
its depth or fan-out.

Components too large for a single task are split with distributed joins and aggregations. Once a
component is small enough, one task computes its remaining levels in memory.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.folders import Scratch, materialize
from lastro.llm.folding import fold_groups
from lastro.operators.joins import lookup
from lastro.operators.shaping import union_by_name


def compute_subtree_totals(
    nodes: DataFrame, ancestors: DataFrame, amounts: Sequence[str], task_nodes: int
) -> DataFrame:
    """Sum each integer column in ``amounts`` over every node's subtree, including the node itself.

    A node is identified by its ``depth`` and a ``path`` from the root that passes through it. The
    ``parent`` and ``root`` columns hold the paths identifying those nodes, and ``weight`` is the
    subtree's size in any additive measure that is positive for every node. ``root`` and ``weight``
    are dropped from the result; all other columns are kept.

    ``ancestors`` maps each (``path``, ``depth``) to the ``node`` there and its ``parent``.
    """
    if task_nodes < 1:
        raise ValueError("task_nodes must be at least 1")
    output_schema = nodes.drop("root", "weight").schema
    active = nodes.withColumn("top", F.expr(_node_key_sql("root", "0"))).drop("root")
    active = active.withColumns(
        {_partial_sum_column(amount): F.lit(0).cast("long") for amount in amounts}
    )
    with Scratch(nodes.sparkSession) as scratch:
        small_components = []
        while True:
            active = scratch.keep(active)
            sizes = active.groupBy("top").agg(
                F.count("*").alias("n"), F.max("weight").alias("whole")
            )
            large = scratch.keep(sizes.where(F.col("n") > task_nodes).drop("n"))
            small_components.append(lookup(active, large, "top", "left_anti"))
            if large.isEmpty():
                break
            active = _split(active, large, ancestors, amounts, scratch)

        def roll_up(component: Iterator[dict]) -> list[dict]:
            return _roll_up_component(list(component), amounts)

        components = union_by_name(small_components).drop("weight")
        return materialize(
            fold_groups(components, "top", ["depth"], roll_up, output_schema)
        )


def decompose_by_centroid(
    parents: Sequence[int | None],
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield each centroid's subtree nodes and its path to the root, both within its component.

    Nodes must be indexed in topological order: the root is 0 and parents precede their children.
    """
    pending = [list(range(len(parents)))]
    while pending:
        component = pending.pop()
        sizes = dict.fromkeys(component, 1)
        for node in component[:0:-1]:
            sizes[parents[node]] += sizes[node]
        centroid = next(
            node for node in reversed(component) if 2 * sizes[node] > len(component)
        )

        subtree_by_node, upper_component = {}, []
        for node in component:
            if parents[node] == centroid:
                pending.append(subtree_by_node.setdefault(node, [node]))
            elif parents[node] in subtree_by_node:
                subtree_by_node.setdefault(node, subtree_by_node[parents[node]]).append(
                    node
                )
            elif node != centroid:
                upper_component.append(node)
        if upper_component:
            pending.append(upper_component)

        path = [centroid]
        while path[-1] != component[0]:
            path.append(parents[path[-1]])
        yield [centroid, *subtree_by_node], path


def _split(
    nodes: DataFrame,
    large: DataFrame,
    ancestors: DataFrame,
    amounts: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Apply one level of centroid decomposition to the nodes of the ``large`` components."""
    heavy_nodes = lookup(nodes, large, "top", "inner").where("2 * weight > whole")
    deepest_node = F.max(F.struct("depth", "path", "weight")).alias("centroid")
    centroids = scratch.keep(heavy_nodes.groupBy("top").agg(deepest_node))

    # Nodes deeper than the centroid join to their own ancestor at the centroid's depth + 1. All
    # other nodes join to the centroid's ancestor at their own depth.
    is_deeper = "depth > centroid.depth"
    join_key = f"IF({is_deeper}, {_node_key_sql('path', 'centroid.depth + 1')}, {_node_key_sql('centroid.path')})"
    ancestor_lookup = ancestors.selectExpr(
        f"{_node_key_sql('path')} AS probe", "struct(node, parent) AS seen"
    )
    keyed_nodes = lookup(nodes, centroids, "top", "inner").withColumn(
        "probe", F.expr(join_key)
    )
    position_flags = {
        "is_below": F.expr(f"{is_deeper} AND seen.parent = centroid.path"),
        "is_centroid": F.expr("depth = centroid.depth AND path = centroid.path"),
        "is_above": F.expr("depth < centroid.depth AND seen.node = path"),
    }
    classified = scratch.keep(
        lookup(keyed_nodes, ancestor_lookup, "probe")
        .withColumns(position_flags)
        .drop("probe")
    )

    centroid_subtrees = classified.where("is_below OR is_centroid").groupBy("top")
    totals = centroid_subtrees.agg(
        F.struct(*(F.sum(name).alias(name) for name in amounts)).alias("total")
    )
    update_exprs = {
        "weight": "IF(is_above, weight - centroid.weight, weight)",
        "top": f"CASE WHEN is_below THEN {_node_key_sql('seen.node', 'centroid.depth + 1')}"
        f" WHEN is_centroid THEN {_node_key_sql('path')} ELSE top END",
    }
    for name in amounts:
        update_exprs[_partial_sum_column(name)] = (
            f"{_partial_sum_column(name)} + CASE WHEN is_above THEN total.{name}"
            f" WHEN is_centroid THEN total.{name} - {name} ELSE 0 END"
        )
    with_totals = lookup(classified, scratch.keep(totals), "top")
    return with_totals.selectExpr(
        *(f"{update_exprs.get(c, c)} AS {c}" for c in nodes.columns)
    )


def _roll_up_component(nodes: list[dict], amounts: Sequence[str]) -> list[dict]:
    """Compute one component's remaining levels in memory. ``nodes`` must be sorted by depth."""
    index_by_key = {
        (node["path"], node["depth"]): index for index, node in enumerate(nodes)
    }
    parents = [index_by_key.get((node["parent"], node["depth"] - 1)) for node in nodes]
    decomposition = list(decompose_by_centroid(parents))
    for name in amounts:
        node_values = [node[name] for node in nodes]
        partial_sum_column = _partial_sum_column(name)
        for node in nodes:
            node[name] = node[partial_sum_column]
        for subtree, path in decomposition:
            total = sum(map(node_values.__getitem__, subtree))
            for index in path:
                nodes[index][name] += total
    return nodes


def _node_key_sql(path: str, depth: str = "depth") -> str:
    """Return a SQL expression for a node's composite key as a (path, depth) struct."""
    return f"struct(bigint({path}) AS path, bigint({depth}) AS depth)"


def _partial_sum_column(amount: str) -> str:
    """Return the name of the column holding the partial sum accumulated by previous levels."""
    return f"added_{amount}"
