"""Repair conversations with minimum-cost edits so that user and assistant turns alternate.

A valid conversation is empty, or consists of user/assistant pairs after at most one system turn.
Spark detects each row's fault and groups the rows into chunks of bounded size. Python receives a
one-letter code per row and finds the edits with the ``auction`` solver; the texts stay in the JVM.

Most conversations fit in one chunk and are shuffled once. For longer ones, each chunk first
computes a cost matrix between its entry and exit states. A scan over these small matrices gives
the costs at the chunk boundaries. The chunks are then solved independently, with the same result
as solving the whole conversation at once.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lastro.folders import materialize
from lastro.llm import auction
from lastro.llm.arrays import WHITESPACE
from lastro.llm.auction import (
    START,
    STATES,
    EditCosts,
    build_boundary_paths,
    find_min_cost_paths,
    build_terminal_paths,
)
from lastro.llm.folding import fold_groups, concat_sha256
from lastro.llm.rows import add_row_index
from lastro.llm.turns import normalize_turns, turn_digest
from lastro.operators.joins import lookup

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
VALID_ROLE_PAIRS = ("su", "ua", "au")

_CHUNK_KEY = ["conv_id", "piece"]
_EDIT_PATH_TYPE = pa.struct(
    {
        "price": pa.int64(),
        "edits": pa.utf8(),
        "speakers": pa.utf8(),
        "rows": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class RepairResult:
    """The detected faults and the edits applied to repair them.

    report: one row per conversation with conv_id; gaps, the number of missing turn numbers;
        blank, duplicate and truncated row counts; illegal, the number of invalid role transitions;
        cost; audit, the sequence of edit codes; and repaired_sha256, the digest of the repaired
        turns formatted as ``role:text`` lines.
    edits: one row per edit with conv_id; position, the sort key; edit (K, R, D or I for Keep,
        Rerole, Delete or Insert); the row's turn and fault; and its role and text after the edit.
    """

    report: DataFrame
    edits: DataFrame

    @property
    def turns(self) -> DataFrame:
        """The repaired conversations: conv_id, position, role and text."""
        return self.edits.where("edit != 'D'").select(
            "conv_id", "position", "role", "text"
        )


def repair_conversations(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    piece_rows: int = 256,
) -> RepairResult:
    """Detect each conversation's faults and find its minimum-cost repair.

    Cost ties go to the smallest audit string in ASCII order. Each row gets the first fault that
    applies: blank (only whitespace), duplicate (same role and text as an earlier row) or truncated
    (does not end in one of ``.!?``). Blank and duplicate rows are always deleted. Roles are
    identified by their first letter, and inserted turns have empty text.

    Rows are ordered by integer ``turn``, nulls first, then by role and text. A null role or text is
    treated as empty, so such a row is never kept unchanged. Texts are never truncated, and repeated
    rows count as duplicates. Rows with a null conv_id and any extra columns are ignored. ``gaps``
    is null if it overflows a long. ``conv_ids`` may list additional conversations, which have no
    rows and need no edits. If there are no conversations, the results are empty.

    ``piece_rows`` limits the number of rows per chunk and does not affect the result.
    """
    if piece_rows < 1:
        raise ValueError("piece_rows must be at least 1")
    rows = normalize_turns(turns).withColumn("turn", F.col("turn").cast("long"))
    lengths = rows.groupBy("conv_id").count()
    long_ids = materialize(lengths.where(F.col("count") > piece_rows).select("conv_id"))

    chunks = _with_edits(
        _as_single_chunks(lookup(rows, long_ids, "conv_id", "left_anti")), costs
    )
    report = (
        _summarize_chunks(chunks).withColumn("text", F.sha2("text", 256)).drop("part")
    )
    report = report.withColumnRenamed("text", "sha256")
    if not long_ids.isEmpty():
        long_rows = lookup(rows, long_ids, "conv_id", "left_semi")
        split_chunks = _with_edits(
            _with_boundary_states(_split_into_chunks(long_rows, piece_rows), costs),
            costs,
        )
        chunks = chunks.unionByName(split_chunks)
        report = report.unionByName(
            _aggregate_by_conversation(_summarize_chunks(split_chunks))
        )
    if conv_ids is not None:
        requested_ids = (
            conv_ids.select(F.col("conv_id").cast("long")).dropna().distinct()
        )
        zero_counts = (f"0L AS {name}" for name in COUNT_COLUMNS)
        empty_convs = requested_ids.join(lengths, "conv_id", "left_anti")
        report = report.union(
            empty_convs.selectExpr("conv_id", *zero_counts, "''", "sha2('', 256)")
        )

    report = report.withColumn("gaps", F.col("gaps").try_cast("long"))
    edits = chunks.select(*_CHUNK_KEY, F.posexplode("edits"))
    edits = edits.select("conv_id", F.struct("piece", "pos").alias("position"), "col.*")
    return RepairResult(report.withColumnRenamed("sha256", "repaired_sha256"), edits)


def _as_single_chunks(rows: DataFrame) -> DataFrame:
    """Collect each short conversation into a single chunk with no predecessor or successor."""
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    chunk_columns = {
        "piece": F.lit(0).cast("long"),
        "repeated": F.row_number().over(duplicate_window) > 1,
    }
    chunks = _collect_chunk_rows(rows.repartition("conv_id").withColumns(chunk_columns))
    return chunks.selectExpr(
        "*",
        "CAST(NULL AS struct<turn: long, role: string>) AS previous",
        f"{START} AS entry",
        "CAST(NULL AS array<double>) AS beyond",
    )


def _split_into_chunks(rows: DataFrame, piece_rows: int) -> DataFrame:
    """Split long conversations into consecutively numbered chunks."""
    indexed, _ = add_row_index(rows, ["conv_id", "turn", "role", "text"], "number")
    indexed = indexed.withColumn("said", turn_digest())
    first_seen = indexed.groupBy("conv_id", "said").agg(F.min("number").alias("first"))
    chunk_columns = {
        "piece": F.expr(f"number DIV {piece_rows}"),
        "repeated": F.expr("number > first"),
    }
    return materialize(
        _collect_chunk_rows(
            lookup(indexed, first_seen, ["conv_id", "said"]).withColumns(chunk_columns)
        )
    )


def _collect_chunk_rows(rows: DataFrame) -> DataFrame:
    """Collect each chunk's sorted ``rows`` with their faults, and encode them as ``letters``."""
    last_char = F.right(F.btrim("text", F.lit(WHITESPACE.decode())), F.lit(1))
    fault = (
        F.when(F.col("last") == "", BLANK)
        .when(F.col("repeated"), DUPLICATE)
        .when(~F.col("last").isin(*".!?"), TRUNCATED)
    )

    def encode_row(row: Column) -> Column:
        initial = _role_initial(row)
        role_code = F.when(initial.isin(*"sua"), initial).otherwise(auction.OTHER)
        fault_code = F.when(row["fault"] == TRUNCATED, F.upper(role_code)).otherwise(
            auction.DOOMED
        )
        return F.when(row["fault"].isNull(), role_code).otherwise(fault_code)

    row = F.struct("turn", "role", "text", "repeated", fault.alias("fault"))
    by_chunk = rows.withColumn("last", last_char).groupBy(*_CHUNK_KEY)
    chunks = by_chunk.agg(F.sort_array(F.collect_list(row)).alias("rows"))
    return chunks.withColumn(
        "letters", F.array_join(F.transform("rows", encode_row), "")
    )


def _with_boundary_states(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each chunk's ``previous`` row, ``entry`` state and cost-to-go at its end (``beyond``)."""

    def compute_cost_matrix(row_codes: str) -> list[float]:
        """Return the minimum cost from each entry state to each exit state, in row-major order."""
        exit_costs = (
            [0 if state == exit_state else math.inf for state in STATES]
            for exit_state in STATES
        )
        columns = [
            find_min_cost_paths(row_codes, build_boundary_paths(state_costs), costs)
            for state_costs in exit_costs
        ]
        return [path.price for row in zip(*columns) for path in row]

    def propagate_costs_backward(group: Iterator[dict]) -> Iterator[dict]:
        cost_to_go = None
        for chunk in group:
            yield {**chunk, "beyond": cost_to_go}
            exit_costs = [path.price for path in _continuation_paths(cost_to_go, costs)]
            cost_to_go = [
                min(map(add, chunk["costs"][len(STATES) * s :], exit_costs))
                for s in STATES
            ]

    def find_exit_states(row_codes: str, cost_to_go: tuple | None) -> list[int]:
        return [
            path.state
            for path in find_min_cost_paths(
                row_codes, _continuation_paths(cost_to_go, costs), costs
            )
        ]

    def propagate_states_forward(group: Iterator[dict]) -> Iterator[dict]:
        entry_state = START
        for chunk in group:
            yield {**chunk, "entry": entry_state}
            entry_state = chunk["exits"][entry_state]

    chunk_costs = chunks.select(*_CHUNK_KEY, "letters")
    chunk_costs = chunk_costs.withColumn(
        "costs", _apply_row_udf(compute_cost_matrix, pa.list_(pa.float64()), "letters")
    )
    base_schema = "piece long, beyond array<double>"
    boundary_costs = fold_groups(
        chunk_costs,
        "conv_id",
        [F.desc("piece")],
        propagate_costs_backward,
        f"{base_schema}, letters string",
    )
    # The scan leaves each conversation in a single partition, so repartition to restore parallelism.
    num_partitions = chunks.sparkSession.sparkContext.defaultParallelism
    exit_states = _apply_row_udf(
        find_exit_states, pa.list_(pa.int32()), "letters", "beyond"
    ).alias("exits")
    chunk_exits = boundary_costs.repartition(num_partitions, *_CHUNK_KEY).select(
        *_CHUNK_KEY, "beyond", exit_states
    )
    boundaries = fold_groups(
        chunk_exits,
        "conv_id",
        ["piece"],
        propagate_states_forward,
        f"{base_schema}, entry int",
    )

    last_row = F.element_at("rows", -1).dropFields("text", "repeated", "fault")
    previous_rows = chunks.select(
        "conv_id", F.expr("piece + 1 AS piece"), last_row.alias("previous")
    )
    return chunks.join(
        materialize(boundaries.join(previous_rows, _CHUNK_KEY, "left")), _CHUNK_KEY
    )


def _with_edits(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each chunk's minimum-cost path (``route``) and its ``edits`` with the resulting turns."""

    def find_edit_path(
        row_codes: str, entry_state: int, cost_to_go: tuple | None
    ) -> tuple:
        path = find_min_cost_paths(
            row_codes, _continuation_paths(cost_to_go, costs), costs
        )[entry_state]
        rows_consumed = accumulate(int(edit != "I") for edit in path.edits)
        row_indices = [
            None if edit == "I" else n - 1 for edit, n in zip(path.edits, rows_consumed)
        ]
        return int(path.price), path.edits, path.speakers, row_indices

    def apply_edit(row_index: Column, edit_index: Column) -> Column:
        row = F.get("rows", row_index)
        edit = F.substring("route.edits", edit_index + 1, 1)
        expected_role = F.when(
            F.substring("route.speakers", edit_index + 1, 1) == "u", "user"
        )
        role = F.when(edit.isin("K", "D"), row["role"]).otherwise(
            expected_role.otherwise("assistant")
        )
        return F.struct(
            edit.alias("edit"),
            row["turn"].alias("turn"),
            row["fault"].alias("fault"),
            role.alias("role"),
            F.coalesce(row["text"], F.lit("")).alias("text"),
        )

    with_paths = chunks.withColumn(
        "route",
        _apply_row_udf(find_edit_path, _EDIT_PATH_TYPE, "letters", "entry", "beyond"),
    )
    return with_paths.withColumn("edits", F.transform("route.rows", apply_edit))


def _summarize_chunks(chunks: DataFrame) -> DataFrame:
    """Return each chunk's counts, audit string, index (``part``) and repaired ``text``."""

    def is_invalid_transition(row: Column, index: Column) -> Column:
        previous_role = F.coalesce(
            _role_initial(F.get("rows", index - 1)), _role_initial(F.col("previous"))
        )
        return ~F.concat(previous_role, _role_initial(row)).isin(*VALID_ROLE_PAIRS)

    def count_faults(fault: str) -> Column:
        return F.size(F.filter("rows.fault", lambda row_fault: row_fault == fault))

    turn_numbers = F.array_distinct(
        F.array_compact(F.array_append("rows.turn", F.col("previous.turn")))
    )
    span = (
        F.array_max(turn_numbers).cast("decimal(19,0)") - F.array_min(turn_numbers) + 1
    )
    counts = {
        **{fault: count_faults(fault) for fault in FAULTS},
        "illegal": F.size(F.filter("rows", is_invalid_transition)),
        # The first chunk's path cost already covers the whole conversation.
        "cost": F.expr("IF(previous IS NULL, route.price, 0)"),
    }
    retained_turns = F.filter("edits", lambda edit: edit["edit"] != "D")
    lines = F.transform(
        retained_turns, lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    return chunks.select(
        "conv_id",
        F.coalesce(span - F.size(turn_numbers), F.lit(0)).alias("gaps"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.col("route.edits").alias("audit"),
        F.col("piece").alias("part"),
        F.array_join(lines, "\n").alias("text"),
    )


def _aggregate_by_conversation(summaries: DataFrame) -> DataFrame:
    """Aggregate chunk summaries to one row per conversation, replacing the text with its digest."""
    summaries = materialize(summaries)
    audits = F.sort_array(F.collect_list(F.struct("part", "audit")))["audit"]
    totals = summaries.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        F.array_join(audits, "").alias("audit"),
    )
    digests = concat_sha256(summaries.where("text != ''"), "conv_id", "\n")
    digest_or_default = F.expr("coalesce(sha256, sha2('', 256))")
    return totals.join(digests, "conv_id", "left").withColumn(
        "sha256", digest_or_default
    )


def _role_initial(row: Column) -> Column:
    return F.substring(row["role"], 1, 1)


def _continuation_paths(
    cost_to_go: tuple | list | None, costs: EditCosts
) -> list[auction.EditPath]:
    return (
        build_terminal_paths(costs)
        if cost_to_go is None
        else build_boundary_paths(cost_to_go)
    )


def _apply_row_udf(func: Callable, return_type: pa.DataType, *columns: str) -> Column:
    """Apply ``func`` row by row as an Arrow UDF, memoizing its results within each batch."""

    @F.arrow_udf(from_arrow_type(return_type))
    def apply_batch(*arrays: pa.Array) -> pa.Array:
        cached_func = cache(func)
        rows = zip(*(array.to_pylist() for array in arrays))
        hashable_rows = (
            (tuple(v) if isinstance(v, list) else v for v in row) for row in rows
        )
        return pa.array([cached_func(*row) for row in hashable_rows], return_type)

    return apply_batch(*columns)
