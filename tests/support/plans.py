"""Helpers for inspecting Spark physical plans and execution metrics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _operator_paths(node, ancestors: tuple = ()) -> Iterator[tuple]:
    """Yield the path from the root to each operator in a plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _operator_paths(node.executedPlan(), ancestors)
    elif node.nodeName().endswith("QueryStage"):
        yield from _operator_paths(node.plan(), ancestors)
    else:
        yield (*ancestors, node)
        for index in range(node.children().size()):
            yield from _operator_paths(node.children().apply(index), (*ancestors, node))


def _is_scan_of(node, folder: str) -> bool:
    is_scan = node.nodeName().startswith("Scan parquet")
    return is_scan and folder in node.relation().location().rootPaths().toString()


def plan_operators(df: DataFrame) -> Iterator:
    """Iterate over a DataFrame's physical operators, using the final plan if it was collected."""
    return (
        path[-1] for path in _operator_paths(df._jdf.queryExecution().executedPlan())
    )


def find_scans(df: DataFrame, folder: str) -> list:
    """Return the Parquet scan operators that read files under a folder."""
    return [node for node in plan_operators(df) if _is_scan_of(node, folder)]


def is_shuffled_before_its_join(df: DataFrame, folder: str) -> bool:
    """Return whether any scan of a folder passes through an exchange before its first join."""
    plan = df._jdf.queryExecution().executedPlan()
    paths = [
        [n.nodeName() for n in path]
        for path in _operator_paths(plan)
        if _is_scan_of(path[-1], folder)
    ]
    assert paths, "nothing reads the folder"
    nearest_operators = (
        next(n for n in path[::-1] if n.endswith(("Join", "Exchange")))
        for path in paths
    )
    return any(name.endswith("Exchange") for name in nearest_operators)


@contextmanager
def counting_reads(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the total rows scanned in the block. Call it after exit."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    counts = []
    yield lambda: sum(counts)
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            counts.append(
                context.statusStore().lastStageAttempt(stage_id).inputRecords()
            )


def total_shuffle_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes the application has written so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Capture the DataFrame of each Parquet write within the block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str, **options) -> None:
        written_dfs.append(writer._df)
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield written_dfs
