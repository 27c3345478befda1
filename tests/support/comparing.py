"""Helpers for comparing Spark results with each other and with the jobs' reference SQL."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lastro.jobs.sql import build_statement
from lastro.model import raw

Result = DataFrame | pa.Table | list[dict]


def run_sql(
    query: str, folder: str, where: str = "true", feeds: Iterable[raw.Feed] = raw.FEEDS
) -> list[dict]:
    """Run a DuckDB query on a folder of raw tables, applying ``where`` to the given feeds."""
    filtered_tables = {feed.name for feed in feeds}
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            condition = where if path.stem in filtered_tables else "true"
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path}' WHERE {condition}"
            )
        return to_records(connection.sql(query).to_arrow_table())


def expected_records(name: str, folder: str, **filters) -> list[dict]:
    """Run the named reference SQL statement and return its rows."""
    return run_sql(build_statement(name), folder, **filters)


def to_records(result: Result) -> list[dict]:
    """Convert a result to a list of dictionaries, with timestamps as naive UTC."""
    if isinstance(result, list):
        return result

    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def values(result: Result, *columns: str) -> list:
    """Return the selected columns as tuples (scalars for one column), sorted with nulls first."""
    rows = [tuple(row[name] for name in columns) for row in to_records(result)]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def index_by_key(result: Result, *key: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = to_records(result)
    by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def assert_columns(result: DataFrame, job: str) -> None:
    """Assert that column names, types and order match the schema the job's consumers rely on."""
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    assert f"{job}: {', '.join(map(' '.join, result.dtypes))}" in lines


def scanned_partitions(result: DataFrame, table: str) -> set[str]:
    """Return the table's partition directories that a result scans, such as ``period=202401``."""
    files = (file for file in result.inputFiles() if f"/{table}/data/" in file)
    return {"/".join(file.rpartition("/data/")[2].split("/")[1:-1]) for file in files}


def assert_rows_equal(actual: Result, expected: Result) -> None:
    """Assert multiset equality on the columns of ``expected``, with a tolerance for floats only."""
    actual, expected = to_records(actual), to_records(expected)
    assert expected, "nothing to compare"
    float_cols = [
        name
        for name in expected[0]
        if any(isinstance(row[name], float) for row in expected)
    ]
    exact_cols = [name for name in expected[0] if name not in float_cols]
    actual_counts, expected_counts = (
        Counter(values(rows, *exact_cols)) for rows in (actual, expected)
    )
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], []), exact_cols
    for name in float_cols:
        for actual_row, expected_row in zip(
            values(actual, *exact_cols, name), values(expected, *exact_cols, name)
        ):
            assert actual_row == expected_row or math.isclose(
                actual_row[-1], expected_row[-1], abs_tol=1e-12
            ), name
