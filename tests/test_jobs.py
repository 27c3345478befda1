"""Compare each job with its reference SQL query on the sample tables."""

import pytest

from lastro.jobs import (
    inspection,
    loads,
    sql,
)
from tests.support.comparing import (
    assert_columns,
    expected_records,
    index_by_key,
    values,
)

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_column_profile_is_exact_except_for_distinct_count(spark, large_folder):
    key_cols = ("tabela", "column_name")
    result_df = inspection.approx_column_profile(spark, large_folder)
    assert_columns(result_df, "approx_column_profile")
    approx_profile = index_by_key(result_df, *key_cols)
    exact_profile = index_by_key(
        expected_records("exact_column_profile", large_folder), *key_cols
    )
    for column, row in exact_profile.items():
        assert is_within_tolerance(
            approx_profile[column].pop("approx_distinct"), row.pop("n_distinct")
        )
    assert approx_profile == exact_profile


def test_job_leaves_session_config_unchanged(spark, messy_folder):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    conf_before = session.conf.getAll
    loads.trusted_areas(session, messy_folder).collect()
    assert session.conf.getAll == conf_before
