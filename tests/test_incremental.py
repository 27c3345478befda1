"""Incremental loads, including interrupted ones, produce the same warehouse as a full load."""

import shutil
from datetime import date

import pytest
from lastro.jobs import inspection, sql
from lastro.model import refined, trusted
from lastro.model.run import utc_datetime
from lastro.model.support import FACT_QUARANTINE, JOURNAL, QUARANTINE, RULE_COUNTS
from lastro.quality.audit import audit_constraints
from lastro.sources.feeds import Feeds
from tests.support.comparing import (
    assert_rows_equal,
    expected_records,
    to_records,
    values,
)

WATERMARK = utc_datetime(2024, 7, 1)
SQL_NAME_BY_TABLE = {
    trusted.CURRENCIES: "trusted_currencies",
    trusted.AREAS: "trusted_areas",
    trusted.CATEGORIES: "trusted_categories",
    trusted.PARTNERS: "trusted_partners",
    trusted.EMPLOYEES: "trusted_employees",
    trusted.TRANSACTIONS: "trusted_transactions",
    trusted.PAYMENTS: "trusted_payments",
    trusted.RECEIPTS: "trusted_receipts",
    refined.DIM_TIME: "dim_calendar",
    refined.DIM_CURRENCY: "trusted_currencies",
    refined.DIM_AREA: "trusted_areas",
    refined.DIM_EMPLOYEE: "trusted_employees",
    refined.FACT_TRANSACTIONS: "fact_transactions",
    refined.FACT_PAYMENTS: "fact_payments",
    refined.FACT_RECEIPTS: "fact_receipts",
    refined.FACT_BALANCES: "fact_daily_balances",
    RULE_COUNTS: "rejection_counts",
}
ALL_TABLES = (
    *trusted.TABLES,
    *refined.TABLES,
    RULE_COUNTS,
    *QUARANTINE.values(),
    *FACT_QUARANTINE.values(),
    *JOURNAL.values(),
)
RENAMED_REPORTS = {
    "settlement_days": "settlement_day_quantiles",
    "totals_by_rating": "lookup_current_partner",
}


@pytest.fixture(scope="module")
def feeds(spark, messy_folder):
    return Feeds.from_folder(spark, messy_folder)


@pytest.fixture(scope="module")
def inspections(spark, messy_folder, ahead):
    def get_actual_and_expected(name):
        return to_records(
            getattr(inspection, name)(spark, messy_folder)
        ), expected_records(name, messy_folder)

    return ahead("check", get_actual_and_expected)


@pytest.mark.parametrize(
    "check", [name for name in vars(inspection) if name in sql.names()]
)
def test_inspections_match_reference_sql_on_messy_input(inspections, check):
    assert_rows_equal(*inspections[check].result())
