"""Report jobs that read a folder of raw tables. See ``lastro.reports`` for a stored warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro.folders import materialize
from lastro.jobs.workspace import Workspace
from lastro.model import trusted
from lastro.operators.history import current
from lastro.plans.ledger import RawLedger
from lastro.plans.masters import load_partners
from lastro.reports import (
    activity,
    cash,
    forecast,
    groups,
    matching,
    open_items,
    partners,
    results,
)
from lastro.session import run_concurrently


def star_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction with its dimension attributes as of the transaction date."""
    return results.star_transactions(RawLedger.from_folder(spark, folder))


def convert_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each transaction's gross and net amounts to the base currency."""
    return results.convert_currency(RawLedger.from_folder(spark, folder))


def result_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue, expense and net result by month, quarter, semester and year."""
    return results.result_by_period(RawLedger.from_folder(spark, folder))


def result_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up gross amounts, net amounts and deductions over the chart of accounts."""
    return results.result_by_account(RawLedger.from_folder(spark, folder))


def result_by_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube over area, partner sector, account type and employment type."""
    return results.result_by_dimensions(RawLedger.from_folder(spark, folder))


def accrual_vs_cash(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each month's accrual-basis result with its cash flow."""
    return results.accrual_vs_cash(RawLedger.from_folder(spark, folder))


def payment_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate transactions by payment method and status."""
    return results.payment_status_mix(RawLedger.from_folder(spark, folder))


def employee_area_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the area charged with the department of the employee who booked the transaction."""
    return results.employee_area_totals(RawLedger.from_folder(spark, folder))


def calendar_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize transaction and partner activity for each day of the time dimension."""
    return results.calendar_activity(RawLedger.from_folder(spark, folder))


def cash_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Combine receipts and payments into a single cash ledger."""
    return RawLedger.from_folder(spark, folder).cash_movements()


def daily_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate cash inflows and outflows by day, area and currency."""
    return cash.daily_flows(RawLedger.from_folder(spark, folder))


def period_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return balances and cash flows by week, month, quarter and year."""
    return cash.period_balances(RawLedger.from_folder(spark, folder))


def revalue_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Revalue daily balances in the base currency and compute the FX gain or loss."""
    return cash.revalue_balances(RawLedger.from_folder(spark, folder))


def duplicate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate payments made to the same partner within three days."""
    return cash.duplicate_payments(RawLedger.from_folder(spark, folder))


def approx_settlement_days(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail percentiles of days from transaction to settlement."""
    return cash.settlement_days(RawLedger.from_folder(spark, folder))


def reconcile_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile transactions with their settlements and flag inconsistent payment statuses."""
    return open_items.reconcile_settlements(RawLedger.from_folder(spark, folder))


def match_unlinked_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Match each unlinked settlement to the open transaction it most likely settles."""
    return matching.match_unlinked_settlements(RawLedger.from_folder(spark, folder))


def forecast_cash_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast 13 weeks of cash flows and the resulting balances from open transactions."""
    return forecast.forecast_cash_flow(RawLedger.from_folder(spark, folder))


def month_end_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Return the aging of open receivables and payables at each month end."""
    return open_items.month_end_aging(RawLedger.from_folder(spark, folder))


def credit_loss_provision(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the expected credit loss on each partner's open receivables from historical data."""
    return open_items.credit_loss_provision(RawLedger.from_folder(spark, folder))


def vintage_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the collection rate of each monthly receivables vintage by months elapsed."""
    return open_items.vintage_collections(RawLedger.from_folder(spark, folder))


def partners_as_of(
    spark: SparkSession, folder: str, day: date = date(2024, 6, 30)
) -> DataFrame:
    """Return each partner's version as of ``day`` alongside its current version."""
    return partners.partners_as_of(RawLedger.from_folder(spark, folder), day)


def member_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the versions of partners with pending transactions and the changes in each version."""
    return partners.member_history(RawLedger.from_folder(spark, folder))


def lookup_current_partner(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ledger totals by point-in-time and current partner rating."""
    return partners.totals_by_rating(RawLedger.from_folder(spark, folder))


def top_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers and suppliers per year and currency."""
    return partners.top_partners(RawLedger.from_folder(spark, folder))


def partner_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each partner's account statement with a running balance."""
    return partners.partner_statement(RawLedger.from_folder(spark, folder))


def rating_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer rating transitions between consecutive year ends."""
    return partners.rating_migration(RawLedger.from_folder(spark, folder))


def partner_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group partners that share a tax ID, email address or phone number."""
    return groups.partner_identity_groups(RawLedger.from_folder(spark, folder))


def group_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open credit exposure of each group of connected partners."""
    return groups.group_exposure(RawLedger.from_folder(spark, folder))


def partner_average_term(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Compute each partner's average days to settlement and store it on its current version."""
    workspace = Workspace(spark, folder, root)
    average_terms, warehouse = run_concurrently(
        spark,
        lambda: materialize(partners.average_terms(workspace.ledger)),
        lambda: workspace.load(load_partners),
    )
    partners.store_average_terms(warehouse, average_terms, workspace.run)
    return (
        current(warehouse.read(trusted.PARTNERS))
        .join(average_terms.drop("prazo_medio"), partners.PARTNER_ID, "left")
        .selectExpr(
            partners.PARTNER_ID,
            "coalesce(n_settlements, 0) AS n_settlements",
            "prazo_medio",
        )
    )


def approx_active_partners(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct active partners per area and period from stored monthly sketches."""
    workspace = Workspace(spark, folder, root)
    return activity.estimate_active_partners(
        activity.store_partner_sketches(workspace.warehouse, workspace.ledger)
    )
