"""Reports on settled and outstanding amounts.

Settlements are always aggregated per entry before the join, so entries with multiple settlements
do not fan out.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.folders import materialize
from lastro.functions.dates import month_end, month_number, month_start
from lastro.functions.money import zero_if_null, total
from lastro.model import domains
from lastro.model.sides import RECEIPTS, SETTLEMENT_SIDES, SettlementSide
from lastro.operators.joins import lookup
from lastro.operators.shaping import union_by_name
from lastro.plans.entities import TRANSACTION_ID
from lastro.plans.ledger import Ledger

# Inclusive upper bound, in days, of each aging bucket except the last.
AGE_LIMITS = (30, 60, 90)
AGE_BUCKETS = ("0-30", "31-60", "61-90", "91+")


def age_bucket(age_in_days: Column, labels: Sequence[str]) -> Column:
    """Map an age to its bucket label. ``labels`` must have one more item than ``AGE_LIMITS``."""
    bucket_cases = (
        F.when(age_in_days <= limit, label) for limit, label in zip(AGE_LIMITS, labels)
    )
    return F.coalesce(*bucket_cases, F.lit(labels[-1]))


def settlement_lines(
    ledger: Ledger, sides: Sequence[SettlementSide] = SETTLEMENT_SIDES
) -> DataFrame:
    """Return revenue receipts and expense payments, excluding refunds on the opposite side."""
    return union_by_name(
        ledger.settlement_facts(side)
        .where(f"tipo_transacao = '{side.settles}'")
        .selectExpr(TRANSACTION_ID, "data", "data_transacao", f"{side.amount} AS valor")
        for side in sides
    )


def monthly_entry_balances(
    entries: DataFrame,
    settlements: DataFrame,
    end_date: date,
    start_date: date | None = None,
) -> DataFrame:
    """Return a row per entry for each month up to ``end_date`` that it ends open or has settlements.

    Adds ``month`` (a month number), the month-end ``outstanding`` amount, and the count and total
    term in days of that month's settlements. Advance payments are assigned to the entry's own month,
    and activity before ``start_date`` to the month of ``start_date``.
    """
    settlement_month = month_number(
        F.greatest("data", "data_transacao", F.lit(start_date))
    ).alias("step")
    entry_window = Window.partitionBy(TRANSACTION_ID).orderBy("step")
    monthly_settlements = (
        settlements.where(F.col("data") <= end_date)
        .groupBy(TRANSACTION_ID, settlement_month)
        .agg(
            total("valor").alias("amount"),
            F.count("*").alias("n_settlements"),
            F.sum(F.datediff("data", "data_transacao")).alias("term_days"),
        )
        .withColumns(
            {
                "settled": zero_if_null(F.sum("amount").over(entry_window)),
                "previous_step": F.lag("step").over(entry_window),
                "next_step": F.lead("step").over(entry_window),
            }
        )
    )
    # Forward-fill each settlement month until the next; the first also covers the months before it.
    entry_month = month_number(F.greatest("data", F.lit(start_date)))
    first_month = F.when(F.isnull("previous_step"), entry_month).otherwise(
        F.col("step")
    )
    last_month = F.coalesce(
        F.expr("IF(settled >= valor_liquido, step, next_step - 1)"),
        month_number(F.lit(end_date)),
    )
    return (
        entries.where(F.col("data") <= end_date)
        .join(monthly_settlements, TRANSACTION_ID, "left")
        .withColumn("month", F.explode(F.sequence(first_month, last_month)))
        .selectExpr(
            *entries.columns,
            "month",
            "valor_liquido - IF(month >= step, settled, 0) AS outstanding",
            "IF(month = step, n_settlements, NULL) AS n_settlements",
            "IF(month = step, term_days, NULL) AS term_days",
        )
    )


def reconcile(ledger: Ledger) -> DataFrame:
    """Add each entry's settlement totals and ``situation``, and flag conflicting payment statuses."""
    settlement_totals = (
        settlement_lines(ledger)
        .groupBy(TRANSACTION_ID)
        .agg(
            F.count("*").alias("n_settlements"),
            F.sum("valor").alias("settled"),
            F.max("data").alias("last_settlement"),
        )
    )
    settled = zero_if_null("settled")
    status = F.col("status_pagamento")
    outstanding = zero_if_null(F.col("valor_liquido") - settled)
    situation = (
        F.when(outstanding == 0, "settled")
        .when(settled == 0, "open")
        .when(F.signum(outstanding) == F.signum("valor_liquido"), "partial")
        .otherwise("overpaid")
    )
    is_outstanding = situation.isin("open", "partial")
    has_conflict = (
        F.when(status == domains.PAID, is_outstanding)
        .when(status == domains.PENDING, ~is_outstanding)
        .otherwise(settled != 0)
    )
    entries = ledger.entries().join(settlement_totals, TRANSACTION_ID, "left")
    return entries.withColumns(
        {
            "n_settlements": F.coalesce("n_settlements", F.lit(0)),
            "settled": settled,
            "outstanding": outstanding,
            "situation": situation,
            "status_conflict": has_conflict,
        }
    )


def reconcile_settlements(ledger: Ledger) -> DataFrame:
    """Return the reconciliation report as of the calendar's end date."""
    return reconcile(ledger).select(
        TRANSACTION_ID,
        "id_parceiro_natural",
        "tipo_transacao",
        "codigo_iso",
        "status_pagamento",
        "valor_liquido",
        "n_settlements",
        "settled",
        "outstanding",
        "last_settlement",
        "situation",
        "status_conflict",
    )


def open_at_month_ends(
    entries: DataFrame, settlements: DataFrame, end_date: date
) -> DataFrame:
    """Return a row per entry for each ``month_end`` at which it is open, with its aging ``bucket``."""
    return (
        monthly_entry_balances(entries, settlements, end_date)
        .where("outstanding > 0")
        .withColumn("month_end", month_end(F.col("month")))
        .withColumn("bucket", age_bucket(F.datediff("month_end", "data"), AGE_BUCKETS))
    )


def month_end_aging(ledger: Ledger) -> DataFrame:
    """Total the open receivables and payables at each month end by area, currency and aging bucket."""
    entries = ledger.live_entries().where("valor_liquido > 0")
    return (
        open_at_month_ends(entries, settlement_lines(ledger), ledger.calendar.end)
        .groupBy(
            "month_end", "tipo_transacao", "id_area_natural", "codigo_iso", "bucket"
        )
        .agg(F.count("*").alias("n_open"), total("outstanding").alias("outstanding"))
    )


def credit_loss_provision(ledger: Ledger, horizon_months: int = 12) -> DataFrame:
    """Estimate the expected credit loss on open receivables per partner, currency and aging bucket.

    Each receivable open at an earlier month end is a historical case, and its loss is the part still
    outstanding ``horizon_months`` later. Current balances are provisioned at the historical loss rate
    for their currency and bucket. The rate is null if there are no such cases.
    """
    end_date = ledger.calendar.end
    segment_keys = ["codigo_iso", "bucket"]
    billed = receivables(ledger.live_entries())
    receipts = settlement_lines(ledger, [RECEIPTS])
    entry_window = Window.partitionBy(TRANSACTION_ID).orderBy("month")
    outstanding_at_horizon = F.max("outstanding").over(
        entry_window.rangeBetween(horizon_months, horizon_months)
    )
    months_ago = month_number(F.lit(end_date)) - F.col("month")
    # Historical cases are aggregated across all partners under a null partner id.
    partner_id = F.when(months_ago == 0, F.col("id_parceiro_natural")).alias(
        "id_parceiro_natural"
    )
    totals = materialize(
        open_at_month_ends(billed, receipts, end_date)
        .withColumn(
            "loss", F.least(zero_if_null(outstanding_at_horizon), "outstanding")
        )
        .where((months_ago == 0) | (months_ago >= horizon_months))
        .groupBy(partner_id, *segment_keys)
        .agg(
            F.count("*").alias("n_open"),
            *(total(name).alias(name) for name in ("outstanding", "loss")),
        )
    )
    loss_rates = totals.where("id_parceiro_natural IS NULL").selectExpr(
        *segment_keys,
        "n_open AS n_cases",
        "double(loss) / double(outstanding) AS loss_rate",
    )
    return lookup(
        totals.where("id_parceiro_natural IS NOT NULL"), loss_rates, segment_keys
    ).selectExpr(
        "id_parceiro_natural",
        *segment_keys,
        "n_open",
        "outstanding",
        "coalesce(n_cases, 0) AS n_cases",
        "loss_rate",
        "double(outstanding) * loss_rate AS provision",
    )


def receivables(entries: DataFrame) -> DataFrame:
    """Filter to revenue entries with a positive net amount."""
    return entries.where(f"tipo_transacao = '{domains.REVENUE}' AND valor_liquido > 0")


def vintage_collections(ledger: Ledger) -> DataFrame:
    """Compute the cumulative share collected at each month end for each monthly receivables cohort."""
    cohort_keys = ["cohort", "codigo_iso"]
    billed = receivables(ledger.live_entries()).select(
        TRANSACTION_ID,
        month_number("data").alias("cohort"),
        "codigo_iso",
        "valor_liquido",
    )
    months_after = F.greatest(
        month_number("data") - month_number("data_transacao"), F.lit(0)
    )
    received = (
        settlement_lines(ledger, [RECEIPTS])
        .groupBy(TRANSACTION_ID, months_after.alias("months_after"))
        .agg(F.sum("valor").alias("received"))
        .join(billed, TRANSACTION_ID)
        .groupBy(*cohort_keys, "months_after")
        .agg(total("received").alias("received"))
    )
    cohort_age_months = month_number(F.lit(ledger.calendar.end)) - F.col("cohort")
    collected = zero_if_null(
        F.sum("received").over(Window.partitionBy(*cohort_keys).orderBy("months_after"))
    )
    return (
        billed.groupBy(*cohort_keys)
        .agg(
            F.count("*").alias("n_receivables"), total("valor_liquido").alias("billed")
        )
        .withColumn("months_after", F.explode(F.sequence(F.lit(0), cohort_age_months)))
        .join(received, [*cohort_keys, "months_after"], "left")
        .select(
            month_start(F.col("cohort")).alias("cohort_month"),
            "codigo_iso",
            "months_after",
            "n_receivables",
            "billed",
            collected.alias("collected"),
            (collected.cast("double") / F.col("billed").cast("double")).alias(
                "collected_share"
            ),
        )
    )
