"""Cash flow forecast for open entries, based on the settlement times of similar entries.

The probability of remaining open after a given number of days is a Kaplan-Meier estimate, with open
entries right-censored at their current age. Entries are pre-aggregated by duration, so every window
partition is bounded by the length of the calendar.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.folders import materialize
from lastro.model import domains, trusted
from lastro.operators.balances import SERIES_KEY
from lastro.operators.joins import lookup
from lastro.plans.ledger import Ledger
from lastro.reports.open_items import reconcile


def forecast_cash_flow(ledger: Ledger, weeks: int = 13) -> DataFrame:
    """Forecast weekly inflows, outflows and balances per area and currency after the calendar ends.

    Entries are segmented by type and by the partner's rating at the time. Unrated is its own segment.
    """
    as_of_date = ledger.calendar.end
    is_open = F.col("outstanding") > 0
    live_entries = reconcile(ledger).where(
        F.col("status_pagamento") != domains.CANCELLED
    )
    end_date = F.when(is_open, as_of_date).otherwise(
        F.greatest("last_settlement", "data")
    )
    duration_totals = materialize(
        ledger.describe(
            live_entries.where("valor_liquido > 0"), trusted.PARTNERS, "rating_credito"
        )
        .groupBy(
            F.struct("tipo_transacao", "rating_credito").alias("kind"),
            F.datediff(end_date, "data").alias("duration"),
            F.when(is_open, F.struct(*SERIES_KEY)).alias("open_in"),
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("outstanding").cast("double").alias("outstanding"),
        )
    )

    open_shares = lookup(
        duration_totals.dropna(),
        _weekly_settlement_shares(duration_totals, weeks),
        ["kind", "duration"],
    ).selectExpr(
        "open_in.*",
        "kind.tipo_transacao",
        "outstanding",
        "posexplode(shares) AS (earlier, share)",
    )
    flow_aggregates = (
        F.expr(
            f"sum(IF(tipo_transacao = '{entry_type}', outstanding * share, 0)) AS expected_{direction}"
        )
        for entry_type, direction in ((domains.REVENUE, "in"), (domains.EXPENSE, "out"))
    )
    weekly_flows = open_shares.groupBy(*SERIES_KEY, F.expr("earlier + 1 AS week")).agg(
        *flow_aggregates
    )
    closing_balances = (
        ledger.daily_balances()
        .where(F.col("data") == as_of_date)
        .select(*SERIES_KEY, "saldo_final")
    )
    running_window = Window.partitionBy(*SERIES_KEY).orderBy("week")
    cumulative_net_flow = F.sum(F.col("expected_in") - F.col("expected_out")).over(
        running_window
    )
    balance = F.expr("double(coalesce(saldo_final, 0))") + cumulative_net_flow
    projected = lookup(weekly_flows, closing_balances, SERIES_KEY).withColumn(
        "projected_balance", balance
    )
    return projected.drop("saldo_final")


def _weekly_settlement_shares(duration_totals: DataFrame, weeks: int) -> DataFrame:
    """Estimate the ``shares`` of open entries that settle in each later week, per kind and duration."""
    duration_window = Window.partitionBy("kind").orderBy("duration")
    counts = duration_totals.groupBy("kind", "duration").agg(
        F.sum("n").alias("n"), F.expr("sum(IF(open_in IS NULL, n, 0)) AS n_closed")
    )
    at_risk = F.sum("n").over(Window.partitionBy("kind").orderBy(F.desc("duration")))
    survival_curve = counts.withColumn(
        "staying", 1 - F.col("n_closed") / at_risk
    ).withColumns(
        {
            "open": F.product("staying").over(duration_window),
            "until": F.coalesce(
                F.lead("duration").over(duration_window) - 1, "duration"
            ),
        }
    )
    daily_survival = survival_curve.selectExpr(
        "kind", "open", "explode(sequence(duration, until)) AS duration"
    )
    # Assume nothing settles beyond the longest observed duration.
    final_survival = F.min("open").over(Window.partitionBy("kind"))
    weekly_survival = [
        F.coalesce(F.lead("open", 7 * w).over(duration_window), final_survival)
        for w in range(weeks + 1)
    ]
    shares = (
        F.try_divide(weekly_survival[week] - weekly_survival[week + 1], "open")
        for week in range(weeks)
    )
    return daily_survival.select("kind", "duration", F.array(*shares).alias("shares"))
