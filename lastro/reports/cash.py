"""Cash flow, balance and settlement reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions.money import total
from lastro.model import domains
from lastro.model.sides import PAYMENTS
from lastro.model.table import MONEY, MONEY_TOTAL, RATE
from lastro.operators import balances
from lastro.operators.ordered import exact_quantiles, with_previous_row
from lastro.operators.shaping import explode_variants
from lastro.plans.ledger import Ledger

GRAINS = ("week", "month", "quarter", "year")


def daily_flows(ledger: Ledger) -> DataFrame:
    """Return cash inflows and outflows for each day, area and currency with movements."""
    return balances.aggregate_daily_flows(ledger.cash_movements())


def period_balances(ledger: Ledger, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Roll up the daily snapshot by period: first opening balance, last closing balance, total flows.

    Balances are never summed across days. Weeks start on Monday and may cross a year boundary.
    """
    periods = explode_variants(
        {"grain": F.lit(g), "period_start": F.trunc("data", g)} for g in grains
    )
    return (
        ledger.daily_balances()
        .select("*", periods)
        .groupBy(*balances.SERIES_KEY, "grain", "period_start")
        .agg(
            F.count("*").alias("n_days"),
            F.min_by("saldo_inicial", "data").cast(MONEY).alias("saldo_inicial"),
            total("entradas").alias("entradas"),
            total("saidas").alias("saidas"),
            F.max_by("saldo_final", "data").cast(MONEY).alias("saldo_final"),
            F.min("saldo_final").cast(MONEY).alias("lowest_balance"),
        )
    )


def daily_rates(ledger: Ledger) -> DataFrame:
    """Return each foreign currency's daily ``rate``, starting from its first quote.

    A day's quote is the lower median of the positive rates on that day's entries, forward-filled
    until the next quote. ``rate_date`` is the quote date and ``rate_before`` the previous day's rate.
    """
    is_foreign = ~F.col("codigo_iso").isin(
        domains.BASE_CURRENCY, domains.UNKNOWN_CURRENCY
    )
    foreign_entries = ledger.with_bookkeeping(ledger.entries().where(is_foreign)).where(
        "taxa_cambio > 0"
    )
    quotes = exact_quantiles(
        foreign_entries, ["codigo_iso", "data"], "taxa_cambio", parts=2
    )
    currency_window = Window.partitionBy("codigo_iso").orderBy("data")
    valid_to = F.coalesce(
        F.date_sub(F.lead("data").over(currency_window), 1), F.lit(ledger.calendar.end)
    )
    rate_intervals = quotes.select(
        "codigo_iso",
        F.col("taxa_cambio").alias("rate"),
        F.col("data").alias("rate_date"),
        F.lag("taxa_cambio").over(currency_window).alias("earlier"),
        valid_to.alias("until"),
    )
    return (
        rate_intervals.withColumn("data", F.explode(F.sequence("rate_date", "until")))
        .withColumn("rate_before", F.expr("IF(data = rate_date, earlier, rate)"))
        .drop("earlier", "until")
    )


def revalue_balances(ledger: Ledger) -> DataFrame:
    """Convert daily balances to the base currency and compute each day's exchange gain or loss.

    An amount is null if its rate is missing or it overflows its type. Future quotes are never used.
    """

    def resolve_rate(name: str) -> Column:
        is_base = F.col("codigo_iso") == domains.BASE_CURRENCY
        return F.when(is_base, F.lit(1).cast(RATE)).otherwise(F.col(name))

    opening, closing = (
        F.col(name).cast(MONEY) for name in ("saldo_inicial", "saldo_final")
    )
    exchange_gain = opening * (resolve_rate("rate") - resolve_rate("rate_before"))
    return (
        ledger.daily_balances()
        .join(daily_rates(ledger), ["codigo_iso", "data"], "left")
        .select(
            "data",
            *balances.SERIES_KEY,
            closing.alias("saldo_final"),
            resolve_rate("rate").alias("rate"),
            "rate_date",
            (closing * resolve_rate("rate")).try_cast(MONEY_TOTAL).alias("saldo_brl"),
            exchange_gain.try_cast(MONEY_TOTAL).alias("exchange_gain"),
        )
    )


def duplicate_payments(ledger: Ledger, within_days: int = 3) -> DataFrame:
    """Find payments made within ``within_days`` of one with the same partner, currency and amount.

    Each payment is compared only with the previous one, so a long run of equal payments yields one
    row per payment rather than per pair.
    """
    match_keys = ["id_parceiro_natural", "codigo_iso", "valor_pago"]
    lag_columns = [PAYMENTS.id, "data", "id_transacao_natural"]
    payments = (
        ledger.settlement_facts(PAYMENTS)
        .where("valor_pago > 0")
        .select(*match_keys, *lag_columns)
    )
    return (
        with_previous_row(payments, match_keys, ["data", PAYMENTS.id], lag_columns)
        .selectExpr(
            PAYMENTS.id,
            f"previous.{PAYMENTS.id} AS previous_id",
            *match_keys,
            "data",
            "datediff(data, previous.data) AS days_apart",
            "id_transacao_natural = previous.id_transacao_natural AS same_transaction",
        )
        .where(F.col("days_apart") <= within_days)
    )


def settlement_days(
    ledger: Ledger, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of the days from entry to settlement, per side, area and year.

    Durations are whole days bounded by the calendar, so a histogram is as compact as a quantile
    sketch and gives exact results.
    """
    group_keys = ["kind", "id_area_natural", "ano"]
    histogram = (
        ledger.cash_movements()
        .withColumns(
            {"ano": F.year("data"), "days": F.datediff("data", "data_transacao")}
        )
        .groupBy(*group_keys, "days")
        .agg(F.count("*").alias("n"))
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("n").over(group_window.orderBy("days")),
            "n_all": F.sum("n").over(group_window),
        }
    )
    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("n").alias("n_settlements"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        *(
            F.expr(f"min(IF(100 * up_to >= {p} * n_all, days, NULL)) AS p{p}")
            for p in percentiles
        ),
    )
