"""Pure transformations that turn trusted rows into fact rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.dates import (
    calendar_attributes,
    date_key,
    in_calendar,
    parse_date,
)
from lastro.model import domains
from lastro.model.run import Calendar
from lastro.model.sides import SettlementSide
from lastro.model.table import Table
from lastro.operators.joins import flag_matches

OUTSIDE_CALENDAR = "outside_calendar"
PARENT_REJECTED = "parent_rejected"


def parse_holiday_dates(deliveries: DataFrame) -> DataFrame:
    """Return the distinct parseable ``data_feriado`` dates of a holiday table as column ``data``."""
    return (
        deliveries.select(parse_date("data_feriado").alias("data")).dropna().distinct()
    )


def with_calendar_attributes(df: DataFrame, holidays: DataFrame | None) -> DataFrame:
    """Add the date parts of ``data`` and a holiday flag, given the ``parse_holiday_dates`` output."""
    df = df.withColumns(calendar_attributes(F.col("data")))
    if holidays is None:
        return df.withColumn("eh_feriado", F.lit(False))
    return flag_matches(df, "data", holidays, "eh_feriado")


def build_time_dimension(
    spark: SparkSession, calendar: Calendar, holidays: DataFrame | None = None
) -> DataFrame:
    """Build the time dimension with one row per calendar day. There are no built-in holidays."""
    dates = spark.range(
        (calendar.end - calendar.start).days + 1, numPartitions=1
    ).select(F.date_add(F.lit(calendar.start), F.col("id").cast("int")).alias("data"))
    return with_calendar_attributes(
        dates.withColumn("tempo_sk", date_key("data")), holidays
    )


def select_inherited_columns(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the transaction columns a settlement inherits; it has no area or partner of its own."""
    return transactions.selectExpr(
        "id_transacao_natural",
        "data_transacao",
        "tipo_transacao",
        f"status_pagamento = '{domains.CANCELLED}' AS transacao_cancelada",
        "id_area_natural",
        "id_parceiro_natural",
        "codigo_iso",
        *extra_columns,
    )


def validate_entries(transactions: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the fact date and a rejection ``reason`` to transactions; it is null for valid rows."""
    reason = F.when(~in_calendar("data_transacao", calendar), OUTSIDE_CALENDAR)
    return _to_fact_rows(transactions, "data_transacao", reason)


def validate_settlements(
    settlements: DataFrame, side: SettlementSide, calendar: Calendar
) -> DataFrame:
    """Like ``validate_entries``, but both the settlement and entry dates must be in the calendar."""
    reason = F.when(~in_calendar(side.date, calendar), OUTSIDE_CALENDAR).when(
        ~in_calendar("data_transacao", calendar), PARENT_REJECTED
    )
    return _to_fact_rows(settlements, side.date, reason)


def select_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("reason IS NULL").drop("reason")


def select_rejected(validated_df: DataFrame, fact: Table) -> DataFrame:
    return validated_df.where("reason IS NOT NULL").selectExpr(
        f"{fact.natural_id} AS natural_id", "data", f"{fact.amount} AS valor", "reason"
    )


def _to_fact_rows(df: DataFrame, date_column: str, reason: Column) -> DataFrame:
    currency = F.coalesce("codigo_iso", F.lit(domains.UNKNOWN_CURRENCY))
    return df.withColumns(
        {"data": F.col(date_column), "codigo_iso": currency, "reason": reason}
    )
