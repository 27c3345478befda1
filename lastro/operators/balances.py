"""Compute daily balances from cash movements.

Movements are aggregated by day before windowing, so the calendar length bounds each series.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions.money import total
from lastro.operators.shaping import union_by_name

SERIES_KEY = ("id_area_natural", "codigo_iso")
FLOW_COLUMNS = ("n_movements", "entradas", "saidas")


def aggregate_daily_flows(movements_df: DataFrame) -> DataFrame:
    """Return the movement count, inflows and outflows per day, area and currency with activity."""
    return movements_df.groupBy("data", *SERIES_KEY).agg(
        F.count("*").alias("n_movements"),
        total("entrada").alias("entradas"),
        total("saida").alias("saidas"),
    )


def running_balances(
    flows_df: DataFrame, end: date, openings_df: DataFrame | None = None
) -> DataFrame:
    """Return daily balances per series from its first movement through ``end``, filling date gaps.

    ``openings_df`` has the series key columns, ``saldo_inicial`` and ``data``. A series listed there
    starts from that balance instead of zero, on that date or its first movement, whichever is earlier.
    """
    opening_balance = F.lit(0)
    if openings_df is not None:
        combined_df = union_by_name(
            [flows_df, openings_df.select("data", *SERIES_KEY, "saldo_inicial")]
        )
        flows_df = combined_df.groupBy("data", *SERIES_KEY).agg(
            F.coalesce(F.sum("n_movements"), F.lit(0)).alias("n_movements"),
            *(
                total(name).alias(name)
                for name in ("entradas", "saidas", "saldo_inicial")
            ),
        )
        opening_balance = F.sum("saldo_inicial").over(Window.partitionBy(*SERIES_KEY))

    series_window = Window.partitionBy(*SERIES_KEY).orderBy("data")
    net_flow = F.col("entradas") - F.col("saidas")
    fill_end_date = F.least(
        F.date_sub(F.lead("data").over(series_window), 1), F.lit(end)
    )
    active_days_df = flows_df.select(
        *SERIES_KEY,
        *FLOW_COLUMNS,
        F.col("data").alias("_active_day"),
        fill_end_date.alias("_quiet_until"),
        (opening_balance + F.sum(net_flow).over(series_window)).alias("saldo_final"),
    ).where(F.col("_active_day") <= end)
    return (
        active_days_df.withColumn(
            "data", F.explode(F.sequence("_active_day", "_quiet_until"))
        )
        .withColumns(
            {
                name: F.expr(f"IF(data = _active_day, {name}, 0)")
                for name in FLOW_COLUMNS
            }
        )
        .withColumn("saldo_inicial", F.col("saldo_final") - net_flow)
        .select("data", *SERIES_KEY, "saldo_inicial", *FLOW_COLUMNS, "saldo_final")
    )
