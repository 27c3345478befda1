"""Approximate active partner counts, from stored sketches that merge across months and areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.model.table import Table, required
from lastro.plans.ledger import Ledger
from lastro.sources.warehouse import Warehouse

ROLLUP_LABEL = "ALL"

# 2^14 registers: 16 KB per sketch at most, and a standard error of 0.8%.
SKETCH_BITS = 14

PARTNER_SKETCHES = Table(
    "marts",
    "parceiros_ativos",
    "A HyperLogLog sketch of the partners of each area and month",
    (
        required("id_area_natural"),
        required("month_start", "date"),
        required("n_transactions", "bigint"),
        required("partners", "binary"),
    ),
    grain=("id_area_natural", "month_start"),
)


def store_partner_sketches(warehouse: Warehouse, ledger: Ledger) -> DataFrame:
    """Aggregate active entries into a count and partner sketch per area and month, and store them."""
    sketches_df = (
        ledger.live_entries()
        .groupBy("id_area_natural", F.trunc("data", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_transactions"),
            F.hll_sketch_agg("id_parceiro_natural", SKETCH_BITS).alias("partners"),
        )
    )
    return warehouse.write(PARTNER_SKETCHES, sketches_df)


def estimate_active_partners(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct partners per area and overall, for each month, each year and all time."""
    rollup_label = F.lit(ROLLUP_LABEL)
    periods = (F.date_format("month_start", pattern) for pattern in ("yyyy-MM", "yyyy"))
    return (
        sketches_df.withColumn("period", F.explode(F.array(*periods, rollup_label)))
        .withColumn(
            "id_area_natural", F.explode(F.array("id_area_natural", rollup_label))
        )
        .groupBy("id_area_natural", "period")
        .agg(
            F.sum("n_transactions").alias("n_transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("partners")).alias("approx_partners"),
        )
    )
