"""Feature drift monitoring: compare current customers with the model's training population."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.operators.joins import lookup
from lastro.operators.ordered import exact_quantiles
from lastro.operators.shaping import union_by_name
from lastro.risk.features import NUMERIC, feature_values

BINS = 10


def feature_drift(monthly_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Compute the population stability index ``psi`` per feature and cutoff against a baseline.

    Numeric features are binned by the baseline's exact deciles. Each category gets its own bin, as
    does null. Both counts of each non-empty bin are smoothed by adding 0.5. The index is null if
    the baseline has no rows.
    """
    is_numeric = F.col("feature").isin(*NUMERIC)
    deciles_df = exact_quantiles(
        feature_values(baseline_df).where(is_numeric), ["feature"], "value", BINS
    )
    edges_df = deciles_df.groupBy("feature").agg(F.collect_list("value").alias("edges"))
    n_edges_below = F.array_size(F.filter("edges", lambda edge: edge < F.col("value")))
    numeric_bin = F.when(
        F.isnotnull("value"), F.coalesce(n_edges_below, F.lit(0)).cast("string")
    )
    bin_label = (
        F.when(is_numeric, numeric_bin).otherwise(F.col("value.category")).alias("bin")
    )

    def build_histogram(df: DataFrame, count_col: str, *group_cols: str) -> DataFrame:
        # The bin edges are safe to broadcast: there is only one row per numeric feature.
        values_df = feature_values(df, *group_cols).join(
            F.broadcast(edges_df), "feature", "left"
        )
        return values_df.groupBy(*group_cols, "feature", bin_label).agg(
            F.count("*").alias(count_col)
        )

    current_counts_df = build_histogram(monthly_df, "now", "cutoff")
    cutoffs_df = current_counts_df.select("cutoff", "feature").distinct()
    baseline_counts_df = lookup(
        build_histogram(baseline_df, "base"), cutoffs_df, "feature", "inner"
    )
    bins_df = (
        union_by_name([current_counts_df, baseline_counts_df])
        .groupBy("cutoff", "feature", "bin")
        .agg(
            *(F.expr(f"coalesce(sum({side}), 0) AS {side}") for side in ("now", "base"))
        )
    )
    # Each distribution's proportions sum to 1, so the totals cancel out of the log ratio.
    log_ratio = "ln((now + 0.5D) / (base + 0.5D))"
    weighted_means = (
        f"sum(({side} + 0.5D) * {log_ratio}) / sum({side} + 0.5D)"
        for side in ("now", "base")
    )
    return bins_df.groupBy("cutoff", "feature").agg(
        F.sum("now").alias("n_customers"),
        F.count("*").alias("n_bins"),
        F.expr(
            f"IF(sum(base) > 0, greatest({' - '.join(weighted_means)}, 0), NULL) AS psi"
        ),
    )
