"""Audit constraints across the whole warehouse. Loads validate only the rows they change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.model import raw, refined, trusted
from lastro.model.table import Table
from lastro.operators.constraints import count_violations, rule_names, with_violations
from lastro.operators.history import START, find_history_violations
from lastro.operators.shaping import union_by_name
from lastro.plans.merging import read_members
from lastro.sources.feeds import Feeds
from lastro.sources.warehouse import Warehouse

HISTORY_INTEGRITY_RULE = "vigencia:history"


def audit_constraints(
    warehouse: Warehouse, tables: Sequence[Table] = (*trusted.TABLES, *refined.TABLES)
) -> DataFrame:
    """Count the violations of every declared rule on each table. All counts should be zero.

    SCD Type 2 tables are also checked for gaps, overlaps and a single current version.
    """
    read = warehouse.read
    counts = {table: [count_violations(read(table), table, read)] for table in tables}
    for table in filter(_has_history, tables):
        violations_df = find_history_violations(
            read_members(warehouse, table), table.natural_id
        )
        counts[table].append(
            violations_df.selectExpr(
                f"'{HISTORY_INTEGRITY_RULE}' AS rule", "1 AS n_violations"
            )
        )
    return _sum_violations_by_rule(warehouse.spark, counts)


def audit_feeds(feeds: Feeds) -> DataFrame:
    """Count rule violations in the raw feeds as stored, before any rules have been enforced."""
    counts = {
        feed: [count_violations(feeds[feed], feed, feeds.__getitem__)]
        for feed in raw.FEEDS
    }
    return _sum_violations_by_rule(feeds.spark, counts)


def find_violating_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the stored rows that violate a rule, unchanged, with all violations in ``reasons``."""
    validated_df = with_violations(warehouse.read(table), table, warehouse.read)
    invalid_df = validated_df.where("size(violations) > 0")
    return invalid_df.select(
        *table.columns, F.array_join("violations", ",").alias("reasons")
    )


def _has_history(table: Table) -> bool:
    return START in table.grain


def _sum_violations_by_rule(
    spark: SparkSession, counts: dict[Table, list[DataFrame]]
) -> DataFrame:
    """Sum each table's violations by rule, reporting zero for rules with no violations."""

    def build_zero_counts(table: Table) -> DataFrame:
        rules = ", ".join(
            map(
                repr, rule_names(table) + [HISTORY_INTEGRITY_RULE] * _has_history(table)
            )
        )
        return spark.sql(f"SELECT explode(array({rules})) AS rule, 0 AS n_violations")

    all_counts_df = union_by_name(
        df.select(F.lit(table.full_name).alias("tabela"), "rule", "n_violations")
        for table, count_dfs in counts.items()
        for df in (*count_dfs, build_zero_counts(table))
    )
    return all_counts_df.groupBy("tabela", "rule").agg(
        F.sum("n_violations").alias("n_violations")
    )
