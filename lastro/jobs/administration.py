"""Warehouse administration jobs: catalog registration, integrity audits and rejected records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.values import value_of
from lastro.jobs.workspace import Workspace
from lastro.model import raw, refined, trusted
from lastro.model.run import Run
from lastro.model.support import QUARANTINE, RULE_COUNTS
from lastro.model.table import Table
from lastro.operators.shaping import union_by_name
from lastro.plans.entities import TRANSACTION_ID
from lastro.plans.increments import load_all_layers, withdraw_loads
from lastro.plans.ingestion import load_raw, raw_layer
from lastro.plans.layers import load_both_layers, load_masters, load_trusted
from lastro.plans.totals import layer_totals
from lastro.plans.tracing import trace_entries
from lastro.plans.withdrawn import Withdrawal
from lastro.quality import audit
from lastro.sources.catalog import DECLARED_TABLES
from lastro.sources.feeds import Feeds
from lastro.sources.layout import Layout
from lastro.sources.warehouse import Warehouse

# Small Parquet pages suit a warehouse that mostly serves selective queries.
LOOKUP_LAYOUT = Layout(page_rows=32)
SERVED_COLUMNS = (
    "data_competencia",
    "id_area_natural",
    "id_parceiro_natural",
    "id_categoria_natural",
    "tipo_transacao",
    "valor_liquido",
)


def create_warehouse(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load all three layers, register their 25 tables for SQL, and list them with row counts."""
    workspace = Workspace(spark, folder, root)
    warehouse = workspace.load(load_all_layers)
    workspace.catalog().register()
    return union_by_name(
        warehouse.read(table).select(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("tabela"),
            F.lit(table.comment).alias("comment"),
            F.lit(table.ddl).alias("columns"),
            F.count("*").alias("n_rows"),
        )
        for table in DECLARED_TABLES
    )


def scan_table(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    feed: raw.Feed = raw.TRANSACTIONS,
) -> DataFrame:
    """Load a raw table and read all rows, including duplicates, through the SQL catalog."""
    workspace = Workspace(spark, folder, root)
    workspace.load(load_raw, [feed])
    catalog = workspace.catalog()
    catalog.register(raw.STORED_FEEDS[feed])
    return catalog.scan(feed).select(feed.columns)


def serve_sql_lookups(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    date_range: tuple[date, date] = (date(2024, 3, 25), date(2024, 4, 5)),
    areas: Sequence[str] = ("105",),
    partners: Sequence[str] = ("7", "1010"),
    categories: Sequence[str] = ("305",),
    accrual_date_range: tuple[date, date] = (date(2024, 6, 1), date(2024, 6, 30)),
    layout: Layout = LOOKUP_LAYOUT,
) -> DataFrame:
    """Register the warehouse for SQL and run five transaction lookups that use data skipping.

    Only the lookup by accrual date includes transactions dated outside the calendar range.
    """
    workspace = Workspace(spark, folder, root, layout=layout)
    workspace.load(load_both_layers)
    catalog = workspace.catalog()
    fact_table = refined.FACT_TRANSACTIONS
    catalog.register(*trusted.TABLES, *refined.TABLES)

    def run_lookup(
        name: str, table: Table, condition: str, params: Sequence
    ) -> DataFrame:
        df = spark.sql(
            f"SELECT * FROM {catalog.name(table)} WHERE {condition}", list(params)
        )
        date_expr = f"{table.period_of} AS data_transacao"
        return df.selectExpr(
            f"'{name}' AS selection", TRANSACTION_ID, date_expr, *SERVED_COLUMNS
        )

    def lookup_by_dimension(dimension: str, ids: Sequence[str]) -> DataFrame:
        placeholders = ", ".join("?" * len(ids)) or "NULL"
        return run_lookup(
            dimension, fact_table, f"id_{dimension}_natural IN ({placeholders})", ids
        )

    accrual_condition = "data_competencia BETWEEN ? AND ?"
    return union_by_name(
        [
            run_lookup("tempo", fact_table, "data BETWEEN ? AND ?", date_range),
            lookup_by_dimension("area", areas),
            lookup_by_dimension("parceiro", partners),
            lookup_by_dimension("categoria", categories),
            run_lookup(
                "competencia",
                trusted.TRANSACTIONS,
                accrual_condition,
                accrual_date_range,
            ),
        ]
    )


def trace_transactions(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    ids: Sequence[str] = ("000", "no-such-id"),
    top_n: int = 100,
) -> DataFrame:
    """Load all three layers and trace the given transactions plus the ``top_n`` by net amount."""
    warehouse = Workspace(spark, folder, root).load(load_all_layers, raw.REQUIRED_FEEDS)
    transactions_df = warehouse.read(trusted.TRANSACTIONS).orderBy(
        F.desc("valor_liquido"), TRANSACTION_ID
    )
    top_ids = [
        transaction_id
        for (transaction_id,) in transactions_df.select(TRANSACTION_ID).take(top_n)
    ]
    return trace_entries(warehouse, [*ids, *top_ids])


def withdraw_bad_load(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    withdrawal: Withdrawal = Withdrawal(
        "PLANILHA", date(2024, 1, 1), date(2024, 12, 31)
    ),
) -> DataFrame:
    """Load all three layers, roll back the given loads, and compare totals before and after."""
    warehouse = Workspace(spark, folder, root).load(load_all_layers)
    totals_before_df = layer_totals(warehouse, "before")
    withdraw_loads(warehouse, withdrawal, Run())
    withdrawn_feeds = raw_layer(warehouse).where(withdrawal.condition)
    counts_df = union_by_name(
        withdrawn_feeds[raw.FEEDS_BY_NAME[table.name]].selectExpr(
            f"'{table.name}' AS tabela", "count(*) AS withdrawn_rows"
        )
        for table in trusted.TABLES
    )
    comparison_df = totals_before_df.join(
        layer_totals(warehouse, "after"), "tabela"
    ).join(counts_df, "tabela", "left")
    return comparison_df.select(
        "tabela",
        "withdrawn_rows",
        "rows_before",
        "rows_after",
        "total_before",
        "total_after",
    )


def audit_constraints(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Count violations of every declared constraint without loading any data into the warehouse.

    Audits the raw tables in ``folder`` and, if ``root`` is given, that warehouse's trusted and
    refined layers.
    """
    audit_dfs = [audit.audit_feeds(Feeds.from_folder(spark, folder))]
    if root is not None:
        audit_dfs.append(audit.audit_constraints(Warehouse(spark, root)))
    return union_by_name(audit_dfs)


def master_rejects(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load the master tables and list their quarantined records with all rejection reasons."""
    warehouse = Workspace(spark, folder, root).load(load_masters)
    return union_by_name(
        warehouse.read(QUARANTINE[feed]).select(
            F.lit(feed.name).alias("tabela"),
            "ingestion_id",
            value_of(feed.id_field).alias("natural_id"),
            "source_system",
            "reasons",
            "n_copies",
        )
        for feed in (raw.FEEDS_BY_NAME[master.name] for master in trusted.MASTERS)
    )


def rejection_counts(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load the trusted layer and count rejected records per table, source system and rule."""
    warehouse = Workspace(spark, folder, root).load(load_trusted)
    return warehouse.read(RULE_COUNTS)
