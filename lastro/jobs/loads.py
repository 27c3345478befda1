"""Jobs that load the warehouse, or one table and its dependencies, and return the stored data."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.folders import Scratch
from lastro.functions.values import value_of
from lastro.jobs.workspace import Workspace
from lastro.model import raw, refined, trusted
from lastro.model.run import Calendar, Run
from lastro.model.sides import PAYMENTS, RECEIPTS, SETTLEMENT_SIDES, SettlementSide
from lastro.model.support import QUARANTINE
from lastro.model.table import ETL_METADATA_FIELDS, Table
from lastro.operators.balances import aggregate_daily_flows
from lastro.operators.history import START
from lastro.operators.joins import lookup
from lastro.operators.shaping import union_by_name
from lastro.plans import entities, facts, layers, masters, star
from lastro.plans.entities import TRANSACTION_ID
from lastro.plans.increments import load_all_layers, load_landed_files
from lastro.plans.ledger import RawLedger
from lastro.plans.merging import read_members
from lastro.plans.quarantine import count_rules, quarantine
from lastro.plans.strict import load_strict_batches
from lastro.plans.totals import layer_totals, refined_totals, trusted_totals
from lastro.session import run_concurrently
from lastro.sources.warehouse import Draft, Warehouse

_VALIDITY_COLUMNS = ("vigencia_inicio", "vigencia_fim", "is_current")
_TRANSACTION_DIMENSION_COLUMNS = (
    "id_area_natural",
    "area_inicio",
    "id_parceiro_natural",
    "parceiro_inicio",
    "id_categoria_natural",
    "categoria_inicio",
    "id_funcionario_natural",
    "funcionario_inicio",
    "codigo_iso",
)
_TRANSACTION_VALUE_COLUMNS = (
    "valor_bruto",
    "valor_liquido",
    "taxa_cambio",
    "tipo_transacao",
    "forma_pagamento",
    "status_pagamento",
)


def raw_to_trusted(
    spark: SparkSession, folder: str, root: str | None = None, run: Run | None = None
) -> DataFrame:
    """Load all eight trusted tables and return their control totals."""
    workspace = Workspace(spark, folder, root, run)
    return trusted_totals(workspace.load(layers.load_trusted), workspace.feeds)


def trusted_to_refined(
    spark: SparkSession, folder: str, root: str | None = None, run: Run | None = None
) -> DataFrame:
    """Load the trusted layer, build the star schema from it and return its control totals."""
    return refined_totals(
        Workspace(spark, folder, root, run).load(layers.load_both_layers)
    )


def landing_to_refined(
    spark: SparkSession, folder: str, files: DataFrame, root: str | None = None
) -> DataFrame:
    """Run a full load, ingest the ``read_landing`` files and return totals before and after."""
    warehouse = Workspace(spark, folder, root).load(load_all_layers)
    totals_before = layer_totals(warehouse, "before")
    load_landed_files(warehouse, files, Run())
    comparison = totals_before.join(layer_totals(warehouse, "after"), "tabela")
    return comparison.select(
        "tabela", "rows_before", "rows_after", "total_before", "total_after"
    )


def dim_calendar(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Build the time dimension, flagging holidays if the folder contains a holiday table."""
    workspace = Workspace(spark, folder, root, calendar=calendar)
    if raw.HOLIDAYS in workspace.feeds:
        star.set_holidays(
            workspace.warehouse, workspace.feeds[raw.HOLIDAYS], workspace.run
        )
    star.load_calendar(workspace.warehouse, workspace.run)
    return workspace.warehouse.read(refined.DIM_TIME).drop(
        *(field.name for field in ETL_METADATA_FIELDS)
    )


def trusted_currencies(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load currencies and return the latest valid record for each currency code."""
    warehouse = Workspace(spark, folder, root).load(masters.load_currencies)
    return read_members(warehouse, trusted.CURRENCIES).select(
        "moeda_sk",
        "codigo_iso",
        "nome_moeda",
        "simbolo",
        "pais_referencia",
        *_VALIDITY_COLUMNS,
    )


def trusted_areas(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load areas (departments) and return their SCD Type 2 history."""
    warehouse = Workspace(spark, folder, root).load(masters.load_areas)
    return read_members(warehouse, trusted.AREAS).select(
        "area_sk",
        "id_area_natural",
        *entities.AREA_TRACKED_COLUMNS,
        *_VALIDITY_COLUMNS,
        "source_system",
    )


def trusted_categories(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load account categories and return their SCD Type 2 history."""
    warehouse = Workspace(spark, folder, root).load(masters.load_categories)
    return read_members(warehouse, trusted.CATEGORIES).select(
        "categoria_sk",
        "id_categoria_natural",
        *entities.CATEGORY_TRACKED_COLUMNS,
        *_VALIDITY_COLUMNS,
        "source_system",
    )


def trusted_partners(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load suppliers and customers and return all versions with contact, location and rating."""
    warehouse = Workspace(spark, folder, root).load(masters.load_partners)
    return read_members(warehouse, trusted.PARTNERS).select(
        "parceiro_sk",
        "id_parceiro_natural",
        *entities.PARTNER_TRACKED_COLUMNS,
        *_VALIDITY_COLUMNS,
    )


def trusted_employees(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load employees and return each version with the department version it references."""
    warehouse = Workspace(spark, folder, root).load(layers.load_areas_and_employees)
    return with_version_starts(warehouse, trusted.EMPLOYEES).select(
        "funcionario_sk",
        "id_funcionario_natural",
        "nome",
        "cpf",
        "cargo",
        "id_area_natural",
        "area_inicio",
        "data_admissao",
        "data_demissao",
        "status_funcionario",
        "tipo_contrato",
        *_VALIDITY_COLUMNS,
    )


def trusted_transactions(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load deduplicated, typed transactions with the master data versions valid on their dates."""
    warehouse = Workspace(spark, folder, root).load(layers.load_trusted, sides=())
    return with_version_starts(warehouse, trusted.TRANSACTIONS).select(
        "transacao_sk",
        TRANSACTION_ID,
        *_TRANSACTION_DIMENSION_COLUMNS,
        "data_transacao",
        "data_competencia",
        *_TRANSACTION_VALUE_COLUMNS,
        "status_contabil",
        "numero_documento",
        "descricao_limpa",
        "source_system",
    )


def trusted_payments(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load deduplicated, typed payments linked to their transactions."""
    return _build_trusted_settlements(Workspace(spark, folder, root), PAYMENTS)


def trusted_receipts(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load deduplicated, typed receipts linked to their transactions."""
    return _build_trusted_settlements(Workspace(spark, folder, root), RECEIPTS)


def _build_trusted_settlements(workspace: Workspace, side: SettlementSide) -> DataFrame:
    warehouse = workspace.load(layers.load_trusted, raw.REQUIRED_FEEDS, sides=[side])
    return warehouse.read(side.table).select(
        side.table.key,
        side.id,
        TRANSACTION_ID,
        side.date,
        side.amount,
        side.method,
        "codigo_iso",
        "comprovante",
        "source_system",
    )


def transaction_rejects(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Quarantine raw transactions that fail validation, without loading the valid ones."""
    workspace = Workspace(spark, folder, root)
    warehouse = workspace.warehouse
    ledger = workspace.ledger
    run = workspace.run
    feed = raw.TRANSACTIONS
    rejected = ledger.screen_transactions().rejected()
    warehouse.publish(quarantine(warehouse, feed, ledger.feeds[feed], rejected, run))
    count_rules(warehouse)
    transaction_id = value_of(feed.id_field).alias(TRANSACTION_ID)
    return warehouse.read(QUARANTINE[feed]).select(
        "ingestion_id", transaction_id, "source_system", "reasons", "n_copies"
    )


def settlement_rejects(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Quarantine payments and receipts that fail validation, without loading the valid ones."""
    workspace = Workspace(spark, folder, root)
    warehouse = workspace.warehouse
    ledger = workspace.ledger
    run = workspace.run

    def stage_rejects(side: SettlementSide) -> Draft:
        rejected = ledger.refused_settlements(side)
        return quarantine(warehouse, side.feed, ledger.feeds[side.feed], rejected, run)

    warehouse.publish(
        *run_concurrently(
            spark, *(partial(stage_rejects, side) for side in SETTLEMENT_SIDES)
        )
    )
    count_rules(warehouse)
    return union_by_name(
        warehouse.read(QUARANTINE[side.feed]).select(
            F.lit(side.feed.name).alias("tabela"),
            "ingestion_id",
            value_of(side.feed.id_field).alias("natural_id"),
            "reasons",
            "n_copies",
        )
        for side in SETTLEMENT_SIDES
    )


def strict_batch_load(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Stage each source's daily transaction batch atomically and return a per-batch report."""
    workspace = Workspace(spark, folder, root)
    return load_strict_batches(
        workspace.warehouse, workspace.ledger.screen_transactions(), workspace.run
    )


def publish_dimensions(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the five master tables as dimensions and return all their versions."""
    workspace = Workspace(spark, folder, root)
    warehouse = workspace.load(layers.load_masters)
    layers.load_dimensions(warehouse, workspace.run)
    label_exprs = {
        refined.DIM_CURRENCY: ("nome_moeda", "string(NULL)"),
        refined.DIM_AREA: ("nome_area", "string(NULL)"),
        refined.DIM_PARTNER: ("nome_parceiro", "tipo_parceiro"),
        refined.DIM_CATEGORY: ("nome_categoria", "tipo_categoria"),
        refined.DIM_EMPLOYEE: ("nome", "tipo_contrato"),
    }
    return union_by_name(
        read_members(warehouse, dimension).selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.key} AS sk",
            f"{dimension.natural_id} AS natural_id",
            f"{name_expr} AS member_name",
            f"{type_expr} AS member_type",
            *_VALIDITY_COLUMNS,
        )
        for dimension, (name_expr, type_expr) in label_exprs.items()
    )


def fact_transactions(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build the transaction fact table and return it with its foreign keys resolved."""
    warehouse = Workspace(spark, folder, root).load(layers.load_through_facts, sides=())
    return with_version_starts(warehouse, refined.FACT_TRANSACTIONS).select(
        "transacao_sk",
        TRANSACTION_ID,
        "data",
        *_TRANSACTION_DIMENSION_COLUMNS,
        *_TRANSACTION_VALUE_COLUMNS,
        "numero_documento",
    )


def fact_payments(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build the payment fact table and return it with its foreign keys resolved."""
    return _build_settlement_fact(Workspace(spark, folder, root), PAYMENTS)


def fact_receipts(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build the receipt fact table and return it with its foreign keys resolved."""
    return _build_settlement_fact(Workspace(spark, folder, root), RECEIPTS)


def _build_settlement_fact(workspace: Workspace, side: SettlementSide) -> DataFrame:
    warehouse = workspace.load(layers.load_through_facts, sides=[side])
    return with_version_starts(warehouse, side.fact).select(
        side.fact.key,
        side.id,
        "data",
        TRANSACTION_ID,
        "id_parceiro_natural",
        "parceiro_inicio",
        "id_funcionario_natural",
        "funcionario_inicio",
        "codigo_iso",
        side.amount,
        side.method,
        "comprovante",
    )


def fact_daily_balances(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    end: date | None = None,
    opening_balances: DataFrame | None = None,
) -> DataFrame:
    """Build the daily snapshot: opening balance, inflows, outflows and closing balance.

    Only its three dimensions are loaded first; cash flows are computed directly from raw tables.
    """
    workspace = Workspace(spark, folder, root)
    warehouse = workspace.warehouse
    ledger = workspace.ledger
    run = workspace.run
    if opening_balances is not None:
        star.set_opening_balances(warehouse, opening_balances, run)

    def publish_dimension(load_master: Callable, master_table: Table) -> None:
        load_master(warehouse, ledger.feeds, run)
        star.load_dimension(warehouse, run, master_table)

    with Scratch(spark) as scratch:
        flows, *_ = run_concurrently(
            spark,
            lambda: scratch.keep(aggregate_daily_flows(ledger.cash_movements())),
            partial(star.load_calendar, warehouse, run),
            partial(publish_dimension, masters.load_areas, trusted.AREAS),
            partial(publish_dimension, masters.load_currencies, trusted.CURRENCIES),
        )
        warehouse.publish(
            star.draft_balances(warehouse, run, flows, end or warehouse.calendar.end)
        )
    return with_version_starts(warehouse, refined.FACT_BALANCES).select(
        "saldo_sk",
        "data",
        "id_area_natural",
        "area_inicio",
        "codigo_iso",
        "saldo_inicial",
        "entradas",
        "saidas",
        "saldo_final",
    )


def fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return trusted transactions and settlements rejected from the fact tables, with reasons."""
    ledger = RawLedger.from_folder(spark, folder)
    validated_by_fact = {
        side.fact: facts.validate_settlements(
            ledger.settlements(side), side, ledger.calendar
        )
        for side in SETTLEMENT_SIDES
    }
    validated_by_fact[refined.FACT_TRANSACTIONS] = facts.validate_entries(
        ledger.transactions(), ledger.calendar
    )
    return union_by_name(
        facts.select_rejected(df, fact).select(F.lit(fact.name).alias("tabela"), "*")
        for fact, df in validated_by_fact.items()
    )


def with_version_starts(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a table, adding the natural key and start date of each SCD version it references.

    Start date columns are named after the foreign key, e.g. ``area_inicio`` for ``area_sk``.
    """
    df = read_members(warehouse, table)
    for field in table.foreign_keys:
        if START in field.parent.grain:
            start_expr = f"IF({field.name} > 0, {START}, NULL)"
            columns = [
                field.name,
                f"{start_expr} AS {field.name.removesuffix('_sk')}_inicio",
            ]
            if field.parent.natural_id not in table.columns:
                columns.append(field.parent.natural_id)
            df = lookup(
                df, warehouse.read(field.parent).selectExpr(*columns), field.name
            )
    return df
