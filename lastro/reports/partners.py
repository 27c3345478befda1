"""Supplier and customer reports. Partners are identified by natural key across all their versions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions.money import zero_if_null, total
from lastro.model import domains, trusted
from lastro.model.run import Run
from lastro.model.table import MONEY
from lastro.operators import history
from lastro.operators.joins import semi_join
from lastro.operators.ordered import with_running_totals
from lastro.plans.entities import PARTNER_TRACKED_COLUMNS
from lastro.plans.ledger import Ledger
from lastro.plans.merging import merge
from lastro.sources.warehouse import Warehouse

PARTNER_ID = trusted.PARTNERS.natural_id
UNRATED = "unrated"


def _rating_or_unrated(rating: Column | str) -> Column:
    return F.coalesce(rating, F.lit(UNRATED))


def partners_as_of(ledger: Ledger, as_of_date: date) -> DataFrame:
    """Return a point-in-time snapshot of partners, along with their current name and rating."""
    partners = ledger.master(trusted.PARTNERS)
    partner_window = Window.partitionBy(PARTNER_ID)

    def get_current_value(column: str) -> Column:
        return F.max_by(column, history.START).over(partner_window)

    versions_with_current = partners.select(
        PARTNER_ID,
        history.START,
        history.END,
        "nome_fornecedor",
        "tipo_fornecedor",
        "estado",
        "rating_credito",
        get_current_value(history.START).alias("inicio_current"),
        get_current_value("nome_fornecedor").alias("nome_current"),
        get_current_value("rating_credito").alias("rating_current"),
    )
    return history.snapshot_as_of(versions_with_current, as_of_date)


def member_history(ledger: Ledger, partner_ids: DataFrame | None = None) -> DataFrame:
    """Return the change history of the given partners, by default those with pending entries."""
    if partner_ids is None:
        pending = ledger.transactions().where(
            F.col("status_pagamento") == domains.PENDING
        )
        partner_ids = pending.select(PARTNER_ID)
    versions = history.describe_changes(
        ledger.master(trusted.PARTNERS), PARTNER_ID, PARTNER_TRACKED_COLUMNS
    )
    return semi_join(versions, partner_ids).select(
        PARTNER_ID,
        "version_number",
        history.START,
        history.END,
        "is_current",
        "nome_fornecedor",
        "rating_credito",
        "changed",
    )


def totals_by_rating(ledger: Ledger) -> DataFrame:
    """Aggregate entries by the partner's rating on the entry date and by its current rating."""
    group_keys = ["codigo_iso", "tipo_transacao", "rating_then"]
    historical_rating = _rating_or_unrated("rating_credito").alias("rating_then")
    partner_totals = (
        ledger.describe(ledger.live_entries(), trusted.PARTNERS, historical_rating)
        .groupBy(*group_keys, PARTNER_ID)
        .agg(F.count("*").alias("n"), F.sum("valor_liquido").alias("valor_liquido"))
    )
    current_rating = _rating_or_unrated("rating_credito").alias("rating_now")
    partners = ledger.master(trusted.PARTNERS)
    return (
        history.join_current_version(
            partner_totals, partners, PARTNER_ID, current_rating
        )
        .groupBy(*group_keys, "rating_now")
        .agg(
            F.sum("n").alias("n_transactions"),
            F.count("*").alias("n_partners"),
            total("valor_liquido").alias("valor_liquido"),
        )
    )


def average_terms(ledger: Ledger) -> DataFrame:
    """Return the settlement count and mean days to settle for each partner with settlements."""
    term_days = F.datediff("data", "data_transacao")
    return (
        ledger.cash_movements()
        .groupBy(PARTNER_ID)
        .agg(
            F.count("*").alias("n_settlements"),
            F.round(F.sum(term_days) / F.count("*")).cast("int").alias("prazo_medio"),
        )
    )


def store_average_terms(warehouse: Warehouse, terms: DataFrame, run: Run) -> None:
    """Update ``prazo_medio`` on each partner's current version. It is derived, so no version is added."""
    table = trusted.PARTNERS
    current_versions = history.current(warehouse.read_located(table))
    updates = current_versions.select(*table.grain).join(
        terms.select(PARTNER_ID, "prazo_medio"), PARTNER_ID, "left"
    )
    warehouse.publish(merge(warehouse, table, updates, run, replacing=current_versions))


def top_partners(ledger: Ledger, places: int = 10) -> DataFrame:
    """Return the top customers and suppliers per year and currency, with their share of the total."""
    group_keys = ["ano", "tipo_transacao", "codigo_iso"]
    entries = ledger.live_entries().withColumn("ano", F.year("data"))
    group_totals = entries.groupBy(*group_keys).agg(
        F.sum("valor_liquido").cast("double").alias("whole")
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("valor_liquido"), PARTNER_ID
    )
    # Spark pushes the row_number limit down into each task before the shuffle.
    top_n = (
        entries.groupBy(*group_keys, PARTNER_ID)
        .agg(
            F.count("*").alias("n_transactions"),
            total("valor_liquido").alias("valor_liquido"),
        )
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= places)
        .join(group_totals, group_keys)
    )
    partner_name = F.col("nome_fornecedor").alias("nome_parceiro")
    top_n_with_names = history.join_current_version(
        top_n, ledger.master(trusted.PARTNERS), PARTNER_ID, partner_name
    )
    return top_n_with_names.select(
        *group_keys,
        "position",
        PARTNER_ID,
        "nome_parceiro",
        "n_transactions",
        "valor_liquido",
        F.try_divide(F.col("valor_liquido").cast("double"), "whole").alias("share"),
    )


def partner_statement(ledger: Ledger) -> DataFrame:
    """List each partner's entries and settlements chronologically, with the running balance it owes."""
    account_keys = [PARTNER_ID, "codigo_iso"]
    signed_amount = (
        f"IF(tipo_transacao = '{domains.REVENUE}', valor_liquido, -valor_liquido)"
    )
    entries = ledger.live_entries().selectExpr(
        *account_keys,
        "data",
        "'lancamento' AS kind",
        "id_transacao_natural AS natural_id",
        f"{signed_amount} AS amount",
    )
    settlements = ledger.cash_movements().selectExpr(
        *account_keys,
        "data",
        "kind",
        "settlement_id AS natural_id",
        f"CAST(saida - entrada AS {MONEY}) AS amount",
    )
    statement_lines = with_running_totals(
        entries.unionByName(settlements),
        account_keys,
        ["data", "kind", "natural_id"],
        {"line_number": F.lit(1), "balance": F.col("amount")},
    )
    return statement_lines.withColumn("balance", zero_if_null("balance")).select(
        *account_keys, "line_number", "data", "kind", "natural_id", "amount", "balance"
    )


def rating_migration(ledger: Ledger) -> DataFrame:
    """Compute the customer rating transition matrix between consecutive year ends in the calendar."""
    years = range(ledger.calendar.start.year - 1, ledger.calendar.end.year + 1)
    year_window = Window.partitionBy(PARTNER_ID).orderBy("ano")
    transitions = (
        ledger.master(trusted.PARTNERS)
        .withColumn("ano", F.explode(F.lit(list(years))))
        .where(history.is_valid_on(F.expr("make_date(ano, 12, 31)")))
        .withColumn("rating_to", _rating_or_unrated("rating_credito"))
        .withColumn("rating_from", F.lag("rating_to").over(year_window))
        .withColumn("type_before", F.lag("tipo_fornecedor").over(year_window))
        .where(F.col("type_before") == domains.CUSTOMER)
        .groupBy("ano", "rating_from", "rating_to")
        .agg(F.count("*").alias("n_customers"))
    )
    cohort_size = F.sum("n_customers").over(Window.partitionBy("ano", "rating_from"))
    return transitions.withColumn("share", F.col("n_customers") / cohort_size)
