"""Business rules for each entity: validating raw records and transforming the valid ones.

These are pure transformations. The loaders persist their results with surrogate keys and audit
columns; a ``RawLedger`` applies the same rules to build reports without a warehouse.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.functions.lineage import load_day
from lastro.functions.parties import split_address, split_contact
from lastro.functions.text import clean_description, fold
from lastro.functions.values import value_of
from lastro.model import domains, raw, trusted
from lastro.model.sides import SettlementSide
from lastro.model.table import Table
from lastro.operators.deliveries import latest
from lastro.operators.history import END, START, build_history
from lastro.operators.joins import lookup, flag_matches
from lastro.operators.screening import ValidationRule, Screening, screen

TRANSACTION_ID = trusted.TRANSACTIONS.natural_id

AREA_TRACKED_COLUMNS = (
    "codigo_area",
    "nome_area",
    "gestor_responsavel",
    "email_gestor",
)
CATEGORY_TRACKED_COLUMNS = ("nome_categoria", "tipo_categoria", "codigo_contabil")
PARTNER_DETAIL_COLUMNS = (
    "nome_fornecedor",
    "tipo_fornecedor",
    "documento",
    "contato_email",
    "contato_telefone",
    "endereco",
    "pais",
    "estado",
    "cidade",
)
PARTNER_REVIEW_COLUMNS = ("setor_atuacao", "rating_credito")
PARTNER_TRACKED_COLUMNS = (*PARTNER_DETAIL_COLUMNS, *PARTNER_REVIEW_COLUMNS)
EMPLOYEE_DETAIL_COLUMNS = (
    "nome",
    "cpf",
    "cargo",
    "id_area_natural",
    "data_admissao",
    "tipo_contrato",
)

# Required foreign keys of a raw entry, mapped to the master table each one references.
ENTRY_PARENTS = {
    "id_area_raw": trusted.AREAS,
    "id_categoria_raw": trusted.CATEGORIES,
    "id_fornecedor_raw": trusted.PARTNERS,
}


def with_entry_id(deliveries: DataFrame, feed: raw.Feed) -> DataFrame:
    """Add the transaction id, used as the lookup key, to raw entry or settlement records."""
    if feed not in raw.LEDGER_FEEDS:
        return deliveries
    return deliveries.withColumn(TRANSACTION_ID, value_of(feed["id_transacao_raw"]))


def screen_currencies(deliveries: DataFrame) -> Screening:
    return screen(deliveries, raw.CURRENCIES).require(
        ValidationRule("codigo_iso", "length(codigo_iso) = 3", "length"),
        ValidationRule(
            "codigo_iso", f"codigo_iso != '{domains.UNKNOWN_CURRENCY}'", "reserved"
        ),
    )


def currency_list(accepted: DataFrame) -> DataFrame:
    """Return the latest row per currency code. Codes are unique, so changes overwrite (SCD Type 1)."""
    latest_df = latest(accepted, ["codigo_iso"], F.min(load_day()).alias(START))
    return latest_df.drop(*trusted.DELIVERY_COLUMNS).withColumns(
        {
            END: F.lit(None).cast("date"),
            "is_current": F.lit(True),
            "is_first": F.lit(True),
        }
    )


def area_history(accepted: DataFrame) -> DataFrame:
    return build_history(trusted.AREAS.natural_id, (accepted, AREA_TRACKED_COLUMNS))


def category_history(accepted: DataFrame) -> DataFrame:
    return build_history(
        trusted.CATEGORIES.natural_id, (accepted, CATEGORY_TRACKED_COLUMNS)
    )


def partner_history(accepted: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build the SCD Type 2 partner history. Credit reviews add versions, never overwrite past ones."""
    details = accepted.withColumns(
        {
            "documento": F.col("cnpj_cpf"),
            **split_contact("contato"),
            **split_address(F.col("endereco")),
        }
    )
    return build_history(
        trusted.PARTNERS.natural_id,
        (details, PARTNER_DETAIL_COLUMNS),
        (screen(reviews, raw.CREDIT_REVIEWS).accepted(), PARTNER_REVIEW_COLUMNS),
    )


def match_departments(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Match the normalized ``departamento`` to any version of an area, by code first, then by name.

    Adds ``outcome``, ``n_candidates`` and, if there is exactly one candidate, ``id_area_natural``.
    """
    labels = areas.selectExpr(
        "id_area_natural",
        "stack(2, 'by_code', codigo_area, 'by_name', nome_area) AS (matched, label)",
    )
    candidates = labels.groupBy(fold("label").alias("departamento"), "matched").agg(
        F.count_distinct("id_area_natural").alias("n"),
        F.min("id_area_natural").alias("id"),
    )
    # "by_code" sorts before "by_name", so a match on the code takes precedence.
    best_matches = candidates.groupBy("departamento").agg(
        F.expr("min(struct(matched, n, id)) AS _match")
    )
    outcome = (
        F.when(F.isnull("departamento"), "missing")
        .when(F.isnull("_match"), "unknown")
        .when(F.col("_match.n") > 1, "ambiguous")
        .otherwise(F.col("_match.matched"))
    )
    match_columns = {
        "outcome": outcome,
        "n_candidates": F.coalesce("_match.n", F.lit(0)),
        "id_area_natural": F.when(F.col("_match.n") == 1, F.col("_match.id")),
    }
    return (
        lookup(df, best_matches, "departamento")
        .withColumns(match_columns)
        .drop("_match")
    )


def screen_employees(deliveries: DataFrame, areas: DataFrame) -> Screening:
    screening = screen(deliveries, raw.EMPLOYEES)
    return screening.require(
        ValidationRule("departamento", "n_candidates > 0", "unknown"),
        ValidationRule("departamento", "n_candidates < 2", "ambiguous"),
        rows=match_departments(screening.rows, areas),
    )


def employee_status(termination_date: Column, as_of: date) -> Column:
    return F.when(termination_date <= as_of, domains.INACTIVE).otherwise(domains.ACTIVE)


def build_employee_history(
    accepted: DataFrame, terminations: DataFrame, as_of: date
) -> DataFrame:
    """Build the SCD Type 2 employee history. Salary is neither stored nor tracked for changes."""
    history = build_history(
        trusted.EMPLOYEES.natural_id,
        (accepted, EMPLOYEE_DETAIL_COLUMNS),
        (screen(terminations, raw.TERMINATION_NOTICES).accepted(), ["data_demissao"]),
    )
    return history.withColumn(
        "status_funcionario", employee_status(F.col("data_demissao"), as_of)
    )


def screen_transactions(
    deliveries: DataFrame,
    join_master: Callable[[DataFrame, Table], tuple[DataFrame, str]],
) -> Screening:
    """Validate that values parse and that the referenced area, category and partner exist.

    ``join_master`` joins the rows to one master table and returns them with the SQL condition for
    a match. A loader fetches the version's surrogate key in that same join, whereas a report only
    needs the natural ids.
    """
    screening = screen(deliveries, raw.TRANSACTIONS)
    for column, master in ENTRY_PARENTS.items():
        joined_df, match_condition = join_master(screening.rows, master)
        screening = screening.require(
            ValidationRule(column, match_condition, "orphan"), rows=joined_df
        )
    return screening


def normalize_entries(entries: DataFrame) -> DataFrame:
    """Normalize the free-text columns. No rule uses them, so this can run after deduplication."""
    normalized_columns = {
        "forma_pagamento": fold("forma_pagamento"),
        "moeda_informada": fold("moeda"),
    }
    if "descricao" in entries.columns:
        normalized_columns["descricao_limpa"] = clean_description("descricao")
    return entries.withColumns(normalized_columns).drop("moeda", "descricao")


def with_bookkeeping(transactions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add exchange rate, accounting status, invoice number and reported employee, where available."""
    details = latest(
        screen(deliveries, raw.BOOKKEEPING).accepted().drop("source_system"),
        [TRANSACTION_ID],
    ).selectExpr(
        TRANSACTION_ID,
        "id_funcionario_natural AS funcionario_informado",
        "taxa_cambio",
        "status_contabil",
        "numero_documento",
    )
    return transactions.join(details, TRANSACTION_ID, "left").withColumn(
        "status_contabil", F.coalesce("status_contabil", F.lit(domains.POSTED))
    )


def screen_settlements(
    deliveries: DataFrame,
    side: SettlementSide,
    transactions: DataFrame,
    join: Callable = lookup,
) -> Screening:
    """Validate that values parse and that a trusted parent transaction exists, adding its columns."""
    screening = screen(deliveries, side.feed)
    parents = transactions.withColumn("has_transaction", F.lit(True))
    return screening.require(
        ValidationRule("id_transacao_raw", "has_transaction", "orphan"),
        rows=join(screening.rows, parents, TRANSACTION_ID),
    )


def classify_orphans(rejected: DataFrame, rejected_entries: DataFrame) -> DataFrame:
    """Distinguish settlements whose entry was rejected from those whose entry never arrived."""
    keyed_df = rejected.withColumn("_entry", F.col("id_transacao_raw").cast("string"))
    updated_reasons = F.replace(
        F.col("reasons"), F.lit(":orphan"), F.lit(":parent_rejected")
    )
    return (
        flag_matches(keyed_df, "_entry", rejected_entries, "_refused")
        .withColumn(
            "reasons",
            F.when(F.col("_refused"), updated_reasons).otherwise(F.col("reasons")),
        )
        .drop("_entry", "_refused")
    )
