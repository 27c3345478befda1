"""Revenue, expense and net result by star schema dimension. Currencies are never summed together."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.functions.accounts import account_levels
from lastro.functions.dates import semester
from lastro.functions.money import convert_amount, zero_if_null, rate_to_base, total
from lastro.model import domains, trusted
from lastro.model.sides import RECEIPTS, SETTLEMENT_SIDES
from lastro.model.table import PLACEHOLDER_ID, Table
from lastro.operators.shaping import explode_variants, union_by_name
from lastro.plans.facts import build_time_dimension, with_calendar_attributes
from lastro.plans.ledger import Ledger

PARTNER_ID = trusted.PARTNERS.natural_id

CUBE_DIMENSIONS = {
    "codigo_area": trusted.AREAS,
    "setor_atuacao": trusted.PARTNERS,
    "tipo_categoria": trusted.CATEGORIES,
    "tipo_contrato": trusted.EMPLOYEES,
}


def revenue_and_expense() -> list[Column]:
    """Return the ``receita`` and ``despesa`` aggregates, which sum net amounts by entry type."""
    return [
        total("valor_liquido", F.col("tipo_transacao") == entry_type).alias(
            entry_type.lower()
        )
        for entry_type in domains.ENTRY_TYPES
    ]


def star_transactions(ledger: Ledger) -> DataFrame:
    """Denormalize each entry with the attributes of its six dimensions as of the entry date."""
    entries = ledger.describe(
        ledger.entries(),
        trusted.EMPLOYEES,
        F.col("nome").alias("nome_funcionario"),
        "cargo",
    )
    partner_name = F.col("nome_fornecedor").alias("nome_parceiro")
    entries = ledger.describe(
        entries, trusted.PARTNERS, partner_name, "estado", "rating_credito"
    )
    entries = ledger.describe(entries, trusted.AREAS, "nome_area", "gestor_responsavel")
    entries = ledger.describe(
        entries, trusted.CATEGORIES, "nome_categoria", "codigo_contabil"
    )
    entries = ledger.describe(entries, trusted.CURRENCIES, "nome_moeda")
    return with_calendar_attributes(entries, ledger.holidays()).select(
        "id_transacao_natural",
        "data",
        "ano",
        "trimestre",
        "nome_mes",
        "nome_dia_semana",
        "eh_feriado",
        "nome_area",
        "gestor_responsavel",
        "nome_parceiro",
        "estado",
        "rating_credito",
        "nome_categoria",
        "codigo_contabil",
        "nome_funcionario",
        "cargo",
        "codigo_iso",
        "nome_moeda",
        "tipo_transacao",
        "status_pagamento",
        "valor_bruto",
        "valor_liquido",
    )


def convert_currency(ledger: Ledger) -> DataFrame:
    """Convert each entry's amounts to the base currency at its own rate, with no fallback rate."""
    rate = rate_to_base()
    return ledger.with_bookkeeping(ledger.entries()).select(
        "id_transacao_natural",
        "codigo_iso",
        rate.alias("rate_used"),
        convert_amount(F.col("valor_bruto"), rate).alias("bruto_brl"),
        convert_amount(F.col("valor_liquido"), rate).alias("liquido_brl"),
    )


def result_by_period(ledger: Ledger) -> DataFrame:
    """Compute the net result per month and roll it up to quarter, semester, year and grand total."""
    monthly_totals = (
        ledger.live_entries()
        .groupBy("codigo_iso", F.trunc("data", "month").alias("month"))
        .agg(F.count("*").alias("n_transactions"), *revenue_and_expense())
    )
    period_labels = {
        "month": F.date_format("month", "yyyy-MM"),
        "quarter": F.date_format("month", "yyyy-'Q'Q"),
        "semester": F.concat(F.date_format("month", "yyyy-'S'"), semester("month")),
        "year": F.date_format("month", "yyyy"),
        "total": F.lit("ALL"),
    }
    levels = explode_variants(
        {"level": F.lit(level), "period": label}
        for level, label in period_labels.items()
    )
    return (
        monthly_totals.select("*", levels)
        .groupBy("codigo_iso", "level", "period")
        .agg(
            F.sum("n_transactions").alias("n_transactions"),
            total("receita").alias("receita"),
            total("despesa").alias("despesa"),
        )
        .withColumn("resultado", zero_if_null(F.col("receita") - F.col("despesa")))
    )


def result_by_account(ledger: Ledger) -> DataFrame:
    """Total gross, net and deductions per class, group and item, using point-in-time account codes."""
    amount_aggregates = [
        total(name).alias(name) for name in ("valor_bruto", "valor_liquido")
    ]
    account_totals = (
        ledger.describe(ledger.live_entries(), trusted.CATEGORIES, "codigo_contabil")
        .groupBy("codigo_iso", "tipo_transacao", "codigo_contabil")
        .agg(F.count("*").alias("n_transactions"), *amount_aggregates)
    )
    levels = explode_variants(
        {"level": F.lit(level), "account": account}
        for level, account in account_levels(F.col("codigo_contabil")).items()
    )
    return (
        account_totals.select("*", levels)
        .groupBy("codigo_iso", "tipo_transacao", "level", "account")
        .agg(F.sum("n_transactions").alias("n_transactions"), *amount_aggregates)
        .withColumn(
            "deductions", zero_if_null(F.col("valor_bruto") - F.col("valor_liquido"))
        )
    )


def result_by_dimensions(
    ledger: Ledger, attributes: Mapping[str, Table] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute a cube of totals over ``attributes``, which maps each attribute to its master table.

    ``rolled_up`` is a grouping id with one bit set per rolled-up attribute, which distinguishes
    subtotal nulls from null attribute values.
    """
    entries = ledger.with_bookkeeping(ledger.live_entries())
    for master in dict.fromkeys(attributes.values()):
        entries = ledger.describe(
            entries, master, *(a for a in attributes if attributes[a] is master)
        )
    measures = ("n_transactions", "receita", "despesa")
    # Each partner's array is bounded by the size of the result, regardless of its entry count.
    partner_totals = (
        entries.groupBy("codigo_iso", *attributes, PARTNER_ID)
        .agg(F.count("*").alias("n_transactions"), *revenue_and_expense())
        .groupBy("codigo_iso", PARTNER_ID)
        .agg(F.collect_list(F.struct(*attributes, *measures)).alias("own"))
    )

    def apply_grouping_mask(row: Column) -> Column:
        masked_attributes = (
            F.when(F.expr(f"bit_get(rolled_up, {bit}) = 0"), row[name]).alias(name)
            for bit, name in enumerate(reversed(attributes))
        )
        return F.struct(
            F.struct(*masked_attributes).alias("cell"),
            *(row[m].alias(m) for m in measures),
        )

    def flag_first_in_cell(row: Column, index: Column) -> Column:
        is_first = ~row["cell"].eqNullSafe(F.get("own", index - 1)["cell"])
        return F.struct(row.alias("row"), is_first.alias("is_first"))

    # To count distinct partners, cube() would shuffle a copy of every row per grouping set, and
    # grouping by cell and partner would hold all those copies. Instead, sort each partner's array
    # by cell and count only the first row in each cell.
    return (
        partner_totals.withColumn(
            "rolled_up", F.explode(F.lit(list(range(2 ** len(attributes)))))
        )
        .withColumn("own", F.sort_array(F.transform("own", apply_grouping_mask)))
        .select(
            "codigo_iso", "rolled_up", F.inline(F.transform("own", flag_first_in_cell))
        )
        .select("codigo_iso", "rolled_up", "is_first", "row.cell.*", "row.*")
        .groupBy("codigo_iso", "rolled_up", *attributes)
        .agg(
            F.sum("n_transactions").alias("n_transactions"),
            F.count_if("is_first").alias("n_partners"),
            *(total(amount).alias(amount) for amount in ("receita", "despesa")),
        )
    )


def accrual_vs_cash(ledger: Ledger) -> DataFrame:
    """Compare each month's result by accrual date with its cash flow by settlement date.

    Reads the trusted layer because the fact tables have no accrual date and only cover the calendar.
    """

    def select_line_items(
        df: DataFrame, date_column: str, line_expr: str, amount_column: str
    ) -> DataFrame:
        return df.selectExpr(
            f"trunc({date_column}, 'month') AS month_start",
            f"coalesce(codigo_iso, '{domains.UNKNOWN_CURRENCY}') AS codigo_iso",
            f"{line_expr} AS line",
            f"{amount_column} AS amount",
        )

    live_transactions = ledger.transactions().where(
        F.col("status_pagamento") != domains.CANCELLED
    )
    accrual_lines = select_line_items(
        live_transactions, "data_competencia", "lower(tipo_transacao)", "valor_liquido"
    )
    cash_lines = (
        select_line_items(
            ledger.settlements(side).where("NOT transacao_cancelada"),
            side.date,
            "'entradas'" if side is RECEIPTS else "'saidas'",
            side.amount,
        )
        for side in SETTLEMENT_SIDES
    )
    line_names = ("receita", "despesa", "entradas", "saidas")
    return (
        union_by_name([accrual_lines, *cash_lines])
        .groupBy("month_start", "codigo_iso")
        .agg(
            *(total("amount", F.col("line") == line).alias(line) for line in line_names)
        )
        .withColumn(
            "difference",
            zero_if_null(F.expr("(receita - despesa) - (entradas - saidas)")),
        )
    )


def payment_status_mix(ledger: Ledger) -> DataFrame:
    """Return the entry count and net amount per payment method, pivoted by payment status."""
    status_conditions = {
        s.lower(): F.col("status_pagamento") == s for s in domains.PAYMENT_STATUSES
    }
    return (
        ledger.entries()
        .groupBy("codigo_iso", "tipo_transacao", "forma_pagamento")
        .agg(
            *(
                F.count_if(condition).alias(f"n_{status}")
                for status, condition in status_conditions.items()
            ),
            *(
                total("valor_liquido", condition).alias(f"valor_{s}")
                for s, condition in status_conditions.items()
            ),
        )
    )


def employee_area_totals(ledger: Ledger) -> DataFrame:
    """Aggregate entries by the area charged and the booking employee's area on the entry date."""
    employee_area = F.col("id_area_natural").alias("employee_area")
    entries = ledger.describe(ledger.live_entries(), trusted.EMPLOYEES, employee_area)
    return (
        entries.withColumn(
            "employee_area", F.coalesce("employee_area", F.lit(PLACEHOLDER_ID))
        )
        .groupBy(
            F.col("id_area_natural").alias("transaction_area"),
            "employee_area",
            "codigo_iso",
            F.expr("id_area_natural = employee_area").alias("same_area"),
        )
        .agg(
            F.count("*").alias("n_transactions"),
            F.count_distinct("id_funcionario_natural").alias("n_employees"),
            *revenue_and_expense(),
        )
    )


def calendar_activity(ledger: Ledger) -> DataFrame:
    """Add daily entry and partner counts to the time dimension to show non-business-day postings."""
    entries_by_day = ledger.live_entries().groupBy("data")
    daily_counts = entries_by_day.agg(
        F.count("*").alias("n_transactions"),
        F.count_distinct("id_parceiro_natural").alias("n_partners"),
    )
    time_dimension = build_time_dimension(
        ledger.spark, ledger.calendar, ledger.holidays()
    )
    return time_dimension.join(daily_counts, "data", "left").fillna(
        0, ["n_transactions", "n_partners"]
    )
