"""Refined layer schemas: a star schema with six dimensions and four fact tables.

Rows keep the surrogate keys assigned in the trusted layer. Facts are denormalized with their date
and the natural keys of their dimensions, so most reports need only a scan and an aggregation.
"""

from dataclasses import replace

from lastro.model import domains, trusted
from lastro.model.table import (
    AUDIT_FIELDS,
    MONEY,
    INTERNAL_AUDIT_FIELDS,
    RATE,
    Field,
    Table,
    foreign_key,
    required,
)

COLUMN_RENAMES = {
    "nome_fornecedor": "nome_parceiro",
    "tipo_fornecedor": "tipo_parceiro",
}

DIM_TIME = Table(
    "refined",
    "dim_tempo",
    "One row per calendar day; weekdays run from 1 (Monday) to 7 (Sunday)",
    (
        required("tempo_sk", "bigint"),
        required("data", "date"),
        required("ano", "int"),
        required("semestre", "int", allowed=(1, 2)),
        required("trimestre", "int", between=(1, 4)),
        required("mes", "int", between=(1, 12)),
        required("nome_mes", allowed=domains.MONTH_NAMES),
        required("dia", "int", between=(1, 31)),
        required("dia_semana", "int", between=(1, 7)),
        required("nome_dia_semana", allowed=domains.WEEKDAY_NAMES),
        required("semana_ano", "int", between=(1, 53)),
        required("eh_feriado", "boolean", default=False),
        *INTERNAL_AUDIT_FIELDS,
    ),
    key="tempo_sk",
    grain=("data",),
    order=("data",),
)


def _build_dimension(
    name: str, master: Table, parent: Table | None = None, **overrides
) -> Table:
    fields = tuple(
        replace(
            field,
            name=COLUMN_RENAMES.get(field.name, field.name),
            parent=field.parent and parent,
        )
        for field in master.fields
    )
    return replace(master, layer="refined", name=name, fields=fields, **overrides)


DIM_CURRENCY = _build_dimension(
    "dim_moeda",
    trusted.CURRENCIES,
    placeholder={
        "codigo_iso": domains.UNKNOWN_CURRENCY,
        "nome_moeda": trusted.NOT_PROVIDED,
        **trusted.PLACEHOLDER_METADATA,
    },
)
DIM_AREA = _build_dimension("dim_area", trusted.AREAS)
DIM_PARTNER = _build_dimension("dim_fornecedor_cliente", trusted.PARTNERS)
DIM_CATEGORY = _build_dimension("dim_categoria_contabil", trusted.CATEGORIES)
DIM_EMPLOYEE = _build_dimension("dim_funcionario", trusted.EMPLOYEES, parent=DIM_AREA)

DIMENSION_BY_MASTER = {
    trusted.CURRENCIES: DIM_CURRENCY,
    trusted.AREAS: DIM_AREA,
    trusted.PARTNERS: DIM_PARTNER,
    trusted.CATEGORIES: DIM_CATEGORY,
    trusted.EMPLOYEES: DIM_EMPLOYEE,
}


def _fact(
    name: str, comment: str, key: str, grain: tuple, *fields: Field, **kwargs
) -> Table:
    return Table(
        "refined",
        name,
        comment,
        (
            required(key, "bigint"),
            foreign_key(DIM_TIME),
            *fields,
            required("data", "date"),
        ),
        key=key,
        grain=grain,
        period_of="data",
        **kwargs,
    )


FACT_TRANSACTIONS = _fact(
    "fact_transacoes_financeiras",
    "One row per ledger entry within the calendar",
    "transacao_sk",
    ("id_transacao_natural",),
    foreign_key(DIM_AREA),
    foreign_key(DIM_PARTNER),
    foreign_key(DIM_CATEGORY),
    foreign_key(DIM_EMPLOYEE),
    foreign_key(DIM_CURRENCY),
    required("valor_bruto", MONEY),
    required("valor_liquido", MONEY),
    Field("taxa_cambio", RATE),
    required("tipo_transacao", allowed=domains.ENTRY_TYPES),
    required("forma_pagamento"),
    required("status_pagamento", allowed=domains.PAYMENT_STATUSES),
    Field("numero_documento"),
    *AUDIT_FIELDS,
    required("id_transacao_natural"),
    required("id_area_natural"),
    required("id_parceiro_natural"),
    required("id_categoria_natural"),
    required("id_funcionario_natural"),
    required("codigo_iso"),
    required("data_competencia", "date"),
    amount="valor_liquido",
    clustered_by=("id_area_natural", "id_parceiro_natural", "id_categoria_natural"),
    short_pages=True,
    # Areas and accounts are low-cardinality, so dictionary filtering makes Bloom filters redundant.
    searched_by=("id_transacao_natural", "id_parceiro_natural", "parceiro_sk"),
)


def _build_settlement_fact(
    name: str, comment: str, kind: str, amount_column: str
) -> Table:
    return _fact(
        name,
        comment,
        f"{kind}_sk",
        (f"id_{kind}_natural",),
        foreign_key(FACT_TRANSACTIONS),
        foreign_key(DIM_PARTNER),
        foreign_key(DIM_EMPLOYEE),
        foreign_key(DIM_CURRENCY),
        required(amount_column, MONEY),
        required(f"metodo_{kind}"),
        Field("comprovante"),
        *AUDIT_FIELDS,
        required(f"id_{kind}_natural"),
        required("id_transacao_natural"),
        required("data_transacao", "date"),
        required("tipo_transacao"),
        required("transacao_cancelada", "boolean"),
        required("id_area_natural"),
        required("id_parceiro_natural"),
        required("codigo_iso"),
        amount=amount_column,
        order=("data",),
        searched_by=(f"id_{kind}_natural",),
    )


FACT_PAYMENTS = _build_settlement_fact(
    "fact_pagamentos",
    "One row per payment, on the day it was paid",
    "pagamento",
    "valor_pago",
)
FACT_RECEIPTS = _build_settlement_fact(
    "fact_recebimentos",
    "One row per receipt, on the day it came",
    "recebimento",
    "valor_recebido",
)

FACT_BALANCES = _fact(
    "fact_saldos_diarios",
    "The cash position of each area and currency on each day",
    "saldo_sk",
    ("id_area_natural", "codigo_iso", "data"),
    foreign_key(DIM_AREA),
    foreign_key(DIM_CURRENCY),
    required("saldo_inicial", MONEY),
    required("saldo_final", MONEY),
    required("entradas", MONEY),
    required("saidas", MONEY),
    *INTERNAL_AUDIT_FIELDS,
    required("n_movements", "bigint"),
    required("id_area_natural"),
    required("codigo_iso"),
    amount="saldo_final",
    order=("id_area_natural", "codigo_iso", "data"),
    unique=(("tempo_sk", "area_sk", "moeda_sk"),),
)

DIMENSIONS = (DIM_TIME, *DIMENSION_BY_MASTER.values())
FACTS = (FACT_TRANSACTIONS, FACT_PAYMENTS, FACT_RECEIPTS, FACT_BALANCES)
TABLES = (*DIMENSIONS, *FACTS)
