"""Trusted layer schemas: typed, validated data with resolved foreign keys and SCD2 master data.

Tables store the natural key alongside each surrogate key, so grouping by entity and re-resolving
foreign keys after a late-arriving change need no join to recover it.
"""

from datetime import date

from lastro.model import domains
from lastro.model.table import (
    AUDIT_FIELDS,
    MONEY,
    INTERNAL_SOURCE_SYSTEM,
    PLACEHOLDER_ID,
    PLACEHOLDER_KEY,
    RATE,
    VALIDITY_FIELDS,
    Field,
    Table,
    foreign_key,
    required,
)

NOT_PROVIDED = "Não informado"
PLACEHOLDER_METADATA = {
    "vigencia_inicio": date(1900, 1, 1),
    "source_system": INTERNAL_SOURCE_SYSTEM,
}

# Ingestion metadata of the row's source record, used to check whether an incoming record is newer.
_DELIVERY_FIELDS = (
    required("ingestion_id"),
    required("ingestion_ts", "timestamp"),
    Field("row_seq", "bigint"),
)
DELIVERY_COLUMNS = tuple(field.name for field in _DELIVERY_FIELDS)

# An entity's first version also applies to dates before it was loaded.
_IS_FIRST = required("is_first", "boolean", default=True)


def _build_master_table(
    name: str,
    comment: str,
    entity: str,
    *fields: Field,
    placeholder=None,
    grows: bool = False,
) -> Table:
    key = f"{entity}_sk"
    natural_id = f"id_{entity}_natural"
    if placeholder:
        placeholder = {
            natural_id: PLACEHOLDER_ID,
            **placeholder,
            **PLACEHOLDER_METADATA,
        }
    return Table(
        "trusted",
        name,
        comment,
        (
            required(key, "bigint"),
            required(natural_id),
            *fields,
            *VALIDITY_FIELDS,
            *AUDIT_FIELDS,
            _IS_FIRST,
        ),
        key=key,
        grain=(natural_id, "vigencia_inicio"),
        bucket_of=natural_id if grows else None,
        order=(natural_id, "vigencia_inicio"),
        searched_by=(natural_id, key) if grows else (),
        unaudited=(_IS_FIRST.name,),
        placeholder=placeholder,
    )


CURRENCIES = Table(
    "trusted",
    "moedas",
    "One row per ISO currency code, overwritten in place",
    (
        required("moeda_sk", "bigint"),
        required("codigo_iso", width=3),
        required("nome_moeda"),
        Field("simbolo"),
        Field("pais_referencia"),
        *VALIDITY_FIELDS,
        *AUDIT_FIELDS,
        _IS_FIRST,
    ),
    key="moeda_sk",
    grain=("codigo_iso",),
    unaudited=(_IS_FIRST.name,),
)

AREAS = _build_master_table(
    "areas",
    "Every version of every department",
    "area",
    required("codigo_area"),
    required("nome_area"),
    Field("gestor_responsavel"),
    Field("email_gestor"),
    placeholder={"codigo_area": NOT_PROVIDED, "nome_area": NOT_PROVIDED},
)

CATEGORIES = _build_master_table(
    "categorias_contabeis",
    "Every version of every account",
    "categoria",
    required("nome_categoria"),
    required("tipo_categoria", allowed=domains.ENTRY_TYPES),
    required("codigo_contabil"),
)

PARTNERS = _build_master_table(
    "fornecedores_clientes",
    "Every version of every supplier and customer",
    "parceiro",
    required("nome_fornecedor"),
    required("tipo_fornecedor", allowed=domains.PARTNER_TYPES),
    Field("documento"),
    Field("contato_email"),
    Field("contato_telefone"),
    Field("endereco"),
    Field("pais"),
    Field("estado"),
    Field("cidade"),
    Field("setor_atuacao"),
    Field("rating_credito"),
    Field("prazo_medio", "int"),
    grows=True,
)

EMPLOYEES = _build_master_table(
    "funcionarios",
    "Every version of every employee, without pay",
    "funcionario",
    required("nome"),
    required("cpf"),
    required("cargo"),
    foreign_key(AREAS),
    required("id_area_natural"),
    required("data_admissao", "date"),
    Field("data_demissao", "date"),
    required("status_funcionario", allowed=domains.EMPLOYEE_STATUSES),
    required("tipo_contrato", allowed=domains.EMPLOYMENT_TYPES),
    placeholder={
        "nome": NOT_PROVIDED,
        "cpf": NOT_PROVIDED,
        "cargo": NOT_PROVIDED,
        "area_sk": PLACEHOLDER_KEY,
        "id_area_natural": PLACEHOLDER_ID,
        "data_admissao": date(1900, 1, 1),
        "status_funcionario": domains.INACTIVE,
        "tipo_contrato": "PJ",
    },
    grows=True,
)

TRANSACTIONS = Table(
    "trusted",
    "transacoes_financeiras",
    "The latest valid state of every ledger entry",
    (
        required("transacao_sk", "bigint"),
        required("id_transacao_natural"),
        foreign_key(AREAS),
        foreign_key(PARTNERS),
        foreign_key(CATEGORIES),
        foreign_key(EMPLOYEES),
        foreign_key(CURRENCIES, required=False),
        required("data_transacao", "date"),
        required("data_competencia", "date"),
        required("valor_bruto", MONEY),
        required("valor_liquido", MONEY),
        Field("taxa_cambio", RATE),
        required("tipo_transacao", allowed=domains.ENTRY_TYPES),
        required("forma_pagamento"),
        required("status_pagamento", allowed=domains.PAYMENT_STATUSES),
        required("status_contabil", allowed=domains.ACCOUNTING_STATUSES),
        Field("numero_documento"),
        required("descricao_limpa", bulky=True),
        *AUDIT_FIELDS,
        required("id_area_natural"),
        required("id_parceiro_natural"),
        required("id_categoria_natural"),
        required("id_funcionario_natural"),
        Field("codigo_iso"),
        # Source values, retained to resolve a late-arriving employee or currency.
        Field("funcionario_informado"),
        Field("moeda_informada"),
        *_DELIVERY_FIELDS,
    ),
    key="transacao_sk",
    grain=("id_transacao_natural",),
    amount="valor_liquido",
    period_of="data_transacao",
    order=("data_competencia", "id_transacao_natural"),
    short_pages=True,
    searched_by=(
        "id_transacao_natural",
        "id_parceiro_natural",
        "funcionario_informado",
    ),
    joined_by="id_transacao_natural",
    unaudited=("funcionario_informado", "moeda_informada", *DELIVERY_COLUMNS),
)


def _build_settlement_table(
    name: str, comment: str, kind: str, amount_column: str
) -> Table:
    return Table(
        "trusted",
        name,
        comment,
        (
            required(f"{kind}_sk", "bigint"),
            required(f"id_{kind}_natural"),
            foreign_key(TRANSACTIONS),
            required(f"data_{kind}", "date"),
            required(amount_column, MONEY),
            required(f"metodo_{kind}"),
            foreign_key(CURRENCIES, required=False),
            Field("comprovante"),
            *AUDIT_FIELDS,
            required("id_transacao_natural"),
            Field("codigo_iso"),
            *_DELIVERY_FIELDS,
        ),
        key=f"{kind}_sk",
        grain=(f"id_{kind}_natural",),
        amount=amount_column,
        period_of=f"data_{kind}",
        order=("id_transacao_natural",),
        searched_by=(f"id_{kind}_natural", "id_transacao_natural"),
        unaudited=DELIVERY_COLUMNS,
    )


PAYMENTS = _build_settlement_table(
    "pagamentos", "The latest valid state of every payment", "pagamento", "valor_pago"
)
RECEIPTS = _build_settlement_table(
    "recebimentos",
    "The latest valid state of every receipt",
    "recebimento",
    "valor_recebido",
)

MASTERS = (CURRENCIES, AREAS, CATEGORIES, PARTNERS, EMPLOYEES)
TABLES = (*MASTERS, TRANSACTIONS, PAYMENTS, RECEIPTS)
