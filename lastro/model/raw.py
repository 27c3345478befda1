"""Raw layer schemas: one row per ingested record, with the source payload unmodified."""

from dataclasses import dataclass, replace
from enum import Enum, auto

from lastro.model import domains
from lastro.model.table import RATE, Field, RunDefault, Table, required


class SemanticType(Enum):
    """Determines how the raw value of a payload column is parsed."""

    ID = auto()
    TEXT = auto()
    FOLDED = auto()
    DIGITS = auto()
    DATE = auto()
    AMOUNT = auto()
    CODE_WORD = auto()
    AS_STORED = auto()


ID, TEXT, FOLDED, DIGITS, DATE, AMOUNT, CODE_WORD, AS_STORED = SemanticType


@dataclass(frozen=True)
class PayloadField(Field):
    """A source system column. If ``needed`` is set, the trusted layer rejects rows missing it."""

    meaning: SemanticType = TEXT
    needed: bool = False

    @property
    def read_name(self) -> str:
        """The column name used downstream of the raw layer."""
        if self.meaning is not ID:
            return self.name
        return (
            self.name.replace("fornecedor", "parceiro").removesuffix("_raw")
            + "_natural"
        )


@dataclass(frozen=True, eq=False, repr=False)
class Feed(Table):
    """A raw table. ``fingerprint`` lists the row hash columns; if empty, the full payload is hashed."""

    fingerprint: tuple[str, ...] = ()

    @property
    def payload(self) -> list[PayloadField]:
        return [field for field in self.fields if isinstance(field, PayloadField)]

    @property
    def payload_columns(self) -> list[str]:
        return [field.name for field in self.payload]

    @property
    def id_field(self) -> PayloadField:
        return self.payload[0]

    @property
    def natural_id(self) -> str:
        return self.id_field.read_name


LINEAGE_FIELDS = (
    required("ingestion_id", uuid=True),
    required("ingestion_ts", "timestamp", default=RunDefault.TIME),
    required("source_system"),
    required("source_entity"),
    Field("row_seq", "bigint"),
    Field("raw_row_hash"),
)
# Sorts records from oldest to latest. row_seq is not chronological, so it is only a tiebreaker.
RECENCY_ORDER = ("ingestion_ts", "row_seq", "ingestion_id")
SUPPLEMENTARY_LINEAGE_FIELDS = tuple(
    f for f in LINEAGE_FIELDS if f.name not in ("source_entity", "raw_row_hash")
)


def _mandatory_field(
    name: str, semantic_type: SemanticType = TEXT, type: str = "string", **kwargs
) -> PayloadField:
    return PayloadField(name, type, meaning=semantic_type, needed=True, **kwargs)


def _optional_field(
    name: str, semantic_type: SemanticType = TEXT, type: str = "string", **kwargs
) -> PayloadField:
    return PayloadField(name, type, meaning=semantic_type, **kwargs)


def _build_feed(
    name: str, comment: str, *payload: PayloadField, lineage=LINEAGE_FIELDS, **kwargs
) -> Feed:
    return Feed(
        "raw",
        name,
        comment,
        (*payload, *lineage),
        period_of="ingestion_ts",
        order=("source_system", "ingestion_ts"),
        **kwargs,
    )


TRANSACTIONS = _build_feed(
    "transacoes_financeiras",
    "Ledger entries as delivered",
    _mandatory_field("id_transacao_raw", ID),
    _mandatory_field("data_transacao", DATE),
    _mandatory_field("data_competencia", DATE),
    _mandatory_field("id_area_raw", ID),
    _mandatory_field("id_fornecedor_raw", ID),
    _mandatory_field("tipo_transacao", CODE_WORD, allowed=domains.ENTRY_TYPES),
    _mandatory_field("valor_bruto", AMOUNT),
    _mandatory_field("valor_liquido", AMOUNT),
    _optional_field("moeda", AS_STORED, width=3),
    _optional_field("descricao", AS_STORED),
    _mandatory_field("id_categoria_raw", ID),
    _mandatory_field("forma_pagamento"),
    _mandatory_field("status_pagamento", CODE_WORD, allowed=domains.PAYMENT_STATUSES),
    subfolder_of="source_system",
)

PAYMENTS = _build_feed(
    "pagamentos",
    "Money paid out, as delivered",
    _mandatory_field("id_pagamento_raw", ID, "bigint"),
    _mandatory_field("id_transacao_raw", ID, "bigint"),
    _mandatory_field("data_pagamento", DATE),
    _mandatory_field("valor_pago", AMOUNT),
    _mandatory_field("metodo_pagamento"),
    _optional_field("comprovante"),
)

RECEIPTS = _build_feed(
    "recebimentos",
    "Money received, as delivered",
    _mandatory_field("id_recebimento_raw", ID, "bigint"),
    _mandatory_field("id_transacao_raw", ID, "bigint"),
    _mandatory_field("data_recebimento", DATE),
    _mandatory_field("valor_recebido", AMOUNT),
    _mandatory_field("metodo_recebimento"),
    _optional_field("comprovante"),
)

PARTNERS = _build_feed(
    "fornecedores_clientes",
    "Suppliers and customers as delivered",
    _mandatory_field("id_fornecedor_raw", ID, "bigint"),
    _mandatory_field("nome_fornecedor"),
    _mandatory_field("tipo_fornecedor", CODE_WORD, allowed=domains.PARTNER_TYPES),
    _optional_field("cnpj_cpf", DIGITS),
    _optional_field("contato", AS_STORED),
    _optional_field("endereco"),
)

EMPLOYEES = _build_feed(
    "funcionarios",
    "Employees as delivered",
    _mandatory_field("id_funcionario_raw", ID, "bigint"),
    _mandatory_field("nome"),
    _mandatory_field("cpf", DIGITS),
    _mandatory_field("cargo"),
    _mandatory_field("departamento", FOLDED),
    _mandatory_field("data_admissao", DATE),
    _optional_field("salario", AMOUNT),
    _mandatory_field("tipo_contrato", CODE_WORD, allowed=domains.EMPLOYMENT_TYPES),
)

AREAS = _build_feed(
    "areas",
    "Departments as delivered",
    _mandatory_field("id_area_raw", ID, "bigint"),
    _mandatory_field("codigo_area"),
    _mandatory_field("nome_area"),
    _optional_field("gestor_responsavel"),
    _optional_field("email_gestor"),
    fingerprint=("nome_area", "codigo_area"),
)

CATEGORIES = _build_feed(
    "categorias_contabeis",
    "The chart of accounts as delivered",
    _mandatory_field("id_categoria_raw", ID, "bigint"),
    _mandatory_field("nome_categoria"),
    _mandatory_field("tipo_categoria", CODE_WORD, allowed=domains.ENTRY_TYPES),
    _mandatory_field("codigo_contabil"),
    fingerprint=("nome_categoria", "codigo_contabil"),
)

BOOKKEEPING = _build_feed(
    "transacoes_complemento",
    "Who booked an entry, its exchange rate, accounting status and invoice number",
    _mandatory_field("id_transacao_raw", ID, "bigint"),
    _optional_field("id_funcionario_raw", ID, "bigint"),
    _optional_field("taxa_cambio", AS_STORED, RATE),
    _optional_field("status_contabil", CODE_WORD, allowed=domains.ACCOUNTING_STATUSES),
    _optional_field("numero_documento"),
    lineage=SUPPLEMENTARY_LINEAGE_FIELDS,
)

CREDIT_REVIEWS = _build_feed(
    "parceiros_complemento",
    "Sector and outside credit rating of a partner, in force from its load",
    _mandatory_field("id_fornecedor_raw", ID, "bigint"),
    _optional_field("setor_atuacao"),
    _optional_field("rating_credito", FOLDED),
    lineage=SUPPLEMENTARY_LINEAGE_FIELDS,
)

TERMINATION_NOTICES = _build_feed(
    "funcionarios_complemento",
    "Leaving dates of employees; a null date withdraws the notice",
    _mandatory_field("id_funcionario_raw", ID, "bigint"),
    _optional_field("data_demissao", DATE),
    lineage=SUPPLEMENTARY_LINEAGE_FIELDS,
)

CURRENCIES = _build_feed(
    "moedas",
    "The currency list as delivered",
    _mandatory_field("codigo_iso", FOLDED, width=3),
    _mandatory_field("nome_moeda"),
    _optional_field("simbolo"),
    _optional_field("pais_referencia"),
    lineage=SUPPLEMENTARY_LINEAGE_FIELDS,
)

# Holidays are calendar reference data rather than accounting data, so batches exclude them.
HOLIDAYS = _build_feed(
    "feriados",
    "The holidays that the company keeps",
    _mandatory_field("data_feriado", DATE),
    _optional_field("nome_feriado"),
    _optional_field("abrangencia"),
    lineage=SUPPLEMENTARY_LINEAGE_FIELDS,
)

TABLES = (TRANSACTIONS, PAYMENTS, RECEIPTS, PARTNERS, EMPLOYEES, AREAS, CATEGORIES)
SUPPLEMENTARY_FEEDS = (BOOKKEEPING, CREDIT_REVIEWS, TERMINATION_NOTICES, CURRENCIES)
FEEDS = (*TABLES, *SUPPLEMENTARY_FEEDS)
LEDGER_FEEDS = (TRANSACTIONS, PAYMENTS, RECEIPTS)
MASTER_FEEDS = (
    PARTNERS,
    CREDIT_REVIEWS,
    EMPLOYEES,
    TERMINATION_NOTICES,
    AREAS,
    CATEGORIES,
    CURRENCIES,
)
# These feeds determine the ledger's rows and amounts; the others only add descriptive attributes.
REQUIRED_FEEDS = (
    TRANSACTIONS,
    PAYMENTS,
    RECEIPTS,
    PARTNERS,
    AREAS,
    CATEGORIES,
    CURRENCIES,
)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

# Raw tables stored in the warehouse also record each row's landing file and position in that file.
ORIGIN_FIELDS = (Field("caminho"), Field("posicao", "int"))
# Lookup key for transactions and settlements: the transaction ID, regardless of source formatting.
ENTRY_ID_FIELD = Field(TRANSACTIONS.natural_id)


def _build_stored_feed(feed: Feed) -> Feed:
    extra_fields = (ENTRY_ID_FIELD,) if feed in LEDGER_FEEDS else ()
    lookup_columns = tuple(field.name for field in (ORIGIN_FIELDS[0], *extra_fields))
    return replace(
        feed,
        fields=(*feed.fields, *ORIGIN_FIELDS, *extra_fields),
        searched_by=lookup_columns,
    )


STORED_FEEDS = {feed: _build_stored_feed(feed) for feed in FEEDS}
