"""Allowed values for categorical columns, in their canonical spelling."""

REVENUE, EXPENSE = ENTRY_TYPES = ("RECEITA", "DESPESA")
CUSTOMER, SUPPLIER = PARTNER_TYPES = ("CLIENTE", "FORNECEDOR")
ACTIVE, INACTIVE = EMPLOYEE_STATUSES = ("ATIVO", "INATIVO")
EMPLOYMENT_TYPES = ("CLT", "PJ", "ESTÁGIO")
PAID, PENDING, CANCELLED = PAYMENT_STATUSES = ("Pago", "Pendente", "Cancelado")
POSTED, ASSESSED, CLOSED = ACCOUNTING_STATUSES = ("Lançado", "Apurado", "Fechado")

MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
WEEKDAY_NAMES = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)

# ISO 4217 codes: the reporting currency, and the code for "no currency".
BASE_CURRENCY = "BRL"
UNKNOWN_CURRENCY = "XXX"
