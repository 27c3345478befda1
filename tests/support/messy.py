"""A small synthetic accounting dataset with a high rate of data quality issues.

String values are deliberately corrupted. A small set of ids is ingested repeatedly at random times,
producing late-arriving parent records, updates with tied timestamps, and ambiguous area names.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from lastro.model import raw
from tests.support.deliveries import Delivery, make_delivery

NBSP = "\N{NO-BREAK SPACE}"
BLANKS = (None, "", " ", f"\t{NBSP}")
EDGE_CASE_DATES = (
    "31/02/2024",
    "12/25/2024",
    "5/3/24",
    "2025",
    "2024-01-01 10:00",
    "0000-01-01",
    "2022-12-31",
    "01/01/2026",
    "0224-05-06",
    "31/12/9999",
    "2024-02-29\n",
    "2023-02-29",
)
EDGE_CASE_AMOUNTS = (
    "12.34",
    "(250,00)",
    "abc",
    "1.23,4",
    "R$  5",
    "10000000000000000",
    "0",
    "-0,004",
    "-2,345",
    "R$1.234",
    "-R$ 7,005",
    "١٢٣",
    "9999999999999999,995",
)
CONTACTS = (
    "a@x.example",
    " A@X.example ;nota",
    "b@x.example; (20) 5550-0100",
    "20 5550 0100",
    "+55 20 95550-0101;c@x.example",
    "a b@x.example",
    "@x;d@@x",
    "123; 12345678901234",
)
ADDRESSES = (
    "Rua Um, 10, Vila Zor - pe, Brasil",
    "Rua Dois, Alto-Sul - RJ",
    "Vila Zor - PE",
    "Rua Três, A - B - SP , ",
    "Rua, X - MG, Y - BA",
    "Rua,  - PE",
    "Rua, Z - PE, Brasil, Terra",
)
DEPARTMENTS = (
    "FIN",
    " fin",
    "Finanças",
    "FINANCAS",
    "Vendas",
    "VEN",
    "Pós  Venda",
    "TI",
    "Nada",
)
DESCRIPTIONS = (
    'Nota "1", lote; 2\\3',
    "a\x00b\x1f\x85c",
    f" dupla  {NBSP} folga ",
    "🙂 ação",
    "#x",
)


def make_messy_deliveries(seed: int) -> list[Delivery]:
    rng = random.Random(seed)
    choice = rng.choice
    rand = rng.random
    randint = rng.randint
    load_times = [
        datetime(2022, 12, 1) + timedelta(hours=randint(0, 27_000)) for _ in range(60)
    ]
    load_times += [datetime(2024, 1, 1), datetime(2025, 1, 1), datetime(2025, 7, 1)]
    deliveries = []

    def add_record(feed: raw.Feed, *payload) -> None:
        row = {}
        for field, value in zip(feed.payload, payload, strict=True):
            if rand() < 0.015:
                value = choice(BLANKS) if field.type == "string" else None
            elif isinstance(value, str) and rand() < 0.1:
                value = choice(
                    (f" {value}\r\n", NBSP + value, value.upper(), value.lower())
                )
            row[field.name] = value
        system = choice(("ERP_MATRIZ", "ERP_FILIAIS", "PLANILHA"))
        row_seq = choice((None, 1, 2))
        delivery = make_delivery(
            feed, at=choice(load_times), source_system=system, row_seq=row_seq, **row
        )
        deliveries.extend([delivery] * choice((1,) * 9 + (2, 3)))

    def random_date() -> str:
        if rand() < 0.06:
            return choice(EDGE_CASE_DATES)
        valid_date = date(2023, 1, 1) + timedelta(
            choice((randint(0, 1095), randint(425, 432)))
        )
        return valid_date.strftime(choice(("%Y-%m-%d", "%d/%m/%Y")))

    def random_amount() -> str:
        valid_amounts = (
            "100,00",
            "50",
            "R$ 1.250,5",
            "-50,00",
            f"{randint(1, 999)},{randint(0, 999)}",
        )
        return choice(EDGE_CASE_AMOUNTS if rand() < 0.06 else valid_amounts)

    def random_string_id(max_id: int) -> str:
        return choice(("{}",) * 30 + ("00{}", " 0{} ", "{}.0")).format(
            randint(0, max_id)
        )

    for _ in range(10):
        code = choice(("BRL", "BRL", "USD", "EUR", "eur ", "XXX", "REAL"))
        add_record(
            raw.CURRENCIES, code, choice(("Moeda", "Nova")), choice(("$", None)), "País"
        )
    for _ in range(16):
        area_id = randint(0, 4)
        code, name = (("FIN", "Finanças"), ("VEN", "Vendas"), ("TI", "Pós Venda"))[
            area_id % 3
        ]
        if area_id > 2:
            code = f"A{area_id}"
            name = choice((name, "TI", "Outra"))
        add_record(raw.AREAS, area_id, code, name, choice(("Ana", "Bia", None)), None)
    for _ in range(14):
        code = choice(("4.1.01", "4.10.120", "2.3.150", "2.3", "x.1.1"))
        kind = choice(("RECEITA", "Despesa", "DESPESA"))
        add_record(raw.CATEGORIES, randint(0, 3), "Conta", kind, code)
    for _ in range(90):
        kind = choice(("CLIENTE",) * 6 + ("FORNECEDOR", "AMBOS"))
        tax_id = choice(
            (f"{randint(1, 300):011d}", "000.000.000-00", "isento", "12.345")
        )
        contact = choice(CONTACTS) if rand() < 0.25 else f"p{randint(1, 200)}@x.example"
        name = choice(("Loja", "Loja", "Loja Ltda"))
        add_record(
            raw.PARTNERS, randint(0, 24), name, kind, tax_id, contact, choice(ADDRESSES)
        )
    for _ in range(60):
        sector = choice(("Varejo", "Metal", None))
        rating = choice(("AA", "a", "B", None))
        add_record(raw.CREDIT_REVIEWS, randint(0, 26), sector, rating)
    for _ in range(30):
        kind = choice(
            (
                "CLT",
                "PJ",
                " estagio ",
                "ESTA\N{COMBINING ACUTE ACCENT}GIO",
                "Temporário",
            )
        )
        details = (
            "Rui",
            choice(("000.111.222-33",) * 9 + ("s/n",)),
            choice(("Analista", "Chefe")),
        )
        add_record(
            raw.EMPLOYEES,
            randint(0, 11),
            *details,
            choice(DEPARTMENTS),
            random_date(),
            random_amount(),
            kind,
        )
    for _ in range(10):
        add_record(
            raw.TERMINATION_NOTICES,
            randint(0, 12),
            choice((random_date(), None, "2026-03-01")),
        )
    for _ in range(900):
        transaction_id = (
            random_string_id(400) if rand() < 0.95 else f"AJ-{randint(1, 9)}"
        )
        foreign_keys = (
            random_string_id(4),
            choice(("7", random_string_id(25), random_string_id(25))),
        )
        kind = choice(("RECEITA",) * 20 + ("despesa",) * 12 + ("AJUSTE",))
        currency = choice(("BRL",) * 6 + ("usd", "EUR", "JPY", "REAL", None))
        status = choice(("Pago", "Pendente") * 12 + ("Cancelado",) * 4 + ("Quitado",))
        details = (
            choice(DESCRIPTIONS),
            random_string_id(3),
            choice(("Pix", "Cartão  de Crédito")),
            status,
        )
        values = (kind, random_amount(), random_amount(), currency)
        add_record(
            raw.TRANSACTIONS,
            transaction_id,
            random_date(),
            random_date(),
            *foreign_keys,
            *values,
            *details,
        )
    for _ in range(450):
        rate = choice((None, Decimal("5.123456"), Decimal("0.000001"), Decimal("-1.5")))
        status = choice(("lancado", "Apurado", "FECHADO", "?"))
        invoice = choice(("NF\r\n1", None))
        add_record(
            raw.BOOKKEEPING, randint(0, 410), randint(0, 12), rate, status, invoice
        )
    for feed in (raw.PAYMENTS, raw.RECEIPTS):
        for _ in range(600):
            transaction_id = choice((7, randint(0, 410), randint(0, 410)))
            settlement_id = choice((0, 3_000_000_000)) + randint(0, 200)
            details = (choice(("Pix", "Débito")), choice(("C", None)))
            add_record(
                feed,
                settlement_id,
                transaction_id,
                random_date(),
                random_amount(),
                *details,
            )
    for _ in range(20):
        add_record(raw.HOLIDAYS, random_date(), choice(("Folga", None)), "NACIONAL")

    rng.shuffle(deliveries)
    return deliveries
