"""Unit tests for column functions. All contacts, tax IDs and malformed text are synthetic."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lastro.functions import accounts, dates, lineage, money, parties, text
from lastro.model import domains, raw
from lastro.operators.shaping import named_struct
from tests.support.deliveries import make_delivery, make_feeds, make_df

NBSP = "\N{NO-BREAK SPACE}"


@pytest.fixture
def check(spark):
    """Assert that a function maps each key of ``cases`` to its value."""

    def assert_maps(column_fn, cases: dict, input_type: str = "string") -> None:
        result = column_fn(F.col("given"))
        result = named_struct(result) if isinstance(result, dict) else result
        df = make_df(spark, f"given {input_type}", [(value,) for value in cases])
        assert dict(df.select("given", result).collect()) == cases

    return assert_maps


def test_clean_trims_only_five_whitespace_characters(check):
    check(
        text.clean,
        {f" \t\r\n{NBSP}a b ": "a b", "\x0ba": "\x0ba", " ": None, None: None},
    )


def test_fold_normalizes_case_accents_and_whitespace(check):
    decomposed = "Sa\N{COMBINING TILDE}o"
    cases = {
        f" cartão{NBSP} de\tCrédito": "CARTAO DE CREDITO",
        decomposed: "SAO",
        "": None,
    }
    check(text.fold, cases)


def test_natural_id_strips_leading_zeros_only_from_numeric_ids(check):
    cases = {
        " 007 ": "7",
        "000": "0",
        "0": "0",
        "70": "70",
        "07.0": "07.0",
        "0AJ-1": "0AJ-1",
    }
    check(text.natural_id, {**cases, "007\x85": "007\x85", " ": None, None: None})


def test_domain_values_map_to_canonical_spelling(check):
    allowed_values = (
        *domains.EMPLOYMENT_TYPES,
        *domains.ACCOUNTING_STATUSES,
        domains.PAID,
    )
    cases = {" estagio ": "ESTÁGIO", "PAGO": "Pago", "lancado": "Lançado", "PJ": "PJ"}
    check(
        lambda col: text.canonicalize_spelling(col, allowed_values),
        {**cases, "P J": None, None: None},
    )


def test_clean_description_collapses_to_one_line_without_truncating(check):
    long_text = "ação 🙂 " * 5000
    cases = {
        f" a\x00\x1f b\x7f\x9f{NBSP}c\n": "a b c",
        None: "",
        long_text: long_text.strip(),
    }
    check(text.clean_description, cases)


def test_parse_date_requires_exact_format_and_valid_date(check):
    valid = {
        "2025-11-03": date(2025, 11, 3),
        f"{NBSP}03/11/2025\n": date(2025, 11, 3),
        "29/02/2024": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "31/12/9999": date(9999, 12, 31),
    }
    invalid = ["31/02/2025", "12/25/2024", "2025", "5/3/24", "2024-1-01", "0000-01-01"]
    invalid += ["01/01/0000", "2024-01-01T00:00", "2024-01-01\x85", "", None]
    check(dates.parse_date, {**valid, **dict.fromkeys(invalid)})


def test_parse_amount_rounds_half_away_from_zero(check):
    valid = {
        "R$ 1.234,56": "1234.56",
        "1.234": "1234",
        "-2,345": "-2.35",
        " -R$0,005 ": "-0.01",
        "0," + "4" * 60: "0.44",
        "9999999999999999,994": "9999999999999999.99",
    }
    invalid = [
        "12.34",
        "(250,00)",
        "abc",
        "1,",
        ",5",
        "R$  1",
        "R$ -1",
        "1e3",
        "1" * 17,
        None,
    ]
    cases = {value: Decimal(amount) for value, amount in valid.items()}
    check(money.parse_amount, {**cases, **dict.fromkeys(invalid)})


def test_overflow_is_distinguished_from_invalid_format(check):
    cases = {"9999999999999999,995": True, "9" * 50: True, "12.34": False, "1": False}
    check(money.overflows, cases)


def test_parse_amount_format_is_configurable(check):
    cases = {"1,234.567": Decimal("1234.57"), "1.234": Decimal("1.23"), "12,34": None}
    check(lambda col: money.parse_amount(col, money.ENGLISH_FORMAT), cases)


def test_convert_amount_uses_row_exchange_rate_and_rounds_once(spark):
    cases = [
        ("USD", "10.00", "5.123456", "51.23"),
        ("BRL", "10.00", None, "10.00"),
        ("USD", "10.00", None, None),
        ("USD", "0.01", "0.499999", "0.00"),
        ("BRL", "-0.01", "0.5", "-0.01"),
        ("USD", "9999999999999999.00", "2", None),
    ]
    rows = [
        (code, *(number and Decimal(number) for number in rest))
        for code, *rest in cases
    ]
    ddl = "codigo_iso string, amount decimal(28,2), taxa_cambio decimal(18,6), wanted decimal(18,2)"
    converted = money.convert_amount(F.col("amount"), money.rate_to_base())
    for actual, expected in (
        make_df(spark, ddl, rows).select(converted, "wanted").collect()
    ):
        assert actual == expected


def test_tax_ids_are_classified_by_their_digits(check):
    check(text.digits, {"000.111.222-33": "00011122233", "isento": None})
    cases = {"0" * 11: "CPF", "0" * 14: "CNPJ", "123": "other", None: "missing"}
    check(parties.tax_id_kind, cases)
    check(
        parties.identifies_someone, {"00011122233": True, "1" * 14: False, "123": False}
    )


def test_split_contact_extracts_first_valid_email_and_phone(check):
    email_and_phone = ("ops@firma.example", "2055500100")
    cases = {
        "Ops@Firma.example; (20) 5550-0100": email_and_phone,
        f"ligar cedo;(20) 5550-0100;{NBSP}ops@firma.example\t;b@x.example": email_and_phone,
        "a b@x.example;@x;x@;a@b@c": (None, None),
        "2055500100@x.example;123456789;12345678901234": ("2055500100@x.example", None),
        None: (None, None),
    }
    check(parties.split_contact, cases)


def test_split_address_requires_city_and_state_in_last_two_segments(check):
    unparsed = (None, None, None)
    cases = {
        "Rua Um, 10, Vila Zor - pe, Brasil": ("Vila Zor", "PE", "Brasil"),
        "Rua Um, Alto-Sul - Leste  - RJ": ("Alto-Sul - Leste", "RJ", None),
        "Rua Um, Zor - MG, Lume - BA": ("Lume", "BA", None),
        "Rua Um, Zor - MG ,": ("Zor", "MG", None),
        "Vila Zor - PE, Brasil": unparsed,
        "Rua Um,  - PE": unparsed,
        "Rua Um, Zor - PE, Brasil, Terra": unparsed,
        None: unparsed,
    }
    check(parties.split_address, cases)


def test_account_levels_require_three_numeric_segments(check):
    cases = {
        "4.10.120": ("4", "4.10", "4.10.120"),
        "4.1": ("?",) * 3,
        "4.1.x": ("?",) * 3,
    }
    check(accounts.account_levels, cases)


def test_parse_timestamp_defaults_to_utc(check):
    cases = {
        "1970-01-02": 86_400_000,
        " 1970-01-01 00:01 ": 60_000,
        "1970-01-01T00:00:01.120": 1120,
        "1970-01-01T00:00:01.120Z": 1120,
        "1970-01-01 00:00:00-03:00": 10_800_000,
        **dict.fromkeys(
            ("1970", "10:00", "1970-02-30", "1970-01-01 00:00:00 nowhere", None)
        ),
    }
    check(lambda col: F.unix_millis(dates.parse_timestamp(col)), cases, "string")


def test_calendar_attributes_use_iso_weeks(check):
    cases = {
        date(2024, 12, 29): (2024, 2, 4, 12, "Dezembro", 29, 7, "Domingo", 52),
        date(2024, 12, 30): (2024, 2, 4, 12, "Dezembro", 30, 1, "Segunda-feira", 1),
        date(2023, 1, 1): (2023, 1, 1, 1, "Janeiro", 1, 7, "Domingo", 52),
    }
    check(dates.calendar_attributes, cases, "date")
    check(dates.date_key, {date(2024, 3, 5): 20240305}, "date")
    month_ends = {
        date(2024, 2, 1): date(2024, 2, 29),
        date(2024, 12, 31): date(2024, 12, 31),
    }
    check(lambda day: dates.month_end(dates.month_number(day)), month_ends, "date")


@pytest.mark.parametrize(
    ("feed", "columns", "hashed"),
    [
        (raw.AREAS, {}, "FinançasFIN"),
        (raw.AREAS, {"nome_area": None}, None),
        (raw.CATEGORIES, {}, "Vendas4.1.01"),
        (raw.PAYMENTS, {"metodo_pagamento": " "}, r"1|1|2024-03-04|100,00| |\N"),
    ],
)
def test_row_hash_uses_table_specific_input_format(spark, feed, columns, hashed):
    df = make_feeds(spark, make_delivery(feed, **columns))[feed]
    expected = hashed and hashlib.md5(hashed.encode()).hexdigest()
    assert df.select(lineage.row_hash(feed)).first()[0] == expected


def test_row_hashes_match_existing_exports(spark):
    feeds = make_feeds(
        spark,
        make_delivery(raw.AREAS, nome_area="Administração", codigo_area="ADM"),
        make_delivery(
            raw.CATEGORIES,
            nome_categoria="Telefonia/Internet",
            codigo_contabil="2.2.04",
        ),
    )
    hashes = [
        feeds[f].select(lineage.row_hash(f)).first()[0]
        for f in (raw.AREAS, raw.CATEGORIES)
    ]
    assert hashes == [
        "9bcf6f7a8b1968a10bbdddc4376bc253",
        "bbefd339ab563499722778d653c1d0fa",
    ]
