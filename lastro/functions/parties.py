"""Column expressions for parsing the tax ids, contacts and addresses of people and companies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.functions.text import WHITESPACE, ColumnOrName, clean, digits, null_if_empty

CPF_DIGITS = 11
CNPJ_DIGITS = 14

# Matches one complete field of a semicolon-delimited contact string.
_CONTACT_FIELD_TEMPLATE = r"(?:\A|;){}(?:;|\z)"
_EMAIL_PART_PATTERN = f"[^@;{WHITESPACE}]++"
_EMAIL_PATTERN = _CONTACT_FIELD_TEMPLATE.format(
    f"[{WHITESPACE}]*+({_EMAIL_PART_PATTERN}@{_EMAIL_PART_PATTERN})[{WHITESPACE}]*+"
)
_PHONE_PATTERN = _CONTACT_FIELD_TEMPLATE.format(
    "((?:[^@;0-9]*+[0-9]){10,13})[^@;0-9]*+"
)

# Matches the address suffix ", city - UF", optionally followed by ", country".
_CITY_STATE_PATTERN = rf",[{WHITESPACE}]*+([^,]+) - ([A-Za-z]{{2}})[{WHITESPACE}]*+"
_CITY_STATE_AT_END_PATTERN = rf"{_CITY_STATE_PATTERN}\z"
_CITY_STATE_COUNTRY_PATTERN = rf"{_CITY_STATE_PATTERN},([^,]*+)\z"


def tax_id_kind(document: Column) -> Column:
    """Classify a digits-only tax id by length as an individual's (CPF) or a company's (CNPJ)."""
    return (
        F.when(document.isNull(), "missing")
        .when(F.length(document) == CPF_DIGITS, "CPF")
        .when(F.length(document) == CNPJ_DIGITS, "CNPJ")
        .otherwise("other")
    )


def identifies_someone(document: Column) -> Column:
    """Check that a digits-only tax id has a valid length and is not a repeated-digit placeholder."""
    return F.length(document).isin(CPF_DIGITS, CNPJ_DIGITS) & ~document.rlike(
        r"\A(.)\1*\z"
    )


def split_contact(contact: ColumnOrName) -> dict[str, Column]:
    """Extract the first email address (lowercased) and the first phone number (digits only)."""
    return {
        "contato_email": F.lower(
            null_if_empty(F.regexp_extract(contact, _EMAIL_PATTERN, 1))
        ),
        "contato_telefone": digits(F.regexp_extract(contact, _PHONE_PATTERN, 1)),
    }


def split_address(address: Column) -> dict[str, Column]:
    """Extract city, state and country from ``street, number, city - UF, country``.

    Missing components are null.
    """
    ends_with_city_state = address.rlike(_CITY_STATE_AT_END_PATTERN)

    def extract_group(group: int) -> Column:
        return F.when(
            ends_with_city_state,
            F.regexp_extract(address, _CITY_STATE_AT_END_PATTERN, group),
        ).otherwise(F.regexp_extract(address, _CITY_STATE_COUNTRY_PATTERN, group))

    return {
        "cidade": clean(extract_group(1)),
        "estado": F.upper(null_if_empty(extract_group(2))),
        "pais": clean(
            F.when(
                ~ends_with_city_state,
                F.regexp_extract(address, _CITY_STATE_COUNTRY_PATTERN, 3),
            )
        ),
    }
