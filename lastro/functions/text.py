"""Column expressions for cleaning, normalizing and standardizing text."""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

WHITESPACE = " \t\r\n\N{NO-BREAK SPACE}"

# Accented uppercase letters and their ASCII equivalents.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUCN"
COMBINING_ACCENTS = "".join(map(chr, range(0x300, 0x370)))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the text fully matches the regex, ignoring surrounding whitespace."""
    return F.rlike(text, F.lit(rf"\A[{WHITESPACE}]*+(?:{pattern})[{WHITESPACE}]*+\z"))


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def clean(text: ColumnOrName) -> Column:
    """Trim the text and convert empty strings to null."""
    return null_if_empty(trim(text))


def fold(text: ColumnOrName) -> Column:
    """Normalize text for comparison: trim, collapse whitespace, uppercase and strip accents."""
    return _to_unaccented_upper(
        null_if_empty(F.regexp_replace(trim(text), f"[{WHITESPACE}]+", " "))
    )


def _to_unaccented_upper(text: Column) -> Column:
    # Combining accents have no replacement character, so translate() removes them.
    return F.translate(F.upper(text), ACCENTED + COMBINING_ACCENTS, UNACCENTED)


def natural_id(text: Column) -> Column:
    """Normalize a natural key to match its integer form: ``" 007 "`` becomes ``"7"``."""
    starts_with_nonzero_digit = (text >= "1") & (text < ":")
    unpadded = F.regexp_replace(trim(text), r"\A0+(?=[0-9]++\z)", "")
    return null_if_empty(
        F.when(starts_with_nonzero_digit, trim(text)).otherwise(unpadded)
    )


def digits(text: ColumnOrName) -> Column:
    """Remove everything except ASCII digits. Returns null if there are none."""
    return null_if_empty(F.regexp_replace(text, "[^0-9]+", ""))


def canonicalize_spelling(text: Column, allowed_values: Sequence[str]) -> Column:
    """Map text to its match in ``allowed_values``, ignoring case and accents, or return null.

    Each allowed value must be a single word.
    """
    canonical_map = F.create_map(
        *(
            F.lit(form)
            for word in allowed_values
            for form in (_normalize_word(word), word)
        )
    )
    canonical_value = F.try_element_at(canonical_map, _to_unaccented_upper(trim(text)))
    return F.when(text.isin(*allowed_values), text).otherwise(canonical_value)


def _normalize_word(word: str) -> str:
    decomposed = unicodedata.normalize("NFD", word.upper())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def clean_description(text: ColumnOrName) -> Column:
    """Collapse runs of spaces and control characters to one space and trim. Never returns null."""
    single_line = F.regexp_replace(text, r"[\x00-\x20\x7f-\xa0]++", " ")
    return F.coalesce(F.trim(single_line), F.lit(""))
