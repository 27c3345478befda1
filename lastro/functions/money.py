"""Column expressions for parsing, converting and summing monetary amounts as exact decimals."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.functions.text import WHITESPACE, ColumnOrName, matches
from lastro.model.domains import BASE_CURRENCY
from lastro.model.table import MONEY, MONEY_TOTAL, RATE


@dataclass(frozen=True)
class AmountFormat:
    """A source's number format. It is never inferred, because ``1.234`` is valid in both styles."""

    decimal_mark: str
    thousands_mark: str

    @property
    def pattern(self) -> str:
        integer_part = rf"[0-9]+|[0-9]{{1,3}}(?:[{self.thousands_mark}][0-9]{{3}})++"
        return rf"-?(?:R\$ ?)?(?:{integer_part})(?:[{self.decimal_mark}][0-9]+)?"


BRAZILIAN_FORMAT = AmountFormat(decimal_mark=",", thousands_mark=".")
ENGLISH_FORMAT = AmountFormat(decimal_mark=".", thousands_mark=",")


def matches_amount_format(
    text: ColumnOrName, style: AmountFormat = BRAZILIAN_FORMAT
) -> Column:
    """Check whether the text is a well-formed amount, regardless of magnitude."""
    return matches(text, style.pattern)


def parse_amount(text: ColumnOrName, style: AmountFormat = BRAZILIAN_FORMAT) -> Column:
    """Parse text like ``-R$ 1.234,56``, rounding half away from zero to two decimal places.

    Returns null if the text is malformed or the amount overflows the money type.
    """
    chars_to_remove = f"{style.thousands_mark}R${WHITESPACE}"
    normalized = F.translate(text, style.decimal_mark + chars_to_remove, ".")
    return F.when(matches_amount_format(text, style), normalized).try_cast(MONEY)


def overflows(text: ColumnOrName, style: AmountFormat = BRAZILIAN_FORMAT) -> Column:
    """Check whether the text is a well-formed amount that overflows the money type."""
    return matches_amount_format(text, style) & parse_amount(text, style).isNull()


def rate_to_base(base_currency: str = BASE_CURRENCY) -> Column:
    """Return the row's exchange rate, defaulting to 1 for the base currency and null otherwise."""
    return F.coalesce(
        "taxa_cambio", F.when(F.col("codigo_iso") == base_currency, F.lit(1).cast(RATE))
    )


def convert_amount(amount: Column, rate: Column) -> Column:
    """Multiply an amount by a rate, rounding once to cents. Returns null on overflow.

    Spark reduces a product's scale when its precision exceeds 38 digits, so wider inputs such as
    sums are cast to a lower precision first.
    """
    return (amount.try_cast("decimal(19,2)") * rate).try_cast(MONEY)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum an amount, optionally filtered by ``where``. Returns 0.00 if there is nothing to sum."""
    if where is not None:
        amount = F.when(where, F.col(amount) if isinstance(amount, str) else amount)
    return zero_if_null(F.sum(amount))


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace null with 0.00 and cast to ``MONEY_TOTAL``."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)
