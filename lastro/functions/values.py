"""Parse payload columns according to their declared semantic type."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.functions import text
from lastro.functions.dates import parse_date
from lastro.functions.money import parse_amount
from lastro.model.raw import SemanticType, PayloadField

_PARSERS = {
    SemanticType.ID: text.natural_id,
    SemanticType.TEXT: text.clean,
    SemanticType.FOLDED: text.fold,
    SemanticType.DIGITS: text.digits,
    SemanticType.DATE: parse_date,
    SemanticType.AMOUNT: parse_amount,
}


@cache
def value_of(field: PayloadField) -> Column:
    """Return the typed value of a raw column, or null if it is missing or cannot be parsed."""
    raw_col = F.col(field.name)
    if field.meaning is SemanticType.AS_STORED:
        return raw_col
    if field.meaning is SemanticType.CODE_WORD:
        return text.canonicalize_spelling(raw_col, field.allowed)
    if field.type == "bigint":
        return raw_col.cast("string")
    return _PARSERS[field.meaning](raw_col)
