"""Column expressions for parsing dates and deriving calendar attributes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.functions.text import ColumnOrName, matches, trim
from lastro.model import domains
from lastro.model.run import Calendar

ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DAY_FIRST_DATE_PATTERN = "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` or ``dd/MM/yyyy`` format, or return null."""
    trimmed = trim(text)
    reordered = F.concat_ws(
        "-",
        F.substring(trimmed, 7, 4),
        F.substring(trimmed, 4, 2),
        F.substring(trimmed, 1, 2),
    )
    iso_text = F.when(matches(text, ISO_DATE_PATTERN), trimmed).when(
        matches(text, DAY_FIRST_DATE_PATTERN), reordered
    )
    return iso_text.try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with optional time and zone (UTC by default), or return null."""
    # A plain cast would accept a bare year or time of day and assume the session time zone.
    date_prefixed = F.when(text.rlike(r"\A\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), text)
    utc_text = F.concat(
        date_prefixed.try_cast("timestamp_ntz").cast("string"), F.lit("Z")
    )
    return (
        F.when(text.rlike(r":[0-9.]++\s*+[^:]"), date_prefixed)
        .otherwise(utc_text)
        .try_cast("timestamp")
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def date_key(day: ColumnOrName) -> Column:
    """Compute the date dimension's surrogate key (yyyyMMdd as an integer) without a lookup."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("bigint")


def in_calendar(day: str, calendar: Calendar) -> Column:
    return F.col(day).between(calendar.start, calendar.end)


def month_number(day: ColumnOrName) -> Column:
    """Return the number of months since year 0, for integer month arithmetic."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a ``month_number`` value."""
    return F.make_date((month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1))


def month_end(month_index: Column) -> Column:
    """Return the last day of the month for a ``month_number`` value."""
    return F.last_day(month_start(month_index))


def semester(day: ColumnOrName) -> Column:
    return F.when(F.month(day) <= 6, 1).otherwise(2)


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Derive the date dimension attributes, using ISO weeks and Portuguese names."""
    weekday = F.weekday(day) + 1
    return {
        "ano": F.year(day),
        "semestre": semester(day),
        "trimestre": F.quarter(day),
        "mes": F.month(day),
        "nome_mes": _lookup_name(domains.MONTH_NAMES, F.month(day)),
        "dia": F.dayofmonth(day),
        "dia_semana": weekday,
        "nome_dia_semana": _lookup_name(domains.WEEKDAY_NAMES, weekday),
        "semana_ano": F.weekofyear(day),
    }


def _lookup_name(names: Sequence[str], position: Column) -> Column:
    return F.element_at(F.lit(list(names)), position)
