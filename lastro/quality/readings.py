"""Report how raw text is parsed and normalized for every delivery, valid or not."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions import parties
from lastro.functions.dates import parse_date
from lastro.functions.money import (
    BRAZILIAN_FORMAT,
    AmountFormat,
    matches_amount_format,
    parse_amount,
)
from lastro.functions.text import clean, clean_description, digits, fold
from lastro.functions.values import value_of
from lastro.model import raw
from lastro.model.raw import Feed, SemanticType
from lastro.operators.shaping import union_by_name
from lastro.plans.entities import match_departments
from lastro.sources.feeds import Feeds


def normalize_dates(feeds: Feeds) -> DataFrame:
    """Parse every date string and report its format. Unparseable values are flagged, not guessed."""
    status = (
        F.when(F.isnull(clean("stored_value")), "missing")
        .when(F.isnull("parsed_date"), "unreadable")
        .when(F.col("stored_value").contains("/"), "day_first")
        .otherwise("iso")
    )
    return (
        _unpivot_by_semantic_type(feeds, raw.TABLES, SemanticType.DATE)
        .withColumn("parsed_date", parse_date("stored_value"))
        .withColumn("status", status)
    )


def normalize_amounts(
    feeds: Feeds, amount_format: AmountFormat = BRAZILIAN_FORMAT
) -> DataFrame:
    """Parse ledger and settlement amount strings into exact amounts. Salaries are excluded."""
    status = (
        F.when(F.isnotnull("amount"), "ok")
        .when(F.isnull(clean("stored_value")), "missing")
        .when(matches_amount_format("stored_value", amount_format), "overflow")
        .otherwise("unreadable")
    )
    return (
        _unpivot_by_semantic_type(
            feeds, (raw.TRANSACTIONS, raw.PAYMENTS, raw.RECEIPTS), SemanticType.AMOUNT
        )
        .withColumn("amount", parse_amount("stored_value", amount_format))
        .withColumn("status", status)
    )


def clean_descriptions(feeds: Feeds) -> DataFrame:
    """Normalize each description to a single line and flag whether it changed."""
    return (
        _select_deduplicated(feeds, raw.TRANSACTIONS, "descricao")
        .withColumn("descricao_limpa", clean_description("descricao"))
        .withColumn("changed", F.expr("NOT descricao <=> descricao_limpa"))
        .drop("descricao")
    )


def normalize_tax_ids(feeds: Feeds) -> DataFrame:
    """Strip partner and employee tax ids to digits and classify them as personal or company."""
    tax_ids_df = union_by_name(
        _select_deduplicated(feeds, feed, feed.id_field.name, column).select(
            F.lit(feed.name).alias("tabela"),
            "ingestion_id",
            value_of(feed.id_field).alias("natural_id"),
            digits(column).alias("documento"),
        )
        for feed, column in ((raw.PARTNERS, "cnpj_cpf"), (raw.EMPLOYEES, "cpf"))
    )
    return tax_ids_df.withColumn("kind", parties.tax_id_kind(F.col("documento")))


def split_contacts(feeds: Feeds) -> DataFrame:
    """Extract the email address and phone number from each partner's contact field."""
    partner_id = raw.PARTNERS.id_field
    return (
        _select_deduplicated(feeds, raw.PARTNERS, partner_id.name, "contato")
        .withColumns(
            {"natural_id": value_of(partner_id), **parties.split_contact("contato")}
        )
        .drop(partner_id.name, "contato")
    )


def split_addresses(feeds: Feeds) -> DataFrame:
    """Clean each partner's address and extract its city, state and country."""
    return (
        _select_deduplicated(feeds, raw.PARTNERS, "endereco")
        .withColumn("endereco", clean("endereco"))
        .withColumns(parties.split_address(F.col("endereco")))
    )


def resolve_departments(feeds: Feeds, areas: DataFrame) -> DataFrame:
    """Match each employee's free-text department to an area, or report why there is no match."""
    departments_df = _select_deduplicated(feeds, raw.EMPLOYEES, "departamento")
    return match_departments(
        departments_df.withColumn("departamento", fold("departamento")), areas
    )


def _select_deduplicated(feeds: Feeds, feed: Feed, *columns: str) -> DataFrame:
    """Select ``ingestion_id`` and the given columns from a feed, dropping exact duplicates."""
    return feeds[feed].select("ingestion_id", *columns).distinct()


def _unpivot_by_semantic_type(
    feeds: Feeds, tables: Iterable[Feed], semantic_type: SemanticType
) -> DataFrame:
    """Unpivot the columns of the given semantic type into one row per delivery and column."""
    columns_by_feed = {
        feed: [f.name for f in feed.payload if f.meaning is semantic_type]
        for feed in tables
    }
    return union_by_name(
        _select_deduplicated(feeds, feed, *names).unpivot(
            [F.lit(feed.name).alias("tabela"), "ingestion_id"],
            names,
            "column_name",
            "stored_value",
        )
        for feed, names in columns_by_feed.items()
        if names
    )
