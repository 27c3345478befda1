"""Find raw deliveries that would violate database constraints, with one check per constraint type.

Superseded deliveries are also checked, and exact duplicates produce a single finding.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.functions.lineage import load_day, row_hash
from lastro.functions.money import overflows
from lastro.functions.values import value_of
from lastro.model import raw
from lastro.model.raw import Feed, SemanticType
from lastro.operators.constraints import row_rules
from lastro.operators.joins import lookup
from lastro.operators.shaping import named_struct, union_by_name
from lastro.sources.feeds import Feeds

# (column name, failure condition, detail columns to report)
Finding = tuple[str, Column, Mapping[str, Column]]


def check_required(feeds: Feeds) -> DataFrame:
    """Find nulls in columns the trusted layer requires. As with NOT NULL, blank strings pass."""

    def build_null_checks(feed: Feed) -> Iterator[Finding]:
        for field in feed.payload:
            if field.needed:
                yield field.name, F.isnull(field.name), {
                    "source_system": F.col("source_system")
                }

    return _run_column_checks(feeds, raw.TABLES, build_null_checks)


def check_domains(feeds: Feeds) -> DataFrame:
    """Find values that do not exactly match an allowed value, with their canonical form, if any."""

    def build_domain_checks(feed: Feed) -> Iterator[Finding]:
        for field in feed.payload:
            if field.allowed:
                stored_value = F.col(field.name)
                details = {
                    "stored_value": stored_value,
                    "standard_value": value_of(field),
                }
                yield field.name, ~stored_value.isin(*field.allowed), details

    feeds_with_domains = [
        feed for feed in raw.FEEDS if any(field.allowed for field in feed.fields)
    ]
    return _run_column_checks(feeds, feeds_with_domains, build_domain_checks)


def check_type_limits(feeds: Feeds) -> DataFrame:
    """Find values that do not fit the warehouse's UUID, fixed-width and money types."""

    def build_type_checks(feed: Feed) -> Iterator[Finding]:
        def build_finding(name: str, rule: str, is_invalid: Column) -> Finding:
            return name, is_invalid, {"rule": F.lit(rule), "stored_value": F.col(name)}

        for name, violation_sql in row_rules(feed).items():
            column, rule = name.split(":")
            if rule in ("bad_uuid", "too_long"):
                yield build_finding(column, rule, F.expr(violation_sql))
        for field in feed.payload:
            if field.meaning is SemanticType.AMOUNT:
                yield build_finding(field.name, "overflow", overflows(field.name))

    return _run_column_checks(feeds, (*raw.TABLES, raw.CURRENCIES), build_type_checks)


def _run_column_checks(
    feeds: Feeds,
    feeds_to_check: Iterable[Feed],
    build_checks: Callable[[Feed], Iterable[Finding]],
) -> DataFrame:
    """Run all of a feed's column checks in one scan. Only the findings are shuffled."""

    def check_feed(feed: Feed) -> DataFrame:
        findings = (
            F.when(is_invalid, named_struct({"column_name": F.lit(column), **details}))
            for column, is_invalid, details in build_checks(feed)
        )
        exploded_df = feeds[feed].select(
            "ingestion_id", F.explode(F.array(*findings)).alias("found")
        )
        return exploded_df.where("found IS NOT NULL").selectExpr(
            f"'{feed.name}' AS tabela", "ingestion_id", "found.*"
        )

    return union_by_name(map(check_feed, feeds_to_check)).distinct()


def check_keys(feeds: Feeds, batch_start: datetime) -> DataFrame:
    """Find rows loaded at or after ``batch_start`` with a null, duplicate or already stored key."""
    keys = {
        feed: value_of(feed.id_field)
        for feed in (
            raw.TRANSACTIONS,
            raw.PAYMENTS,
            raw.RECEIPTS,
            raw.PARTNERS,
            raw.CURRENCIES,
        )
    }
    # A partner may be resent, but is limited to one version per day.
    keys[raw.PARTNERS] = F.concat(keys[raw.PARTNERS], F.lit("|"), load_day())
    keyed_df = union_by_name(
        feeds[feed].select(
            F.lit(feed.name).alias("tabela"),
            "ingestion_id",
            key.alias("key_text"),
            (F.col("ingestion_ts") >= batch_start).alias("in_batch"),
        )
        for feed, key in keys.items()
    )
    duplicate_keys_df = (
        keyed_df.groupBy("tabela", "key_text")
        .agg(F.count_if("in_batch").alias("n_batch"), F.count("*").alias("n_all"))
        .where("n_batch > 0 AND n_all > 1")
    )
    violated_rules = F.array(
        F.when(F.isnull("key_text"), "null_key"),
        F.when(F.expr("n_batch > 1"), "repeated_in_batch"),
        F.when(F.expr("n_all > n_batch"), "already_stored"),
    )
    return (
        lookup(keyed_df.where("in_batch"), duplicate_keys_df, ["tabela", "key_text"])
        .select(
            "tabela",
            "ingestion_id",
            F.explode(violated_rules).alias("rule"),
            "key_text",
        )
        .where("rule IS NOT NULL")
        .distinct()
    )


def check_foreign_keys(feeds: Feeds) -> DataFrame:
    """Find foreign keys that match no row in the parent feed, whether valid or invalid."""
    parents = {feed.id_field.name: feed for feed in raw.TABLES}

    def find_orphans(feed: Feed, field: raw.PayloadField) -> DataFrame:
        parent = parents[field.name]
        parent_ids_df = (
            feeds[parent]
            .select(value_of(parent.id_field).alias("orphan_id"))
            .distinct()
        )
        references_df = feeds[feed].select(
            F.lit(feed.name).alias("tabela"),
            F.lit(field.name).alias("column_name"),
            value_of(field).alias("orphan_id"),
            "ingestion_id",
            "ingestion_ts",
        )
        return lookup(
            references_df.where("orphan_id IS NOT NULL"),
            parent_ids_df,
            "orphan_id",
            "left_anti",
        )

    return (
        union_by_name(
            find_orphans(feed, field)
            for feed in raw.FEEDS
            for field in feed.payload
            if parents.get(field.name, feed) is not feed
        )
        .groupBy("tabela", "column_name", "orphan_id")
        .agg(
            F.count_distinct("ingestion_id").alias("n_deliveries"),
            F.min("ingestion_ts").alias("first_load"),
        )
    )


def audit_row_hashes(feeds: Feeds) -> DataFrame:
    """Find deliveries whose ``raw_row_hash`` is missing or does not match the stored payload."""
    hashes_df = union_by_name(
        feeds[feed].select(
            F.lit(feed.name).alias("tabela"),
            "ingestion_id",
            F.expr("IF(raw_row_hash IS NULL, 'missing', 'mismatch') AS problem"),
            F.col("raw_row_hash").alias("stored_hash"),
            row_hash(feed).alias("expected_hash"),
        )
        for feed in raw.TABLES
    )
    return hashes_df.where("NOT stored_hash <=> expected_hash").distinct()
