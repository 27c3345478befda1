"""Data quality, normalization and profiling jobs for a directory of raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lastro.model import trusted
from lastro.model.run import utc_datetime
from lastro.plans.ledger import RawLedger
from lastro.quality import checks, profiles, readings
from lastro.sources.feeds import Feeds


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """Find nulls in columns required by the trusted layer."""
    return checks.check_required(Feeds.from_folder(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find categorical values outside their domain, with the canonical spelling if one exists."""
    return checks.check_domains(Feeds.from_folder(spark, folder))


def check_keys(
    spark: SparkSession,
    folder: str,
    batch_start: datetime = utc_datetime(2025, 1, 1, 12),
) -> DataFrame:
    """Find rows ingested since ``batch_start`` that would violate a primary or unique key."""
    return checks.check_keys(Feeds.from_folder(spark, folder), batch_start)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys that reference ids that were never ingested."""
    return checks.check_foreign_keys(Feeds.from_folder(spark, folder))


def check_type_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that do not fit the UUID, three-letter code or money types."""
    return checks.check_type_limits(Feeds.from_folder(spark, folder))


def audit_row_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw records whose stored row hash is missing or incorrect."""
    return checks.audit_row_hashes(Feeds.from_folder(spark, folder))


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return every raw date string with its parsed date."""
    return readings.normalize_dates(Feeds.from_folder(spark, folder))


def normalize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every raw amount string with its parsed decimal value."""
    return readings.normalize_amounts(Feeds.from_folder(spark, folder))


def clean_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Remove control characters and extra whitespace from transaction descriptions."""
    return readings.clean_descriptions(Feeds.from_folder(spark, folder))


def normalize_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize tax ids to digits and classify them as individual (CPF) or company (CNPJ)."""
    return readings.normalize_tax_ids(Feeds.from_folder(spark, folder))


def split_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each partner's email address and phone number."""
    return readings.split_contacts(Feeds.from_folder(spark, folder))


def split_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each partner's city, state and country."""
    return readings.split_addresses(Feeds.from_folder(spark, folder))


def resolve_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each employee's free-text department to an area."""
    ledger = RawLedger.from_folder(spark, folder)
    return readings.resolve_departments(ledger.feeds, ledger.master(trusted.AREAS))


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each natural key in every raw table."""
    return profiles.get_latest_per_key(Feeds.from_folder(spark, folder))


def ingestion_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile row counts, keys, replays and ingestion time range per raw table and source."""
    return profiles.profile_ingestion(Feeds.from_folder(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile null count, maximum length and approximate distinct count per payload column."""
    return profiles.profile_columns(Feeds.from_folder(spark, folder))
