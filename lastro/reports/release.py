"""De-identified export of the receivables history for external use.

Ids are replaced with keyed pseudonyms. For k-anonymity, a partner's city, state and sector are
suppressed in that order until enough partners share the remaining profile.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.folders import Scratch
from lastro.model import domains, trusted
from lastro.operators.history import current
from lastro.operators.joins import semi_join, lookup
from lastro.plans.entities import TRANSACTION_ID
from lastro.plans.ledger import Ledger
from lastro.reports.open_items import reconcile
from lastro.sources.exports import read_export, replacing_export

# Quasi-identifiers, ordered from coarsest to finest.
PROFILE_COLUMNS = ("setor_atuacao", "estado", "cidade")
_PARTNER_ID = trusted.PARTNERS.natural_id


class DisclosureError(RuntimeError):
    """Raised when a release would expose a profile shared by too few partners."""


def release_credit_history(
    ledger: Ledger, secret: str, folder: str, least: int = 5
) -> DataFrame:
    """Export all receivables with pseudonymized ids and k-anonymous profiles, then read them back.

    ``least`` is the minimum number of partners per profile. It is validated on the final rows before
    anything is written to ``folder``.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")

    def pseudonymize(namespace: str, column: str) -> Column:
        return hmac_sha256(
            ledger.spark, secret, F.concat(F.lit(f"{namespace}:"), column)
        )

    with Scratch(ledger.spark) as scratch:
        receivables = scratch.keep(
            reconcile(ledger)
            .where(F.col("tipo_transacao") == domains.REVENUE)
            .select(
                pseudonymize("transacao", TRANSACTION_ID).alias("entry_token"),
                pseudonymize("parceiro", _PARTNER_ID).alias("partner_token"),
                F.trunc("data", "month").alias("month_start"),
                "codigo_iso",
                "status_pagamento",
                "valor_liquido",
                "settled",
                _PARTNER_ID,
            )
        )
        partners = semi_join(
            current(ledger.master(trusted.PARTNERS)), receivables.select(_PARTNER_ID)
        )
        profiles = suppress_rare_profiles(
            scratch.keep(partners.select(_PARTNER_ID, *PROFILE_COLUMNS)), least
        )
        release = scratch.keep(
            lookup(receivables, profiles, _PARTNER_ID).drop(_PARTNER_ID)
        )
        check_group_sizes(release, least)
        with replacing_export(ledger.spark, folder) as target:
            # Sort by token so that row order does not leak the original ids.
            release.orderBy("entry_token").write.parquet(target.uri)
    return read_export(ledger.spark, folder, "parquet", release.schema)


def hmac_sha256(spark: SparkSession, secret: str, message: Column) -> Column:
    """Compute HMAC-SHA256 (RFC 2104) as lowercase hex, using only built-in Spark functions.

    Literals appear in query plans and event logs, so the key is passed through a scalar subquery.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    key_tables = (
        pa.table({"key": [bytes(byte ^ pad for byte in key)]}) for pad in (0x36, 0x5C)
    )
    inner_key, outer_key = (
        spark.createDataFrame(table).scalar() for table in key_tables
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)


def suppress_rare_profiles(partners: DataFrame, least: int) -> DataFrame:
    """Null out the columns of rare profiles, finest first, and record the count in ``suppressed``.

    Each pass counts only the partners whose profiles were too rare in all previous passes.
    """
    partners = partners.withColumn("suppressed", F.lit(0))
    group_key = F.struct(*PROFILE_COLUMNS, "suppressed").alias("_group")
    for name in reversed(PROFILE_COLUMNS):
        with_group_sizes = lookup(
            partners.select("*", group_key),
            partners.groupBy(group_key).count(),
            "_group",
        )
        is_rare = F.col("count") < least
        column_updates = {
            name: F.when(~is_rare, F.col(name)),
            "suppressed": F.col("suppressed") + is_rare.cast("int"),
        }
        partners = with_group_sizes.withColumns(column_updates).select(partners.columns)
    return partners


def check_group_sizes(release: DataFrame, least: int) -> None:
    """Raise ``DisclosureError`` if any profile, unless all null, has fewer than ``least`` partners."""
    disclosed = release.dropna("all", subset=list(PROFILE_COLUMNS))
    group_sizes = disclosed.groupBy(*PROFILE_COLUMNS).agg(
        F.count_distinct("partner_token").alias("n_partners")
    )
    if n_rare := group_sizes.where(F.col("n_partners") < least).count():
        raise DisclosureError(f"{n_rare} profiles have fewer than {least} partners")
