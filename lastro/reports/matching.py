"""Match suggestions for settlements quarantined because their entry is missing.

Joining settlements to entries on amount would cause a row explosion for common amounts. Instead,
both sides are counted per amount and day, and range windows find candidates without a pairwise join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.folders import materialize
from lastro.functions.values import value_of
from lastro.model import domains, raw
from lastro.model.sides import SETTLEMENT_SIDES, SettlementSide
from lastro.model.table import MONEY_TOTAL
from lastro.operators.deliveries import latest
from lastro.operators.joins import lookup
from lastro.operators.shaping import union_by_name
from lastro.plans.entities import TRANSACTION_ID
from lastro.plans.ledger import Ledger
from lastro.reports.open_items import reconcile

_MISSING_ENTRY_REASONS = ("id_transacao_raw:missing", "id_transacao_raw:orphan")
_SAME_DAY_MATCH_KEYS = ["tipo_transacao", "amount", "data"]


def match_unlinked_settlements(ledger: Ledger, within_days: int = 90) -> DataFrame:
    """Return each unlinked settlement with its candidate count, latest candidate and match outcome.

    A candidate is a non-cancelled entry of the matching type whose outstanding amount equals the
    settlement amount, dated at most ``within_days`` earlier. Only one-to-one pairs count as matched.
    """
    unlinked = materialize(
        union_by_name(_unlinked_settlements(ledger, side) for side in SETTLEMENT_SIDES)
    )
    entries = reconcile(ledger).where(f"status_pagamento != '{domains.CANCELLED}'")
    entries = entries.withColumn("amount", F.col("outstanding")).where("amount != 0")

    date_window = Window.partitionBy(*_SAME_DAY_MATCH_KEYS[:2]).orderBy(
        F.unix_date("data")
    )
    lookback = date_window.rangeBetween(-within_days, 0)
    lookahead = date_window.rangeBetween(0, within_days)
    candidate = F.when(F.col("n_open") > 0, F.struct("data", "lowest_id", "n_claims"))
    daily_candidates = (
        union_by_name(
            [
                entries.select(*_SAME_DAY_MATCH_KEYS, TRANSACTION_ID),
                unlinked.select(*_SAME_DAY_MATCH_KEYS, "natural_id"),
            ]
        )
        .groupBy(*_SAME_DAY_MATCH_KEYS)
        .agg(
            F.count(TRANSACTION_ID).alias("n_open"),
            F.min(TRANSACTION_ID).alias("lowest_id"),
            F.count("natural_id").alias("n_unlinked"),
        )
        .withColumn("n_claims", F.sum("n_unlinked").over(lookahead))
        .select(
            *_SAME_DAY_MATCH_KEYS,
            F.sum("n_open").over(lookback).alias("n_candidates"),
            F.max(candidate).over(lookback).alias("nearest"),
        )
    )
    outcome = (
        F.when(F.col("n_candidates") == 0, "none")
        .when(F.expr("n_candidates = 1 AND nearest.n_claims = 1"), "matched")
        .otherwise("ambiguous")
    )
    return lookup(unlinked, daily_candidates, _SAME_DAY_MATCH_KEYS).select(
        "tabela",
        "natural_id",
        "data",
        "valor",
        "n_candidates",
        F.col("nearest.lowest_id").alias(TRANSACTION_ID),
        F.datediff("data", "nearest.data").alias("days_apart"),
        outcome.alias("outcome"),
    )


def _unlinked_settlements(ledger: Ledger, side: SettlementSide) -> DataFrame:
    """Return never-accepted settlements whose latest record was rejected only for a missing entry."""
    feed = side.feed
    rejected = ledger.refused_settlements(side).select(
        value_of(feed.id_field).alias("natural_id"),
        value_of(feed[side.date]).alias("data"),
        value_of(feed[side.amount]).alias("valor"),
        "reasons",
        *raw.RECENCY_ORDER,
    )
    latest_rejected = latest(rejected.dropna(subset="natural_id"), ["natural_id"])
    accepted_ids = ledger.settlements(side).selectExpr(f"{side.id} AS natural_id")
    return (
        latest_rejected.where(F.col("reasons").isin(*_MISSING_ENTRY_REASONS))
        .join(accepted_ids, "natural_id", "left_anti")
        .selectExpr(
            f"'{feed.name}' AS tabela",
            "natural_id",
            "data",
            "valor",
            f"'{side.settles}' AS tipo_transacao",
            f"CAST(valor AS {MONEY_TOTAL}) AS amount",
        )
    )
