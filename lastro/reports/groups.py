"""Entity resolution for partner records, and credit exposure per resolved group."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.folders import materialize
from lastro.functions.money import zero_if_null, total
from lastro.functions.parties import identifies_someone
from lastro.model import domains, trusted
from lastro.operators.components import connected_components, link_by_shared_value
from lastro.operators.joins import lookup
from lastro.plans.ledger import Ledger
from lastro.reports.open_items import reconcile

PARTNER_ID = trusted.PARTNERS.natural_id


def identity_groups(ledger: Ledger) -> DataFrame:
    """Assign each partner a ``group_id``: the lowest partner id in its connected component.

    Partners are linked if any of their versions share an e-mail, phone or real tax number.
    """
    tax_number = F.col("documento")
    identifiers = F.array(
        F.concat(F.lit("e-mail "), "contato_email"),
        F.concat(F.lit("phone "), "contato_telefone"),
        F.concat(
            F.lit("tax number "), F.when(identifies_someone(tax_number), tax_number)
        ),
    )
    versions = materialize(
        ledger.master(trusted.PARTNERS).select(
            F.col(PARTNER_ID).cast("bigint").alias("node"),
            identifiers.alias("values"),
            "is_current",
        )
    )
    node_identifiers = versions.select(
        "node", F.explode("values").alias("value")
    ).where("value IS NOT NULL")
    components = connected_components(link_by_shared_value(node_identifiers))
    return (
        versions.where("is_current")
        .join(components, "node", "left")
        .selectExpr(
            f"string(node) AS {PARTNER_ID}", "string(coalesce(root, node)) AS group_id"
        )
    )


def partner_identity_groups(ledger: Ledger) -> DataFrame:
    """Return each partner with its group id and group size."""
    groups = identity_groups(ledger)
    group_sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup(groups, group_sizes, "group_id", "inner")


def group_exposure(ledger: Ledger) -> DataFrame:
    """Total the open receivables and payables per partner group as of the calendar's end date."""
    is_receivable = F.col("tipo_transacao") == domains.REVENUE
    is_overdue = F.col("data") < ledger.calendar.end - timedelta(days=90)
    partner_totals = (
        reconcile(ledger)
        .where(f"status_pagamento != '{domains.CANCELLED}'")
        .where("valor_liquido > 0 AND outstanding > 0")
        .groupBy(PARTNER_ID, "codigo_iso")
        .agg(
            total("outstanding", is_receivable).alias("receivable"),
            total("outstanding", is_receivable & is_overdue).alias("overdue_90"),
            total("outstanding", ~is_receivable).alias("payable"),
        )
    )
    return (
        partner_totals.join(identity_groups(ledger), PARTNER_ID)
        .groupBy("group_id", "codigo_iso")
        .agg(
            F.count("*").alias("n_partners"),
            *(
                total(name).alias(name)
                for name in ("receivable", "overdue_90", "payable")
            ),
            total(F.col("receivable") - F.col("payable")).alias("net_exposure"),
            zero_if_null(F.max("receivable")).alias("largest_receivable"),
        )
    )
