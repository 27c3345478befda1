"""Load the star schema from the trusted layer.

Each loader reads the changes to its sources since its last run, so initial loads, incremental
loads and restarts share one code path.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.folders import Scratch
from lastro.functions.dates import date_key
from lastro.model import refined, trusted
from lastro.model.run import Run
from lastro.model.sides import SETTLEMENT_SIDES, SettlementSide
from lastro.model.support import FACT_QUARANTINE, HOLIDAYS, OPENING_BALANCES
from lastro.model.table import PLACEHOLDER_KEY, ETL_METADATA_FIELDS, Table
from lastro.operators.balances import aggregate_daily_flows, running_balances
from lastro.operators.changes import ACTION, DELETED
from lastro.operators.history import join_version_as_of
from lastro.operators.joins import lookup, lookup_in_place
from lastro.operators.shaping import empty_dataframe, union_by_name
from lastro.plans import facts
from lastro.plans.entities import TRANSACTION_ID
from lastro.plans.ledger import to_cash_movements
from lastro.plans.merging import (
    UpstreamChanges,
    create,
    read_members,
    merge,
    stored_rows,
    drop_placeholder,
)
from lastro.plans.restatement import find_restatement
from lastro.plans.searching import KeyLookup, rows_with
from lastro.session import run_concurrently
from lastro.sources.warehouse import Draft, Warehouse

_ETL_METADATA_COLUMNS = [field.name for field in ETL_METADATA_FIELDS]


def set_holidays(warehouse: Warehouse, holidays_df: DataFrame, run: Run) -> None:
    """Replace the stored holidays. The next load flags them in the time dimension."""
    warehouse.publish(
        merge(warehouse, HOLIDAYS, facts.parse_holiday_dates(holidays_df), run)
    )


def load_calendar(warehouse: Warehouse, run: Run) -> None:
    """Load the time dimension with one row per calendar day, flagging the stored holidays."""
    upstream = UpstreamChanges(
        warehouse, refined.DIM_TIME, [HOLIDAYS], days=warehouse.calendar.span
    )
    if not upstream.unchanged:
        days_df = facts.build_time_dimension(
            warehouse.spark, warehouse.calendar, warehouse.read(HOLIDAYS)
        )
        warehouse.publish(
            merge(warehouse, refined.DIM_TIME, days_df, run).amend(notes=upstream.notes)
        )


def load_dimension(warehouse: Warehouse, run: Run, master: Table) -> None:
    """Copy a trusted master table's changed buckets to its dimension, with keys and audit columns."""
    dimension = refined.DIMENSION_BY_MASTER[master]
    upstream = UpstreamChanges(
        warehouse, dimension, [master], buckets=warehouse.version(master).buckets
    )
    if upstream.unchanged:
        return
    same_layout = warehouse.layout_of(master) == warehouse.layout_of(dimension)
    buckets = (
        upstream.changed_partitions(master)
        if same_layout and not upstream.from_scratch
        else None
    )
    rows = drop_placeholder(warehouse.read(master, buckets), master)
    rows = rows.withColumnsRenamed(refined.COLUMN_RENAMES)
    draft = create(warehouse, dimension, rows, run, clustered=True, partitions=buckets)
    warehouse.publish(draft.amend(notes=upstream.notes))


def load_transaction_fact(warehouse: Warehouse, run: Run) -> None:
    """Update the transaction fact table, quarantining entries dated outside the calendar."""
    fact = refined.FACT_TRANSACTIONS
    source = trusted.TRANSACTIONS
    upstream = UpstreamChanges(warehouse, fact, [source], days=warehouse.calendar.span)
    rows = warehouse.read(source) if upstream.from_scratch else upstream.changes(source)
    if rows is not None:
        validated_df = facts.validate_entries(rows, warehouse.calendar)
        _load_fact(warehouse, run, fact, validated_df, upstream)


def load_settlement_fact(warehouse: Warehouse, run: Run, side: SettlementSide) -> None:
    """Update a settlement fact table, including rows where only the linked entry has changed."""
    sources = [side.table, trusted.TRANSACTIONS]
    upstream = UpstreamChanges(
        warehouse, side.fact, sources, days=warehouse.calendar.span
    )
    if upstream.unchanged:
        return

    def enrich_and_validate(settlements_df: DataFrame) -> DataFrame:
        ids = settlements_df.select(TRANSACTION_ID)
        entry_lookup = KeyLookup(
            warehouse, trusted.TRANSACTIONS, ids, not upstream.from_scratch
        )
        inherited_df = facts.select_inherited_columns(
            entry_lookup.candidates(), "parceiro_sk", "funcionario_sk"
        )
        enriched_df = lookup_in_place(
            settlements_df.drop("codigo_iso"), inherited_df, TRANSACTION_ID, ids
        )
        return facts.validate_settlements(enriched_df, side, warehouse.calendar)

    if upstream.from_scratch:
        _load_fact(
            warehouse,
            run,
            side.fact,
            enrich_and_validate(warehouse.read(side.table)),
            upstream,
        )
        return
    affected_df, changed_entries_df = map(upstream.changes, sources)
    if affected_df is None:
        affected_df = empty_dataframe(warehouse.spark, side.table)
    if changed_entries_df is not None:
        linked_df = rows_with(
            warehouse, side.table, changed_entries_df.select(TRANSACTION_ID)
        )
        affected_df = union_by_name(
            [affected_df, linked_df.join(affected_df, side.id, "left_anti")]
        )
    with Scratch(warehouse.spark) as scratch:
        _load_fact(
            warehouse,
            run,
            side.fact,
            scratch.keep(enrich_and_validate(scratch.keep(affected_df))),
            upstream,
        )


def set_opening_balances(
    warehouse: Warehouse, openings_df: DataFrame, run: Run
) -> None:
    """Replace the stored opening balances. The next balance load restates the affected balances."""
    warehouse.publish(merge(warehouse, OPENING_BALANCES, openings_df, run))


def load_balances(warehouse: Warehouse, run: Run, end: date | None = None) -> None:
    """Load daily balances per area and currency through ``end`` (default: the calendar's end).

    After the initial load, only the affected series are recomputed. Each starts at its earliest
    affected date, using the previous day's stored balance.
    """
    table = refined.FACT_BALANCES
    end = end or warehouse.calendar.end
    sources = [
        *(side.fact for side in SETTLEMENT_SIDES),
        refined.DIM_AREA,
        OPENING_BALANCES,
    ]
    upstream = UpstreamChanges(warehouse, table, sources, end=end)
    if upstream.unchanged:
        return

    with Scratch(warehouse.spark) as scratch:
        if upstream.from_scratch:
            movements_df = union_by_name(
                to_cash_movements(warehouse.read(side.fact), side)
                for side in SETTLEMENT_SIDES
            )
            draft = draft_balances(
                warehouse, run, aggregate_daily_flows(movements_df), end
            )
        elif restatement := find_restatement(warehouse, upstream, end, scratch):
            balances_df = running_balances(restatement.flows, end, restatement.openings)
            draft = _merge_balances(warehouse, run, balances_df, restatement.stored)
        else:
            draft = warehouse.unchanged(table)
    warehouse.publish(draft.amend(notes=upstream.notes))


def draft_balances(
    warehouse: Warehouse, run: Run, flows_df: DataFrame, end: date
) -> Draft:
    """Draft the balance snapshot from daily flows. Requires the calendar, areas and currencies."""
    openings_df = (
        warehouse.read(OPENING_BALANCES) if warehouse.exists(OPENING_BALANCES) else None
    )
    return _merge_balances(
        warehouse, run, running_balances(flows_df, end, openings_df)
    ).amend(notes={})


def _merge_balances(
    warehouse: Warehouse,
    run: Run,
    balances_df: DataFrame,
    replacing: DataFrame | None = None,
) -> Draft:
    balances_df = balances_df.withColumn("tempo_sk", date_key("data"))
    areas_df = read_members(warehouse, refined.DIM_AREA)
    currencies_df = warehouse.read(refined.DIM_CURRENCY).select(
        "codigo_iso", "moeda_sk"
    )
    keyed_df = join_version_as_of(
        balances_df, areas_df, "id_area_natural", "data", "area_sk"
    )
    keyed_df = lookup(keyed_df, currencies_df, "codigo_iso")
    return merge(warehouse, refined.FACT_BALANCES, keyed_df, run, replacing)


def _load_fact(
    warehouse: Warehouse,
    run: Run,
    fact: Table,
    validated_df: DataFrame,
    upstream: UpstreamChanges,
) -> None:
    """Upsert each row into either the fact table or its quarantine, and delete it from the other."""
    ids = None if upstream.from_scratch else validated_df.select(fact.natural_id)
    if ACTION in validated_df.columns:
        validated_df = validated_df.where(~F.col(ACTION).eqNullSafe(DELETED))
    accepted_df = facts.select_accepted(validated_df).drop(
        ACTION, *_ETL_METADATA_COLUMNS
    )
    accepted_df = accepted_df.withColumns(
        {
            "tempo_sk": date_key("data"),
            "moeda_sk": F.coalesce("moeda_sk", F.lit(PLACEHOLDER_KEY)),
        }
    )
    rejected_df = facts.select_rejected(validated_df, fact)
    quarantine_draft, fact_draft = run_concurrently(
        warehouse.spark,
        partial(_replace, warehouse, FACT_QUARANTINE[fact], rejected_df, ids, run),
        partial(_replace, warehouse, fact, accepted_df, ids, run),
    )
    warehouse.publish(quarantine_draft, fact_draft.amend(notes=upstream.notes))


def _replace(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    keys: DataFrame | None,
    run: Run,
) -> Draft:
    """Draft a version in which ``rows`` replace the rows matching ``keys``, or all rows if None."""
    replacing = (
        None if keys is None else stored_rows(warehouse, table, keys.toDF(*table.grain))
    )
    return merge(warehouse, table, rows, run, replacing)
