"""Daily inflows and outflows, updated incrementally from streams of payments and receipts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lastro.folders import Scratch
from lastro.functions.dates import in_calendar
from lastro.model import trusted
from lastro.model.run import Run
from lastro.model.sides import SETTLEMENT_SIDES, SettlementSide
from lastro.model.table import MONEY_TOTAL, Table, required
from lastro.operators.balances import FLOW_COLUMNS, SERIES_KEY, aggregate_daily_flows
from lastro.operators.changes import SIGN
from lastro.operators.joins import lookup
from lastro.operators.shaping import union_by_name
from lastro.plans import facts
from lastro.plans.entities import TRANSACTION_ID
from lastro.plans.entries import load_settlements
from lastro.plans.ledger import to_cash_movements
from lastro.plans.merging import UpstreamChanges, stored_rows
from lastro.plans.searching import rows_with
from lastro.session import run_concurrently
from lastro.sources.feeds import Feeds
from lastro.sources.warehouse import Warehouse
from lastro.streaming.watching import WatchConfig, start_feed_stream

DAILY_FLOWS = Table(
    "marts",
    "fluxos_diarios",
    "Cash in and out per day, area and currency that has movements",
    (
        required("data", "date"),
        *(required(name) for name in SERIES_KEY),
        required("n_movements", "bigint"),
        required("entradas", MONEY_TOTAL),
        required("saidas", MONEY_TOTAL),
    ),
    grain=("data", *SERIES_KEY),
    period_of="data",
    order=("data",),
)


def stream_daily_flows(warehouse: Warehouse, watch: WatchConfig) -> StreamingQuery:
    """Upsert streamed settlements into the trusted layer and update the totals after each batch."""

    def load_batch(batch: Feeds, run: Run) -> None:
        load_side = partial(load_settlements, warehouse, batch, run)
        run_concurrently(
            warehouse.spark, *(partial(load_side, side) for side in SETTLEMENT_SIDES)
        )
        update_daily_flows(warehouse)

    return start_feed_stream(
        warehouse,
        "daily_flows",
        [side.feed for side in SETTLEMENT_SIDES],
        watch,
        load_batch,
    )


def update_daily_flows(warehouse: Warehouse) -> None:
    """Update the daily totals from changes to the settlements and their ledger entries.

    Signed settlement changes are added to the stored totals, so a correction is subtracted from its
    previous day and earlier settlements are not reread. The totals record the source versions they
    include, which makes batch replay idempotent. If entries have also changed, the affected days
    are recomputed. In both cases, only the entries referenced by those settlements are joined.
    """
    calendar = warehouse.calendar
    sources = [trusted.TRANSACTIONS, *(side.table for side in SETTLEMENT_SIDES)]
    upstream = UpstreamChanges(warehouse, DAILY_FLOWS, sources, days=calendar.span)
    if upstream.unchanged:
        return
    needs_recompute = upstream.from_scratch or upstream.has_changed(
        trusted.TRANSACTIONS
    )
    periods, is_stale = None, F.lit(True)
    if not upstream.from_scratch:
        days = _affected_days(warehouse, upstream)
        periods = {warehouse.layout.period_of(DAILY_FLOWS, day) for day in days}
        is_stale = F.col("data").isin(days)

    with Scratch(warehouse.spark) as scratch:

        def read_signed_settlements(side: SettlementSide) -> DataFrame:
            if needs_recompute:
                df = warehouse.read(side.table, periods).withColumn(SIGN, F.lit(1))
            else:
                columns = (side.id, TRANSACTION_ID, side.date, side.amount, SIGN)
                df = scratch.keep(upstream.signed_changes(side.table).select(*columns))
            return (
                df.withColumn("data", F.col(side.date))
                .where(is_stale)
                .drop("codigo_iso")
            )

        settlements = {side: read_signed_settlements(side) for side in SETTLEMENT_SIDES}
        transaction_ids = union_by_name(
            df.select(TRANSACTION_ID) for df in settlements.values()
        )
        entries = stored_rows(
            warehouse, trusted.TRANSACTIONS, transaction_ids, keys_first=False
        )
        inherited = facts.select_inherited_columns(entries)

        def build_movements(side: SettlementSide) -> DataFrame:
            joined = lookup(settlements[side], inherited, TRANSACTION_ID)
            validated = facts.validate_settlements(joined, side, calendar)
            return to_cash_movements(facts.select_accepted(validated), side, SIGN)

        movements = union_by_name(map(build_movements, SETTLEMENT_SIDES))
        totals = warehouse.read(DAILY_FLOWS, periods)
        if needs_recompute:
            flows = aggregate_daily_flows(movements).unionByName(
                totals.where(~is_stale)
            )
        elif (
            UpstreamChanges(warehouse, DAILY_FLOWS, sources, days=calendar.span).notes
            == upstream.notes
        ):
            flows = _apply_movements(totals, movements)
        else:
            # Retry: a source was published concurrently, so the rows don't match the recorded versions.
            return update_daily_flows(warehouse)
        warehouse.publish(
            warehouse.stage(DAILY_FLOWS, flows, periods).amend(notes=upstream.notes)
        )


def _apply_movements(totals: DataFrame, movements: DataFrame) -> DataFrame:
    """Add signed movements to the totals and drop groups that have no movements left."""
    deltas = (
        f"{SIGN} * {value} AS {flow}"
        for value, flow in zip((1, "entrada", "saida"), FLOW_COLUMNS)
    )
    combined = union_by_name(
        [totals, movements.selectExpr("data", *SERIES_KEY, *deltas)]
    )
    summed = combined.groupBy("data", *SERIES_KEY).agg(
        *(F.sum(flow).alias(flow) for flow in FLOW_COLUMNS)
    )
    return summed.where("n_movements > 0")


def _affected_days(warehouse: Warehouse, upstream: UpstreamChanges) -> list[date]:
    """Return the days within the calendar whose totals may have changed."""
    day_dfs = [
        upstream.signed_changes(s.table).selectExpr(f"{s.date} AS data")
        for s in SETTLEMENT_SIDES
    ]
    if (changed_entries := upstream.changes(trusted.TRANSACTIONS)) is not None:
        for side in SETTLEMENT_SIDES:
            settlements = rows_with(
                warehouse, side.table, changed_entries.select(TRANSACTION_ID)
            )
            day_dfs.append(settlements.select(F.col(side.date).alias("data")))
    distinct_days = (
        union_by_name(day_dfs).where(in_calendar("data", warehouse.calendar)).distinct()
    )
    return [day for (day,) in distinct_days.collect()]
