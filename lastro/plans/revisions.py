"""Track revisions to each month's result by load day.

Each delivery retracts its entry's previous contribution and adds the new one. These signed deltas,
summed per group and load day, form the revision history. The latest figures are a materialized
view of that history.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.folders import Scratch
from lastro.functions.lineage import load_day
from lastro.model import domains, raw
from lastro.model.run import Run
from lastro.model.table import MONEY_TOTAL, Field, Table, required
from lastro.operators.deliveries import latest
from lastro.operators.shaping import union_by_name
from lastro.plans import facts
from lastro.plans.entities import TRANSACTION_ID
from lastro.plans.ledger import RawLedger
from lastro.plans.merging import merge, stored_rows
from lastro.plans.views import (
    MONTHLY_RESULT,
    NET_RESULT,
    DerivedColumn,
    AggregateView,
    refresh_view,
)
from lastro.session import run_concurrently
from lastro.sources.catalog import MARTS
from lastro.sources.feeds import Feeds, loaded_between
from lastro.sources.warehouse import Warehouse

_GROUP_COLUMNS = [column.name for column in MONTHLY_RESULT.groups]
_GROUP_FIELDS = tuple(
    Field(column.name, column.type) for column in MONTHLY_RESULT.groups
)

REVISIONS = Table(
    MARTS,
    "revisoes_resultado",
    "What each load day changed in a month's result per area and currency, and the new figures",
    (
        *_GROUP_FIELDS,
        required("load_day", "date"),
        required("n_change", "bigint"),
        required("resultado_change", MONEY_TOTAL),
        required("n_transactions", "bigint"),
        required("resultado", MONEY_TOTAL),
    ),
    grain=(*_GROUP_COLUMNS, "load_day"),
    period_of="load_day",
    order=(*_GROUP_COLUMNS, "load_day"),
)

LATEST_FIGURES = AggregateView(
    "resultado_revisado",
    "Each month's result per area and currency after the last recorded load day",
    REVISIONS,
    tuple(DerivedColumn(field.name, field.type, field.name) for field in _GROUP_FIELDS),
    (DerivedColumn("resultado", MONEY_TOTAL, "resultado_change"),),
    size=DerivedColumn("n_transactions", "bigint", "n_change"),
)

ENTRY_CONTRIBUTIONS = Table(
    "control",
    "lancamentos_contados",
    "What each entry counts for in the revisions so far; a null result counts for nothing",
    (
        required(TRANSACTION_ID),
        required("load_day", "date"),
        *_GROUP_FIELDS,
        Field("resultado", MONEY_TOTAL),
    ),
    grain=(TRANSACTION_ID,),
    period_of="load_day",
    order=(TRANSACTION_ID,),
    searched_by=(TRANSACTION_ID,),
)


def record_revisions(
    warehouse: Warehouse, feeds: Feeds, run: Run, end_date: date
) -> None:
    """Append revisions for load days after the last recorded one, up to and including ``end_date``.

    Those days must be complete, because they are never reprocessed. The history is published before
    the entry state and has its own watermark, so a restart never applies a change twice.
    """
    state_watermark, history_watermark = (
        _get_last_recorded_day(warehouse, t) for t in (ENTRY_CONTRIBUTIONS, REVISIONS)
    )
    bounds = (
        day and datetime.combine(day, time.max, UTC)
        for day in (state_watermark, end_date)
    )
    ledger = RawLedger(
        feeds.where(loaded_between(*bounds), [raw.TRANSACTIONS]), warehouse.calendar
    )
    with Scratch(warehouse.spark) as scratch:
        new_states, latest_totals = run_concurrently(
            warehouse.spark,
            lambda: scratch.keep(_build_daily_states(ledger)),
            lambda: refresh_view(warehouse, LATEST_FIGURES, run),
        )
        if not (last_day := new_states.agg(F.max("load_day")).first()[0]):
            return
        stored_states = stored_rows(
            warehouse, ENTRY_CONTRIBUTIONS, new_states.select(TRANSACTION_ID)
        )
        deltas = _compute_daily_deltas(
            union_by_name([new_states, stored_states]), after=history_watermark
        )
        latest_states = latest(new_states, [TRANSACTION_ID], order=["load_day"])
        history_draft, state_draft = run_concurrently(
            warehouse.spark,
            lambda: warehouse.stage(
                REVISIONS, _with_running_figures(deltas, latest_totals), replacing=()
            ),
            lambda: merge(
                warehouse, ENTRY_CONTRIBUTIONS, latest_states, run, stored_states
            ),
        )
    warehouse.publish(
        history_draft.amend(
            notes={"last_day": str(max(last_day, history_watermark or last_day))}
        ),
        state_draft.amend(notes={"last_day": str(last_day)}),
    )
    refresh_view(warehouse, LATEST_FIGURES, run)


def _get_last_recorded_day(warehouse: Warehouse, table: Table) -> date | None:
    last_day = warehouse.version(table).notes.get("last_day")
    return last_day and date.fromisoformat(last_day)


def _build_daily_states(ledger: RawLedger) -> DataFrame:
    """Return each entry's end-of-day contribution for every day it had an accepted delivery."""
    validated = facts.validate_entries(ledger.accepted_entries(), ledger.calendar)
    is_included = f"reason IS NULL AND status_pagamento != '{domains.CANCELLED}'"
    states = validated.withColumn("load_day", load_day()).selectExpr(
        TRANSACTION_ID,
        "load_day",
        *raw.RECENCY_ORDER,
        *(f"{column.sql} AS {column.name}" for column in MONTHLY_RESULT.groups),
        f"IF({is_included}, {NET_RESULT}, NULL) AS resultado",
    )
    return latest(
        states, [TRANSACTION_ID, "load_day"], columns=ENTRY_CONTRIBUTIONS.columns
    )


def _compute_daily_deltas(states: DataFrame, after: date | None) -> DataFrame:
    """Return the non-zero net change per group for each load day later than ``after``."""
    current_state = F.struct(*_GROUP_COLUMNS, "resultado")
    previous_state = F.lag(current_state).over(
        Window.partitionBy(TRANSACTION_ID).orderBy("load_day")
    )
    return (
        states.select(
            "load_day", current_state.alias("now"), previous_state.alias("before")
        )
        .where(F.col("load_day") > after if after else "true")
        .selectExpr("load_day", "stack(2, 1, now, -1, before) AS (sign, state)")
        .select("load_day", "sign", "state.*")
        .where("resultado IS NOT NULL")
        .groupBy(*REVISIONS.grain)
        .agg(
            F.sum("sign").alias("n_change"),
            F.expr("sum(sign * resultado) AS resultado_change"),
        )
        .where("n_change != 0 OR resultado_change != 0")
    )


def _with_running_figures(deltas: DataFrame, latest_totals: DataFrame) -> DataFrame:
    """Add running totals per group, starting from the group's latest stored totals."""
    running_window = Window.partitionBy(*_GROUP_COLUMNS).orderBy("load_day")
    running_totals = {
        total_column: F.coalesce(total_column, F.lit(0))
        + F.sum(delta_column).over(running_window)
        for total_column, delta_column in (
            ("n_transactions", "n_change"),
            ("resultado", "resultado_change"),
        )
    }
    return deltas.join(latest_totals, _GROUP_COLUMNS, "left").withColumns(
        running_totals
    )
