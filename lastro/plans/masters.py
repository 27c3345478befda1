"""Load master data into the trusted layer.

A batch can range from a single late-arriving row to a full replay. Members present in the batch
are rebuilt from the journal plus the batch and compared with their stored versions, so the result
always matches a full rebuild. All other members are left unchanged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from lastro.functions.values import value_of
from lastro.model import raw, trusted
from lastro.model.raw import Feed
from lastro.model.run import Run
from lastro.model.support import JOURNAL
from lastro.model.table import Table
from lastro.operators.history import START, join_version_as_of
from lastro.operators.joins import semi_join
from lastro.operators.screening import Screening, screen
from lastro.operators.shaping import empty_dataframe, union_by_name
from lastro.plans import entities
from lastro.plans.merging import (
    UpstreamChanges,
    append_new,
    create,
    read_members,
    merge,
    filter_new_rows,
    stored_rows,
)
from lastro.plans.quarantine import quarantine
from lastro.plans.searching import rows_with
from lastro.plans.withdrawn import is_withdrawn
from lastro.session import run_concurrently
from lastro.sources.feeds import Feeds
from lastro.sources.warehouse import Draft, Warehouse


@dataclass(frozen=True)
class _MasterSpec:
    """Master load spec. ``build`` takes the accepted rows, then one DataFrame per side feed."""

    table: Table
    feed: Feed
    screen: Callable[[DataFrame], Screening]
    build: Callable[..., DataFrame]
    side_feeds: Sequence[Feed] = ()


def load_currencies(warehouse: Warehouse, batch: Feeds, run: Run) -> None:
    """Upsert currencies in place (SCD Type 1), preserving their surrogate keys."""
    spec = _MasterSpec(
        trusted.CURRENCIES,
        raw.CURRENCIES,
        entities.screen_currencies,
        entities.currency_list,
    )
    _load_master(warehouse, batch, run, spec)


def load_areas(warehouse: Warehouse, batch: Feeds, run: Run) -> None:
    """Merge department deliveries into the area history."""
    screen_areas = partial(screen, feed=raw.AREAS)
    spec = _MasterSpec(trusted.AREAS, raw.AREAS, screen_areas, entities.area_history)
    _load_master(warehouse, batch, run, spec)


def load_categories(warehouse: Warehouse, batch: Feeds, run: Run) -> None:
    """Merge chart of accounts deliveries into the category history."""
    screen_accounts = partial(screen, feed=raw.CATEGORIES)
    spec = _MasterSpec(
        trusted.CATEGORIES, raw.CATEGORIES, screen_accounts, entities.category_history
    )
    _load_master(warehouse, batch, run, spec)


def load_partners(warehouse: Warehouse, batch: Feeds, run: Run) -> None:
    """Merge partner changes and credit reviews, including backdated ones, into partner history."""
    spec = _MasterSpec(
        trusted.PARTNERS,
        raw.PARTNERS,
        partial(screen, feed=raw.PARTNERS),
        entities.partner_history,
        [raw.CREDIT_REVIEWS],
    )
    _load_master(warehouse, batch, run, spec)


def load_employees(warehouse: Warehouse, batch: Feeds, run: Run) -> None:
    """Merge employees and termination notices into the employee history.

    Status is computed as of the calendar's end date. A new area name can make any department
    reference resolvable or ambiguous, so all employees are revalidated whenever the areas change.
    """
    areas = read_members(warehouse, trusted.AREAS)

    def build_history(accepted: DataFrame, notices: DataFrame) -> DataFrame:
        history = entities.build_employee_history(
            accepted, notices, warehouse.calendar.end
        )
        return join_version_as_of(history, areas, "id_area_natural", START, "area_sk")

    screen_employees = partial(entities.screen_employees, areas=areas)
    spec = _MasterSpec(
        trusted.EMPLOYEES,
        raw.EMPLOYEES,
        screen_employees,
        build_history,
        [raw.TERMINATION_NOTICES],
    )
    upstream = UpstreamChanges(
        warehouse, trusted.EMPLOYEES, [trusted.AREAS], as_of=warehouse.calendar.end
    )
    _load_master(warehouse, batch, run, spec, upstream)


def select_natural_ids(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Select the natural id of each delivery."""
    return deliveries.select(value_of(feed.id_field).alias(feed.natural_id))


def read_deliveries(
    warehouse: Warehouse, batch: Feeds, feed: Feed, ids: DataFrame | None
) -> DataFrame:
    """Union the batch with the journal's deliveries for ``ids``, or the whole journal if None.

    Withdrawn deliveries are excluded. After a restart the batch is also in the journal, but the
    duplicates affect neither history building nor latest-row selection.
    """
    journal = JOURNAL[feed]
    id_field = feed.id_field
    deliveries = batch[feed]
    if warehouse.exists(journal):
        if ids is None:
            journal_rows = warehouse.read(journal)
        elif id_field.type == "bigint":
            numeric_ids = ids.select(
                ids[0].try_cast(id_field.type).alias(id_field.name)
            )
            journal_rows = rows_with(warehouse, journal, numeric_ids)
        else:
            journal_with_id = warehouse.read(journal).withColumn(
                "_id", value_of(id_field)
            )
            journal_rows = semi_join(journal_with_id, ids.toDF("_id")).drop("_id")
        deliveries = journal_rows.unionByName(deliveries)
    return deliveries.where(~is_withdrawn(warehouse))


def draft_journal(warehouse: Warehouse, batch: Feeds, feed: Feed) -> Draft:
    """Stage new deliveries in the journal. A large initial batch is written without a shuffle."""
    table, deliveries = JOURNAL[feed], batch[feed]
    if not warehouse.exists(table) and warehouse.layout.fills_buckets(
        deliveries, table
    ):
        return warehouse.stage(table, deliveries, clustered=True)
    return append_new(warehouse, table, deliveries, "ingestion_id")


def _load_master(
    warehouse: Warehouse,
    batch: Feeds,
    run: Run,
    spec: _MasterSpec,
    upstream: UpstreamChanges | None = None,
) -> None:
    feeds = [spec.feed, *spec.side_feeds]
    batch_feeds = [feed for feed in feeds if feed in batch]
    full_refresh = not warehouse.exists(spec.table) or bool(
        upstream and not upstream.unchanged
    )
    notes = upstream.notes if upstream else {}
    if not (full_refresh or batch_feeds):
        return
    if not (
        batch_feeds
        or warehouse.exists(spec.table)
        or warehouse.exists(JOURNAL[spec.feed])
    ):
        empty_draft = create(
            warehouse, spec.table, empty_dataframe(warehouse.spark, spec.table), run
        )
        warehouse.publish(empty_draft.amend(notes=notes))
        return

    ids = (
        None
        if full_refresh
        else union_by_name(
            select_natural_ids(batch[f], f) for f in batch_feeds
        ).distinct()
    )

    def stage_history() -> Draft:
        main_df, *side_dfs = (
            read_deliveries(warehouse, batch, feed, ids) for feed in feeds
        )
        history = spec.build(spec.screen(main_df).accepted(), *side_dfs)
        existing = None if full_refresh else stored_rows(warehouse, spec.table, ids)
        return merge(warehouse, spec.table, history, run, existing).amend(notes=notes)

    def stage_quarantine() -> Draft:
        journal = JOURNAL[spec.feed]
        deliveries = batch[spec.feed]
        if full_refresh and warehouse.exists(journal):
            new_deliveries = filter_new_rows(
                warehouse, journal, deliveries, "ingestion_id"
            )
            deliveries = warehouse.read(journal).unionByName(new_deliveries)
        # Revalidating the journal must not increment the duplicate counts.
        quarantine_run = replace(run, disjoint=run.disjoint and not full_refresh)
        rejected = spec.screen(deliveries.where(~is_withdrawn(warehouse))).rejected()
        return quarantine(warehouse, spec.feed, deliveries, rejected, quarantine_run)

    journal_tasks = (
        partial(draft_journal, warehouse, batch, feed) for feed in batch_feeds
    )
    warehouse.publish(
        *run_concurrently(
            warehouse.spark, *journal_tasks, stage_quarantine, stage_history
        )
    )
