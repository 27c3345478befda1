"""Orchestrate the warehouse layers: load parents before children, independent tables concurrently."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from functools import partial

from lastro.model import raw, trusted
from lastro.model.run import Run
from lastro.model.sides import SETTLEMENT_SIDES, SettlementSide
from lastro.plans import entries, masters, star
from lastro.plans.quarantine import count_rules
from lastro.session import run_concurrently, side_jobs
from lastro.sources.feeds import Feeds
from lastro.sources.warehouse import Warehouse


def load_areas_and_employees(warehouse: Warehouse, batch: Feeds, run: Run) -> None:
    masters.load_areas(warehouse, batch, run)
    masters.load_employees(warehouse, batch, run)


def load_masters(warehouse: Warehouse, batch: Feeds, run: Run) -> None:
    """Load currencies, areas, employees, accounts and partners."""
    _load_other_masters(warehouse, batch, run, load_areas_and_employees)


def _load_other_masters(
    warehouse: Warehouse, batch: Feeds, run: Run, extra_loader: Callable
):
    """Load currencies, accounts and partners concurrently with ``extra_loader``; return its result."""
    loaders = (
        extra_loader,
        masters.load_currencies,
        masters.load_categories,
        masters.load_partners,
    )
    jobs = (partial(loader, warehouse, batch, run) for loader in loaders)
    return run_concurrently(warehouse.spark, *jobs)[0]


def load_trusted(
    warehouse: Warehouse,
    batch: Feeds,
    run: Run,
    sides: Sequence[SettlementSide] = SETTLEMENT_SIDES,
) -> None:
    """Validate a batch of raw records and merge it into the trusted layer.

    Each table is published atomically and merges are idempotent, so an interrupted load can be
    completed by rerunning it.
    """
    with side_jobs(warehouse.spark) as submit:

        def load_areas_and_submit_employees(*args) -> Future:
            masters.load_areas(*args)
            return submit(partial(masters.load_employees, *args))

        employees_future = _load_other_masters(
            warehouse, batch, run, load_areas_and_submit_employees
        )
        entries.load_transactions(warehouse, batch, run, employees_future.result)
    load_side = partial(entries.load_settlements, warehouse, batch, run)
    run_concurrently(warehouse.spark, *(partial(load_side, side) for side in sides))
    count_rules(warehouse)


def load_dimensions(warehouse: Warehouse, run: Run) -> None:
    """Publish the calendar and the five master tables as dimensions."""
    publish = partial(star.load_dimension, warehouse, run)

    def publish_areas_and_employees() -> None:
        publish(trusted.AREAS)
        publish(trusted.EMPLOYEES)

    independent_masters = (trusted.CURRENCIES, trusted.CATEGORIES, trusted.PARTNERS)
    run_concurrently(
        warehouse.spark,
        publish_areas_and_employees,
        partial(star.load_calendar, warehouse, run),
        *(partial(publish, master) for master in independent_masters),
    )


def load_refined(warehouse: Warehouse, run: Run) -> None:
    """Refresh the star schema from the trusted layer, with balances through the calendar's end."""
    load_dimensions(warehouse, run)
    star.load_transaction_fact(warehouse, run)
    load_side = partial(star.load_settlement_fact, warehouse, run)
    run_concurrently(
        warehouse.spark, *(partial(load_side, side) for side in SETTLEMENT_SIDES)
    )
    star.load_balances(warehouse, run)


def load_facts_in_steps(
    warehouse: Warehouse,
    batch: Feeds,
    run: Run,
    sides: Sequence[SettlementSide] = SETTLEMENT_SIDES,
) -> Iterator[Sequence[raw.Feed]]:
    """Load a batch through to the transaction and settlement facts, yielding each step's consumed feeds.

    The layers are pipelined: a table is published to the star schema while its child tables load.
    """
    spark = warehouse.spark
    load_masters(warehouse, batch, run)
    yield raw.MASTER_FEEDS
    run_concurrently(
        spark,
        partial(entries.load_transactions, warehouse, batch, run),
        partial(load_dimensions, warehouse, run),
    )
    yield raw.TRANSACTIONS, raw.BOOKKEEPING
    run_concurrently(
        spark,
        *(
            partial(entries.load_settlements, warehouse, batch, run, side)
            for side in sides
        ),
        partial(star.load_transaction_fact, warehouse, run),
    )
    yield [side.feed for side in sides]
    run_concurrently(
        spark,
        *(partial(star.load_settlement_fact, warehouse, run, side) for side in sides),
        partial(count_rules, warehouse),
    )


def load_through_facts(
    warehouse: Warehouse,
    batch: Feeds,
    run: Run,
    sides: Sequence[SettlementSide] = SETTLEMENT_SIDES,
) -> None:
    """Run ``load_facts_in_steps`` to completion."""
    for _ in load_facts_in_steps(warehouse, batch, run, sides):
        pass


def load_both_layers(warehouse: Warehouse, batch: Feeds, run: Run) -> None:
    """Load both layers. Equivalent to ``load_trusted`` followed by ``load_refined``, but faster."""
    load_through_facts(warehouse, batch, run)
    star.load_balances(warehouse, run)
