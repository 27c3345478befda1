"""The command line: ``python -m lastro --root <warehouse> <command>``."""

import argparse
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from lastro.folders import materialize
from lastro.jobs.transfers import pull_from_database
from lastro.model import raw
from lastro.model.run import Calendar, Run
from lastro.operators.shaping import union_by_name
from lastro.plans.compaction import GROWING_TABLES, SMALL_FILE_BYTES, compact_tables
from lastro.plans.increments import (
    load_landed_files,
    load_new_deliveries,
    withdraw_loads,
)
from lastro.plans.ingestion import (
    LANDED_FILES,
    WAITING_FILES,
    ingest_files,
    load_raw,
    raw_layer,
)
from lastro.plans.ledger import Ledger, StoredLedger
from lastro.plans.publishing import publish_star
from lastro.plans.resizing import split_buckets
from lastro.plans.revisions import LATEST_FIGURES, REVISIONS, record_revisions
from lastro.plans.star import set_holidays
from lastro.plans.totals import layer_totals, refined_totals
from lastro.plans.tracing import trace_entries
from lastro.plans.views import MONTHLY_RESULT, refresh_view
from lastro.plans.withdrawn import Withdrawal, is_withdrawn
from lastro.quality.audit import audit_constraints, find_violating_rows
from lastro.reports import (
    cash,
    forecast,
    groups,
    matching,
    open_items,
    partners,
    results,
)
from lastro.reports.release import release_credit_history
from lastro.risk.workflows import exported_scores, scoring_stages
from lastro.session import create_session
from lastro.sources.catalog import DECLARED_TABLES, SqlCatalog
from lastro.sources.database import Database
from lastro.sources.envelopes import write_envelopes
from lastro.sources.exports import FORMATS, export
from lastro.sources.feeds import Feeds, loaded_between
from lastro.sources.landing import describe_folder, read_landing
from lastro.sources.layout import Layout
from lastro.sources.warehouse import Warehouse
from lastro.streaming.links import RECEIPT_LINKS, SEEN_ENTRIES
from lastro.streaming.monitor import COUNTED_DELIVERIES

ENVELOPES_SOURCE = "envelopes"
PASSWORD_ENV_VAR = "LASTRO_DATABASE_PASSWORD"
SECRET_ENV_VAR = "LASTRO_RELEASE_SECRET"
MART_TABLES = (MONTHLY_RESULT.table, REVISIONS, LATEST_FIGURES.table)
TABLES_BY_NAME = {table.full_name: table for table in DECLARED_TABLES}

REPORTS: dict[str, Callable[[Ledger], DataFrame]] = {
    report.__name__: report
    for report in (
        results.star_transactions,
        results.convert_currency,
        results.result_by_period,
        results.result_by_account,
        results.result_by_dimensions,
        results.accrual_vs_cash,
        results.payment_status_mix,
        results.employee_area_totals,
        results.calendar_activity,
        Ledger.cash_movements,
        cash.daily_flows,
        cash.period_balances,
        cash.revalue_balances,
        cash.duplicate_payments,
        cash.settlement_days,
        open_items.reconcile_settlements,
        open_items.month_end_aging,
        open_items.credit_loss_provision,
        open_items.vintage_collections,
        forecast.forecast_cash_flow,
        matching.match_unlinked_settlements,
        partners.member_history,
        partners.totals_by_rating,
        partners.top_partners,
        partners.partner_statement,
        partners.rating_migration,
        groups.partner_identity_groups,
        groups.group_exposure,
    )
}


def ingest(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Append the new JSON files of a landing folder to the raw layer."""
    spark = warehouse.spark
    run = _run_from_options(options)
    manifest = describe_folder(spark, options.folder, options.system)
    take = load_landed_files if options.load else ingest_files
    take(warehouse, read_landing(spark, options.folder, manifest), run)
    handled = warehouse.read(LANDED_FILES).where(f"etl_batch_id = '{run.batch_id}'")
    files = union_by_name([handled, warehouse.read(WAITING_FILES)])
    return files.select("caminho", "tabela", "status", "n_records")


def pull(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Append the new rows of a database's tables raw_<name> to the raw layer."""
    return (
        pull_from_database(warehouse, _database_from_options(options))
        .groupBy("tabela")
        .count()
    )


def load(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Take new raw deliveries, whatever their load time, through the trusted and refined layers."""
    run = _run_from_options(options)
    if options.calendar:
        warehouse = Warehouse(
            warehouse.spark, options.root, calendar=Calendar(*options.calendar)
        )
    if options.input:
        feeds = Feeds.from_folder(warehouse.spark, options.input)
        load_raw(warehouse, feeds.where(loaded_between(None, options.until)), run)
        if raw.HOLIDAYS in feeds:
            set_holidays(warehouse, feeds[raw.HOLIDAYS], run)
    load_new_deliveries(warehouse, run)
    return refined_totals(warehouse)


def withdraw(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Take a source system's loads of some days back out, as if they had never arrived."""
    before = layer_totals(warehouse, "before")
    withdraw_loads(
        warehouse,
        Withdrawal(options.system, *options.between),
        _run_from_options(options),
    )
    return before.join(layer_totals(warehouse, "after"), "tabela")


def trace(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Show every delivery of some entries and of their settlements, and what became of it."""
    return trace_entries(warehouse, options.ids).orderBy(
        "id_transacao_natural", "ingestion_ts"
    )


def refresh(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Bring the stored monthly result up to date from the fact's changes."""
    return refresh_view(warehouse, MONTHLY_RESULT, _run_from_options(options))


def revisions(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Record how the raw ledger's load days up to a complete one revised each month's result."""
    feeds = raw_layer(warehouse).where(~is_withdrawn(warehouse))
    record_revisions(warehouse, feeds, _run_from_options(options), options.through)
    return warehouse.read(REVISIONS).orderBy("load_day", ascending=False)


def release(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Export all receivables for outsiders, under pseudonyms and without rare partner profiles."""
    ledger = StoredLedger(warehouse)
    secret = os.environ.get(SECRET_ENV_VAR)
    return release_credit_history(ledger, secret, options.folder, options.least)


def split(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Store the masters or the ledger in more buckets. No row changes."""
    return split_buckets(warehouse, options.masters, options.ledger)


def publish(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Replace the star schema in a relational database."""
    return publish_star(warehouse, _database_from_options(options))


def report(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run a report on the stored warehouse."""
    days = options.between and Calendar(*options.between)
    return REPORTS[options.name](StoredLedger(warehouse, days))


def sql(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run a query on the databases raw, trusted, refined and marts."""
    SqlCatalog(warehouse).register(
        *DECLARED_TABLES, *filter(warehouse.exists, MART_TABLES)
    )
    return warehouse.spark.sql(options.query)


def risk(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Train the credit-risk model at a cutoff and export every customer's current score."""
    for stage in scoring_stages(warehouse, options.cutoff).values():
        stage()
    return exported_scores(warehouse)


def audit(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """List the broken rules, or a table's offending rows, and exit with 1 if there are any."""
    if options.table:
        return materialize(
            find_violating_rows(warehouse, TABLES_BY_NAME[options.table])
        )
    return materialize(audit_constraints(warehouse).where("n_violations > 0"))


def compact(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Merge the small files that loads and streams have left in each partition. No row changes."""
    tables = (*GROWING_TABLES, COUNTED_DELIVERIES, SEEN_ENTRIES, RECEIPT_LINKS)
    return compact_tables(warehouse, tables, options.small_bytes)


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    spark = create_session(options.master)
    layout = Layout(options.period_months, options.buckets, options.join_buckets)
    warehouse = Warehouse(spark, options.root, layout)
    result = options.command(warehouse, options)
    if options.output is None:
        result.show(options.rows, truncate=False)
    elif options.format == ENVELOPES_SOURCE:
        title = getattr(options, "query", None) or options.command.__name__
        print(write_envelopes(result, title, options.output))
    else:
        print(export(result, options.output, options.format))
    return int(options.command is audit and not result.isEmpty())


def _run_from_options(options: argparse.Namespace) -> Run:
    return Run(options.batch_id) if options.batch_id else Run()


def _database_from_options(options: argparse.Namespace) -> Database:
    return Database(options.url, options.user, os.environ.get(PASSWORD_ENV_VAR))


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lastro", description="A finance warehouse on Spark."
    )
    parser.add_argument("--root", required=True, help="the warehouse's folder")
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--batch-id", help="UUID to stamp on changed rows; by default a new one"
    )
    parser.add_argument(
        "--period-months",
        type=int,
        default=1,
        help="months per folder in a new warehouse",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        default=Layout.buckets,
        help="folders per master in a new warehouse",
    )
    parser.add_argument(
        "--join-buckets",
        type=int,
        default=Layout.join_buckets,
        help="files per new ledger period",
    )
    commands = parser.add_subparsers(required=True)

    def command(function: Callable) -> argparse.ArgumentParser:
        own = commands.add_parser(function.__name__, help=function.__doc__)
        own.set_defaults(command=function)
        own.add_argument(
            "--output", help="export the result to this folder instead of showing it"
        )
        own.add_argument(
            "--format", choices=[*FORMATS, ENVELOPES_SOURCE], default="csv"
        )
        own.add_argument("--rows", type=int, default=40, help="how many rows to show")
        return own

    own = command(ingest)
    own.add_argument("folder")
    own.add_argument(
        "--system", required=True, help="the sender, for records that name none"
    )
    own.add_argument(
        "--load", action="store_true", help="go on through the other two layers"
    )
    for own in map(command, (pull, publish)):
        own.add_argument("url", help="a JDBC address that every executor can reach")
        own.add_argument(
            "--user", help=f"the password is taken from {PASSWORD_ENV_VAR}"
        )
    own = command(load)
    own.add_argument(
        "--input", help="a folder of raw tables whose new deliveries to add first"
    )
    own.add_argument(
        "--until", type=_moment, help="the last load time to take from --input"
    )
    own.add_argument(
        "--calendar", type=date.fromisoformat, nargs=2, metavar=("START", "END")
    )
    own = command(withdraw)
    own.add_argument("system")
    own.add_argument(
        "between", type=date.fromisoformat, nargs=2, help="first and last load day"
    )
    command(trace).add_argument("ids", nargs="+")
    command(refresh)
    command(revisions).add_argument("through", type=date.fromisoformat)
    own = command(release)
    own.add_argument(
        "folder", help=f"the pseudonyms' secret is taken from {SECRET_ENV_VAR}"
    )
    own.add_argument(
        "--least", type=int, default=5, help="partners that must share a profile"
    )
    own = command(split)
    own.add_argument("--masters", type=int, help="the new number of folders per master")
    own.add_argument(
        "--ledger", type=int, help="the new number of files per ledger period"
    )
    own = command(report)
    own.add_argument("name", choices=REPORTS)
    own.add_argument(
        "--between", type=date.fromisoformat, nargs=2, metavar=("START", "END")
    )
    command(sql).add_argument("query")
    command(risk).add_argument("cutoff", type=date.fromisoformat)
    command(audit).add_argument("--table", choices=TABLES_BY_NAME)
    command(compact).add_argument(
        "--small-bytes",
        type=int,
        default=SMALL_FILE_BYTES,
        help="files of this size or more stay",
    )
    return parser
