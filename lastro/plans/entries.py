"""Load ledger entries and their settlements into the trusted layer.

Each stored row keeps its ingestion metadata, so a batch is merged by deduplicating stored and
incoming records together and keeping the latest per id. Loads are therefore idempotent, and
batches may arrive in any order.

Descriptions make up most of the ledger's size and no rule depends on them. Rows are therefore
validated, deduplicated and assigned keys without them, and the text is joined back at the end.

A bulk batch is not shuffled to join a large parent table, in particular because a high-volume
partner would skew that join. It is validated against the few ids missing from the parent, and keys
are looked up only for the deduplicated ids.

Stored and quarantined rows are looked up by their own id or by a parent's, so the cost of a batch
scales with the ids it references.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.folders import Scratch
from lastro.functions.text import clean_description, fold
from lastro.functions.values import value_of
from lastro.model import raw, trusted
from lastro.model.raw import Feed
from lastro.model.run import Run
from lastro.model.sides import SettlementSide
from lastro.model.support import JOURNAL, QUARANTINE
from lastro.model.table import PLACEHOLDER_ID, PLACEHOLDER_KEY, Table
from lastro.operators.changes import ACTION, DELETED, SIGN
from lastro.operators.deliveries import latest
from lastro.operators.history import END, START, join_version_as_of
from lastro.operators.joins import (
    semi_join,
    find_missing_keys,
    lookup,
    lookup_in_place,
    flag_matches_by_exclusion,
    prefilter_by_keys,
)
from lastro.operators.screening import Screening
from lastro.operators.shaping import explode_variants, union_by_name
from lastro.plans import entities
from lastro.plans.entities import ENTRY_PARENTS, TRANSACTION_ID
from lastro.plans.masters import read_deliveries, draft_journal, select_natural_ids
from lastro.plans.merging import (
    UpstreamChanges,
    join_surrogate_keys,
    merge,
    stored_rows,
    assign_surrogate_keys,
    drop_placeholder,
)
from lastro.plans.quarantine import (
    prefilter_quarantined,
    quarantine,
    find_retry_candidates,
)
from lastro.plans.searching import KeyLookup, filter_by_ids, rows_with
from lastro.plans.withdrawn import is_withdrawn, list_withdrawals
from lastro.session import run_concurrently
from lastro.sources.feeds import Feeds
from lastro.sources.warehouse import Warehouse

# The entry column that references each master table's natural id.
_NATURAL_ID_BY_MASTER = {
    trusted.AREAS: "id_area_natural",
    trusted.CATEGORIES: "id_categoria_natural",
    trusted.PARTNERS: "id_parceiro_natural",
    trusted.EMPLOYEES: "funcionario_informado",
    trusted.CURRENCIES: "moeda_informada",
}
_ENTRY_QUARANTINE = QUARANTINE[raw.TRANSACTIONS]
_INHERITED_COLUMNS = ("transacao_sk", "moeda_sk", "codigo_iso")


def load_transactions(
    warehouse: Warehouse,
    batch: Feeds,
    run: Run,
    await_employees: Callable = lambda: None,
) -> None:
    """Upsert a batch of entries and bookkeeping details, and propagate master data changes.

    Foreign keys of stored entries are updated when a late-arriving master change puts their date
    in a different version. Quarantined entries are revalidated once a master record they reference
    arrives. No entry is rejected because of its employee, so employees may still be loading until
    ``await_employees`` returns.
    """
    _TransactionLoader(warehouse, batch, run).execute(await_employees)


def load_settlements(
    warehouse: Warehouse, batch: Feeds, run: Run, side: SettlementSide
) -> None:
    """Upsert a batch of payments or receipts, and retry quarantined ones whose entry has arrived."""
    _SettlementLoader(warehouse, batch, run, side).execute()


@dataclass(frozen=True)
class _ValidationResult:
    """The result of validating and deduplicating the input records in ``judged``.

    ``winners`` holds the latest record per id, and ``stored`` the existing rows they replace.
    """

    judged: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    winners: DataFrame
    stored: DataFrame


class _BaseLoader(ABC):
    """Load steps shared by entries and settlements. Subclasses define the tables and the rules."""

    feed: Feed
    table: Table
    # Feeds that enrich a row. They are journaled because they may arrive before the row does.
    side_feeds: Sequence[Feed] = ()
    # Tables that stored rows reference, and tables whose changes trigger quarantine retries.
    parents: Sequence[Table]
    awaited_parents: Sequence[Table]

    def __init__(self, warehouse: Warehouse, batch: Feeds, run: Run):
        self.warehouse = warehouse
        self.batch = batch
        self.run = run
        self.is_increment = warehouse.exists(self.table)
        self.awaited = UpstreamChanges(
            warehouse, QUARANTINE[self.feed], self.awaited_parents
        )
        self.is_withdrawn = is_withdrawn(warehouse)
        self.is_bulk = False

    @cached_property
    def upstream(self) -> UpstreamChanges:
        return UpstreamChanges(self.warehouse, self.table, self.parents)

    @abstractmethod
    def arrivals(self) -> list[DataFrame]:
        """Return the changed natural ids, one DataFrame per parent entity that has changes."""

    @abstractmethod
    def screen(self, deliveries: DataFrame, scratch: Scratch) -> Screening:
        """Validate raw records and add their foreign keys, except those that ``link`` resolves."""

    @abstractmethod
    def link(self, incoming: DataFrame) -> DataFrame:
        """Return the ids of a bulk batch's accepted records with the key of their large parent."""

    @abstractmethod
    def tidy(self, accepted: DataFrame) -> DataFrame:
        """Normalize accepted records to the format stored in the target table."""

    @abstractmethod
    def outdated(self) -> list[DataFrame]:
        """Return the ids of stored rows that are stale even without a new incoming record."""

    @abstractmethod
    def relink(self, stored: DataFrame) -> DataFrame:
        """Refresh the foreign keys of stored rows, setting null where the parent was deleted."""

    def narrow(self, deliveries: DataFrame) -> DataFrame:
        """Null out the large columns, which ``finish`` restores."""
        return deliveries

    def complete(
        self, latest_df: DataFrame, ids: DataFrame | None, scratch: Scratch
    ) -> DataFrame:
        """Add the remaining keys and details. ``ids`` covers all rows, or is None on initial load."""
        return latest_df

    @abstractmethod
    def finish(self, result: _ValidationResult) -> tuple[DataFrame, DataFrame]:
        """Return the final rows for the target table and the rejected rows for the quarantine."""

    def execute(self, await_parents: Callable[[], object] = lambda: None) -> None:
        warehouse, batch = self.warehouse, self.batch
        detail_feeds = [feed for feed in self.side_feeds if feed in batch]
        if not detail_feeds and self.feed not in batch:
            await_parents()
            if self.upstream.unchanged and self.awaited.unchanged:
                return

        with Scratch(warehouse.spark) as scratch:
            (input_df, accepted, rejected), stale_ids, *journals = run_concurrently(
                warehouse.spark,
                partial(self._judge, scratch),
                partial(self._find_outdated, scratch, await_parents),
                *(
                    partial(draft_journal, warehouse, batch, feed)
                    for feed in detail_feeds
                ),
            )
            latest_df, stored = self._compete(self.tidy(accepted), stale_ids, scratch)
            output_df, rejected = self.finish(
                _ValidationResult(input_df, accepted, rejected, latest_df, stored)
            )
            if self.is_bulk:
                input_df = prefilter_quarantined(warehouse, self.feed, input_df)
            table_draft, quarantine_draft = run_concurrently(
                warehouse.spark,
                partial(merge, warehouse, self.table, output_df, self.run, stored),
                partial(quarantine, warehouse, self.feed, input_df, rejected, self.run),
            )
        # Order matters: a record leaves the quarantine only after it is committed to the table.
        warehouse.publish(
            *journals,
            table_draft.amend(notes=self.upstream.notes),
            quarantine_draft.amend(notes=self.awaited.notes),
        )

    def _judge(self, scratch: Scratch) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Validate the batch and retries; return input, latest accepted per id and rejected rows."""
        input_df = self.batch[self.feed]
        if self.warehouse.exists(QUARANTINE[self.feed]) and (
            changed_parent_ids := self.arrivals()
        ):
            retry_df = find_retry_candidates(
                self.warehouse, self.feed, changed_parent_ids
            )
            input_df = union_by_name([input_df, scratch.keep(retry_df)])
        self.is_bulk = input_df.count() > self.warehouse.layout.batch_rows
        screening = self.screen(
            self.narrow(input_df.where(~self.is_withdrawn)), scratch
        )
        # Skip bucketing on incremental loads: deduplicating against stored rows shuffles anyway.
        return input_df, *screening.sort_out(
            scratch, self.is_bulk and not self.is_increment
        )

    def _find_outdated(
        self, scratch: Scratch, await_parents: Callable
    ) -> list[DataFrame]:
        await_parents()
        stale_ids = self.outdated() if self.is_increment else []
        if list_withdrawals(self.warehouse):
            stale_ids.append(
                select_natural_ids(
                    self.batch[self.feed].where(self.is_withdrawn), self.feed
                )
            )
        return [scratch.keep(union_by_name(stale_ids).distinct())] if stale_ids else []

    def _compete(
        self, incoming: DataFrame, stale_ids: list[DataFrame], scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Return the latest record (stored or incoming) and the stored row for each affected id."""
        warehouse = self.warehouse
        table = self.table
        natural_id = self.table.natural_id
        ids = union_by_name([incoming.select(natural_id), *stale_ids])
        stored = stored_rows(warehouse, table, ids)
        incoming_keys = (
            self.link(incoming) if self.is_bulk else incoming.select(natural_id)
        )
        if self.is_increment:
            # Materialize these rows so that the steps reading them don't each repeat the lookup.
            stored = scratch.keep(stored)
            # A withdrawn or orphaned stored row contributes only its surrogate key.
            is_orphan = " OR ".join(
                f"{fk.name} IS NULL" for fk in table.foreign_keys if fk.required
            )
            effective_ts = F.when(
                ~self.is_withdrawn & ~F.expr(is_orphan), F.col("ingestion_ts")
            )
            relinked = self.relink(stored).withColumn("ingestion_ts", effective_ts)
            columns = list(dict.fromkeys([*incoming.columns, *incoming_keys.columns]))
            candidates = union_by_name(
                [incoming, relinked.selectExpr(*columns, table.key)]
            )
            existing_key = F.max(table.key).alias(table.key)
            deduplicated = latest(
                candidates, [natural_id], existing_key, columns=columns
            )
            latest_df = self.complete(
                deduplicated.where("ingestion_ts IS NOT NULL"), ids, scratch
            )
        else:
            latest_df = self.complete(incoming, None, scratch)
        if self.is_increment or self.side_feeds or self.is_bulk:
            # These rows are partitioned by id anyway, to deduplicate or to join details or parent keys.
            return (
                join_surrogate_keys(warehouse, table, latest_df, incoming_keys),
                stored,
            )
        return assign_surrogate_keys(warehouse, table, latest_df), stored


class _TransactionLoader(_BaseLoader):
    feed, table = raw.TRANSACTIONS, trusted.TRANSACTIONS
    side_feeds = (raw.BOOKKEEPING,)
    parents = trusted.MASTERS
    awaited_parents = tuple(ENTRY_PARENTS.values())

    def arrivals(self) -> list[DataFrame]:
        return [
            changes.select(master.natural_id)
            for master in self.awaited_parents
            if (changes := self.awaited.changes(master)) is not None
        ]

    def screen(self, deliveries: DataFrame, scratch: Scratch) -> Screening:
        def join_master(df: DataFrame, master: Table) -> tuple[DataFrame, str]:
            [field] = (f for f in self.feed.payload if f.read_name == master.natural_id)
            referenced_ids = deliveries.select(value_of(field).alias(master.natural_id))
            if self.is_bulk and master is trusted.PARTNERS:
                known_ids = self._versions(master, referenced_ids).select(
                    master.natural_id
                )
                missing_ids = scratch.keep(find_missing_keys(known_ids, referenced_ids))
                return (
                    flag_matches_by_exclusion(
                        df, master.natural_id, missing_ids, "has_partner"
                    ),
                    "has_partner",
                )
            return self._point(df, master, referenced_ids), f"{master.key} IS NOT NULL"

        return entities.screen_transactions(deliveries, join_master)

    def link(self, incoming: DataFrame) -> DataFrame:
        master = trusted.PARTNERS
        join_keys = incoming.select(TRANSACTION_ID, master.natural_id, "data_transacao")
        resolved = self._point(join_keys, master, incoming.select(master.natural_id))
        return resolved.select(TRANSACTION_ID, master.key)

    def tidy(self, accepted: DataFrame) -> DataFrame:
        return entities.normalize_entries(accepted.drop("descricao", "has_partner"))

    def narrow(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.withColumn("descricao", F.lit(None).cast("string"))

    def finish(self, result: _ValidationResult) -> tuple[DataFrame, DataFrame]:
        """Restore descriptions on the latest and rejected rows. Retained stored rows keep theirs.

        The latest rows are already partitioned by id, so descriptions are grouped by id too and
        each row picks the one from its source record. A 64-bit lineage hash identifies that record
        within an entry, at a fraction of the size of the lineage columns.
        """
        entry_id = value_of(self.feed.id_field)
        lineage_hash = F.xxhash64("ingestion_id", "ingestion_ts")
        delivery_key = F.struct(
            "ingestion_id", "ingestion_ts", entry_id.alias("id")
        ).alias("delivery")

        def prefilter_input(target_df: DataFrame) -> DataFrame:
            """Filter out superseded records before their descriptions are shuffled."""
            return prefilter_by_keys(
                result.judged, F.col("ingestion_id"), target_df.select("ingestion_id")
            )[0]

        descriptions = (
            prefilter_input(result.accepted)
            .groupBy(entry_id.alias(TRANSACTION_ID))
            .agg(
                F.collect_set(
                    F.struct(lineage_hash.alias("lineage"), "descricao")
                ).alias("sent")
            )
        )
        matching_description = F.array_max(
            F.filter("sent", lambda x: x["lineage"] == lineage_hash)
        )
        stored_descriptions = result.stored.select(TRANSACTION_ID, "descricao_limpa")
        cleaned_description = F.when(
            F.isnotnull("sent"), clean_description("sent.descricao")
        )
        latest_df = (
            result.winners.join(stored_descriptions, TRANSACTION_ID, "left")
            .join(descriptions, TRANSACTION_ID, "left")
            .withColumn("sent", matching_description)
            .withColumn(
                "descricao_limpa", F.coalesce(cleaned_description, "descricao_limpa")
            )
        )
        raw_description = F.max(F.struct("descricao")).alias("sent")
        rejected_descriptions = (
            prefilter_input(result.rejected).groupBy(delivery_key).agg(raw_description)
        )
        rejected = result.rejected.select("*", delivery_key).join(
            rejected_descriptions, "delivery", "left"
        )
        return latest_df, rejected.withColumn("descricao", F.col("sent.descricao"))

    def outdated(self) -> list[DataFrame]:
        """Return the ids of entries with new bookkeeping details or a stale master version key."""
        stale_ids = self._moved_by(
            list(filter(self.upstream.has_changed, _NATURAL_ID_BY_MASTER))
        )
        if raw.BOOKKEEPING in self.batch:
            stale_ids.append(
                select_natural_ids(self.batch[raw.BOOKKEEPING], raw.BOOKKEEPING)
            )
        return stale_ids

    def _moved_by(self, masters: list[Table]) -> list[DataFrame]:
        """Return the ids of entries made stale by master changes, reading only affected periods.

        Nearly every row group contains every area and account, so filtering on those prunes
        nothing. That scan is therefore shared by all masters whose changes start no earlier. The
        remaining masters use a lookup by id.
        """
        changed = {
            master: _find_changed_members(self.upstream, master) for master in masters
        }
        min_date_jobs = (
            members.agg(F.min("day")).first for members in changed.values()
        )
        start_dates = dict(
            zip(
                changed,
                (
                    day
                    for (day,) in run_concurrently(self.warehouse.spark, *min_date_jobs)
                ),
            )
        )
        ids_by_master = {
            m: changed[m].select(m.natural_id).toDF(_NATURAL_ID_BY_MASTER[m])
            for m in masters
            if start_dates[m]
        }
        read_entries_since = partial(self.warehouse.read_around, self.table, end=None)
        stale_ids = []
        if scan_dates := [
            start_dates[m]
            for m in (trusted.AREAS, trusted.CATEGORIES)
            if m in ids_by_master
        ]:
            shared_scan_ids = {
                m: ids_by_master.pop(m)
                for m in list(ids_by_master)
                if start_dates[m] >= min(scan_dates)
            }
            stale_ids.append(
                self._pointing_elsewhere(
                    read_entries_since(min(scan_dates)), shared_scan_ids
                )
            )
        for master, ids in ids_by_master.items():
            entries = filter_by_ids(read_entries_since(start_dates[master]), ids)
            stale_ids.append(self._pointing_elsewhere(entries, {master: ids}))
        return stale_ids

    def _pointing_elsewhere(
        self, entries: DataFrame, ids_by_master: Mapping[Table, DataFrame]
    ) -> DataFrame:
        """Return the ids of entries whose date now falls in a different version of a given member."""

        def qualify_id(master: Table, column: str) -> Column:
            return F.concat(F.lit(f"{master.name}/"), column).alias("member")

        changed_members = union_by_name(
            ids.select(qualify_id(m, _NATURAL_ID_BY_MASTER[m]))
            for m, ids in ids_by_master.items()
        )
        foreign_keys = explode_variants(
            {"member": qualify_id(m, _NATURAL_ID_BY_MASTER[m]), "old": F.col(m.key)}
            for m in ids_by_master
        )
        histories = union_by_name(
            self._versions(m, ids).select(
                qualify_id(m, m.natural_id),
                F.col(m.key).alias("key"),
                START,
                END,
                "is_first",
            )
            for m, ids in ids_by_master.items()
        )
        affected = semi_join(
            entries.select(TRANSACTION_ID, "data_transacao", foreign_keys),
            changed_members,
        )
        resolved = join_version_as_of(
            affected, histories, "member", "data_transacao", "key"
        )
        return resolved.where(f"NOT nullif(old, {PLACEHOLDER_KEY}) <=> key").select(
            TRANSACTION_ID
        )

    def relink(self, stored: DataFrame) -> DataFrame:
        df = stored
        for master in filter(self.upstream.has_changed, ENTRY_PARENTS.values()):
            df = self._point(
                df.drop(master.key), master, stored.select(master.natural_id)
            )
        return df

    def complete(
        self, latest_df: DataFrame, ids: DataFrame | None, scratch: Scratch
    ) -> DataFrame:
        """Enrich entries with their optional bookkeeping details, employee and currency."""
        details = read_deliveries(self.warehouse, self.batch, raw.BOOKKEEPING, ids)
        if self.is_increment and self.warehouse.exists(JOURNAL[raw.BOOKKEEPING]):
            # Materialize so that each step of the employee lookup doesn't re-read the journal.
            details = scratch.keep(details)
        employee_ids = details.select(value_of(raw.BOOKKEEPING["id_funcionario_raw"]))

        def add_bookkeeping(entries: DataFrame) -> DataFrame:
            with_details = entities.with_bookkeeping(entries, details)
            return self._point(with_details, trusted.EMPLOYEES, employee_ids)

        employee_paths = (
            path for path, _ in self.warehouse.version(trusted.EMPLOYEES).parts
        )
        if self.warehouse.is_large(trusted.EMPLOYEES, employee_paths):
            # Possibly too large to broadcast: join a narrow projection to avoid shuffling full rows.
            bookkeeping = add_bookkeeping(
                latest_df.select(TRANSACTION_ID, "data_transacao")
            ).drop("data_transacao")
            enriched = latest_df.join(bookkeeping, TRANSACTION_ID, "left")
        else:
            enriched = add_bookkeeping(latest_df)
        resolved = self._point(
            enriched, trusted.CURRENCIES, latest_df.select("moeda_informada")
        )
        employee_id = F.when(
            F.isnotnull("funcionario_sk"), F.col("funcionario_informado")
        )
        return resolved.withColumns(
            {
                "codigo_iso": F.when(F.isnotnull("moeda_sk"), F.col("moeda_informada")),
                "id_funcionario_natural": employee_id.otherwise(PLACEHOLDER_ID),
                "funcionario_sk": F.coalesce("funcionario_sk", F.lit(PLACEHOLDER_KEY)),
            }
        )

    def _point(
        self, entries: DataFrame, master: Table, referenced_ids: DataFrame
    ) -> DataFrame:
        """Add the master's surrogate key as of each entry's date, or null for an unknown id."""
        join_key = _NATURAL_ID_BY_MASTER[master]
        versions = self._versions(master, referenced_ids).withColumnRenamed(
            master.natural_id, join_key
        )
        return join_version_as_of(
            entries, versions, join_key, "data_transacao", master.key
        )

    def _versions(self, master: Table, referenced_ids: DataFrame) -> DataFrame:
        """Read a master's history. Incremental loads filter large masters by the referenced ids."""
        history = self.warehouse.read(master)
        if master.searched_by and self.is_increment:
            history = rows_with(
                self.warehouse, master, referenced_ids.toDF(master.natural_id)
            )
        return drop_placeholder(history, master)


def _find_changed_members(upstream: UpstreamChanges, master: Table) -> DataFrame:
    """Return the members with an added or removed version, and the earliest ``day`` affected.

    An entry is never stored before its area, account and partner exist, so new members of those
    masters cannot affect stored entries and are excluded.
    """
    effective_date = F.expr(f"IF(is_first, DATE '{date.min}', {START}) AS day")
    changed = (
        upstream.signed_changes(master)
        .groupBy(master.natural_id, master.key, effective_date, "is_first")
        .agg(F.sum(SIGN).alias("net"))
        .where("net != 0")
        .groupBy(master.natural_id)
        .agg(
            F.min("day").alias("day"), F.expr("sum(IF(is_first, net, 0)) > 0 AS is_new")
        )
    )
    return changed.where("NOT is_new") if master in ENTRY_PARENTS.values() else changed


class _SettlementLoader(_BaseLoader):
    parents = (trusted.TRANSACTIONS,)
    awaited_parents = (trusted.TRANSACTIONS, _ENTRY_QUARANTINE)

    def __init__(
        self, warehouse: Warehouse, batch: Feeds, run: Run, side: SettlementSide
    ):
        self.side = side
        self.feed = side.feed
        self.table = side.table
        # The entry ids referenced by a bulk batch, with the columns looked up from the ledger.
        self._settled: DataFrame | None = None
        super().__init__(warehouse, batch, run)

    def arrivals(self) -> list[DataFrame]:
        changes = map(self.awaited.changes, self.awaited_parents)
        ids = [df.select(TRANSACTION_ID) for df in changes if df is not None]
        return [union_by_name(ids)] if ids else []

    def screen(self, deliveries: DataFrame, scratch: Scratch) -> Screening:
        entry_ids = entities.with_entry_id(deliveries, self.feed).select(TRANSACTION_ID)
        entry_lookup = KeyLookup(
            self.warehouse, trusted.TRANSACTIONS, entry_ids, self.is_increment
        )
        entries = entry_lookup.candidates().select(TRANSACTION_ID, *_INHERITED_COLUMNS)

        def join_parents(df: DataFrame, parents: DataFrame, on: str) -> DataFrame:
            if not self.is_bulk:
                return lookup_in_place(df, parents, on, entry_ids)
            # Joining within the ledger's buckets would make a few tasks read all of the batch's ids.
            self._settled = scratch.keep(lookup(entry_ids.distinct(), parents, on))
            missing_ids = scratch.keep(
                self._settled.where("has_transaction IS NULL").select(on)
            )
            return flag_matches_by_exclusion(df, on, missing_ids, "has_transaction")

        return entities.screen_settlements(deliveries, self.side, entries, join_parents)

    def link(self, incoming: DataFrame) -> DataFrame:
        join_keys = incoming.select(self.side.id, TRANSACTION_ID)
        return lookup(join_keys, self._settled, TRANSACTION_ID).select(
            self.side.id, *_INHERITED_COLUMNS
        )

    def tidy(self, accepted: DataFrame) -> DataFrame:
        return accepted.withColumn(self.side.method, fold(self.side.method)).drop(
            "has_transaction"
        )

    def outdated(self) -> list[DataFrame]:
        """Return the ids of settlements whose entry changed currency or was deleted."""
        changes = self.upstream.changes(trusted.TRANSACTIONS)
        if changes is None:
            return []
        inherited = F.struct(*_INHERITED_COLUMNS)
        stored = rows_with(self.warehouse, self.table, changes.select(TRANSACTION_ID))
        relinked = self.relink(stored.withColumn("_before", inherited))
        return [
            relinked.where(~inherited.eqNullSafe(F.col("_before"))).select(self.side.id)
        ]

    def relink(self, stored: DataFrame) -> DataFrame:
        changes = self.upstream.changes(trusted.TRANSACTIONS)
        if changes is None:
            return stored
        current_values = (
            F.expr(f"IF({ACTION} = '{DELETED}', NULL, {c}) AS {c}")
            for c in _INHERITED_COLUMNS
        )
        updates = changes.select(
            TRANSACTION_ID, F.struct(*current_values).alias("_now")
        )
        inherited = {
            name: F.expr(f"IF(_now IS NULL, {name}, _now.{name})")
            for name in _INHERITED_COLUMNS
        }
        return (
            lookup(stored, updates, TRANSACTION_ID).withColumns(inherited).drop("_now")
        )

    def finish(self, result: _ValidationResult) -> tuple[DataFrame, DataFrame]:
        entry_ids = entities.with_entry_id(result.rejected, self.feed).select(
            TRANSACTION_ID
        )
        rejected_entries = KeyLookup(
            self.warehouse, _ENTRY_QUARANTINE, entry_ids, self.is_increment
        ).candidates()
        classified = entities.classify_orphans(
            result.rejected, rejected_entries.select(TRANSACTION_ID)
        )
        return result.winners, classified
