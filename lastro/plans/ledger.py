"""Ledger read interface for reports, backed by either a warehouse or raw feeds."""

from abc import ABC, abstractmethod
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.model import domains, raw, refined, trusted
from lastro.model.run import Calendar
from lastro.model.sides import PAYMENTS, RECEIPTS, SETTLEMENT_SIDES, SettlementSide
from lastro.model.support import HOLIDAYS, QUARANTINE
from lastro.model.table import MONEY, PLACEHOLDER_ID, Table
from lastro.operators.balances import aggregate_daily_flows, running_balances
from lastro.operators.deliveries import latest
from lastro.operators.history import join_version_as_of
from lastro.operators.joins import semi_join, lookup, flag_matches
from lastro.operators.screening import Screening, screen
from lastro.operators.shaping import union_by_name
from lastro.plans import entities, facts
from lastro.plans.entities import TRANSACTION_ID
from lastro.plans.masters import select_natural_ids
from lastro.plans.merging import read_members
from lastro.sources.feeds import Feeds
from lastro.sources.warehouse import Warehouse


class Ledger(ABC):
    """Validated entries, settlements and master data history, keyed by natural id."""

    def __init__(self, spark: SparkSession, calendar: Calendar):
        self.spark = spark
        self.calendar = calendar

    @abstractmethod
    def master(self, table: Table) -> DataFrame:
        """Return all versions in a trusted master table, excluding the placeholder row."""

    @abstractmethod
    def holidays(self) -> DataFrame:
        """Return the holiday dates in a ``data`` column."""

    @abstractmethod
    def transactions(self, include_descriptions: bool = False) -> DataFrame:
        """Return trusted transactions without date filtering. Unknown currencies are null."""

    @abstractmethod
    def settlements(self, side: SettlementSide) -> DataFrame:
        """Return trusted payments or receipts with the columns inherited from their transactions."""

    @abstractmethod
    def refused_settlements(self, side: SettlementSide) -> DataFrame:
        """Return deduplicated quarantined payment or receipt deliveries with their ``reasons``."""

    @abstractmethod
    def with_bookkeeping(self, entries: DataFrame) -> DataFrame:
        """Add the exchange rate and invoice number to transactions or entries."""

    @abstractmethod
    def describe(
        self, entries: DataFrame, master: Table, *columns: Column | str
    ) -> DataFrame:
        """Join ``columns`` from the master version each entry references; null for a placeholder.

        For employees the result also includes ``id_funcionario_natural``.
        """

    def entries(self) -> DataFrame:
        """Return the transaction fact table, including cancelled entries."""
        return facts.select_accepted(
            facts.validate_entries(self.transactions(), self.calendar)
        )

    def settlement_facts(self, side: SettlementSide) -> DataFrame:
        """Return the payment or receipt fact table."""
        return facts.select_accepted(
            facts.validate_settlements(self.settlements(side), side, self.calendar)
        )

    def live_entries(self) -> DataFrame:
        """Return the non-cancelled entries, which are the ones included in results."""
        return self.entries().where(f"status_pagamento != '{domains.CANCELLED}'")

    def cash_movements(self) -> DataFrame:
        """Union the receipts and payments of non-cancelled entries as inflows and outflows."""
        return union_by_name(
            to_cash_movements(self.settlement_facts(side), side)
            for side in SETTLEMENT_SIDES
        )

    def daily_balances(self) -> DataFrame:
        """Return the daily cash balance per area and currency."""
        return running_balances(
            aggregate_daily_flows(self.cash_movements()), self.calendar.end
        )


def to_cash_movements(
    settlements: DataFrame, side: SettlementSide, *extra_columns: str
) -> DataFrame:
    """Convert settlements of non-cancelled entries to cash movements. Reversals keep their side."""

    def amount_expr(target_side: SettlementSide) -> str:
        return side.amount if side is target_side else f"CAST(0 AS {MONEY})"

    return settlements.where("NOT transacao_cancelada").selectExpr(
        f"'{side.kind}' AS kind",
        f"{side.id} AS settlement_id",
        "data",
        "id_transacao_natural",
        "data_transacao",
        "id_area_natural",
        "id_parceiro_natural",
        "codigo_iso",
        f"{amount_expr(RECEIPTS)} AS entrada",
        f"{amount_expr(PAYMENTS)} AS saida",
        *extra_columns,
    )


class StoredLedger(Ledger):
    """Ledger backed by a loaded warehouse. Prefer it when running more than one report.

    If ``days`` is given, the four fact tables are filtered to that date range and partitions for
    other periods are pruned.
    """

    def __init__(self, warehouse: Warehouse, days: Calendar | None = None):
        if not warehouse.exists(refined.FACT_TRANSACTIONS):
            raise ValueError(f"no star schema has been loaded in {warehouse.root.uri}")
        super().__init__(warehouse.spark, warehouse.calendar)
        self.warehouse = warehouse
        self.days = days

    def _fact(self, table: Table) -> DataFrame:
        if self.days is None:
            return self.warehouse.read(table)
        return self.warehouse.read_between(
            table, "data", self.days.start, self.days.end
        )

    def holidays(self) -> DataFrame:
        return self.warehouse.read(HOLIDAYS)

    def master(self, table: Table) -> DataFrame:
        original_names = {new: old for old, new in refined.COLUMN_RENAMES.items()}
        dimension = read_members(self.warehouse, refined.DIMENSION_BY_MASTER[table])
        return dimension.withColumnsRenamed(original_names)

    def transactions(self, include_descriptions: bool = False) -> DataFrame:
        return self.warehouse.read(trusted.TRANSACTIONS)

    def settlements(self, side: SettlementSide) -> DataFrame:
        parent_transactions = facts.select_inherited_columns(self.transactions())
        return lookup(
            self.warehouse.read(side.table).drop("codigo_iso"),
            parent_transactions,
            TRANSACTION_ID,
        )

    def refused_settlements(self, side: SettlementSide) -> DataFrame:
        return self.warehouse.read(QUARANTINE[side.feed])

    def with_bookkeeping(self, entries: DataFrame) -> DataFrame:
        return entries

    def describe(
        self, entries: DataFrame, master: Table, *columns: Column | str
    ) -> DataFrame:
        return lookup(
            entries, self.master(master).select(master.key, *columns), master.key
        )

    def entries(self) -> DataFrame:
        return self._fact(refined.FACT_TRANSACTIONS)

    def settlement_facts(self, side: SettlementSide) -> DataFrame:
        return self._fact(side.fact)

    def daily_balances(self) -> DataFrame:
        return self._fact(refined.FACT_BALANCES)


class RawLedger(Ledger):
    """Ledger computed on demand from raw feeds. It writes nothing and reads only required feeds."""

    def __init__(self, feeds: Feeds, calendar: Calendar = Calendar()):
        super().__init__(feeds.spark, calendar)
        self.feeds = feeds
        self._accepted = cache(self._accepted_deliveries)
        self._transactions = cache(self._latest_transactions)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RawLedger":
        return cls(Feeds.from_folder(spark, folder))

    def holidays(self) -> DataFrame:
        return facts.parse_holiday_dates(self.feeds[raw.HOLIDAYS])

    def master(self, table: Table) -> DataFrame:
        accepted = self._accepted(table)
        match table:
            case trusted.CURRENCIES:
                return entities.currency_list(accepted)
            case trusted.AREAS:
                return entities.area_history(accepted)
            case trusted.CATEGORIES:
                return entities.category_history(accepted)
            case trusted.PARTNERS:
                return entities.partner_history(
                    accepted, self.feeds[raw.CREDIT_REVIEWS]
                )
        notices = self.feeds[raw.TERMINATION_NOTICES]
        return entities.build_employee_history(accepted, notices, self.calendar.end)

    def _accepted_deliveries(self, master: Table) -> DataFrame:
        feed = raw.FEEDS_BY_NAME[master.name]
        if master is trusted.CURRENCIES:
            screening = entities.screen_currencies(self.feeds[feed])
        elif master is trusted.EMPLOYEES:
            screening = entities.screen_employees(
                self.feeds[feed], self.master(trusted.AREAS)
            )
        else:
            screening = screen(self.feeds[feed], feed)
        return screening.accepted()

    def screen_transactions(self) -> Screening:
        """Validate all transaction deliveries. Only master ids are needed, not their history."""

        def flag_master_matches(df: DataFrame, master: Table) -> tuple[DataFrame, str]:
            ids = self._accepted(master).select(master.natural_id)
            flag_column = f"in_{master.name}"
            return flag_matches(df, master.natural_id, ids, flag_column), flag_column

        return entities.screen_transactions(
            self.feeds[raw.TRANSACTIONS], flag_master_matches
        )

    def winning_deliveries(self) -> DataFrame:
        """Return each entry's latest accepted raw row, the source of its trusted transaction."""
        accepted = self.screen_transactions().accepted()
        latest_deliveries = latest(accepted, [TRANSACTION_ID], columns=["ingestion_id"])
        return semi_join(
            self.feeds[raw.TRANSACTIONS], latest_deliveries.select("ingestion_id")
        )

    def screen_settlements(self, side: SettlementSide) -> Screening:
        """Validate all payment or receipt deliveries."""
        parent_transactions = facts.select_inherited_columns(self.transactions())
        return entities.screen_settlements(
            self.feeds[side.feed], side, parent_transactions
        )

    def refused_settlements(self, side: SettlementSide) -> DataFrame:
        delivered_ids = select_natural_ids(
            self.feeds[raw.TRANSACTIONS], raw.TRANSACTIONS
        )
        return entities.classify_orphans(
            self.screen_settlements(side).rejected(), delivered_ids
        )

    def accepted_entries(self) -> DataFrame:
        """Return all accepted entry deliveries as transactions, including superseded ones."""
        return self._as_transactions(self.screen_transactions().accepted())

    def transactions(self, include_descriptions: bool = False) -> DataFrame:
        return self._transactions(include_descriptions)

    def _latest_transactions(self, include_descriptions: bool) -> DataFrame:
        payload_columns = [field.read_name for field in raw.TRANSACTIONS.payload]
        if not include_descriptions:
            payload_columns.remove("descricao")
        accepted = self.screen_transactions().accepted()
        return self._as_transactions(
            latest(accepted, [TRANSACTION_ID], columns=payload_columns)
        )

    def _as_transactions(self, accepted: DataFrame) -> DataFrame:
        normalized = entities.normalize_entries(accepted)
        currency_codes = (
            self._accepted(trusted.CURRENCIES).select("codigo_iso").distinct()
        )
        currency_lookup = currency_codes.withColumn(
            "moeda_informada", F.col("codigo_iso")
        )
        return lookup(normalized, currency_lookup, "moeda_informada")

    def settlements(self, side: SettlementSide) -> DataFrame:
        accepted = self.screen_settlements(side).accepted()
        inherited_columns = facts.select_inherited_columns(self.transactions()).columns
        return latest(
            accepted, [side.id], columns=[side.date, side.amount, *inherited_columns]
        )

    def with_bookkeeping(self, entries: DataFrame) -> DataFrame:
        if "taxa_cambio" in entries.columns:
            return entries
        return entities.with_bookkeeping(entries, self.feeds[raw.BOOKKEEPING])

    def describe(
        self, entries: DataFrame, master: Table, *columns: Column | str
    ) -> DataFrame:
        history = self.master(master)
        id_column = master.natural_id
        if master is not trusted.EMPLOYEES:
            return join_version_as_of(entries, history, id_column, "data", *columns)
        join_key = "funcionario_informado"
        history = history.withColumn(join_key, F.col(id_column))
        enriched = self.with_bookkeeping(entries)
        joined = join_version_as_of(
            enriched, history, join_key, "data", id_column, *columns
        )
        return joined.withColumn(
            id_column, F.coalesce(id_column, F.lit(PLACEHOLDER_ID))
        )
