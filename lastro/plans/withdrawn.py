"""The log of withdrawn loads. Their rows remain in the raw layer, but loaders skip them."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.sources.versions import VersionLog
from lastro.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Withdrawal:
    """A withdrawal of all loads from one source system within an inclusive date range."""

    system: str
    first_day: date
    last_day: date

    def __post_init__(self):
        if self.last_day < self.first_day:
            raise ValueError(f"{self.last_day} is before {self.first_day}")

    @property
    def condition(self) -> Column:
        """A predicate matching the withdrawn deliveries and the stored rows derived from them."""
        start = datetime.combine(self.first_day, time.min, UTC)
        end = datetime.combine(self.last_day, time.max, UTC)
        return (F.col("source_system") == self.system) & F.col("ingestion_ts").between(
            start, end
        )

    def to_record(self) -> list[str]:
        return [self.system, str(self.first_day), str(self.last_day)]


def withdrawal_log(warehouse: Warehouse) -> VersionLog:
    """Return the log. Each entry lists all withdrawals, plus recovery state for any in progress."""
    return VersionLog(warehouse.root / "control" / "withdrawals")


def list_withdrawals(warehouse: Warehouse) -> list[Withdrawal]:
    log = withdrawal_log(warehouse)
    records = log[log.latest()].get("withdrawals", [])
    return [
        Withdrawal(system, *map(date.fromisoformat, date_range))
        for system, *date_range in records
    ]


def is_withdrawn(warehouse: Warehouse) -> Column:
    """Return a predicate that is true for rows matching any recorded withdrawal. Never null."""
    conditions = (
        withdrawal.condition.eqNullSafe(True)
        for withdrawal in list_withdrawals(warehouse)
    )
    return reduce(or_, conditions, F.lit(False))
