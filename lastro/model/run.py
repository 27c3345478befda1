"""Load parameters: batch ID, run timestamp and the date range covered by the warehouse."""

import uuid
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta


def utc_datetime(year: int, month: int, day: int, hour: int = 0) -> datetime:
    """Return a timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, tzinfo=UTC)


@dataclass(frozen=True)
class Run:
    """A single execution of a load. Its batch ID and timestamp are written to the rows it changes.

    A run is ``disjoint`` if its input rows are never processed under another batch ID, as in
    streaming. A previously seen record then counts as a new duplicate rather than a replay.
    """

    batch_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    time: datetime = field(default_factory=lambda: datetime.now(UTC))
    disjoint: bool = False

    def __post_init__(self):
        if str(uuid.UUID(self.batch_id)) != self.batch_id.lower():
            raise ValueError(f"batch id {self.batch_id!r} is not a hyphenated UUID")
        if self.time.tzinfo is None:
            raise ValueError("the run time needs a time zone")

    @property
    def day(self) -> date:
        return self.time.astimezone(UTC).date()

    def to_record(self) -> dict[str, str]:
        """Serialize the state needed to resume this run after a restart."""
        return {"batch_id": self.batch_id, "time": self.time.isoformat()}

    @classmethod
    def from_record(cls, record: dict, disjoint: bool = False) -> "Run":
        return cls(record["batch_id"], datetime.fromisoformat(record["time"]), disjoint)


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the star schema."""

    start: date = date(2023, 1, 1)
    end: date = date(2025, 12, 31)

    def __post_init__(self):
        if self.end < self.start:
            raise ValueError(
                f"the calendar ends on {self.end}, before its start on {self.start}"
            )

    @property
    def span(self) -> str:
        return f"{self.start}/{self.end}"

    @property
    def month_ends(self) -> list[date]:
        days = (
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        )
        return [day for day in days if (day + timedelta(1)).day == 1]

    @classmethod
    def from_span(cls, span: str) -> "Calendar":
        return cls(*map(date.fromisoformat, span.split("/")))
