"""Settlement sides: payments and receipts, which differ only in naming and cash flow direction."""

from dataclasses import dataclass

from lastro.model import domains, raw, refined, trusted
from lastro.model.table import Table


@dataclass(frozen=True)
class SettlementSide:
    """The tables, column names and settled transaction type for either payments or receipts."""

    kind: str
    settles: str
    feed: raw.Feed
    table: Table
    fact: Table

    @property
    def id(self) -> str:
        return f"id_{self.kind}_natural"

    @property
    def date(self) -> str:
        return f"data_{self.kind}"

    @property
    def amount(self) -> str:
        return self.table.amount

    @property
    def method(self) -> str:
        return f"metodo_{self.kind}"


PAYMENTS = SettlementSide(
    kind="pagamento",
    settles=domains.EXPENSE,
    feed=raw.PAYMENTS,
    table=trusted.PAYMENTS,
    fact=refined.FACT_PAYMENTS,
)
RECEIPTS = SettlementSide(
    kind="recebimento",
    settles=domains.REVENUE,
    feed=raw.RECEIPTS,
    table=trusted.RECEIPTS,
    fact=refined.FACT_RECEIPTS,
)
SETTLEMENT_SIDES = (PAYMENTS, RECEIPTS)
