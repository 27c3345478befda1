"""Minimum-cost edit sequences for conversation turns, using the auction shortest-path algorithm.

The lattice has one node per (rows consumed, state) pair, where the state is the last speaker's
role. Its arcs are edits with integer costs. As in Bertsekas, "An Auction Algorithm for Shortest
Paths" (1991), every node has a price that never exceeds an outgoing arc's cost plus the price at
its head. The path is extended from the origin along tight arcs, where the two are equal. If its
last node has no tight arc, that node's price is raised and the path contracts.

Once the path reaches the last layer, every minimum-cost path consists of tight arcs. Prices only
increase, so an arc that was slack when the path skipped it remains slack. Always choosing the tight
arc with the smallest edit code therefore yields the lexicographically smallest minimum-cost path.

Each row is encoded as one character: s, u or a for its role's initial, or ``OTHER`` for any other
role, in uppercase if its text is truncated. ``DOOMED`` marks a row that must be deleted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLE_INITIALS = "^sua"
OTHER, DOOMED = "x", "-"

_NEXT_ROLE_BY_STATE = (USER, USER, ASSISTANT, USER)
# Price increases propagate back to the origin, so use short segments to keep the runtime linear.
_SEGMENT_ROWS = 12


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus a penalty for retaining a truncated row. Keeping a row costs 0."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert - 1, self.truncated) < 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost at least 1"
            )


class EditPath(NamedTuple):
    """A path's total cost, edit codes, last speaker's initial after each edit, and final state."""

    price: float
    edits: str
    speakers: str
    state: int


def build_terminal_paths(costs: EditCosts) -> list[EditPath]:
    """Return, for each state, the insertions that add a missing final assistant response."""
    missing_roles = ("", "ua", "a", "")
    return [
        EditPath(costs.insert * len(roles), "I" * len(roles), roles, ASSISTANT)
        for roles in missing_roles
    ]


def build_boundary_paths(prices: Sequence[float]) -> list[EditPath]:
    """Return an empty path for each state, priced at the remaining cost from that state."""
    return [EditPath(price, "", "", state) for state, price in enumerate(prices)]


def find_min_cost_paths(
    rows: str, suffix_paths: list[EditPath], costs: EditCosts
) -> list[EditPath]:
    """Return the minimum-cost path from each state through ``rows`` and then ``suffix_paths``.

    The cost is infinite for a state with no feasible path.
    """
    for end in range(len(rows), 0, -_SEGMENT_ROWS):
        segment_paths = _run_auction(
            rows[max(0, end - _SEGMENT_ROWS) : end],
            [p.price for p in suffix_paths],
            costs,
        )
        suffix_paths = [
            EditPath(
                prefix.price,
                prefix.edits + suffix.edits,
                prefix.speakers + suffix.speakers,
                suffix.state,
            )
            for prefix, suffix in (
                (path, suffix_paths[path.state]) for path in segment_paths
            )
        ]
    return suffix_paths


def _run_auction(
    rows: str, exit_prices: list[float], costs: EditCosts
) -> list[EditPath]:
    """Return the minimum-cost path from each state to the last layer, whose prices are fixed."""
    num_states = len(STATES)
    arcs = [
        [
            (edit, cost, layer * num_states + head)
            for edit, cost, head in _outgoing_arcs(row, state, costs)
        ]
        for layer, row in enumerate(rows)
        for state in STATES
    ]
    # Initialize each node's price to the lowest exit price among the states that can follow it.
    lower_bounds = [min(exit_prices[min(state, USER) :]) for state in STATES]
    prices = lower_bounds * len(rows) + exit_prices

    best_paths = []
    for origin in STATES:
        path = [("", origin)]
        while (node := path[-1][1]) < len(arcs) and prices[origin] < math.inf:
            bid, edit, head = min(
                [
                    (cost + prices[target], edit, target)
                    for edit, cost, target in arcs[node]
                ]
            )
            if bid == prices[node]:
                path.append((edit, head))
            else:
                prices[node] = bid
                if node != origin:
                    path.pop()
        edits = "".join(edit for edit, _ in path)
        speakers = "".join(ROLE_INITIALS[head % num_states] for _, head in path[1:])
        best_paths.append(EditPath(prices[origin], edits, speakers, node % num_states))
    return best_paths


def _outgoing_arcs(
    row: str, state: int, costs: EditCosts
) -> list[tuple[str, int, int]]:
    """Return (edit, cost, head) arcs from ``state`` before ``row``. Heads are layer-relative."""
    expected_role = _NEXT_ROLE_BY_STATE[state]
    next_layer = len(STATES)
    arcs = [("D", costs.delete, next_layer + state), ("I", costs.insert, expected_role)]
    if row != DOOMED:
        role = ROLE_INITIALS.find(row.lower())
        truncation_penalty = costs.truncated * row.isupper()
        if role == expected_role or (state, role) == (START, SYSTEM):
            arcs.append(("K", truncation_penalty, next_layer + role))
        arcs.append(
            ("R", costs.rerole + truncation_penalty, next_layer + expected_role)
        )
    return arcs
