"""All chat turns here, damaged ones included, are made up for the tests."""

import itertools
import re

import pytest
from hypothesis import given, settings, strategies

from lastro.llm import queries
from lastro.llm.auction import (
    START,
    EditCosts,
    find_min_cost_paths,
    build_terminal_paths,
)
from lastro.llm.conversation_repair import COUNT_COLUMNS, repair_conversations
from tests.llm.chats import (
    sorted_turns_by_conversation,
    reference_repair,
    reference_report,
    random_turns,
    make_turns_df,
)
from tests.llm.corpus import sorted_rows, random_text
from tests.support.deliveries import make_df

ROLES = [
    *["user", "assistant"] * 4,
    "system",
    "system",
    "agent",
    "Tool",
    "User",
    "",
    None,
]
TEXTS = [
    None,
    " \t\n",
    *(f"turn {n}{end}" for n in range(8) for end in (".", "?\n", "", "! 😀")),
]


def best_route(role_codes: str, costs: EditCosts = EditCosts()) -> tuple[int, str]:
    return find_min_cost_paths(role_codes, build_terminal_paths(costs), costs)[START][
        :2
    ]


def enumerate_repairs(role_codes: str, costs: EditCosts):
    """Yield the cost and audit string of every edit sequence that produces a valid conversation."""
    insertions = [
        (costs.insert * len(r), "I" * len(r), r) for r in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for code in role_codes:
        penalty = costs.truncated * code.isupper()
        keep_or_rerole = [
            (penalty, "K", code.lower()),
            *((costs.rerole + penalty, "R", r) for r in "ua"),
        ]
        choices += [
            [(costs.delete, "D", ""), *(keep_or_rerole if code != "-" else ())],
            insertions,
        ]
    for edits in itertools.product(*choices):
        edit_costs, audit, roles = zip(*edits)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            yield sum(edit_costs), "".join(audit)


@settings(max_examples=80, deadline=None, database=None)
@given(
    strategies.text("suaxSUA-", max_size=3),
    strategies.just(EditCosts())
    | strategies.builds(EditCosts, *[strategies.integers(1, 4)] * 4),
)
def test_auction_finds_lexicographically_first_min_cost_repair(role_codes, costs):
    assert best_route(role_codes, costs) == min(enumerate_repairs(role_codes, costs))


@settings(max_examples=200, deadline=None, database=None)
@given(strategies.text("uauasxUA-", min_size=10, max_size=60))
def test_segmented_auction_matches_reference_repair(role_codes):
    turns = [
        (n, c.lower(), f"{n}{'.' * c.islower()}" * (c != "-"))
        for n, c in enumerate(role_codes)
    ]
    assert best_route(role_codes) == reference_repair(turns)[:2]


@pytest.mark.parametrize("piece_rows", [1, 7, 256])
def test_repairs_are_independent_of_chunk_size(spark, piece_rows):
    rows = random_turns(piece_rows, 80, 30, ROLES, TEXTS)
    rows += [(-99, n, "system", "late." * (n == 20)) for n in range(30)]
    rows += [(-98, n // 3, "user", "the same.") for n in range(600)]
    repairs = repair_conversations(
        make_turns_df(spark, rows), None, EditCosts(), piece_rows
    )
    actual = {}
    assert sorted_rows(repairs.report) == sorted_rows(
        reference_report(sorted_turns_by_conversation(rows))
    )
    for row in repairs.turns.orderBy("position").collect():
        actual[row.conv_id] = (*actual.get(row.conv_id, ()), (row.role, row.text))
    expected = {
        conv_id: reference_repair(turns)[2]
        for conv_id, turns in sorted_turns_by_conversation(rows).items()
    }
    assert actual == {conv_id: turns for conv_id, turns in expected.items() if turns}


def test_handles_edge_case_rows_and_empty_conversations(spark):
    rows = [
        (1, None, None, None),
        (2, None, "user", random_text(1, 70_000) + "."),
        (2, 9, "assistant", "Yes.\x00"),
        *[(3, 0, "user", "Twice?")] * 2,
        (3, 0, "assistant", "Tied!"),
        (3, 4, None, "Whose? "),
        (None, 0, "user", "Of nobody."),
    ]
    conv_ids = make_df(spark, "conv_id long", [(9,), (9,), (1,), (None,)])
    actual = queries.conversation_repair(make_turns_df(spark, rows), conv_ids)
    string_dtypes = [("audit", "string"), ("repaired_sha256", "string")]
    assert actual.dtypes == [
        *((name, "bigint") for name in ("conv_id", *COUNT_COLUMNS)),
        *string_dtypes,
    ]
    assert sorted_rows(actual) == sorted_rows(
        reference_report(sorted_turns_by_conversation(rows, [9]))
    )


def test_gap_count_is_null_on_long_overflow(spark):
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    actual = queries.conversation_repair(make_turns_df(spark, rows))
    assert sorted_rows(actual.select("gaps", "audit")) == [(None, "KK")]


def test_empty_input_produces_no_repairs(spark):
    repairs = repair_conversations(make_turns_df(spark, []))
    assert repairs.report.count() == repairs.edits.count() == 0
