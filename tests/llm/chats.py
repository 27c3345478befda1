"""Synthetic conversations and pure-Python reference implementations of the trie and repair."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.corpus import words
from tests.support.deliveries import make_df

CONFLICTING_COLUMNS = (
    "depth said node parent path top weight piece rows count number first last".split()
)


def make_turns_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    turns = make_df(
        spark, "conv_id long, turn long, role string, text string", rows
    ).repartition(3)
    return turns.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def random_turns(
    seed: int, n_convs: int, max_turns: int, roles: list, texts: list
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (conv_id, turn, rng.choice(roles), rng.choice(texts))
        for conv_id in rng.sample(range(-50, 200_000), n_convs)
        for turn in rng.sample(range(2 * max_turns), rng.randint(1, max_turns))
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def sorted_turns_by_conversation(
    rows: list[tuple], conv_ids=()
) -> dict[int, list[tuple]]:
    """Group (turn, role, text) by conversation, sorted by turn (nulls first), then role and text."""
    chats = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn, role or "", text or ""))
    chats.pop(None, None)
    return {
        c: sorted(turns, key=lambda r: (r[0] is not None, *r))
        for c, turns in chats.items()
    }


def reference_trie(chats: dict[int, list[tuple]]) -> list[tuple]:
    members = defaultdict(list)
    children = defaultdict(set)
    terminal_ids = defaultdict(list)
    for conv_id, turns in sorted(chats.items()):
        messages = tuple(turn[1:] for turn in turns)
        terminal_ids[messages].append(str(conv_id))
        for depth in range(len(messages) + 1):
            members[messages[:depth]].append(conv_id)
            children[messages[:depth]].update(messages[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node, conv_ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_tokens[node[:depth]] += (
                (len(conv_ids) - 1) * len(words(node[-1][1])) if node else 0
            )
    return [
        (
            conv_ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(conv_ids),
            len(children[node]),
        )
        + (leaf_counts[node], saved_tokens[node], sha256(",".join(terminal_ids[node])))
        for node, conv_ids in members.items()
    ]


def reference_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        checks = {
            "blank": not words(text),
            "duplicate": (role, text) in seen,
            "truncated": not re.search(r"[.!?][\x20\x09-\x0D]*\Z", text),
        }
        faults.append(
            next((fault for fault, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
    return faults


def reference_repair(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired turns, using backward dynamic programming."""
    next_role = {"": "user", "s": "user", "u": "assistant", "a": "user"}

    def prepend_edit(cost: int, edit: str, turn: tuple | None, suffix: tuple) -> tuple:
        return cost + suffix[0], edit + suffix[1], ((turn,) if turn else ()) + suffix[2]

    def relax_insertions(best: dict) -> dict:
        for _ in next_role:
            inserted = {
                s: prepend_edit(3, "I", (next_role[s], ""), best[next_role[s][0]])
                for s in next_role
            }
            best = {s: min(best[s], inserted[s]) for s in next_role}
        return best

    best = relax_insertions(
        {s: (0 if s in ("", "a") else 10**9, "", ()) for s in next_role}
    )
    for (_, role, text), fault in reversed(list(zip(turns, reference_faults(turns)))):
        options = {s: [prepend_edit(4, "D", None, best[s])] for s in next_role}
        for s in next_role if fault in (None, "truncated") else ():
            penalty = 3 * bool(fault)
            options[s].append(
                prepend_edit(
                    3 + penalty, "R", (next_role[s], text), best[next_role[s][0]]
                )
            )
            if role[:1] == next_role[s][0] or (s, role[:1]) == ("", "s"):
                options[s].append(
                    prepend_edit(penalty, "K", (role, text), best[role[0]])
                )
        best = relax_insertions(
            {s: min(candidates) for s, candidates in options.items()}
        )
    return best[""]


def reference_report(chats: dict[int, list[tuple]]) -> list[tuple]:
    report = []
    for conv_id, turns in chats.items():
        turn_numbers = {turn for turn, _, _ in turns} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = map(
            reference_faults(turns).count, ("blank", "duplicate", "truncated")
        )
        illegal_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, repaired = reference_repair(turns)
        digest = sha256("\n".join(map(":".join, repaired)))
        report.append(
            (conv_id, gaps, *fault_counts, illegal_transitions, cost, audit, digest)
        )
    return report
