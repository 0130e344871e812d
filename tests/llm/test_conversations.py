"""Repaired conversations against an exhaustive search."""

from __future__ import annotations

import heapq
import itertools
import random

import pandas as pd

from quarry.llm import conversations

STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def cheapest(symbols: str) -> tuple[int, str]:
    """Search all repairs in the order of their cost and edits."""
    waiting, seen = [(0, "", 0, 0)], set()
    while True:
        cost, edits, at, state = heapq.heappop(waiting)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        if at == len(symbols) and state in (0, 3):
            return cost, edits
        after = STEPS[state, "a" if state == 2 else "u"]
        heapq.heappush(waiting, (cost + 2, edits + "I", at, after))
        if at < len(symbols):
            symbol = symbols[at]
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, state))
            if symbol != "~":
                heapq.heappush(waiting, (cost + 2 + symbol.isupper(), edits + "R", at + 1, after))
                if (state, symbol.lower()) in STEPS:
                    heapq.heappush(waiting, (cost + symbol.isupper(), edits + "K", at + 1, STEPS[state, symbol.lower()]))


def test_every_short_conversation_is_repaired_as_cheaply_as_possible():
    strings = ["".join(s) for n in range(5) for s in itertools.product("suaxUA~", repeat=n)]
    draw = random.Random(1)
    strings += ["".join(draw.choices("suaxSUAX~", k=draw.randint(5, 40))) for _ in range(500)]
    ends = sorted(s[::-1] for s in strings)  # last symbol first, as the repair takes them
    frames = [pd.DataFrame({"key": some, "symbols": some}) for some in (ends[:700], ends[700:])]
    for frame in conversations.audit(iter(frames)):
        for row in frame.itertuples():
            assert (row.cost, row.audit) == cheapest(row.key[::-1]), row.key[::-1]


def test_repaired_turns(spark):
    # Made-up chats.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
            (2, 5, "user", "Well?"), (2, 5, "user", "Well?"), (2, 8, "user", "And"),
            (3, 1, "assistant", " \t"), (4, None, "system", "Be kind."), (4, 0, None, "Eh?"), (4, 1, "assistant", None),
            (None, 0, "tool", "x."), (None, 1, "assistant", "y.\n")]
    turns = spark.createDataFrame([(*row, 7, "extra") for row in rows],
                                  "conv_id long, turn long, role string, text string, cost int, audit string")
    found = {row["conv_id"]: row for row in conversations.repair_conversations(turns).collect()}
    assert set(found) == {1, 2, 3, 4, None}

    def facts(conv_id):
        row = found[conv_id]
        return (*(row[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")),
                [tuple(turn) for turn in row["turns"]])

    assert facts(1) == (0, 0, 0, 0, 0, 0, "KK", [("user", "Hi."), ("assistant", "Hello!")])
    assert facts(2) == (2, 0, 1, 1, 2, 6, "KDR", [("user", "Well?"), ("assistant", "And")])
    assert facts(3) == (0, 1, 0, 0, 0, 3, "D", [])
    assert facts(4) == (0, 1, 0, 0, 2, 7, "KIRD", [("system", "Be kind."), ("user", ""), ("assistant", "Eh?")])
    assert facts(None) == (0, 0, 0, 0, 1, 2, "RK", [("user", "x."), ("assistant", "y.\n")])


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_conversations(turns).count() == 0
