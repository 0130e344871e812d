"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in pairs. Every turn becomes one symbol for its role and its fault, and
a conversation the string of its symbols. Read from the end, strings that end alike
share their nodes, as in a DAWG: the strings are sorted from their last symbol on, so
each node follows the one it extends. For each node and grammar state the cheapest way
to the end is worked out once and serves all conversations that pass through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ship_package

#: What can follow in each state of the grammar: the role's initial, and the state after it.
GRAMMAR = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
#: The role that an inserted or changed turn takes in each state.
WANTED = ["user", "user", "assistant", "user"]
#: Initials of neighbouring turns that may follow one another.
LEGAL = ["su", "ua", "au"]
DELETE, INSERT, KEEP, REROLE = 3, 2, 0, 2
#: White space of a text; any other character counts as content.
BLANK = "\\x20\\x09-\\x0D"


class Way(NamedTuple):
    """The cheapest way from one state: its cost, the edits up to and with the next turn, and the state after them.

    ``rank`` orders the whole edit strings of a node's four ways.
    """

    cost: int
    edits: str
    state: int
    rank: int


def _ranked(ways: list[tuple[int, str, int, int]]) -> list[Way]:
    order = sorted({(edits, after) for _, edits, _, after in ways})
    return [Way(cost, edits, state, order.index((edits, after))) for cost, edits, state, after in ways]


#: Behind the last turn, what is missing of a pair is inserted.
END = _ranked([(0, "", 0, 0), (2 * INSERT, "II", 3, 0), (INSERT, "I", 3, 0), (0, "", 3, 0)])


def before(symbol: str, node: list[Way]) -> list[Way]:
    """The node of a turn in front of ``node``.

    ``symbol`` is the initial of the role, in upper case if the turn is truncated, or
    ``~`` if the turn has to go.
    """
    role, extra = symbol.lower(), int(symbol.isupper())
    ways = []
    for start in range(len(GRAMMAR)):
        choices, state = [], start
        for inserted in range(3):  # a third insertion would only come back to an earlier state
            edits = [(DELETE, "D", state)]
            if symbol != "~":
                edits.append((REROLE + extra, "R", GRAMMAR[state][WANTED[state][0]]))
                if role in GRAMMAR[state]:
                    edits.append((KEEP + extra, "K", GRAMMAR[state][role]))
            choices += [(inserted * INSERT + cost + node[after].cost, "I" * inserted + edit, node[after].rank, after)
                        for cost, edit, after in edits]
            state = GRAMMAR[state][WANTED[state][0]]
        cost, edits, rank, after = min(choices)
        ways.append((cost, edits, after, rank))
    return _ranked(ways)


def audit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of conversations that come sorted by their symbols, last symbol first.

    ``sources`` gives, for every turn of the repaired conversation, the turn it was, or 0 if
    inserted; ``roles`` gives its new role, or null where the role stays.
    """
    known, nodes = "", [END]  # nodes[n] stands in front of the last n symbols
    for frame in frames:
        found = []
        for symbols in frame["symbols"]:
            shared = next((n for n, (a, b) in enumerate(zip(known, symbols)) if a != b), min(len(known), len(symbols)))
            del nodes[shared + 1:]
            for symbol in symbols[shared:]:
                nodes.append(before(symbol, nodes[-1]))
            known = symbols
            found.append(_follow(nodes))
        yield pd.DataFrame(found, columns=["cost", "audit", "sources", "roles"]).assign(key=frame["key"])


def _follow(nodes: list[list[Way]]) -> tuple[int, str, list[int], list[str | None]]:
    edits, sources, roles, state = [], [], [], 0
    for turn, node in enumerate(reversed(nodes), 1):
        way = node[state]
        edits.append(way.edits)
        for edit in way.edits:
            if edit == "D":
                continue
            sources.append(0 if edit == "I" else turn)
            roles.append(None if edit == "K" else WANTED[state])
            state = GRAMMAR[state][WANTED[state][0]] if edit != "K" else way.state
        state = way.state
    return nodes[-1][0].cost, "".join(edits), sources, roles


def mark_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its first fault: ``blank``, ``duplicate``, ``truncated`` or null, and whether its role may not
    follow the one before it."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = turns.select(F.struct("conv_id").alias("key"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    order = [F.asc_nulls_first("turn"), "role", "text"]
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(Window.partitionBy("key").orderBy(*order)), initial)
    again = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    last = F.regexp_extract("text", f"([^{BLANK}])[{BLANK}]*\\z", 1)
    fault = F.when(last == "", "blank").when(F.col("again"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    # One exchange by conversation serves both windows and the grouping after them.
    return rows.repartition("key").withColumn("illegal", F.coalesce(~pair.isin(*LEGAL), F.lit(False))).withColumn(
        "again", again).withColumn("fault", fault).drop("again")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``turns(conv_id, turn, role, text)``.

    Turns stand in the order of ``turn``, nulls first, equal ones by role and text; a null role
    or text is one space, and a null ``conv_id`` is a conversation of its own. A blank turn, or one
    whose role and text came before, is deleted; a truncated one, which does not end in
    ``.``, ``!`` or ``?``, costs 1 if it stays. Turns may be kept (0), deleted (3), given the
    role of a user or assistant (2), or inserted without text (2).

    Returns one row per conversation: its turns after the repair as ``turns``, the edits'
    initials as ``audit`` (of equal cost, the first in ASCII order), their ``cost``, how many
    turns had each fault, how many neighbours were ``illegal``, and how many numbers are
    missing among its turns (``gaps``). A conversation is one row, so it must fit into one.
    """
    ship_package(turns.sparkSession)
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    # "~" sorts last, so a repeated turn stands behind its equal.
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "~").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    span = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    whole = mark_turns(turns).withColumn("symbol", symbol).groupBy("key").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *(count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        count(F.col("illegal")).alias("illegal"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "symbol"))).alias("rows"))
    symbols = whole.select("key", F.reverse(F.array_join("rows.symbol", "")).alias("symbols"))
    # Strings that end alike meet in a task; the key spreads out those that many conversations share.
    sorted_ = symbols.repartitionByRange(F.substring("symbols", 1, 64), F.xxhash64("key")).sortWithinPartitions("symbols")
    schema = f"key {symbols.schema['key'].dataType.simpleString()}, cost long, audit string, sources array<int>, roles array<string>"
    repaired = F.transform(F.arrays_zip("sources", "roles"), lambda t: F.struct(
        F.coalesce(t["roles"], F.get(F.col("rows.role"), t["sources"] - 1)).alias("role"),
        F.coalesce(F.get(F.col("rows.text"), t["sources"] - 1), F.lit("")).alias("text")))
    return whole.join(sorted_.mapInPandas(audit, schema), "key").select(
        "key.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", repaired.alias("turns"))
