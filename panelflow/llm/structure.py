"""Repair the structure of conversations by generalised LR parsing with edits.

Sound conversations follow a small grammar: pairs of a user and an assistant
turn, after a system turn or none, or no turn at all. Its LR automaton reads a
conversation turn by turn. Besides reading a turn as it is, the parser may
delete it, give it another role, or put empty turns before it, each at a price.
So there are several stacks at once, held as one graph: stacks share what lies
below their tops, and of those that are equal only the cheapest stays. Among
equally cheap repairs, the one whose edits spell the least string wins.

Conversations of any length are parsed in blocks. For a block alone, a table
has the cheapest way from each stack to each other. Tables of neighbouring
blocks combine into one of the same size, level by level, and the stacks at the
blocks' ends are then found from the top down. No task needs all turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import assign_ordered_ids
from ..session import materialize
from .common import WHITE

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICE = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_PRICE = 1
ROLES = {"u": "user", "a": "assistant"}
MUST_GO = ("blank", "duplicate")

# The automaton of S = | P | s P and P = u a | P u a. Reading a role's initial in a state leads to the next state.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 7, (5, "u"): 7, (2, "a"): 6, (7, "a"): 8}
# States that end a P, with its length, and where P leads from the state below it.
REDUCE = {6: 2, 8: 3}
GOTO = {0: 3, 1: 5}
COMPLETE = (0, 3, 5)

BLOCK = 256
FAN = 64

Stack = tuple  # (state, stack below)
START: Stack = (0, None)


def read(stack: Stack, initial: str) -> Stack | None:
    """The stack after reading a role, or None if the grammar does not allow it there."""
    state = SHIFT.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        for _ in range(REDUCE[stack[0]]):
            stack = stack[1]
        stack = (GOTO[stack[0]], stack)
    return stack


@cache
def inserts(stack: Stack) -> list[tuple[Stack, str]]:
    """The stacks after no, one or two inserted turns, with their roles. A third leads to nothing new."""
    found = [(stack, "")]
    for at, roles in found:
        if len(roles) < 2:
            found += [(after, roles + role) for role in ROLES if (after := read(at, role))]
    return found


@cache
def moves(initial: str, fault: str | None) -> dict[Stack, list[tuple[Stack, int, str, str]]]:
    """What a turn can do from each stack: (stack after, cost, edits, roles); a deleted turn's role is ``-``."""
    found, stacks = {}, [START]
    for stack in stacks:
        ways = []
        for at, put in inserts(stack):
            spent, edits = PRICE[INSERT] * len(put), INSERT * len(put)
            ways.append((at, spent + PRICE[DELETE], edits + DELETE, put + "-"))
            for role, edit in ((initial, KEEP), ("u", REROLE), ("a", REROLE)):
                after = read(at, role)
                if after and fault not in MUST_GO:
                    cost = PRICE[edit] + TRUNCATED_PRICE * (fault == "truncated")
                    ways.append((after, spent + cost, edits + edit, put + role))
        found[stack] = ways
        stacks += {way[0] for way in ways} - set(stacks)
        stacks += {after for role in "su" if (after := read(stack, role))} - set(stacks)
    return found


STACKS = list(moves("s", None))


def parse(turns: list[tuple[str, str | None]], first: Stack = START) -> list[dict[Stack, tuple]]:
    """After each turn, the stacks there are: (cost, rank, stack before, edits, roles).

    Ranks order the stacks of one turn by all their edits so far. Edits up to a
    turn are never the beginning of others up to the same turn, so ranks and
    the latest edits are enough to order the next ones.
    """
    levels = [{first: (0, 0, None, "", "")}]
    for initial, fault in turns:
        best: dict[Stack, tuple] = {}
        ways = moves(initial, fault)
        for before, (spent, rank, *_) in levels[-1].items():
            for after, cost, edits, roles in ways[before]:
                found = (spent + cost, rank, edits, roles, before)
                if after not in best or found[:3] < best[after][:3]:
                    best[after] = found
        ordered = sorted(best, key=lambda s: best[s][1:3])
        levels.append({s: (best[s][0], i, best[s][4], *best[s][2:4]) for i, s in enumerate(ordered)})
    return levels


def ending(stacks: dict[Stack, tuple[int, int]]) -> tuple[Stack, str]:
    """The stack of the best whole repair, and the roles to insert at its end."""
    ends = [(cost + PRICE[INSERT] * len(roles), rank, roles, stack) for stack, (cost, rank) in stacks.items()
            for after, roles in inserts(stack) if after[0] in COMPLETE]
    *_, roles, stack = min(ends, key=lambda e: e[:3])
    return stack, roles


def repair(turns: list[tuple[str, str | None]], first: Stack = START, last: Stack | None = None) -> list[tuple[str, str]]:
    """The best edits of each turn, (edits, roles), on the way from ``first`` to ``last``; by default to a whole repair."""
    levels = parse(turns, first)
    stack, more = (last, "") if last else ending({s: way[:2] for s, way in levels[-1].items()})
    found = []
    for level in reversed(levels[1:]):
        _, _, before, edits, roles = level[stack]
        found.append((edits, roles))
        stack = before
    found.reverse()
    if more:
        found[-1] = (found[-1][0] + INSERT * len(more), found[-1][1] + more)
    return found


# A block's table has (cost, rank) for each first and last stack, in a row; -1 where there is no way.

def _table(turns: list[tuple[str, str | None]]) -> list[int]:
    ends = [parse(turns, first)[-1] for first in STACKS]
    return [n for end in ends for last in STACKS for n in end.get(last, (-1, -1))[:2]]


def _follow(tables: list[list[int]], first: Stack) -> list[dict[Stack, tuple]]:
    """As ``parse``, with a table in place of each turn."""
    levels: list[dict[Stack, tuple]] = [{first: (0, 0, None)}]
    for table in tables:
        best: dict[Stack, tuple] = {}
        for before, (spent, rank, _) in levels[-1].items():
            row = STACKS.index(before) * len(STACKS)
            for i, after in enumerate(STACKS):
                cost, within = table[2 * (row + i):2 * (row + i) + 2]
                found = (spent + cost, rank, within, before)
                if cost >= 0 and (after not in best or found[:3] < best[after][:3]):
                    best[after] = found
        ordered = sorted(best, key=lambda s: best[s][1:3])
        levels.append({s: (best[s][0], i, best[s][3]) for i, s in enumerate(ordered)})
    return levels


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tables = [_table([(t["initial"], t["fault"]) for t in turns]) for turns in batch["turns"].to_pylist()]
        yield pa.record_batch([batch["conversation"], batch["part"], pa.array(tables, pa.list_(pa.int64()))],
                              ["conversation", "part", "table"])


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tables = []
        for parts in batch["parts"].to_pylist():
            ends = [_follow([p["table"] for p in parts], first)[-1] for first in STACKS]
            tables.append([n for end in ends for last in STACKS for n in end.get(last, (-1, -1))[:2]])
        yield pa.record_batch([batch["conversation"], batch["whole"], pa.array(tables, pa.list_(pa.int64()))],
                              ["conversation", "part", "table"])


def _inner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last stack of every part, from those of the whole; without a last one, the best whole repair is meant."""
    for batch in batches:
        found = []
        for parts, first, last in zip(batch["parts"].to_pylist(), batch["first"].to_pylist(), batch["last"].to_pylist()):
            levels = _follow([p["table"] for p in parts], STACKS[first])
            stack = STACKS[last] if last is not None else ending({s: way[:2] for s, way in levels[-1].items()})[0]
            ends = []
            for part, level in zip(reversed(parts), reversed(levels[1:])):
                open_end = last is None and not ends
                ends.append({"part": part["part"], "first": STACKS.index(level[stack][2]),
                             "last": None if open_end else STACKS.index(stack)})
                stack = level[stack][2]
            found.append(ends)
        kind = pa.list_(pa.struct([("part", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]))
        yield pa.record_batch([batch["conversation"], pa.array(found, kind)], ["conversation", "ends"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, edits, roles = [], [], []
        for turns, first, last in zip(batch["turns"].to_pylist(), batch["first"].to_pylist(), batch["last"].to_pylist()):
            best = repair([(t["initial"], t["fault"]) for t in turns], STACKS[first], None if last is None else STACKS[last])
            places += [t["place"] for t in turns]
            edits += [e for e, _ in best]
            roles += [r for _, r in best]
        yield pa.record_batch([pa.array(places, pa.int64()), pa.array(edits, pa.string()), pa.array(roles, pa.string())],
                              ["place", "edits", "roles"])


def _ends_of_blocks(blocks: DataFrame) -> DataFrame:
    """``conversation, part, first, last`` for the blocks of conversations with several blocks."""
    key = f"conversation {blocks.schema['conversation'].dataType.simpleString()}"
    several = blocks.groupBy("conversation").count().where("count > 1").select("conversation")
    tables = materialize(blocks.join(several, "conversation", "left_semi").select("conversation", "part", "turns")
                         .mapInArrow(_tables, f"{key}, part long, table array<long>"))
    levels = []
    while not tables.groupBy("conversation").count().where("count > 1").isEmpty() or not levels:
        grouped = materialize(tables.groupBy("conversation", F.floor(F.col("part") / FAN).cast("long").alias("whole"))
                              .agg(F.sort_array(F.collect_list(F.struct("part", "table"))).alias("parts")))
        levels.append(grouped)
        tables = materialize(grouped.mapInArrow(_combined, f"{key}, part long, table array<long>"))
    ends = tables.select("conversation", "part", F.lit(STACKS.index(START)).alias("first"), F.lit(None).cast("int").alias("last"))
    for grouped in reversed(levels):
        ends = (grouped.join(ends.withColumnRenamed("part", "whole"), ["conversation", "whole"])
                .select("conversation", "parts", "first", "last")
                .mapInArrow(_inner, f"{key}, ends array<struct<part:long,first:int,last:int>>")
                .select("conversation", F.inline("ends")))
    return ends


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns numbered in order (``place``), each with its role's initial and its first ``fault``.

    ``blank`` has nothing but white space, ``duplicate`` has the role and text
    of an earlier turn, ``truncated`` does not end with a full stop, exclamation
    or question mark.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = materialize(assign_ordered_ids(rows, ["conv_id", "turn", "role", "text"], 0, "place"))
    said = F.md5(F.to_json(F.struct("role", "text")))
    firsts = (numbered.groupBy("conv_id", said.alias("said")).agg(F.min("place").alias("place"))
              .select("place", F.lit(True).alias("_new")))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
             .when(F.col("_new").isNull(), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?]{WHITE}*\z"), "truncated"))
    return numbered.join(firsts, "place", "left").select(
        "conv_id", "turn", "place", "role", "text", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


def repair_structure(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """Repair conversations of ``conv_id, turn, role, text`` at the least cost.

    Blank and duplicate turns are deleted (3). Others are kept (0), get another
    role (2) or are deleted (3); empty turns may be inserted (2). A truncated
    turn that stays costs 1 more.

    Returns one row for each turn, in order of ``place`` within a conversation:
    ``conv_id, turn, place, role, text, initial, fault, cost`` and ``edits``, an
    array of (``edit, role, text``) with the turn's own edit and the inserts
    around it. Turns that are not deleted, in this order, are the repaired
    conversation.

    A null role is an unknown one, a null text is blank. Null turn numbers come
    first, equal ones are ordered by role and text; repeated rows are
    duplicates. Turns without a ``conv_id`` form one conversation. Other columns
    are ignored; an empty table gives none.
    """
    judged = materialize(with_faults(turns))
    part = F.floor(F.col("place") / block).cast("long").alias("part")
    blocks = materialize(judged.groupBy(F.struct("conv_id").alias("conversation"), part)
                         .agg(F.sort_array(F.collect_list(F.struct("place", "initial", "fault"))).alias("turns")))
    ends = _ends_of_blocks(blocks)
    start = F.coalesce("first", F.lit(STACKS.index(START))).alias("first")
    edits = (blocks.join(ends, ["conversation", "part"], "left").select("turns", start, "last")
             .mapInArrow(_edits, "place long, edits string, roles string"))

    def edit(letter, i):
        initial = F.substring("roles", i + 1, F.lit(1))
        role = F.when((letter == KEEP) | (letter == DELETE), F.col("role"))
        for short, name in ROLES.items():
            role = role.when(initial == short, name)
        return F.struct(letter.alias("edit"), role.alias("role"), F.when(letter == INSERT, "").otherwise(F.col("text")).alias("text"))

    letters = F.split("edits", "")
    cost = F.aggregate(letters, F.lit(0), lambda total, e: total + F.element_at(
        F.create_map(*[F.lit(v) for pair in PRICE.items() for v in pair]), e))
    stays = (F.col("fault") == "truncated") & ~F.col("edits").contains(DELETE)
    return judged.join(edits, "place").select(
        "conv_id", "turn", "place", "role", "text", "initial", "fault",
        (cost + F.when(stays, TRUNCATED_PRICE).otherwise(0)).cast("long").alias("cost"), F.transform(letters, edit).alias("edits"))


def structure_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_structure``'s result: its faults, the repair and a digest of the repaired text.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours whose
    roles do not follow one another, ``audit`` has the initials of all edits in
    order. The repaired turns are joined as ``role:text``, a line each, so a
    conversation is brought together here.
    """
    rows = repaired.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.sum("cost").alias("cost"), F.sort_array(F.collect_list(F.struct("place", "initial", "edits"))).alias("turns"))
    initials = F.col("turns.initial")
    pairs = F.transform(F.slice(initials, 2, F.size(initials)), lambda after, i: F.concat(F.get(initials, i), after))
    edits = F.flatten("turns.edits")
    kept = F.filter(edits, lambda e: e["edit"] != DELETE)
    return rows.select(
        "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"), "cost",
        F.array_join(F.transform(edits, lambda e: e["edit"]), "").alias("audit"),
        F.sha2(F.array_join(F.transform(kept, lambda e: F.concat(e["role"], F.lit(":"), e["text"])), "\n"), 256).alias("repaired_sha256"))
