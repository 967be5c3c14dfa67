"""Repair the roles of conversations at the least cost, and render them.

Legal conversations are the words of a small automaton: a system turn may come
first, then user and assistant take turns, beginning with the user. A turn out
of place is merged with the one before, gets another role, or has empty turns
put before it, each at a price; dynamic programming finds the cheapest repair.

A conversation is cut into blocks of turns. For each block alone, a table says
what it costs to get from one state to another. Such tables add up, so the
states between the blocks are found from the tables, and then every block is
repaired on its own: no task needs all turns of a long conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import assign_ordered_ids
from ..session import materialize

ROLES = ("system", "user", "assistant")
SAME_ROLE = {"human": "user", "customer": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant",
             "model": "assistant", "ai": "assistant", "developer": "system"}
NEXT = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES = tuple(NEXT)

MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
BLOCK = 256
OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"


@cache
def moves(role: str | None) -> list[tuple[str, str, float, tuple[str, ...], bool]]:
    """What a turn can do: (state before, state after, cost, empty turns put before it, merged).

    The state after is the role that the turn gets. An unknown role can be
    relabelled only. A merged turn goes on in the message before it.
    """
    found = []
    for before in STATES:
        for after in ROLES:
            price = 0.0 if after == role else RELABEL
            if after in NEXT[before]:
                found.append((before, after, price, (), False))
            elif after == before:
                found.append((before, after, price + MERGE, (), True))
            for empty in NEXT[before]:
                if empty != "system" and after in NEXT[empty]:
                    found.append((before, after, price + INSERT, (empty,), False))
    return found


def cheapest(roles: list[str | None], first: str) -> list[dict[str, tuple[float, tuple]]]:
    """After each turn, the least cost of every state when starting in ``first``, and the move that led there."""
    ways = [{first: (0.0, ())}]
    for role in roles:
        now: dict[str, tuple[float, tuple]] = {}
        for move in moves(role):
            before, after, price = move[:3]
            if before in ways[-1]:
                total = ways[-1][before][0] + price
                if after not in now or total < now[after][0]:
                    now[after] = (total, move)
        ways.append(now)
    return ways


def repair(roles: list[str | None], first: str = "start", last: str | None = None) -> list[tuple]:
    """The cheapest moves, one for each turn, from state ``first`` to ``last`` (by default any)."""
    ways, chosen = cheapest(roles, first), []
    state = last or min(ways[-1], key=lambda s: (ways[-1][s][0], STATES.index(s)))
    for now in reversed(ways[1:]):
        chosen.append(now[state][1])
        state = chosen[-1][0]
    return chosen[::-1]


def _block_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = [[cheapest(turns, first)[-1].get(last, (float("inf"),))[0] for first in STATES for last in STATES]
                 for turns in batch["roles"].to_pylist()]
        yield pa.record_batch([batch["conv_id"], batch["block"], pa.array(costs, pa.list_(pa.float64()))], ["conv_id", "block", "costs"])


def _block_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state before and after each block on the cheapest way through a conversation."""
    n = len(STATES)
    for batch in batches:
        found = []
        for blocks in batch["blocks"].to_pylist():
            totals, came = [0.0, *[float("inf")] * (n - 1)], []
            for block in blocks:
                ways = [min((totals[a] + block["costs"][a * n + b], a) for a in range(n)) for b in range(n)]
                totals, before = [w[0] for w in ways], [w[1] for w in ways]
                came.append(before)
            state, states = min(range(n), key=lambda s: totals[s]), []
            for block, before in zip(reversed(blocks), reversed(came)):
                states.append({"block": block["block"], "first": STATES[before[state]], "last": STATES[state]})
                state = before[state]
            found.append(states)
        kind = pa.list_(pa.struct([("block", pa.int64()), ("first", pa.string()), ("last", pa.string())]))
        yield pa.record_batch([batch["conv_id"], pa.array(found, kind)], ["conv_id", "states"])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for turns, first, last in zip(batch["turns"].to_pylist(), batch["first"].to_pylist(), batch["last"].to_pylist()):
            rows = []
            for turn, (before, role, cost, inserted, merged) in zip(turns, repair([t["role"] for t in turns], first, last)):
                opened = "" if merged or before == "start" else CLOSE
                empty = "".join(OPEN.format(r) + CLOSE for r in inserted)
                rows.append({"turn": turn["turn"], "role": role, "cost": cost, "inserted": len(inserted), "merged": merged,
                             "rendered": ("\n" if merged else opened + empty + OPEN.format(role)) + (turn["text"] or "")})
            found.append(rows)
        kind = pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()), ("cost", pa.float64()), ("inserted", pa.int32()),
                                   ("merged", pa.bool_()), ("rendered", pa.string())]))
        yield pa.record_batch([batch["conv_id"], pa.array(found, kind)], ["conv_id", "turns"])


def turn_blocks(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """``conv_id, block, turns``: each conversation cut into runs of at most ``block`` turns, whatever their numbers are."""
    role = F.lower(F.trim("role"))
    for other, usual in SAME_ROLE.items():
        role = F.when(role == other, usual).otherwise(role)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.when(role.isin(*ROLES), role).alias("role"), "text")
    numbered = assign_ordered_ids(rows, ["conv_id", "turn", "role", "text"], 0, "place")
    return (numbered.groupBy("conv_id", F.floor(F.col("place") / block).cast("long").alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))


def repair_conversations(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """Repair and render conversations of ``conv_id, turn, role, text``.

    Returns one row for each turn: ``conv_id, turn, role`` (the repaired one),
    ``cost, inserted`` (empty turns before it), ``merged`` and ``rendered``. The
    rendered parts of a conversation, in order of ``turn`` and with ``CLOSE`` at
    the end, are its text in the chat format.

    Roles are read without regard to case and by their usual other names; a null
    or unknown role is relabelled. A null text is empty. Equal turn numbers are
    ordered by role and text, null ones come first. Turns without a ``conv_id``
    form one conversation.
    """
    blocks = materialize(turn_blocks(turns, block))
    conv = blocks.schema["conv_id"].dataType.simpleString()
    costs = (blocks.select("conv_id", "block", F.col("turns.role").alias("roles"))
             .mapInArrow(_block_costs, f"conv_id {conv}, block long, costs array<double>"))
    states = (costs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "costs"))).alias("blocks"))
              .mapInArrow(_block_states, f"conv_id {conv}, states array<struct<block:long,first:string,last:string>>")
              .select(F.col("conv_id").alias("of"), F.inline("states")).withColumnRenamed("block", "of_block"))
    return (blocks.join(states, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
            .select("conv_id", "turns", "first", "last")
            .mapInArrow(_repaired, f"conv_id {conv}, turns array<struct<turn:long,role:string,cost:double,inserted:int,"
                                   "merged:boolean,rendered:string>>")
            .select("conv_id", F.inline("turns")))
