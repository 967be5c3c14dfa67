"""Structure repair against a search through all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest

from panelflow.llm.structure import repair_structure, structure_report

NAMES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
GOOD = re.compile(r"(s?(ua)+)?")
PUTS = ["", "u", "a", "ua", "au"]


def _faults(turns):
    seen, faults = set(), []
    for role, text in turns:
        if not text.strip():
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if text.strip()[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def _searched(turns):
    """The cheapest repair, by trying all: (cost, audit, repaired turns)."""
    choices = []
    for (role, text), fault in zip(turns, _faults(turns)):
        own = [(3, "D", "", [])]
        if fault not in ("blank", "duplicate"):
            more = fault == "truncated"
            own += [(more, "K", role[0], [(role, text)])]
            own += [(2 + more, "R", r, [(NAMES[r], text)]) for r in "ua"]
        choices.append([(2 * len(put) + cost, "I" * len(put) + edit, put + initial, [(NAMES[p], "") for p in put] + kept)
                        for put in PUTS for cost, edit, initial, kept in own])
    choices.append([(2 * len(put), "I" * len(put), put, [(NAMES[p], "") for p in put]) for put in PUTS])
    best = min(((sum(c[0] for c in way), "".join(c[1] for c in way), [t for c in way for t in c[3]])
                for way in product(*choices) if GOOD.fullmatch("".join(c[2] for c in way))), key=lambda w: w[:2])
    return best


def _frame(spark, talks):
    rows = [(i, t, role, text, "x") for i, turns in talks.items() for t, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string")


@pytest.mark.parametrize("block", [1, 256])
def test_repairs_are_the_cheapest_of_all(spark, block):
    rng = random.Random(block)
    talks = {i: [(NAMES[rng.choice("ssuuuaaax")], rng.choice(["Yes.", "No.", "Well", "Who?", " ", "So it goes!"]))
                 for _ in range(rng.randint(1, 3))] for i in range(150)}
    found = {r.conv_id: r for r in structure_report(repair_structure(_frame(spark, talks), block)).collect()}
    for i, turns in talks.items():
        cost, audit, kept = _searched(turns)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        faults = _faults(turns)
        initials = "".join(r[0] for r, _ in turns)
        illegal = sum(initials[k:k + 2] not in ("su", "ua", "au") for k in range(len(initials) - 1))
        assert (found[i].cost, found[i].audit, found[i].repaired_sha256) == (cost, audit, digest), turns
        assert [found[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert (found[i].gaps, found[i].illegal) == (0, illegal)


def test_blocks_do_not_change_a_long_repair(spark):
    rng = random.Random(3)
    talks = {1: [(NAMES[rng.choice("suaaux")], f"{rng.randint(0, 400)}{rng.choice(['.', '', '?'])}") for _ in range(700)]}
    rows = _frame(spark, talks)
    whole = structure_report(repair_structure(rows, 10_000)).collect()
    assert structure_report(repair_structure(rows, 3)).collect() == whole


def test_odd_turns(spark):
    rows = [(None, None, None, None), (None, None, "user", "Hi."), (None, 4, "assistant", "Ho."), (2, 1, "user", None),
            (3, 7, "user", "a" * 300_000 + "."), (3, 9, "assistant", "Yes."), (3, 9, "assistant", "Yes.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.cost, r.audit) for r in structure_report(repair_structure(turns)).collect()}
    assert found == {None: (0, 1, 0, 3, "DKK"), 2: (0, 1, 0, 3, "D"), 3: (1, 0, 1, 3, "KKD")}
    assert structure_report(repair_structure(turns.limit(0))).count() == 0
