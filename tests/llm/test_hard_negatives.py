"""Hard negatives against a plain search through all rows. All vectors are made up for the tests."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from panelflow.llm import hard_negatives as hn


def _searched(rows, every=3, count=5, least=80):
    """Score every pair of rows in plain Python."""
    usable = {}
    for i, label, vector, _ in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = min(usable.get(i, (99,)), (label, [math.floor(256 * x) for x in vector]))
    found = set()
    for i in (i for i in usable if i % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(usable[i][1], v)), j, label) for j, (label, v) in usable.items() if j != i)
        alike = [(j, -s) for s, j, label in scored if label == usable[i][0]][:count]
        for j, score in alike:
            others = [(k, -s) for s, k, label in scored if label != usable[i][0] and least * score <= -100 * s <= 100 * score]
            found |= {(i, j, rank, k, score, s) for rank, (k, s) in enumerate(others[:count], 1)}
    return found


def _frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, id string")


def test_every_window_gets_its_best_rows(spark, monkeypatch):
    for name, value in (("BLOCK", 16), ("GROUP", 7), ("ZONES", 3)):
        monkeypatch.setattr(hn, name, value)
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, rng.randrange(3), [round(c + rng.gauss(0, 0.2), 1) for c in rng.choice(centres)], "x") for i in range(300)]
    rows += [(i, rng.randrange(3), centres[0], "x") for i in range(300, 360)]  # many equal vectors, so ids decide
    found = hn.mine_hard_negatives(_frame(spark, rows), F.col("id") % 3 == 0)
    assert set(map(tuple, found.collect())) == _searched([(i, lb, np.float32(v).tolist(), x) for i, lb, v, x in rows])


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(None, 1, [1.0, 0.0], "x"), (3, None, [1.0, 0.0], "x"), (6, 1, None, "x"), (9, 1, [nan, 0.0], "x"), (12, 1, [inf, 0.0], "x"),
            (15, 1, [None, 1.0], "x"), (0, 1, [1.0, 0.5], "x"), (0, 1, [1.0, 0.5], "x"), (1, 1, [1.0], "x"), (2, 2, [1.0, -0.25], "x"),
            (4, 2, [], "x"), (5, 2, [0.9, 0.0], "x")]
    found = hn.mine_hard_negatives(_frame(spark, rows), F.col("id") % 3 == 0)
    assert set(map(tuple, found.collect())) == _searched(rows)
    assert hn.mine_hard_negatives(_frame(spark, []), F.col("id") % 3 == 0).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hn.hilbert_keys(grid, bits=3)
    assert len(set(keys)) == len(grid)
    along = grid[sorted(range(len(grid)), key=keys.__getitem__)]
    assert (np.abs(np.diff(along, axis=0)).sum(1) == 1).all()


def test_zone_maps_bound_every_score():
    rng = np.random.default_rng(1)
    anchors, rows = rng.integers(-99, 99, (20, 5)), rng.integers(-99, 99, (50, 5))
    least, greatest = hn.score_ranges(anchors, rows.min(0)[None], rows.max(0)[None])
    scores = anchors @ rows.T
    assert (least <= scores).all() and (scores <= greatest).all()
