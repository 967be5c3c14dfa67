"""Pack pieces of known length into as few sequences of a fixed capacity as possible.

Only the histogram of lengths decides the packing. Patterns of two or three
lengths that fill a sequence exactly are enumerated, and non-negative least
squares fits how often each must repeat to use up the histogram. The rounded
repeats are taken out, and the rest is packed longest first, each time with
the longest piece that still fits. A histogram has at most ``capacity`` bins,
so this costs the same for any number of pieces; Spark counts the histogram
and hands every piece its place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import number_within


def full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All patterns of two or three present lengths that add up to ``capacity``; a pair has 0 as its third."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    present[0] = True
    a, b = np.meshgrid(lengths, lengths, indexing="ij")
    c = capacity - a - b
    fits = (a >= b) & (b >= c) & (c >= 0) & present[np.maximum(c, 0)]
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative least squares by an active set: (indexes of the patterns in use, their repeats).

    Each round adds the patterns that would lower the error most, no length
    twice among them, then solves for all patterns in use and drops those that
    turn negative, until none does.
    """
    used, repeats = np.zeros(0, int), np.zeros(0)
    usage = np.zeros((len(histogram), 0))
    tolerance = max(0.5, 1e-6 * histogram.max(initial=0))
    for _ in range(rounds):
        left = histogram - usage @ repeats
        left[0] = 0
        gain = left[patterns].sum(axis=1)
        gain[used] = 0
        taken, new = np.zeros(len(histogram), bool), []
        for p in np.argsort(-gain)[:20_000]:
            if gain[p] <= tolerance or len(new) == 128:
                break
            if not taken[patterns[p][patterns[p] > 0]].any():
                taken[patterns[p]] = True
                new.append(p)
        if not new:
            break
        columns = np.zeros((len(histogram), len(new)))
        for slot in patterns[new].T:
            np.add.at(columns, (slot, np.arange(len(new))), 1)
        columns[0] = 0
        used, usage = np.append(used, new), np.hstack([usage, columns])
        while len(used):
            repeats = np.linalg.solve(usage.T @ usage + 1e-6 * np.eye(len(used)), usage.T @ histogram)
            if (repeats > 0).all():
                break
            used, usage = used[repeats > 0], usage[:, repeats > 0]
            repeats = repeats[repeats > 0]
    return used, repeats


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """Sequences that hold all pieces of the histogram {length: pieces}: (how many, {length: pieces in each})."""
    left = np.zeros(capacity + 1, int)
    for length, pieces in histogram.items():
        left[length] = pieces
    plan = []

    def take(pattern: Counter, most: int) -> None:
        times = min(most, *(left[length] // pieces for length, pieces in pattern.items()))
        if times > 0:
            plan.append((int(times), pattern))
            for length, pieces in pattern.items():
                left[length] -= times * pieces

    if left[capacity]:
        take(Counter([capacity]), left[capacity])
    patterns = full_patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        used, repeats = fit_repeats(patterns, left.astype(float))
        for p in np.argsort(-repeats):
            take(Counter(int(x) for x in patterns[used[p]] if x), int(round(repeats[p])))
    while left.any():
        room, pattern = capacity, Counter()
        while room and (fitting := np.flatnonzero(left[:room + 1])).size:
            length = int(fitting[-1])
            pieces = int(min(room // length, left[length] - pattern[length]))
            if pieces <= 0:  # all of this length are in the pattern: look below it
                below = [x for x in fitting if left[x] > pattern[int(x)]]
                if not below:
                    break
                length = int(below[-1])
                pieces = int(min(room // length, left[length] - pattern[length]))
            pattern[length] += pieces
            room -= length * pieces
        take(pattern, int(left.max()))
    return plan


def pack_sequences(pieces: DataFrame, capacity: int = 1024, length_column: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, using as few sequences as the method can.

    Pieces lie in a sequence without gaps, from offset 0. Lengths must be 1 to
    ``capacity``; others (null, too) raise an error. Repeated rows are pieces of
    their own, and an empty table stays empty. The pieces are stored once in
    the shared checkpoint folder, so carry only the columns that are needed.
    Columns named ``sequence_id`` or ``offset`` are replaced.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    kept = materialize(pieces.select(F.struct(*columns).alias("piece"), F.col(length_column).cast("long").alias("length")))
    histogram = {row.length: row["count"] for row in kept.groupBy("length").count().collect()}
    if wrong := [x for x in histogram if x is None or not 1 <= x <= capacity]:
        raise ValueError(f"lengths outside 1 to {capacity}: {wrong[:5]}")

    # Pieces of one length take the places for it in turn: from is the first piece's number, sequence its sequence.
    next_piece, next_sequence, places = Counter(), 0, []
    for times, pattern in plan_sequences(histogram, capacity):
        offset = 0
        for length in pattern.elements():
            places.append((length, next_piece[length], next_sequence, offset))
            next_piece[length] += times
            offset += length
        next_sequence += times
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 4)
    shift = 1 << 50
    firsts = table[:, 0] * shift + table[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = table[np.searchsorted(firsts, batch["length"] * shift + batch["nth"], side="right") - 1]
            yield batch.assign(sequence_id=at[:, 2] + batch["nth"] - at[:, 1], offset=at[:, 3])[["piece", "sequence_id", "offset"]]

    kind = kept.schema["piece"].dataType.simpleString()
    numbered = number_within(kept, "length", ["piece"], "nth")
    return (numbered.mapInPandas(place, f"piece {kind}, sequence_id long, offset long")
            .select("piece.*", "sequence_id", "offset"))
