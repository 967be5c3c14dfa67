"""Hard negatives: rows of another label that are nearly as like an anchor as its positives are.

Candidates are written to Parquet in blocks, ordered by label and then along a
Hilbert curve, so that a block's vectors lie close together. Each block has a zone
map: the least and greatest value of every dimension. From it, interval
arithmetic bounds the score that any of its vectors can have with an anchor. A
block is sent to an anchor only if that range meets one of the anchor's windows
of wanted scores; the rest are ruled out unread.

Anchors come in groups of neighbours. A group meets a block in one matrix
product, of which only the best rows for each window go on. Groups and blocks
have a fixed size, so memory does not depend on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..operators.keys import assign_ordered_ids
from ..session import materialize

BLOCK = 1024
GROUP = 128
ZONES = 1024
CURVE_BITS = 4
SCALE = 256
MATRIX = "array<struct<id:bigint,label:bigint,vector:array<bigint>>>"


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Where grid cells (a row each, of numbers below ``2**bits``) lie on the Hilbert curve, as sortable bytes.

    Cells that follow one another on the curve are neighbours in the grid.
    """
    axes = cells.astype(np.uint32).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint32(1 << level), np.uint32((1 << level) - 1)
        for axis in axes:
            turned = (axis & bit) > 0
            swapped = np.where(turned, 0, (axes[0] ^ axis) & below).astype(np.uint32)
            axis ^= swapped
            axes[0] ^= np.where(turned, below, swapped)
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flips = np.zeros(axes.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> np.uint32(level)) & 1, np.uint32((1 << level) - 1), np.uint32(0))
    axes ^= flips
    digits = [(axes >> np.uint32(level)) & 1 for level in range(bits - 1, -1, -1)]
    packed = np.packbits(np.concatenate(digits).T.astype(np.uint8), axis=1)
    return [row.tobytes() for row in packed]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of two integer matrices' rows, exact; in floating point where that holds every sum."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    return (left.astype(float) @ right.T.astype(float)).astype(np.int64) if most < 2**53 else left @ right.T


def _curve(low: float, high: float):
    def keys(vectors: pa.Array) -> pa.Array:
        cells = (_matrix(vectors) - low) / max(high - low, 1) * (2**CURVE_BITS - 1)
        return pa.array(hilbert_keys(cells.round()), pa.binary())

    return arrow_udf(keys, "binary")


def _bounds(blocks: pa.Array) -> pa.Array:
    """A zone map for each block: of labels first, then of every dimension."""
    found = []
    for block in blocks:
        labelled = np.column_stack([block.values.field("label").to_numpy(), _matrix(block.values.field("vector"))])
        found.append({"low": labelled.min(0), "high": labelled.max(0)})
    return pa.array(found, pa.struct([("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64()))]))


def score_ranges(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have in each zone."""
    above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return products(above, low) + products(below, high), products(above, high) + products(below, low)


def _wanted(same: bool):
    """Which anchors of a group must read which blocks."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for group, anchors, zones in zip(batch["group"].to_pylist(), batch["anchors"], batch["zones"]):
                labels = anchors.values.field("label").to_numpy()[:, None]
                low, high = (_matrix(zones.values.field(side)) for side in ("low", "high"))
                least, greatest = score_ranges(_matrix(anchors.values.field("vector")), low[:, 1:], high[:, 1:])
                if same:
                    fits = (low[:, 0] <= labels) & (labels <= high[:, 0])
                else:
                    fits = (low[:, 0] != labels) | (labels != high[:, 0])
                meets = np.zeros_like(fits)
                for i, windows in enumerate(anchors.values.field("windows").to_pylist()):
                    for window in windows:
                        meets[i] |= (greatest[i] >= window["low"]) & (least[i] <= window["high"])
                for at, block in enumerate(zones.values.field("block").to_pylist()):
                    if len(chosen := np.flatnonzero(fits[:, at] & meets[:, at])):
                        rows.append((group, block, chosen))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 3,
                                                                  (pa.int64(), pa.int64(), pa.list_(pa.int32())))],
                                  ["group", "block", "chosen"])
    return choose


def _best(same: bool, count: int):
    """The best rows of a block for each window of the anchors that read it."""
    names = ("anchor_id", "window_id", "window_score", "id", "score")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for chosen, anchors, block in zip(batch["chosen"], batch["anchors"], batch["rows"]):
                anchors = anchors.values.take(chosen.values)
                ids, labels = (block.values.field(name).to_numpy() for name in ("id", "label"))
                by_id = np.argsort(ids)
                scores = products(_matrix(anchors.field("vector")), _matrix(block.values.field("vector")))
                for own, label, windows, found in zip(*(anchors.field(n).to_pylist() for n in ("id", "label", "windows")), scores):
                    able = by_id[((labels == label) == same)[by_id] & (ids != own)[by_id]]
                    able = able[np.argsort(-found[able], kind="stable")]
                    falling = -found[able]
                    for window in windows:
                        first, end = np.searchsorted(falling, -window["high"]), np.searchsorted(falling, -window["low"], "right")
                        rows += [(own, window["id"], window["high"], int(ids[i]), int(found[i])) for i in able[first:min(end, first + count)]]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * len(names)], list(names))

    return search


def best_in_windows(anchors: DataFrame, blocks: DataFrame, zones: DataFrame, same: bool, count: int) -> DataFrame:
    """For each window of each anchor, the ``count`` rows with the highest scores in it, ties by smaller id.

    ``same`` says whether rows have the anchor's label or any other.
    """
    groups = materialize(anchors.groupBy("group").agg(F.collect_list(F.struct("id", "label", "vector", "windows")).alias("anchors")))
    parts = zones.agg(F.coalesce(F.max("part"), F.lit(-1))).first()[0] + 1
    asked = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))) if parts else groups.withColumn("part", F.lit(0))
    reads = materialize(asked.join(zones, "part").select("group", "anchors", "zones")
                        .mapInArrow(_wanted(same), "group long, block long, chosen array<int>"))
    found = (reads.join(groups, "group").join(blocks.select("block", "rows"), "block").select("chosen", "anchors", "rows")
             .mapInArrow(_best(same, count), "anchor_id long, window_id long, window_score long, id long, score long"))
    best = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def usable_rows(rows: DataFrame, scale: int) -> DataFrame:
    """``id, label, vector`` of the rows that take part, with whole numbers as components."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    usable = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
              .groupBy(F.col("vec_id").cast("long").alias("id"))
              .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row")))
    return usable.select("id", "row.label", "row.vector")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        scale: int = SCALE) -> DataFrame:
    """Mine hard negatives from ``vec_id, label, embedding``.

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product of two such vectors. An anchor's positives are the ``positives``
    rows of its label with the highest scores. Each gets up to ``negatives``
    rows of other labels: the highest scores that are not above the positive's,
    and at least ``least_percent`` of it. Smaller ids win ties.

    ``is_anchor`` is a condition on ``id``. Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.

    Rows without an id or a label, and vectors that are null or have a null or
    infinite component, take no part. Of rows with the same id, the one with the
    smallest label and vector does. Shorter vectors are filled up with zeros.
    Other columns are ignored; an empty table gives none.
    """
    usable = materialize(usable_rows(rows, scale))
    size, low, high = usable.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    size = max(size or 0, 1)
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), size)), 1, size)
    placed = (usable.withColumn("vector", filled)
              .withColumn("curve", _curve(float(low or 0), float(high or 0))("vector")))
    ordered = materialize(assign_ordered_ids(placed, ["label", "curve", "id"], -1, "place").drop("curve"))
    blocks = materialize(ordered.groupBy(F.floor(F.col("place") / BLOCK).cast("long").alias("block"))
                         .agg(F.collect_list(F.struct("id", "label", "vector")).cast(MATRIX).alias("rows")))
    zone = arrow_udf(_bounds, "struct<low:array<bigint>,high:array<bigint>>")
    zones = materialize(blocks.select("block", zone("rows").alias("zone"))
                        .groupBy(F.floor(F.col("block") / ZONES).cast("int").alias("part"))
                        .agg(F.collect_list(F.struct("block", "zone.low", "zone.high")).alias("zones")))

    anchors = materialize(assign_ordered_ids(ordered.where(is_anchor), ["place"], -1, "nth")
                          .select("id", "label", "vector", F.floor(F.col("nth") / GROUP).cast("long").alias("group")))
    any_score = F.struct(F.lit(0).cast("long").alias("id"), F.lit(-2**62).alias("low"), F.lit(2**62).alias("high"))
    alike = materialize(best_in_windows(anchors.withColumn("windows", F.array(any_score)), blocks, zones, True, positives)
                        .select(F.col("anchor_id").alias("id"), F.col("id").alias("positive_id"), "score"))
    least = F.ceil(F.col("score") * least_percent / 100).cast("long")
    windows = alike.where("score >= 0").groupBy("id").agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), least.alias("low"), F.col("score").alias("high"))).alias("windows"))
    found = best_in_windows(anchors.join(windows, "id"), blocks, zones, False, negatives)
    return found.select("anchor_id", F.col("window_id").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
                        F.col("id").alias("negative_id"), F.col("window_score").alias("positive_score"),
                        F.col("score").alias("negative_score"))
