"""Passages that occur more than once in a corpus, by relative Lempel-Ziv parsing.

The corpus is its own reference. Its index has an entry for every run of
``window`` words, with the first place it starts at, and is cut into blocks by
a hash of those words. A document is parsed greedily: a factor starts at a word
whose next ``window`` words start elsewhere too, and goes on for as long as the
text there does. Such factors overlap where one source ends and another begins,
so the runs of words across each boundary are looked up as well. Together,
the factors cover every word of every run that occurs twice.

Most text occurs once and is never indexed. Each run of words contains an
anchor, the least of its short shingles; equal runs have equal anchors. Only
runs whose anchor occurs twice are indexed, a few words in a hundred. Equal
texts repeat as a whole and are not looked up.

Runs are compared by 64-bit hashes: among a trillion different ones, a few
hundred thousand can be taken for another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..session import materialize
from .near_duplicates import mixed

WINDOW = 35
ANCHOR_WORDS = 12
PIECE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_POWERS = {base: np.ones(1, np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64))}


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of a base modulo 2**64, kept for the next call."""
    if len(_POWERS[base]) < count:
        powers = np.full(max(count, PIECE), base, np.uint64)
        powers[0] = 1
        _POWERS[base] = np.cumprod(powers)
    return _POWERS[base][:count]


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for many runs at once, each independent of where the run is."""
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, len(values)))])
    shift = _powers(pow(_BASE, -1, 2**64), len(values) + 1)
    return mixed((totals[ends] - totals[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def _pieces(data: bytes) -> Iterator[bytes]:
    """A text in pieces of about a megabyte, cut at white space."""
    start = 0
    while len(data) - start > PIECE:
        cut = max(data.rfind(c, start, start + PIECE) for c in (b" ", b"\n"))
        if cut <= start:
            break
        yield data[start:cut]
        start = cut
    yield data[start:]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word of a text."""
    found = [np.zeros(0, np.uint64)]
    for piece in _pieces(text.encode("utf-8", "replace")):
        codes = np.frombuffer(piece, np.uint8)
        white = ((codes == 32) | ((codes >= 9) & (codes <= 13))).astype(np.int8)
        edges = np.diff(np.concatenate([[1], white, [1]]))
        found.append(_run_hashes(codes.astype(np.uint64), np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)))
    return np.concatenate(found)


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` words."""
    starts = np.arange(max(len(words) - length + 1, 0))
    return _run_hashes(words, starts, starts + length)


def anchors(shingles: np.ndarray, choices: int) -> np.ndarray:
    """Where the least shingle of every ``choices`` neighbours is; the first of equal ones."""
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(shingles) - choices + 1, PIECE):
        some = np.lib.stride_tricks.sliding_window_view(shingles[at:at + PIECE + choices - 1], choices)
        found.append(np.unique(some.argmin(1) + np.arange(at, at + len(some))))
    return np.unique(np.concatenate(found))


def _text_anchors(window: int):
    kind = pa.list_(pa.struct([("hash", pa.int64()), ("start", pa.int32())]))

    def found(texts: pa.Array) -> pa.Array:
        rows, sizes = [], [0]
        for text in texts:
            shingles = shingle_hashes(word_hashes(text.as_py() or ""), ANCHOR_WORDS)
            at = anchors(shingles, window - ANCHOR_WORDS + 1)
            rows.append((shingles[at].view(np.int64), at.astype(np.int32)))
            sizes.append(len(at))
        parts = [np.concatenate(p) for p in zip(*rows)] if rows else [np.zeros(0, np.int64), np.zeros(0, np.int32)]
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.StructArray.from_arrays(
            [pa.array(p) for p in parts], fields=list(kind.value_type)))

    return arrow_udf(found, "array<struct<hash:bigint,start:int>>")


def _seeds(window: int):
    """Start and hash of the runs of words that contain one of the given anchors; all runs where these are null."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("hash", pa.int64())]))

    def found(texts: pa.Array, marks: pa.Array) -> pa.Array:
        out = []
        for text, near in zip(texts, marks):
            hashes = shingle_hashes(word_hashes(text.as_py() or ""), window)
            wanted = np.arange(len(hashes))
            if near.is_valid:
                edges = np.zeros(len(hashes) + 1, np.int32)
                at = np.asarray(near.as_py(), np.int64)
                np.add.at(edges, np.maximum(at - (window - ANCHOR_WORDS), 0), 1)
                np.add.at(edges, np.minimum(at + 1, len(hashes)), -1)
                wanted = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
            out.append(pa.StructArray.from_arrays([pa.array(wanted.astype(np.int32)), pa.array(hashes[wanted].view(np.int64))],
                                                  fields=list(kind.value_type)))
        sizes = np.cumsum([0, *map(len, out)])
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.concat_arrays(out) if out else pa.array([], kind.value_type))

    return arrow_udf(found, "array<struct<start:int,hash:bigint>>")


def parse(seeds: list[tuple[int, int]], window: int) -> list[tuple[int, int, int]]:
    """Factors (start, words, source) of a text from its repeated runs (start, first place), in order.

    A factor goes on while both the text and its source do. The next one starts
    with the first run that is not within it, so that no run across a boundary is missed.
    """
    factors: list[tuple[int, int, int]] = []
    for start, place in seeds:
        if factors:
            first, words, source = factors[-1]
            if start == first + words - window + 1 and place == source + start - first:
                factors[-1] = (first, words + 1, source)
                continue
        factors.append((start, window, place))
    return factors


FACTOR = pa.struct([("start", pa.int32()), ("words", pa.int32()), ("source", pa.int64())])
FACTORS = "array<struct<start:int,words:int,source:bigint>>"


def _factors(window: int):
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(FACTOR.names, f)) for f in parse([(s["start"], s["source"]) for s in runs], window)]
                         for runs in texts.to_pylist()], pa.list_(FACTOR))

    return arrow_udf(found, FACTORS)


def _cut(window: int):
    """Word counts, factors, and the text that is left without them."""
    kinds = [("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string()), ("factors", pa.list_(FACTOR))]

    def found(texts: pa.Array, copied: pa.Array, factors: pa.Array) -> pa.Array:
        rows = []
        for text, whole, parts in zip(texts, copied, factors):
            words = (text.as_py() or "").encode("utf-8", "replace").split()
            parts = parts.as_py() or []
            if whole.as_py() and len(words) >= window:
                parts = [{"start": 0, "words": len(words), "source": 0}]
            kept, done = [], 0
            for part in parts:
                kept += words[done:part["start"]]
                done = part["start"] + part["words"]
            kept += words[done:]
            rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode(), "factors": parts})
        return pa.array(rows, pa.struct(kinds))

    return arrow_udf(found, f"struct<n_words:bigint,n_removed:bigint,kept:string,factors:{FACTORS}>")


def remove_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Find and remove passages of ``window`` words or more that occur anywhere else in ``docs``, or again in the same text.

    Returns ``document`` (the given row) and ``repeats``: ``n_words``,
    ``n_removed``, ``kept`` (the other words, joined by one space) and
    ``factors`` (``start`` and number of ``words``, and the ``source``, a number
    that is the same for factors copied from the same place). A word goes if any
    run of ``window`` words around it occurs twice. That is judged on the given
    texts, so all copies of a passage go, the first one too.

    Words are parted by ASCII white space. A null text is empty; texts shorter
    than ``window`` and empty tables have no repeats. Repeated rows count as
    copies, whatever their ids are. ``window`` is at least 12.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"a window has {ANCHOR_WORDS} words at least")
    documents = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    content = F.coalesce(F.col(f"document.{text}"), F.lit(""))
    keyed = documents.select("document", F.unhex(F.md5(content)).alias("key"))

    marked = materialize(keyed.select("key", _text_anchors(window)(content).alias("anchors")))
    copied = marked.groupBy("key").count().where("count > 1").select("key")
    # Stored, as is the index below, so that a join can split a hash that very many texts have over tasks.
    common = materialize(marked.select(F.explode("anchors.hash").alias("hash")).groupBy("hash").count()
                         .where("count > 1").select("hash"))
    near = (marked.join(copied, "key", "left_anti").select("key", F.inline("anchors")).join(common, "hash", "left_semi")
            .groupBy("key").agg(F.collect_list("start").alias("marks")))
    reference = materialize(near.select("key", "marks", F.lit(False).alias("copied"))
                            .unionByName(copied.select("key", F.lit(None).cast("array<int>").alias("marks"), F.lit(True).alias("copied"))))

    # Of equal texts, one is indexed and counts as two.
    texts = keyed.select("key", content.alias("text")).groupBy("key").agg(F.first("text").alias("text"))
    seeds = materialize(texts.join(reference, "key").select("key", "copied", F.inline(_seeds(window)(F.col("text"), F.col("marks")))))
    place = F.shiftright(F.xxhash64("key"), 2) + F.col("start")
    index = materialize(seeds.groupBy("hash").agg(F.sum(F.when(F.col("copied"), 2).otherwise(1)).alias("times"), F.min(place).alias("source"))
                        .where("times > 1").select("hash", "source"))
    found = (seeds.where("NOT copied").join(index, "hash").groupBy("key")
             .agg(F.sort_array(F.collect_list(F.struct("start", "source"))).alias("runs"))
             .select("key", _factors(window)("runs").alias("factors"), F.lit(False).alias("copied")))
    factors = materialize(found.unionByName(reference.where("copied").select("key", F.lit(None).cast(FACTORS).alias("factors"), "copied")))
    return (keyed.join(factors, "key", "left")
            .select("document", _cut(window)(content, F.coalesce("copied", F.lit(False)), F.col("factors")).alias("repeats")))
