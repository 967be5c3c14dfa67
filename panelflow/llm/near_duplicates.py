"""Near-duplicate documents by Order MinHash and banded alignment.

A document's five-word shingles are labelled with their occurrence number and
ordered by a hash. The few smallest, put back in text order, are one sketch;
other hashes give more sketches. Unlike plain MinHash, a sketch also depends
on the order of what two texts share, as edit distance does.

Documents with a common sketch form a bucket, and each is compared with one of
them only, the bucket's first, so a bucket of any size costs one comparison a
member. The first is the document that meets most others over all its buckets:
an article comes before its copies with additions, which are like the article
but not like each other.

The others go on to the next round in smaller buckets, with another first. All
are sketched anew there, also those that were like the first, since a document
that was not can still be like one of them. One that shares just a passage with
the first is also sketched from its other shingles, where it meets its true
likes. Rounds end when no bucket has a document left to link. Links are then
merged into classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import component_labels

SHINGLE_WORDS = 5
SKETCHES = 24
SKETCH_SHINGLES = 3
SIMILARITY = 0.8

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_SEEDS = np.random.default_rng(7).integers(1, 2**63, SKETCHES, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    return np.fromiter(map(crc32, text.encode("utf-8", "replace").split()), np.uint64)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, in text order; a shorter text is one shingle."""
    count = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    hashes = np.zeros(count, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        hashes = mixed(hashes + words[i:i + count] + np.uint64(i + 1))
    return hashes


def labelled(hashes: np.ndarray) -> np.ndarray:
    """Make repeats distinct by their occurrence number."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    if new.all():
        return hashes
    places = np.arange(len(hashes))
    occurrence = np.empty(len(hashes), np.uint64)
    occurrence[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return np.where(occurrence > 0, mixed(hashes + occurrence), hashes)


def sketch_keys(hashes: np.ndarray, seeds: np.ndarray = _SEEDS) -> np.ndarray:
    """One 64-bit key per seed, from its smallest shingles in text order."""
    hashes = labelled(hashes)
    keep = min(SKETCH_SHINGLES, len(hashes))
    at_once = max(1, 4_000_000 // max(1, len(hashes)))  # bounds the memory a very long text takes
    keys = []
    for first in range(0, len(seeds), at_once):
        ranked = mixed(hashes[None, :] ^ seeds[first:first + at_once, None])
        smallest = np.sort(np.argpartition(ranked, keep - 1, axis=1)[:, :keep], axis=1)
        key = np.zeros(len(ranked), np.uint64)
        for place in smallest.T:
            key = mixed(key + hashes[place])
        keys.append(key)
    return np.concatenate(keys)


def aligned_distances(pairs: list[tuple[np.ndarray, np.ndarray]], band: int) -> np.ndarray:
    """Edit distances of word sequences, many pairs at a time; exact up to ``band``, else larger than it.

    Only cells within ``band`` of the diagonal are computed, one row of every pair at once.
    """
    sizes = np.array([(len(a), len(b)) for a, b in pairs])
    rows, width = sizes[:, 0].max(), 2 * band + 1
    left = np.zeros((len(pairs), rows), np.uint64)
    right = np.full((len(pairs), rows + width), 2**63, np.uint64)
    for i, (a, b) in enumerate(pairs):
        left[i, :len(a)] = a
        right[i, band:band + len(b)] = b[:rows + width - band]
    steps, far = np.arange(width, dtype=np.int32), np.int32(1 << 28)
    cells = np.where(steps >= band, steps - band, far)[None, :].repeat(len(pairs), 0).astype(np.int32)
    result = np.full(len(pairs), far)
    ends = sizes[:, 1] - sizes[:, 0] + band
    inside = (ends >= 0) & (ends < width)
    for row in range(rows + 1):
        if row:
            changed = cells + (left[:, row - 1, None] != right[:, row - 1:row - 1 + width])
            changed[:, :-1] = np.minimum(changed[:, :-1], cells[:, 1:] + 1)
            cells = np.minimum.accumulate(changed - steps, axis=1) + steps
        done = np.flatnonzero(inside & (sizes[:, 0] == row))
        result[done] = cells[done, ends[done]]
    return result


def similar_pairs(pairs: list[tuple[np.ndarray, np.ndarray]], similarity: float = SIMILARITY) -> np.ndarray:
    """For each pair of word sequences: is 1 - distance / longer length at least ``similarity``?"""
    similar, waiting = np.zeros(len(pairs), bool), []
    for i, (a, b) in enumerate(pairs):
        allowed = int((1 - similarity) * max(len(a), len(b)) + 1e-9)
        both = min(len(a), len(b))
        differ = np.flatnonzero(a[:both] != b[:both])
        start = int(differ[0]) if len(differ) else both
        a, b = a[start:], b[start:]
        both = min(len(a), len(b))
        differ = np.flatnonzero(a[len(a) - both:][::-1] != b[len(b) - both:][::-1])
        end = int(differ[0]) if len(differ) else both
        a, b = a[:len(a) - end], b[:len(b) - end]
        if max(len(a), len(b)) <= allowed:
            similar[i] = True
        elif abs(len(a) - len(b)) <= allowed:
            _, counts = np.unique(np.concatenate([np.unique(a), np.unique(b)]), return_counts=True)
            if (counts == 1).sum() <= 2 * allowed:  # an edit changes at most two distinct words
                waiting.append((i, a, b, allowed))
    band = 16
    while waiting:
        waiting.sort(key=lambda w: len(w[1]))
        later, at_once = [], max(1, 16_384 // band)
        for first in range(0, len(waiting), at_once):
            block = waiting[first:first + at_once]
            distances = aligned_distances([(a, b) for _, a, b, _ in block], band)
            for (i, a, b, allowed), distance in zip(block, distances):
                if distance <= band or allowed <= band:
                    similar[i] = distance <= allowed
                else:
                    later.append((i, a, b, allowed))
        waiting, band = later, 4 * band
    return similar


def shingle_likeness(a: np.ndarray, b: np.ndarray) -> float:
    """What two texts' distinct shingles have in common, as a share of all of them."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / max(1, len(a) + len(b) - shared)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, keys = [], []
        for node, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if len(hashes := shingles(word_hashes(text.as_py()))):
                nodes.append(node)
                keys.append(mixed(sketch_keys(hashes) ^ _SEEDS))
        yield pa.record_batch({
            "key": pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)),
            "node": pa.array(np.repeat(np.array(nodes, np.int64), SKETCHES))})


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buckets = pa.list_(pa.struct([("key", pa.int64()), ("open", pa.bool_())]))
    for whole in batches:
        for batch in (whole.slice(i, 1000) for i in range(0, len(whole), 1000)):
            words = [(word_hashes(a.as_py()), word_hashes(b.as_py())) for a, b in zip(batch["text"], batch["first_text"])]
            similar = similar_pairs(words)
            again = []
            for i, ((a, b), old) in enumerate(zip(words, batch["buckets"].to_pylist())):
                if similar[i] and not old:
                    again.append([])
                    continue
                mine, others = shingles(a), shingles(b)
                if not similar[i]:  # a moved section is far by edit distance
                    similar[i] = shingle_likeness(mine, others) >= SIMILARITY
                rest = mine[:0] if similar[i] else mine[~np.isin(mine, others)]
                keys = np.array([bucket["key"] for bucket in old], np.int64).view(np.uint64)
                found = []
                for part in (mine, rest):
                    if len(part) and len(keys):  # a bucket's key is the seed of its members' next sketch
                        keys = mixed(keys + np.uint64(1))
                        found += [{"key": int(key), "open": bucket["open"] and not similar[i]}
                                  for key, bucket in zip(mixed(sketch_keys(part, keys) + keys).view(np.int64), old)]
                again.append(found)
            yield pa.record_batch({"node": batch["node"], "first": batch["first"], "similar": pa.array(similar),
                                   "again": pa.array(again, buckets)})


def similar_links(texts: DataFrame) -> DataFrame:
    """Links ``node, first`` that connect similar texts; ``texts`` has ``node`` (a text's hash), ``id`` and ``text``."""
    # A member is open while its bucket has shown it no text that it is like.
    members = materialize(texts.select("node", "text").mapInArrow(_sketches, "key long, node long")
                          .distinct().withColumn("open", F.lit(True)))
    first_ids = texts.groupBy("node").agg(F.min("id").alias("id"))
    compared, involved = [], None
    while True:
        sizes = materialize(members.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.max("open").alias("any_open"))
                            .where("size > 1 and any_open").select("key", "size"))
        if sizes.isEmpty():
            break
        met = materialize(members.join(sizes, "key"))
        weights = met.groupBy("node").agg(F.sum("size").alias("weight"))
        firsts = materialize(met.join(weights, "node").groupBy("key")
                             .agg(F.max(F.struct("weight", "node")).alias("f")).select("key", F.col("f.node").alias("first")))
        # In a bucket of two, nobody is left to meet.
        bucket = F.when(F.col("size") > 2, F.struct("key", "open"))
        pairs = materialize(met.join(firsts, "key").where("node != first")
                            .groupBy("node", "first").agg(F.collect_set(bucket).alias("buckets")))
        if involved is None:  # each text that is compared, once; later rounds need no others
            nodes = pairs.select(F.explode(F.array("node", "first")).alias("node")).distinct()
            chosen = first_ids.join(nodes, "node").toDF("chosen_node", "chosen_id")
            same = (F.col("node") == F.col("chosen_node")) & F.col("id").eqNullSafe(F.col("chosen_id"))
            involved = materialize(texts.join(chosen, same).select("node", "text").dropDuplicates(["node"]))
        both = (pairs.join(involved, "node")
                .join(involved.select(F.col("node").alias("first"), F.col("text").alias("first_text")), "first"))
        compared.append(materialize(both.mapInArrow(
            _compared, "node long, first long, similar boolean, again array<struct<key:long,open:boolean>>")))
        members = compared[-1].select("node", F.explode("again").alias("b")).select("b.key", "node", "b.open")
    links = [c.where("similar").select("node", "first") for c in compared]
    return reduce(DataFrame.union, links) if links else members.select("node", F.col("node").alias("first")).limit(0)


def _labelled_texts(texts: DataFrame) -> DataFrame:
    """``node, id, label`` of every distinct text: its smallest id, and the node that names its class."""
    labels = component_labels(similar_links(texts), "node", "first")
    firsts = texts.groupBy("node").agg(F.min("id").alias("id"))
    return materialize(firsts.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.select("id", "text", F.xxhash64("text").alias("node"))


def duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The class of every document: ``doc_id, text_hash, class_id``, one row per row of ``docs``.

    Documents are in one class if their texts are equal, or linked by texts
    that share at least 0.8 of their five-word shingles, or whose words differ
    by an edit distance of at most a fifth of the longer one. The former are
    found with near certainty. ``class_id`` is the smallest id in the class.
    Null texts count as empty ones, which are one class; a null id is a class's
    id only if there is no other.
    """
    texts = _texts(docs, id_column, text_column)
    linked = _labelled_texts(texts)
    classes = materialize(linked.groupBy("label").agg(F.min("id").alias("class_id")))
    of_node = linked.join(classes, "label").select("node", "class_id")
    return (texts.select("id", "node").join(materialize(of_node), "node")
            .select(F.col("id").alias("doc_id"), F.col("node").alias("text_hash"), "class_id"))


def keep_one(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without near duplicates: of each class, the one with the smallest id stays, with all its columns.

    Classes are told apart by their texts, so documents that share an id, or have none, are not lost.
    """
    order = F.struct(F.col("id").isNull().alias("without"), "id", "node")
    chosen = (_labelled_texts(_texts(docs, id_column, text_column)).groupBy("label").agg(F.min(order).alias("chosen"))
              .select(F.col("chosen.id").alias("chosen_id"), F.col("chosen.node").alias("chosen_hash")))
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.col(id_column).alias("id"),
                       F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("text_hash"))
    return (rows.join(chosen, F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("text_hash") == F.col("chosen_hash")))
            .dropDuplicates(["id", "text_hash"]).select("document.*"))
