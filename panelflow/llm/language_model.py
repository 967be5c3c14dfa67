"""A log-bilinear language model, trained with noise-contrastive estimation.

The model predicts a token from the vectors of the two tokens before it: their
sum, weighted by place, is multiplied with every candidate's vector. It first
predicts a class: one of the most frequent words, or a group of words with like
endings. Then it predicts the word within the group by the words' own vectors.
Both are normalised exactly, by matrix products: for classes after all pairs
once, within groups for each token. Words beyond some thousand are a group's
rest, in which they have the share that their count gives.

Spark counts all words and hands out the training documents. Each task makes a
pass over its share, and the mean of the tasks' parameters is where the next
round starts, with other documents. So the model learns from every token, and
the number of tasks grows with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

END = b"\n"  # no word has white space
FREQUENT, ENDINGS = 192, 64
CLASSES = FREQUENT + ENDINGS
OWN_WORDS = 8128
NUMBERS = OWN_WORDS + ENDINGS  # words with own vectors, then the rest of each group
DIMENSIONS, NOISE, GROUP_NOISE = 16, 32, 8
BATCH, GROUP_BATCH, SCORED = 4096, 16384, 1024
ROUNDS, SHARE, LEAST = 3, 1 << 22, 3_000_000
KNOWN_WORDS = 200_000
PUNCTUATION = b".,;:!?*$%&#\"')("


def tokens_of(text: str | None) -> list[bytes]:
    """Words in lower case (A to Z alone), then the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def ending_group(word: bytes) -> int:
    return crc32(word.rstrip(PUNCTUATION)[-3:]) % ENDINGS


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts; words are binary. Tasks add up before anything is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens_of(text.as_py()))
                if len(counts) > 500_000:
                    yield pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})
                    counts.clear()
        yield pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The end and the most frequent words, with their counts, and the totals of each group's rest."""

    words: list[bytes]
    counts: np.ndarray
    rest_tokens: np.ndarray
    rest_words: np.ndarray

    def __post_init__(self):
        own = self.words[:OWN_WORDS]
        groups = np.fromiter(map(ending_group, self.words), np.int64, len(self.words))
        self.places = {word: i for i, word in enumerate(self.words)}
        self.numbers = np.where(np.arange(len(groups)) < OWN_WORDS, np.arange(len(groups)), OWN_WORDS + groups)
        self.number_tokens = np.zeros(NUMBERS)
        self.number_tokens[:len(own)] = self.counts[:OWN_WORDS]
        self.number_tokens[OWN_WORDS:] = self.rest_tokens
        self.classes = np.concatenate([np.arange(FREQUENT), np.full(OWN_WORDS - FREQUENT, FREQUENT), np.arange(FREQUENT, CLASSES)])
        self.classes[FREQUENT:len(own)] += groups[FREQUENT:OWN_WORDS]
        self.tokens = int(self.number_tokens.sum())
        self.distinct = len(own) + int(self.rest_words.sum())

    def look_up(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``words`` or -1, number for the model) of each token."""
        places = np.fromiter(map(self.places.get, tokens, repeat(-1)), np.int64, len(tokens))
        numbers = self.numbers[places] if len(self.words) else np.zeros(len(tokens), np.int64)
        for i in np.flatnonzero(places < 0):
            numbers[i] = OWN_WORDS + ending_group(tokens[i])
        return places, numbers


def vocabulary(counts: DataFrame) -> Vocabulary:
    """At most KNOWN_WORDS words come to the driver."""
    top = counts.orderBy(F.col("word") != F.lit(bytearray(END)), F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    words, numbers = top["word"].to_pylist(), top["n"].to_numpy()

    def rests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n, w = set(words[:OWN_WORDS]), np.zeros(ENDINGS), np.zeros(ENDINGS)
        for batch in batches:
            pairs = [(ending_group(x), c) for x, c in zip(batch["word"].to_pylist(), batch["n"].to_pylist()) if x not in own]
            at, c = np.array(pairs, np.int64).reshape(-1, 2).T
            n += np.bincount(at, c, ENDINGS)
            w += np.bincount(at, minlength=ENDINGS)
        yield pa.record_batch({"group": np.arange(ENDINGS), "n": n.astype(np.int64), "w": w.astype(np.int64)})

    totals = np.zeros((ENDINGS, 2), np.int64)
    for k, n, w in counts.mapInArrow(rests, "group long, n long, w long").groupBy("group").agg(F.sum("n"), F.sum("w")).collect():
        totals[k] = n, w
    return Vocabulary(words, numbers, totals[:, 0], totals[:, 1])


class LogBilinear:
    """Vectors of context tokens and of classes, weights of the two places, vectors of words within groups, and biases."""

    shapes = ((CLASSES, DIMENSIONS), (CLASSES, DIMENSIONS), (2, DIMENSIONS), (CLASSES,), (NUMBERS, DIMENSIONS), (NUMBERS,))

    def __init__(self, classes: np.ndarray, number_tokens: np.ndarray):
        self.classes, random = classes, np.random.default_rng(11)
        counts = number_tokens + 0.1
        of_class = np.bincount(classes, counts, CLASSES)
        self.noise, self.share = of_class / of_class.sum(), counts / of_class[classes]
        # Numbers by class; within a class, each has a stretch as long as its share, which noise is drawn from.
        self.members = np.argsort(classes, kind="stable")
        self.starts = np.searchsorted(classes[self.members], np.arange(CLASSES + 1))
        self.stretches = np.cumsum(self.share[self.members])
        self.ranks = np.argsort(self.members)
        self.places = self.ranks - self.starts[classes]
        parts = [random.normal(0, 0.1, self.shapes[0]), random.normal(0, 0.1, self.shapes[1]), np.full(self.shapes[2], 0.5),
                 np.log(self.noise), np.zeros(self.shapes[4]), np.log(self.share)]
        self.parts = [part.astype(np.float32) for part in parts]
        self.squares = [np.full(part.shape, 1e-6, np.float32) for part in parts]
        self.up_to, self.log_noise = np.cumsum(self.noise)[:-1], np.log(NOISE * self.noise).astype(np.float32)
        self.log_share = np.log(GROUP_NOISE * self.share).astype(np.float32)
        self.random = np.random.default_rng(13)

    def contexts(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The classes of the two tokens before each one, for texts in a row, each closed by an end. Before a text stand ends."""
        classes, end = self.classes[numbers], self.classes[numbers[-1:]]
        before = np.concatenate([end, classes[:-1]])
        return np.where(np.concatenate([numbers[-1:], numbers[:-1]]) == numbers[-1], end, np.concatenate([end, before[:-1]])), before

    def learn(self, numbers: np.ndarray) -> None:
        """One pass over the tokens of some texts, in random order: noise-contrastive steps with AdaGrad."""
        rows = np.column_stack([*self.contexts(numbers), numbers]).astype(np.uint16)
        order = self.random.permutation(len(rows))
        for start in range(0, len(order), GROUP_BATCH):
            some = rows[order[start:start + GROUP_BATCH]].astype(np.int64)
            for at in range(0, len(some), BATCH):
                self._learn_classes(some[at:at + BATCH, :2], self.classes[some[at:at + BATCH, 2]])
            # Sorted by class and word, so that what belongs to one of them is added up in one go.
            some = some[self.classes[some[:, 2]] >= FREQUENT]
            some = some[np.argsort(self.ranks[some[:, 2]].astype(np.uint16), kind="stable")]
            if len(some):
                self._learn_words(some[:, :2], some[:, 2])

    def _state(self, context: np.ndarray) -> np.ndarray:
        vectors, places = self.parts[0], self.parts[2]
        return (vectors * places[0])[context[:, 0]] + (vectors * places[1])[context[:, 1]]

    def _learn_classes(self, context: np.ndarray, target: np.ndarray) -> None:
        candidates, bias = self.parts[1], self.parts[3]
        noise = np.searchsorted(self.up_to, self.random.random(NOISE))
        state, log_noise = self._state(context), self.log_noise
        odds = np.einsum("ij,ij->i", state, candidates[target]) + (bias - log_noise)[target]
        pull, push = 1 / (1 + np.exp(odds)), -1 / (1 + np.exp(-(state @ candidates[noise].T + (bias - log_noise)[noise])))
        to_candidates, to_bias = _sums(target, pull[:, None] * state, CLASSES), np.bincount(target, pull, CLASSES).astype(np.float32)
        np.add.at(to_candidates, noise, push.T @ state)
        np.add.at(to_bias, noise, push.sum(axis=0))
        self._step(context, pull[:, None] * candidates[target] + push @ candidates[noise], {1: to_candidates, 3: to_bias})

    def _learn_words(self, context: np.ndarray, word: np.ndarray) -> None:
        """Within groups; the noise is the same for all tokens of a group. Words are in order of ``ranks``."""
        words, bias = self.parts[4], self.parts[5] - self.log_share
        drawn = np.arange(FREQUENT, CLASSES)[:, None] + self.random.random((ENDINGS, GROUP_NOISE))
        drawn = self.members[np.minimum(np.searchsorted(self.stretches, drawn), self.starts[FREQUENT + 1:, None] - 1)]
        state = self._state(context)
        pull = 1 / (1 + np.exp(np.einsum("ij,ij->i", state, words[word]) + bias[word]))
        to_state, to_words = pull[:, None] * words[word], np.zeros_like(words)
        firsts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        to_words[word[firsts]] = np.add.reduceat(pull[:, None] * state, firsts, axis=0)
        to_bias = np.bincount(word, pull, NUMBERS).astype(np.float32)
        ends = np.searchsorted(self.classes[word], np.arange(FREQUENT, CLASSES + 1))
        for others, a, b in zip(drawn, ends, ends[1:]):
            if a < b:
                push = -1 / (1 + np.exp(-(state[a:b] @ words[others].T + bias[others])))
                to_state[a:b] += push @ words[others]
                np.add.at(to_words, others, push.T @ state[a:b])
                np.add.at(to_bias, others, push.sum(axis=0))
        self._step(context, to_state, {4: to_words, 5: to_bias})

    def _step(self, context: np.ndarray, to_state: np.ndarray, gradients: dict[int, np.ndarray], rate: float = 0.1) -> None:
        """Move the given parts, and those that make up the state."""
        vectors, places = self.parts[0], self.parts[2]
        sums = [_sums(context[:, i], to_state, CLASSES) for i in (0, 1)]
        gradients[0] = sums[0] * places[0] + sums[1] * places[1]
        gradients[2] = np.stack([(vectors * total).sum(axis=0) for total in sums])
        for i, gradient in gradients.items():
            gradient /= len(context)
            self.squares[i] += gradient * gradient
            self.parts[i] += rate * gradient / np.sqrt(self.squares[i])

    def values(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self.parts + self.squares])

    def set_values(self, values: np.ndarray) -> None:
        ends = np.cumsum([0, *(part.size for part in self.parts + self.squares)])
        cut = [values[a:b].reshape(shape).astype(np.float32) for a, b, shape in zip(ends, ends[1:], self.shapes * 2)]
        self.parts, self.squares = cut[:len(self.shapes)], cut[len(self.shapes):]

    def class_table(self) -> np.ndarray:
        """The log probability of every class (last axis) after every pair of classes."""
        vectors, candidates, places, bias, *_ = self.parts
        table = np.empty((CLASSES, CLASSES, CLASSES), np.float32)
        for first in range(CLASSES):
            table[first] = _normalised((vectors[first] * places[0] + vectors * places[1]) @ candidates.T + bias)
        return table

    def log_probabilities(self, numbers: np.ndarray, table: np.ndarray) -> np.ndarray:
        """The log10 probability of each token of some texts, given ``class_table``."""
        vectors, _, places, _, words, word_bias = self.parts
        (first, second), classes = self.contexts(numbers), self.classes[numbers]
        found, before = table[first, second, classes].astype(float), (vectors * places[0], vectors * places[1])
        by_class = np.argsort(classes, kind="stable")
        ends = np.searchsorted(classes[by_class], np.arange(FREQUENT, CLASSES + 1))
        for group, (a, b) in enumerate(zip(ends, ends[1:]), FREQUENT):
            members = self.members[self.starts[group]:self.starts[group + 1]]
            own, bias = words[members].T, word_bias[members]
            for at in range(a, b, SCORED):
                some = by_class[at:min(at + SCORED, b)]
                scores = (before[0][first[some]] + before[1][second[some]]) @ own + bias
                picked, most = scores[np.arange(len(some)), self.places[numbers[some]]], scores.max(axis=1)
                scores -= most[:, None]
                found[some] += picked - most - np.log(np.exp(scores, out=scores).sum(axis=1))
        return found / np.log(10)


def _sums(at: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows for each place."""
    order, sums = np.argsort(at.astype(np.uint16), kind="stable"), np.zeros((size, rows.shape[1]), np.float32)
    at = at[order]
    firsts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    sums[at[firsts]] = np.add.reduceat(rows[order], firsts, axis=0)
    return sums


def _normalised(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _joined(texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint16), *(np.frombuffer(text.as_buffer(), np.uint16) for text in texts)]).astype(np.int64)


def train_model(texts: DataFrame, words: Vocabulary) -> LogBilinear:
    """Train on all tokens of stored texts, given as ``row`` and ``numbers``; small corpora are gone over several times."""
    model = LogBilinear(words.classes, words.number_tokens)
    if not words.tokens:
        return model
    passes, tasks = -(-LEAST // words.tokens), -(-words.tokens // (ROUNDS * SHARE))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = 0
        for batch in batches:
            numbers = _joined(batch["numbers"])
            learned += len(numbers)
            for _ in range(passes if len(numbers) else 0):
                model.learn(numbers)
        if learned:
            values = model.values().astype(float)
            yield pa.record_batch({"at": np.arange(len(values)), "value": values * learned, "weight": np.full(len(values), float(learned))})

    for turn in range(ROUNDS):
        share = texts.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == turn).select("numbers")
        means = (share.repartition(tasks).mapInArrow(fit, "at long, value double, weight double")
                 .groupBy("at").agg((F.sum("value") / F.sum("weight")).alias("value")).toArrow())
        if len(means):
            values = np.empty(len(means))
            values[means["at"].to_numpy()] = means["value"].to_numpy()
            model.set_values(values)
    return model


def numbered_documents(rows: DataFrame, words: Vocabulary) -> DataFrame:
    """Each row of ``doc_id, held_out, text`` with its tokens' numbers and what their counts alone tell.

    ``by_count`` and ``in_rest`` are the log10 probabilities of the tokens by
    their counts, among all tokens and within the groups' rests, without the counts
    of the words in ``rare``, which are beyond the most frequent ones.
    """
    known = rows.sparkSession.sparkContext.broadcast(words)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known.value
        log_counts = np.append(np.log10(words.counts + 0.1), 0)
        log_all = np.log10(words.tokens + 0.1 * (words.distinct + 1))
        log_rest = np.log10(words.rest_tokens + 0.1 * (words.rest_words + 1))
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            found = []
            for row, text in enumerate(batch["text"], row + 1):
                tokens = tokens_of(text.as_py())
                places, numbers = words.look_up(tokens)
                in_rest, by_count = numbers >= OWN_WORDS, log_counts[places]
                found.append({"row": row, "numbers": numbers.astype(np.uint16).tobytes(),
                              "by_count": by_count.sum() - len(tokens) * log_all,
                              "in_rest": (by_count[in_rest] - log_rest[numbers[in_rest] - OWN_WORDS]).sum(),
                              "rare": [tokens[i] for i in np.flatnonzero(places < 0)]})
            table = pa.RecordBatch.from_pylist(found, pa.schema([
                ("row", pa.int64()), ("numbers", pa.binary()), ("by_count", pa.float64()), ("in_rest", pa.float64()),
                ("rare", pa.list_(pa.binary()))]))
            yield pa.record_batch([batch["doc_id"], batch["held_out"], *table.columns], ["doc_id", "held_out", *table.schema.names])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(classify, f"doc_id {kind}, held_out boolean, row long, numbers binary, by_count double, "
                                     "in_rest double, rare array<binary>")


def score_documents(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document with a model that learns from those not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. ``base_score`` is the text's log10 probability by word counts alone,
    with 0.1 added to each; ``score`` is the model's. A null text is an empty one:
    a single end. Without any training text all scores rest on the added 0.1.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_column).alias("text"))
    counts = materialize(word_counts(rows.where("not held_out")))
    words = vocabulary(counts)
    numbered = materialize(numbered_documents(rows, words))
    model = train_model(numbered.where("not held_out"), words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.class_table()
        for batch in batches:
            scores = pa.array([], pa.float64())
            if len(batch):
                ends = np.cumsum([0, *batch["n_tokens"].to_pylist()])
                scores = pa.array(np.add.reduceat(model.log_probabilities(_joined(batch["numbers"]), table), ends[:-1]))
            yield pa.record_batch([*batch.columns[1:], scores], [*batch.schema.names[1:], "by_model"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    n_tokens = (F.octet_length("numbers") / 2).cast("long").alias("n_tokens")
    scored = (numbered.select("numbers", "doc_id", "held_out", "row", n_tokens, F.size("rare").alias("n_rare"), "by_count", "in_rest")
              .mapInArrow(score, f"doc_id {kind}, held_out boolean, row long, n_tokens long, n_rare int, by_count double, "
                                 "in_rest double, by_model double"))
    # Words beyond the most frequent: their counts are joined, and add the same to both scores.
    rest = (numbered.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("log_counts"), F.count("n").alias("n_rest")))
    log_counts = F.coalesce("log_counts", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - F.col("n_rare") + F.coalesce("n_rest", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"), (F.col("by_count") + log_counts).alias("base_score"),
        (F.col("by_model") + F.col("in_rest") + log_counts).alias("score"))
