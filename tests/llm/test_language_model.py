"""The language model's counts against plain Python, and its probabilities against their definition."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelflow.llm.language_model import CLASSES, END, NUMBERS, OWN_WORDS, LogBilinear, Vocabulary, ending_group, score_documents

from .texts import ODD, frame, prose


def _tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_counts_equal_plain_python(spark):
    texts = [*ODD, *ODD[:3], *(prose(i) for i in range(30))]
    rows = {r.doc_id: r for r in score_documents(frame(spark, texts), F.col("doc_id") % 5 == 0).collect()}
    counts = Counter(t for i, text in enumerate(texts) if i % 5 for t in _tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        tokens = _tokens(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert rows[i].base_score == pytest.approx(base)
        assert rows[i].score < 0


def _model():
    words = [END, *(f"w{i}".encode() for i in range(OWN_WORDS + 500))]
    groups = [ending_group(w) for w in words[OWN_WORDS:]]
    counts = np.arange(len(words), 0, -1)
    return Vocabulary(words, counts, np.bincount(groups, counts[OWN_WORDS:], 64).astype(int), np.bincount(groups, minlength=64))


def test_probabilities_of_all_tokens_add_up_to_one():
    vocabulary = _model()
    model = LogBilinear(vocabulary.classes, vocabulary.number_tokens)
    random = np.random.default_rng(1)
    model.learn(np.append(random.integers(1, NUMBERS, 20_000), 0))
    table = model.class_table()
    for before in ([], [5], [300, 7], [NUMBERS - 1, 4000]):
        texts = np.concatenate([[*before, number] if number == 0 else [*before, number, 0] for number in range(NUMBERS)])
        starts = np.cumsum([0, *(len(before) + 1 + (number > 0) for number in range(NUMBERS))])[:-1]
        found = model.log_probabilities(texts, table)[starts + len(before)]
        assert (10 ** found).sum() == pytest.approx(1, abs=1e-3)
    assert table.shape == (CLASSES,) * 3


def test_texts_are_scored_apart():
    vocabulary = _model()
    model = LogBilinear(vocabulary.classes, vocabulary.number_tokens)
    table = model.class_table()
    texts = [[4, 900, 5, 0], [0], [7, 0], [8000, 8150, 0]]
    together = model.log_probabilities(np.concatenate(texts), table)
    assert together == pytest.approx(np.concatenate([model.log_probabilities(np.array(text), table) for text in texts]))


def test_model_beats_word_counts_on_held_out_texts(spark):
    # Two invented languages: which one a text is in tells much about the next word.
    words = {0: ["ba", "bo", "bi", "bu", "be"], 1: ["ka", "ko", "ki", "ku", "ke"]}
    texts = [" ".join(words[i % 2][zlib.crc32(f"{i}.{j}".encode()) % 5] for j in range(60)) for i in range(400)]
    rows = score_documents(frame(spark, [*texts, None, "Zz unseen"]), F.col("doc_id") % 10 == 0).collect()
    assert len(rows) == 402 and {r.train_tokens for r in rows} == {61 * 360 + 3}
    held_out = [r for r in rows if r.held_out and r.doc_id < 400]
    assert all(r.n_tokens == r.n_known == 61 for r in held_out)
    assert sum(r.score > r.base_score for r in held_out) > 0.95 * len(held_out)
    assert score_documents(frame(spark, []), F.lit(False)).collect() == []


def test_without_training_texts_nothing_is_known(spark):
    rows = score_documents(frame(spark, ["a b", None]), F.lit(True)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in rows] == [(0, 0, 0.0)] * 2
