"""Repeated passages against a plain count of all runs of words. All texts are made up for the tests."""

import random
from collections import Counter

from panelflow.llm.repeats import parse, remove_repeats
from tests.llm.texts import ODD, frame, prose


def _left(texts, window):
    """The words that lie in no repeated run, for each text."""
    words = [(t or "").encode().split() for t in texts]
    runs = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    left = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if runs[tuple(w[i:i + window])] > 1 for k in range(window)}
        left.append(b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return left


def _kept(spark, texts, window=35):
    rows = remove_repeats(frame(spark, texts), window=window).select("document.doc_id", "repeats.*").collect()
    for row in rows:
        assert row.n_removed == row.n_words - len(row.kept.encode().split())
    return [row.kept for row in sorted(rows, key=lambda r: r.doc_id)]


def test_all_repeated_runs_go(spark):
    rng = random.Random(2)
    passages = [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (34, 35, 36, 60, 200)]
    texts = [prose(i, lines=3) + "\n" + " \t".join(rng.sample(passages, rng.randint(0, 3))) + " " + prose(i + 500, lines=2) for i in range(60)]
    texts += [texts[0]] * 3 + [passages[3] + " x " + passages[3], passages[4][100:] + " " + passages[3][:90]]
    assert _kept(spark, texts) == _left(texts, 35)


def test_short_windows_over_few_words(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randint(0, 80))) for _ in range(200)]
    assert _kept(spark, texts, 12) == _left(texts, 12)


def test_odd_texts(spark):
    assert _kept(spark, ODD) == _left(ODD, 35)
    assert _kept(spark, []) == []


def test_factors_follow_their_source():
    runs = [(3, 100), (4, 101), (5, 102), (6, 7), (7, 8), (20, 21)]
    assert parse(runs, 10) == [(3, 12, 100), (6, 11, 7), (20, 10, 21)]
