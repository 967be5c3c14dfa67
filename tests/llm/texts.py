"""Documents that the tests of text operators share. All content is made up for the tests."""

import random

SCHEMA = "doc_id long, text string, source string, document string, quality int, piece string, text_hash string"


def sentence(rng, words):
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "ne", "su", "el"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def prose(seed, lines=8, words=15):
    rng = random.Random(seed)
    return "\n".join(sentence(rng, words).capitalize() + "." for _ in range(lines))


def frame(spark, texts, ids=None, host="a"):
    """Texts as documents, with extra columns whose names clash with those that operators use."""
    ids = ids if ids is not None else range(len(texts))
    return spark.createDataFrame([(i, t, host, "x", 1, "y", "z") for i, t in zip(ids, texts)], SCHEMA)


ODD = [None, "", " ", "\n\n", "word", "é ü 日本 😀", "a" * 50_000, "one two\n" * 4000, "one two\n" * 4000, "\x00 �"]
