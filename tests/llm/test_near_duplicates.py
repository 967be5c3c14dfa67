import random

import numpy as np

from panelflow.llm.components import component_labels
from panelflow.llm.near_duplicates import duplicate_classes, keep_one, similar_pairs

from .texts import ODD, frame, prose


def edited(text, changes, seed):
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), changes):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_alignment_equals_the_full_table():
    rng, pairs = random.Random(3), []
    for _ in range(150):
        a = [rng.randrange(30) for _ in range(rng.randint(1, 160))]
        b = [x for x in a if rng.random() > 0.1]
        b = [rng.randrange(30) if rng.random() < rng.choice([0, 0.1, 0.2]) else x for x in b] or [1]
        pairs.append((np.array(a, np.uint64), np.array(b, np.uint64)))
    wanted = [distance(a, b) <= int(0.2 * max(len(a), len(b)) + 1e-9) for a, b in pairs]
    assert 20 < sum(wanted) < 130
    assert list(similar_pairs(pairs)) == wanted


def test_classes_hold_copies_and_edited_copies_only(spark):
    texts, wanted = [], []
    for group in range(12):
        base = prose(group, lines=10)
        for copy in range(1 + group):
            texts.append(base if copy % 3 == 1 else edited(base, copy % 4, 100 * group + copy))
            wanted.append(group)
    # These share a long passage, but are different.
    passage = prose(99, lines=5)
    for i in range(25):
        texts.append(passage + "\n" + prose(200 + i, lines=5))
        wanted.append(100 + i)
    firsts = {}
    for i, group in enumerate(wanted):
        firsts.setdefault(group, i)
    classes = {r.doc_id: r.class_id for r in duplicate_classes(frame(spark, texts)).collect()}
    assert classes == {i: firsts[group] for i, group in enumerate(wanted)}


def test_a_text_with_a_moved_section_is_a_near_duplicate(spark):
    words = prose(5, lines=50, words=20).split()
    moved = words[120:900] + words[:120] + words[900:]
    texts = [" ".join(words), " ".join(moved), prose(6)]
    assert {r.doc_id: r.class_id for r in duplicate_classes(frame(spark, texts)).collect()} == {0: 0, 1: 0, 2: 2}


def test_copies_with_own_additions_join_the_article(spark):
    texts = []
    for article in range(4):
        words, rng = prose(article, lines=20, words=20).split(), random.Random(article)
        texts.append(" ".join(words))
        for copy in range(60):
            at, own = rng.randrange(len(words)), prose(1000 * article + copy + 10, lines=1, words=rng.randint(52, 72))
            texts.append(" ".join([*words[:at], own, *words[at:]]))
    classes = {r.doc_id: r.class_id for r in duplicate_classes(frame(spark, texts)).collect()}
    assert classes == {i: i // 61 * 61 for i in range(len(texts))}


def test_one_document_of_each_class_stays(spark):
    docs = frame(spark, [*ODD, prose(1), edited(prose(1), 2, 5), prose(2), prose(2)], ids=[*range(10), 11, 10, 12, 12])
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    # The null and the empty text are one class, and so are the two long equal ones.
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4, 5, 6, 7, 9, 10, 12]


def test_null_ids_and_empty_tables(spark):
    assert duplicate_classes(frame(spark, [])).collect() == []
    assert len(keep_one(frame(spark, [prose(1)] * 3 + [prose(2)], ids=[None] * 4)).collect()) == 2


def test_different_texts_with_one_id_all_stay(spark):
    kept = keep_one(frame(spark, [prose(1), prose(2), prose(2), prose(3)], ids=[7, 7, 7, 8])).collect()
    assert sorted(r.text for r in kept) == sorted([prose(1), prose(2), prose(3)])


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    labels = component_labels(spark.createDataFrame(links, "a long, c long"), "a", "c").collect()
    assert {r.node: r.label for r in labels} == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)}
