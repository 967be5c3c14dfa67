import os
import zlib
from itertools import product

import pytest
import sentencepiece
from pyspark.sql import functions as F

from panelflow.llm import fingerprints as fp
from panelflow.llm.chat import CLOSE, MERGE, INSERT, RELABEL, repair, repair_conversations, turn_blocks
from panelflow.llm.personal_data import find_personal_data, train_judge
from panelflow.llm.pieces import PieceTransducer, encode_pieces
from panelflow.llm.sharding import balanced_shards, least_loaded
from panelflow.llm.spans import running_totals

from .texts import ODD, frame, prose


@pytest.fixture(scope="module")
def judge(spark):
    return train_judge(spark)


def test_personal_data_in_known_and_spelled_formats(spark, judge):
    # Made up for the test; the card number is a public test number.
    texts = ["é ann.b@mail.example.org, 10.20.30.40 or 300.1.1.1; 4111 1111 1111 1111 and +1 (202) 555-0143.",
             "please contact anna12 at mail dot com", "The order 20240117 of 2023 had 12 parts.", None, "", "a@b.c@d.e _x@y.z", prose(1)]
    known, found = find_personal_data(F.col("text"), judge)
    rows = frame(spark, texts).select("text", known.alias("known"), found.alias("found")).collect()
    cut = lambda row, spans: [(s.kind, row.text[s.start:s.end]) for s in spans]
    assert cut(rows[0], rows[0].known) == [("email", "ann.b@mail.example.org"), ("ip", "10.20.30.40"),
                                           ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143")]
    assert rows[0].found == rows[0].known
    assert not rows[1].known and cut(rows[1], rows[1].found) == [("email", "anna12 at mail dot com")]
    assert [r.found for r in rows[2:5]] == [[], [], []]
    assert cut(rows[5], rows[5].known) == [("email", "a@b.c"), ("email", "_x@y.z")]
    assert rows[6].found == []


def test_places_of_very_many_matches(spark, judge):
    known, _ = find_personal_data(F.col("text"), judge)
    spans = frame(spark, ["x@y.zz " * 3000]).select(known.alias("s")).first().s
    assert [(s.start, s.end) for s in spans] == [(7 * i, 7 * i + 6) for i in range(3000)]
    assert spark.range(1).select(running_totals(F.sequence(F.lit(1), F.lit(1500)))).first()[0][-1] == 1500 * 1501 // 2


def test_role_repair_is_the_cheapest_of_all():
    def price(roles):
        return sum(move[2] for move in repair(roles))

    assert price(["system", "user", "assistant", "user"]) == 0
    assert price(["user", "user"]) == MERGE
    assert price(["assistant"]) == min(RELABEL, INSERT)
    assert price(["user", None, "user"]) == RELABEL
    for roles in product(["system", "user", "assistant", None], repeat=4):
        state = "start"
        for before, after, _, inserted, merged in repair(list(roles)):
            assert before == state
            state = after
            assert not inserted or not merged


def test_long_conversations_are_repaired_across_blocks(spark):
    roles = ["Human", "gpt", "user", "user", None, "assistant", "system", "bot"] * 40
    rows = [(1, i, role, f"t{i}", 0.0) for i, role in enumerate(roles)] + [(2, None, None, None, 0.0), (None, 1, "user", "x", 1.0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost double")
    whole = repair_conversations(turns, block=10_000).orderBy("conv_id", "turn").collect()
    parts = repair_conversations(turns, block=7).orderBy("conv_id", "turn").collect()
    assert sum(r.cost for r in whole) == sum(r.cost for r in parts)
    assert len(parts) == len(rows)
    text = "".join(r.rendered for r in parts if r.conv_id == 1) + CLOSE
    spoken = [part.split("|>\n")[0] for part in text.split("<|")[1:] if not part.startswith("end")]
    assert all(a != b for a, b in zip(spoken, spoken[1:])) and spoken[0] == "user"
    assert repair_conversations(turns.limit(0)).collect() == []


def test_turns_without_numbers_are_spread_over_blocks(spark):
    # Made-up turns: most have no conversation, and their numbers are null or repeated.
    rows = [(None, i % 3 or None, "user", f"t{i}") for i in range(500)] + [(1, None, "bot", f"t{i}") for i in range(100)]
    blocks = turn_blocks(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), block=50)
    sizes = [len(r.turns) for r in blocks.collect()]
    assert sum(sizes) == 600 and max(sizes) <= 50


def test_shards_keep_equal_texts_together_and_are_even(spark):
    texts = [*ODD[:6], *(prose(i % 300, lines=3) for i in range(900))]
    rows = balanced_shards(frame(spark, texts), shards=5).collect()
    assert len(rows) == len(texts)
    assert {(r.doc_id, r["size"], r.text_crc32) for r in rows} == {
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    place, load, slots = {}, [0] * 5, {}
    for r in rows:
        assert place.setdefault(texts[r.doc_id] or "", r.shard) == r.shard
        load[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(load) < 1.02 * min(load)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert balanced_shards(frame(spark, [])).collect() == []
    assert least_loaded({"a": 5, "b": 4, "c": 3, "d": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_sketches_estimate_likeness_and_merge(spark):
    a, b = prose(1, lines=40), prose(2, lines=40)
    row = spark.createDataFrame([(a, a + "\n" + b, b, None)], "a string, ab string, b string, none string").select(
        *(fp.sketch(F.col(c)).alias(c) for c in ("a", "ab", "b", "none"))).select(
        fp.resemblance(F.col("a"), F.col("ab")).alias("half"), fp.resemblance(F.col("a"), F.col("b")).alias("other"),
        fp.containment(F.col("a"), F.col("ab")).alias("inside"), fp.distinct_shingles(F.col("a")).alias("n"),
        fp.resemblance(fp.merged([F.col("a"), F.col("b")]), F.col("ab")).alias("parts"),
        fp.resemblance(F.col("none"), F.col("none")).alias("none")).first()
    assert abs(row.half - 0.5) < 0.2 and row.other < 0.1 and row.inside > 0.7
    assert abs(row.n - 600) < 200 and row.parts > 0.9 and row.none == 1


def test_next_text_follows_descending_ids(spark):
    for ids in ([5], [3, 1, 2], list(range(50)), [None, 4, 9]):
        docs = frame(spark, [f"t{i}" for i in ids], ids=ids)
        order = sorted(ids, key=lambda i: (i is None, -(i or 0)))
        wanted = {f"t{i}": f"t{order[(k + 1) % len(order)]}" for k, i in enumerate(order)}
        assert {r.text: r.next_text for r in fp.with_next_text(docs).collect()} == wanted
    assert fp.with_next_text(frame(spark, [])).collect() == []


def test_pieces_equal_those_of_the_model(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, ours = sentencepiece.SentencePieceProcessor(model_file=path), PieceTransducer(path)
    texts = [t for t in ODD if t and len(t) < 40_000] + [prose(1), "def f(x):\n    return x ** 2", "internationalization", "....... !!"]
    for text in texts:
        assert ours.encode(text) == model.encode(text)
    rows = encode_pieces(frame(spark, [None, "", "a  b ", "▁"])).orderBy("doc_id").collect()
    assert [(len(r.ids), r.restored) for r in rows][:2] == [(0, True)] * 2
    assert rows[2].restored and not rows[3].restored
