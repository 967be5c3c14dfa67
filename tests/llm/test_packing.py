import os
from array import array
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from panelflow.llm.packing import pack_sequences, plan_sequences
from panelflow.llm.tokens import token_pieces

from .texts import ODD, frame, prose


def test_pieces_join_to_the_ids_of_the_vocabulary_file(spark):
    texts = [*ODD, *(prose(i, lines=i * 9) for i in range(12)), "<|endoftext|> is <|endoftext|><|endoftext|>one id <|endof"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {}
    for row in token_pieces(frame(spark, texts)).orderBy("doc_id", "piece").collect():
        ids = got.setdefault(row.doc_id, [])
        assert row.start == len(ids) and row.length == len(row.ids) // 4 <= 1024
        assert row.piece == 0 or row.length == 1024
        ids += array("I", bytes(row.ids))
    for i, text in enumerate(texts):
        assert got[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_sequences_are_full_without_gaps(spark):
    rows = [(i, 1 + crc32(str(i).encode()) % 100, "x") for i in range(3000)] + [(7, 100, None)] * 40
    pieces = spark.createDataFrame(rows, "doc_id long, length long, offset string")
    packed = pack_sequences(pieces, capacity=100).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == sorted((a, b) for a, b, _ in rows)
    ends = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 100
    assert len(ends) <= 1.01 * sum(b for _, b, _ in rows) / 100 + 1


def test_plans_use_every_piece_of_one_sided_histograms():
    for histogram in ({60: 50}, {1: 1005}, {99: 3, 2: 7}, {33: 10, 34: 1}, {}):
        plan = plan_sequences(histogram, 100)
        used = {}
        for times, pattern in plan:
            assert sum(length * n for length, n in pattern.items()) <= 100
            for length, n in pattern.items():
                used[length] = used.get(length, 0) + times * n
        assert used == histogram
    assert sum(times for times, _ in plan_sequences({1: 1005}, 100)) == 11


def test_empty_table_and_wrong_lengths(spark):
    assert pack_sequences(token_pieces(frame(spark, [])).drop("ids")).collect() == []
    with pytest.raises(ValueError):
        pack_sequences(spark.createDataFrame([(1, 2000)], "doc_id long, length long"))
