"""Encode and decode text with a SentencePiece model, as a search for the shortest path.

The model is compiled into a weighted transducer: the normaliser rewrites
characters, each piece is an arc that reads its characters and writes its id,
and a character that no piece has is an arc writing its UTF-8 bytes. Composed
with an input, it gives a lattice, and the path with the least weight is the
encoding. For a unigram model, arcs weigh the pieces' negative log probabilities.

A byte-pair model is defined by the order of merges instead. A sequence of
pieces is what merging yields exactly if this holds for every two neighbours,
so arcs follow one another only where merging both pieces' characters gives
back these two. One path is left, whatever the weights.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"  # stands for a blank within pieces
REMEMBERED = 1_000_000
SHORT = 32


class PieceTransducer:
    """The compiled model. ``encode`` gives the ids of a text, ``decode`` the text of ids."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(model_file, "rb") as stored:
            model.ParseFromString(stored.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that leave characters as they are, and mark blanks, can be compiled")
        self.prefix = BLANK if rules.add_dummy_prefix else ""
        self.merges = model.trainer_spec.model_type == model.trainer_spec.BPE
        kinds = model.SentencePiece
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        byte_of = {i: bytes([byte]) for byte, i in self.bytes.items()}
        self.written_as = [b"" if p.type == kinds.CONTROL else byte_of.get(i, p.piece.encode()) for i, p in enumerate(model.pieces)]
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
        self.arcs = {p.piece: (i, -p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.longest = max(map(len, self.arcs), default=1)
        self.reach: dict[str, int] = {}  # how long the pieces are that start with two characters
        for piece in self.arcs:
            self.reach[piece[:2]] = max(len(piece), self.reach.get(piece[:2], 1))
        # No piece reaches over two characters that are neighbours in none, so texts are encoded in parts between them.
        self.neighbours = {piece[i:i + 2] for piece in self.arcs for i in range(len(piece) - 1)}
        inner = any(BLANK in piece.lstrip(BLANK) for piece in self.arcs)
        self.parts = re.compile(r"(?s).+" if inner else rf"{BLANK}+[^{BLANK}\n]*|[^{BLANK}\n]+|\n")
        self.known_parts: dict[str, tuple[int, ...]] = {}
        self.known_pairs: dict[tuple[str, str], bool] = {}

    def may_follow(self, left: str, right: str) -> bool:
        """Does merging the characters of both pieces, best pair first, end in these two pieces?"""
        pair = (left, right)
        if pair not in self.known_pairs:
            if len(self.known_pairs) > 2 * REMEMBERED:
                self.known_pairs.clear()
            symbols = list(left + right)
            while True:
                weight, at = min(((self.arcs[a + b][1], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.arcs),
                                 default=(0, None))
                if at is None:
                    break
                symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            self.known_pairs[pair] = symbols == [left, right]
        return self.known_pairs[pair]

    def shortest_path(self, text: str) -> tuple[int, ...]:
        """The ids on the least weight's way through the lattice of ``text``."""
        pieces = self.merged_path(text) if self.merges else self.lightest_path(text)
        try:
            return tuple([self.arcs[piece][0] for piece in pieces])
        except KeyError:  # some character has no piece
            return tuple([i for piece in pieces for i in self.written(piece)])

    def lightest_path(self, text: str) -> list[str]:
        """Of each place, the lightest arrival is kept."""
        last, weights = [""] * (len(text) + 1), [0.0] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            weights[end] = float("inf")
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                arc = self.arcs.get(piece)
                if arc is None and start < end - 1:
                    continue
                weight = weights[start] + (arc[1] if arc else 1e6)  # a character without a piece is written as bytes
                if weight < weights[end]:
                    weights[end], last[end] = weight, piece
        place, path = len(text), []
        while place:
            path.append(last[place])
            place -= len(last[place])
        return path[::-1]

    def merged_path(self, text: str) -> list[str]:
        """The only path on which all neighbours may follow one another, looked for with the longest arcs first.

        The characters up to a place merge in one way. So a place from which
        the search had to turn back lies on no path, and is not tried again.
        """
        arcs, pairs, reach = self.arcs, self.known_pairs, self.reach
        path, dead, place, before, size = [], set(), 0, "", len(text)
        furthest = size
        while place < size:
            for end in range(min(furthest, place + reach.get(text[place:place + 2], 1)), place, -1):
                piece = text[place:end]
                if (piece in arcs or end == place + 1) and end not in dead:
                    fits = not before or pairs.get((before, piece))
                    if fits or fits is None and self.may_follow(before, piece):
                        path.append(piece)
                        place, before, furthest = end, piece, size
                        break
            else:
                dead.add(place)
                furthest = place - 1
                place -= len(path.pop())
                before = path[-1] if path else ""
        return path

    def written(self, piece: str) -> list[int]:
        if piece in self.arcs:
            return [self.arcs[piece][0]]
        return [self.bytes.get(byte, self.unknown) for byte in piece.encode("utf-8", "replace")] if self.bytes else [self.unknown]

    def encode_part(self, part: str) -> tuple[int, ...]:
        """The ids of a part between blanks. Short parts are remembered; long ones are made of shorter ones where possible."""
        known = self.known_parts.get(part)
        if known is None:
            if len(part) <= SHORT:
                known = self.shortest_path(part)
                if len(self.known_parts) > REMEMBERED:
                    self.known_parts.clear()
                self.known_parts[part] = known
            else:
                known = tuple([i for start, end in self.unbroken(part) for i in self.shortest_path(part[start:end])])
        return known

    def unbroken(self, part: str) -> Iterator[tuple[int, int]]:
        start = 0
        for i in range(1, len(part)):
            if part[i - 1:i + 1] not in self.neighbours:
                yield start, i
                start = i
        yield start, len(part)

    def encode(self, text: str) -> list[int]:
        """The ids of a text; an empty one has none."""
        if not text:
            return []
        ids: list[int] = []
        for part in self.parts.findall(self.prefix + text.replace(" ", BLANK)):
            ids += self.known_parts.get(part) or self.encode_part(part)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that the inverse transducer writes; bytes that form no character become U+FFFD."""
        written = b"".join(map(self.written_as.__getitem__, ids))
        text = written.decode("utf-8", "replace").replace(BLANK, " ")
        return text[1:] if self.prefix and text.startswith(" ") else text


@cache
def transducer_of(model_file: str) -> PieceTransducer:
    """The compiled model, kept by a worker process from task to task together with the words it remembers."""
    return PieceTransducer(model_file)


def encode_pieces(docs: DataFrame, model_file: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, ids, restored`` for every row: the text's piece ids, and whether decoding them gives the text.

    A null text is an empty one and has no ids. A text that has the sign U+2581
    itself is not restored, since a piece's blank looks the same. By default the
    model is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = transducer_of(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, len(whole), 500)):
                texts = [text.as_py() or "" for text in batch.column(1)]
                ids = [transducer.encode(text) for text in texts]
                yield pa.record_batch([batch.column(0), pa.array(ids, pa.list_(pa.int32())),
                                       pa.array([transducer.decode(i) == text for i, text in zip(ids, texts)])],
                                      ["doc_id", "ids", "restored"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, restored boolean")
