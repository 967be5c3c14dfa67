"""Byte-level BPE token ids of whole documents, cut into pieces of bounded length."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's authors split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


END_OF_TEXT = "<|endoftext|>"


def byte_bpe(ranks_file: str) -> tiktoken.Encoding:
    """The encoding of a file of BPE ranks, whose next id stands for the end of a text."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_pieces(docs: DataFrame, vocabulary: str | None = None, size: int = 1024, end_id: int = 2,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every document, add ``end_id`` and cut those longer than ``size`` into pieces.

    Returns ``doc_id, piece, start, length, ids``: ``ids`` holds the piece's
    token ids as little-endian unsigned 32-bit integers, ``start`` counts the
    document's ids before it. All pieces of a cut document but the first have
    exactly ``size`` ids. A null text is an empty one and gives a single end
    id; ``<|endoftext|>`` within a text is one id, as in the vocabulary. Repeated
    rows are encoded each, and an empty table gives none. ``vocabulary`` is a file of BPE ranks; by default ``byte_bpe_50k.tiktoken``
    in the folder TOKENIZER_DIR names, read on each executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        encoding = byte_bpe(path)
        for batch in batches:
            columns: tuple[list, ...] = ([], [], [], [], [])
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = array("I", encoding.encode(text.as_py() or "", allowed_special="all"))
                ids.append(end_id)
                total = len(ids)
                cuts = [0, *range(total % size or size, total, size), total]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    for column, value in zip(columns, (key, piece, start, stop - start, ids[start:stop].tobytes())):
                        column.append(value)
            types = (batch.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  names=["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, piece int, start long, length long, ids binary")
