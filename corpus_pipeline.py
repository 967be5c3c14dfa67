"""Prepare a corpus for training: drop poor and repeated documents, remove secrets, pack what is left.

``STAGES`` lists the steps in order. Each is a function of ``(spark, docs,
folder)`` that returns a DataFrame; ``run`` applies them to the ``documents``
table of a folder and stores every step's result in the shared checkpoint
folder, so that the next one starts from files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.common import documents
from panelflow.llm.near_duplicates import keep_one
from panelflow.llm.packing import pack_sequences
from panelflow.llm.quality import judge_quality
from panelflow.llm.secrets import redact_secrets
from panelflow.llm.tokens import token_pieces
from panelflow.session import materialize


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Documents with another text, and ``n_chars`` to match."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that many documents of their host share."""
    return with_text(judge_quality(docs).where("quality.kept").select("document.*", "quality.own_text"), F.col("own_text")).drop("own_text")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_one(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets replaced."""
    return with_text(docs, redact_secrets(F.col("text")))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces, with their ids and their places in training sequences."""
    pieces = materialize(token_pieces(docs).select(F.monotonically_increasing_id().alias("_row"), "*"))
    # Only lengths are needed to find a place, so ids stay out of the packing.
    return pieces.join(pack_sequences(pieces.select("_row", "length")).drop("length"), "_row").drop("_row")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
