"""One entry point per training-data job: ``job(spark, folder)``, where ``folder`` holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import fingerprints as fp
from .chat import repair_conversations
from .common import documents
from .language_model import score_documents
from .near_duplicates import duplicate_classes
from .packing import pack_sequences
from .personal_data import KINDS, find_personal_data, train_judge
from .pieces import encode_pieces
from .quality import judge_quality
from .repeats import remove_repeats
from .secrets import find_secrets
from .sharding import balanced_shards
from .spans import as_text, counts, of_kinds
from .tokens import token_pieces


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces, each with its place in a training sequence of 1024 tokens."""
    pieces = token_pieces(documents(spark, folder))
    return pack_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures, and whether it is kept."""
    return judge_quality(documents(spark, folder), columns=["doc_id"]).select(
        "document.doc_id", *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                      "base_failed", "kept", "common_words")))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The places of every document's secrets, with a digest of those in known formats."""
    found = documents(spark, folder).select("doc_id", find_secrets(F.col("text")).alias("found"))
    known = ("assign", "access", "hex")
    return found.select("doc_id", *counts(F.col("found"), *known),
                        F.sha2(as_text(of_kinds(F.col("found"), *known)), 256).alias("base_sha256"),
                        as_text(F.col("found")).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates, named by the smallest document id in it."""
    return duplicate_classes(documents(spark, folder)).select("doc_id", "class_id")


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, of 24 with near equal bytes, and its slot there."""
    return balanced_shards(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how far it tells a half-replaced text from another document.

    The edited text ends with the beginning of the next document.
    """
    text, following = F.col("text"), F.col("next_text")
    half = F.floor(F.length(text) / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))
    sketched = (fp.with_next_text(documents(spark, folder))
                .select("doc_id", F.length(text).cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
                        fp.sketch(text).alias("own"), fp.sketch(edited).alias("edited"), fp.sketch(following).alias("next")))
    return sketched.select("doc_id", "n_chars", "edited_sha256", fp.as_text(F.col("own")).alias("fingerprint"),
                           fp.as_text(F.col("edited")).alias("edited_fingerprint"),
                           fp.resemblance(F.col("own"), F.col("edited")).alias("near_edited"),
                           fp.resemblance(F.col("own"), F.col("next")).alias("near_next"),
                           fp.distinct_shingles(F.col("own")).alias("distinct_shingles"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The places of every document's personal data, with a digest of those in well-known formats."""
    known, found = find_personal_data(F.col("text"), train_judge(spark))
    spans = documents(spark, folder).select("doc_id", known.alias("known"), found.alias("found"))
    return spans.select("doc_id", *counts(F.col("known"), *KINDS), F.sha2(as_text(F.col("known")), 256).alias("base_sha256"),
                        as_text(F.col("found")).alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability by a model that learns from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_documents(documents(spark, folder), held_out)


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of every conversation in the chat format, with its role repaired."""
    return repair_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives the text again."""
    return encode_pieces(documents(spark, folder)).select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "restored")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of 35 words or more that occur elsewhere, and a digest of the others."""
    return remove_repeats(documents(spark, folder)).select(
        "document.doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("repeats.kept", 256).alias("kept_sha256"),
        F.size("repeats.factors").alias("n_factors"))
