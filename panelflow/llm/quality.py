"""Quality rules over whole documents, chiefly how often their lines recur across documents.

A line that many documents of one host share (a menu, a notice, a footer) is
boilerplate. Lines are normalised and hashed, documents are counted per host
and line, and lines above the limit are taken out. A document that is left
with little of its own is rejected.

Near copies of one document share all their lines, too, but are no
boilerplate: they are for de-duplication, which keeps one of them. What tells
them apart is how much of its own each document has. A few phrases (three words
with the smallest hash, by several hashes) are drawn from every text. Those that
differ lie outside what all have in common. Their number, over the sum of all the
smallest hashes as parts of the range, estimates how many phrases of its own a
document has, whether the common ones happen to have small hashes or large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import WHITE, let, words_of

# Each makes another order of the same hashes.
_ORDERS = (0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179, 0x3C6EF372FE94F82B, -0x5AB00AC5A0E2C90F, -0x64FA9774C0E2A1D3, -0x12E15E35B500F16F)


def triple_hashes(words: Column) -> Column:
    """A hash of every three words in a row, in text order."""
    rest = F.greatest(F.size(words) - 2, F.lit(0))
    rows = F.arrays_zip(F.slice(words, 1, rest).alias("a"), F.slice(words, 2, rest).alias("b"),
                        F.slice(words, 3, rest).alias("c"))
    return F.transform(rows, lambda w: F.xxhash64(w["a"], w["b"], w["c"]))


def repeated_words(triples: Column) -> Column:
    """How many words lie in three-word windows that occur more than once.

    The windows are sorted with their places, so that equal ones are neighbours.
    """
    def places(ordered: Column) -> Column:
        again = F.filter(F.transform(ordered, lambda t, i: F.when(
            (t["hash"] == F.get(ordered, i - 1)["hash"]) | (t["hash"] == F.get(ordered, i + 1)["hash"]), t["at"])),
            lambda at: at.isNotNull())
        return F.sort_array(again)

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda a, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - a, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    ordered = F.sort_array(F.transform(triples, lambda t, i: F.struct(t.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(triples)) == F.size(triples), 0).otherwise(
        let(let(ordered, places), covered))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier one."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def normal_form(text: Column) -> Column:
    """Lower-case, with 0 for every number and one blank for white space other than line breaks."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]+", "0"), r"[\x20\x09\x0B-\x0D]+", " ")


def without_lines(text: Column, hashes: Column) -> Column:
    """A text without the lines whose normal form has one of these hashes."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(hashes, F.xxhash64(F.trim(normal_form(line))))), "\n")


def lines_of(text: Column) -> Column:
    """The distinct lines of a text as (line, words): a hash of its normal form, and how many words it has."""
    lines = F.filter(F.transform(F.split(normal_form(text), "\n"), F.trim), lambda line: line != "")
    return F.transform(F.array_distinct(lines), lambda line: F.struct(
        F.xxhash64(line).alias("line"), (F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1).alias("words")))


def judge_quality(docs: DataFrame, text_column: str = "text", host_column: str = "source",
                  most_documents: int = 20, least_distinct: float = 1 / 9, least_own: float = 0.3,
                  columns: list[str] | None = None) -> DataFrame:
    """Judge every document; returns it as the struct ``document``, beside the struct ``quality``.

    ``quality`` holds ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words``, ``base_failed`` (fewer than 50 words, or over half of
    them in repeated phrases), ``common_words`` (words in lines shared by more
    than ``most_documents`` distinct documents of the host, if more than
    ``least_distinct`` of their phrases are their own; a line counts once),
    ``kept`` (not failed, and at least ``least_own`` of the words are outside
    common lines) and ``own_text``, the text without common lines.

    ``columns`` names the columns that ``document`` holds; all, if not given. If
    the text is not among them, it is not shuffled, and there is no ``own_text``.

    Two texts with a ninth of their own each are alike by 0.8, the limit for near
    copies. Equal texts count once.

    A null text has no words and fails; a null host is a host of its own.
    Repeated rows get the same judgement. An empty table stays empty.
    """
    words, triples = F.col("words"), F.col("triples")
    columns = docs.columns if columns is None else columns
    texts = (docs.select(F.struct(*columns).alias("document"), F.col(host_column).alias("host"),
                         F.coalesce(F.col(text_column), F.lit("")).alias("text"))
             .withColumn("words", words_of(F.col("text")))
             .withColumn("triples", triple_hashes(words))
             .withColumn("key", F.xxhash64("text")))

    phrases = F.array(*(F.coalesce(F.array_min(F.transform(triples, lambda t, order=order: t.bitwiseXOR(F.lit(order)))), F.col("key"))
                        for order in _ORDERS))
    lines = (materialize(texts.select("host", "key", phrases.alias("phrases"),
                                      F.greatest(F.size(triples), F.lit(1)).alias("size"), lines_of(F.col("text")).alias("lines")))
             .select("host", "key", "phrases", "size", F.inline("lines")))
    often = (lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > most_documents)
             .select(F.col("host").alias("often_host"), F.col("line").alias("often_line")))
    # Copies of a text give equal rows here, and count once.
    seen = materialize(lines.join(often, F.col("host").eqNullSafe(F.col("often_host")) & (F.col("line") == F.col("often_line")))
                       .select("host", "key", "line", "words", "phrases", "size").distinct())
    # What all share gives one phrase, the most frequent one; a document of its own shows in the others.
    part = F.col("phrase") / 2.0**64 + 0.5
    totals = ("texts", "others", "outside", "parts", "size")
    common = (seen.select("host", "line", "size", F.posexplode("phrases").alias("order", "phrase"))
              .groupBy("host", "line", "order", "phrase").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
              .groupBy("host", "line", "order").agg(
                  F.sum("n").alias("texts"), (F.count(F.lit(1)) - 1).alias("others"), (F.sum("n") - F.max("n")).alias("outside"),
                  F.sum(F.col("n") * part).alias("parts"), F.sum("size").alias("size"))
              .groupBy("host", "line").agg(*(F.sum(c).alias(c) for c in totals))
              .where((F.col("others") * F.col("texts") > least_distinct * F.col("size") * F.col("parts"))
                     & (F.col("others") * F.col("texts") > most_documents * len(_ORDERS) * F.col("outside")))
              .select(F.col("host").alias("common_host"), F.col("line").alias("common_line")))
    taken = (seen.join(common, F.col("host").eqNullSafe(F.col("common_host")) & (F.col("line") == F.col("common_line")))
             .groupBy(F.col("host").alias("taken_host"), F.col("key").alias("taken_key"))
             .agg(F.sum("words").alias("common_words"), F.collect_set("common_line").alias("common_lines")))

    text = F.col("text")
    measured = texts.select("document", "host", "key", F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        repeated_words(triples).cast("long").alias("n_repeat_words")).alias("base"))
    failed = (F.col("base.n_words") < 50) | (100 * F.col("base.n_repeat_words") > 50 * F.col("base.n_words"))
    common_words = F.coalesce("common_words", F.lit(0))
    own = F.col("base.n_words") - common_words >= least_own * F.col("base.n_words")
    verdict = [F.col("base.*"), failed.alias("base_failed"), common_words.alias("common_words"), (~failed & own).alias("kept")]
    if text_column in columns:
        # Taken from the document, so that the join carries every text once.
        text = F.coalesce(F.col(f"document.{text_column}"), F.lit(""))
        verdict.append(F.when(F.col("common_lines").isNull(), text).otherwise(without_lines(text, F.col("common_lines"))).alias("own_text"))
    return (measured.join(taken, F.col("host").eqNullSafe(F.col("taken_host")) & (F.col("key") == F.col("taken_key")), "left")
            .select("document", F.struct(*verdict).alias("quality")))
