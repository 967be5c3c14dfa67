"""Bottom-k sketches of documents: the k smallest hashes of their word shingles.

Sketches of parts merge into the sketch of the whole, and two sketches tell
how alike their texts are, how much of one is in the other, and how many
different shingles there are. All functions are column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import let, words_of

SHINGLE_WORDS = 5
SKETCH_SIZE = 64


def smallest(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    """The k smallest shingle hashes, ascending; null and blank texts have none.

    A shingle is a word with the four before it. Before the first word stand
    blanks, so that short texts have shingles to compare as well.
    """
    blanks = F.array_repeat(F.lit(0).cast("long"), SHINGLE_WORDS - 1)

    def shingles(words: Column) -> Column:
        # Each element is hashed with those after it, and the last ones (started by no full shingle) are cut off.
        rows = F.transform(words, lambda word, i: F.xxhash64(word, *(F.get(words, i + j) for j in range(1, SHINGLE_WORDS))))
        return F.slice(rows, 1, F.size(words) - (SHINGLE_WORDS - 1))

    return smallest(let(F.concat(blanks, F.transform(words_of(text), lambda word: F.xxhash64(word))), shingles), k)


def merged(sketches: list[Column], k: int = SKETCH_SIZE) -> Column:
    """The sketch of all texts together."""
    return smallest(reduce(F.array_union, sketches), k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of shingles that two texts have in common, of all in either; 1 if neither has any."""
    union = merged([a, b], k)
    return F.when(F.size(union) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of different shingles; exact below k."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has, too."""
    common = resemblance(a, b, k) * distinct_shingles(merged([a, b], k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    return F.array_join(F.transform(a, lambda h: F.lower(F.hex(h))), ",")


def with_next_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, text, next_text`` by descending id; after the last document comes the first.

    The ids are cut at quantiles into ranges of about equal size, each sorted on
    its own. The first documents of a range are copied to the end of the one
    before, where the last document finds its next. Null ids come last, equal
    ids in order of their text's hash.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [1 - i / ranges for i in range(ranges)]
    cuts = rows.agg(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0]
    cuts = sorted(set(cuts or []), reverse=True) or [None]  # the first id of each range
    starts = F.array(*map(F.lit, cuts))
    own = F.when(F.col("doc_id").isNull(), len(cuts) - 1).otherwise(F.size(F.filter(starts, lambda c: c >= F.col("doc_id"))) - 1)
    before = F.when(F.col("doc_id").eqNullSafe(F.lit(cuts[0])), len(cuts) - 1).when(
        F.array_contains(starts, F.col("doc_id")), F.col("range") - 1)
    placed = (rows.withColumn("range", own)
              .withColumn("at", F.explode(F.array_compact(F.array(
                  F.struct(F.col("range"), F.lit(False).alias("copy")),
                  F.when(before.isNotNull(), F.struct(before.alias("range"), F.lit(True).alias("copy")))))))
              .select("doc_id", "text", "at.*"))
    order = Window.partitionBy("range").orderBy("copy", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return placed.withColumn("next_text", F.lead("text").over(order)).where(~F.col("copy")).select("doc_id", "text", "next_text")
