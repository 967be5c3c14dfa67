"""Expressions and numbering shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body (or a lambda in it) uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE + "+"), "")


def number_within(df: DataFrame, group: str, spread_by: list[str], name: str) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... without bringing a group into one task.

    ``df`` must be stored (it is read twice). Rows are dealt to buckets by a
    hash of ``spread_by``; each bucket is numbered on its own and starts where
    the buckets before it end. One group of any size is thus shared by all tasks.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*spread_by), F.lit(buckets)))
    sizes = dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_bucket").orderBy(*spread_by)
    return (dealt.withColumn("_nth", F.row_number().over(within) - 1)
            .join(starts, [group, "_bucket"])
            .withColumn(name, F.col("_start") + F.col("_nth"))
            .drop("_bucket", "_nth", "_start"))
