"""Ordered surrogate keys without a single-task global sort.

Parquet tables have no identity columns, ``monotonically_increasing_id``
depends on partitioning, and ``row_number()`` over an unpartitioned window
moves every row into one task. Instead rows are range-partitioned on the
order, the partition assignment is checkpointed (so a retried task cannot
land in a different partition), rows per partition are counted, a running
sum over those few counts gives each partition's offset, and rows are
numbered within their partition. The ids equal a global ``row_number``
over the order, whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def assign_ordered_ids(df: DataFrame, order: list[Column | str], start, id_col: str = "id",
                       partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` and add ``start`` (a column or number) to get ``id_col``.

    ``order`` must be a total order up to identical rows (ties receive
    consecutive ids in arbitrary order).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = materialize(df.repartitionByRange(n, *order_cols)
                         .withColumn("_part", F.spark_partition_id()))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: the running sum runs over at most n rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part").orderBy(*order_cols)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (start_col + F.col("_before") + F.row_number().over(within)).cast("bigint"))
            .drop("_part", "_before"))


def next_id(df: DataFrame, column: str = "id") -> int:
    """Largest stored id (0 for an empty table): the start for the next ids."""
    row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0
