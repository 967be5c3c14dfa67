"""Landing volume in hourly windows of landing time.

``landing_volume_windows`` counts every row however late: each micro-batch
is reduced to partial counts per (indicator, hour, request) and appended
idempotently; the window totals are the sum of the partials (distinct
requests counted over the request keys). ``late_row_watermark`` uses
Spark's event-time state with a two-day watermark: a window is emitted once
the watermark passes its end, and rows arriving later are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.records import flat_records
from ..sources.tables import BRONZE_RECORDS
from .common import read_batches, run_to_completion, table_stream, write_batch

PARTIAL_SCHEMA = T.StructType([
    T.StructField("indicator_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("null_values", T.LongType()),
])


def hourly_partials(records: DataFrame) -> DataFrame:
    return (records.groupBy("indicator_id", F.window("landed_at", "1 hour").start.alias("window_start"),
                            "fetch_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("value").isNull()).alias("null_values")))


def landing_volume_windows(spark: SparkSession, bronze_path: str, out_path: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None):
    stream = flat_records(table_stream(spark, bronze_path, BRONZE_RECORDS, max_files_per_trigger))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(hourly_partials(batch), out_path, batch_id)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run_to_completion(writer, available_now)


def read_windows(spark: SparkSession, out_path: str) -> DataFrame:
    partials = read_batches(spark, out_path, PARTIAL_SCHEMA)
    return (partials.groupBy("indicator_id", "window_start")
            .agg(F.sum("records").cast("bigint").alias("records"),
                 F.sum("null_values").cast("bigint").alias("null_values"),
                 F.countDistinct("fetch_id").alias("requests")))


def late_row_watermark(spark: SparkSession, bronze_path: str, out_path: str, checkpoint: str,
                       delay: str = "2 days", available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    stream = flat_records(table_stream(spark, bronze_path, BRONZE_RECORDS, max_files_per_trigger))
    counts = (stream.withWatermark("landed_at", delay)
              .groupBy("indicator_id", F.window("landed_at", "1 hour"))
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count_if(F.col("value").isNull()).alias("null_values"))
              .select("indicator_id", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "records", "null_values"))
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return run_to_completion(writer, available_now)


LANDING_VOLUME_WINDOWS_SQL = """
SELECT indicator.id AS indicator_id, date_trunc('hour', landed_at AT TIME ZONE 'UTC') AS window_start,
       count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT fetch_id) AS requests
FROM bronze_records GROUP BY ALL
"""
