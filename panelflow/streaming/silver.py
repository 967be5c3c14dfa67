"""Continuous silver: flatten landed bronze records as they arrive and drop unpublished values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.records import flat_records
from ..plans.transform import SILVER_COLUMNS, SILVER_SCHEMA, to_silver
from ..sources.tables import BRONZE_RECORDS
from .common import run_to_completion, table_stream


def silver_stream(spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append silver rows partitioned by run date; the file sink's log makes restarts exact."""
    bronze = table_stream(spark, bronze_path, BRONZE_RECORDS, max_files_per_trigger)
    silver = to_silver(flat_records(bronze, with_landed_at=False))
    writer = (silver.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", silver_path)
              .partitionBy("run_date"))
    return run_to_completion(writer, available_now)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_path).select(*SILVER_COLUMNS)
