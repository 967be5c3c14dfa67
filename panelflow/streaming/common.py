"""Stream sources and sink helpers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files under ``path`` (a folder or a glob of files) with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_completion(writer, available_now: bool = True):
    """Start a stream writer; with ``available_now`` process everything present, then stop."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def write_batch(df: DataFrame, path: str, batch_id, partition_by=None) -> None:
    """Write one micro-batch's output under ``path/batch=<id>``, replacing a replayed attempt."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType, but: int | None = None) -> DataFrame:
    """All micro-batch outputs written by :func:`write_batch` (empty when none exist yet).

    ``but`` leaves out one batch: a replayed batch must not see what its first attempt wrote.
    """
    with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    try:
        rows = spark.read.schema(with_batch).option("basePath", path).parquet(f"{path}/batch=*")
    except AnalysisException:  # nothing written yet
        return spark.createDataFrame([], schema)
    return (rows if but is None else rows.where(rows["batch"] != but)).drop("batch")
