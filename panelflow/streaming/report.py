"""Continuous report: per-entity period sums maintained by Spark's aggregation state.

Facts stream in and meet the (static) dimension; the per-entity conditional
sums and counts are a streaming aggregation in update mode. Each micro-batch
publishes the entities whose sums changed into a snapshot (one row per
entity), written as a new version so readers never see a half-written one.
The pivot cells are derived from the snapshot exactly as the batch pivot
derives them, and upserted into the stored report table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_DIVISOR, period_list
from ..operators.pivot import _cells, entity_period_sums
from ..plans.report import merge_report
from ..plans.store import REPORT, StarStore
from ..sources.tables import GDP_FACT
from .common import run_to_completion, table_stream


def _latest_version(spark: SparkSession, path: str, before: int | None = None):
    """The newest snapshot's version; with ``before``, the newest of an earlier batch, which a replayed one starts from."""
    try:
        versions = spark.read.parquet(f"{path}/_versions")
    except AnalysisException:  # no snapshot yet
        return None
    if before is not None:
        versions = versions.where(F.col("version") < before)
    return versions.agg(F.max("version")).first()[0]


def publish_version(snapshot: DataFrame, path: str, version: int) -> None:
    """Write a snapshot, and list its version once it is complete."""
    snapshot.write.mode("overwrite").parquet(f"{path}/v={version}")
    snapshot.sparkSession.createDataFrame([(version,)], "version long").write.mode("append").parquet(f"{path}/_versions")


def streaming_report_refresh(store: StarStore, fact_path: str, dim: DataFrame, out_path: str,
                             checkpoint: str, periods=None, divisor: float = DEFAULT_DIVISOR, available_now: bool = True,
                             max_files_per_trigger: int | None = None):
    """Keep the report table of ``store`` up to date with facts as they arrive.

    A micro-batch that is done over after a stop publishes the same rows again, under the same ids.
    """
    spark, periods = store.spark, period_list(periods)
    store.create_tables([REPORT])
    facts = table_stream(spark, fact_path, GDP_FACT, max_files_per_trigger)
    known = facts.join(dim.select(F.col("id").alias("country_id")), "country_id")
    sums = entity_period_sums(known, periods)

    def publish(batch: DataFrame, batch_id: int) -> None:
        current = _latest_version(spark, out_path, before=batch_id)
        if current is not None:
            old = spark.read.parquet(f"{out_path}/v={current}")
            merged = old.join(batch.select("country_id"), "country_id", "left_anti").unionByName(batch)
        else:
            merged = batch
        publish_version(merged, out_path, batch_id)
        fresh = _pivot(spark.read.parquet(f"{out_path}/v={batch_id}"), dim, periods, divisor)
        store.replace(REPORT, merge_report(store.read(REPORT), fresh, periods))

    writer = (sums.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return run_to_completion(writer, available_now)


def read_report(spark: SparkSession, out_path: str, dim: DataFrame, periods=None,
                divisor: float = DEFAULT_DIVISOR) -> DataFrame:
    periods = period_list(periods)
    version = _latest_version(spark, out_path)
    cols = "id bigint, name string, iso3_code string, " + ", ".join(f"`{p}` double" for p in periods)
    if version is None:
        return spark.createDataFrame([], cols)
    return _pivot(spark.read.parquet(f"{out_path}/v={version}"), dim, periods, divisor)


def _pivot(snap: DataFrame, dim: DataFrame, periods, divisor: float) -> DataFrame:
    return (dim.select("id", "name", "iso3_code").join(snap, dim["id"] == snap["country_id"])
            .select("id", "name", "iso3_code", *_cells(periods, divisor)))
