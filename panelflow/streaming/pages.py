"""Continuous landing of raw API pages.

Each micro-batch appends its pages to a raw landing area, then re-walks only
the requests it touched, over all of their landed pages. A request is
decided once its walk ends at a terminal page or at a non-ok page; only then
are its kept records emitted (or nothing, if it failed), so no record is
emitted that a later page could exclude. A walk blocked by an absent page
waits until the input is finished (:func:`close_pending`) and is then
closed as ``missing``. Decisions and emitted records are written per batch
id, and a batch heeds the decisions of other batches only, so a replayed
batch rewrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from ..sources import pages as pg
from ..sources.tables import API_PAGES
from .common import read_batches, run_to_completion, table_stream, write_batch

FIRST_CLOSE = 10**9
DECIDED_SCHEMA = T.StructType([T.StructField("fetch_id", T.LongType())])


def _paths(root: str) -> dict:
    return {"raw": f"{root}/raw_pages", "decided": f"{root}/decided", "bronze": f"{root}/bronze"}


def _emit(spark, root: str, fetch_log: DataFrame, fetch_ids: DataFrame, batch_id: int,
          close_missing: bool) -> None:
    p = _paths(root)
    raw = read_batches(spark, p["raw"], API_PAGES)
    pages = pg.with_place(raw).join(fetch_ids, "fetch_id", "left_semi")
    parsed = materialize(pg.classified_records(pages).drop("record", "_keys", "_country_null"))
    every_page = pg.pages_of(parsed)
    cutoff = pg.page_cutoff(pg.one_of_each_page(every_page))
    decided_before = read_batches(spark, p["decided"], DECIDED_SCHEMA, but=batch_id)
    final = cutoff if close_missing else cutoff.where(F.col("end_reason") != "missing")
    final = final.join(decided_before, "fetch_id", "left_anti")
    dated = final.join(fetch_log.select("fetch_id", "run_date"), "fetch_id", "left")
    out = pg.kept_only(parsed.where("pos IS NOT NULL"), dated, pg.copied_pages(every_page)).select(
        "fetch_id", "run_date", "page", "pos", "indicator_id", "country_name",
        "countryiso3code", "date", "value")
    write_batch(out, p["bronze"], batch_id, partition_by=["run_date"])
    write_batch(final.select("fetch_id"), p["decided"], batch_id)


def page_stream_landing(spark: SparkSession, pages_path: str, fetch_log: DataFrame, root: str,
                        checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    stream = table_stream(spark, pages_path, API_PAGES, max_files_per_trigger)
    p = _paths(root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, p["raw"], batch_id)
        touched = batch.select("fetch_id").distinct()
        _emit(spark, root, fetch_log, touched, batch_id, close_missing=False)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run_to_completion(writer, available_now)


def close_pending(spark: SparkSession, root: str, fetch_log: DataFrame) -> None:
    """Close every undecided request as it stands (end of the input).

    Each call has a batch id of its own, after those of the stream. A call that was stopped is done over under its id.
    """
    p = _paths(root)
    raw = read_batches(spark, p["raw"], API_PAGES)
    closes = spark.read.schema("fetch_id long, batch long").option("basePath", p["decided"]).parquet(p["decided"])
    last = closes.where(F.col("batch") >= FIRST_CLOSE).agg(F.max("batch")).first()[0]
    _emit(spark, root, fetch_log, raw.select("fetch_id").distinct(), FIRST_CLOSE if last is None else last + 1, close_missing=True)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("fetch_id", T.LongType()), T.StructField("page", T.IntegerType()),
        T.StructField("pos", T.IntegerType()), T.StructField("indicator_id", T.StringType()),
        T.StructField("country_name", T.StringType()), T.StructField("countryiso3code", T.StringType()),
        T.StructField("date", T.StringType()), T.StructField("value", T.DoubleType()),
        T.StructField("run_date", T.DateType())])
    df = read_batches(spark, _paths(root)["bronze"], schema)
    return df.select("fetch_id", "run_date", "page", "pos", "indicator_id", "country_name",
                     "countryiso3code", "date", "value")
