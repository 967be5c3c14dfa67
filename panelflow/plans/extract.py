"""Extract: one run date's raw API pages to landed bronze records.

Pages of the day's requests are classified, each request is cut at its
first bad or missing page (a request whose first non-ok page is malformed
fails and lands nothing), and the records of kept pages are written as the
run date's bronze partition, replacing it. Page classes and failed
requests are kept as side outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from ..sources import pages as pg
from ..sources.day_files import read_day_files
from .store import StarStore

BRONZE_LAYER = "bronze"
PAGE_CLASS_LAYER = "page_status"
FAILED_LAYER = "failed_requests"
ARCHIVE_LAYER = "imported_day_files"

EXTRACT_COLUMNS = ("fetch_id", "run_date", "page", "pos", "indicator_id", "country_name",
                   "countryiso3code", "date", "value")

BRONZE_LAYER_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("indicator_id", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("countryiso3code", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("has_value_key", T.BooleanType()),
    T.StructField("null_country", T.BooleanType()),
    T.StructField("record", T.StringType()),
    T.StructField("run_date", T.DateType()),
])


@dataclass
class ExtractResult:
    records: DataFrame       # the landed record columns, read back from the written partition
    landed: DataFrame        # the partition with the raw record and fault flags
    page_classes: DataFrame  # fetch_id, page, page_status, pages, n_records
    cutoff: DataFrame        # fetch_id, pages_kept, end_reason, failed
    failed: DataFrame        # fetch_id, end_reason
    path: str


def fault_flags(records: DataFrame, *more: str) -> DataFrame:
    """Unnested records with flags for a missing value key and a missing or null country."""
    return records.select(
        "fetch_id", "page", "pos", "indicator_id", "country_name", "countryiso3code", "date", "value",
        F.coalesce(F.array_contains("_keys", "value"), F.lit(False)).alias("has_value_key"),
        (F.coalesce(~F.array_contains("_keys", "country"), F.lit(True)) | F.col("_country_null"))
        .alias("null_country"), *more)


def kept_records(pages: DataFrame, requests: DataFrame, *more: str):
    """Parse the pages of ``requests`` once: (kept records with fault flags and run date, page classes, cutoff)."""
    parsed = materialize(fault_flags(pg.classified_records(pages), *pg.PAGE_COLUMNS, *more))
    every_page = pg.pages_of(parsed)
    classes = pg.one_of_each_page(every_page)
    cutoff = materialize(pg.page_cutoff(classes))
    records = parsed.where("pos IS NOT NULL").drop("page_status", "pages", "n_records", "total")
    return pg.kept_only(records, cutoff.join(requests, "fetch_id"), pg.copied_pages(every_page)), classes, cutoff


def extract_records(fetch_log: DataFrame, api_pages: DataFrame, run_date):
    """Plan the day's records without writing: (records with fault flags, classes, cutoff)."""
    day = F.lit(str(run_date)).cast("date")
    requests = fetch_log.where(F.col("run_date") == day).select("fetch_id", "run_date")
    pages = pg.with_place(api_pages).join(requests.select("fetch_id"), "fetch_id", "left_semi")
    return kept_records(pages, requests, "record")


def extract_run(store: StarStore, fetch_log: DataFrame, api_pages: DataFrame, run_date) -> ExtractResult:
    """Extract run date ``run_date`` into its bronze partition and return what was landed."""
    landed, classes, cutoff = extract_records(fetch_log, api_pages, run_date)
    path = store.write_partition(BRONZE_LAYER, run_date, landed)
    store.write_partition(PAGE_CLASS_LAYER, run_date, classes.drop("total"))
    failed = cutoff.where("failed").select("fetch_id", "end_reason")
    store.write_partition(FAILED_LAYER, run_date, failed)
    written = store.read_partition(BRONZE_LAYER, run_date, BRONZE_LAYER_SCHEMA)
    return ExtractResult(records=written.select(*EXTRACT_COLUMNS), landed=written,
                         page_classes=classes.drop("total"),
                         cutoff=cutoff.select("fetch_id", "pages_kept", "end_reason", "failed"),
                         failed=failed, path=path)


def strict_extract_run(store: StarStore, fetch_log: DataFrame, api_pages: DataFrame) -> DataFrame:
    """Land only requests whose pages all arrived sound, over every run date; a bad or absent page fails the whole request.

    Requests for the same run date, indicator and codes are attempts at one
    task, of which the last sound one stands. Besides the records, two lists are
    written: failed requests with the page and the reason, and tasks without a
    sound attempt, which are to be fetched again.
    """
    parsed = materialize(pg.classified_records(api_pages).drop("record", "_keys", "_country_null"))
    every_page = pg.pages_of(parsed)
    cutoff = materialize(pg.page_cutoff(pg.one_of_each_page(every_page)))
    task = ["run_date", "indicator_id", "entity_codes"]
    attempts = fetch_log.join(cutoff.select("fetch_id", "pages_kept", "end_reason"), "fetch_id")
    sound = F.col("end_reason") == "complete"
    latest = F.max_by("fetch_id", F.when(sound, F.struct("requested_at", "fetch_id")))
    tasks = materialize(attempts.groupBy(*task).agg(latest.alias("fetch_id")))
    failed = attempts.where(~sound).select("run_date", "fetch_id", (F.col("pages_kept") + 1).alias("page"), "end_reason")
    failed.write.mode("overwrite").parquet(store.layer_path("strict_failed_requests"))
    tasks.where("fetch_id IS NULL").select(*task).write.mode("overwrite").parquet(store.layer_path("strict_missing_tasks"))

    standing = tasks.where("fetch_id IS NOT NULL").select("fetch_id", "run_date")
    records = parsed.where("pos IS NOT NULL").select(*[c for c in EXTRACT_COLUMNS if c != "run_date"], "_place")
    landed = pg.kept_only(records, cutoff.join(standing, "fetch_id"), pg.copied_pages(every_page)).select(*EXTRACT_COLUMNS)
    landed.write.mode("overwrite").partitionBy("run_date").parquet(store.layer_path("strict_bronze"))
    return store.read_layer("strict_bronze", landed.schema).select(*EXTRACT_COLUMNS)


def import_day_files(store: StarStore, root: str) -> DataFrame:
    """Take over an archive of daily files: land their records by run date and return them.

    Run dates that the archive has are replaced, others stay.
    """
    records = read_day_files(store.spark, root)
    (records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("run_date").parquet(store.layer_path(ARCHIVE_LAYER)))
    return store.read_layer(ARCHIVE_LAYER, records.schema)
