"""Streams fed in several micro-batches must end equal to their batch counterparts."""

import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelflow import jobs
from panelflow.config import DEFAULT_PERIODS
from panelflow.operators import pivot
from panelflow.operators.records import flat_records
from panelflow.plans.daily import backfill_runs
from panelflow.plans.report import merge_report
from panelflow.plans.store import StarStore
from panelflow.sources.tables import read_table
from panelflow.streaming import pages as page_streaming
from panelflow.streaming import report as report_streaming
from panelflow.streaming.pages import close_pending, page_stream_landing, read_landed
from panelflow.streaming.report import read_report, streaming_report_refresh
from panelflow.streaming.silver import read_silver, silver_stream
from panelflow.streaming.star import load_landed, loaded_facts, streaming_star_load
from panelflow.streaming.windows import LANDING_VOLUME_WINDOWS_SQL, landing_volume_windows, read_windows
from tests.conftest import odd_dir, scale
from tests.oracle import compare


def _split(df, column, parts):
    """Write a table as several files, one group of ``column`` values each, to stream them in turns."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/src"
    df.repartition(parts, column).write.parquet(out)
    return out


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_silver_stream_in_batches_equals_transform(spark):
    folder = odd_dir()
    bronze = read_table(spark, folder, "bronze_records")
    src = _split(bronze, "run_date", 4)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    silver_stream(spark, src, f"{root}/silver", f"{root}/ck", max_files_per_trigger=1)
    got = read_silver(spark, f"{root}/silver")
    expected = flat_records(bronze).where(F.col("value").isNotNull()).select(
        "fetch_id", "page", "pos", "indicator_id", F.col("country_name").alias("country"),
        F.col("countryiso3code").alias("country_code"), "date", F.col("value").alias("gdp"))
    assert _sorted(got) == _sorted(expected)
    # A restart on the same checkpoint adds nothing.
    silver_stream(spark, src, f"{root}/silver", f"{root}/ck", max_files_per_trigger=1)
    assert read_silver(spark, f"{root}/silver").count() == expected.count()


def test_landing_windows_in_batches(spark):
    folder = scale("sf0.01")
    src = _split(read_table(spark, folder, "bronze_records"), "fetch_id", 5)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing_volume_windows(spark, src, f"{root}/p", f"{root}/ck", max_files_per_trigger=1)
    ok, msg = compare(read_windows(spark, f"{root}/p"), LANDING_VOLUME_WINDOWS_SQL, folder)
    assert ok, msg


def test_page_stream_equals_page_records(spark):
    folder = odd_dir()
    pages = read_table(spark, folder, "api_pages")
    src = _split(pages, "page", 4)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = read_table(spark, folder, "fetch_log")
    page_stream_landing(spark, src, log, root, f"{root}/ck", max_files_per_trigger=1)
    close_pending(spark, root, log)
    got = read_landed(spark, root)
    assert _sorted(got) == _sorted(jobs.page_records(spark, folder))


def test_report_refresh_equals_pivot(spark, new_store):
    folder = odd_dir()
    store = new_store()
    dim, fact = read_table(spark, folder, "country_dim"), read_table(spark, folder, "gdp_fact")
    src = _split(fact, "year", 3)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streaming_report_refresh(store, src, dim, f"{root}/snap", f"{root}/ck", max_files_per_trigger=1)
    got = read_report(spark, f"{root}/snap", dim)
    assert _sorted(got) == _sorted(pivot.period_pivot(dim, fact))
    # The report table has the same rows, though its ids follow the order in which entities came up.
    published = store.read("pivot_gdp_report")
    assert _sorted(published.drop("id")) == _sorted(merge_report(published.limit(0), got, DEFAULT_PERIODS).drop("id"))
    assert published.count() == published.select("id").distinct().count() > 0


def _split_by_landing(df, parts):
    """Write files in landing-time order, one per time slice, as a landing folder receives them."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/src"
    sliced = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy("landed_at")))
    for i in range(1, parts + 1):
        sliced.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(out)
        time.sleep(1.1)
    return out


def test_star_stream_equals_backfill(spark):
    folder = odd_dir()
    bronze = read_table(spark, folder, "bronze_records")
    src = _split_by_landing(bronze, 4)
    store = jobs._store(spark, folder, "t_star_stream")
    streaming_star_load(store, src, store.run_path("stream", "ck"), max_files_per_trigger=1)
    load_landed(store)
    got = loaded_facts(store)
    expected = backfill_runs(jobs._store(spark, folder, "t_star_batch"), flat_records(bronze))
    cols = ["run_date", "fact_id", "fetch_id", "country_id", "iso3_code", "name", "year", "value"]
    assert _sorted(got.select(*cols)) == _sorted(expected.select(*cols))


class Stopped(Exception):
    """Stands for a job that is killed at a certain point."""


def _stop_once(monkeypatch, module, name, when):
    """Let ``name`` do its work and then fail, the first time that ``when`` holds for its arguments."""
    real, stopped = getattr(module, name), []

    def stopping(*args, **kwargs):
        real(*args, **kwargs)
        if not stopped and when(*args):
            stopped.append(True)
            raise Stopped

    monkeypatch.setattr(module, name, stopping)


def test_page_stream_stopped_before_its_commit_loses_and_repeats_nothing(spark, monkeypatch):
    folder = odd_dir()
    src = _split(read_table(spark, folder, "api_pages"), "page", 2)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = read_table(spark, folder, "fetch_log")
    _stop_once(monkeypatch, page_streaming, "write_batch", lambda df, path, *_: path.endswith("decided"))
    with pytest.raises(Exception, match="Stopped"):
        page_stream_landing(spark, src, log, root, f"{root}/ck", max_files_per_trigger=1)
    page_stream_landing(spark, src, log, root, f"{root}/ck", max_files_per_trigger=1)
    close_pending(spark, root, log)
    close_pending(spark, root, log)
    assert _sorted(read_landed(spark, root)) == _sorted(jobs.page_records(spark, folder))


def test_report_stream_replays_a_batch_from_the_snapshot_before_it(spark, new_store, monkeypatch):
    folder = odd_dir()
    store = new_store()
    dim, fact = read_table(spark, folder, "country_dim"), read_table(spark, folder, "gdp_fact")
    src = _split(fact, "year", 2)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    real, stopped = report_streaming.publish_version, []

    def stopping(*args):
        real(*args)
        if args[-1] == 1 and not stopped:
            stopped.append(True)
            raise Stopped

    monkeypatch.setattr(report_streaming, "publish_version", stopping)
    with pytest.raises(Exception, match="Stopped"):
        streaming_report_refresh(store, src, dim, f"{root}/snap", f"{root}/ck", max_files_per_trigger=1)
    streaming_report_refresh(store, src, dim, f"{root}/snap", f"{root}/ck", max_files_per_trigger=1)
    assert _sorted(read_report(spark, f"{root}/snap", dim)) == _sorted(pivot.period_pivot(dim, fact))


def test_star_stream_waits_for_late_rows_and_survives_a_stop(spark):
    def record(fetch_id, day, code, year, landed):
        return (dt.date(2026, 11, day), fetch_id, 1, fetch_id, ("XP.OUT.MKTP.CU", "n"), ("q", code), code, str(year), float(year), landed)

    schema = ("run_date date, fetch_id long, page int, pos int, indicator struct<id:string,value:string>, "
              "country struct<id:string,value:string>, countryiso3code string, date string, value double, landed_at timestamp")
    first = [record(1, 1, "AAA", 2001, dt.datetime(2026, 11, 1)), record(2, 2, "BBB", 2002, dt.datetime(2026, 11, 2))]
    late = [(*record(1, 1, "AAA", 2003, dt.datetime(2026, 12, 1))[:3], 77, *record(1, 1, "AAA", 2003, dt.datetime(2026, 12, 1))[4:])]
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/src"
    land = lambda rows: (spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src))
    store = StarStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t_star_stop")
    land(first)
    streaming_star_load(store, src, store.run_path("ck"))
    land(late)  # thirty days after its request
    streaming_star_load(store, src, store.run_path("ck"))

    def stop(phase):
        raise Stopped

    with pytest.raises(Stopped):
        load_landed(store, "2026-11-01", on_phase=stop)
    load_landed(store)
    assert sorted((r.fetch_id, r.year) for r in loaded_facts(store).collect()) == [(1, 2001), (1, 2003), (2, 2002)]
    assert store.read("gdp_fact").count() == 3 and store.read("country_dim").count() == 2
    land([record(2, 2, "CCC", 2005, dt.datetime(2026, 12, 9))[:3] + (5,) + record(2, 2, "CCC", 2005, dt.datetime(2026, 12, 9))[4:]])
    with pytest.raises(Exception, match="loaded already"):
        streaming_star_load(store, src, store.run_path("ck"))


def test_a_row_for_a_load_that_stopped_half_way_is_not_lost_silently(spark, new_store):
    # Made-up records for the test.
    def record(pos, code):
        return (dt.date(2026, 11, 1), 1, 1, pos, ("XP.OUT.MKTP.CU", "n"), ("q", code), code, "2001", 1.0, dt.datetime(2026, 11, 1 + pos))

    schema = ("run_date date, fetch_id long, page int, pos int, indicator struct<id:string,value:string>, "
              "country struct<id:string,value:string>, countryiso3code string, date string, value double, landed_at timestamp")
    store, src = new_store(), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/src"
    spark.createDataFrame([record(1, "AAA")], schema).coalesce(1).write.mode("append").parquet(src)
    streaming_star_load(store, src, store.run_path("ck"))

    def stop(phase):
        raise Stopped

    with pytest.raises(Stopped):
        load_landed(store, on_phase=stop)
    spark.createDataFrame([record(2, "BBB")], schema).coalesce(1).write.mode("append").parquet(src)
    with pytest.raises(Exception, match="loaded already"):
        streaming_star_load(store, src, store.run_path("ck"))
