"""Loads against a record-by-record walk of the same rules, and resume/rerun behaviour."""

import datetime as dt
import os

import pandas as pd
import pytest

from panelflow import jobs
from panelflow.operators.records import flat_records
from panelflow.plans import load
from panelflow.plans.daily import backfill_runs, etl_run, load_run
from panelflow.sources.tables import read_table
from tests.brute import sequential_load
from tests.conftest import odd_dir, scale

INDICATOR = "XP.OUT.MKTP.CU"
COLS = ["run_date", "fact_id", "fetch_id", "country_id", "iso3_code", "name", "year", "value"]


def _pandas_records(folder):
    b = pd.read_parquet(os.path.join(folder, "bronze_records.parquet"))
    rec = pd.DataFrame({
        "run_date": b.run_date, "fetch_id": b.fetch_id, "page": b.page, "pos": b.pos,
        "indicator_id": b.indicator.map(lambda x: x["id"] if x is not None else None),
        "country_name": b.country.map(lambda x: x["value"] if x is not None else None),
        "countryiso3code": b.countryiso3code.astype(object), "date": b.date.astype(object),
        "value": b.value})
    for c in ("countryiso3code", "date"):
        rec[c] = rec[c].where(rec[c].notna(), None)
    return rec


def _rows(df, cols):
    return sorted(tuple(str(v) if c == "run_date" else v for c, v in zip(cols, r))
                  for r in df.select(*cols).collect())


def _expected(folder, mode, dates=None):
    rec = _pandas_records(folder)
    if dates is not None:
        rec = rec[rec["run_date"].astype(str).isin([str(d) for d in dates])]
    dim = pd.read_parquet(os.path.join(folder, "country_dim.parquet"))
    fact = pd.read_parquet(os.path.join(folder, "gdp_fact.parquet"))
    out, ents, rej = sequential_load(rec, dim, fact, INDICATOR, mode)
    return sorted(tuple(str(x[c]) if c == "run_date" else x[c] for c in COLS) for x in out), ents, rej


@pytest.mark.parametrize("mode", ["skip", "append_new"])
@pytest.mark.parametrize("folder", [odd_dir(), scale("sf0.01")], ids=["odd", "sf0.01"])
def test_backfill_equals_sequential_walk(spark, folder, mode):
    store = jobs._store(spark, folder, "t_backfill")
    got = backfill_runs(store, flat_records(read_table(spark, folder, "bronze_records")), INDICATOR, mode)
    expected, ents, _ = _expected(folder, mode)
    assert _rows(got, COLS) == expected
    # New entities were appended after the stored ones, with the walk's ids and names.
    dims = store.read("country_dim").toPandas()
    stored = pd.read_parquet(os.path.join(folder, "country_dim.parquet"))
    added = dims[~dims["id"].isin(stored["id"])].sort_values("id")
    assert list(added["id"]) == [e["id"] for e in ents]
    assert list(added["name"]) == [e["name"] for e in ents]


def test_load_run_one_date_and_repeat(spark):
    folder = odd_dir()
    records = flat_records(read_table(spark, folder, "bronze_records"))
    dates = sorted({r[0] for r in records.where(f"indicator_id = '{INDICATOR}'")
                   .select("run_date").distinct().collect()})
    day = dates[len(dates) // 2]
    store = jobs._store(spark, folder, "t_load")
    got = load_run(store, records, day, INDICATOR)
    expected, _, _ = _expected(folder, "skip", [day])
    assert _rows(got, COLS) == expected
    # A second load of the same date only adds rows of null codes (they never match).
    again = load_run(store, records, day, INDICATOR)
    assert all(r["iso3_code"] is None for r in again.collect())


def _etl_dates(spark, folder):
    log = read_table(spark, folder, "fetch_log")
    raw = read_table(spark, folder, "api_pages").select("fetch_id")
    return sorted({r[0] for r in log.where(f"indicator_id = '{INDICATOR}'")
                   .join(raw, "fetch_id", "left_semi").select("run_date").collect()})


def test_resume_after_stop_equals_uninterrupted(spark):
    folder = scale("sf0.01")
    day = _etl_dates(spark, folder)[-1]
    log, raw = read_table(spark, folder, "fetch_log"), read_table(spark, folder, "api_pages")
    clean = jobs._store(spark, folder, "t_clean")
    expected = etl_run(clean, log, raw, day)
    for stop_after in ("facts", "entities"):
        resumed = jobs.resume_after_stop(spark, folder, day, stop_after=stop_after)
        cols = [c for c in COLS if c != "run_date"]
        assert _rows(resumed, cols) == _rows(expected, cols)


def test_rerun_replaces_partitions_and_loads_only_null_codes(spark):
    folder = odd_dir()
    day = _etl_dates(spark, folder)[-1]
    store = jobs._store(spark, folder, "t_rerun")
    log, raw = read_table(spark, folder, "fetch_log"), read_table(spark, folder, "api_pages")
    etl_run(store, log, raw, day)
    bronze_1 = sorted(spark.read.parquet(store.partition_path("bronze", day)).collect())
    second = etl_run(store, log, raw, day)
    bronze_2 = sorted(spark.read.parquet(store.partition_path("bronze", day)).collect())
    assert bronze_1 == bronze_2
    assert all(r["iso3_code"] is None for r in second.collect())


def _requests(spark, rows):
    """(fetch_id, code, name, year) as landed rows of one run date."""
    data = [(dt.date(2026, 11, 1), f, 1, i, code, name, year, 1.0) for i, (f, code, name, year) in enumerate(rows)]
    return spark.createDataFrame(data, "run_date date, fetch_id long, page int, pos int, countryiso3code string, "
                                       "country_name string, date string, value double")


def test_a_bad_code_in_many_requests_takes_no_more_rounds(spark, monkeypatch):
    real, calls = load.materialize, []
    monkeypatch.setattr(load, "materialize", lambda df: calls.append(1) or real(df))
    dim = spark.createDataFrame([], "id long, name string, iso3_code string")
    taken = []
    for requests in (2, 50):
        calls.clear()
        pairs = load.batch_pairs(_requests(spark, [(f, "BAD", "n", "2019x") for f in range(requests)] + [(99, "BAD", "n", "2019"), (100, "BAD", "n", "x")]), dim)
        decided = {r.fetch_id: r.accepted for r in load.decide_batches(pairs).collect()}
        assert decided == dict.fromkeys(range(requests), False) | {99: True, 100: True}
        taken.append(len(calls))
    assert taken[0] == taken[1]


def test_rejections_by_code_name_and_year(spark):
    rows = [(1, "LONG", "n", "2019"), (2, "AAA", "n" * 256, "2019"), (3, "BBB", "n", "2019\n"), (4, "CCC", "n", " 2019 "),
            (5, "CCC", "n", "bad"), (5, "DDD", "n", "bad")]
    dim = spark.createDataFrame([], "id long, name string, iso3_code string")
    fact = spark.createDataFrame([], "id long, country_id long, year int, value double")
    plan = load.plan_load(_requests(spark, rows), dim, fact)
    found = {r.fetch_id: (r.bad_year, r.long_code, r.long_name) for r in plan.rejected.collect()}
    assert found == {1: (0, 1, 0), 2: (0, 0, 1), 3: (1, 0, 0), 5: (1, 0, 0)}


class Stopped(Exception):
    """Stands for a load that is killed at a certain point."""


def _stop(phase):
    raise Stopped(phase)


def _made_up_days(spark):
    """Two days that each bring entities of their own, one of them without a code; made up for the test."""
    rows = [(1, 10, "AAA", "One", "2001"), (1, 10, None, "Nameless", "2001"), (1, 11, "BBB", "Two", "2002"),
            (2, 20, "CCC", "Three", "2001"), (2, 20, None, "Nameless", "2003"), (2, 21, "AAA", "One", "2009")]
    data = [(dt.date(2026, 11, day), f, 1, i, INDICATOR, code, name, year, float(i)) for i, (day, f, code, name, year) in enumerate(rows)]
    return spark.createDataFrame(data, "run_date date, fetch_id long, page int, pos int, indicator_id string, countryiso3code string, "
                                       "country_name string, date string, value double")


def _tables(store):
    return [sorted(store.read(name).collect(), key=str) for name in ("country_dim", "gdp_fact")]


def test_a_stopped_load_is_finished_before_the_next_day(spark, new_store):
    records = _made_up_days(spark)
    unbroken, stopped = new_store(), new_store()
    expected = [load_run(unbroken, records, day, INDICATOR).collect() for day in ("2026-11-01", "2026-11-02")]
    with pytest.raises(Stopped):
        load_run(stopped, records, "2026-11-01", INDICATOR, on_phase=_stop)
    second = load_run(stopped, records, "2026-11-02", INDICATOR).collect()
    first = load_run(stopped, records, "2026-11-01", INDICATOR).collect()
    assert [sorted(first), sorted(second)] == [sorted(rows) for rows in expected]
    assert _tables(stopped) == _tables(unbroken)
    # The stopped load was the day's only one. Loading the day again is another, and repeats the entity without a code.
    again = load_run(stopped, records, "2026-11-01", INDICATOR).collect()
    assert [(r.iso3_code, r.year) for r in again] == [(None, 2001)]


def test_dropping_the_tables_gives_up_a_stopped_load(spark, new_store):
    records, store = _made_up_days(spark), new_store()
    with pytest.raises(Stopped):
        backfill_runs(store, records, INDICATOR, on_phase=_stop)
    store.drop_tables()
    facts = backfill_runs(store, records.where("fetch_id = 20"), INDICATOR).collect()
    assert [(r.fact_id, r.country_id) for r in sorted(facts)] == [(1, 1), (2, 2)]
    assert len(_tables(store)[0]) == len(_tables(store)[1]) == 2


def test_an_unreadable_log_is_an_error(spark, new_store):
    store = new_store()
    load_run(store, _made_up_days(spark), "2026-11-01", INDICATOR)
    log = store.run_path("log")
    for name in os.listdir(log):
        if name.endswith(".parquet"):
            with open(os.path.join(log, name), "wb") as file:
                file.write(b"not a log")
    for name in os.listdir(log):
        if name.endswith(".crc"):
            os.truncate(os.path.join(log, name), 0)
    with pytest.raises(Exception, match="(?i)parquet|checksum|crc"):
        load_run(store, _made_up_days(spark), "2026-11-02", INDICATOR)


@pytest.mark.parametrize("folder", [odd_dir(), scale("sf0.01")], ids=["odd", "sf0.01"])
def test_load_after_a_stopped_run_equals_the_backfill(spark, folder):
    got = _rows(jobs.load_after_stopped_run(spark, folder), COLS)
    expected, _, _ = _expected(folder, "skip")
    days = sorted({row[0] for row in expected})[:2]
    assert got == [row for row in expected if row[0] in days]
