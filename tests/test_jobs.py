"""Jobs over landed records, pages and tables against plain statements of their results."""

import datetime as dt
import math

import pytest

from panelflow import jobs
from panelflow.operators import entities
from panelflow.operators.landing import entity_selection, repeated_observations
from tests.conftest import odd_dir, scale
from tests.oracle import duck

FOLDERS = pytest.mark.parametrize("folder", [odd_dir(), scale("sf0.01")], ids=["odd", "sf0.01"])


def test_only_the_chosen_codes_and_indicator_are_selected(spark):
    # Made-up records; codes are compared exactly.
    codes = ["ABC", "abc", "ABC ", "", None, "XYZ", "ABC"]
    rows = [(i, None, 1, 0, "X" if i < 6 else "Y", None, code, "2020", 1.0) for i, code in enumerate(codes)]
    records = spark.createDataFrame(rows, "fetch_id long, run_date date, page int, pos int, indicator_id string, country_name string, "
                                          "countryiso3code string, date string, value double")
    for chosen in (["ABC", ""], spark.createDataFrame([("ABC",), ("",), ("ABC",), (None,)], "code string")):
        assert sorted(r.fetch_id for r in entity_selection(records, chosen, "X").collect()) == [0, 3]


@FOLDERS
def test_unanswered_codes(spark, folder):
    tables = duck(folder)
    raw = {f for f, in tables.execute("SELECT DISTINCT fetch_id FROM api_pages").fetchall()}
    answered = {(r.fetch_id, r.countryiso3code) for r in jobs.page_records(spark, folder).collect()}
    answered |= {(f, c) for f, c in tables.execute("SELECT DISTINCT fetch_id, countryiso3code FROM bronze_records").fetchall() if f not in raw}
    asked = {(f, c) for f, codes in tables.execute("SELECT fetch_id, entity_codes FROM fetch_log").fetchall() for c in codes or []}
    got = [(r.fetch_id, r.requested_code) for r in jobs.unanswered_entities(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == asked - answered


@FOLDERS
def test_one_day_is_extracted_and_transformed(spark, folder):
    day = jobs.latest_extract_date(spark, folder)
    landed = jobs.extract_run(spark, folder)
    assert sorted(map(repr, landed.collect())) == sorted(repr(r) for r in jobs.page_records(spark, folder).collect() if r.run_date == day)
    published = duck(folder).execute("SELECT fetch_id, page, pos, value FROM bronze_records WHERE value IS NOT NULL "
                                     "AND run_date = (SELECT max(run_date) FROM bronze_records)").fetchall()
    assert sorted((r.fetch_id, r.page, r.pos, r.gdp) for r in jobs.transform_run(spark, folder).collect()) == sorted(published)


def test_tables_are_created_once_and_reset(spark):
    columns = jobs.create_star_tables(spark, odd_dir()).collect()
    assert [r.column_name for r in columns if r.table_name == "gdp_fact"] == ["id", "country_id", "year", "value"]
    assert [r.column_name for r in columns if r.table_name == "pivot_gdp_report"][3:] == [f"y{y}" for y in range(2019, 2024)]
    assert {(r.existed, r.present) for r in jobs.reset_star_tables(spark, odd_dir()).collect()} == {(True, False)}


def test_the_report_has_what_the_daily_load_added(spark):
    loaded = {r.iso3_code for r in jobs.etl_run(spark, odd_dir()).collect() if r.year in range(2019, 2024) and r.iso3_code}
    reported = {(r.iso3_code or "").rstrip() for r in jobs.etl_then_report(spark, odd_dir()).collect()}
    assert {code.rstrip() for code in loaded} <= reported


RECORDS = ("fetch_id long, run_date date, page int, pos int, indicator_id string, country_name string, "
           "countryiso3code string, date string, value double")


@pytest.mark.parametrize("of_names", [entities.name_history, entities.name_variants, entities.latest_names])
def test_records_are_not_sorted_to_find_names(spark, of_names):
    # Made-up records: the newest name stands on the later page, at a lower position.
    day = dt.date(2026, 11, 1)
    rows = [(1, day, 2, 0, "X", "New", "ABC", "2020", 1.0), (1, day, 1, 7, "X", "Old", "ABC", "2019", 1.0),
            (1, day, 1, 9, "X", "Old", "ABC", "2018", 1.0), (2, day, 1, 0, "X", None, "ABC", "2020", 1.0)]
    found = of_names(spark.createDataFrame(rows, RECORDS))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.rindex("Exchange"):], plan
    expected = {entities.name_history: [("ABC", "New", day, day, 1, True), ("ABC", "Old", day, day, 1, False)],
                entities.name_variants: [("ABC", 2, "Old", "New")], entities.latest_names: [("ABC", "New")]}
    assert sorted(map(tuple, found.collect())) == expected[of_names]


def test_repeated_observations_are_counted_in_one_shuffle(spark):
    # Made-up records: two requests share a value, one of them also has another, and one has none.
    day = dt.date(2026, 11, 1)
    rows = [(fetch, day, 1, pos, "X", "Alpha", code, "2020", value) for pos, (fetch, code, value) in enumerate(
        [(1, "ABC", 1.0), (2, "ABC", 1.0), (2, "ABC", 2.0), (3, "ABC", None), (1, None, None), (2, None, None), (1, "XYZ", 1.0), (1, "XYZ", 2.0)])]
    found = repeated_observations(spark.createDataFrame(rows, RECORDS))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Expand" not in plan, plan
    assert set(map(tuple, found.collect())) == {(day, "X", "ABC", "2020", 3, 4, 2, True), (day, "X", None, "2020", 2, 2, 0, False)}
