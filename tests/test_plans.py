"""Physical plans: pushed filters, pruned columns, shuffle counts and no Python in read-only jobs."""

import re

import pytest

from panelflow import jobs
from tests.conftest import scale

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pivot_is_one_shuffle_with_pushed_year_filter(spark):
    df = jobs.period_pivot(spark, scale("sf0.01"))
    plan = _plan(df)
    shuffles = re.findall(r"Exchange hashpartitioning", plan)
    assert len(shuffles) == 1, plan
    assert "PushedFilters: [In(year, [2019,2020,2021,2022,2023])" in plan, plan


def test_nested_columns_are_pruned(spark):
    plan = _plan(jobs.latest_vintage(spark, scale("sf0.01")))
    assert "indicator:struct<id:string>" in plan, plan
    assert "landed_at" not in plan and "obs_status" not in plan


@pytest.mark.parametrize("name", ["period_pivot", "latest_vintage", "revision_log", "page_records",
                                  "series_trend_fit", "batch_validation", "raw_record_faults",
                                  "daily_landing_summary", "name_history", "pivot_as_of"])
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, scale("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_page_bodies_are_neither_sorted_nor_shuffled(spark):
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    plan = _plan(jobs.page_records(spark, scale("sf0.01")))
    assert len(tracker.getJobIdsForGroup(None)) == before
    moved = [line for line in plan.splitlines() if "Exchange" in line or "Sort " in line or "Aggregate" in line]
    assert moved and not any("body" in line for line in moved), plan


@pytest.mark.parametrize("name", ["page_records", "raw_record_faults"])
def test_records_are_not_compared_to_find_copied_pages(spark, name):
    plan = _plan(getattr(jobs, name)(spark, scale("sf0.01")))
    compared = [line for line in plan.splitlines() if "Aggregate(" in line]
    assert compared and not any(column in line for line in compared for column in ("pos#", "countryiso3code#", "_faults#")), plan


@pytest.mark.parametrize("name", ["coverage_by_entity", "missing_year_estimate", "name_history", "pivot_as_of", "filled_panel",
                                  "estimate_backtest"])
def test_landed_records_are_read_once(spark, name):
    assert _plan(getattr(jobs, name)(spark, scale("sf0.01"))).count("FileScan") == 1
