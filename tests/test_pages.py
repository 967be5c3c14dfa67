"""Page classification and the paging cutoff on hand-made pages, including malformed ones."""

import json

import pytest

from panelflow import jobs
from panelflow.sources.pages import classify_pages, page_cutoff, page_records
from panelflow.sources.tables import SCHEMAS
from tests.conftest import scale

R = {"indicator": {"id": "X", "value": "x"}, "country": {"id": "A", "value": "Alpha"},
     "countryiso3code": "ALP", "date": "2020", "value": 1.5, "unit": "", "obs_status": "", "decimal": 0}


def _pages(spark, rows):
    return spark.createDataFrame(rows, "fetch_id long, page int, status int, body string")


def test_page_classes(spark):
    cases = [
        (200, json.dumps([{"pages": 3}, [R, R]]), "ok", 3, 2),
        (200, json.dumps([{"pages": 1}, []]), "ok", 1, 0),
        (503, json.dumps([{"pages": 3}, [R]]), "http_error", 3, None),
        (200, "[]", "empty", None, None),
        (200, "null", "empty", None, None),
        (200, "{}", "empty", None, None),
        (200, '""', "empty", None, None),
        (200, json.dumps([{"message": "bad code"}]), "api_error", None, None),
        (200, json.dumps([{"message": None, "pages": 1}, [R]]), "api_error", 1, None),
        (200, json.dumps([{"page": 1}, [R]]), "no_page_count", None, None),
        (200, json.dumps([{"pages": 0}, None]), "malformed", 0, None),
        (200, json.dumps([{"pages": 2}]), "malformed", 2, None),
        (200, json.dumps([{"pages": "2"}, []]), "malformed", None, None),
        (200, json.dumps([{"pages": 2.0}, []]), "malformed", None, None),
        (200, "<html>", "malformed", None, None),
        (200, None, "malformed", None, None),
        (200, json.dumps([1, []]), "malformed", None, None),
    ]
    pages = _pages(spark, [(i, 1, s, b) for i, (s, b, *_r) in enumerate(cases)])
    got = {r["fetch_id"]: (r["page_status"], r["pages"], r["n_records"])
           for r in classify_pages(pages).collect()}
    for i, (_s, _b, status, n_pages, n_records) in enumerate(cases):
        assert got[i] == (status, n_pages, n_records), (i, cases[i])


def _walk(spark, spec):
    rows = []
    for fetch_id, page_list in spec.items():
        for page, status, body in page_list:
            rows.append((fetch_id, page, status, body))
    classes = classify_pages(_pages(spark, rows))
    return {r["fetch_id"]: (r["pages_kept"], r["end_reason"], r["failed"])
            for r in page_cutoff(classes).collect()}


def ok(n):
    return (200, json.dumps([{"pages": n}, [R]]))


def test_cutoff_walk(spark):
    bad = (503, json.dumps([{"pages": 3}, [R]]))
    api = (200, json.dumps([{"message": "x"}]))
    spec = {
        1: [(1, *ok(3)), (2, *ok(3)), (3, *ok(3))],
        2: [(1, *ok(3)), (2, *bad), (3, *ok(3))],
        3: [(1, *ok(3)), (2, *bad), (3, 200, "<html>")],
        4: [(1, *api), (2, *ok(3)), (3, *ok(3))],
        5: [(1, *ok(3)), (2, *ok(2)), (3, *ok(3))],
        6: [(1, *ok(3)), (3, *ok(3))],
        7: [(2, *ok(3))],
        8: [(1, *ok(3)), (2, 200, "<html>")],
        9: [(1, *ok(3)), (1, *ok(3)), (2, *ok(3)), (3, *ok(3)), (4, 200, "<html>")],
    }
    got = _walk(spark, spec)
    assert got[1] == (3, "complete", False)
    assert got[2] == (1, "http_error", False)
    assert got[3] == (1, "http_error", False)
    assert got[4] == (0, "api_error", False)
    assert got[5] == (2, "complete", False)
    assert got[6] == (1, "missing", False)
    assert got[7] == (0, "missing", False)
    assert got[8] == (1, "malformed", True)
    assert got[9] == (3, "complete", False)


def test_page_records_keep_order_types_and_copies(spark):
    rec_int = dict(R, value=2500000000)
    no_value = {k: v for k, v in R.items() if k != "value"}
    body = json.dumps([{"pages": 1}, [R, rec_int, no_value, dict(R, country=None)]])
    pages = _pages(spark, [(1, 1, 200, body), (1, 1, 200, body)])
    log = spark.createDataFrame([(1, "2026-11-01")], "fetch_id long, run_date string") \
        .selectExpr("fetch_id", "CAST(run_date AS DATE) AS run_date")
    rows = sorted(page_records(log, pages).collect(), key=lambda r: r["pos"])
    assert [r["pos"] for r in rows] == [0, 1, 2, 3]
    assert rows[1]["value"] == 2.5e9
    assert rows[2]["value"] is None
    assert rows[3]["country_name"] is None and rows[3]["countryiso3code"] == "ALP"


@pytest.mark.parametrize("job", [jobs.page_records, jobs.unanswered_entities])
def test_well_compressed_pages_are_not_broadcast(spark, tmp_path, job):
    # 300 made-up pages of equal text: their file is tiny, their records are many.
    body = json.dumps([{"pages": 1}, [R] * 100])
    tables = {"api_pages": [(i, 1, 200, body, None) for i in range(300)], "bronze_records": [],
              "fetch_log": [(i, None, "X", ["ALP", "BET"], 100, 1, None) for i in range(300)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = job(spark, str(tmp_path))
    assert found.count() == (30000 if job is jobs.page_records else 300)
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_text_after_the_json_is_no_json(spark):
    good = '[{"pages":1},[]]'
    rows = [(i, 1, 200, body) for i, body in enumerate([good, good + " <html>", good + " ", good + "]", "[] []"])]
    got = classify_pages(spark.createDataFrame(rows, "fetch_id long, page int, status int, body string"))
    assert [r.page_status for r in got.orderBy("fetch_id").collect()] == ["ok", "malformed", "ok", "malformed", "malformed"]


def test_strict_extraction_lands_whole_requests_only(spark):
    folder = scale("sf0.01")
    strict = jobs.strict_extract_run(spark, folder).collect()
    loose = set(jobs.page_records(spark, folder).collect())
    complete = {r.fetch_id for r in jobs.page_cutoff(spark, folder).collect() if r.end_reason == "complete"}
    assert strict and set(strict) <= loose and {r.fetch_id for r in strict} <= complete
    landed = {r.fetch_id for r in strict}
    assert len(strict) == sum(r.fetch_id in landed for r in loose)
