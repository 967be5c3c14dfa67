"""Fetching pages in parallel: from made-up answers, and from pages landed before."""

import glob
import json
import os
import tempfile
import uuid
from urllib.parse import parse_qs, urlparse

from panelflow import jobs
from panelflow.session import materialize
from panelflow.sources.api import PagedApi, fetch_pages, http_answers
from panelflow.sources.pages import classify_pages, page_cutoff, page_records
from panelflow.sources.tables import read_table
from tests.conftest import odd_dir


def made_up_api(log):
    """Made up for the test: three pages for AAA, the last one announced only by the second; one for CCC, none for others.

    Each call leaves a file in the folder ``log``.
    """
    def fetch(url, timeout):
        with open(f"{log}/{uuid.uuid4().hex}", "w") as call:
            call.write(url)
        page = int(parse_qs(urlparse(url).query)["page"][0])
        if "/AAA" not in url and "/CCC/" not in url:
            return None
        pages = 1 if "/CCC/" in url else 2 if page == 1 else 3
        record = {"indicator": {"id": "X", "value": "x"}, "country": {"id": "A", "value": "A"},
                  "countryiso3code": "AAA", "date": str(2000 + page), "value": float(page)}
        return 200, json.dumps([{"page": page, "pages": pages, "total": pages}, [record]])

    return fetch


def calls(log):
    return [open(path).read() for path in glob.glob(f"{log}/*")]


def test_every_announced_page_is_fetched_once(spark):
    requests = spark.createDataFrame(
        [(1, "X", ["AAA", "BBB"], 7), (2, "X", ["CCC"], 50), (3, "X", ["DDD"], 50)],
        "fetch_id long, indicator_id string, entity_codes array<string>, per_page int").selectExpr("*", "DATE'2026-11-01' AS run_date")
    folder, log = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    fetched = fetch_pages(requests, http_answers("https://api.example.test/v2", made_up_api(log)), folder)
    for _ in range(2):
        assert sorted((r.fetch_id, r.page, r.status) for r in fetched.pages.collect()) == [(1, 1, 200), (1, 2, 200), (1, 3, 200), (2, 1, 200)]
    assert [(r.fetch_id, r.page) for r in fetched.unanswered.collect()] == [(3, 1)]
    assert page_records(requests.select("fetch_id", "run_date"), fetched.pages).count() == 4
    asked = calls(log)
    assert len(asked) == 5 and "https://api.example.test/v2/country/AAA;BBB/indicator/X?format=json&page=3&per_page=7" in asked
    assert os.path.isdir(f"{folder}/pages/run_date=2026-11-01")


def test_a_single_request_is_a_data_source(spark):
    for size in (1, 10):
        log = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.dataSource.register(type("MadeUpApi", (PagedApi,), {"fetch": staticmethod(made_up_api(log))}))
        source = spark.read.format("paged_api").option("url", "https://api.example.test").option("pages_per_task", size)
        pages = materialize(source.option("entities", "AAA").option("indicator", "X").load())
        assert sorted((r.page, r.status, json.loads(r.body)[0]["page"]) for r in pages.collect()) == [(1, 200, 1), (2, 200, 2), (3, 200, 3)]
        assert len(calls(log)) == 3
    assert source.option("entities", "ZZZ").option("indicator", "X").load().count() == 0


def test_replayed_pages_equal_what_was_asked_for(spark):
    folder = odd_dir()
    log, raw = read_table(spark, folder, "fetch_log"), read_table(spark, folder, "api_pages")
    classes = {(r.fetch_id, r.page): r for r in classify_pages(raw).collect()}
    answers = {(r.fetch_id, r.page): (r.status, r.body) for r in raw.collect()}
    days = {r.fetch_id: r.run_date for r in log.collect()}
    expected = []
    for request in {fetch_id for fetch_id, _ in answers} & set(days):
        page = last = 1
        while page <= last:
            found = classes.get((request, page))
            if found:
                expected.append((request, days[request], page, *answers[request, page]))
                last = max(last, found.pages or 0) if found.page_status == "ok" else last
            page += 1
    fetched = jobs.api_page_fetch(spark, folder)
    assert fetched.columns == ["fetch_id", "run_date", "page", "status", "body"]
    assert sorted(map(tuple, fetched.collect()), key=lambda r: (r[0], r[2])) == sorted(expected, key=lambda r: (r[0], r[2]))
    again = {tuple(r) for r in page_cutoff(classify_pages(fetched)).select("fetch_id", "pages_kept", "end_reason").collect()}
    assert again == {tuple(r) for r in jobs.page_cutoff(spark, folder).select("fetch_id", "pages_kept", "end_reason").collect()
                     if r.fetch_id in days}
