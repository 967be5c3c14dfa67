"""Fetching a paged JSON API in parallel.

A request names an indicator and a list of entity codes; the API answers in
pages of ``per_page`` records, and each page announces the page count.

``fetch_pages`` serves a table of requests. It asks for every first page, then
for all further pages that the answers announce, and stores what it gets by
run date, so later steps never call the API again. Where answers come from is
a parameter: ``http_answers`` calls the API from the executors,
``stored_answers`` replays pages that were landed before.

``PagedApi`` is a data source for a single request, for ad-hoc use.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import materialize
from .pages import classify_pages, with_place
from .tables import API_PAGES, FETCH_LOG

Fetch = Callable[[str, float], tuple[int, str | None] | None]
Answer = Callable[[DataFrame], DataFrame]

REQUEST = ("fetch_id", "run_date", "indicator_id", "entity_codes", "per_page")
ANSWER = ("fetch_id", "run_date", "page", "status", "body", "fetched_at")
ANSWER_TYPE = T.StructType([*API_PAGES.fields, FETCH_LOG["run_date"]])


def http_fetch(url: str, timeout: float) -> tuple[int, str | None] | None:
    """GET ``url``; returns the HTTP status and the body text, or None if no answer came."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace") if error.fp else None
    except OSError:  # no connection, or a timeout
        return None


def page_url(base_url: str, codes: str, indicator: str, page: int, per_page: int) -> str:
    return f"{base_url.rstrip('/')}/country/{codes}/indicator/{indicator}?format=json&page={page}&per_page={per_page}"


def http_answers(base_url: str, fetch: Fetch = http_fetch, timeout: float = 30.0, max_parallel: int | None = None) -> Answer:
    """Ask the API itself, over at most ``max_parallel`` connections; by default, one per core."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for asked in batch.to_pylist():
                url = page_url(base_url, ";".join(asked["entity_codes"]), asked["indicator_id"], asked["page"], asked["per_page"])
                if answer := fetch(url, timeout):
                    now = dt.datetime.now(dt.timezone.utc)
                    rows.append({**asked, "status": answer[0], "body": answer[1], "fetched_at": now})
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(ANSWER_TYPE))

    def answer(wanted: DataFrame) -> DataFrame:
        tasks = max_parallel or wanted.sparkSession.sparkContext.defaultParallelism
        return wanted.repartition(tasks).mapInArrow(ask, ANSWER_TYPE)

    return answer


def stored_answers(api_pages: DataFrame) -> Answer:
    """Answer with pages landed before, as they are. Repeated rows are one answer."""
    placed = with_place(api_pages)
    first = placed.groupBy("fetch_id", "page").agg(F.min("_place").alias("_place"))

    def answer(wanted: DataFrame) -> DataFrame:
        # The copy is chosen before the join, so bodies move at most once.
        chosen = wanted.select("fetch_id", "run_date", "page").join(first, ["fetch_id", "page"])
        return placed.join(chosen, ["fetch_id", "page", "_place"]).select(*ANSWER)

    return answer


@dataclass
class Fetched:
    pages: DataFrame       # fetch_id, run_date, page, status, body, fetched_at
    unanswered: DataFrame  # fetch_id, run_date, page


def fetch_pages(requests: DataFrame, answer: Answer, path: str) -> Fetched:
    """Fetch every page of ``requests`` (``fetch_id, run_date, indicator_id, entity_codes, per_page``) into ``path``.

    After page 1 come all pages up to the greatest count that a sound page
    announces. A bad page does not stop the others. Each page is asked for once,
    however often the result is used; only a task that is lost asks again.
    """
    spark = requests.sparkSession
    asked = requests.select(*REQUEST, F.lit(0).alias("_before"), F.lit(1).alias("_last"))
    unanswered, turn = [], 0
    while turn == 0 or not asked.isEmpty():
        turn += 1
        wanted = asked.select(*REQUEST, F.explode(F.sequence(F.col("_before") + 1, "_last")).alias("page"))
        answer(wanted).withColumn("turn", F.lit(turn)).write.mode("append").partitionBy("run_date", "turn").parquet(f"{path}/pages")
        landed = spark.read.schema(T.StructType([*ANSWER_TYPE.fields, T.StructField("turn", T.IntegerType())])).parquet(f"{path}/pages")
        new = landed.where(F.col("turn") == turn)
        unanswered.append(wanted.select("fetch_id", "run_date", "page").join(new.select("fetch_id", "page"), ["fetch_id", "page"], "left_anti"))
        counts = classify_pages(new).where("page_status = 'ok'").groupBy("fetch_id").agg(F.max("pages").alias("_pages"))
        asked = materialize(asked.join(counts, "fetch_id").where("_pages > _last")
                            .select(*REQUEST, F.col("_last").alias("_before"), F.col("_pages").alias("_last")))
    for rows in unanswered:
        rows.select("fetch_id", "run_date", "page").write.mode("append").parquet(f"{path}/unanswered")
    return Fetched(landed.select(*ANSWER), spark.read.parquet(f"{path}/unanswered"))


def announced_pages(answer: tuple[int, str | None] | None) -> int:
    """The page count that a sound answer announces; 0 for any other."""
    try:
        about, records = json.loads(answer[1]) if answer and answer[0] == 200 else ({}, None)
        return about["pages"] if isinstance(records, list) and type(about["pages"]) is int and "message" not in about else 0
    except (ValueError, TypeError, KeyError):
        return 0


@dataclass
class PageRange(InputPartition):
    """Pages ``first`` to ``last``; the final range also has the pages that its own pages announce beyond."""
    first: int
    last: int
    final: bool
    known: tuple | None = None  # the answer for ``first``, if there is one already


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict, fetch: Fetch):
        self.options, self.fetch = dict(options), fetch

    def _ask(self, page: int) -> tuple | None:
        o = self.options
        url = page_url(o["url"], o["entities"], o["indicator"], page, int(o.get("per_page", 50)))
        answer = self.fetch(url, float(o.get("timeout", 30)))
        return answer and (*answer, dt.datetime.now(dt.timezone.utc))

    def partitions(self) -> list[PageRange]:
        first, size = self._ask(1), int(self.options.get("pages_per_task", 10))
        last = max(announced_pages(first and first[:2]), 1)
        return [PageRange(at, min(at + size - 1, last), at + size > last, first if at == 1 else None) for at in range(1, last + 1, size)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        page, last = partition.first, partition.last
        while page <= last:
            answer = partition.known if page == 1 else self._ask(page)
            if answer:
                yield (page, *answer)
                if partition.final:
                    last = max(last, announced_pages(answer[:2]))
            page += 1


class PagedApi(DataSource):
    """The pages of one request, read in parallel.

    Register it with ``spark.dataSource.register(PagedApi)`` and read format
    ``paged_api`` with the options ``url``, ``indicator``, ``entities`` (codes
    joined by ``;``), and if need be ``per_page``, ``pages_per_task`` and
    ``timeout``. Each action calls the API, so store what is used more than
    once. A subclass can have another ``fetch``.
    """

    fetch = staticmethod(http_fetch)

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return "page int, status int, body string, fetched_at timestamp"

    def reader(self, schema) -> PagedApiReader:
        return PagedApiReader(self.options, type(self).fetch)
