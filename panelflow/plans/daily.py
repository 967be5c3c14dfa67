"""The daily job and its variants: load with resume, ETL for one run date, backfill.

Writes follow one order so that a stopped run can be finished exactly: the
load's result is planned against the tables as they stand and staged under
``runs/<run key>/<attempt>``; then facts are appended, then new entities
(last, so that a retry still sees those codes as new and assigns the same
ids). A small run log records each phase. Starting a run whose last attempt
has a staged plan but no ``done`` phase resumes that attempt: it appends the
staged facts and entities whose ids are not yet stored and nothing else.

Ids continue the stored maxima, so a load must see all that earlier ones add.
Any load therefore first finishes one that another run left half-way. Loads
into the same tables must not run at the same time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import HEADLINE_INDICATOR
from ..session import materialize
from .extract import extract_run
from .load import SKIP, LoadPlan, load_rows, plan_load
from .runlog import COMPLETED, DONE, PLANNED, RunLog
from .store import DIMENSION, FACT, StarStore
from .transform import SILVER_LAYER, SILVER_SCHEMA, to_silver

PhaseHook = Callable[[str], None]


def _staged(store: StarStore, run_key: str, attempt: str, part: str) -> DataFrame:
    return store.spark.read.parquet(store.run_path(run_key, attempt, part))


def _store_staged(store: StarStore, run_key: str, attempt: str, on_phase: PhaseHook | None = None) -> None:
    """Append what an attempt staged and the tables lack: facts first, new entities last."""
    log = RunLog(store)
    stored_ids = store.read(FACT).select(F.col("id").alias("fact_id"))
    new_facts = materialize(_staged(store, run_key, attempt, "facts").join(stored_ids, "fact_id", "left_anti"))
    store.append(FACT, new_facts.select(F.col("fact_id").alias("id"), "country_id", "year", "value"))
    log.write(run_key, attempt, "facts")
    if on_phase:
        on_phase("facts")

    new_entities = materialize(_staged(store, run_key, attempt, "entities").join(store.read(DIMENSION).select("id"), "id", "left_anti"))
    store.append(DIMENSION, new_entities.select("id", "name", "iso3_code"))
    log.write(run_key, attempt, "entities")
    if on_phase:
        on_phase("entities")


def execute_load(store: StarStore, run_key: str, plan: Callable[[], LoadPlan],
                 on_phase: PhaseHook | None = None) -> DataFrame:
    """Plan (or resume) a load and apply it: facts first, new entities last.

    Loads of other runs that stopped half-way are finished first. If that
    happened to this run, starting it again stores nothing and returns what it
    had planned.

    Returns the staged facts of the attempt (run_date, fact_id, fetch_id,
    country_id, iso3_code, name, year, value, page, pos).
    """
    log = RunLog(store)
    attempt = None
    for key, open_attempt in log.unfinished():
        if key == run_key:
            attempt = open_attempt
        else:
            _store_staged(store, key, open_attempt)
            log.write(key, open_attempt, COMPLETED)
    if attempt is None and (attempt := log.completed_by_another(run_key)) is None:
        attempt = uuid.uuid4().hex[:12]
        p = plan()
        for part in ("facts", "entities", "rejected"):
            getattr(p, part).write.mode("overwrite").parquet(store.run_path(run_key, attempt, part))
        log.write(run_key, attempt, PLANNED)
    _store_staged(store, run_key, attempt, on_phase)
    log.write(run_key, attempt, DONE)
    return _staged(store, run_key, attempt, "facts")


def rejected_batches(store: StarStore, run_key: str) -> DataFrame:
    """Rejected requests of every attempt of ``run_key`` with their violation counts."""
    return store.spark.read.parquet(store.run_path(run_key, "*", "rejected"))


def load_run(store: StarStore, records: DataFrame, run_date, indicator: str = HEADLINE_INDICATOR,
             mode: str = SKIP, on_phase: PhaseHook | None = None) -> DataFrame:
    """Load one run date's records of ``indicator`` into the star tables, batch by request."""
    store.create_tables()
    day = F.lit(str(run_date)).cast("date")
    rows = load_rows(records.where(F.col("run_date") == day), indicator)

    def plan():
        return plan_load(rows, store.read(DIMENSION), store.read(FACT), mode)

    return execute_load(store, f"load-{mode}-{run_date}", plan, on_phase)


def backfill_runs(store: StarStore, records: DataFrame, indicator: str = HEADLINE_INDICATOR,
                  mode: str = SKIP, on_phase: PhaseHook | None = None) -> DataFrame:
    """Load every landed run date in ascending order.

    Batches are ordered by ``(run_date, fetch_id)`` across all dates and the
    whole sequence is planned at once; the result is identical to loading
    the dates one after another, without a job per date.
    """
    store.create_tables()
    rows = load_rows(records, indicator)

    def plan():
        return plan_load(rows, store.read(DIMENSION), store.read(FACT), mode)

    return execute_load(store, f"backfill-{mode}", plan, on_phase)


def failing_requests(landed: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Requests the daily job refuses as a whole: extraction failed, a record lacks the
    value key, or a record with a value has no country."""
    bad_records = (landed.where(~F.col("has_value_key")
                                | (F.col("value").isNotNull() & F.col("null_country")))
                   .select("fetch_id").distinct())
    return cutoff.where("failed").select("fetch_id").unionByName(bad_records).distinct()


def etl_run(store: StarStore, fetch_log: DataFrame, api_pages: DataFrame, run_date,
            indicator: str = HEADLINE_INDICATOR, mode: str = SKIP,
            on_phase: PhaseHook | None = None) -> DataFrame:
    """The daily job for ``run_date``: create tables, extract, transform, load.

    Returns the loaded facts (fact_id, fetch_id, country_id, iso3_code, name, year, value).
    """
    store.create_tables()
    ex = extract_run(store, fetch_log, api_pages, run_date)
    failing = materialize(failing_requests(ex.landed, ex.cutoff))
    store.write_partition("failed_requests_etl", run_date, failing)
    surviving = ex.landed.join(failing, "fetch_id", "left_anti")
    silver = to_silver(surviving, indicator)
    store.write_partition(SILVER_LAYER, run_date, silver)
    day = F.lit(str(run_date)).cast("date")
    written = store.read_layer(SILVER_LAYER, SILVER_SCHEMA).where(F.col("run_date") == day)
    rows = written.select("run_date", "fetch_id", "page", "pos",
                          F.col("country_code").alias("countryiso3code"),
                          F.col("country").alias("country_name"), "date", F.col("gdp").alias("value"),
                          "indicator_id")
    rows = load_rows(rows, indicator)

    def plan():
        return plan_load(rows, store.read(DIMENSION), store.read(FACT), mode)

    facts = execute_load(store, f"etl-{mode}-{run_date}", plan, on_phase)
    return facts.select("fact_id", "fetch_id", "country_id", "iso3_code", "name", "year", "value")
