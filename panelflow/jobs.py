"""Entry points: one function per job, each taking ``(spark, folder)``.

``folder`` holds the stored tables as ``<name>.parquet``. Read-only jobs
return a lazy DataFrame. Jobs that write (extract, transform, load, report,
the daily run and the streams) work in a fresh workspace under the
session's shared checkpoint folder, seeded from the stored tables, and
return the DataFrame the job defines; their writes stay in the workspace.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import DEFAULT_DIVISOR, DEFAULT_PERIODS, HEADLINE_INDICATOR, RECORD_KEYS
from .operators import entities, landing, outliers, panel, peers, pivot, quality, vintage
from .operators.records import flat_records
from .sources import pages as pg
from .sources.tables import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return flat_records(read_table(spark, folder, "bronze_records"))


def _star(spark: SparkSession, folder: str):
    return read_table(spark, folder, "country_dim"), read_table(spark, folder, "gdp_fact")


# Star-table analyses ---------------------------------------------------------

def period_pivot(spark, folder):
    dim, fact = _star(spark, folder)
    return pivot.period_pivot(dim, fact, DEFAULT_PERIODS, DEFAULT_DIVISOR)


def period_pivot_keep_empty(spark, folder):
    dim, fact = _star(spark, folder)
    return pivot.period_pivot(dim, fact, DEFAULT_PERIODS, DEFAULT_DIVISOR, keep_empty=True)


def period_totals(spark, folder):
    dim, fact = _star(spark, folder)
    return pivot.period_totals(dim, fact, DEFAULT_PERIODS, DEFAULT_DIVISOR)


def year_over_year_change(spark, folder):
    return pivot.year_over_year_change(*_star(spark, folder))


def top_entities_by_year(spark, folder):
    dim, fact = _star(spark, folder)
    return pivot.top_entities_by_year(dim, fact, DEFAULT_PERIODS, k=10)


def excluded_entities(spark, folder):
    dim, fact = _star(spark, folder)
    return pivot.excluded_entities(dim, fact, DEFAULT_PERIODS)


def star_unique_violations(spark, folder):
    dim, fact = _star(spark, folder)
    return quality.star_unique_violations(dim, fact, read_table(spark, folder, "pivot_gdp_report"))


def star_column_violations(spark, folder):
    dim, fact = _star(spark, folder)
    return quality.star_column_violations(dim, fact, read_table(spark, folder, "pivot_gdp_report"))


def orphan_facts(spark, folder):
    return quality.orphan_facts(*_star(spark, folder))


def duplicate_facts(spark, folder):
    return quality.duplicate_facts(read_table(spark, folder, "gdp_fact"))


def batch_validation(spark, folder):
    return quality.batch_validation(_records(spark, folder), read_table(spark, folder, "country_dim"),
                                    HEADLINE_INDICATOR)


# Landed records ----------------------------------------------------------------

def daily_landing_summary(spark, folder):
    return landing.daily_landing_summary(_records(spark, folder))


def late_landings(spark, folder):
    return landing.late_landings(_records(spark, folder))


def landing_lateness_profile(spark, folder):
    return landing.landing_lateness_profile(_records(spark, folder))


def duplicate_deliveries(spark, folder):
    return landing.duplicate_deliveries(read_table(spark, folder, "api_pages"),
                                        read_table(spark, folder, "bronze_records"))


def repeated_observations(spark, folder):
    return landing.repeated_observations(_records(spark, folder))


def empty_series(spark, folder):
    return landing.empty_series(_records(spark, folder))


def approx_distinct_entities(spark, folder):
    return landing.approx_distinct_entities(_records(spark, folder))


def bad_period_values(spark, folder):
    return landing.bad_period_values(_records(spark, folder))


def entity_selection(spark, folder):
    """Headline records restricted to the entity codes its requests asked for."""
    log = read_table(spark, folder, "fetch_log")
    codes = (log.where(F.col("indicator_id") == HEADLINE_INDICATOR)
             .select(F.explode("entity_codes").alias("code")))
    return landing.entity_selection(_records(spark, folder), codes, HEADLINE_INDICATOR)


def unanswered_entities(spark, folder):
    log = read_table(spark, folder, "fetch_log")
    raw = read_table(spark, folder, "api_pages")
    # A request with raw pages is answered by the records of its kept pages alone.
    landed = read_table(spark, folder, "bronze_records").select("fetch_id", "countryiso3code").distinct()
    answered = (landed.join(raw.select("fetch_id").distinct().hint("merge"), "fetch_id", "left_anti")
                .unionByName(pg.page_records(log, raw).select("fetch_id", "countryiso3code")))
    return landing.unanswered_entities(log, answered)


def latest_vintage(spark, folder):
    return vintage.latest_vintage(_records(spark, folder))


def revision_log(spark, folder):
    return vintage.revision_log(_records(spark, folder))


def revision_summary(spark, folder):
    return vintage.revision_summary(vintage.revision_log(_records(spark, folder)))


def publication_lag(spark, folder):
    return vintage.publication_lag(_records(spark, folder))


def multi_indicator_pivot(spark, folder):
    return vintage.multi_indicator_pivot(_records(spark, folder), DEFAULT_PERIODS)


def pivot_as_of(spark, folder):
    """The report as the landed data stood on the latest run date (all landed rows)."""
    return vintage.pivot_as_of(_records(spark, folder), None, HEADLINE_INDICATOR,
                               DEFAULT_PERIODS, DEFAULT_DIVISOR)


def coverage_by_entity(spark, folder):
    return vintage.coverage_by_entity(_records(spark, folder))


def series_trend_fit(spark, folder):
    return vintage.series_trend_fit(_records(spark, folder), 2000, 2024)


def missing_year_estimate(spark, folder):
    return vintage.missing_year_estimate(_records(spark, folder), 2025, 2015, 2024)


def filled_panel(spark, folder):
    return panel.filled_panel(_records(spark, folder))


def estimate_backtest(spark, folder):
    return panel.estimate_backtest(_records(spark, folder))


def output_per_resident(spark, folder):
    return panel.output_per_resident(_records(spark, folder))


def suspect_values(spark, folder):
    return outliers.suspect_values(_records(spark, folder))


def peer_entities(spark, folder):
    return peers.peer_entities(_records(spark, folder))


def approx_value_quantiles(spark, folder):
    return vintage.approx_value_quantiles(_records(spark, folder))


def first_seen_entities(spark, folder):
    return entities.first_seen_entities(_records(spark, folder), HEADLINE_INDICATOR)


def name_history(spark, folder):
    return entities.name_history(_records(spark, folder))


def name_variants(spark, folder):
    return entities.name_variants(_records(spark, folder))


def shared_names(spark, folder):
    return entities.shared_names(_records(spark, folder))


# Raw pages ---------------------------------------------------------------------

def page_status(spark, folder):
    return pg.classify_pages(read_table(spark, folder, "api_pages")).drop("total")


def page_cutoff(spark, folder):
    classes = pg.classify_pages(read_table(spark, folder, "api_pages"))
    return pg.page_cutoff(classes).select("fetch_id", "pages_kept", "end_reason", "failed")


def page_records(spark, folder):
    return pg.page_records(read_table(spark, folder, "fetch_log"), read_table(spark, folder, "api_pages"))


def fetch_completeness(spark, folder):
    return pg.fetch_completeness(read_table(spark, folder, "api_pages"))


def raw_record_faults(spark, folder):
    return pg.raw_record_faults(read_table(spark, folder, "api_pages"), RECORD_KEYS)


# Jobs that write -----------------------------------------------------------------
#
# Each runs in a fresh workspace under the session's checkpoint folder. The
# star tables of ``folder`` are the stored state the job starts from.

def _store(spark: SparkSession, folder: str, purpose: str, seed: bool = True):
    import uuid

    from .plans.store import DIMENSION, FACT, REPORT, StarStore
    from .session import new_workspace

    store = StarStore(spark, new_workspace(spark, purpose),
                      database=f"pf_{purpose}_{uuid.uuid4().hex[:8]}")
    if seed:
        store.seed({DIMENSION: read_table(spark, folder, "country_dim"),
                    FACT: read_table(spark, folder, "gdp_fact"),
                    REPORT: read_table(spark, folder, "pivot_gdp_report")})
    return store


def latest_run_date(df: DataFrame):
    """Latest run date of a table (one scalar)."""
    return df.agg(F.max("run_date")).first()[0]


def latest_extract_date(spark, folder):
    """Latest run date among requests that have raw pages to extract."""
    log = read_table(spark, folder, "fetch_log")
    raw = read_table(spark, folder, "api_pages").select("fetch_id")
    return latest_run_date(log.join(raw, "fetch_id", "left_semi"))


def extract_run(spark, folder, run_date=None):
    from .plans.extract import extract_run as run
    run_date = run_date or latest_extract_date(spark, folder)
    store = _store(spark, folder, "extract", seed=False)
    return run(store, read_table(spark, folder, "fetch_log"),
               read_table(spark, folder, "api_pages"), run_date).records


def transform_run(spark, folder, run_date=None, indicator=None):
    from .plans.transform import transform_run as run
    records = _records(spark, folder)
    run_date = run_date or latest_run_date(records)
    return run(_store(spark, folder, "transform", seed=False), records, run_date, indicator)


def load_run(spark, folder, run_date=None, mode="skip"):
    from .plans.daily import load_run as run
    records = _records(spark, folder)
    run_date = run_date or latest_run_date(records)
    facts = run(_store(spark, folder, "load"), records, run_date, HEADLINE_INDICATOR, mode)
    return facts.select("fact_id", "fetch_id", "country_id", "iso3_code", "name", "year", "value")


def load_run_append_new(spark, folder, run_date=None):
    return load_run(spark, folder, run_date, mode="append_new")


def backfill_runs(spark, folder):
    from .plans.daily import backfill_runs as run
    facts = run(_store(spark, folder, "backfill"), _records(spark, folder), HEADLINE_INDICATOR)
    return facts.select("run_date", "fact_id", "fetch_id", "country_id", "iso3_code", "name", "year", "value")


def etl_run(spark, folder, run_date=None):
    from .plans.daily import etl_run as run
    run_date = run_date or latest_extract_date(spark, folder)
    return run(_store(spark, folder, "etl"), read_table(spark, folder, "fetch_log"),
               read_table(spark, folder, "api_pages"), run_date)


def rerun_run_date(spark, folder, run_date=None):
    """The daily job run twice for one date; returns what the second run loaded."""
    from .plans.daily import etl_run as run
    run_date = run_date or latest_extract_date(spark, folder)
    store = _store(spark, folder, "rerun")
    log, raw = read_table(spark, folder, "fetch_log"), read_table(spark, folder, "api_pages")
    run(store, log, raw, run_date)
    return run(store, log, raw, run_date)


class RunStopped(RuntimeError):
    """Raised by a phase hook to stop a run part-way."""


def resume_after_stop(spark, folder, run_date=None, stop_after="facts"):
    """The daily job stopped after a phase and started again; returns the facts both attempts appended."""
    from .plans.daily import etl_run as run
    run_date = run_date or latest_extract_date(spark, folder)
    store = _store(spark, folder, "resume")
    log, raw = read_table(spark, folder, "fetch_log"), read_table(spark, folder, "api_pages")

    def stop(phase):
        if phase == stop_after:
            raise RunStopped(phase)

    try:
        run(store, log, raw, run_date, on_phase=stop)
    except RunStopped:
        pass
    return run(store, log, raw, run_date)


def load_after_stopped_run(spark, folder, run_dates=None):
    """One day's load stopped between its two writes, the next day's load, and the first started again.

    Returns the facts of both. By default, the days are the first two from which facts are loaded.
    """
    from .plans.daily import load_run as run
    from .plans.load import load_rows, plan_load
    records = _records(spark, folder)
    store = _store(spark, folder, "load_after_stop")
    if run_dates is None:
        facts = plan_load(load_rows(records, HEADLINE_INDICATOR), *_star(spark, folder)).facts
        run_dates = [row.run_date for row in facts.select("run_date").distinct().orderBy("run_date").limit(2).collect()]

    def stop(phase):
        raise RunStopped(phase)

    columns = ["run_date", "fact_id", "fetch_id", "country_id", "iso3_code", "name", "year", "value"]
    loaded = spark.createDataFrame([], "run_date date, fact_id long, fetch_id long, country_id long, iso3_code string, "
                                       "name string, year int, value double")
    if run_dates:
        try:
            run(store, records, run_dates[0], HEADLINE_INDICATOR, on_phase=stop)
        except RunStopped:
            pass
    for run_date in reversed(run_dates):
        loaded = loaded.unionByName(run(store, records, run_date, HEADLINE_INDICATOR).select(*columns))
    return loaded


def report_run(spark, folder, run_date=None):
    from .plans.report import report_run as run
    run_date = run_date or latest_run_date(read_table(spark, folder, "fetch_log"))
    return run(_store(spark, folder, "report"), run_date).table


def etl_then_report(spark, folder, run_date=None):
    from .plans.daily import etl_run as etl
    from .plans.report import report_run as report
    run_date = run_date or latest_extract_date(spark, folder)
    store = _store(spark, folder, "etl_report")
    etl(store, read_table(spark, folder, "fetch_log"), read_table(spark, folder, "api_pages"), run_date)
    return report(store, run_date).table


def strict_extract_run(spark, folder):
    from .plans.extract import strict_extract_run as run
    store = _store(spark, folder, "strict_extract", seed=False)
    return run(store, read_table(spark, folder, "fetch_log"), read_table(spark, folder, "api_pages"))


def api_page_fetch(spark, folder):
    """All requests that have raw pages fetched anew, with those pages as the API's answers."""
    from .session import new_workspace
    from .sources.api import fetch_pages, stored_answers
    raw = read_table(spark, folder, "api_pages")
    requests = read_table(spark, folder, "fetch_log").join(raw.select("fetch_id"), "fetch_id", "left_semi")
    fetched = fetch_pages(requests, stored_answers(raw), new_workspace(spark, "fetch"))
    return fetched.pages.drop("fetched_at")


def _export_rows(spark, folder):
    from .plans.report import export_rows
    from .session import materialize
    return materialize(export_rows(period_pivot(spark, folder), DEFAULT_PERIODS))


def report_export(spark, folder, run_date=None):
    from .plans.report import write_exports
    run_date = run_date or latest_run_date(read_table(spark, folder, "fetch_log"))
    rows = _export_rows(spark, folder)
    store = _store(spark, folder, "export", seed=False)
    write_exports(rows, store.report_folder(run_date))
    return rows


def report_files_read_back(spark, folder):
    """The report written as CSV, JSON lines and one JSON array, and read from those files again."""
    from .plans.report import read_exports, write_exports, write_json_array
    from .session import new_workspace
    rows, target = _export_rows(spark, folder), new_workspace(spark, "report_files")
    return read_exports(spark, *write_exports(rows, target), write_json_array(rows, target), DEFAULT_PERIODS)


def refresh_stored_facts(spark, folder):
    from .plans.upkeep import refresh_stored_facts as run
    return run(_store(spark, folder, "refresh"), _records(spark, folder))


def refresh_entity_names(spark, folder):
    from .plans.upkeep import refresh_entity_names as run
    return run(_store(spark, folder, "names"), _records(spark, folder))


def roll_report_years(spark, folder, run_date=None, periods=range(2021, 2026)):
    """The report moved on to other years; its files go to the folder of ``run_date``, by default today's."""
    from .plans.report import roll_report_years as run
    return run(_store(spark, folder, "roll"), run_date or dt.date.today(), periods).table


def request_ledger(spark, folder):
    from .plans.ledger import request_ledger as run
    return run(read_table(spark, folder, "fetch_log"), read_table(spark, folder, "api_pages"), _records(spark, folder))


def merge_repeated_entities(spark, folder):
    """The landed history loaded, then entities stored more than once merged."""
    from .plans.daily import backfill_runs as load
    from .plans.upkeep import merge_repeated_entities as run
    store = _store(spark, folder, "merge")
    load(store, _records(spark, folder), HEADLINE_INDICATOR)
    return run(store)


def rebuild_from_history(spark, folder):
    from .plans.upkeep import rebuild_from_history as run
    log = read_table(spark, folder, "fetch_log")
    return run(_store(spark, folder, "rebuild"), log, read_table(spark, folder, "api_pages"), _records(spark, folder),
               latest_run_date(log))


def report_drift(spark, folder):
    from .plans.report import report_drift as drift
    dim, fact = _star(spark, folder)
    fresh = pivot.period_pivot(dim, fact, DEFAULT_PERIODS, DEFAULT_DIVISOR)
    return drift(read_table(spark, folder, "pivot_gdp_report"), fresh, DEFAULT_PERIODS)


def create_star_tables(spark, folder):
    store = _store(spark, folder, "create")
    store.create_tables()
    return store.describe()


def reset_star_tables(spark, folder):
    from .plans.store import DIMENSION, FACT, REPORT
    store = _store(spark, folder, "reset")
    existed = store.drop_tables()
    rows = [(n, existed[n], store.exists(n)) for n in (DIMENSION, FACT, REPORT)]
    return spark.createDataFrame(rows, "table_name string, existed boolean, present boolean")


# Streams -----------------------------------------------------------------------
#
# Each stream reads the table's files as they arrive and is run here until
# everything present is processed; the returned DataFrame reads its sink.

def stream_source(folder: str, name: str) -> str:
    """Glob selecting a stored table's parquet file(s) as a stream source."""
    return f"{folder.rstrip('/')}/{name}.parquet*"


def _stream_dirs(spark, purpose):
    from .session import new_workspace
    root = new_workspace(spark, purpose)
    return root, f"{root}/checkpoint"


def silver_stream(spark, folder):
    from .streaming.silver import read_silver, silver_stream as run
    root, ck = _stream_dirs(spark, "silver_stream")
    run(spark, stream_source(folder, "bronze_records"), f"{root}/silver", ck)
    return read_silver(spark, f"{root}/silver")


def landing_volume_windows(spark, folder):
    from .streaming.windows import landing_volume_windows as run, read_windows
    root, ck = _stream_dirs(spark, "landing_windows")
    run(spark, stream_source(folder, "bronze_records"), f"{root}/partials", ck)
    return read_windows(spark, f"{root}/partials")


def late_row_watermark(spark, folder):
    from .streaming.windows import late_row_watermark as run
    root, ck = _stream_dirs(spark, "late_watermark")
    run(spark, stream_source(folder, "bronze_records"), f"{root}/windows", ck)
    return spark.read.parquet(f"{root}/windows")


def streaming_report_refresh(spark, folder):
    from .streaming.report import read_report, streaming_report_refresh as run
    from .plans.store import REPORT
    store = _store(spark, folder, "report_stream", seed=False)
    store.seed({REPORT: read_table(spark, folder, "pivot_gdp_report")})
    dim, snapshot = read_table(spark, folder, "country_dim"), store.run_path("stream", "snapshot")
    run(store, stream_source(folder, "gdp_fact"), dim, snapshot, store.run_path("stream", "checkpoint"), DEFAULT_PERIODS)
    return read_report(spark, snapshot, dim, DEFAULT_PERIODS, DEFAULT_DIVISOR)


def page_stream_landing(spark, folder):
    from .streaming.pages import close_pending, page_stream_landing as run, read_landed
    root, ck = _stream_dirs(spark, "page_stream")
    log = read_table(spark, folder, "fetch_log")
    run(spark, stream_source(folder, "api_pages"), log, root, ck)
    close_pending(spark, root, log)
    return read_landed(spark, root)


def streaming_star_load(spark, folder):
    from .streaming.star import load_landed, loaded_facts, streaming_star_load as run
    store = _store(spark, folder, "star_stream")
    run(store, stream_source(folder, "bronze_records"), store.run_path("stream", "checkpoint"))
    load_landed(store)
    return loaded_facts(store)
