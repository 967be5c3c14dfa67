"""Continuous star load: landed headline records loaded batch by batch in run-date order.

Micro-batches only land the indicator's rows. Rows of a request can land
days late, so the caller says when run dates are complete: :func:`load_landed`
then loads their requests in ``(run_date, fetch_id)`` order with the batch load
(:func:`panelflow.plans.daily.execute_load`). A request whose rows arrived over
several micro-batches is thus one batch. A row for a request that is already
loaded stops the stream with an error.

Loads are numbered. Each stores which requests it takes before it stages its
plan, and these are taken once the run log has it as planned: a row that comes
later could not be loaded with its request. A stopped load keeps its number, so
the next call finishes it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import HEADLINE_INDICATOR
from ..operators.records import flat_records
from ..plans.daily import PhaseHook, execute_load
from ..plans.load import SKIP, load_rows, plan_load
from ..plans.runlog import RunLog
from ..plans.store import DIMENSION, FACT, StarStore
from ..sources.tables import BRONZE_RECORDS
from .common import read_batches, run_to_completion, table_stream, write_batch

LANDED_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("page", T.IntegerType()), T.StructField("pos", T.IntegerType()),
    T.StructField("indicator_id", T.StringType()), T.StructField("countryiso3code", T.StringType()),
    T.StructField("country_name", T.StringType()), T.StructField("date", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("landed_at", T.TimestampType())])

LOADED_SCHEMA = T.StructType([T.StructField("run_date", T.DateType()),
                              T.StructField("fetch_id", T.LongType())])


def _paths(store: StarStore) -> dict:
    base = store.run_path("stream")
    return {"landed": f"{base}/landed", "loaded": f"{base}/loaded"}


def _loads(store: StarStore) -> list[str]:
    """The finished attempts of the stream's loads, as paths below the runs folder; one for each load."""
    done = RunLog(store).finished("stream-")
    return [f"{row.run_key}/{row.attempt}" for row in done.collect()]


def _taken(store: StarStore) -> DataFrame:
    """The requests of all loads that are planned or finished."""
    number = len(_loads(store))
    planned = f"stream-{number}" in [key for key, _ in RunLog(store).unfinished()]
    return read_batches(store.spark, _paths(store)["loaded"], LOADED_SCHEMA, but=None if planned else number)


def load_landed(store: StarStore, through=None, indicator: str = HEADLINE_INDICATOR, mode: str = SKIP,
                on_phase: PhaseHook | None = None) -> None:
    """Load all landed requests that are not loaded yet, of run dates up to ``through`` (by default all)."""
    p = _paths(store)
    while True:
        number = len(_loads(store))
        run_key = f"stream-{number}"
        landed = read_batches(store.spark, p["landed"], LANDED_SCHEMA)
        loaded = read_batches(store.spark, p["loaded"], LOADED_SCHEMA, but=number)
        pending = landed.join(loaded, ["run_date", "fetch_id"], "left_anti")
        if through is not None:
            pending = pending.where(F.col("run_date") <= F.lit(str(through)).cast("date"))
        if run_key not in [key for key, _ in RunLog(store).unfinished()] and pending.isEmpty():
            return

        def plan():
            write_batch(pending.select("run_date", "fetch_id").distinct(), p["loaded"], number)
            return plan_load(load_rows(pending, indicator), store.read(DIMENSION), store.read(FACT), mode)

        execute_load(store, run_key, plan, on_phase)


def streaming_star_load(store: StarStore, bronze_path: str, checkpoint: str,
                        indicator: str = HEADLINE_INDICATOR,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    spark = store.spark
    store.create_tables()
    p = _paths(store)
    stream = flat_records(table_stream(spark, bronze_path, BRONZE_RECORDS, max_files_per_trigger))
    stream = stream.where(F.col("indicator_id") == F.lit(indicator))

    def sink(batch: DataFrame, batch_id: int) -> None:
        place = ["fetch_id", "page", "pos"]
        rows = batch.select(*[f.name for f in LANDED_SCHEMA.fields])
        late = rows.join(_taken(store), ["run_date", "fetch_id"], "left_semi")
        # A replayed batch may hold rows that were landed, and loaded, before it was stopped.
        new = late.join(read_batches(spark, p["landed"], LANDED_SCHEMA).select(*place), place, "left_anti")
        if (row := new.first()) is not None:
            raise ValueError(f"a row arrived for request {row.fetch_id} of {row.run_date}, which is loaded already")
        write_batch(rows, p["landed"], batch_id)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run_to_completion(writer, available_now)


def loaded_facts(store: StarStore) -> DataFrame:
    """Every fact the stream loaded, with its run date, from the staged plans of finished loads."""
    columns = ["run_date", "fact_id", "fetch_id", "country_id", "iso3_code", "name", "year", "value"]
    paths = [store.run_path(load, "facts") for load in _loads(store)]
    if not paths:
        kinds = "run_date date, fact_id long, fetch_id long, country_id long, iso3_code string, name string, year int, value double"
        return store.spark.createDataFrame([], kinds)
    return store.spark.read.parquet(*paths).select(*columns)
