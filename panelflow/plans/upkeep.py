"""Upkeep of the star tables: refresh stored facts and names, merge repeated entities, rebuild everything from history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_DIVISOR, HEADLINE_INDICATOR, MAX_NAME_LENGTH
from ..functions.periods import trimmed
from ..functions.text import pad_code
from ..operators.entities import latest_names
from ..operators.keys import assign_ordered_ids, next_id
from ..operators.pivot import period_pivot
from ..operators.records import current_values
from ..session import materialize
from .daily import backfill_runs, failing_requests
from .extract import kept_records
from .report import report_run
from .store import DIMENSION, FACT, REPORT, StarStore

CELL = ["country_id", "year"]


def refresh_stored_facts(store: StarStore, records: DataFrame, indicator: str = HEADLINE_INDICATOR) -> DataFrame:
    """Give every stored entity's years their newest landed values and return what changed.

    A year whose newest value is null loses its facts; one that has any other
    facts than exactly the newest value gets one fact with it, which keeps the
    smallest id among those it replaces. Facts of years that were never landed
    and facts without an entity stay. A second run changes nothing.
    """
    facts = store.read(FACT)
    codes = store.read(DIMENSION).select(F.col("id").alias("country_id"), "iso3_code")
    newest = current_values(records.where(F.col("indicator_id") == indicator)).select(
        F.col("countryiso3code").alias("iso3_code"), "year", "value")
    before = facts.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_facts"), F.sum("value").alias("old_value"),
                                      F.min("id").alias("_id"))
    cells = codes.join(newest, "iso3_code").join(before, CELL, "left")
    stored = F.col("_facts").isNotNull()
    as_newest = (F.col("_facts") == 1) & F.col("old_value").eqNullSafe(F.col("value"))
    change = (F.when(F.col("value").isNull(), F.when(stored, F.lit("withdrawn")))
              .when(~stored, F.lit("added"))
              .when(~as_newest, F.lit("revised")))
    changes = materialize(cells.withColumn("change", change).where(F.col("change").isNotNull()))

    revised = changes.where("change = 'revised'").select(F.col("_id").alias("id"), *CELL, "value")
    added = assign_ordered_ids(changes.where("change = 'added'").select(*CELL, "value"), CELL, next_id(facts))
    rest = facts.join(changes.select(*CELL), CELL, "left_anti")
    store.replace(FACT, rest.unionByName(revised).unionByName(added.select("id", *CELL, "value")))
    return changes.select("country_id", "iso3_code", "year", "change", "old_value", "value")


def refresh_entity_names(store: StarStore, records: DataFrame) -> DataFrame:
    """Give stored entities the newest landed name of their code and return those whose name changed.

    Names without outer blanks count, from any indicator; empty ones don't. A
    name too long for the table is listed under ``runs/<names>/too_long`` and
    the stored one stays. Report rows take the names of their codes; the report
    is written first, so that a stop in between is made good by a second run.
    """
    named = (records.withColumn("country_name", trimmed("country_name"))
             .where(F.col("country_name") != ""))
    newest = latest_names(named).toDF("iso3_code", "_newest")
    dim, report = store.read(DIMENSION), store.read(REPORT)
    entities = materialize(dim.join(newest, "iso3_code"))
    fits = F.length("_newest") <= MAX_NAME_LENGTH
    entities.where(~fits).select("id", "iso3_code", F.col("_newest").alias("name")).write.parquet(
        store.new_run_path("names", "too_long"))
    entities = entities.where(fits)
    changes = materialize(entities.where(~F.col("name").eqNullSafe(F.col("_newest")))
                          .select("id", "iso3_code", F.col("name").alias("old_name"), F.col("_newest").alias("name")))

    of_code = entities.groupBy(pad_code("iso3_code").alias("_code")).agg(F.min_by("_newest", "id").alias("_newest"))
    store.replace(REPORT, report.join(of_code, pad_code(report["iso3_code"]) == F.col("_code"), "left")
                  .withColumn("name", F.coalesce("_newest", "name")))
    store.replace(DIMENSION, dim.join(changes.select("id", F.col("name").alias("_newest")), "id", "left")
                  .withColumn("name", F.coalesce("_newest", "name")))
    return changes


def same_entities(dim: DataFrame) -> DataFrame:
    """``id, kept_id`` of every entity: the smallest id among those that are the same.

    Entities are the same if their codes are equal but for outer blanks and
    letter case, or if they have no code and equal names but for outer blanks.
    One with neither code nor name equals no other.
    """
    code, name = F.upper(trimmed("iso3_code")), F.when(F.col("iso3_code").isNull(), trimmed("name"))
    alone = F.when(F.col("iso3_code").isNull() & F.col("name").isNull(), F.col("id"))
    keyed = dim.select("id", F.struct(code.alias("code"), name.alias("name"), alone.alias("id")).alias("_same"))
    kept = keyed.groupBy("_same").agg(F.min("id").alias("kept_id"))
    return keyed.join(kept, "_same").select("id", "kept_id")


def merge_repeated_entities(store: StarStore) -> DataFrame:
    """Merge entities stored more than once, with their facts, and return the removed ones.

    For each year, the facts of the member with the smallest id that has any
    are kept and move to the kept entity; the group's others are removed. The
    facts are rewritten before the entities, so a stop in between leaves no
    fact of an unknown entity, and merging again completes it.
    """
    dim, facts = store.read(DIMENSION), store.read(FACT)
    members = materialize(same_entities(dim))
    repeated = members.join(members.where("id <> kept_id").select("kept_id").distinct(), "kept_id", "left_semi")
    per_year = (facts.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_facts"))
                .join(repeated.withColumnRenamed("id", "country_id"), "country_id"))
    chosen = per_year.groupBy("kept_id", "year").agg(F.min("country_id").alias("_chosen"))
    fates = materialize(per_year.join(chosen, ["kept_id", "year"])
                        .select(*CELL, "kept_id", "_facts", (F.col("country_id") == F.col("_chosen")).alias("_moves")))

    merged = (facts.join(fates.select(*CELL, "kept_id", "_moves"), CELL, "left")
              .where(F.coalesce("_moves", F.lit(True)))
              .select("id", F.coalesce("kept_id", "country_id").alias("country_id"), "year", "value"))
    moves = fates.groupBy(F.col("country_id").alias("id")).agg(
        F.sum(F.when(F.col("_moves"), F.col("_facts"))).alias("_moved"),
        F.sum(F.when(~F.col("_moves"), F.col("_facts"))).alias("_removed"))
    removed = materialize(
        dim.join(members.where("id <> kept_id"), "id").join(moves, "id", "left")
        .select("id", "iso3_code", "kept_id", F.coalesce("_moved", F.lit(0)).cast("bigint").alias("facts_moved"),
                F.coalesce("_removed", F.lit(0)).cast("bigint").alias("facts_removed")))
    store.replace(FACT, merged)
    store.replace(DIMENSION, dim.join(removed.select("id"), "id", "left_anti"))
    return removed


def history_records(fetch_log: DataFrame, api_pages: DataFrame, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All requests' records, from raw pages where a request has them and from ``landed`` otherwise.

    Also returns ``fetch_id, reason`` of the requests that fail as a whole.
    """
    requests = fetch_log.select("fetch_id", "run_date").join(api_pages.select("fetch_id"), "fetch_id", "left_semi")
    requests = materialize(requests)
    kept, _, every_cutoff = kept_records(api_pages, requests)
    records, cutoff = materialize(kept), every_cutoff.join(requests, "fetch_id", "left_semi")
    reasons = cutoff.select("fetch_id", F.col("end_reason").alias("reason"))
    failing = materialize(failing_requests(records, cutoff).join(reasons, "fetch_id").select(
        "fetch_id", F.when(F.col("reason") == "malformed", F.col("reason")).otherwise(F.lit("bad_record")).alias("reason")))
    columns = ["run_date", "fetch_id", "page", "pos", "indicator_id", "countryiso3code", "country_name", "date", "value"]
    paged = records.join(failing, "fetch_id", "left_anti").select(*columns)
    return paged.unionByName(landed.join(requests, "fetch_id", "left_anti").select(*columns)), failing


def rebuild_from_history(store: StarStore, fetch_log: DataFrame, api_pages: DataFrame, landed: DataFrame, report_date,
                         indicator: str = HEADLINE_INDICATOR, periods=None, divisor: float = DEFAULT_DIVISOR) -> DataFrame:
    """Empty the star tables, load the whole history in request order and publish the report; returns the pivot.

    Landed layers stay as they are. Failed requests are listed under
    ``runs/<rebuild>/failed``; rejected ones as by any load (``rejected_batches``).
    """
    records, failing = history_records(fetch_log, api_pages, landed)
    failing.write.parquet(store.new_run_path("rebuild", "failed"))
    store.drop_tables()
    store.create_tables()
    backfill_runs(store, records, indicator)
    report_run(store, report_date, periods, divisor)
    return period_pivot(store.read(DIMENSION), store.read(FACT), periods, divisor)
