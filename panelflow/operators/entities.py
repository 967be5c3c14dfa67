"""Entity naming over landed records: first names, name histories, variants and shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import HEADLINE_INDICATOR
from .records import latest_rows

LAST_PLACE = ("run_date", "fetch_id", "last_place")


def headline_rows(records: DataFrame, indicator: str = HEADLINE_INDICATOR) -> DataFrame:
    """Rows of one indicator that carry a value: what a load of that indicator reads."""
    return records.where((F.col("indicator_id") == F.lit(indicator)) & F.col("value").isNotNull())


def first_seen_entities(records: DataFrame, indicator: str = HEADLINE_INDICATOR) -> DataFrame:
    """Every code once (null codes as one) with its first row's name and position."""
    rows = headline_rows(records, indicator)
    per_day = (rows.groupBy("countryiso3code", "run_date")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.min_by(F.struct("fetch_id", "page", "pos", "country_name"),
                             F.struct("fetch_id", "page", "pos")).alias("_f")))
    return (per_day.groupBy("countryiso3code")
            .agg(F.min_by(F.col("_f"), F.struct("_f.fetch_id", "_f.page", "_f.pos")).alias("_f"),
                 F.sum("_n").cast("bigint").alias("records"),
                 F.count(F.lit(1)).alias("run_dates"))
            .select(F.col("countryiso3code").alias("iso3_code"),
                    F.col("_f.country_name").alias("name"),
                    F.col("_f.fetch_id").alias("first_fetch_id"),
                    F.col("_f.page").alias("first_page"), F.col("_f.pos").alias("first_pos"),
                    "records", "run_dates"))


def _named(records: DataFrame) -> DataFrame:
    return records.where(F.col("countryiso3code").isNotNull() & F.col("country_name").isNotNull())


def request_names(records: DataFrame) -> DataFrame:
    """Codes and names once per request and run date, with their first and last place in it.

    A place is page and position in one number. Spark keeps the least and greatest
    numbers in a hash table of groups, but would sort all records to compare structs.
    """
    place = F.col("page").cast("bigint") * F.lit(2 ** 32) + F.col("pos")
    return (_named(records).groupBy("countryiso3code", "country_name", "run_date", "fetch_id")
            .agg(F.min(place).alias("first_place"), F.max(place).alias("last_place")))


def latest_names(records: DataFrame) -> DataFrame:
    """Every code with the name of its most recent record: ``countryiso3code, country_name``."""
    return latest_rows(request_names(records), ["countryiso3code"], ["country_name"], order=LAST_PLACE)


def name_history(records: DataFrame) -> DataFrame:
    """Per code and name: the run dates it was used on, and whether it is the code's latest name."""
    days = (request_names(records).groupBy("countryiso3code", "country_name", "run_date")
            .agg(F.max(F.struct(*LAST_PLACE)).alias("_last")))
    spans = days.groupBy("countryiso3code", "country_name").agg(
        F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_run_date"),
        F.count(F.lit(1)).alias("run_dates"), F.max("_last").alias("_last"))
    latest = F.max("_last").over(Window.partitionBy("countryiso3code"))
    return spans.select(F.col("countryiso3code").alias("iso3_code"), F.col("country_name").alias("name"),
                        "first_run_date", "last_run_date", "run_dates", (F.col("_last") == latest).alias("is_latest"))


def name_variants(records: DataFrame) -> DataFrame:
    """Codes landed under more than one name, with the first-loaded and the latest name."""
    per_name = (request_names(records).groupBy("countryiso3code", "country_name")
                .agg(F.min(F.struct("fetch_id", "first_place")).alias("_first"),
                     F.max(F.struct(*LAST_PLACE)).alias("_last")))
    return (per_name.groupBy("countryiso3code")
            .agg(F.count(F.lit(1)).alias("distinct_names"),
                 F.min_by("country_name", "_first").alias("first_name"),
                 F.max_by("country_name", "_last").alias("latest_name"))
            .where(F.col("distinct_names") > 1)
            .withColumnRenamed("countryiso3code", "iso3_code"))


def shared_names(records: DataFrame) -> DataFrame:
    """Names used by more than one code, with the codes in code-point order."""
    pairs = _named(records).select(F.col("country_name").alias("name"), "countryiso3code").distinct()
    return (pairs.groupBy("name")
            .agg(F.array_sort(F.collect_list("countryiso3code")).alias("codes"))
            .select("name", F.size("codes").alias("n_codes"), "codes")
            .where(F.col("n_codes") > 1))


FIRST_SEEN_ENTITIES_SQL = """
WITH r AS (SELECT * FROM bronze_records WHERE indicator.id = 'XP.OUT.MKTP.CU' AND value IS NOT NULL),
f AS (SELECT countryiso3code, country.value AS name, fetch_id, page, pos,
             row_number() OVER (PARTITION BY countryiso3code ORDER BY fetch_id, page, pos) AS rn
      FROM r),
a AS (SELECT countryiso3code, count(*) AS records, count(DISTINCT run_date) AS run_dates FROM r GROUP BY ALL)
SELECT f.countryiso3code AS iso3_code, f.name, f.fetch_id AS first_fetch_id, f.page AS first_page,
       f.pos AS first_pos, a.records, a.run_dates
FROM f JOIN a ON f.countryiso3code IS NOT DISTINCT FROM a.countryiso3code WHERE f.rn = 1
"""

NAME_HISTORY_SQL = """
WITH r AS (SELECT countryiso3code AS iso3_code, country.value AS name, run_date, fetch_id, page, pos
           FROM bronze_records WHERE countryiso3code IS NOT NULL AND country.value IS NOT NULL),
l AS (SELECT iso3_code, name AS latest FROM (
        SELECT *, row_number() OVER (PARTITION BY iso3_code ORDER BY run_date DESC, fetch_id DESC, page DESC, pos DESC) AS rn
        FROM r) WHERE rn = 1)
SELECT r.iso3_code, r.name, min(run_date) AS first_run_date, max(run_date) AS last_run_date,
       count(DISTINCT run_date) AS run_dates, r.name = l.latest AS is_latest
FROM r JOIN l USING (iso3_code) GROUP BY r.iso3_code, r.name, l.latest
"""

NAME_VARIANTS_SQL = """
WITH r AS (SELECT countryiso3code AS iso3_code, country.value AS name, run_date, fetch_id, page, pos
           FROM bronze_records WHERE countryiso3code IS NOT NULL AND country.value IS NOT NULL),
f AS (SELECT iso3_code, name FROM (SELECT *, row_number() OVER (PARTITION BY iso3_code ORDER BY fetch_id, page, pos) AS rn FROM r) WHERE rn = 1),
l AS (SELECT iso3_code, name FROM (SELECT *, row_number() OVER (PARTITION BY iso3_code ORDER BY run_date DESC, fetch_id DESC, page DESC, pos DESC) AS rn FROM r) WHERE rn = 1),
c AS (SELECT iso3_code, count(DISTINCT name) AS distinct_names FROM r GROUP BY ALL HAVING count(DISTINCT name) > 1)
SELECT c.iso3_code, c.distinct_names, f.name AS first_name, l.name AS latest_name
FROM c JOIN f USING (iso3_code) JOIN l USING (iso3_code)
"""

SHARED_NAMES_SQL = """
SELECT name, count(*)::INTEGER AS n_codes, list_sort(list(code)) AS codes FROM (
  SELECT DISTINCT country.value AS name, countryiso3code AS code FROM bronze_records
  WHERE country.value IS NOT NULL AND countryiso3code IS NOT NULL)
GROUP BY name HAVING count(*) > 1
"""
