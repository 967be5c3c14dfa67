"""Operators that describe what was landed: volumes, lateness, copies and gaps.

Most of them aggregate in two levels: a first ``groupBy`` on a fine key
(request and code) collapses the records map-side, and the distinct counts
are taken over that much smaller result instead of expanding every record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import HEADLINE_INDICATOR
from ..functions.periods import year_problem


def _day_end(run_date_col):
    # Midnight UTC at the end of the run date (the session time zone is UTC).
    return F.date_add(run_date_col, 1).cast("timestamp")


def daily_landing_summary(records: DataFrame) -> DataFrame:
    """Per run date and indicator: requests, records, null values, entities and late requests."""
    per_code = (records.groupBy("run_date", "indicator_id", "fetch_id", "countryiso3code")
                .agg(F.count(F.lit(1)).alias("_rows"),
                     F.count_if(F.col("value").isNull()).alias("_nulls"),
                     F.max(F.col("landed_at") >= _day_end(F.col("run_date"))).alias("_late")))
    return (per_code.groupBy("run_date", "indicator_id")
            .agg(F.countDistinct("fetch_id").alias("requests"),
                 F.sum("_rows").cast("bigint").alias("records"),
                 F.sum("_nulls").cast("bigint").alias("null_values"),
                 F.countDistinct("countryiso3code").alias("entities"),
                 F.countDistinct(F.when(F.col("_late"), F.col("fetch_id"))).alias("late_requests")))


def late_landings(records: DataFrame) -> DataFrame:
    """Requests whose records landed on or after the day after their run date."""
    per_req = records.groupBy("fetch_id").agg(
        F.min("run_date").alias("run_date"),
        F.min("indicator_id").alias("indicator_id"),
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("records"))
    return (per_req.where(F.col("landed_at") >= _day_end(F.col("run_date")))
            .select("fetch_id", "run_date", "indicator_id", "landed_at",
                    F.date_diff(F.to_date("landed_at"), F.col("run_date")).cast("int").alias("days_late"),
                    "records"))


def landing_lateness_profile(records: DataFrame) -> DataFrame:
    """Per indicator, how many requests finished landing how many days after their run date.

    ``share_within`` is the share of the indicator's requests with that many days or fewer.
    """
    landings = records.groupBy("indicator_id", "run_date", "fetch_id").agg(F.max("landed_at").alias("landed_at"))
    days = F.date_diff(F.to_date("landed_at"), "run_date").alias("days_late")
    requests = landings.groupBy("indicator_id", days).agg(F.count(F.lit(1)).alias("requests"))
    # One row per indicator and day: the windows are small at any scale.
    of_indicator = Window.partitionBy("indicator_id")
    so_far = F.sum("requests").over(of_indicator.orderBy("days_late"))
    return requests.withColumn("share_within", so_far / F.sum("requests").over(of_indicator))


LANDING_LATENESS_PROFILE_SQL = """
WITH landings AS (
  SELECT indicator.id AS indicator_id, run_date, fetch_id, max(landed_at) AS landed_at
  FROM bronze_records GROUP BY ALL),
days AS (
  SELECT indicator_id, date_diff('day', run_date, landed_at::DATE)::INTEGER AS days_late, count(*) AS requests
  FROM landings GROUP BY ALL)
SELECT a.indicator_id, a.days_late, any_value(a.requests) AS requests,
       (sum(b.requests) FILTER (b.days_late <= a.days_late) / sum(b.requests))::DOUBLE AS share_within
FROM days a JOIN days b ON a.indicator_id IS NOT DISTINCT FROM b.indicator_id
GROUP BY a.indicator_id, a.days_late
"""


def duplicate_deliveries(pages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Pages delivered (raw pages) or landed (bronze positions) more than once."""
    raw = (pages.groupBy("fetch_id", "page").agg(F.count(F.lit(1)).alias("copies"))
           .where(F.col("copies") > 1)
           .select(F.lit("api_pages").alias("source"), "fetch_id", "page",
                   F.col("copies").cast("int")))
    landed = (bronze.groupBy("fetch_id", "page", "pos").agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("fetch_id", "page").agg(F.max("_n").alias("copies"))
              .where(F.col("copies") > 1)
              .select(F.lit("bronze_records").alias("source"), "fetch_id", "page",
                      F.col("copies").cast("int")))
    return raw.unionByName(landed)


def repeated_observations(records: DataFrame) -> DataFrame:
    """Observations landed by more than one request on the same run date, and whether they disagree.

    Records are shuffled once, by observation. Each value is counted at its first
    request: a second distinct count would copy and shuffle all records again.
    """
    key = ["run_date", "indicator_id", "countryiso3code", "date"]
    fine = (records.select(*key, "fetch_id", "value").repartition(*key)
            .groupBy(*key, "fetch_id", "value").agg(F.count(F.lit(1)).alias("_n")))
    nth = F.row_number().over(Window.partitionBy(*key, "value").orderBy("fetch_id"))
    return (fine.withColumn("_new_value", F.when(nth == 1, F.col("value")))
            .groupBy(*key)
            .agg(F.countDistinct("fetch_id").alias("requests"),
                 F.sum("_n").cast("bigint").alias("rows"),
                 F.count("_new_value").alias("distinct_values"))
            .where(F.col("requests") > 1)
            .withColumn("conflicting", F.col("distinct_values") > 1))


def empty_series(records: DataFrame) -> DataFrame:
    """Per request, the entities whose every returned value is null."""
    return (records.groupBy("fetch_id", "countryiso3code")
            .agg(F.min("run_date").alias("run_date"),
                 F.min("indicator_id").alias("indicator_id"),
                 F.count(F.lit(1)).alias("records"),
                 F.count("value").alias("_values"))
            .where(F.col("_values") == 0)
            .select("fetch_id", "countryiso3code", "run_date", "indicator_id", "records"))


def unanswered_entities(fetch_log: DataFrame, answered: DataFrame) -> DataFrame:
    """Requested codes for which the request's records hold no record with exactly that code.

    ``answered`` holds ``(fetch_id, countryiso3code)`` of every record a
    request delivered (landed rows and kept raw-page records).
    """
    requested = (fetch_log.select("fetch_id", "run_date", "indicator_id",
                                  F.explode("entity_codes").alias("requested_code"))
                 .dropDuplicates(["fetch_id", "requested_code"]))
    got = answered.select("fetch_id", F.col("countryiso3code").alias("requested_code")) \
        .where(F.col("requested_code").isNotNull()).distinct()
    return requested.join(got.hint("merge"), ["fetch_id", "requested_code"], "left_anti") \
        .select("fetch_id", "run_date", "indicator_id", "requested_code")


def entity_selection(records: DataFrame, codes, indicator: str = HEADLINE_INDICATOR) -> DataFrame:
    """Landed records of one indicator restricted to a list of entity codes.

    ``codes`` is a list (pushed to the scan as an ``IN`` filter) or a
    single-column DataFrame of codes (applied as a semi join).
    """
    r = records.where(F.col("indicator_id") == F.lit(indicator))
    if isinstance(codes, DataFrame):
        wanted = codes.select(F.col(codes.columns[0]).alias("countryiso3code")).distinct()
        r = r.join(wanted, "countryiso3code", "left_semi")
    else:
        r = r.where(F.col("countryiso3code").isin(list(codes)))
    return r.select("fetch_id", "run_date", "page", "pos", "countryiso3code",
                    "country_name", "date", "value")


def approx_distinct_entities(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate (HyperLogLog++, relative standard deviation ``rsd``) of distinct codes."""
    return (records.groupBy("indicator_id", "run_date")
            .agg(F.count(F.lit(1)).alias("exact_rows"),
                 F.approx_count_distinct("countryiso3code", rsd).cast("bigint").alias("entities_estimate")))


def bad_period_values(records: DataFrame) -> DataFrame:
    """Records whose year text is null, blank-padded or not a whole number."""
    problem = year_problem("date")
    return (records.select("fetch_id", "run_date", "page", "pos", "indicator_id",
                           "countryiso3code", "date",
                           F.col("value").isNull().alias("value_null"),
                           problem.alias("reason"))
            .where(F.col("reason").isNotNull()))


DAILY_LANDING_SUMMARY_SQL = """
SELECT run_date, indicator.id AS indicator_id, count(DISTINCT fetch_id) AS requests,
       count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT countryiso3code) AS entities,
       count(DISTINCT fetch_id) FILTER (WHERE (landed_at AT TIME ZONE 'UTC') >= run_date + INTERVAL 1 DAY) AS late_requests
FROM bronze_records GROUP BY ALL
"""

LATE_LANDINGS_SQL = """
SELECT fetch_id, min(run_date) AS run_date, min(indicator.id) AS indicator_id,
       max(landed_at) AS landed_at,
       CAST(CAST(max(landed_at) AT TIME ZONE 'UTC' AS DATE) - min(run_date) AS INTEGER) AS days_late,
       count(*) AS records
FROM bronze_records GROUP BY fetch_id
HAVING (max(landed_at) AT TIME ZONE 'UTC') >= min(run_date) + INTERVAL 1 DAY
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT 'api_pages' AS source, fetch_id, page, count(*)::INTEGER AS copies
FROM api_pages GROUP BY fetch_id, page HAVING count(*) > 1
UNION ALL
SELECT 'bronze_records', fetch_id, page, max(n)::INTEGER FROM (
  SELECT fetch_id, page, pos, count(*) AS n FROM bronze_records GROUP BY ALL)
GROUP BY fetch_id, page HAVING max(n) > 1
"""

REPEATED_OBSERVATIONS_SQL = """
SELECT run_date, indicator.id AS indicator_id, countryiso3code, date,
       count(DISTINCT fetch_id) AS requests, count(*) AS rows,
       count(DISTINCT value) AS distinct_values, count(DISTINCT value) > 1 AS conflicting
FROM bronze_records GROUP BY ALL HAVING count(DISTINCT fetch_id) > 1
"""

EMPTY_SERIES_SQL = """
SELECT fetch_id, countryiso3code, min(run_date) AS run_date, min(indicator.id) AS indicator_id,
       count(*) AS records
FROM bronze_records GROUP BY fetch_id, countryiso3code HAVING count(value) = 0
"""

APPROX_DISTINCT_ENTITIES_SQL = """
SELECT indicator.id AS indicator_id, run_date, count(*) AS exact_rows,
       count(DISTINCT countryiso3code) AS entities_estimate
FROM bronze_records GROUP BY ALL
"""

BAD_PERIOD_VALUES_SQL = """
SELECT fetch_id, run_date, page, pos, indicator.id AS indicator_id, countryiso3code, date,
       value IS NULL AS value_null,
       CASE WHEN date IS NULL THEN 'null'
            WHEN NOT regexp_full_match(trim(date), '[+-]?[0-9]+')
                 OR TRY_CAST(trim(date) AS INTEGER) IS NULL THEN 'invalid'
            ELSE 'padded' END AS reason
FROM bronze_records
WHERE date IS NULL OR trim(date) <> date OR NOT regexp_full_match(trim(date), '[+-]?[0-9]+')
   OR TRY_CAST(trim(date) AS INTEGER) IS NULL
"""
