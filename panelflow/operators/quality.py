"""Data-quality checks of the star tables and of candidate load batches.

Parquet tables enforce no keys or column rules, so each rule is a query
returning its violations; a load raises when its candidate rows produce any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import HEADLINE_INDICATOR, MAX_CODE_LENGTH, MAX_NAME_LENGTH
from ..functions.periods import load_year


def repeated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-null values of one column occurring more than once."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "occurrences"))


def star_unique_violations(dim: DataFrame, fact: DataFrame, report: DataFrame) -> DataFrame:
    """Repeated keys and codes in the three stored tables (nulls may repeat)."""
    parts = [repeated_values(dim, "country_dim", "id"),
             repeated_values(dim, "country_dim", "iso3_code"),
             repeated_values(fact, "gdp_fact", "id"),
             repeated_values(report, "pivot_gdp_report", "id"),
             repeated_values(report, "pivot_gdp_report", "iso3_code")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _length_rules(df: DataFrame, table: str) -> DataFrame:
    counts = df.agg(
        F.count_if(F.length("name") > MAX_NAME_LENGTH).alias("name_too_long"),
        F.count_if(F.length("iso3_code") > MAX_CODE_LENGTH).alias("code_too_long"))
    return counts.select(F.lit(table).alias("table_name"),
                         F.expr("stack(2, 'name_too_long', name_too_long, "
                                "'code_too_long', code_too_long) AS (rule, violations)"))


def star_column_violations(dim: DataFrame, fact: DataFrame, report: DataFrame) -> DataFrame:
    """Six counters: long names and codes in the dimension and report, null fact keys and years."""
    facts = fact.agg(F.count_if(F.col("country_id").isNull()).alias("null_country_id"),
                     F.count_if(F.col("year").isNull()).alias("null_year")) \
        .select(F.lit("gdp_fact").alias("table_name"),
                F.expr("stack(2, 'null_country_id', null_country_id, "
                       "'null_year', null_year) AS (rule, violations)"))
    return (_length_rules(dim, "country_dim").unionByName(facts)
            .unionByName(_length_rules(report, "pivot_gdp_report"))
            .select("table_name", "rule", F.col("violations").cast("bigint")))


def orphan_facts(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Facts whose entity id matches no stored entity (null ids included)."""
    return fact.join(dim.select(F.col("id").alias("country_id")), "country_id", "left_anti") \
        .select("id", "country_id", "year", "value")


def duplicate_facts(fact: DataFrame) -> DataFrame:
    """(entity, year) pairs holding more than one fact."""
    return (fact.groupBy("country_id", "year")
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.countDistinct("value").alias("distinct_values"),
                 F.count_if(F.col("value").isNull()).alias("null_values"),
                 F.sum("value").alias("value_sum"),
                 F.min("id").alias("first_id"), F.max("id").alias("last_id"))
            .where(F.col("facts") > 1))


def batch_violations(batch_rows: DataFrame, dim: DataFrame, skip_stored: bool = True) -> DataFrame:
    """Per request: rows checked and their rule violations against a stored dimension.

    ``batch_rows`` are a load's candidate rows (``fetch_id, page, pos,
    countryiso3code, country_name, date``). Rows of stored codes are not
    checked when ``skip_stored``; otherwise their year still is.
    Returns ``fetch_id, rows_checked, bad_year, long_code, long_name``.
    """
    stored = dim.select(F.col("iso3_code").alias("countryiso3code")).where(
        F.col("countryiso3code").isNotNull()).distinct()
    flagged = batch_rows.join(stored.withColumn("_stored", F.lit(True)), "countryiso3code", "left") \
        .withColumn("_stored", F.coalesce(F.col("_stored"), F.lit(False)))
    if skip_stored:
        flagged = flagged.where(~F.col("_stored"))
    per_code = (flagged.groupBy("fetch_id", "countryiso3code")
                .agg(F.count(F.lit(1)).alias("_rows"),
                     F.count_if(load_year("date").isNull()).alias("_bad_year"),
                     F.first("_stored").alias("_stored"),
                     F.min_by("country_name", F.struct("page", "pos")).alias("_name")))
    new = ~F.col("_stored")
    return (per_code.groupBy("fetch_id")
            .agg(F.sum(F.when(new, F.col("_rows")).otherwise(0)).cast("bigint").alias("rows_checked"),
                 F.sum("_bad_year").cast("bigint").alias("bad_year"),
                 F.count_if(new & (F.length("countryiso3code") > MAX_CODE_LENGTH)).alias("long_code"),
                 F.count_if(new & (F.length("_name") > MAX_NAME_LENGTH)).alias("long_name")))


def batch_validation(records: DataFrame, dim: DataFrame,
                     indicator: str = HEADLINE_INDICATOR) -> DataFrame:
    """Per landed request of an indicator: load violations against the dimension as stored."""
    rows = records.where(F.col("indicator_id") == F.lit(indicator))
    requests = rows.groupBy("fetch_id").agg(F.min("run_date").alias("run_date"))
    checks = batch_violations(rows.where(F.col("value").isNotNull()), dim)
    counters = ["rows_checked", "bad_year", "long_code", "long_name"]
    out = requests.join(checks, "fetch_id", "left").select(
        "fetch_id", "run_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counters])
    return out.withColumn("accepted", (F.col("bad_year") == 0) & (F.col("long_code") == 0)
                          & (F.col("long_name") == 0))


STAR_UNIQUE_VIOLATIONS_SQL = """
SELECT 'country_dim' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences
FROM country_dim WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'country_dim', 'iso3_code', iso3_code, count(*) FROM country_dim
WHERE iso3_code IS NOT NULL GROUP BY iso3_code HAVING count(*) > 1
UNION ALL SELECT 'gdp_fact', 'id', CAST(id AS VARCHAR), count(*) FROM gdp_fact
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'pivot_gdp_report', 'id', CAST(id AS VARCHAR), count(*) FROM pivot_gdp_report
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'pivot_gdp_report', 'iso3_code', iso3_code, count(*) FROM pivot_gdp_report
WHERE iso3_code IS NOT NULL GROUP BY iso3_code HAVING count(*) > 1
"""

STAR_COLUMN_VIOLATIONS_SQL = """
SELECT 'country_dim' AS table_name, 'name_too_long' AS rule, count(*) FILTER (WHERE length(name) > 255) AS violations FROM country_dim
UNION ALL SELECT 'country_dim', 'code_too_long', count(*) FILTER (WHERE length(iso3_code) > 3) FROM country_dim
UNION ALL SELECT 'gdp_fact', 'null_country_id', count(*) FILTER (WHERE country_id IS NULL) FROM gdp_fact
UNION ALL SELECT 'gdp_fact', 'null_year', count(*) FILTER (WHERE year IS NULL) FROM gdp_fact
UNION ALL SELECT 'pivot_gdp_report', 'name_too_long', count(*) FILTER (WHERE length(name) > 255) FROM pivot_gdp_report
UNION ALL SELECT 'pivot_gdp_report', 'code_too_long', count(*) FILTER (WHERE length(iso3_code) > 3) FROM pivot_gdp_report
"""

ORPHAN_FACTS_SQL = """
SELECT id, country_id, year, value FROM gdp_fact g
WHERE NOT EXISTS (SELECT 1 FROM country_dim d WHERE d.id = g.country_id)
"""

DUPLICATE_FACTS_SQL = """
SELECT country_id, year, count(*) AS facts, count(DISTINCT value) AS distinct_values,
       count(*) FILTER (WHERE value IS NULL) AS null_values, sum(value) AS value_sum,
       min(id) AS first_id, max(id) AS last_id
FROM gdp_fact GROUP BY ALL HAVING count(*) > 1
"""

BATCH_VALIDATION_SQL = """
WITH r AS (SELECT * FROM bronze_records WHERE indicator.id = 'XP.OUT.MKTP.CU'),
req AS (SELECT fetch_id, min(run_date) AS run_date FROM r GROUP BY fetch_id),
c AS (SELECT * FROM r WHERE value IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM country_dim d WHERE d.iso3_code = r.countryiso3code)),
pc AS (SELECT fetch_id, countryiso3code, count(*) AS n,
              count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(date), '[+-]?[0-9]+'), false)
                               OR TRY_CAST(trim(date) AS INTEGER) IS NULL) AS bad,
              arg_min(country.value, page * 1000000 + pos) AS name
       FROM c GROUP BY ALL)
SELECT req.fetch_id, req.run_date, coalesce(sum(n), 0)::BIGINT AS rows_checked,
       coalesce(sum(bad), 0)::BIGINT AS bad_year,
       count(*) FILTER (WHERE length(countryiso3code) > 3) AS long_code,
       count(*) FILTER (WHERE length(name) > 255) AS long_name,
       coalesce(sum(bad), 0) = 0 AND count(*) FILTER (WHERE length(countryiso3code) > 3) = 0
         AND count(*) FILTER (WHERE length(name) > 255) = 0 AS accepted
FROM req LEFT JOIN pc ON req.fetch_id = pc.fetch_id GROUP BY req.fetch_id, req.run_date
"""
