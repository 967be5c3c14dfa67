"""The yearly report pivot and the star-table analyses built on the same sums.

Facts are pre-aggregated per entity (partial aggregation map-side, one
shuffle on ``country_id``) before they meet the dimension, so the join sees
one row per entity whatever the fact volume. The pivot is a set of
conditional sums in a single aggregation, not ``groupBy().pivot()``, which
would plan a second pass to discover the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_DIVISOR, period_list


def _period_frame(spark, periods) -> DataFrame:
    # One row per requested year; its size is the length of the parameter.
    return spark.createDataFrame([(int(p),) for p in periods], "year int")


def entity_period_sums(fact: DataFrame, periods) -> DataFrame:
    """Per entity: conditional sums and counts of in-range facts, one row per entity.

    Columns: ``country_id``, ``_n`` (in-range facts) and, per period ``p``,
    ``_s{p}`` (sum of non-null values), ``_c{p}`` (facts), ``_v{p}``
    (non-null facts).
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for p in periods:
        in_year = F.col("year") == F.lit(p)
        aggs += [
            F.sum(F.when(in_year, F.col("value"))).alias(f"_s{p}"),
            F.count(F.when(in_year, F.lit(1))).alias(f"_c{p}"),
            F.count(F.when(in_year, F.col("value"))).alias(f"_v{p}"),
        ]
    return (fact.where(F.col("year").isin(list(periods)))
            .groupBy("country_id").agg(*aggs))


def _cells(periods, divisor, name_of=str):
    cells = []
    for p in periods:
        all_null_here = ((F.col("_n") == F.col(f"_c{p}")) & (F.col(f"_v{p}") == 0))
        value = F.coalesce(F.col(f"_s{p}"), F.lit(0.0)) / F.lit(float(divisor))
        cells.append(F.when(F.col("_n").isNotNull() & all_null_here, F.lit(None).cast("double"))
                     .otherwise(F.coalesce(value, F.lit(0.0))).alias(name_of(p)))
    return cells


def period_pivot(dim: DataFrame, fact: DataFrame, periods=None,
                 divisor: float = DEFAULT_DIVISOR, keep_empty: bool = False) -> DataFrame:
    """One row per entity with a column per period: summed values / divisor, missing years 0.

    A cell is null only when every in-range fact of the entity lies in that
    year and is null. Facts without a dimension row are ignored. With
    ``keep_empty`` every dimension row is kept, entities without in-range
    facts getting zeros.
    """
    periods = period_list(periods)
    sums = entity_period_sums(fact, periods)
    how = "left" if keep_empty else "inner"
    joined = dim.select("id", "name", "iso3_code").join(
        sums, dim["id"] == sums["country_id"], how)
    return joined.select("id", "name", "iso3_code", *_cells(periods, divisor))


def period_totals(dim: DataFrame, fact: DataFrame, periods=None,
                  divisor: float = DEFAULT_DIVISOR) -> DataFrame:
    """Per period: entities with a non-null fact, and their summed values / divisor (0 if none)."""
    periods = period_list(periods)
    known = fact.join(dim.select(F.col("id").alias("country_id")), "country_id", "left_semi")
    per_year = (known.where(F.col("year").isin(periods) & F.col("value").isNotNull())
                .groupBy("year")
                .agg(F.countDistinct("country_id").alias("entities"),
                     F.sum("value").alias("_sum")))
    years = _period_frame(fact.sparkSession, periods)
    return (years.join(per_year, "year", "left")
            .select(F.col("year").cast("int"),
                    F.coalesce(F.col("entities"), F.lit(0)).cast("bigint").alias("entities"),
                    (F.coalesce(F.col("_sum"), F.lit(0.0)) / F.lit(float(divisor))).alias("total")))


def yearly_values(dim: DataFrame, fact: DataFrame, years=None) -> DataFrame:
    """Per (entity, year): the sum of non-null facts, repeats counted; years without one are absent."""
    f = fact.where(F.col("value").isNotNull())
    if years is not None:
        f = f.where(F.col("year").isin(list(years)))
    sums = f.groupBy("country_id", "year").agg(F.sum("value").alias("value"))
    d = dim.select(F.col("id").alias("country_id"), "iso3_code", "name")
    return sums.join(d, "country_id")


def year_over_year_change(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Change of each entity's yearly value from the year before, absolute and relative."""
    yv = yearly_values(dim, fact)
    w = Window.partitionBy("country_id").orderBy("year")
    prev = yv.select("*", F.lag("year").over(w).alias("_py"),
                     F.lag("value").over(w).alias("previous_value"))
    change = F.col("value") - F.col("previous_value")
    return (prev.where(F.col("_py") == F.col("year") - 1)
            .select("country_id", "iso3_code", F.col("year").cast("int"), "value",
                    "previous_value", change.alias("change"),
                    F.when(F.col("previous_value") != 0, change / F.col("previous_value"))
                    .alias("pct_change")))


def top_entities_by_year(dim: DataFrame, fact: DataFrame, periods=None, k: int = 10) -> DataFrame:
    """The k largest entities by summed value in each period year; ties by smaller id.

    The rank filter becomes a per-partition group limit before the shuffle,
    so each year's partition receives at most k rows from every task.
    """
    periods = period_list(periods)
    yv = yearly_values(dim, fact, periods)
    w = Window.partitionBy("year").orderBy(F.col("value").desc(), F.col("country_id"))
    return (yv.select("*", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select(F.col("year").cast("int"), F.col("rank").cast("int"), "country_id",
                    "iso3_code", "name", "value"))


def excluded_entities(dim: DataFrame, fact: DataFrame, periods=None) -> DataFrame:
    """Entities the pivot leaves out: no fact of theirs falls in the period range."""
    periods = period_list(periods)
    per_entity = fact.groupBy("country_id").agg(
        F.count(F.lit(1)).alias("facts"),
        F.max("year").alias("last_year"),
        F.count(F.when(F.col("year").isin(periods), F.lit(1))).alias("_in"))
    return (dim.join(per_entity, dim["id"] == per_entity["country_id"], "left")
            .where(F.coalesce(F.col("_in"), F.lit(0)) == 0)
            .select("id", "name", "iso3_code",
                    F.coalesce(F.col("facts"), F.lit(0)).cast("bigint").alias("facts"),
                    F.col("last_year").cast("int")))


# DuckDB statements stating the same results over the stored tables.

PERIOD_PIVOT_SQL = """
WITH f AS (SELECT * FROM gdp_fact WHERE year BETWEEN 2019 AND 2023),
s AS (
  SELECT country_id, count(*) AS n,
    {cols}
  FROM f GROUP BY country_id)
SELECT d.id, d.name, d.iso3_code, {cells}
FROM country_dim d JOIN s ON s.country_id = d.id
"""

_SQL_COLS = ",\n    ".join(
    f"sum(CASE WHEN year = {y} THEN value END) AS s{y}, "
    f"count(CASE WHEN year = {y} THEN 1 END) AS c{y}, "
    f"count(CASE WHEN year = {y} THEN value END) AS v{y}" for y in range(2019, 2024))
_SQL_CELLS = ", ".join(
    f"CASE WHEN n = c{y} AND v{y} = 0 THEN NULL ELSE coalesce(s{y}, 0) / 1e9 END AS \"{y}\""
    for y in range(2019, 2024))
PERIOD_PIVOT_SQL = PERIOD_PIVOT_SQL.format(cols=_SQL_COLS, cells=_SQL_CELLS)

PERIOD_PIVOT_KEEP_EMPTY_SQL = PERIOD_PIVOT_SQL.replace(
    "JOIN s ON", "LEFT JOIN s ON").replace(
    "CASE WHEN n = c", "CASE WHEN n IS NOT NULL AND n = c")

PERIOD_TOTALS_SQL = """
WITH y AS (SELECT unnest(range(2019, 2024))::INTEGER AS year),
f AS (
  SELECT year, count(DISTINCT country_id) AS entities, sum(value) AS s
  FROM gdp_fact WHERE country_id IN (SELECT id FROM country_dim)
    AND value IS NOT NULL AND year BETWEEN 2019 AND 2023
  GROUP BY year)
SELECT y.year, coalesce(f.entities, 0)::BIGINT AS entities, coalesce(f.s, 0) / 1e9 AS total
FROM y LEFT JOIN f USING (year)
"""

YEAR_OVER_YEAR_CHANGE_SQL = """
WITH v AS (
  SELECT g.country_id, d.iso3_code, g.year, sum(g.value) AS value
  FROM gdp_fact g JOIN country_dim d ON g.country_id = d.id
  WHERE g.value IS NOT NULL GROUP BY ALL)
SELECT a.country_id, a.iso3_code, a.year, a.value, b.value AS previous_value,
       a.value - b.value AS change,
       CASE WHEN b.value <> 0 THEN (a.value - b.value) / b.value END AS pct_change
FROM v a JOIN v b ON a.country_id = b.country_id AND a.year = b.year + 1
"""

TOP_ENTITIES_BY_YEAR_SQL = """
WITH v AS (
  SELECT g.country_id, d.iso3_code, d.name, g.year, sum(g.value) AS value
  FROM gdp_fact g JOIN country_dim d ON g.country_id = d.id
  WHERE g.value IS NOT NULL AND g.year BETWEEN 2019 AND 2023 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY value DESC, country_id) AS rank FROM v)
SELECT year, rank::INTEGER AS rank, country_id, iso3_code, name, value FROM r WHERE rank <= 10
"""

EXCLUDED_ENTITIES_SQL = """
SELECT d.id, d.name, d.iso3_code,
       (SELECT count(*) FROM gdp_fact g WHERE g.country_id = d.id) AS facts,
       (SELECT max(year) FROM gdp_fact g WHERE g.country_id = d.id) AS last_year
FROM country_dim d
WHERE NOT EXISTS (SELECT 1 FROM gdp_fact g WHERE g.country_id = d.id AND g.year BETWEEN 2019 AND 2023)
"""
