"""Panels for modelling: series without gaps, output per resident, and how well estimates held in the past.

All start from current values (``records.current_values``), one row per
series and year, so later steps work on short yearly series however often
the history was landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import HEADLINE_INDICATOR
from .records import current_values
from .vintage import CURRENT_VALUES_SQL

SERIES = ("indicator_id", "countryiso3code")

RESIDENTS_INDICATOR = "RS.POP.TOTL"
PER_RESIDENT_INDICATOR = "XP.OUT.PCAP.CU"


def filled_panel(records: DataFrame, from_year: int = 1960, to_year: int = 2025) -> DataFrame:
    """Every year from a series' first to its last value; years in between without one are interpolated.

    Each value is followed by the years up to the next one, on the straight
    line between the two, and marked ``filled``. Nothing is extended beyond a
    series' ends.
    """
    known = current_values(records, range(from_year, to_year + 1)).where(F.col("value").isNotNull())
    in_series = Window.partitionBy(*SERIES).orderBy("year")
    spans = known.select(*SERIES, F.col("year").alias("_from"), F.col("value").alias("_value"),
                         F.lead(F.struct("year", "value")).over(in_series).alias("_next"))
    last_year = F.coalesce(F.col("_next.year") - 1, F.col("_from"))
    years = spans.select("*", F.explode(F.sequence("_from", last_year)).alias("year"))
    share = (F.col("year") - F.col("_from")) / (F.col("_next.year") - F.col("_from"))
    filled = F.col("year") > F.col("_from")
    line = F.col("_value") + (F.col("_next.value") - F.col("_value")) * share
    return years.select(*SERIES, "year", F.when(filled, line).otherwise(F.col("_value")).alias("value"),
                        filled.alias("filled"))


def output_per_resident(records: DataFrame, output: str = HEADLINE_INDICATOR, residents: str = RESIDENTS_INDICATOR,
                        published: str = PER_RESIDENT_INDICATOR) -> DataFrame:
    """Output divided by residents per entity and year, beside the published series where it has a value."""
    cur = current_values(records.where(F.col("indicator_id").isin(output, residents, published)))

    def value_of(indicator):
        return F.max(F.when(F.col("indicator_id") == indicator, F.col("value")))

    wide = cur.groupBy("countryiso3code", "year").agg(
        value_of(output).alias("output"), value_of(residents).alias("residents"), value_of(published).alias("published"))
    return (wide.where(F.col("output").isNotNull() & (F.col("residents") != 0))
            .withColumn("per_resident", F.col("output") / F.col("residents"))
            .select("countryiso3code", "year", "output", "residents", "per_resident", "published",
                    F.when(F.col("published") != 0, F.col("per_resident") / F.col("published")).alias("ratio")))


def estimate_backtest(records: DataFrame, first_target: int = 2015, last_target: int = 2024, window: int = 10,
                      origin: int = 2000) -> DataFrame:
    """Median relative errors of the trend estimate and of the last value, over past years that have a value.

    Each value takes part in the scoring of its own year and in the windows
    of the ``window`` years after it, so one aggregation per series and
    target sees exactly the years before the target.
    """
    known = (current_values(records, range(first_target - window, last_target + 1))
             .where(F.col("value").isNotNull()))
    targets = F.sequence(F.greatest(F.col("year"), F.lit(first_target)),
                         F.least(F.col("year") + window, F.lit(last_target)))
    roles = known.select(*SERIES, "year", "value", F.explode(targets).alias("target"))
    earlier = F.col("year") < F.col("target")
    x = F.when(earlier, (F.col("year") - origin).cast("double"))
    fits = roles.groupBy(*SERIES, "target").agg(
        F.count(x).alias("_n"),
        F.max(F.when(~earlier, F.col("value"))).alias("_actual"),
        F.regr_slope("value", x).alias("_slope"), F.regr_intercept("value", x).alias("_intercept"),
        F.max_by("value", x).alias("_last"))

    def error(estimate):
        return F.abs(estimate - F.col("_actual")) / F.abs(F.col("_actual"))

    trend = F.col("_intercept") + F.col("_slope") * (F.col("target") - origin)
    return (fits.where((F.col("_n") >= 3) & (F.col("_actual") != 0))
            .groupBy("indicator_id")
            .agg(F.count(F.lit(1)).alias("scores"), F.median(error(trend)).alias("trend_error"),
                 F.median(error(F.col("_last"))).alias("last_value_error")))


# DuckDB statements stating the same results, year by year instead of by spans.

FILLED_PANEL_SQL = "WITH " + CURRENT_VALUES_SQL + """,
k AS (SELECT * FROM cur WHERE value IS NOT NULL AND year BETWEEN 1960 AND 2025),
ends AS (SELECT indicator_id, countryiso3code, min(year) AS lo, max(year) AS hi FROM k GROUP BY ALL),
grid AS (SELECT indicator_id, countryiso3code, unnest(range(lo, hi + 1))::INTEGER AS year FROM ends),
near AS (
  SELECT g.indicator_id, g.countryiso3code, g.year,
         max(k.year) FILTER (WHERE k.year <= g.year) AS y0, arg_max(k.value, k.year) FILTER (WHERE k.year <= g.year) AS v0,
         min(k.year) FILTER (WHERE k.year >= g.year) AS y1, arg_min(k.value, k.year) FILTER (WHERE k.year >= g.year) AS v1
  FROM grid g JOIN k ON g.indicator_id IS NOT DISTINCT FROM k.indicator_id
    AND g.countryiso3code IS NOT DISTINCT FROM k.countryiso3code
  GROUP BY ALL)
SELECT indicator_id, countryiso3code, year,
       CASE WHEN y0 = y1 THEN v0 ELSE (v0 * (y1 - year) + v1 * (year - y0)) / (y1 - y0) END AS value, y0 <> y1 AS filled
FROM near
"""

OUTPUT_PER_RESIDENT_SQL = "WITH " + CURRENT_VALUES_SQL + """
SELECT o.countryiso3code, o.year, o.value AS output, r.value AS residents, o.value / r.value AS per_resident,
       p.value AS published, o.value / r.value / nullif(p.value, 0) AS ratio
FROM cur o
JOIN cur r ON r.indicator_id = 'RS.POP.TOTL' AND r.year = o.year AND r.countryiso3code IS NOT DISTINCT FROM o.countryiso3code
LEFT JOIN cur p ON p.indicator_id = 'XP.OUT.PCAP.CU' AND p.year = o.year
  AND p.countryiso3code IS NOT DISTINCT FROM o.countryiso3code
WHERE o.indicator_id = 'XP.OUT.MKTP.CU' AND o.value IS NOT NULL AND r.value IS NOT NULL AND r.value <> 0
"""

ESTIMATE_BACKTEST_SQL = "WITH " + CURRENT_VALUES_SQL + """,
k AS (SELECT * FROM cur WHERE value IS NOT NULL),
s AS (
  SELECT t.indicator_id, t.countryiso3code, t.year, t.value,
         regr_intercept(w.value, w.year - 2000) + regr_slope(w.value, w.year - 2000) * (t.year - 2000) AS trend,
         arg_max(w.value, w.year) AS last_value
  FROM k t JOIN k w ON t.indicator_id IS NOT DISTINCT FROM w.indicator_id
    AND t.countryiso3code IS NOT DISTINCT FROM w.countryiso3code AND w.year BETWEEN t.year - 10 AND t.year - 1
  WHERE t.year BETWEEN 2015 AND 2024 AND t.value <> 0
  GROUP BY t.indicator_id, t.countryiso3code, t.year, t.value HAVING count(*) >= 3)
SELECT indicator_id, count(*) AS scores, median(abs(trend - value) / abs(value)) AS trend_error,
       median(abs(last_value - value) / abs(value)) AS last_value_error
FROM s GROUP BY indicator_id
"""
