"""Values far out of line with the years around them.

Median and median difference are used because a stray value hardly moves
them, while it would move a mean and a standard deviation towards itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .records import current_values


def _median(ordered: Column) -> Column:
    """Median of a sorted array; of an even number, the mean of the middle two."""
    size = F.size(ordered)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def suspect_values(records: DataFrame, reach: int = 3, limit: float = 10.0, least_values: int = 5) -> DataFrame:
    """Current values that differ from their window's median by more than ``limit`` times its usual difference.

    A year's window holds the series' values from ``reach`` years before to
    ``reach`` years after it. Years with fewer than ``least_values`` in their
    window are not judged. If most of a window is the same, any other value in
    it is suspect. ``run_date`` and ``fetch_id`` tell where the value came from.
    """
    series = ["indicator_id", "countryiso3code"]
    known = current_values(records, payload=("value", "run_date", "fetch_id")).where(F.col("value").isNotNull())
    around = Window.partitionBy(*series).orderBy(F.col("year").cast("long")).rangeBetween(-reach, reach)
    judged = (known.withColumn("_window", F.sort_array(F.collect_list("value").over(around)))
              .where(F.size("_window") >= least_values)
              .withColumn("expected", _median(F.col("_window"))))
    differences = F.sort_array(F.transform("_window", lambda v: F.abs(v - F.col("expected"))))
    return (judged.withColumn("_differences", differences).withColumn("spread", _median(F.col("_differences")))
            .where(F.abs(F.col("value") - F.col("expected")) > limit * F.col("spread"))
            .select(*series, "year", "value", "expected", "spread", "run_date", "fetch_id"))


SUSPECT_VALUES_SQL = """
WITH k AS (
  SELECT indicator_id, countryiso3code, year, value, run_date, fetch_id FROM (
    SELECT indicator.id AS indicator_id, countryiso3code, TRY_CAST(trim(date) AS INTEGER) AS year, value, run_date, fetch_id,
           row_number() OVER (PARTITION BY indicator.id, countryiso3code, TRY_CAST(trim(date) AS INTEGER)
                              ORDER BY run_date DESC, fetch_id DESC, page DESC, pos DESC) AS rn
    FROM bronze_records
    WHERE regexp_full_match(trim(date), '[0-9]+') AND TRY_CAST(trim(date) AS INTEGER) IS NOT NULL)
  WHERE rn = 1 AND value IS NOT NULL),
near AS (
  SELECT t.indicator_id, t.countryiso3code, t.year, n.value AS near_value,
         median(n.value) OVER (PARTITION BY t.indicator_id, t.countryiso3code, t.year) AS expected
  FROM k t JOIN k n ON t.indicator_id IS NOT DISTINCT FROM n.indicator_id
    AND t.countryiso3code IS NOT DISTINCT FROM n.countryiso3code AND n.year::BIGINT BETWEEN t.year::BIGINT - 3 AND t.year::BIGINT + 3),
j AS (SELECT indicator_id, countryiso3code, year, expected, median(abs(near_value - expected)) AS spread
      FROM near GROUP BY ALL HAVING count(*) >= 5)
SELECT j.indicator_id, j.countryiso3code, j.year, k.value, j.expected, j.spread, k.run_date, k.fetch_id
FROM j JOIN k ON j.indicator_id IS NOT DISTINCT FROM k.indicator_id
  AND j.countryiso3code IS NOT DISTINCT FROM k.countryiso3code AND j.year = k.year
WHERE abs(k.value - j.expected) > 10 * j.spread
"""
