"""The flat record frame every landed-record operator works on, and the
"latest row wins" rule used to derive current values.

A landed record is located by ``(fetch_id, page, pos)``; across run dates the
row with the greatest ``(run_date, fetch_id, page, pos)`` is the most recent
vintage. ``landed_at`` never decides recency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import digit_year

RECENCY = ("run_date", "fetch_id", "page", "pos")
POSITION = ("fetch_id", "page", "pos")

FLAT_COLUMNS = ("fetch_id", "run_date", "page", "pos", "indicator_id", "country_name",
                "countryiso3code", "date", "value")


def flat_records(bronze: DataFrame, with_landed_at: bool = True) -> DataFrame:
    """Flatten landed bronze rows to ``fetch_id, run_date, page, pos, indicator_id,
    country_name, countryiso3code, date, value`` (plus ``landed_at``)."""
    cols = [F.col("fetch_id"), F.col("run_date"), F.col("page"), F.col("pos"),
            F.col("indicator.id").alias("indicator_id"),
            F.col("country.value").alias("country_name"),
            F.col("countryiso3code"), F.col("date"), F.col("value")]
    if with_landed_at:
        cols.append(F.col("landed_at"))
    return bronze.select(*cols)


def order_key(*names: str):
    return F.struct(*[F.col(n) for n in names])


def latest_rows(records: DataFrame, keys, payload, order=RECENCY) -> DataFrame:
    """One row per ``keys``: the ``payload`` columns of the row with the greatest ``order``.

    ``max_by`` is a partially aggregatable function, so a hot key is reduced
    on every map task before the shuffle.
    """
    keys = list(keys)
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), order_key(*order)).alias("_best")
    return records.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def current_values(records: DataFrame, years=None, payload=("value",)) -> DataFrame:
    """Current value per ``(indicator_id, countryiso3code, year)``.

    Only rows whose year text, blanks trimmed, is unsigned digits in int
    range count; the latest such row (by run date, then position) gives the
    value, which may be null. ``years`` optionally restricts the years;
    ``payload`` names what to return of that row.
    """
    r = records.select("indicator_id", "countryiso3code", digit_year("date").alias("year"),
                       "value", *RECENCY).where(F.col("year").isNotNull())
    if years is not None:
        r = r.where(F.col("year").isin(list(years)))
    return latest_rows(r, ["indicator_id", "countryiso3code", "year"], payload)
