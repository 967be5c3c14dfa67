"""Transform: drop unpublished observations and flatten the rest into silver rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import StarStore

SILVER_LAYER = "silver"
SILVER_COLUMNS = ("fetch_id", "page", "pos", "indicator_id", "country", "country_code", "date", "gdp")

SILVER_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("indicator_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("gdp", T.DoubleType()),
    T.StructField("run_date", T.DateType()),
])


def to_silver(records: DataFrame, indicator: str | None = None) -> DataFrame:
    """Flat records -> silver rows: non-null values only (zero stays), nothing trimmed or cast."""
    r = records.where(F.col("value").isNotNull())
    if indicator is not None:
        r = r.where(F.col("indicator_id") == F.lit(indicator))
    return r.select("fetch_id", "page", "pos", "indicator_id",
                    F.col("country_name").alias("country"),
                    F.col("countryiso3code").alias("country_code"),
                    "date", F.col("value").alias("gdp"), "run_date")


def transform_run(store: StarStore, records: DataFrame, run_date, indicator: str | None = None) -> DataFrame:
    """Write run date ``run_date``'s silver partition from its records and return it."""
    day = F.lit(str(run_date)).cast("date")
    silver = to_silver(records.where(F.col("run_date") == day), indicator)
    store.write_partition(SILVER_LAYER, run_date, silver)
    return store.read_partition(SILVER_LAYER, run_date, SILVER_SCHEMA).select(*SILVER_COLUMNS)
