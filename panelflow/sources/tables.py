"""Schemas of the stored tables and a reader that always applies them.

Files are read with an explicit schema, so a missing column fails fast and
no inference job scans the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NAME_VALUE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("value", T.StringType()),
])

FETCH_LOG = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("indicator_id", T.StringType()),
    T.StructField("entity_codes", T.ArrayType(T.StringType())),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

API_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

BRONZE_RECORDS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("indicator", _NAME_VALUE),
    T.StructField("country", _NAME_VALUE),
    T.StructField("countryiso3code", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("obs_status", T.StringType()),
    T.StructField("decimal", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
])

COUNTRY_DIM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("iso3_code", T.StringType()),
])

GDP_FACT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("country_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])


def report_schema(periods) -> T.StructType:
    """Report table: id, name, padded code, one DECIMAL(38,18) column per period."""
    fields = [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("iso3_code", T.StringType()),
    ]
    fields += [T.StructField(f"y{p}", T.DecimalType(38, 18)) for p in periods]
    return T.StructType(fields)


PIVOT_GDP_REPORT = report_schema((2019, 2020, 2021, 2022, 2023))

SCHEMAS = {
    "fetch_log": FETCH_LOG,
    "api_pages": API_PAGES,
    "bronze_records": BRONZE_RECORDS,
    "country_dim": COUNTRY_DIM,
    "gdp_fact": GDP_FACT,
    "pivot_gdp_report": PIVOT_GDP_REPORT,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
