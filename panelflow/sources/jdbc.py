"""Publishing the star and report tables to a relational database over JDBC.

Connection settings and credentials come from the caller. Writes go in
batches (``batchsize``) and replace the target table's contents (truncate,
keeping its definition); reads of large tables are split into id ranges
read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: dict, batchsize: int = 1000,
                partitions: int | None = None) -> None:
    """Replace ``table``'s rows with ``df``; ``partitions`` caps concurrent connections."""
    if partitions:
        df = df.coalesce(partitions)
    props = {**properties, "batchsize": str(batchsize), "truncate": "true"}
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def read_table(spark: SparkSession, url: str, table: str, properties: dict, key: str = "id",
               partitions: int = 8) -> DataFrame:
    """Read ``table`` in ``partitions`` ranges of ``key`` (a numeric column)."""
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                              properties=properties).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                           properties=properties)


def publish(tables: dict, url: str, properties: dict, batchsize: int = 1000) -> None:
    """Write several tables, e.g. ``{"pivot_gdp_report": report, "country_dim": dim, "gdp_fact": fact}``."""
    for name, df in tables.items():
        write_table(df, url, name, properties, batchsize)


def report_round_trip(spark: SparkSession, report: DataFrame, url: str, properties: dict,
                      table: str = "pivot_gdp_report") -> DataFrame:
    """Publish the report table and read it back, for checking that rows survive unchanged."""
    write_table(report, url, table, properties)
    back = read_table(spark, url, table, properties)
    return back.select(*[F.col(c) for c in report.columns])
