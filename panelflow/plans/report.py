"""Report: rebuild the yearly pivot, upsert it into the report table, export it as files.

The fresh pivot is computed once and checkpointed; the upsert, the CSV and
the JSON export all read that one result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_DIVISOR, period_column, period_list
from ..functions.text import codepoint_key, pad_code
from ..operators.keys import assign_ordered_ids, next_id
from ..operators.pivot import PERIOD_PIVOT_SQL, period_pivot
from ..session import materialize
from ..sources.tables import report_schema
from .store import DIMENSION, FACT, REPORT, StarStore

DECIMAL = "decimal(38,18)"


@dataclass
class ReportResult:
    table: DataFrame      # the report table after the upsert
    export: DataFrame     # the exported rows with their position
    csv_path: str
    json_path: str


def padded_fresh_rows(fresh: DataFrame, periods) -> DataFrame:
    """Fresh pivot rows as the report table stores them: padded code, decimal cells.

    Of rows whose padded codes are equal, the one with the smallest dimension id stays; null codes are all kept.
    ``first_id`` is the greatest id among the equal ones, which decides the place of a new row.
    """
    rows = fresh.select(F.col("id").alias("dim_id"), "name", pad_code("iso3_code").alias("iso3_code"),
                        *[F.col(str(p)).cast(DECIMAL).alias(period_column(p)) for p in periods])
    same = F.when(F.col("iso3_code").isNull(), F.col("dim_id"))
    return (rows.groupBy(F.col("iso3_code").alias("_code"), same.alias("_id"))
            .agg(F.min_by(F.struct(*rows.columns), "dim_id").alias("_row"), F.max("dim_id").alias("first_id"))
            .select("_row.*", "first_id"))


def merge_report(stored: DataFrame, fresh: DataFrame, periods) -> DataFrame:
    """Upsert by padded code: matches overwrite name and cells and keep their id; other fresh
    rows get ids after the stored maximum in descending dimension id; stored rows stay."""
    cells = [period_column(p) for p in periods]
    new = padded_fresh_rows(fresh, periods)
    s = stored.alias("s")
    n = new.alias("n")
    on = pad_code("s.iso3_code") == F.col("n.iso3_code")
    matched = s.join(n, on).select(F.col("s.id"), F.col("n.name"), F.col("s.iso3_code"),
                                   *[F.col(f"n.{c}") for c in cells])
    untouched = s.join(n, on, "left_anti").select("id", "name", "iso3_code", *cells)
    unmatched = n.join(s, on, "left_anti")
    appended = assign_ordered_ids(unmatched, [F.col("first_id").desc()], next_id(stored), "id") \
        .select("id", "name", "iso3_code", *cells)
    return matched.unionByName(untouched).unionByName(appended)


def export_rows(fresh: DataFrame, periods) -> DataFrame:
    """Exported rows: the fresh pivot without ids, positioned by name (code-point order, null
    first), ties by descending dimension id."""
    ordered = assign_ordered_ids(
        fresh.withColumn("_name_key", codepoint_key("name")),
        [F.col("_name_key").asc_nulls_first(), F.col("id").desc()], 0, "position")
    return ordered.select(F.col("position").cast("int"), "name", "iso3_code",
                          *[F.col(str(p)) for p in periods])


def write_exports(rows: DataFrame, folder: str, single_file: bool = False) -> tuple[str, str]:
    """Write gzip CSV (quoted where needed, nulls empty) and gzip JSON (null keys kept),
    replacing earlier files of that folder. Rows are written in position order."""
    body = rows.orderBy("position").drop("position")
    if single_file:
        body = body.coalesce(1)
    csv_path = f"{folder}/gdp_report.csv.gz"
    json_path = f"{folder}/gdp_report.json.gz"
    (body.write.mode("overwrite").option("header", True).option("compression", "gzip")
     .option("escape", '"').option("nullValue", "").option("emptyValue", '""').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(csv_path))
    (body.write.mode("overwrite").option("compression", "gzip").option("ignoreNullFields", False)
     .json(json_path))
    return csv_path, json_path


def write_json_array(rows: DataFrame, folder: str) -> str:
    """Write the rows, positioned from 1, as one gzip JSON array, an object a line; returns its path.

    The part files joined in name order are the array. Brackets and commas
    depend on a row's position alone, so parts are written side by side.
    """
    path = f"{folder}/gdp_report_array.json.gz"
    total = rows.count()
    if total == 0:
        lines = rows.sparkSession.createDataFrame([("[]",)], "value string")
    else:
        record = F.to_json(F.struct(*[c for c in rows.columns if c != "position"]), {"ignoreNullFields": "false"})
        lines = rows.orderBy("position").select(F.concat(
            F.when(F.col("position") == 1, "[").otherwise(","), record,
            F.when(F.col("position") == total, "]").otherwise("")).alias("value"))
    lines.write.mode("overwrite").option("compression", "gzip").text(path)
    return path


def _positioned(rows: DataFrame, columns) -> DataFrame:
    """Number rows read from compressed files by file name and place; such a file is never split between tasks."""
    placed = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_place"))
    return assign_ordered_ids(placed, ["_file", "_place"], 0, "position").select(
        F.col("position").cast("int"), *columns)


def read_exports(spark, csv_path: str, json_path: str, array_path: str, periods=None) -> DataFrame:
    """The rows of the written report files with their format and place. Empty text in CSV is read as null."""
    cells = [f"`{p}` double" for p in period_list(periods)]
    schema = ", ".join(["name string", "iso3_code string", *cells])
    columns = ["name", "iso3_code", *[str(p) for p in period_list(periods)]]
    from_csv = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
                .option("nullValue", "").option("emptyValue", "").csv(csv_path))
    from_json = spark.read.schema(schema).json(json_path)
    record = F.regexp_extract("value", r"(?s)^[\[,](\{.*\})\]?$", 1)
    from_array = (spark.read.text(array_path).where("value <> '[]'")
                  .select("_metadata", F.from_json(record, schema).alias("_row")).select("_metadata", "_row.*"))
    read = {"csv": from_csv, "json": from_json, "json_array": from_array}
    parts = [_positioned(rows, columns).select(F.lit(name).alias("format"), "*") for name, rows in read.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _published(store: StarStore, fresh: DataFrame, run_date, periods, single_file: bool = False) -> ReportResult:
    export = materialize(export_rows(fresh, periods))
    csv_path, json_path = write_exports(export, store.report_folder(run_date), single_file)
    return ReportResult(table=store.read(REPORT), export=export, csv_path=csv_path, json_path=json_path)


def report_run(store: StarStore, run_date, periods=None, divisor: float = DEFAULT_DIVISOR,
               single_file: bool = False) -> ReportResult:
    """Rebuild the pivot, upsert the report table (replaced only once the merge is complete)
    and export the fresh rows under the run date's report folder."""
    periods = period_list(periods)
    store.create_tables()
    fresh = materialize(period_pivot(store.read(DIMENSION), store.read(FACT), periods, divisor))
    store.replace(REPORT, merge_report(store.read(REPORT), fresh, periods))
    return _published(store, fresh, run_date, periods, single_file)


def roll_report_years(store: StarStore, run_date, periods, divisor: float = DEFAULT_DIVISOR) -> ReportResult:
    """Give the report table other years and refill it from the stored facts, as ``report_run`` does.

    Rows keep their ids and the cells of years that stay; cells of new years
    start at 0. Later report runs must be given the same ``periods``.
    """
    periods = period_list(periods)
    store.create_tables()
    stored = store.read(REPORT)
    cells = [F.col(c) if c in stored.columns else F.lit(0).cast(DECIMAL).alias(c) for c in map(period_column, periods)]
    fresh = materialize(period_pivot(store.read(DIMENSION), store.read(FACT), periods, divisor))
    merged = merge_report(stored.select("id", "name", "iso3_code", *cells), fresh, periods)
    store.replace_with_columns(REPORT, merged, report_schema(periods))
    return _published(store, fresh, run_date, periods)


def report_drift(stored: DataFrame, fresh: DataFrame, periods=None) -> DataFrame:
    """Cells that differ between the stored report and a fresh pivot, plus stale and new rows."""
    periods = period_list(periods)
    new = padded_fresh_rows(fresh, periods).alias("n")
    s = stored.alias("s")
    joined = s.join(new, pad_code("s.iso3_code") == F.col("n.iso3_code"), "full_outer")
    stack = F.explode(F.array(*[
        F.struct(F.lit(p).alias("year"), F.col(f"s.{period_column(p)}").alias("stored_value"),
                 F.col(f"n.{period_column(p)}").alias("fresh_value")) for p in periods])).alias("_c")
    cells = joined.select(F.col("s.id").alias("report_id"), F.col("n.dim_id"),
                          F.coalesce(F.col("s.iso3_code"), F.col("n.iso3_code")).alias("iso3_code"),
                          F.col("s.id").isNotNull().alias("_has_s"),
                          F.col("n.dim_id").isNotNull().alias("_has_n"), stack)
    kind = (F.when(F.col("_has_s") & F.col("_has_n"), F.lit("changed"))
            .when(F.col("_has_s"), F.lit("stale")).otherwise(F.lit("new")))
    out = cells.select(kind.alias("kind"), "report_id", "dim_id", "iso3_code",
                       F.col("_c.year").cast("int").alias("year"),
                       F.col("_c.stored_value").alias("stored_value"),
                       F.col("_c.fresh_value").alias("fresh_value"))
    return out.where((F.col("kind") != "changed")
                     | ~F.col("stored_value").eqNullSafe(F.col("fresh_value")))


REPORT_DRIFT_SQL = """
WITH f AS (""" + "{pivot}" + """),
n AS (SELECT id AS dim_id, name,
             CASE WHEN length(iso3_code) >= 3 THEN iso3_code ELSE rpad(iso3_code, 3, ' ') END AS iso3_code,
             "2019"::DECIMAL(38,18) AS y2019, "2020"::DECIMAL(38,18) AS y2020, "2021"::DECIMAL(38,18) AS y2021,
             "2022"::DECIMAL(38,18) AS y2022, "2023"::DECIMAL(38,18) AS y2023 FROM f),
j AS (SELECT s.id AS report_id, n.dim_id, coalesce(s.iso3_code, n.iso3_code) AS iso3_code,
             s.id IS NOT NULL AS has_s, n.dim_id IS NOT NULL AS has_n,
             [s.y2019, s.y2020, s.y2021, s.y2022, s.y2023] AS sv,
             [n.y2019, n.y2020, n.y2021, n.y2022, n.y2023] AS nv
      FROM pivot_gdp_report s FULL OUTER JOIN n ON s.iso3_code = n.iso3_code),
c AS (SELECT *, unnest(range(5)) AS i FROM j)
SELECT CASE WHEN has_s AND has_n THEN 'changed' WHEN has_s THEN 'stale' ELSE 'new' END AS kind,
       report_id, dim_id, iso3_code, (2019 + i)::INTEGER AS year, sv[i + 1] AS stored_value, nv[i + 1] AS fresh_value
FROM c WHERE NOT (has_s AND has_n) OR sv[i + 1] IS DISTINCT FROM nv[i + 1]
"""
REPORT_DRIFT_SQL = REPORT_DRIFT_SQL.replace("{pivot}", PERIOD_PIVOT_SQL)
