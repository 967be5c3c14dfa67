"""A workspace: star tables in the Spark catalog plus landed layers and report files.

Layout under ``root``::

    tables/<table>-<version>/                                      catalog tables (parquet), a folder for each version
    layers/<layer>/run_date=YYYY-MM-DD/                            bronze, silver, page classes
    reports/YYYY/MM/DD/gdp_report.csv.gz/, gdp_report.json.gz/     exported report files
    runs/<run>/                                                    staged results of one run

Tables are registered in database ``database`` so SQL users can query them.
A table that is replaced moves on to a new folder; its earlier ones stay until
their owner removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import period_list
from ..sources.tables import COUNTRY_DIM, GDP_FACT, report_schema
from .runlog import RunLog

DIMENSION = "country_dim"
FACT = "gdp_fact"
REPORT = "pivot_gdp_report"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _next(name: str) -> str:
    """The name under which a table's replacement waits."""
    return f"{name}_next"


@dataclass
class StarStore:
    spark: SparkSession
    root: str
    database: str = "panelflow"
    periods: list = field(default_factory=lambda: period_list(None))

    # -- tables ---------------------------------------------------------------

    def table_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def schemas(self) -> dict:
        return {DIMENSION: COUNTRY_DIM, FACT: GDP_FACT, REPORT: report_schema(self.periods)}

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def create_tables(self, names=None) -> list[str]:
        """Create each missing table; existing ones are left as they are. Returns the created names."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/tables'")
        created = []
        for name, schema in self.schemas().items():
            self._finish_replacement(name)
            if names is not None and name not in names:
                continue
            if not self.exists(name):
                self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table_name(name)} ({_ddl(schema)}) USING parquet")
                self._switch(name, self._new_version(name, self.spark.createDataFrame([], schema)))
                created.append(name)
        return created

    def _new_version(self, name: str, rows: DataFrame) -> str:
        path = f"{self.root}/tables/{name}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        return path

    def _switch(self, name: str, path: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.table_name(name)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def drop_tables(self) -> dict:
        """Drop the three tables with their rows if present; returns which existed. Layers and reports stay.

        Loads that stopped half-way are given up: what they planned fits only these tables.
        """
        RunLog(self).discard_unfinished()
        existed = {}
        for name in (DIMENSION, FACT, REPORT):
            existed[name] = self.exists(name)
        for name in (FACT, DIMENSION, REPORT):
            for table in (name, _next(name)):
                self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(table)}")
        return existed

    def describe(self) -> DataFrame:
        """One row per column of the three tables: table_name, position, column_name, data_type."""
        rows = []
        for name in (DIMENSION, FACT, REPORT):
            if self.exists(name):
                for i, f in enumerate(self.spark.table(self.table_name(name)).schema.fields, 1):
                    rows.append((name, i, f.name, f.dataType.simpleString()))
        return self.spark.createDataFrame(
            rows, "table_name string, position int, column_name string, data_type string")

    def read(self, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return self.spark.table(self.table_name(name))

    def append(self, name: str, df: DataFrame) -> None:
        cols = [f.name for f in self.schemas()[name].fields] if name != REPORT else \
            self.read(name).columns
        df.select(*cols).write.insertInto(self.table_name(name))
        self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's rows: write ``df`` to a new folder, then switch the table to it.

        The switch is a single change in the catalog, so a stop at any point
        leaves the old rows or the new ones, and queries that still read the old
        files can finish.
        """
        columns = [F.col(f.name).cast(f.dataType) for f in self.read(name).schema.fields]
        self._switch(name, self._new_version(name, df.select(*columns)))

    def replace_with_columns(self, name: str, df: DataFrame, schema: T.StructType) -> None:
        """Replace a table by one with the columns of ``schema``.

        The catalog cannot change a table's columns and its folder at once. So
        the complete new rows are first registered under a name of their own;
        if a stop follows, the next ``create_tables`` finishes the replacement.
        """
        path = self._new_version(name, df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
        self.spark.sql(f"CREATE TABLE {self.table_name(_next(name))} ({_ddl(schema)}) USING parquet LOCATION '{path}'")
        self._finish_replacement(name)

    def _finish_replacement(self, name: str) -> None:
        if not self.exists(_next(name)):
            return
        coming = self.table_name(_next(name))
        path = self.spark.sql(f"DESCRIBE TABLE EXTENDED {coming}").where("col_name = 'Location'").first()["data_type"]
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(name)}")
        self.spark.sql(f"CREATE TABLE {self.table_name(name)} ({_ddl(self.spark.table(coming).schema)}) USING parquet")
        self._switch(name, path)
        self.spark.sql(f"DROP TABLE {coming}")  # its files stay, they are the table's now

    def seed(self, tables: dict) -> None:
        """Fill freshly created tables from given DataFrames (e.g. tables of an earlier system)."""
        self.create_tables()
        for name, df in tables.items():
            self.append(name, df)

    # -- layers and reports -----------------------------------------------------

    def layer_path(self, layer: str) -> str:
        return f"{self.root}/layers/{layer}"

    def partition_path(self, layer: str, run_date) -> str:
        return f"{self.layer_path(layer)}/run_date={_iso(run_date)}"

    def write_partition(self, layer: str, run_date, df: DataFrame) -> str:
        """Replace one run date's folder of a layer; other run dates are untouched.

        The folder itself is overwritten, so a rerun with no rows leaves an
        empty partition rather than the previous day's data.
        """
        path = self.partition_path(layer, run_date)
        df.drop("run_date").write.mode("overwrite").option("compression", "zstd").parquet(path)
        return path

    def read_layer(self, layer: str, schema: T.StructType) -> DataFrame:
        """Read a whole layer; ``schema`` includes ``run_date`` so partition values are typed."""
        return (self.spark.read.schema(schema).option("basePath", self.layer_path(layer))
                .parquet(self.layer_path(layer)))

    def read_partition(self, layer: str, run_date, schema: T.StructType) -> DataFrame:
        return self.read_layer(layer, schema).where(F.col("run_date") == F.lit(_iso(run_date)).cast("date"))

    def report_folder(self, run_date) -> str:
        d = _date(run_date)
        return f"{self.root}/reports/{d:%Y}/{d:%m}/{d:%d}"

    def run_path(self, *parts: str) -> str:
        return "/".join([self.root, "runs", *parts])

    def new_run_path(self, job: str, *parts: str) -> str:
        """A folder that no earlier run of ``job`` has used."""
        return self.run_path(f"{job}-{uuid.uuid4().hex[:12]}", *parts)


def _date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _iso(value) -> str:
    return _date(value).isoformat()
