"""Load two small batches into empty tables, then report: ids, upsert, export order and files."""

import csv
import datetime as dt
import glob
import gzip
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from panelflow.plans.daily import load_run
from panelflow.plans.report import merge_report, report_run, write_exports
from panelflow.plans.store import StarStore

IND = "XP.OUT.MKTP.CU"
SCHEMA = ("run_date date, fetch_id long, page int, pos int, indicator_id string, country_name string, "
          "countryiso3code string, date string, value double")

# Made-up entities and values for the test.
BATCH_1 = [
    ("Borealia", "BOR", "2023", None), ("Borealia", "BOR", "2022", 2500000000.0),
    ("Borealia", "BOR", "2019", 1250000000.0), ("Borealia", "BOR", "2018", 9000000000.0),
    ("Arcadia", "ARC", "2020", 1000000000.0), ("Arcadia II", "ARC", "2020", 500000000.0),
    ("Veridia", "VER", "2014", 4000000000.0), ("Nullia", "NUL", "2021", None),
    ("Éland, Rep.", "ELA", "2023", 750000000.0), ("Zeroia", "ZER", "2021", 0.0),
    ("Zeroia", "ZER", "2024", 3000000000.0),
]
BATCH_2 = [
    ("Borealia", "BOR", "2023", 3000000000.0), ("Borealia", "BOR", "2022", 2750000000.0),
    ("Caldera", "CAL", "2021", 2000000000.0),
]


def _records(spark, rows, day, fetch_id):
    data = [(dt.date.fromisoformat(day), fetch_id, 1, i, IND, n, c, d, v) for i, (n, c, d, v) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture()
def store(spark):
    root = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/ws"
    s = StarStore(spark, root, database=f"t_{uuid.uuid4().hex[:8]}")
    s.create_tables()
    return s


def _cells(row):
    return [None if row[f"y{y}"] is None else float(row[f"y{y}"]) for y in range(2019, 2024)]


@pytest.mark.parametrize("mode,facts_after_2,bor_2023", [("skip", 10, 0.0), ("append_new", 11, 3.0)])
def test_two_batches_and_reports(spark, store, mode, facts_after_2, bor_2023):
    load_run(store, _records(spark, BATCH_1, "2026-11-01", 1), "2026-11-01", IND, mode)
    assert store.read("gdp_fact").count() == 9
    dims = {r["iso3_code"]: (r["id"], r["name"]) for r in store.read("country_dim").collect()}
    assert dims == {"BOR": (1, "Borealia"), "ARC": (2, "Arcadia"), "VER": (3, "Veridia"),
                    "ELA": (4, "Éland, Rep."), "ZER": (5, "Zeroia")}

    first = report_run(store, "2026-11-01")
    table = {r["iso3_code"]: (r["id"], r["name"], _cells(r)) for r in first.table.collect()}
    assert table == {
        "ZER": (1, "Zeroia", [0.0, 0.0, 0.0, 0.0, 0.0]),
        "ELA": (2, "Éland, Rep.", [0.0, 0.0, 0.0, 0.0, 0.75]),
        "ARC": (3, "Arcadia", [0.0, 1.5, 0.0, 0.0, 0.0]),
        "BOR": (4, "Borealia", [1.25, 0.0, 0.0, 2.5, 0.0]),
    }
    order = [r["iso3_code"] for r in first.export.orderBy("position").collect()]
    assert order == ["ARC", "BOR", "ZER", "ELA"]

    # The files hold the same rows in the same order; the name with a comma is quoted.
    csv = spark.read.option("header", True).csv(first.csv_path)
    assert [r["iso3_code"] for r in csv.collect()] == order
    assert csv.columns == ["name", "iso3_code", "2019", "2020", "2021", "2022", "2023"]
    assert csv.where(F.col("iso3_code") == "ELA").first()["name"] == "Éland, Rep."
    js = spark.read.json(first.json_path)
    assert sorted(js.columns) == sorted(["name", "iso3_code", "2019", "2020", "2021", "2022", "2023"])
    assert js.count() == 4

    load_run(store, _records(spark, BATCH_2, "2026-11-02", 2), "2026-11-02", IND, mode)
    assert store.read("gdp_fact").count() == facts_after_2
    second = report_run(store, "2026-11-02")
    table = {r["iso3_code"]: (r["id"], _cells(r)) for r in second.table.collect()}
    assert table["CAL"] == (5, [0.0, 0.0, 2.0, 0.0, 0.0])
    assert table["BOR"] == (4, [1.25, 0.0, 0.0, 2.5, bor_2023])
    assert {c: table[c][0] for c in ("ZER", "ELA", "ARC")} == {"ZER": 1, "ELA": 2, "ARC": 3}
    assert dict((r["iso3_code"], r["id"]) for r in store.read("country_dim").collect())["CAL"] == 6

    # Loading the same batch again changes nothing.
    load_run(store, _records(spark, BATCH_2, "2026-11-02", 2), "2026-11-02", IND, mode)
    assert store.read("gdp_fact").count() == facts_after_2


def test_bad_year_rejects_whole_batch(spark, store):
    rows = [("Newland", "NEW", "2020", 1.0), ("Newland", "NEW", "2019Q1", 2.0)]
    out = load_run(store, _records(spark, rows, "2026-11-01", 7), "2026-11-01", IND)
    assert out.count() == 0
    assert store.read("country_dim").count() == 0
    assert store.read("gdp_fact").count() == 0


def test_stale_report_rows_stay_and_nulls_overwrite(spark, store):
    stale = spark.createDataFrame([(10, "Old", "OLD", None, None, None, None, None)],
                                  "id long, name string, iso3_code string, y2019 decimal(38,18), "
                                  "y2020 decimal(38,18), y2021 decimal(38,18), y2022 decimal(38,18), "
                                  "y2023 decimal(38,18)")
    store.append("pivot_gdp_report", stale)
    load_run(store, _records(spark, [("Alpha", "ALP", "2020", 5e9)], "2026-11-01", 1), "2026-11-01", IND)
    res = report_run(store, "2026-11-01")
    ids = {r["iso3_code"]: r["id"] for r in res.table.collect()}
    assert ids == {"OLD": 10, "ALP": 11}
    assert [r["iso3_code"] for r in res.export.collect()] == ["ALP"]


def test_dropped_tables_lose_their_rows(spark, store):
    load_run(store, _records(spark, BATCH_1, "2026-11-01", 1), "2026-11-01", IND)
    report_run(store, "2026-11-01")
    store.drop_tables()
    store.create_tables()
    assert [store.read(name).count() for name in ("country_dim", "gdp_fact", "pivot_gdp_report")] == [0, 0, 0]


def stop(*_):
    raise KeyboardInterrupt


def test_a_stop_while_replacing_a_table_leaves_its_old_rows(spark, store, monkeypatch):
    # Made-up entities for the test.
    old, new = ([(i, name, None) for i in range(3)] for name in ("old", "new"))
    schema = "id long, name string, iso3_code string"
    store.append("country_dim", spark.createDataFrame(old, schema))
    reader = store.read("country_dim")

    with pytest.raises(Exception, match="stopped"):
        store.replace("country_dim", reader.withColumn("name", F.when(F.col("id") == 2, F.raise_error(F.lit("stopped"))).otherwise("new")))
    assert {r["name"] for r in store.read("country_dim").collect()} == {"old"}

    with monkeypatch.context() as patched:
        patched.setattr(StarStore, "_switch", stop)
        with pytest.raises(KeyboardInterrupt):
            store.replace("country_dim", spark.createDataFrame(new, schema))
    assert {r["name"] for r in store.read("country_dim").collect()} == {"old"}

    store.replace("country_dim", spark.createDataFrame(new, schema))
    assert {r["name"] for r in store.read("country_dim").collect()} == {"new"}
    store.append("country_dim", spark.createDataFrame([(3, "later", None)], schema))
    assert store.read("country_dim").count() == 4
    # A query that began before the switch still finds its files.
    assert {r["name"] for r in reader.collect()} == {"old"}


def test_codes_equal_after_padding_share_one_report_row(spark):
    cells = [1.0] * 5
    fresh = spark.createDataFrame([(5, "late", "AB ", *cells), (3, "early", "AB", *cells), (8, "x", None, *cells), (9, "y", None, *cells)],
                                  "id long, name string, iso3_code string, " + ", ".join(f"`{y}` double" for y in range(2019, 2024)))
    stored = spark.createDataFrame([(7, "old", "AB", *[None] * 5)], "id long, name string, iso3_code string, "
                                   + ", ".join(f"y{y} decimal(38,18)" for y in range(2019, 2024)))
    rows = merge_report(stored, fresh, list(range(2019, 2024))).collect()
    assert sorted((r.id, r.name) for r in rows) == [(7, "early"), (8, "y"), (9, "x")]


def test_csv_is_read_back_by_other_tools(spark):
    rows = spark.createDataFrame([(1, 'The "Old", Rep.', "OLD", 1.5), (2, None, "NEW", None)],
                                 "position int, name string, iso3_code string, `2019` double")
    path, _ = write_exports(rows, tempfile.mkdtemp(prefix="run-", dir="/tmp"), single_file=True)
    file, = glob.glob(f"{path}/*.csv.gz")
    with gzip.open(file, "rt", encoding="utf-8", newline="") as lines:
        assert list(csv.reader(lines)) == [["name", "iso3_code", "2019"], ['The "Old", Rep.', "OLD", "1.5"], ["", "NEW", ""]]
