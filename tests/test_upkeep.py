"""Refreshing stored facts, merging repeated entities and rebuilding from history."""

import glob
import gzip
import json
import os
import tempfile
import uuid

import pandas as pd
import pytest

from panelflow import jobs
from panelflow.operators.records import flat_records
from panelflow.plans.report import read_exports, write_exports, write_json_array
from panelflow.plans.store import StarStore
from panelflow.plans.upkeep import history_records, merge_repeated_entities, refresh_entity_names, refresh_stored_facts
from panelflow.sources.tables import read_table
from tests.brute import sequential_load
from tests.conftest import odd_dir, scale
from tests.oracle import duck

INDICATOR = "XP.OUT.MKTP.CU"
CHANGES_SQL = """
WITH n AS (
  SELECT countryiso3code AS code, TRY_CAST(trim(date) AS INTEGER) AS year, value,
         row_number() OVER (PARTITION BY countryiso3code, TRY_CAST(trim(date) AS INTEGER)
                            ORDER BY run_date DESC, fetch_id DESC, page DESC, pos DESC) AS rn
  FROM bronze_records WHERE indicator.id = 'XP.OUT.MKTP.CU' AND regexp_full_match(trim(date), '[0-9]+')
    AND TRY_CAST(trim(date) AS INTEGER) IS NOT NULL)
SELECT d.id, n.code, n.year, n.value, list(f.value) FILTER (WHERE f.id IS NOT NULL) AS stored
FROM country_dim d JOIN n ON d.iso3_code = n.code AND n.rn = 1
LEFT JOIN gdp_fact f ON f.country_id = d.id AND f.year = n.year
GROUP BY ALL
"""


@pytest.fixture()
def store(spark):
    s = StarStore(spark, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/ws", database=f"t_{uuid.uuid4().hex[:8]}")
    s.create_tables()
    return s


@pytest.mark.parametrize("folder", [odd_dir(), scale("sf0.01")], ids=["odd", "sf0.01"])
def test_refresh_lists_every_changed_year_and_a_second_run_none(spark, folder):
    expected = {}
    for entity, code, year, value, stored in duck(folder).execute(CHANGES_SQL).fetchall():
        if value is None and stored:
            expected[entity, year] = ("withdrawn", None)
        elif value is not None and stored != [value]:
            expected[entity, year] = ("revised" if stored else "added", value)
    store = jobs._store(spark, folder, "t_refresh")
    records = flat_records(read_table(spark, folder, "bronze_records"))
    changed = refresh_stored_facts(store, records).collect()
    assert {(r.country_id, r.year): (r.change, r.value) for r in changed} == expected
    assert {r.change for r in changed} >= {"added", "revised"}
    after = store.read("gdp_fact").toPandas()
    assert after["id"].is_unique
    left = [(cell, f.value) for f in after.itertuples() if (cell := (f.country_id, f.year)) in expected]
    assert sorted(left) == sorted((cell, value) for cell, (_, value) in expected.items() if value is not None)
    assert refresh_stored_facts(store, records).count() == 0


@pytest.mark.parametrize("folder", [odd_dir(), scale("sf0.01")], ids=["odd", "sf0.01"])
def test_entities_and_report_take_the_newest_names(spark, folder):
    newest = {}
    for code, name in duck(folder).execute("SELECT countryiso3code, country.value FROM bronze_records "
                                           "ORDER BY run_date, fetch_id, page, pos").fetchall():
        if code is not None and name is not None and name.strip(" "):
            newest[code] = name.strip(" ")
    newest = {code: name for code, name in newest.items() if len(name) <= 255}
    before = {r.id: r for r in read_table(spark, folder, "country_dim").collect()}
    expected = {(r.id, r.iso3_code, r.name, newest[r.iso3_code]) for r in before.values()
                if r.iso3_code in newest and r.name != newest[r.iso3_code]}
    store = jobs._store(spark, folder, "t_names")
    records = flat_records(read_table(spark, folder, "bronze_records"))
    assert {tuple(r) for r in refresh_entity_names(store, records).collect()} == expected
    assert {r.id: r.name for r in store.read("country_dim").collect()} == {
        i: newest.get(r.iso3_code, r.name) for i, r in before.items()}
    for row in store.read("pivot_gdp_report").where("iso3_code IS NOT NULL").collect():
        if row.iso3_code in newest and any(r.iso3_code == row.iso3_code for r in before.values()):
            assert row.name == newest[row.iso3_code]
    assert refresh_entity_names(store, records).count() == 0


def test_names_that_cannot_be_stored_are_listed(spark, store):
    # Made-up names for the test.
    store.append("country_dim", spark.createDataFrame([(1, "One", "ABC"), (2, None, "abc"), (3, "Two", None), (4, "Four", "DEF")],
                                                      "id long, name string, iso3_code string"))
    store.append("pivot_gdp_report", spark.createDataFrame([(1, "Stale", "abc"), (2, "Two", None)], "id long, name string, iso3_code string")
                 .selectExpr("*", *[f"cast(0 as decimal(38,18)) as y{y}" for y in range(2019, 2024)]))
    records = spark.createDataFrame(
        [("2024-01-01", 1, 1, 1, "ABC", "x" * 256), ("2024-01-01", 1, 1, 2, "abc", " Éland "), ("2024-01-02", 2, 1, 1, "abc", "  "),
         ("2024-01-02", 2, 1, 2, None, "Nobody"), ("2024-01-02", 2, 1, 3, "DEF", "é" * 255)],
        "run_date string, fetch_id long, page int, pos int, countryiso3code string, country_name string")
    changed = refresh_entity_names(store, records)
    assert sorted(map(tuple, changed.collect())) == [(2, "abc", None, "Éland"), (4, "DEF", "Four", "é" * 255)]
    assert {r.id: r.name for r in store.read("pivot_gdp_report").collect()} == {1: "Éland", 2: "Two"}
    too_long = spark.read.parquet(store.run_path("names-*", "too_long"))
    assert [(r.id, r.name) for r in too_long.collect()] == [(1, "x" * 256)]


def test_repeated_entities_are_merged_year_by_year(spark, store):
    # Made-up entities for the test.
    entities = [(1, "One", "ABC"), (2, "Uno", " abc"), (3, "One", None), (4, " One ", None), (5, None, None), (6, None, None), (7, "Z", "ABC ")]
    facts = [(1, 1, 2020, 1.0), (2, 2, 2020, 2.0), (3, 2, 2021, None), (4, 2, 2021, 3.0), (5, 7, 2021, 4.0), (6, 7, 2022, 5.0),
             (7, 4, 2020, 6.0), (8, 5, 2020, 7.0), (9, 99, 2020, 8.0)]
    store.append("country_dim", spark.createDataFrame(entities, "id long, name string, iso3_code string"))
    store.append("gdp_fact", spark.createDataFrame(facts, "id long, country_id long, year int, value double"))
    removed = merge_repeated_entities(store)
    assert sorted(map(tuple, removed.collect())) == [(2, " abc", 1, 2, 1), (4, None, 3, 1, 0), (7, "ABC ", 1, 1, 1)]
    assert sorted(r.id for r in store.read("country_dim").collect()) == [1, 3, 5, 6]
    assert sorted((r.id, r.country_id) for r in store.read("gdp_fact").collect()) == [(1, 1), (3, 1), (4, 1), (6, 1), (7, 3), (8, 5), (9, 99)]
    assert merge_repeated_entities(store).count() == 0


@pytest.mark.parametrize("folder", [odd_dir(), scale("sf0.01")], ids=["odd", "sf0.01"])
def test_rebuild_equals_a_walk_over_all_requests(spark, folder):
    records, failing = history_records(read_table(spark, folder, "fetch_log"), read_table(spark, folder, "api_pages"),
                                       flat_records(read_table(spark, folder, "bronze_records")))
    faults = {(r.fetch_id, r.page, r.pos): r.fault for r in jobs.raw_record_faults(spark, folder).where("fault <> 'extra_key'").collect()}
    kept = {(r.fetch_id, r.page, r.pos): r.value for r in jobs.page_records(spark, folder).collect()}
    expected = {r.fetch_id for r in jobs.page_cutoff(spark, folder).where("failed").collect()}
    expected |= {at[0] for at, fault in faults.items() if fault == "no_value_key" or kept[at] is not None}
    assert {r.fetch_id for r in failing.collect()} == expected
    paged = {at for at in kept if at[0] not in expected}
    assert paged == {tuple(r) for r in records.join(jobs.page_cutoff(spark, folder), "fetch_id", "left_semi")
                     .select("fetch_id", "page", "pos").collect()}
    rows = records.toPandas()
    for column in ("countryiso3code", "date", "country_name"):
        rows[column] = rows[column].astype(object).where(rows[column].notna(), None)
    empty = pd.DataFrame({"id": [], "name": [], "iso3_code": [], "country_id": [], "year": []})
    facts, entities, _ = sequential_load(rows, empty, empty, INDICATOR)
    cells = {}
    for f in facts:
        if 2019 <= f["year"] <= 2023:
            cells.setdefault(f["country_id"], dict.fromkeys(range(2019, 2024), 0.0))[f["year"]] += f["value"]
    names = {e["id"]: (e["name"], e["iso3_code"]) for e in entities}
    got = {r["id"]: (r["name"], r["iso3_code"], [r[str(y)] for y in range(2019, 2024)])
           for r in jobs.rebuild_from_history(spark, folder).collect()}
    assert got.keys() == cells.keys()
    for entity, years in cells.items():
        assert got[entity][:2] == names[entity]
        assert got[entity][2] == pytest.approx([v / 1e9 for v in years.values()])


def test_report_files_are_read_back_unchanged(spark):
    # Made-up names that strain the formats.
    names = [None, "", " padded ", 'The "Old", Rep.', "two\nlines", "back\\slash", "a\r\nb", "Éland", "]", "{}", "'", "\t"]
    rows = [(i, n, "AB" if i % 2 else None, 0.1 * i, None) for i, n in enumerate(names, 1)]
    df = spark.createDataFrame(rows, "position int, name string, iso3_code string, `2019` double, `2020` double")
    for source, expected in ((df, rows), (df.limit(0), [])):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        array = write_json_array(source, folder)
        read = read_exports(spark, *write_exports(source, folder), array, [2019, 2020]).collect()
        for kind in ("csv", "json", "json_array"):
            want = [(p, None if kind == "csv" and n == "" else n, *rest) for p, n, *rest in expected]
            assert sorted(tuple(r)[1:] for r in read if r.format == kind) == want, kind
        joined = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(array, "part-*"))))
        assert [o["name"] for o in json.loads(gzip.decompress(joined))] == [r[1] for r in expected]
