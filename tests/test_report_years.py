"""Moving the report on to other years."""

from decimal import ROUND_HALF_UP, Decimal

import pytest

from panelflow import jobs
from panelflow.operators.pivot import period_pivot
from panelflow.plans.report import report_run, roll_report_years
from panelflow.sources.tables import read_table
from tests.conftest import odd_dir, scale

YEARS = range(2021, 2026)


def upserted(report, fresh):
    """Row by row: fresh rows in descending id overwrite the row of their padded code or are appended."""
    table = {r["id"]: [r["name"], r["iso3_code"], *[r[f"y{y}"] if y < 2024 else Decimal(0) for y in YEARS]] for r in report}
    for row in sorted(fresh, key=lambda r: -r["id"]):
        code = row["iso3_code"] and row["iso3_code"].ljust(3)
        cells = [None if row[str(y)] is None else Decimal(repr(row[str(y)])).quantize(Decimal("1e-18"), ROUND_HALF_UP) for y in YEARS]
        held = [i for i, r in table.items() if code is not None and r[1] == code]
        for i in held or [max(table, default=0) + 1]:
            table[i] = [row["name"], code, *cells]
    return {(i, *row) for i, row in table.items()}


@pytest.mark.parametrize("folder", [odd_dir(), scale("sf0.01")], ids=["odd", "sf0.01"])
def test_rolled_report_equals_a_row_by_row_upsert(spark, folder):
    fresh = period_pivot(read_table(spark, folder, "country_dim"), read_table(spark, folder, "gdp_fact"), YEARS)
    rolled = jobs.roll_report_years(spark, folder)
    assert rolled.columns == ["id", "name", "iso3_code", *[f"y{y}" for y in YEARS]]
    assert {tuple(r) for r in rolled.collect()} == upserted(read_table(spark, folder, "pivot_gdp_report").collect(), fresh.collect())


def test_a_stop_while_columns_change_loses_nothing(spark, new_store, monkeypatch):
    # Made-up entities; two codes differ by an outer blank only.
    store = new_store()
    entities = [(1, "Old", "AB"), (2, "Mid", "XYZ"), (3, "New", "AB "), (4, "None", None)]
    store.append("country_dim", spark.createDataFrame(entities, "id long, name string, iso3_code string"))
    facts = [(i, i, 2022, 1e9 * i) for i in (1, 2, 3, 4)]
    store.append("gdp_fact", spark.createDataFrame(facts, "id long, country_id long, year int, value double"))
    finish = type(store)._finish_replacement

    def stop(self, name):
        if self.exists(f"{name}_next"):
            raise RuntimeError("stopped")

    monkeypatch.setattr(type(store), "_finish_replacement", stop)
    with pytest.raises(RuntimeError):
        roll_report_years(store, "2024-01-01", YEARS)
    assert "y2019" in store.read("pivot_gdp_report").columns
    monkeypatch.setattr(type(store), "_finish_replacement", finish)
    store.create_tables()
    expected = [(1, "None", None, 4), (2, "Old", "AB ", 1), (3, "Mid", "XYZ", 2)]
    assert sorted((r.id, r.name, r.iso3_code, int(r.y2022)) for r in store.read("pivot_gdp_report").collect()) == expected
    again = report_run(store, "2024-01-02", YEARS).table
    assert sorted((r.id, r.name, r.iso3_code, int(r.y2022)) for r in again.collect() if r.iso3_code) == expected[1:]
    store.drop_tables()
    assert not store.exists("pivot_gdp_report")
