"""The request ledger against a walk over all requests, record by record."""

from collections import Counter

import pandas as pd
import pytest

from panelflow import jobs
from panelflow.operators.records import flat_records
from panelflow.plans.upkeep import history_records
from panelflow.sources.tables import read_table
from tests.brute import sequential_load
from tests.conftest import odd_dir, scale

INDICATOR = "XP.OUT.MKTP.CU"


@pytest.mark.parametrize("folder", [odd_dir(), scale("sf0.01")], ids=["odd", "sf0.01"])
def test_every_record_has_the_fate_of_a_walk_over_all_requests(spark, folder):
    log = read_table(spark, folder, "fetch_log")
    records, failing = history_records(log, read_table(spark, folder, "api_pages"),
                                       flat_records(read_table(spark, folder, "bronze_records")))
    rows = records.where(f"indicator_id = '{INDICATOR}'").toPandas()
    for column in ("countryiso3code", "date", "country_name"):
        rows[column] = rows[column].astype(object).where(rows[column].notna(), None)
    empty = pd.DataFrame({"id": [], "name": [], "iso3_code": [], "country_id": [], "year": []})
    facts, _, rejected = sequential_load(rows, empty, empty, INDICATOR)
    stored = {}
    for fact in facts:
        stored.setdefault(fact["iso3_code"], (fact["run_date"], fact["fetch_id"]))
    fates = {r.fetch_id: Counter() for r in log.where(f"indicator_id = '{INDICATOR}'").collect()}
    for r in rows.itertuples():
        batch, code = (r.run_date, r.fetch_id), r.countryiso3code
        if pd.isna(r.value):
            fate = "unpublished"
        elif code is not None and code in stored and stored[code] < batch:
            fate = "known"
        else:
            fate = "rejected" if batch in rejected else "loaded"
        fates.setdefault(r.fetch_id, Counter())[fate] += 1
    failed = {r.fetch_id for r in failing.collect()}

    def outcome(fetch_id):
        order = ("rejected", "loaded", "known", "unpublished")
        return "failed" if fetch_id in failed else next((fate for fate in order if fates[fetch_id][fate]), "empty")

    ledger = jobs.request_ledger(spark, folder).collect()
    names = ("unpublished", "known", "rejected", "loaded")
    assert sorted((r.fetch_id, r.outcome, r.records, *[r[n] for n in names]) for r in ledger) == sorted(
        (i, outcome(i), sum(c.values()), *[c[n] for n in names]) for i, c in fates.items())
    assert sum(r.loaded for r in ledger) == len(facts)
    assert all(r.run_date for r in ledger)
