"""Peers found over several blocks, and windows at their limits."""

import random

from panelflow.operators import peers
from panelflow.operators.outliers import suspect_values


def records_of(spark, series):
    rows = [(1, "2024-01-01", 1, i, "XP.OUT.MKTP.CU", code, str(year), value)
            for i, (code, year, value) in enumerate((c, y, v) for c, values in series.items() for y, v in values.items())]
    return spark.createDataFrame(rows, "fetch_id long, run_date string, page int, pos int, indicator_id string, countryiso3code string, "
                                       "date string, value double")


def test_peers_do_not_depend_on_blocks(spark, monkeypatch):
    # Made-up series: one with too few years, one with a zero, two equal but for their unit.
    rng = random.Random(3)
    series = {f"E{i:02}": {y: rng.uniform(1, 9) for y in range(2000, 2025)} for i in range(30)}
    series["E00"] = {y: 2 * v for y, v in series["E01"].items()}
    series["E02"] = {y: 1.0 for y in range(2000, 2015)}
    series["E03"][2010] = 0.0
    records = records_of(spark, series)
    found = sorted(map(tuple, peers.peer_entities(records).collect()))
    assert ("E00", 1, "E01", 24, 0.0) in found and len(found) == 29 * 5
    assert {row[3] for row in found if row[0] == "E03"} == {23}
    monkeypatch.setattr(peers, "BLOCK", 4)
    assert sorted(map(tuple, peers.peer_entities(records).collect())) == found
    assert peers.peer_entities(records.limit(0)).count() == 0


def test_windows_with_few_or_equal_values(spark):
    # Made-up series for the test.
    last = 2**31 - 1
    series = {"AAA": dict.fromkeys(range(2000, 2007), 5.0) | {2003: 5.1}, "BBB": {2000: 1.0, 2001: 900.0, 2002: 1.1, 2003: 1.2},
              "CCC": {last - i: float(i) for i in range(5)} | {last: 1000.0}}
    found = {(r.countryiso3code, r.year): (r.value, r.expected, r.spread) for r in suspect_values(records_of(spark, series)).collect()}
    assert found == {("AAA", 2003): (5.1, 5.0, 0.0)}
    series["CCC"] = {last - i: float(i) for i in range(4)} | {last - 4: 4.0, last - 2: 1000.0}
    found = {(r.countryiso3code, r.year) for r in suspect_values(records_of(spark, series)).collect()}
    assert found == {("AAA", 2003), ("CCC", last - 2)}
