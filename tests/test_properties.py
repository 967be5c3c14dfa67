"""Property checks of the pivot on generated star tables (made-up entities and values)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelflow.operators.pivot import period_pivot, period_totals

PERIODS = [2019, 2020, 2021]

facts_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from([2017, 2019, 2020, 2021, 2022]),
              st.one_of(st.none(), st.integers(-5, 50).map(lambda v: v * 1e8))),
    min_size=0, max_size=25)


def _expected(dim, facts):
    rows = {}
    for i, name, code in dim:
        mine = [(y, v) for (c, y, v) in facts if c == i and y in PERIODS]
        if not mine:
            continue
        cells = []
        for p in PERIODS:
            in_year = [v for (y, v) in mine if y == p]
            if len(in_year) == len(mine) and all(v is None for v in in_year):
                cells.append(None)
            else:
                cells.append(sum(v for v in in_year if v is not None) / 1e9)
        rows[i] = cells
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(facts=facts_strategy, parts=st.integers(1, 4))
def test_pivot_matches_brute_force_under_any_partitioning(spark, facts, parts):
    dim = [(i, f"E{i}", f"C{i}") for i in range(1, 6)]  # entity 6 has no dimension row
    dim_df = spark.createDataFrame(dim, "id long, name string, iso3_code string")
    fact_df = spark.createDataFrame([(k, c, y, v) for k, (c, y, v) in enumerate(facts)],
                                    "id long, country_id long, year int, value double").repartition(parts)
    got = {r["id"]: [r[str(p)] for p in PERIODS] for r in period_pivot(dim_df, fact_df, PERIODS).collect()}
    exp = _expected(dim, facts)
    assert set(got) == set(exp)
    for k, cells in exp.items():
        for a, b in zip(got[k], cells):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    # Totals per year equal the sum of the year's non-null cells.
    totals = {r["year"]: r["total"] for r in period_totals(dim_df, fact_df, PERIODS).collect()}
    for j, p in enumerate(PERIODS):
        cell_sum = sum(c[j] for c in got.values() if c[j] is not None)
        assert math.isclose(totals[p], cell_sum, rel_tol=1e-9, abs_tol=1e-9)
    assert sorted(totals) == PERIODS
