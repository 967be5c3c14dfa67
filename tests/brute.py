"""Plain-Python statements of the load rules, walked record by record, used as test oracles."""

from __future__ import annotations

import re

import pandas as pd

_YEAR = re.compile(r"[+-]?[0-9]+")


def load_year(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not _YEAR.fullmatch(t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def sequential_load(records: pd.DataFrame, dim: pd.DataFrame, fact: pd.DataFrame,
                    indicator: str, mode: str = "skip"):
    """Walk batches in (run_date, fetch_id) order exactly as the rules state.

    ``records`` has run_date, fetch_id, page, pos, indicator_id, countryiso3code,
    country_name, date, value. Returns (facts list of dicts, new entities list, rejected batches).
    """
    codes = {}
    for r in dim.itertuples():
        if r.iso3_code is not None and not pd.isna(r.iso3_code):
            codes[r.iso3_code] = (int(r.id), r.name)
    max_id = int(dim["id"].max()) if len(dim) else 0
    max_fact = int(fact["id"].max()) if len(fact) else 0
    pairs = {(int(a), int(b)) for a, b in zip(fact["country_id"], fact["year"])}
    rows = records[(records["indicator_id"] == indicator) & records["value"].notna()]
    rows = rows.sort_values(["run_date", "fetch_id", "page", "pos"], kind="stable")
    out, entities, rejected = [], [], []
    for (run_date, fetch_id), batch in rows.groupby(["run_date", "fetch_id"], sort=True):
        batch = [r._asdict() for r in batch.itertuples(index=False)]
        for r in batch:
            c = r["countryiso3code"]
            r["countryiso3code"] = None if c is None or (isinstance(c, float) and pd.isna(c)) else c
        new = {}
        for r in batch:
            c = r["countryiso3code"]
            if c is None or c not in codes:
                new.setdefault(c, r["country_name"])
        checked = batch if mode == "append_new" else [
            r for r in batch if r["countryiso3code"] is None or r["countryiso3code"] not in codes]
        bad = any(load_year(r["date"]) is None for r in checked)
        bad = bad or any(c is not None and len(c) > 3 for c in new)
        bad = bad or any(n is not None and len(n) > 255 for n in new.values())
        if bad:
            rejected.append((run_date, fetch_id))
            continue
        ids = {}
        for c, n in new.items():
            max_id += 1
            ids[c] = (max_id, n)
            entities.append({"id": max_id, "name": n, "iso3_code": c})
        loaded_pairs = set()
        for r in batch:
            c = r["countryiso3code"]
            if c in ids:
                cid, name = ids[c]
            elif mode == "skip":
                continue
            else:
                cid, name = codes[c]
            year = load_year(r["date"])
            if mode == "append_new" and (cid, year) in pairs:
                continue
            max_fact += 1
            loaded_pairs.add((cid, year))
            out.append({"run_date": run_date, "fact_id": max_fact, "fetch_id": int(fetch_id),
                        "country_id": cid, "iso3_code": c, "name": name, "year": year,
                        "value": float(r["value"])})
        pairs |= loaded_pairs
        for c, (cid, n) in ids.items():
            if c is not None:
                codes[c] = (cid, n)
    return out, entities, rejected
