"""Reports against pandas brute-force versions on the stored and odd tables."""

import datetime as dt
import os
import re

import numpy as np
import pandas as pd
import pytest

from hydrolake.plans import reports, silver
from hydrolake.schemas import OBSERVATION_COLUMNS, SAMPLE_COLUMNS, SAMPLE_MEASURES

DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    r = os.path.join(data_dir, request.param)
    if not os.path.isdir(r):
        pytest.skip("no tables")
    return r


def raw(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def test_null_profile_raw(spark, root):
    got = {(r.table_name, r.column_name): r.nulls for r in reports.null_profile(spark, root).collect()}
    for t in ("water_samples", "water_observations"):
        df = raw(root, t)
        for c in df.columns:
            assert got[(t, c)] == int(df[c].isna().sum())


def test_missing_profile(spark, root):
    got = {(r.table_name, r.column_name): r.missing for r in reports.missing_profile(spark, root).collect()}
    df = raw(root, "water_samples")
    for c in SAMPLE_COLUMNS:
        v = df[c]
        miss = v.isna() | v.fillna("x").str.strip().eq("") | v.fillna("x").str.lower().eq("null")
        assert got[("water_samples", c)] == int(miss.sum()), c
    typed = silver.samples_typed(spark, root).toPandas()
    for c in SAMPLE_MEASURES:
        assert got[("samples_typed", c)] == int(typed[c].isna().sum())


def test_inferred_types(spark, root):
    got = {(r.table_name, r.column_name): (r.inferred_type, r.leading_zero_values)
           for r in reports.inferred_column_types(spark, root).collect()}
    for t in ("water_samples", "water_observations"):
        df = raw(root, t)
        for c in df.columns:
            vals = [v for v in df[c] if v is not None and v != ""]
            if vals and all(re.fullmatch(r"-?[0-9]+", v) and -2**63 <= int(v) < 2**63 for v in vals):
                kind = "bigint"
            elif vals and all(DEC.match(v) for v in vals):
                kind = "double"
            else:
                kind = "string"
            lz = sum(1 for v in vals if re.fullmatch(r"0[0-9]+", v))
            assert got[(t, c)] == (kind, lz), (t, c)


def test_duplicate_count_raw(spark, root):
    got = {r.table_name: r for r in reports.duplicate_count(spark, root).collect()}
    for t, cols in (("water_samples", SAMPLE_COLUMNS), ("water_observations", OBSERVATION_COLUMNS)):
        df = raw(root, t)[cols]
        distinct = len(df.astype(object).where(df.notna(), "\x00NULL").drop_duplicates())
        assert (got[t].rows, got[t].distinct_rows, got[t].duplicates) == (len(df), distinct, len(df) - distinct)
    assert got["samples_valid"].duplicates == 0 and got["observations_valid"].duplicates == 0


def _date(s):
    if s is None or not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", s):
        return None
    try:
        return dt.date(int(s[6:]), int(s[3:5]), int(s[:2]))
    except ValueError:
        return None


def _moment(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_future_dates_raw(spark, root):
    got = {r.table_name: r.rows for r in reports.future_dates(spark, root).collect()}
    cutoff = dt.date(2026, 1, 1)
    s = raw(root, "water_samples")["sample_date"]
    assert got["water_samples"] == sum(1 for v in s if _date(v) and _date(v) > cutoff)
    o = raw(root, "water_observations")["phenomenon_time"]
    assert got["water_observations"] == sum(1 for v in o if _moment(v) and _moment(v).date() > cutoff)


def test_yearly_counts_bronze(spark, root):
    got = {r.year: r.rows for r in reports.yearly_counts(spark, root).collect() if r.layer == "bronze"}
    years = [int(v[6:10]) for v in raw(root, "water_samples")["sample_date"]
             if v is not None and re.fullmatch(r"[0-9]{4}", v[6:10])]
    assert got == dict(pd.Series(years).value_counts().items())


def test_table_overview(spark, root):
    got = {r.table_name: r for r in reports.table_overview(spark, root).collect()}
    for t in ("water_samples", "water_observations"):
        df = raw(root, t)
        assert got[t].rows == len(df) and got[t].columns == len(df.columns)
        assert got[t].column_names == list(df.columns) and set(got[t].column_types) == {"string"}


def test_determinand_stats(spark, root):
    got = {r.determinand_notation: r for r in reports.determinand_stats(spark, root).collect()}
    df = raw(root, "water_observations")
    for code in ("0061", "0076", "0111", "0117"):
        rows = df[df["determinand_notation"] == code]["result"]
        if rows.empty:
            assert code not in got
            continue
        vals = []
        for v in rows:
            if v is None:
                continue
            s = v.strip()
            s = s[1:] if s[:1] in "<>" and s else s
            if DEC.match(s):
                vals.append(float(s))
        r = got[code]
        assert r.n == len(vals)
        if vals:
            assert np.isclose(r.mean, np.mean(vals)) and (r.min, r.max) == (min(vals), max(vals))


def _num(v, strip_sign=False):
    if v is None:
        return None
    s = v.strip()
    if strip_sign and s[:1] in ("<", ">"):
        s = s[1:]
    return float(s) if DEC.match(s) else None


def test_domain_audit_bronze(spark, root):
    got = {(r.layer, r.check): r.rows for r in reports.domain_audit(spark, root).collect()}
    s = raw(root, "water_samples")
    ph = [_num(v) for v in s["ph_ph_units"]]
    do = [_num(v) for v in s["dissolved_oxygen_mg_l"]]
    assert got[("bronze_samples", "ph_out")] == sum(1 for v in ph if v is not None and not 0 <= v <= 14)
    assert got[("bronze_samples", "do_negative")] == sum(1 for v in do if v is not None and v < 0)
    o = raw(root, "water_observations")
    vals = [(lab, _num(v, strip_sign=True)) for lab, v in zip(o["determinand_pref_label"], o["result"])]
    assert got[("bronze_observations", "temperature_out")] == sum(
        1 for lab, v in vals if lab == "Temperature of Water" and v is not None and not -10 <= v <= 50)
    assert got[("bronze_observations", "ph_out")] == sum(
        1 for lab, v in vals if lab == "pH" and v is not None and not 0 <= v <= 14)
    assert got[("silver", "obs_temperature_out")] == 0


def test_domain_audit_finds_valid_observations_once(spark, root, monkeypatch):
    calls, valid = [], silver.observations_valid
    monkeypatch.setattr(silver, "observations_valid", lambda *args: calls.append(args) or valid(*args))
    assert reports.domain_audit(spark, root).count() == 9
    assert len(calls) == 1


def test_station_month_profile(spark, root):
    from hydrolake.plans import analytics
    got = {(r.station_id, r.month, r.determinand_notation): r for r in analytics.station_month_profile(spark, root).collect()}
    limits = {r["determinand_notation"]: (r["lower"], r["upper"]) for _, r in raw(root, "guideline_limits").iterrows()}
    want = {}
    for r in silver.observations_valid(spark, root).collect():
        m = _moment(r.phenomenon_time)
        if r.result_clean is None or m is None or r.determinand_notation not in limits:
            continue
        lo, hi = limits[r.determinand_notation]
        x = float(r.result_clean)
        out = (hi is not None and not np.isnan(hi) and x > hi) or (lo is not None and not np.isnan(lo) and x < lo)
        want.setdefault((r.sampling_point_notation, m.month, r.determinand_notation), []).append((x, out))
    assert set(got) == set(want)
    for k, vals in want.items():
        assert got[k].tests == len(vals)
        assert np.isclose(got[k].mean, np.mean([x for x, _ in vals]))
        assert np.isclose(got[k].exceed_share, sum(o for _, o in vals) / len(vals))


def test_station_exceedance_runs(spark, root):
    from hydrolake.plans import analytics
    got = {(r.station_id, r.determinand_notation): r for r in analytics.station_exceedance_runs(spark, root).collect()}
    limits = {r["determinand_notation"]: (r["lower"], r["upper"]) for _, r in raw(root, "guideline_limits").iterrows()}
    days = {}
    for r in silver.observations_valid(spark, root).collect():
        m = _moment(r.phenomenon_time)
        if r.result_clean is None or m is None or r.sampling_point_notation is None or r.determinand_notation not in limits:
            continue
        lo, hi = limits[r.determinand_notation]
        x = float(r.result_clean)
        out = bool((hi is not None and not np.isnan(hi) and x > hi) or (lo is not None and not np.isnan(lo) and x < lo))
        k = (r.sampling_point_notation, r.determinand_notation)
        days.setdefault(k, {})
        days[k][m.date()] = days[k].get(m.date(), False) or out
    assert set(got) == set(days)
    for k, d in days.items():
        best, start, cur, cur_start = 0, None, 0, None
        for day in sorted(d):
            if d[day]:
                cur, cur_start = cur + 1, (cur_start if cur else day)
                if cur > best:
                    best, start = cur, cur_start
            else:
                cur = 0
        r = got[k]
        assert (r.sampled_days, r.exceeding_days, r.longest_run) == (len(d), sum(d.values()), best)
        assert r.run_start == start
