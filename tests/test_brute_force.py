"""Queries without reference SQL, checked against brute-force pandas versions on the same tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from weekcast.plans import analytics_jobs, model_jobs, request_jobs


def _pd(path):
    return pd.read_parquet(path)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


def test_holiday_flags_match_brute_force(spark, odd_dir):
    cal = _pd(f"{odd_dir}/fiscal_days.parquet")
    hol = _pd(f"{odd_dir}/holiday_dates.parquet")
    starts = sorted(set(cal["week_begin"]))
    exact = {r["ds"]: list(r["holidays"]) for r in request_jobs.holiday_flags_exact(spark, odd_dir).collect()}
    week = {r["ds"]: list(r["holidays"]) for r in request_jobs.holiday_flags_week(spark, odd_dir).collect()}
    day_to_week = dict(zip(cal["calendar_date"], cal["week_begin"]))
    for ws in starts:
        assert exact[ws] == sorted({h for h, d in zip(hol["holiday"], hol["ds"]) if d == ws})
        assert week[ws] == sorted({h for h, d in zip(hol["holiday"], hol["ds"]) if day_to_week.get(d) == ws})
    assert set(exact) == set(starts) == set(week)


def test_holiday_tables(spark, odd_dir):
    hol = _pd(f"{odd_dir}/holiday_dates.parquet")
    builtin = request_jobs.default_holidays(spark, odd_dir).collect()
    assert len(builtin) == 35
    assert len({r["holiday"] for r in builtin}) == 10
    given = request_jobs.default_holidays(spark, odd_dir, caller_gives=True).count()
    assert given == len(hol)
    combined = request_jobs.combine_holidays(spark, odd_dir).toPandas()
    assert len(combined) == 35 + len(hol)
    assert combined.groupby(["holiday", "ds"]).size().max() >= 2  # repeats are kept


def test_sku_rekey_audit_matches_brute_force(spark, odd_dir):
    prods = _pd(f"{odd_dir}/products.parquet")
    sales = _pd(f"{odd_dir}/store_sales.parquet")
    got = {r["sku"]: r for r in analytics_jobs.sku_rekey_audit(spark, odd_dir).collect()}
    rows_per_item = sales.groupby("item_key").size()
    want = {}
    for sku, g in prods.groupby("sku"):
        if len(g) >= 2:
            names = sorted({n for n in g["sku_description"] if n is not None and not pd.isna(n)})
            rows = int(sum(rows_per_item.get(k, 0) for k in g["item_key"]))
            want[sku] = (sorted(g["item_key"]), names, rows)
    assert set(got) == set(want)
    for sku, (keys, names, rows) in want.items():
        assert list(got[sku]["item_keys"]) == keys
        assert list(got[sku]["names"]) == names
        assert got[sku]["fact_rows"] == rows


@pytest.fixture(scope="module")
def sku_errors(spark, small_dir):
    """Model and baseline holdout errors of every forecastable SKU, from their own jobs."""
    from weekcast.config import DEFAULT
    from weekcast.plans.forecast import ForecastRun
    from weekcast.sources.tables import load_tables

    run = ForecastRun(load_tables(spark, small_dir), DEFAULT)
    errs = model_jobs._all_sku_errors(run, *run.prepared()).toPandas()
    base = model_jobs.seasonal_naive_backtest(spark, small_dir).toPandas()
    return errs, base


def test_accuracy_by_department_matches_brute_force(spark, small_dir, sku_errors):
    errs, _ = sku_errors
    prods = _pd(f"{small_dir}/products.parquet")
    dept = prods.groupby("sku")["dept_code"].min()
    errs = errs.assign(dept_code=errs["sku"].map(dept))
    got = {r["dept_code"]: r for r in model_jobs.accuracy_by_department(spark, small_dir).collect()}
    for d, g in errs.groupby("dept_code"):
        e = g["percent_error"].dropna().sort_values().to_numpy()
        row = got[d]
        assert row["skus"] == len(g)
        assert row["failed"] == int(g["percent_error"].isna().sum())
        if len(e):
            assert row["median_error"] == int(e[int(np.ceil(len(e) / 2)) - 1])
            assert row["share_within_30"] == pytest.approx(float((e <= 30).mean()))


def test_model_vs_baseline_matches_brute_force(spark, small_dir, sku_errors):
    errs, base = sku_errors
    got = {r["sku"]: r for r in model_jobs.model_vs_baseline(spark, small_dir).collect()}
    both = errs.merge(base, on="sku", suffixes=("_m", "_b"))
    assert set(got) == set(both["sku"])
    for r in both.itertuples():
        m, b = r.percent_error_m, r.percent_error_b
        want = None if pd.isna(m) or pd.isna(b) else ("model" if m < b else "baseline" if m > b else "tie")
        assert got[r.sku]["winner"] == want


def test_revision_and_merge_match_brute_force(spark, small_dir):
    weeks = [str(i) for i in range(1, 53)]
    prev = _pd(f"{small_dir}/previous_report.parquet")
    wcols = [f"w{i:02d}" for i in range(1, 53)]
    prev["total"] = prev[wcols].sum(axis=1, min_count=1)
    best = prev.sort_values(["sku", "total"], ascending=[True, False]).groupby("sku").head(1).set_index("sku")
    annual = model_jobs.annual_forecast_report(spark, small_dir).toPandas().set_index("sku")
    rev = {r["sku"]: r for r in model_jobs.forecast_revision_report(spark, small_dir).collect()}
    assert set(rev) == set(best.index)
    for sku, row in best.iterrows():
        got = rev[sku]
        assert got["old_total"] == pytest.approx(row["total"])
        if sku in annual.index:
            new_total = annual.loc[sku, weeks].sum()
            assert got["new_total"] == pytest.approx(new_total, rel=1e-6)
        else:
            assert got["new_total"] is None
    merged = model_jobs.report_merge_after_resume(spark, small_dir).toPandas()
    assert merged["sku"].is_unique
    assert set(best.index) <= set(merged["sku"])
    kept = merged.set_index("sku").loc[list(best.index)]
    assert np.allclose(kept["1"].fillna(-1).to_numpy(), best["w01"].fillna(-1).to_numpy())


@pytest.mark.parametrize("level,key,series_job,report_job", [
    ("class", "class_code", "class_level_series", "class_forecast_report"),
    ("dept", "dept_code", "dept_level_series", "dept_forecast_report"),
])
def test_level_reports_cover_eligible_keys(spark, small_dir, level, key, series_job, report_job):
    import re

    from weekcast.plans import series_jobs

    series = getattr(series_jobs, series_job)(spark, small_dir).toPandas()
    eligible = {k for k, g in series.groupby(key) if (g["y"] > 0).sum() >= 26}
    rep = getattr(model_jobs, report_job)(spark, small_dir).toPandas()
    assert set(rep[key]) <= eligible and len(rep) == rep[key].nunique()
    labels = series.groupby(key)["label"].min()
    for r in rep.itertuples():
        assert r.label == re.sub(r"[^a-zA-Z0-9]+", " ", labels[getattr(r, key)])
    assert rep[[str(i) for i in range(1, 53)]].notna().all().all()


def test_catalog_report_covers_eligible_skus(spark, small_dir):
    from weekcast.plans import series_jobs

    hist = series_jobs.history_sufficiency(spark, small_dir).toPandas()
    fits = model_jobs.fit_models(spark, small_dir).toPandas()
    rep = model_jobs.catalog_forecast_report(spark, small_dir).toPandas()
    eligible = set(hist.loc[hist["eligible"], "sku"])
    ok = set(fits.loc[fits["status"] == "ok", "sku"])
    assert set(fits["sku"]) == eligible
    assert set(rep["sku"]) == ok
