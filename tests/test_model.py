"""The forecast model: recovery of known series, optimality, prediction in Spark."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from weekcast.config import ForecastConfig
from weekcast.operators import model
from weekcast.operators.posterior import _start_trends, build_problem, fit_series, solve_problem

SETTINGS = {"fourier_order": 10, "year_days": 365.25, "n_changepoints": 25, "changepoint_range": 0.8}
START = dt.date(2016, 7, 3)
DAYS = np.array([(START - dt.date(1970, 1, 1)).days + 7 * i for i in range(104)], dtype=float)
T = np.linspace(0.0, 1.0, 104)


def _series(kind: str, seed: int = 7):
    rng = np.random.default_rng(seed)
    noise = rng.normal(0.0, 0.2, 104)
    hol = [[] for _ in range(104)]
    if kind == "constant":
        y = 10.0 + noise
    elif kind == "rising":
        y = 5.0 + 10.0 / (1.0 + np.exp(-6.0 * (T - 0.5))) + noise
    elif kind == "changepoint":
        y = 8.0 + 4.0 * np.maximum(0.0, T - 0.4) + noise
    elif kind == "yearly":
        y = 10.0 + 2.0 * np.sin(2 * np.pi * DAYS / 365.25) + noise
    elif kind == "holiday":
        y = 10.0 + noise
        for i in (20, 72):
            hol[i] = ["Spike"]
            y[i] += 5.0
    else:  # only 26 observed weeks
        keep = np.zeros(104, dtype=bool)
        keep[::4] = True
        keep[-2:] = True
        return DAYS[keep][:26], (10.0 + noise)[keep][:26], [hol[i] for i in np.flatnonzero(keep)[:26]]
    return DAYS, y, hol


@pytest.mark.parametrize("kind", ["constant", "rising", "changepoint", "yearly", "holiday", "sparse"])
def test_fit_recovers_known_series(kind):
    days, y, hol = _series(kind)
    out = fit_series(days, y, hol, SETTINGS)
    assert out["status"] == "ok"
    prob, _ = build_problem(days, y, hol, SETTINGS)
    p, sigma, obj, start_obj = solve_problem(prob)
    # never worse than the best closed-form style start
    assert obj <= start_obj + 1e-9
    # residuals near the noise level, so the model explains the signal
    resid = prob.residual(p)
    assert np.sqrt(np.mean(resid**2)) * out["sigma"] / sigma < 0.35
    if kind == "holiday":
        assert out["holiday_effects"]["Spike"] == pytest.approx(5.0, abs=1.0)


def test_solution_is_a_local_optimum():
    days, y, hol = _series("rising")
    prob, _ = build_problem(days, y, hol, SETTINGS)
    p, sigma, obj, _ = solve_problem(prob)
    rng = np.random.default_rng(1)
    for _ in range(200):
        cand = p + rng.normal(0.0, 1e-3, p.shape)
        assert prob.objective(cand, prob.best_sigma(cand), 1e-9) >= obj - 1e-4 * abs(obj)


def _numpy_yhat(row, ds_days, floor, cap, names_per_day):
    t = (ds_days - (row["t0"] - dt.date(1970, 1, 1)).days) / row["t_span_days"]
    z = row["k"] * (t - row["m"])
    for s, d in zip(row["changepoints"], row["deltas"]):
        z = z + d * np.maximum(0.0, t - s)
    trend = floor + (cap - floor) / (1.0 + np.exp(-z))
    yearly = np.zeros_like(t)
    for n in range(1, 11):
        ang = 2 * np.pi * n * ds_days / 365.25
        yearly += row["fourier"][2 * n - 2] * np.cos(ang) + row["fourier"][2 * n - 1] * np.sin(ang)
    hol = np.array([sum(row["holiday_effects"].get(h, 0.0) for h in hs) for hs in names_per_day])
    return trend + yearly + hol


def test_spark_fit_and_predict_match_numpy(spark):
    days, y, _ = _series("yearly")
    ds = [dt.date(1970, 1, 1) + dt.timedelta(days=int(d)) for d in days]
    cleaned = spark.createDataFrame([("a", d, float(v)) for d, v in zip(ds, y)], "key string, ds date, y double")
    holidays = spark.createDataFrame([("Spike", ds[30])], "holiday string, ds date")
    config = ForecastConfig()
    fitted = model.fit_map(cleaned, holidays, "key", config, partitions=2).collect()[0]
    assert fitted["status"] == "ok"
    bounds = spark.createDataFrame([("a", fitted["floor"], fitted["cap"])], "key string, floor double, cap double")
    dates = cleaned.select("key", "ds", F.lit(0).alias("step"))
    models = spark.createDataFrame([fitted])
    pred = model.predict(models, dates, bounds, holidays, "key", config).orderBy("ds").collect()
    names = [["Spike"] if d == ds[30] else [] for d in ds]
    want = _numpy_yhat(fitted.asDict(), days, fitted["floor"], fitted["cap"], names)
    got = np.array([r["yhat"] for r in pred])
    assert np.allclose(got, want, rtol=1e-9, atol=1e-9)
    parts = np.array([r["trend"] + r["yearly"] + r["holiday"] for r in pred])
    assert np.allclose(parts, got)


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_dates_and_parameters_are_merged_not_gathered_on_the_driver(spark):
    one = spark.range(1).selectExpr("cast(id as string) as key", "date'2017-01-01' as ds", "0 as step", "1d as floor", "2d as cap", "0.1d as sigma")
    models = one.selectExpr("key", "ds as t0", "7 as t_span_days", "floor", "cap", "sigma as k", "sigma as m", "array_repeat(1d, 20) as fourier", "map('x', 1d) as holiday_effects")
    holidays = spark.createDataFrame([], "holiday string, ds date")
    assert "SortMergeJoin [key" in _plan(model.predict(models, one, one, holidays, "key", ForecastConfig()))


def test_band_merges_actuals_with_the_forecast(spark):
    one = spark.range(1).selectExpr("cast(id as string) as key", "date'2017-01-01' as ds", "0 as step", "1d as y", "2d as yhat", "0.1d as sigma")
    assert "SortMergeJoin [key" in _plan(model.forecast_band(one.drop("y", "sigma"), one, one, "key", 1.28))


def test_too_short_series_is_reported_failed(spark):
    cleaned = spark.createDataFrame([("a", dt.date(2017, 1, 1), 1.0), ("a", dt.date(2017, 1, 8), 2.0)],
                                    "key string, ds date, y double")
    holidays = spark.createDataFrame([], "holiday string, ds date")
    out = model.fit_map(cleaned, holidays, "key", ForecastConfig(), partitions=1).collect()[0]
    assert out["status"] == "failed"


def test_closed_form_components_add_up(spark, small_dir):
    from weekcast.plans.model_jobs import forecast_components

    parts = forecast_components(spark, small_dir)
    bad = parts.filter(F.abs(F.col("trend") + F.col("yearly") + F.col("holiday") - F.col("yhat")) > 1e-9)
    assert bad.count() == 0
    steps = parts.groupBy("sku").agg(F.min("step").alias("lo"), F.max("step").alias("hi")).distinct().collect()
    assert {(r["lo"], r["hi"]) for r in steps} == {(-103, 78)}


def test_week_matching_credits_weekday_holidays(spark, small_dir):
    from dataclasses import replace

    from weekcast.plans.forecast import ForecastRun
    from weekcast.session import checkpointed
    from weekcast.sources.tables import load_tables

    tables = load_tables(spark, small_dir)
    names = {}
    for match in ("exact", "week"):
        run = ForecastRun(tables, replace(ForecastConfig(), holiday_match=match))
        fitted = run.fit(checkpointed(run.training()), "closed_form")
        names[match] = {k for r in fitted.select("holiday_effects").collect() for k in r[0]}
    # weekday events (such as a Thursday) only get an effect when matched by week
    assert names["exact"] < names["week"]


def test_error_by_horizon_matches_brute_force(spark, small_dir):
    from weekcast.plans import model_jobs
    from weekcast.plans.forecast import ForecastRun
    from weekcast.session import checkpointed
    from weekcast.sources.tables import load_tables

    got = model_jobs.forecast_error_by_horizon(spark, small_dir).toPandas()
    # recompute from the raw predictions and actuals with pandas
    run = ForecastRun(load_tables(spark, small_dir), ForecastConfig())
    cleaned = checkpointed(run.training())
    models = run.usable(run.fit(cleaned, "map"))
    pred = run.predict(models, run.future(models, 1, 22), run.stage_bounds(run.bounds(cleaned), "backtest")).toPandas()
    act = run.holdout_actuals().toPandas()[["sku", "week_no", "y"]].rename(columns={"week_no": "step"})
    dept = run.tables.products.toPandas().groupby("sku")["dept_code"].min().reset_index()
    pairs = pred.merge(act, on=["sku", "step"]).merge(dept, on="sku")
    assert got["skus"].sum() == len(pairs)
    for (d, s), g in pairs.groupby(["dept_code", "step"]):
        row = got[(got.dept_code == d) & (got.step == s)].iloc[0]
        ratio = ((g.yhat - g.y) / g.yhat.where(g.yhat != 0)).abs()
        expected = round(float(ratio.mean()) * 100) if ratio.notna().any() else None
        assert row["skus"] == len(g)
        assert row["bias"] == pytest.approx(float((g.yhat - g.y).mean()), rel=1e-9, abs=1e-9)
        if expected is not None and abs(ratio.mean() * 100 - round(ratio.mean() * 100)) != 0.5:
            assert row["percent_error"] == expected


def _forecastable_series(spark, tables_dir):
    """The real training series, as the fit sees them."""
    from weekcast.plans.forecast import ForecastRun
    from weekcast.sources.tables import load_tables

    run = ForecastRun(load_tables(spark, tables_dir))
    observed = run.training().where("y is not null").select("sku", "ds", "y")
    for _, rows in model.flag_dates(observed, run.model_holidays).toPandas().groupby("sku"):
        yield pd.to_datetime(rows["ds"]).to_numpy().astype("datetime64[D]").astype(np.int64), rows["y"].to_numpy(float), list(rows["holidays"])


def test_no_other_start_beats_the_fit(spark, data_root, monkeypatch):
    import weekcast.operators.posterior as posterior

    problems = [build_problem(*series, SETTINGS)[0] for series in _forecastable_series(spark, f"{data_root}/sf0.01")]
    assert len(problems) > 40
    ours = np.array([solve_problem(prob)[2] for prob in problems])
    rng = np.random.default_rng(99)

    def others(prob):  # wider and narrower than the starts that the fit uses
        return np.column_stack([rng.normal(0, 6, 40), rng.normal(0, 3, 40), rng.laplace(0, 1, (40, prob.J)) * rng.choice([0.02, 0.3, 3.0], (40, 1))])

    monkeypatch.setattr(posterior, "_start_trends", others)
    for stages in (posterior.SMOOTHING_STAGES, (0.1, 1e-2, 1e-3, 1e-5, 1e-9)):
        monkeypatch.setattr(posterior, "SMOOTHING_STAGES", stages)
        found = np.array([solve_problem(prob)[2] for prob in problems])
        assert (ours <= found + 1e-4 * np.abs(found)).all()


@pytest.mark.parametrize("bad", [float("nan"), float("inf")])
def test_series_with_unusable_value_fails_alone(bad):
    from weekcast.operators.posterior import fit_group

    settings = {"key": "sku", "n_changepoints": 5, "changepoint_range": 0.8, "fourier_order": 2, "year_days": 365.25}
    weeks = pd.date_range("2016-01-03", periods=40, freq="7D")
    frame = pd.DataFrame({"sku": 1, "ds": weeks, "y": [1.0] * 39 + [bad], "holidays": [[]] * 40})
    assert fit_group(frame, settings)["status"].tolist() == ["failed"]


def test_starts_that_cannot_win_rest_early(monkeypatch):
    days, y, hol = _series("changepoint")
    prob, _ = build_problem(days, y, hol, SETTINGS)
    trends = _start_trends(prob)
    trends, sigma, _ = prob.solve(trends, np.full(len(trends), 0.1), 1.0, 30, 1e-5)
    steps = []
    gradient = prob._gradient
    monkeypatch.setattr(prob, "_gradient", lambda moving, *rest: steps.append(len(moving)) or gradient(moving, *rest))
    _, _, every = prob.solve(trends, sigma, 1e-9, 80, 1e-10)
    needed = sum(steps)
    steps.clear()
    _, _, likely = prob.solve(trends, sigma, 1e-9, 80, 1e-10, final=True)
    assert likely.min() == pytest.approx(every.min(), rel=1e-9)
    assert sum(steps) < 0.8 * needed
