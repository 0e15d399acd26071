"""Jobs that fit, predict, score and report forecasts.

The ``*_closed_form`` jobs use the aggregate-only fit, so every number they
return can be recomputed exactly by a SQL engine; the other jobs use the
maximum a posteriori fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.config import DEFAULT
from weekcast.functions.columns import round_percent
from weekcast.operators import model, report, requests, scoring
from weekcast.plans.forecast import ForecastRun
from weekcast.session import checkpointed, run_dir
from weekcast.sources import reports as files
from weekcast.sources.tables import load_tables

CLOSED_FORM_COLUMNS = [
    "sku", "n_obs", "t0", "t_span_days", "floor", "cap", "k", "m", "fourier", "holiday_effects", "sigma",
]
MAP_COLUMNS = [
    "sku", "status", "n_obs", "t0", "t_span_days", "floor", "cap", "k", "m",
    "changepoints", "deltas", "fourier", "holiday_effects", "sigma",
]


def _run(spark: SparkSession, tables_dir: str, level: str = "sku") -> ForecastRun:
    return ForecastRun(load_tables(spark, tables_dir), DEFAULT, level)


# ---------------------------------------------------------------- closed form


def fit_models_closed_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate-only model fit of every forecastable SKU."""
    run = _run(spark, tables_dir)
    return run.fit(checkpointed(run.training(), "training_series"), "closed_form").select(*CLOSED_FORM_COLUMNS)


def _closed_form_predictions(run: ForecastRun):
    cleaned = checkpointed(run.training())
    models = run.fit(cleaned, "closed_form")
    bounds = run.bounds(cleaned)
    dates = model.history_and_future(cleaned, run.key, run.last_train_week, run.config)
    predicted = run.predict(models, dates, run.stage_bounds(bounds, "forecast"))
    return cleaned, models, bounds, predicted


def predict_closed_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History and the 78 weeks after training for every fitted SKU, with forecast-stage bounds."""
    _, _, _, predicted = _closed_form_predictions(_run(spark, tables_dir))
    return predicted.select("sku", "ds", "step", "yhat")


def forecast_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closed-form forecast split into trend, yearly and holiday parts."""
    _, _, _, predicted = _closed_form_predictions(_run(spark, tables_dir))
    return predicted.select("sku", "ds", "step", "trend", "yearly", "holiday", "yhat")


def forecast_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actuals next to the closed-form forecast with an 80 percent observation-noise band."""
    run = _run(spark, tables_dir)
    cleaned, holdout = run.prepared()
    models = run.fit(cleaned, "closed_form")
    dates = model.history_and_future(cleaned, run.key, run.last_train_week, run.config)
    predicted = run.predict(models, dates, run.stage_bounds(run.bounds(cleaned), "forecast"))
    train_y = cleaned.select(
        "sku", (F.datediff(F.col("ds"), F.lit(run.last_train_week)) / 7).cast("int").alias("step"), "y"
    )
    holdout_y = holdout.select("sku", F.col("week_no").alias("step"), "y")
    actuals = train_y.unionByName(holdout_y)
    return model.forecast_band(predicted, actuals, models, "sku", run.config.band_z)


def _closed_form_backtest(run: ForecastRun, keys: DataFrame | None = None):
    cleaned, actuals = run.prepared(keys)
    models = run.fit(cleaned, "closed_form")
    bounds = run.bounds(cleaned)
    return cleaned, models, bounds, run.backtest(models, bounds, actuals)


def backtest_closed_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error of every fitted SKU's closed-form model, both error measures."""
    _, _, _, errors = _closed_form_backtest(_run(spark, tables_dir))
    return errors.select("sku", "percent_error", "percent_error_actual")


def report_closed_form(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The annual report of the requested SKUs with the closed-form model, written with its backlog."""
    return _report_job(spark, tables_dir, "closed_form", "report_closed_form", output_dir)


def seasonal_naive_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error of the same-week-last-year forecast for every forecastable SKU."""
    run = _run(spark, tables_dir)
    return _naive_errors(run, *run.prepared()).select("sku", "percent_error", "percent_error_actual", "n_weeks")


def _naive_errors(run: ForecastRun, cleaned: DataFrame, holdout: DataFrame) -> DataFrame:
    last_year = cleaned.select(
        "sku", (F.col("fiscal_week") + 100).alias("fiscal_week"), F.col("y").alias("yhat")
    )
    pairs = holdout.withColumn("fiscal_week", run.holdout_window.fiscal_week_of("ds")).join(last_year.hint("merge"), ["sku", "fiscal_week"], "left")
    errors = scoring.percent_error(pairs, "sku")
    return cleaned.select("sku").distinct().join(errors, "sku", "left")


# ---------------------------------------------------------------- MAP fit


def fit_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum a posteriori fit of every forecastable SKU, fitted in parallel per series."""
    run = _run(spark, tables_dir)
    return run.fit(checkpointed(run.training()), "map").select(*MAP_COLUMNS)


def holdout_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout percent error of each eligible requested SKU's fitted model."""
    run = _run(spark, tables_dir)
    cleaned, actuals = run.prepared(run.requested_keys())
    models = run.fit(cleaned, "map")
    errors = run.backtest(models, run.bounds(cleaned), actuals)
    return cleaned.select("sku").distinct().join(errors, "sku", "left").select(
        "sku", "percent_error", F.coalesce("n_weeks", F.lit(0)).alias("n_weeks")
    )


def _report_job(spark: SparkSession, tables_dir: str, method: str, name: str,
                output_dir: str | None) -> DataFrame:
    run = _run(spark, tables_dir)
    keys = run.requested_keys()
    rep, _ = run.report(keys, method, label_col="sku_description")
    out_dir = output_dir or run_dir(spark, name)
    table = files.materialize(rep, f"{out_dir}/report_table")
    files.write_report(table, f"{out_dir}/{files.REPORT_FILE.format(level='SKU')}")
    backlog = requests.backlog_lines(run.parsed_requests, table.select("sku"))
    files.write_backlog(backlog, f"{out_dir}/{files.BACKLOG_FILE}")
    return table


def annual_forecast_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Next fiscal year's 52 weekly forecasts for each requested SKU with enough history.

    Fits one model per SKU (reused by the holdout and the annual
    prediction), writes the report and the backlog of request lines without
    a forecast, and returns the report table.
    """
    return _report_job(spark, tables_dir, "map", "annual_forecast", output_dir)


def catalog_forecast_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Next fiscal year's forecast for every catalogue SKU with enough history, no request list."""
    run = _run(spark, tables_dir)
    rep, models = run.report(None, "map", label_col="sku_description")
    out_dir = output_dir or run_dir(spark, "catalog_forecast")
    table = files.materialize(rep, f"{out_dir}/report_table")
    files.write_report(table, f"{out_dir}/{files.REPORT_FILE.format(level='SKU')}")
    missing = run.tables.products.select("sku").distinct().join(table.select("sku"), "sku", "left_anti")
    files.write_keys(missing, f"{out_dir}/{files.BACKLOG_FILE}")
    return table


def _level_report(spark: SparkSession, tables_dir: str, level: str) -> DataFrame:
    run = _run(spark, tables_dir, level)
    rep, _ = run.report(None, "map", label_col="label")
    return rep


def class_forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next fiscal year's forecast of every product class from its class-level series."""
    return _level_report(spark, tables_dir, "class")


def dept_forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next fiscal year's forecast of every department from its department-level series."""
    return _level_report(spark, tables_dir, "dept")


def _all_sku_errors(run: ForecastRun, cleaned: DataFrame, actuals: DataFrame) -> DataFrame:
    models = run.fit(cleaned, "map")
    errors = run.backtest(models, run.bounds(cleaned), actuals)
    return cleaned.select("sku").distinct().join(errors, "sku", "left")


def accuracy_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout accuracy of the fitted models per department."""
    run = _run(spark, tables_dir)
    errors = _all_sku_errors(run, *run.prepared())
    dept = run.tables.products.groupBy("sku").agg(F.min("dept_code").alias("dept_code"))
    err = F.col("percent_error")
    return (
        errors.join(dept, "sku")
        .groupBy("dept_code")
        .agg(
            F.count(F.lit(1)).alias("skus"),
            scoring.lower_median("percent_error").cast("bigint").alias("median_error"),
            F.try_divide(F.count_if(err <= 30).cast("double"), F.count(err).cast("double")).alias("share_within_30"),
            F.count_if(err.isNull()).alias("failed"),
        )
    )


def model_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each SKU's fitted-model holdout error against the same-week-last-year baseline."""
    run = _run(spark, tables_dir)
    prepared = run.prepared()
    model_err = _all_sku_errors(run, *prepared).select("sku", F.col("percent_error").alias("model_error"))
    base_err = _naive_errors(run, *prepared).select(
        "sku", F.col("percent_error").alias("baseline_error")
    )
    m, b = F.col("model_error"), F.col("baseline_error")
    winner = (
        F.when(m.isNull() | b.isNull(), F.lit(None).cast("string"))
        .when(m < b, F.lit("model"))
        .when(m > b, F.lit("baseline"))
        .otherwise(F.lit("tie"))
    )
    return model_err.join(base_err, "sku", "left").select("sku", "model_error", "baseline_error", winner.alias("winner"))


def forecast_error_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error by weeks ahead (1..22) per department, over every forecastable SKU.

    Each fitted SKU predicts the holdout with the backtest bounds; step
    ``s`` pairs with the ``s``-th holdout week. Per department (a SKU's
    smallest ``dept_code``) and step: ``skus`` paired, ``percent_error``
    (dividing by the forecast, zero forecasts skipped), ``percent_error_actual``
    (dividing by the actual, zero actuals skipped) and ``bias``, the mean of
    forecast minus actual.
    """
    run = _run(spark, tables_dir)
    cleaned, actuals = run.prepared()
    models = run.usable(run.fit(cleaned, "map"))
    bounds = run.bounds(cleaned)
    dates = run.future(models, 1, run.config.holdout_steps)
    predicted = run.predict(models, dates, run.stage_bounds(bounds, "backtest"))
    pairs = scoring.pair_steps(predicted, actuals, "sku")
    dept = run.tables.products.groupBy("sku").agg(F.min("dept_code").alias("dept_code"))
    diff = F.col("yhat") - F.col("y")
    return (
        pairs.join(dept, "sku")
        .groupBy("dept_code", "step")
        .agg(
            F.count(F.lit(1)).alias("skus"),
            round_percent(F.avg(scoring.abs_ratio(diff, F.col("yhat")))).alias("percent_error"),
            round_percent(F.avg(scoring.abs_ratio(diff, F.col("y")))).alias("percent_error_actual"),
            F.avg(diff).alias("bias"),
        )
        .select("dept_code", F.col("step").cast("int").alias("step"), "skus", "percent_error",
                "percent_error_actual", "bias")
    )


def changepoint_summary(spark: SparkSession, tables_dir: str, material: float = 1e-3) -> DataFrame:
    """For every fitted SKU: where its trend could change rate, and by how much it did.

    One row per changepoint: its position in scaled time and as a date, the
    change ``delta`` of the logistic growth rate, the rate before and after
    it, and ``material`` when ``|delta|`` reaches ``material``. The sparse
    prior on the changes sets most of them to zero.
    """
    run = _run(spark, tables_dir)
    models = run.usable(run.fit(checkpointed(run.training()), "map"))
    cps = models.select(
        "sku", "k", "t0", "t_span_days",
        F.posexplode(F.arrays_zip(F.col("changepoints").alias("s"), F.col("deltas").alias("delta"))).alias("idx", "cp"),
    )
    by_pos = Window.partitionBy("sku").orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        cps.withColumn("rate_after", F.col("k") + F.sum(F.col("cp.delta")).over(by_pos))
        .select(
            "sku",
            (F.col("idx") + 1).cast("int").alias("changepoint"),
            F.col("cp.s").alias("t"),
            F.date_add(F.col("t0"), F.round(F.col("cp.s") * F.col("t_span_days")).cast("int")).alias("ds"),
            F.col("cp.delta").alias("delta"),
            (F.col("rate_after") - F.col("cp.delta")).alias("rate_before"),
            "rate_after",
            (F.abs(F.col("cp.delta")) >= material).alias("material"),
        )
    )


# ---------------------------------------------------------------- resume


def forecast_revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This run's annual forecast against the earlier run's report, SKU by SKU."""
    t = load_tables(spark, tables_dir)
    old = report.previous_rows(t.previous_report).select(
        "sku", F.col("_total").alias("old_total"), F.col("percent_error").alias("old_error")
    )
    new = annual_forecast_report(spark, tables_dir).select(
        "sku",
        report.week_total(report.WEEK_COLUMNS).alias("new_total"),
        F.col("percent_error").alias("new_error"),
    )
    change = F.try_divide(
        F.lit(100.0) * (F.col("new_total") - F.col("old_total")), F.abs(F.col("old_total"))
    )
    return old.join(new, "sku", "left").select(
        "sku", "old_total", "old_error", "new_total", "new_error", change.alias("change_pct")
    )


def report_merge_after_resume(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The earlier report's rows plus new rows for the request lines it had not reached.

    The earlier report is read, the remaining lines forecast, and the merged
    report written to a new folder; the earlier report is never overwritten.
    """
    run = _run(spark, tables_dir)
    old = report.previous_rows(run.tables.previous_report).drop("_total")
    remaining = requests.lines_to_resume(run.parsed_requests, old.select("sku"))
    if run.config.batch_limit is not None:
        remaining = remaining.withColumn("in_batch_limit", F.col("position") <= run.config.batch_limit)
    keys = requests.requested_keys(remaining)
    new, _ = run.report(keys, "map", label_col="sku_description")
    merged = report.append_report(old, new, "sku")
    out_dir = output_dir or run_dir(spark, "report_merge")
    table = files.materialize(merged, f"{out_dir}/report_table")
    files.write_report(table, f"{out_dir}/{files.REPORT_FILE.format(level='SKU')}")
    return table
