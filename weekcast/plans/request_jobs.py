"""Jobs over request lists and holiday tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.config import DEFAULT
from weekcast.operators import holidays as hol
from weekcast.operators import requests
from weekcast.plans.forecast import ForecastRun
from weekcast.session import checkpointed, run_dir
from weekcast.sources import reports as files
from weekcast.sources.tables import load_tables


def _run(spark: SparkSession, tables_dir: str) -> ForecastRun:
    return ForecastRun(load_tables(spark, tables_dir), DEFAULT, "sku")


def load_request_list(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed, ordered request lines with their status, repeat flag and batch-limit flag.

    Lines that name no known SKU are also written, with their raw text and
    status, to a quarantine table in ``output_dir`` (by default a new folder
    in the shared work folder).
    """
    run = _run(spark, tables_dir)
    parsed = run.parsed_requests.select(
        "request_id", "batch_name", "line_no", "sku", "status", "repeat", "in_batch_limit"
    )
    out_dir = output_dir or run_dir(spark, "request_list")
    bad = run.parsed_requests.filter(F.col("status") != "ok").select(
        "request_id", "batch_name", "line_no", "sku_raw", "sku", "status"
    )
    bad.write.mode("errorifexists").parquet(f"{out_dir}/request_quarantine")
    return parsed


def backlog_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every request line: whether it will be forecast, and if not, why."""
    run = _run(spark, tables_dir)
    known = run.parsed_requests.filter(F.col("status") == "ok").select("sku").distinct()
    history = run.history(known)
    out = requests.line_reasons(run.parsed_requests, history, run.config.min_positive_weeks)
    return out.select("request_id", "batch_name", "line_no", "sku", "reason", "n_positive")


def _eligible_requested(run: ForecastRun) -> DataFrame:
    known = run.parsed_requests.filter(F.col("status") == "ok").select("sku").distinct()
    return run.history(known).filter(F.col("n_positive") >= run.config.min_positive_weeks).select("sku")


def request_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded batch: lines, unusable lines, repeats and SKUs that will get a forecast."""
    run = _run(spark, tables_dir)
    return requests.batch_summary(run.parsed_requests, _eligible_requested(run)).select(
        "batch_name", "lines", "invalid", "unknown", "repeats", "forecastable", "first_submitted"
    )


def forecast_backlog(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Request lines that get no forecast this run, in request order, written pipe-separated.

    A line is forecast when it is inside its batch limit and names a known
    SKU with enough training history whose model fit succeeds.
    """
    run = _run(spark, tables_dir)
    models = run.fit(checkpointed(run.training(run.requested_keys()), "training_series"), "map")
    out_dir = output_dir or run_dir(spark, "forecast_backlog")
    backlog = files.materialize(requests.backlog_lines(run.parsed_requests, run.usable(models)), f"{out_dir}/backlog_table")
    files.write_backlog(backlog, f"{out_dir}/{files.BACKLOG_FILE}")
    return backlog


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request lines still to forecast after an interrupted run, in request order.

    A line is done when its SKU is in the earlier run's report.
    """
    run = _run(spark, tables_dir)
    finished = run.tables.previous_report.select("sku")
    left = requests.lines_to_resume(run.parsed_requests, finished)
    return left.select("request_id", "batch_name", "line_no", "sku", "position")


def default_holidays(spark: SparkSession, tables_dir: str, caller_gives: bool = False) -> DataFrame:
    """The holiday table a forecast uses: the built-in list unless the caller gives one."""
    caller = load_tables(spark, tables_dir).holidays
    return hol.default_holidays(spark, caller, caller_gives)


def combine_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The built-in holiday list followed by every row of the caller's holiday table."""
    caller = load_tables(spark, tables_dir).holidays
    return hol.combine_holidays(hol.builtin_holidays(spark), caller)


def holiday_table_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct holiday row with its copies, calendar checks and name variants."""
    t = load_tables(spark, tables_dir)
    return hol.holiday_table_check(t.holidays, t.calendar).select(
        "holiday", "ds", "copies", "in_calendar", "norm_name", "name_variants", "on_week_start"
    )


def holiday_flags_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holidays dated exactly on each fiscal week's start date."""
    t = load_tables(spark, tables_dir)
    dates = t.calendar.select(F.col("week_begin").alias("ds"))
    return hol.holiday_flags_exact(dates, t.holidays)


def holiday_flags_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holidays falling on any day of each fiscal week."""
    t = load_tables(spark, tables_dir)
    return hol.holiday_flags_week(t.calendar, t.holidays)
