"""Fiscal calendar operators: weeks, forecasting windows and future dates.

The calendar is a dimension with one row per day; it grows with the years
covered, never with the sales volume, so its weekly form (a few hundred rows)
can be read by the driver to build literal week lists.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.config import ForecastConfig
from weekcast.functions.columns import weekly_step


def fiscal_weeks(calendar: DataFrame) -> DataFrame:
    """One row per ``week_begin``: fiscal week and year, day count and date-key range."""
    return calendar.groupBy("week_begin").agg(
        F.min("fiscal_week").alias("fiscal_week"),
        F.min("fiscal_year").alias("fiscal_year"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.min("date_key").alias("date_key_lo"),
        F.max("date_key").alias("date_key_hi"),
    )


@dataclass(frozen=True)
class FiscalWindow:
    """The weeks of an inclusive fiscal-week range, in date order."""

    start: int
    end: int
    weeks: tuple[tuple[date, int], ...]
    date_key_lo: int | None
    date_key_hi: int | None

    @property
    def week_starts(self) -> list[date]:
        return [w for w, _ in self.weeks]

    @property
    def last_week(self) -> date:
        return self.weeks[-1][0]

    def spine(self) -> F.Column:
        """A literal array of ``struct(ds, fiscal_week)`` to explode per series key."""
        items = ", ".join(
            f"named_struct('ds', DATE'{d.isoformat()}', 'fiscal_week', {int(fw)})" for d, fw in self.weeks
        )
        return F.expr(f"array({items})")

    def positions(self, column: str = "ds") -> F.Column:
        """1-based position of a week-start date within the window, null outside it."""
        items = ", ".join(f"DATE'{d.isoformat()}', {i}" for i, (d, _) in enumerate(self.weeks, start=1))
        return F.expr(f"map({items})")[F.col(column)].cast("int")

    def fiscal_week_of(self, column: str = "ds") -> F.Column:
        """Fiscal week of a week-start date of the window."""
        items = ", ".join(f"DATE'{d.isoformat()}', {int(fw)}" for d, fw in self.weeks)
        return F.expr(f"map({items})")[F.col(column)].cast("int")

    def date_key_filter(self, column: str = "date_key") -> F.Column:
        """A range predicate on the fact table's date key, pushed into the Parquet scan."""
        if self.date_key_lo is None:
            return F.lit(False)
        return F.col(column).between(self.date_key_lo, self.date_key_hi)


def calendar_weeks(calendar: DataFrame) -> list:
    """All weeks of the calendar, in date order (a few hundred rows, read once per run)."""
    return fiscal_weeks(calendar).orderBy("week_begin").collect()


def window_of(weeks: list, start: int, end: int) -> FiscalWindow:
    """The window of fiscal weeks ``start`` to ``end`` (inclusive) from collected weeks."""
    rows = [r for r in weeks if start <= r["fiscal_week"] <= end]
    weeks_ = tuple((r["week_begin"], r["fiscal_week"]) for r in rows)
    lo = min((r["date_key_lo"] for r in rows), default=None)
    hi = max((r["date_key_hi"] for r in rows), default=None)
    return FiscalWindow(start, end, weeks_, lo, hi)


def fiscal_window(calendar: DataFrame, start: int, end: int) -> FiscalWindow:
    """Read the weeks of fiscal weeks ``start`` to ``end`` (inclusive) from the calendar."""
    rows = (
        fiscal_weeks(calendar.filter(F.col("fiscal_week").between(start, end)))
        .orderBy("week_begin")
        .collect()
    )
    weeks = tuple((r["week_begin"], r["fiscal_week"]) for r in rows)
    lo = min((r["date_key_lo"] for r in rows), default=None)
    hi = max((r["date_key_hi"] for r in rows), default=None)
    return FiscalWindow(start, end, weeks, lo, hi)


def day_weeks(calendar: DataFrame) -> DataFrame:
    """Daily calendar reduced to the columns the fact joins need."""
    return calendar.select("date_key", "calendar_date", "week_begin", "fiscal_week", "fiscal_year")


def forecast_calendar(calendar: DataFrame, config: ForecastConfig) -> DataFrame:
    """Label each fiscal week with its forecasting window and its position there.

    ``window`` is ``train``, ``holdout`` or ``report`` (inclusive fiscal-week
    ranges) or null; ``position`` is the week's 1-based rank by date within
    its window.
    """
    weeks = fiscal_weeks(calendar)
    fw = F.col("fiscal_week")
    label = (
        F.when(fw.between(config.train_start, config.train_end), F.lit("train"))
        .when(fw.between(config.holdout_start, config.holdout_end), F.lit("holdout"))
        .when(fw.between(config.report_start, config.report_end), F.lit("report"))
    )
    by_window = Window.partitionBy("window").orderBy("week_begin")
    return (
        weeks.withColumn("window", label)
        .withColumn(
            "position",
            F.when(F.col("window").isNotNull(), F.row_number().over(by_window)).cast("int"),
        )
        .select("week_begin", "fiscal_week", "days", "window", "position")
    )


def future_dates(keys: DataFrame, key: str, last_week: date, config: ForecastConfig) -> DataFrame:
    """Extend each key by ``horizon`` weekly steps after its last training week.

    ``role`` is ``holdout`` for the scored steps, ``unused`` between holdout
    and report, ``report`` for the last ``report_weeks`` steps, whose
    ``report_week`` runs 1..report_weeks.
    """
    first_report = config.first_report_step
    step = F.col("step")
    return (
        keys.select(key)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(config.horizon))))
        .withColumn("ds", weekly_step(F.lit(last_week), "step"))
        .withColumn(
            "role",
            F.when(step <= config.holdout_steps, F.lit("holdout"))
            .when(step < first_report, F.lit("unused"))
            .otherwise(F.lit("report")),
        )
        .withColumn(
            "report_week", F.when(step >= first_report, step - F.lit(first_report - 1)).cast("int")
        )
        .select(key, F.col("step").cast("int"), "ds", "role", "report_week")
    )
