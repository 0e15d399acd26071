"""The forecasting job: series, cleaning, fit, backtest, report and backlog.

:class:`ForecastRun` wires the operators for one folder of tables and one
hierarchy level. All keys are handled in one plan: the sales feed is read
once per window and no step loops over keys on the driver. Fitted models are
checkpointed so the holdout and the annual prediction reuse one fit.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.config import DEFAULT, ForecastConfig
from weekcast.functions.columns import clean_label
from weekcast.operators import cleaning, holidays, model, report, requests, scoring, series
from weekcast.operators.calendar import FiscalWindow, calendar_weeks, window_of
from weekcast.session import checkpointed
from weekcast.sources.tables import RetailTables


class ForecastRun:
    """One forecasting run over ``tables`` at hierarchy ``level``."""

    def __init__(self, tables: RetailTables, config: ForecastConfig = DEFAULT, level: str = "sku",
                 cells: DataFrame | None = None):
        """``cells``: the feed already reduced to ``(item_key, week_begin, store, units, rows)``
        over the training and holdout weeks (see :meth:`model_cells`), so that runs at
        several hierarchy levels share one scan of the feed."""
        self.tables = tables
        self.config = config
        self.level = level
        self.key, self.name_col = series.level_columns(level)
        self.cells = cells

    # ------------------------------------------------------------ windows
    @cached_property
    def calendar_weeks(self) -> list:
        return calendar_weeks(self.tables.calendar)

    @cached_property
    def train_window(self) -> FiscalWindow:
        return window_of(self.calendar_weeks, self.config.train_start, self.config.train_end)

    @cached_property
    def holdout_window(self) -> FiscalWindow:
        return window_of(self.calendar_weeks, self.config.holdout_start, self.config.holdout_end)

    @property
    def last_train_week(self):
        return self.train_window.last_week

    # ------------------------------------------------------------ requests
    @cached_property
    def parsed_requests(self) -> DataFrame:
        return requests.parse_requests(self.tables.requests, self.tables.products, self.config.batch_limit)

    def requested_keys(self) -> DataFrame:
        return requests.requested_keys(self.parsed_requests)

    # ------------------------------------------------------------ series
    def raw_series(self, window: FiscalWindow, keys: DataFrame | None = None) -> DataFrame:
        t = self.tables
        return series.units_per_store(t.sales, t.products, t.calendar, window, self.level, keys)

    def training_raw(self, keys: DataFrame | None = None) -> DataFrame:
        return self.raw_series(self.train_window, keys)

    def training(self, keys: DataFrame | None = None) -> DataFrame:
        """Cleaned training series of the eligible keys: ``(key, ds, fiscal_week, y)``."""
        raw = self.training_raw(keys).select(self.key, "ds", "fiscal_week", "y")
        return cleaning.clean_training(raw, self.key, self.config)

    def holdout_actuals(self, keys: DataFrame | None = None) -> DataFrame:
        """Holdout weeks with ``week_no`` 1..n by date; zeros stay real zeros."""
        raw = self.raw_series(self.holdout_window, keys)
        return raw.withColumn("week_no", self.holdout_window.positions("ds"))

    @cached_property
    def model_window(self) -> FiscalWindow:
        """Training and holdout weeks together: one scan of the feed serves both."""
        return window_of(self.calendar_weeks, self.config.train_start, self.config.holdout_end)

    def prepared(self, keys: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """Cleaned training series and holdout actuals of the eligible keys, from one feed scan.

        The feed is reduced once to weekly totals over training and holdout
        weeks together (materialised: keys times weeks, small); both
        gap-filled windows are cut from those totals.
        """
        t = self.tables
        items = t.products.select("item_key", self.key)
        if keys is not None:
            items = items.join(keys.select(self.key).distinct(), self.key, "left_semi")
        if self.cells is not None:
            totals = series.key_week_totals(self.cells, items, self.key)
        elif keys is None:
            totals = series.weekly_totals(t.sales, items, t.calendar, self.level, self.model_window)
        else:
            totals = series.weekly_totals(t.sales, items, t.calendar, self.level, self.model_window, items=items)
        all_keys = t.products.select(self.key) if keys is None else keys
        totals = checkpointed(totals, "weekly_totals")
        all_keys = all_keys.filter(F.col(self.key).isNotNull())
        train = series.fill_weeks(self._in_window(totals, self.train_window), all_keys, self.train_window, self.key)
        cleaned = checkpointed(
            cleaning.clean_training(train.select(self.key, "ds", "fiscal_week", "y"), self.key, self.config),
            "training_series",
        )
        eligible = cleaned.select(self.key).distinct()
        holdout = series.fill_weeks(
            self._in_window(totals, self.holdout_window), eligible, self.holdout_window, self.key
        ).withColumn("week_no", self.holdout_window.positions("ds"))
        return cleaned, holdout

    def model_cells(self) -> DataFrame:
        """The feed reduced once to item, week and store cells over training and holdout weeks."""
        t = self.tables
        facts = series.sale_facts(t.sales, t.calendar, self.model_window)
        return checkpointed(series.store_week_cells(facts), "model_cells")

    @staticmethod
    def _in_window(totals: DataFrame, window: FiscalWindow) -> DataFrame:
        first, last = window.weeks[0][0], window.weeks[-1][0]
        return totals.filter(F.col("week_begin").between(F.lit(first), F.lit(last)))

    def history(self, keys: DataFrame | None = None) -> DataFrame:
        return cleaning.history_counts(self.training_raw(keys), self.key)

    def labels(self) -> DataFrame:
        """``(key, label)``: smallest non-null display name, cleaned to letters, digits and spaces."""
        return series.level_labels(self.tables.products, self.level).select(
            self.key, clean_label("label").alias("label")
        )

    # ------------------------------------------------------------ models
    def bounds(self, cleaned: DataFrame) -> DataFrame:
        return cleaning.trend_bounds(cleaned, self.key)

    def stage_bounds(self, bounds: DataFrame, stage: str) -> DataFrame:
        return bounds.select(
            self.key, F.col(f"{stage}_floor").alias("floor"), F.col(f"{stage}_cap").alias("cap")
        )

    @cached_property
    def model_holidays(self) -> DataFrame:
        """The holiday table as the model sees it, per ``config.holiday_match``."""
        if self.config.holiday_match == "exact":
            return self.tables.holidays
        if self.config.holiday_match == "week":
            return holidays.holidays_on_week_starts(self.tables.holidays, self.tables.calendar)
        raise ValueError(f"unknown holiday match {self.config.holiday_match!r}")

    def fit(self, cleaned: DataFrame, method: str = "map") -> DataFrame:
        """Fitted models, materialised once for every consumer."""
        holidays = self.model_holidays
        if method == "closed_form":
            fitted = model.fit_closed_form(cleaned, holidays, self.key, self.config)
        elif method == "map":
            fitted = model.fit_map(cleaned, holidays, self.key, self.config)
        else:
            raise ValueError(f"unknown fit method {method!r}")
        return checkpointed(fitted, f"models_{method}")

    @staticmethod
    def usable(models: DataFrame) -> DataFrame:
        if "status" in models.columns:
            return models.filter(F.col("status") == "ok")
        return models

    def future(self, keys: DataFrame, first: int, last: int) -> DataFrame:
        return (
            keys.select(self.key)
            .withColumn("step", F.explode(F.sequence(F.lit(first), F.lit(last))))
            .withColumn("ds", F.date_add(F.lit(self.last_train_week), F.col("step") * 7))
        )

    def predict(self, models: DataFrame, dates: DataFrame, bounds: DataFrame) -> DataFrame:
        return model.predict(models, dates, bounds, self.model_holidays, self.key, self.config)

    def backtest(self, models: DataFrame, bounds: DataFrame, actuals: DataFrame) -> DataFrame:
        """Holdout error per key from steps ``1..holdout_steps`` with the backtest bounds."""
        ok = self.usable(models)
        dates = self.future(ok, 1, self.config.holdout_steps)
        predicted = self.predict(ok, dates, self.stage_bounds(bounds, "backtest"))
        errors = scoring.percent_error(scoring.pair_steps(predicted, actuals, self.key), self.key)
        return ok.select(self.key).join(errors, self.key, "left")

    def annual(self, models: DataFrame, bounds: DataFrame) -> DataFrame:
        """Report columns ``1..52``: steps ``first_report_step..horizon`` with forecast bounds."""
        ok = self.usable(models)
        dates = self.future(ok, self.config.first_report_step, self.config.horizon)
        predicted = self.predict(ok, dates, self.stage_bounds(bounds, "forecast"))
        return report.pivot_weeks(predicted, self.key, self.config)

    def report(self, keys: DataFrame | None = None, method: str = "map",
               label_col: str | None = None, extra: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """The annual report and the fitted models for ``keys`` (all keys when None).

        ``extra`` adds per-key attributes to the report (see ``assemble_report``).
        """
        cleaned, actuals = self.prepared(keys)
        models = self.fit(cleaned, method)
        bounds = self.bounds(cleaned)
        errors = self.backtest(models, bounds, actuals)
        wide = self.annual(models, bounds)
        label = label_col or self.name_col
        out = report.assemble_report(self.labels(), errors, wide, self.key, label, self.config, extra)
        return out, models
