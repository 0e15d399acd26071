"""Run parameters shared by all forecasting jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ForecastConfig:
    """Windows, thresholds and model settings of a forecasting run.

    Fiscal weeks are ``yyyyww`` integers and are only ever compared, never
    used in arithmetic, so calendars with 53-week years still work.
    """

    # training and holdout windows, both ends inclusive
    train_start: int = 201627
    train_end: int = 201826
    holdout_start: int = 201827
    holdout_end: int = 201848
    # the fiscal year the report covers
    report_start: int = 201901
    report_end: int = 201952
    # a series needs this many weeks with y > 0 in training
    min_positive_weeks: int = 26
    # request lines taken per batch; None takes every line
    batch_limit: int | None = 500
    # year-over-year reconciliation: week i pairs with week i + period
    period: int = 52
    reconcile_threshold: float = 0.2
    # prediction horizon after the last training week, and report layout
    horizon: int = 78
    holdout_steps: int = 22
    report_weeks: int = 52
    # model shape
    fourier_order: int = 10
    year_days: float = 365.25
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    # scale of the Laplace prior on trend changes: a larger one lets the trend bend more
    prior_scale: float = 0.05
    # z value of the two-sided 80 percent band
    band_z: float = 1.2816
    # 'exact': a holiday counts only on a week whose start date it equals;
    # 'week': a holiday counts for the fiscal week holding its date
    holiday_match: str = "exact"

    @property
    def first_report_step(self) -> int:
        """Step of report column 1: the report is the last ``report_weeks`` steps."""
        return self.horizon - self.report_weeks + 1


DEFAULT = ForecastConfig()
