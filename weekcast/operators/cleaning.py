"""Cleaning of training series: zero masking, eligibility, year reconciliation, bounds.

All per-series steps are windows partitioned by the series key. Gap-filled
series have the same length for every key, so these partitions never skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.config import ForecastConfig
from weekcast.functions.columns import relative_gap


def mask_zeros(series: DataFrame, value: str = "y") -> DataFrame:
    """Treat zero weeks as missing: ``y = 0`` becomes null, the row stays."""
    return series.withColumn(value, F.nullif(F.col(value), F.lit(0.0)))


def history_counts(series: DataFrame, key: str, value: str = "y") -> DataFrame:
    """Per key: weeks with ``y`` above, below and equal to zero, and first and last selling week."""
    y = F.col(value)
    return series.groupBy(key).agg(
        F.count_if(y > 0).cast("int").alias("n_positive"),
        F.count_if(y < 0).cast("int").alias("n_negative"),
        F.count_if(y == 0).cast("int").alias("n_zero"),
        F.min(F.when(y > 0, F.col("ds"))).alias("first_sale"),
        F.max(F.when(y > 0, F.col("ds"))).alias("last_sale"),
    )


def keep_eligible(series: DataFrame, key: str, min_weeks: int, value: str = "y") -> DataFrame:
    """Keep the series with at least ``min_weeks`` weeks of ``y > 0``; nulls and negatives never count."""
    per_key = Window.partitionBy(key)
    return (
        series.withColumn("_positive", F.count_if(F.col(value) > 0).over(per_key))
        .filter(F.col("_positive") >= min_weeks)
        .drop("_positive")
    )


def reconcile_value(y: F.Column, partner: F.Column, threshold: float) -> F.Column:
    """The year-over-year rule for one week with value ``y`` and its partner ``p``.

    Unchanged when either is null; the larger of the two when ``y + p = 0``;
    ``p`` when ``(p - y) / (0.5 (y + p)) > threshold`` (strict); else ``y``.
    With a negative sum the sign flips and the smaller value wins.
    """
    return (
        F.when(y.isNull() | partner.isNull(), y)
        .when(y + partner == 0, F.greatest(y, partner))
        .when(relative_gap(partner, y) > threshold, partner)
        .otherwise(y)
    )


def reconcile_years(
    series: DataFrame,
    key: str,
    period: int = 52,
    threshold: float = 0.2,
    value: str = "y",
    order: str = "ds",
) -> DataFrame:
    """Reconcile week ``i`` with week ``i + period`` (``i = 1..period`` by date).

    Both members of a pair are decided from the original values, so the
    result does not depend on evaluation order and applying it twice changes
    nothing. Weeks past ``2 * period`` and weeks without a partner are left
    alone.
    """
    by_date = Window.partitionBy(key).orderBy(order)
    rn = F.row_number().over(by_date)
    y = F.col(value)
    partner = (
        F.when(F.col("_rn") <= period, F.lead(y, period).over(by_date))
        .when(F.col("_rn") <= 2 * period, F.lag(y, period).over(by_date))
    )
    return (
        series.withColumn("_rn", rn)
        .withColumn("_partner", partner)
        .withColumn(value, reconcile_value(y, F.col("_partner"), threshold))
        .drop("_rn", "_partner")
    )


def clean_training(series: DataFrame, key: str, config: ForecastConfig) -> DataFrame:
    """Mask zeros, keep eligible keys, reconcile years: the series a model is fitted on."""
    masked = mask_zeros(series)
    eligible = keep_eligible(masked, key, config.min_positive_weeks)
    return reconcile_years(eligible, key, config.period, config.reconcile_threshold)


def trend_bounds(cleaned: DataFrame, key: str) -> DataFrame:
    """Trend floor and cap of the three forecasting stages, from the cleaned series.

    fit: cap ``1.1 max``, floor ``0.8 min`` or 0 when ``min < 0``;
    backtest: cap ``1.2 max``, same floor; forecast: cap ``1.1 max``, floor
    ``0.8 min`` even when negative.
    """
    y_min, y_max = F.col("y_min"), F.col("y_max")
    clamped_floor = F.when(y_min < 0, F.lit(0.0)).otherwise(y_min * 0.8)
    return (
        cleaned.groupBy(key)
        .agg(F.min("y").alias("y_min"), F.max("y").alias("y_max"))
        .select(
            key,
            "y_min",
            "y_max",
            clamped_floor.alias("fit_floor"),
            (y_max * 1.1).alias("fit_cap"),
            clamped_floor.alias("backtest_floor"),
            (y_max * 1.2).alias("backtest_cap"),
            (y_min * 0.8).alias("forecast_floor"),
            (y_max * 1.1).alias("forecast_cap"),
        )
    )
