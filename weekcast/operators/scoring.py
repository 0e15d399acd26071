"""Holdout scoring: pairing forecasts with actuals and the percent error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.columns import round_percent


def abs_ratio(num: F.Column, den: F.Column) -> F.Column:
    """``|num / den|``, null when ``den`` is zero or null."""
    return F.abs(F.try_divide(num, den))


def percent_error(pairs: DataFrame, key: str, yhat: str = "yhat", y: str = "y") -> DataFrame:
    """Per key: the report's error measure and the textbook one.

    ``percent_error = round_half_even(100 * mean |(yhat - y) / yhat|)`` over
    pairs with a non-zero forecast (it divides by the forecast, not the
    actual); ``percent_error_actual`` divides by ``y`` and skips ``y = 0``;
    ``n_weeks`` counts the pairs behind ``percent_error``. Both are null when
    no pair remains.
    """
    diff = F.col(yhat) - F.col(y)
    by_forecast = F.when(F.col(y).isNotNull(), abs_ratio(diff, F.col(yhat)))
    by_actual = abs_ratio(diff, F.col(y))
    return pairs.groupBy(key).agg(
        round_percent(F.avg(by_forecast)).alias("percent_error"),
        round_percent(F.avg(by_actual)).alias("percent_error_actual"),
        F.count(by_forecast).cast("int").alias("n_weeks"),
    )


def mean_error(pairs: DataFrame, key: str) -> DataFrame:
    """``(key, error)``: ``100 * mean |(yhat - y) / yhat|``, unrounded; null when every forecast is zero."""
    ratio = F.when(F.col("y").isNotNull(), abs_ratio(F.col("yhat") - F.col("y"), F.col("yhat")))
    return pairs.groupBy(key).agg((F.lit(100.0) * F.avg(ratio)).alias("error"))


def pair_steps(predicted: DataFrame, actuals: DataFrame, key: str) -> DataFrame:
    """Pair forecast step ``s`` with the ``s``-th holdout week (``week_no``) of the same key."""
    return predicted.select(key, "step", "yhat").join(
        actuals.select(key, F.col("week_no").alias("step"), "y").hint("merge"), [key, "step"]
    )


def lower_median(column: str) -> F.Column:
    """The lower median: the smallest value with at least half of the values at or below it.

    Exact; the aggregate keeps one count per distinct value, which stays
    small for whole-number percent errors.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})")
