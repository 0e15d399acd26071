"""The wide forecast report: 52 week columns per series, merging and resuming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.config import ForecastConfig

WEEK_COLUMNS = [str(i) for i in range(1, 53)]


def week_columns(config: ForecastConfig) -> list[str]:
    return [str(i) for i in range(1, config.report_weeks + 1)]


def pivot_weeks(predicted: DataFrame, key: str, config: ForecastConfig) -> DataFrame:
    """Turn the last ``report_weeks`` steps of each key into columns ``1..report_weeks``.

    The pivot values are listed explicitly, so Spark plans one aggregation
    and no job to discover them.
    """
    first = config.first_report_step
    weeks = list(range(1, config.report_weeks + 1))
    return (
        predicted.filter(F.col("step").between(first, config.horizon))
        .withColumn("report_week", (F.col("step") - F.lit(first - 1)).cast("int"))
        .groupBy(key)
        .pivot("report_week", weeks)
        .agg(F.max("yhat"))
    )


def assemble_report(labels: DataFrame, errors: DataFrame, wide: DataFrame, key: str,
                    label: str, config: ForecastConfig, extra: DataFrame | None = None) -> DataFrame:
    """``key, label, [extra...], percent_error, 1..52``: one row per key that has a forecast.

    ``extra`` holds further per-key attributes (one row per key, such as a
    vendor number and name); its columns are passed through after the label.
    """
    cols = week_columns(config)
    out = wide.join(errors.select(key, "percent_error"), key, "left").join(
        labels.select(key, F.col("label").alias(label)), key, "left"
    )
    extra_cols: list[str] = []
    if extra is not None:
        extra_cols = [c for c in extra.columns if c != key]
        out = out.join(extra, key, "left")
    return out.select(key, label, *extra_cols, "percent_error", *[F.col(c).cast("double").alias(c) for c in cols])


def previous_rows(previous: DataFrame, key: str = "sku", label: str = "sku_description") -> DataFrame:
    """An earlier run's report in the report layout, one row per key.

    Week columns ``w01..w52`` become ``1..52``; a key written more than once
    keeps the row with the largest week total (then the smallest error).
    ``max_by`` combines map-side, so a key repeated on many rows is cheap.
    """
    renamed = previous.select(
        key, label, "percent_error",
        *[F.col(f"w{i:02d}").alias(str(i)) for i in range(1, 53)],
    ).withColumn("_total", week_total(WEEK_COLUMNS))
    rank = F.struct(
        F.coalesce(F.col("_total"), F.lit(float("-inf"))).alias("t"),
        (-F.coalesce(F.col("percent_error"), F.lit(2**62))).alias("e"),
    )
    payload = F.struct(*[F.col(c) for c in renamed.columns if c != key])
    best = renamed.groupBy(key).agg(F.max_by(payload, rank).alias("_row"))
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in renamed.columns if c != key])


def append_report(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Earlier rows unchanged plus new rows for keys not already present.

    Columns are matched by name; a column missing on one side is null.
    """
    fresh = new.join(old.select(key), key, "left_anti")
    return old.unionByName(fresh, allowMissingColumns=True)


def week_total(cols: list[str]) -> F.Column:
    """Sum of the week columns, ignoring nulls; null when all are null."""
    arr = F.array(*[F.col(c) for c in cols])
    non_null = F.filter(arr, lambda v: v.isNotNull())
    return F.when(
        F.size(non_null) > 0,
        F.aggregate(non_null, F.lit(0.0), lambda acc, v: acc + v),
    )
