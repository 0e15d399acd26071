"""The forecast model: fitting per series, prediction and its parts.

The model of one series, with ``t = (ds - t0) / t_span_days`` and ``d`` the
days since 1970-01-01::

    z       = k (t - m) + sum_j delta_j max(0, t - s_j)
    trend   = floor + (cap - floor) / (1 + exp(-z))
    yearly  = sum_{n=1..N} a_n cos(2 pi n d / P) + b_n sin(2 pi n d / P)
    holiday = sum of the effects of the holidays dated on ds
    yhat    = trend + yearly + holiday

Fitted parameters live in a ``models`` table with one row per series key.
Prediction is a plain column expression over that table joined to the dates
to predict, so it runs inside whole-stage code generation.

Two fits fill the table:

* :func:`fit_closed_form` uses only aggregates: a logit regression for the
  trend, one projection per Fourier term and a mean per holiday.
* :func:`fit_map` maximises the posterior of the full model per series in a
  grouped ``applyInPandas`` (see :mod:`weekcast.operators.posterior`),
  starting from the closed-form fit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.config import ForecastConfig
from weekcast.operators.holidays import holiday_flags_exact

MIN_ABS_SLOPE = 1e-6
LOGIT_CLIP = (0.01, 0.99)


def fourier_terms(ds: F.Column, config: ForecastConfig) -> list[tuple[F.Column, F.Column]]:
    """``(cos, sin)`` of ``2 pi n d / P`` for ``n = 1..N``, ``d`` days since 1970-01-01."""
    d = F.unix_date(ds).cast("double")
    out = []
    for n in range(1, config.fourier_order + 1):
        angle = d * F.lit(2.0 * math.pi * n / config.year_days)
        out.append((F.cos(angle), F.sin(angle)))
    return out


def yearly_expr(fourier: F.Column, ds: F.Column, config: ForecastConfig) -> F.Column:
    """``sum a_n cos + b_n sin`` with ``fourier = [a1, b1, ..., aN, bN]``."""
    total = F.lit(0.0)
    for n, (c, s) in enumerate(fourier_terms(ds, config), start=1):
        total = total + F.element_at(fourier, 2 * n - 1) * c + F.element_at(fourier, 2 * n) * s
    return total


def time_index(ds: F.Column, t0: F.Column, span_days: F.Column) -> F.Column:
    return F.try_divide(F.datediff(ds, t0).cast("double"), span_days.cast("double"))


def trend_expr(t: F.Column, floor: F.Column, cap: F.Column, k: F.Column, m: F.Column,
               changepoints: F.Column | None = None, deltas: F.Column | None = None) -> F.Column:
    """Logistic trend between ``floor`` and ``cap``; hinge terms add rate changes."""
    z = k * (t - m)
    if changepoints is not None:
        hinge = F.aggregate(
            F.arrays_zip(changepoints.alias("s"), deltas.alias("delta")),
            F.lit(0.0),
            lambda acc, x: acc + x["delta"] * F.greatest(t - x["s"], F.lit(0.0)),
        )
        z = z + F.coalesce(hinge, F.lit(0.0))
    return floor + (cap - floor) / (F.lit(1.0) + F.exp(-z))


def _holiday_sum(effects: F.Column, names: F.Column) -> F.Column:
    return F.aggregate(
        names,
        F.lit(0.0),
        lambda acc, h: acc + F.coalesce(F.try_element_at(effects, h), F.lit(0.0)),
    )


def flag_dates(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Attach the sorted array of holiday names dated exactly on each row's ``ds``.

    The flags come from the holiday table alone, so the planner sees how small they
    are and the rows of the series stay where they are.
    """
    flags = holiday_flags_exact(holidays.select("ds").distinct(), holidays)
    return rows.join(flags, "ds", "left").withColumn(
        "holidays", F.coalesce(F.col("holidays"), F.array().cast("array<string>"))
    ).drop("n_holidays")


# ---------------------------------------------------------------- closed form


def fit_closed_form(cleaned: DataFrame, holidays: DataFrame, key: str, config: ForecastConfig) -> DataFrame:
    """Approximate fit from aggregates only, one row per key.

    Observed weeks are the non-null ``y``. Bounds: cap ``1.1 max y``, floor
    ``0.8 min y`` or 0 when the minimum is negative. The logit of
    ``clip((y - floor) / (cap - floor), 0.01, 0.99)`` is regressed on ``t``
    (slope ``k``, intercept ``b``; ``|k| >= 1e-6``, ``m = -b / k``). Each
    Fourier coefficient is ``sum(r x) / sum(x x)`` on the trend residual
    ``r``; each holiday effect is the mean of what remains on the observed
    weeks it is dated on; ``sigma`` is the root mean square of the rest.
    """
    w = Window.partitionBy(key)
    obs = flag_dates(cleaned.filter(F.col("y").isNotNull()).select(key, "ds", "y"), holidays)
    obs = obs.select(
        "*",
        F.min("ds").over(w).alias("t0"),
        F.datediff(F.max("ds").over(w), F.min("ds").over(w)).alias("t_span_days"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_obs"),
        F.min("y").over(w).alias("_ymin"),
        F.max("y").over(w).alias("_ymax"),
    )
    obs = obs.select(
        "*",
        F.when(F.col("_ymin") < 0, F.lit(0.0)).otherwise(F.col("_ymin") * 0.8).alias("floor"),
        (F.col("_ymax") * 1.1).alias("cap"),
        time_index(F.col("ds"), F.col("t0"), F.col("t_span_days")).alias("_t"),
    )
    lo, hi = LOGIT_CLIP
    q = F.least(F.greatest(F.try_divide(F.col("y") - F.col("floor"), F.col("cap") - F.col("floor")), F.lit(lo)), F.lit(hi))
    obs = obs.withColumn("_logit", F.log(q / (F.lit(1.0) - q)))
    obs = obs.select(
        "*",
        F.regr_slope("_logit", "_t").over(w).alias("_kraw"),
        F.regr_intercept("_logit", "_t").over(w).alias("_b"),
    )
    k = (
        F.when(F.abs(F.col("_kraw")) >= MIN_ABS_SLOPE, F.col("_kraw"))
        .when(F.col("_kraw") < 0, F.lit(-MIN_ABS_SLOPE))
        .otherwise(F.lit(MIN_ABS_SLOPE))
    )
    obs = obs.withColumn("k", k).withColumn("m", -F.col("_b") / F.col("k"))
    trend = trend_expr(F.col("_t"), F.col("floor"), F.col("cap"), F.col("k"), F.col("m"))
    obs = obs.withColumn("_r", F.col("y") - trend)
    coefs = []
    for c, s in fourier_terms(F.col("ds"), config):
        for x in (c, s):
            coefs.append(F.try_divide(F.sum(F.col("_r") * x).over(w), F.sum(x * x).over(w)))
    obs = obs.withColumn("fourier", F.array(*coefs))
    obs = obs.withColumn("_e", F.col("_r") - yearly_expr(F.col("fourier"), F.col("ds"), config))

    per_name = (
        obs.select(key, "_e", F.explode("holidays").alias("holiday"))
        .groupBy(key, "holiday")
        .agg(F.avg("_e").alias("effect"))
    )
    effects = per_name.groupBy(key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("holiday", "effect")))).alias("holiday_effects")
    )
    # a merge, as the effects of many series are far larger than Parquet makes them look
    base = obs.join(effects.hint("merge"), key, "left").withColumn(
        "holiday_effects",
        F.coalesce(F.col("holiday_effects"), F.create_map().cast("map<string,double>")),
    )
    base = base.withColumn("_resid", F.col("_e") - _holiday_sum(F.col("holiday_effects"), F.col("holidays")))
    resid = F.col("_resid")
    return base.groupBy(key).agg(
        F.first("n_obs").alias("n_obs"),
        F.first("t0").alias("t0"),
        F.first("t_span_days").cast("int").alias("t_span_days"),
        F.first("floor").alias("floor"),
        F.first("cap").alias("cap"),
        F.first("k").alias("k"),
        F.first("m").alias("m"),
        F.first("fourier").alias("fourier"),
        F.first("holiday_effects").alias("holiday_effects"),
        F.sqrt(F.avg(resid * resid)).alias("sigma"),
    )


# ---------------------------------------------------------------- prediction


def history_and_future(cleaned: DataFrame, key: str, last_week, config: ForecastConfig) -> DataFrame:
    """``(key, ds, step)`` for every training week (step ``0`` down) and steps ``1..horizon``."""
    history = cleaned.select(key, "ds").withColumn(
        "step", (F.datediff(F.col("ds"), F.lit(last_week)) / 7).cast("int")
    )
    future = (
        cleaned.select(key)
        .distinct()
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(config.horizon))))
        .withColumn("ds", F.date_add(F.lit(last_week), F.col("step") * 7))
    )
    return history.unionByName(future)


def predict(
    models: DataFrame,
    dates: DataFrame,
    bounds: DataFrame,
    holidays: DataFrame,
    key: str,
    config: ForecastConfig,
) -> DataFrame:
    """Evaluate each model on its dates with the given bounds.

    ``dates`` holds ``(key, ds, step)``; ``bounds`` holds ``(key, floor,
    cap)``, which may differ from the bounds the model was fitted with.
    Returns ``(key, ds, step, trend, yearly, holiday, yhat)``; ``yhat`` may
    leave ``[floor, cap]`` because only the trend is bounded.

    Rows of many series look small to the planner, since Parquet packs them
    well and exploded weeks aren't counted, so the join asks for a merge
    instead of letting the driver gather one side. So does the join of models and bounds.
    """
    params = models.drop("floor", "cap").join(bounds.select(key, "floor", "cap").hint("merge"), key)
    rows = flag_dates(dates.select(key, "ds", "step"), holidays).join(params.hint("merge"), key)
    t = time_index(F.col("ds"), F.col("t0"), F.col("t_span_days"))
    has_cp = "changepoints" in models.columns
    trend = trend_expr(
        t, F.col("floor"), F.col("cap"), F.col("k"), F.col("m"),
        F.col("changepoints") if has_cp else None, F.col("deltas") if has_cp else None,
    )
    return rows.select(
        key,
        "ds",
        F.col("step").cast("int").alias("step"),
        trend.alias("trend"),
        yearly_expr(F.col("fourier"), F.col("ds"), config).alias("yearly"),
        _holiday_sum(F.col("holiday_effects"), F.col("holidays")).alias("holiday"),
    ).withColumn("yhat", F.col("trend") + F.col("yearly") + F.col("holiday"))


def forecast_band(predicted: DataFrame, actuals: DataFrame, models: DataFrame, key: str,
                  z: float) -> DataFrame:
    """Actuals next to the forecast with ``yhat -/+ z sigma``.

    The band reflects observation noise only; it leaves out trend
    uncertainty, so it is too narrow far ahead.
    """
    sig = models.select(key, "sigma")
    return (
        predicted.join(actuals.select(key, "step", "y").hint("merge"), [key, "step"], "left")
        .join(sig, key)
        .select(
            key,
            "ds",
            "step",
            "y",
            "yhat",
            (F.col("yhat") - F.lit(z) * F.col("sigma")).alias("yhat_lower"),
            (F.col("yhat") + F.lit(z) * F.col("sigma")).alias("yhat_upper"),
        )
    )


# ---------------------------------------------------------------- MAP fit

MAP_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("n_obs", T.IntegerType()),
        T.StructField("t0", T.DateType()),
        T.StructField("t_span_days", T.IntegerType()),
        T.StructField("floor", T.DoubleType()),
        T.StructField("cap", T.DoubleType()),
        T.StructField("k", T.DoubleType()),
        T.StructField("m", T.DoubleType()),
        T.StructField("changepoints", T.ArrayType(T.DoubleType())),
        T.StructField("deltas", T.ArrayType(T.DoubleType())),
        T.StructField("fourier", T.ArrayType(T.DoubleType())),
        T.StructField("holiday_effects", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("sigma", T.DoubleType()),
        T.StructField("log_posterior", T.DoubleType()),
    ]
)


# series fitted per task: about 0.1 s each, so a task runs for tens of seconds
SERIES_PER_TASK = 200


def fit_partitions(cleaned: DataFrame, key: str) -> int:
    """Number of fit tasks: one per ``SERIES_PER_TASK`` series, at least the default parallelism.

    The series table is small in bytes but expensive in compute, so the
    size-based partition coalescing of adaptive execution would put every
    fit into one task; an explicit count keeps the fits spread out.
    """
    spark = cleaned.sparkSession
    n_series = cleaned.select(key).distinct().count()
    base = max(spark.sparkContext.defaultParallelism, 1)
    return max(base, -(-n_series // SERIES_PER_TASK))


def fit_map(cleaned: DataFrame, holidays: DataFrame, key: str, config: ForecastConfig,
            partitions: int | None = None) -> DataFrame:
    """Maximum a posteriori fit of the full model, one grouped NumPy solve per key.

    Each group holds one series (at most the training length in rows), so
    no group grows with the data. A series whose fit is not finite gets
    ``status = 'failed'`` instead of failing the job. ``cleaned`` should be
    materialised (it is counted to size the fit tasks).
    """
    from pyspark import cloudpickle

    from weekcast.operators import posterior

    # ship the solver with the task so Python workers need not import this package
    cloudpickle.register_pickle_by_value(posterior)
    fit_group = posterior.fit_group
    n = partitions or fit_partitions(cleaned, key)
    obs = flag_dates(cleaned.filter(F.col("y").isNotNull()).select(key, "ds", "y"), holidays)
    obs = obs.repartition(n, key)
    key_type = cleaned.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type)] + MAP_MODEL_SCHEMA.fields)
    settings = {
        "key": key,
        "fourier_order": config.fourier_order,
        "year_days": config.year_days,
        "n_changepoints": config.n_changepoints,
        "changepoint_range": config.changepoint_range,
        "prior_scale": config.prior_scale,
    }
    return obs.groupBy(key).applyInPandas(lambda pdf: fit_group(pdf, settings), schema)
