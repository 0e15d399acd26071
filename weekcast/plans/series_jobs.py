"""Jobs that build and inspect weekly series, one function per published table.

Each job takes a Spark session and the folder holding the Parquet tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.config import DEFAULT
from weekcast.functions.columns import clean_label
from weekcast.operators import calendar as cal
from weekcast.operators import cleaning, series
from weekcast.plans.forecast import ForecastRun
from weekcast.sources.tables import load_tables


def _run(spark: SparkSession, tables_dir: str, level: str = "sku") -> ForecastRun:
    return ForecastRun(load_tables(spark, tables_dir), DEFAULT, level)


def weekly_units_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units per selling store of every SKU over the training weeks, gap-filled."""
    run = _run(spark, tables_dir)
    return run.training_raw().select("sku", "ds", "fiscal_week", "units", "stores", "y")


def weekly_units_truncated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As weekly units per store, with the daily rate truncated toward zero before scaling to a week."""
    run = _run(spark, tables_dir)
    raw = run.training_raw()
    return raw.select(
        "sku", "ds", "fiscal_week", "units", "stores",
        series.truncated_rate_y(F.col("units"), F.col("stores")).alias("y"),
    )


def store_rate_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units per selling store for every SKU and week with a fact, over the whole calendar."""
    t = load_tables(spark, tables_dir)
    totals = series.weekly_totals(t.sales, t.products, t.calendar, "sku")
    return totals.select(
        "sku",
        "week_begin",
        "units",
        "stores",
        F.try_divide(F.col("units"), F.col("stores") * F.lit(7.0)).alias("rate"),
    )


def holdout_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units per store of every SKU over the holdout weeks, zeros kept."""
    run = _run(spark, tables_dir)
    return run.holdout_actuals().select("sku", "ds", "week_no", "units", "stores", "y")


def _level_series(spark: SparkSession, tables_dir: str, level: str) -> DataFrame:
    run = _run(spark, tables_dir, level)
    labels = series.level_labels(run.tables.products, level)
    return run.training_raw().join(labels, run.key, "left").select(
        run.key, "label", "ds", "units", "stores", "y"
    )


def class_level_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units per selling store of every product class over the training weeks."""
    return _level_series(spark, tables_dir, "class")


def dept_level_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units per selling store of every department over the training weeks."""
    return _level_series(spark, tables_dir, "dept")


def history_sufficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each SKU has enough positive training weeks, with the counts that decide it."""
    run = _run(spark, tables_dir)
    return run.history().select(
        "sku", "n_positive", "n_negative", "n_zero",
        (F.col("n_positive") >= run.config.min_positive_weeks).alias("eligible"),
        "first_sale", "last_sale",
    )


def eligibility_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many SKUs qualify under minimum-history thresholds around the default."""
    run = _run(spark, tables_dir)
    thresholds = [13, 26, 52, 78, 98, 104]
    counts = run.history().select("n_positive")
    agg = counts.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.col("n_positive") >= th).alias(f"_n{th}") for th in thresholds],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(th).alias("min_weeks"), F.col(f"_n{th}").alias("skus")) for th in thresholds])
    )
    return agg.select("_all", stacked.alias("r")).select(
        F.col("r.min_weeks").cast("int").alias("min_weeks"),
        F.col("r.skus").cast("bigint").alias("skus"),
        F.try_divide(F.col("r.skus").cast("double"), F.col("_all").cast("double")).alias("share"),
    )


def reconcile_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every SKU's training weeks with zeros masked, before and after year reconciliation."""
    run = _run(spark, tables_dir)
    masked = cleaning.mask_zeros(run.training_raw().select("sku", "ds", "y"))
    out = cleaning.reconcile_years(
        masked.withColumn("y_before", F.col("y")), "sku", run.config.period, run.config.reconcile_threshold
    )
    return out.select("sku", "ds", "y_before", "y")


def trend_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend floor and cap of each forecasting stage for every eligible SKU."""
    run = _run(spark, tables_dir)
    return run.bounds(run.training())


def training_series_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned training series of every requested SKU that passes the minimum-history rule."""
    run = _run(spark, tables_dir)
    return run.training(run.requested_keys()).select("sku", "ds", "fiscal_week", "y")


def level_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's series key and display name at the SKU, class and department levels."""
    products = load_tables(spark, tables_dir).products
    parts = [
        products.select(
            "item_key",
            F.lit(level).alias("level"),
            F.col(key).cast("bigint").alias("key"),
            F.col(name).alias("label"),
        )
        for level, (key, name) in series.LEVELS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sku_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean display label per SKU, and how many distinct descriptions its items carry."""
    products = load_tables(spark, tables_dir).products
    return products.groupBy("sku").agg(
        F.count_distinct("sku_description").alias("n_names"),
        clean_label(F.min("sku_description")).alias("label"),
    )


def weekly_units_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per SKU with its 52 weekly units-per-store values of fiscal 2018 as columns."""
    t = load_tables(spark, tables_dir)
    window = cal.fiscal_window(t.calendar, 201801, 201852)
    raw = series.units_per_store(t.sales, t.products, t.calendar, window, "sku")
    weeks = list(range(1, 53))
    return (
        raw.withColumn("w", (F.col("fiscal_week") % 100).cast("int"))
        .groupBy("sku")
        .pivot("w", weeks)
        .agg(F.max("y"))
        .select("sku", *[F.coalesce(F.col(str(w)), F.lit(0.0)).alias(str(w)) for w in weeks])
    )


def forecast_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fiscal week labelled with its forecasting window and position."""
    return cal.forecast_calendar(load_tables(spark, tables_dir).calendar, DEFAULT)


def future_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 78 weekly steps after training of every forecastable SKU, with their roles."""
    run = _run(spark, tables_dir)
    keys = run.training().select("sku").distinct()
    return cal.future_dates(keys, "sku", run.last_train_week, run.config)
