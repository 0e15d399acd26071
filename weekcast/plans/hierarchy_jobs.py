"""Coherent forecasts across the product hierarchy.

Series are forecast independently at SKU, class and department level, in units
per selling store. These don't add up, since every series divides by its own number
of stores, so forecasts are first turned into units with the number of stores that each
series is expected to sell in. Reconciliation then is top-down by forecast proportions: the
department's units are kept, each class gets its share of them by the classes' positive
forecasts, and each SKU its share of its class's. A parent without a forecast of its own (too little
history) is the sum of its children instead. The result is turned back into units per store.
Every step is a grouped sum and a join on the parent key, so no step pulls a
whole level into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.config import DEFAULT
from weekcast.operators import series
from weekcast.operators.report import week_columns
from weekcast.plans.forecast import ForecastRun
from weekcast.session import checkpointed
from weekcast.sources.tables import load_tables


def long_report(wide: DataFrame, key: str, weeks: list[str]) -> DataFrame:
    """``(key, report_week, yhat)`` from a report with week columns."""
    pairs = F.array(*[F.struct(F.lit(int(w)).alias("report_week"), F.col(w).alias("yhat")) for w in weeks])
    return wide.select(F.col(key).cast("bigint").alias("key"), F.explode(pairs).alias("p")).select(
        "key", "p.report_week", "p.yhat"
    )


def split_down(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Share each parent's reconciled forecast among its children by their positive forecasts.

    ``children``: ``(key, parent, report_week, base)``; ``parents``:
    ``(parent, report_week, reconciled)``. Children of a parent without a
    forecast keep their own. The shares come from a grouped sum joined back,
    so a parent with very many children never needs them in one task.
    """
    positive = F.greatest(F.col("base"), F.lit(0.0))
    totals = children.groupBy("parent", "report_week").agg(
        F.sum(positive).alias("_pos_total"), F.count(F.lit(1)).alias("_n")
    )
    share = F.when(F.col("_pos_total") > 0, positive / F.col("_pos_total")).otherwise(F.lit(1.0) / F.col("_n"))
    joined = (
        children.join(totals, ["parent", "report_week"])
        .withColumn("_share", share)
        .join(parents.select("parent", "report_week", F.col("reconciled").alias("_parent")),
              ["parent", "report_week"], "left")
    )
    return joined.select(
        "key", "parent", "report_week", "base",
        F.coalesce(F.col("_share") * F.col("_parent"), F.col("base")).alias("reconciled"),
    )


def expected_stores(totals: DataFrame, key: str, recent_from) -> DataFrame:
    """``(key, stores)``: the store count that turns units per store into units.

    ``totals`` has ``(key, week_begin, units, stores)``. Weeks from ``recent_from`` on decide; a key that sold
    nothing since then takes all weeks. Units over summed units per store makes the two measures agree on
    the total of these weeks.
    """
    sold = totals.where((F.col("units") > 0) & (F.col("stores") > 0))
    recent, rate = F.col("week_begin") >= F.lit(recent_from), F.col("units") / F.col("stores")
    ratio = lambda within: F.try_divide(F.sum(F.when(within, F.col("units"))), F.sum(F.when(within, rate)))
    return sold.groupBy(F.col(key).cast("bigint").alias("key")).agg(F.coalesce(ratio(recent), ratio(F.lit(True))).alias("stores"))


def with_parents(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Parents' forecasts, and the sum of the children for parents that have none.

    Both have ``(key, report_week, base)``, children also ``parent``. Returns ``(key, report_week, base)``.
    """
    sums = children.groupBy(F.col("parent").alias("key"), "report_week").agg(F.sum("base").alias("_sum"))
    return parents.select("key", "report_week", "base").join(sums, ["key", "report_week"], "full").select(
        "key", "report_week", F.coalesce("base", "_sum").alias("base")
    )


def reconcile(skus: DataFrame, classes: DataFrame, depts: DataFrame, class_parent: DataFrame) -> DataFrame:
    """Units that add up: ``(level, key, parent, report_week, base, reconciled)``.

    ``skus`` has ``(key, parent, report_week, base)`` in units, ``classes`` and ``depts`` ``(key, report_week, base)``, and
    ``class_parent`` the department of each class. Forecasts that add up already stay as they are.
    """
    classes = with_parents(skus, classes).join(class_parent, "key")
    depts = with_parents(classes, depts).select(
        "key", F.lit(None).cast("bigint").alias("parent"), "report_week", "base", F.col("base").alias("reconciled")
    )
    as_parents = lambda level: level.select(F.col("key").alias("parent"), "report_week", "reconciled")
    class_rec = split_down(classes, as_parents(depts))
    sku_rec = split_down(skus, as_parents(class_rec))
    named = [rows.withColumn("level", F.lit(level)) for level, rows in (("dept", depts), ("class", class_rec), ("sku", sku_rec))]
    return named[0].unionByName(named[1]).unionByName(named[2])


def hierarchical_forecast_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU, class and department report-week forecasts made to add up down the hierarchy.

    Returns ``(level, key, parent, report_week, stores, base_units, reconciled_units, reconciled)``: units before and
    after, which add up, and the reconciled units per store, which needn't.
    """
    tables = load_tables(spark, tables_dir)
    weeks = week_columns(DEFAULT)
    run = ForecastRun(tables, DEFAULT)
    # one scan of the feed, reduced to item-week-store cells, serves all three levels
    cells = run.model_cells()
    train = run.train_window
    recent_from = train.weeks[-DEFAULT.period:][0][0]
    units, stores = {}, []
    for level, key in (("sku", "sku"), ("class", "class_code"), ("dept", "dept_code")):
        rep, _ = ForecastRun(tables, DEFAULT, level, cells=cells).report(None, "map", label_col="label")
        totals = series.key_week_totals(cells.where(F.col("week_begin") <= F.lit(train.last_week)), tables.products, key)
        factor = checkpointed(expected_stores(totals, key, recent_from), "expected_stores")
        stores.append(factor.withColumn("level", F.lit(level)))
        units[level] = checkpointed(
            long_report(rep, key, weeks).join(factor, "key").select("key", "report_week", (F.col("yhat") * F.col("stores")).alias("base")), "unit_forecasts"
        )
    products = tables.products
    sku_parent = products.groupBy(F.col("sku").alias("key")).agg(F.min("class_code").cast("bigint").alias("parent"))
    class_parent = products.groupBy(F.col("class_code").cast("bigint").alias("key")).agg(F.min("dept_code").cast("bigint").alias("parent"))
    coherent = reconcile(units["sku"].join(sku_parent, "key"), units["class"], units["dept"], class_parent)
    return coherent.join(stores[0].unionByName(stores[1]).unionByName(stores[2]), ["level", "key"], "left").select(
        "level", "key", "parent", F.col("report_week").cast("int"), "stores", F.col("base").alias("base_units"),
        F.col("reconciled").alias("reconciled_units"), F.try_divide("reconciled", "stores").alias("reconciled"),
    )
