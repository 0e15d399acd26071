"""Reconciled forecasts add up down the product hierarchy."""

from __future__ import annotations

from pyspark.sql import functions as F

from weekcast.plans.hierarchy_jobs import hierarchical_forecast_reconciliation, reconcile, split_down


def test_children_sum_to_parent(spark, small_dir):
    rec = hierarchical_forecast_reconciliation(spark, small_dir).cache()
    for child, parent in (("class", "dept"), ("sku", "class")):
        kids = rec.filter(F.col("level") == child).groupBy("parent", "report_week").agg(
            F.sum("reconciled_units").alias("kids")
        )
        par = rec.filter(F.col("level") == parent).select(
            F.col("key").alias("parent"), "report_week", F.col("reconciled_units").alias("total")
        )
        bad = kids.join(par, ["parent", "report_week"]).filter(
            F.abs(F.col("kids") - F.col("total")) > 1e-9 * (F.abs(F.col("total")) + 1)
        )
        assert bad.count() == 0, child
    assert rec.filter(F.col("reconciled").isNull()).count() == 0


def test_split_down_with_negative_and_missing_parents(spark):
    children = spark.createDataFrame(
        [(1, 10, 1, 2.0), (2, 10, 1, -1.0), (3, 10, 1, 6.0), (4, 20, 1, -3.0), (5, 20, 1, -1.0), (6, 30, 1, 4.0)],
        "key bigint, parent bigint, report_week int, base double",
    )
    parents = spark.createDataFrame([(10, 1, 16.0), (20, 1, 10.0)], "parent bigint, report_week int, reconciled double")
    out = {r["key"]: r["reconciled"] for r in split_down(children, parents).collect()}
    # positive shares of 16; no positive child: equal shares of 10; no parent forecast: own base
    assert out == {1: 4.0, 2: 0.0, 3: 12.0, 4: 5.0, 5: 5.0, 6: 4.0}


def test_shared_cells_give_the_same_series(spark, small_dir):
    from weekcast.config import DEFAULT
    from weekcast.plans.forecast import ForecastRun
    from weekcast.sources.tables import load_tables

    tables = load_tables(spark, small_dir)
    cells = ForecastRun(tables, DEFAULT).model_cells()
    for level in ("sku", "class", "dept"):
        alone = ForecastRun(tables, DEFAULT, level).prepared()
        shared = ForecastRun(tables, DEFAULT, level, cells=cells).prepared()
        for a, b in zip(alone, shared):
            assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_forecasts_that_add_up_stay_and_missing_parents_are_sums(spark):
    own = "key bigint, report_week int, base double"
    skus = spark.createDataFrame(
        [(1, 10, 1, 4.0), (2, 10, 1, 6.0), (3, 20, 1, 5.0), (4, 30, 1, 7.0)], "key bigint, parent bigint, report_week int, base double"
    )
    classes = spark.createDataFrame([(10, 1, 10.0), (20, 1, 5.0)], own)  # class 30 and department 200 have no forecast
    depts = spark.createDataFrame([(100, 1, 15.0)], own)
    class_parent = spark.createDataFrame([(10, 100), (20, 100), (30, 200)], "key bigint, parent bigint")
    rows = reconcile(skus, classes, depts, class_parent).collect()
    found = {(r["level"], r["key"]): r["reconciled"] for r in rows}
    assert found == {
        ("sku", 1): 4.0, ("sku", 2): 6.0, ("sku", 3): 5.0, ("sku", 4): 7.0,
        ("class", 10): 10.0, ("class", 20): 5.0, ("class", 30): 7.0, ("dept", 100): 15.0, ("dept", 200): 7.0,
    }
