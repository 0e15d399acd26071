"""Store-level jobs and settings chosen on past periods, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import tables as small
from weekcast.operators.analytics import event_lift
from weekcast.operators.calendar import fiscal_window
from weekcast.plans.analytics_jobs import load_sales_feed
from weekcast.plans.hierarchy_jobs import expected_stores
from weekcast.plans.store_jobs import allocate, store_allocation_plan


def test_allocation_follows_open_stores(spark):
    window = fiscal_window(small.calendar(spark), 201901, 201902)
    second = window.weeks[1][0]
    forecasts = spark.createDataFrame([(1, 4.0, [10.0, -1.0])], "sku bigint, sellers double, weeks array<double>")
    base = spark.createDataFrame([(1, 7, 30.0), (1, 8, 10.0), (1, 9, 0.0)], "sku bigint, store bigint, units double")
    stores = spark.createDataFrame([(8, None, second)], "store bigint, opened_on date, closed_on date")
    rows = {(r["store"], r["ds"]): (r["share"], r["units"]) for r in allocate(forecasts, base, stores, window).collect()}
    first = window.weeks[0][0]
    assert rows == {(7, first): (0.75, 30.0), (8, first): (0.25, 10.0), (7, second): (1.0, 0.0)}


def test_plan_shares_add_up(spark, small_dir):
    plan = store_allocation_plan(spark, small_dir)
    totals = plan.groupBy("sku", "ds").agg(F.sum("share").alias("share"), F.count_distinct("store").alias("n"), F.count("*").alias("rows"))
    assert totals.count() > 0
    assert totals.where((F.abs(F.col("share") - 1) > 1e-9) | (F.col("n") != F.col("rows"))).count() == 0


def test_expected_stores_keeps_total_units(spark):
    day = dt.date(2018, 1, 7)
    rows = [(1, day, 30.0, 3), (1, day + dt.timedelta(7), 40.0, 8), (2, day - dt.timedelta(70), 9.0, 3)]
    totals = spark.createDataFrame(rows, "sku bigint, week_begin date, units double, stores bigint")
    found = {r["key"]: r["stores"] for r in expected_stores(totals, "sku", day).collect()}
    assert found[1] * (10 + 5) == pytest.approx(70)
    assert found[2] == 3


def test_no_lift_where_other_weeks_sold_nothing(spark):
    weeks = [dt.date(2018, 1, 7) + dt.timedelta(7 * i) for i in range(3)]
    units = spark.createDataFrame([(1, weeks[0], 0.1), (1, weeks[1], 0.0), (1, weeks[2], 0.2)], "dept_code int, week_begin date, units double")
    names = spark.createDataFrame([("Fair", w, w != weeks[1]) for w in weeks], "holiday string, week_begin date, event boolean")
    assert [tuple(r) for r in event_lift(units, names, "dept_code").collect()] == [(1, "Fair", 2, None)]


def test_feed_without_good_rows_and_with_identical_rows(spark, scratch_dir):
    small.calendar(spark).write.parquet(f"{scratch_dir}/fiscal_days.parquet")
    small.products(spark, [1]).write.parquet(f"{scratch_dir}/products.parquet")
    day = dt.date(2018, 1, 8)
    bad = small.sales(spark, [(2, day, 5, 1.0), (1, day, None, 1.0), (1, day, None, None)])
    bad.write.parquet(f"{scratch_dir}/store_sales.parquet")
    assert load_sales_feed(spark, scratch_dir, f"{scratch_dir}/out").count() == 0
    reasons = {r["reason"]: r["rows"] for r in spark.read.parquet(f"{scratch_dir}/out/reason_counts").collect()}
    assert reasons == {"unknown_item": 1, "null_store": 1, "null_units": 1}

    same = f"{scratch_dir}/same"
    small.calendar(spark).write.parquet(f"{same}/fiscal_days.parquet")
    small.products(spark, [1]).write.parquet(f"{same}/products.parquet")
    small.sales(spark, [(1, day, 5, 1.0)]).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(20_000)))).drop("_copy").write.parquet(
        f"{same}/store_sales.parquet"
    )
    assert load_sales_feed(spark, same, f"{same}/out").count() == 20_000
    parts = [name for _, _, names in os.walk(f"{same}/out/good") for name in names if name.endswith(".parquet")]
    assert len(parts) > 1  # copies of one row are spread over tasks
