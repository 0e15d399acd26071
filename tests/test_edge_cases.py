"""Edge cases of the series, cleaning, scoring and request rules on small tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import tables
from weekcast.config import ForecastConfig
from weekcast.functions.columns import clean_label, parse_sku, round_percent
from weekcast.operators import cleaning, requests, scoring, series
from weekcast.operators.calendar import fiscal_window

TRAIN = (201627, 201826)


def _series(spark, sales_rows, skus=(1,)):
    cal = tables.calendar(spark)
    window = fiscal_window(cal, *TRAIN)
    return series.units_per_store(
        tables.sales(spark, sales_rows), tables.products(spark, skus), cal, window, "sku"
    )


def test_weekly_units_per_store_counts_each_store_once(spark):
    monday = tables.week_start(201630) + dt.timedelta(days=1)
    rows = [(1, monday, 1, 10.0), (1, monday, 1, 4.0), (1, monday, 2, 6.0)]
    out = _series(spark, rows).filter(F.col("ds") == tables.week_start(201630)).collect()[0]
    assert (out["units"], out["stores"], out["y"]) == (20.0, 2, 10.0)
    trunc = series.truncated_rate_y(F.lit(20.0), F.lit(2))
    assert spark.range(1).select(trunc.alias("y")).collect()[0]["y"] == 7.0


def test_gap_filled_weeks_are_zero(spark):
    monday = tables.week_start(201630) + dt.timedelta(days=1)
    out = _series(spark, [(1, monday, 1, 5.0)])
    assert out.count() == 104
    assert out.filter(F.col("y") == 0).count() == 103


def test_null_units_and_null_store(spark):
    monday = tables.week_start(201640) + dt.timedelta(days=1)
    rows = [(1, monday, None, 8.0), (1, monday, 3, None)]
    out = _series(spark, rows).filter(F.col("ds") == tables.week_start(201640)).collect()[0]
    # the null store adds units but no store; the null unit adds a store but no units
    assert (out["units"], out["stores"], out["y"]) == (8.0, 1, 8.0)


def _weekly(spark, values):
    start = tables.week_start(TRAIN[0])
    rows = [("k", start + dt.timedelta(weeks=i), float(v) if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, ds date, y double")


def test_eligibility_needs_26_positive_weeks(spark):
    passing = [1.0] * 26 + [0.0] * 78
    failing = [1.0] * 25 + [-1.0] * 79
    for values, expected in ((passing, 1), (failing, 0)):
        kept = cleaning.keep_eligible(cleaning.mask_zeros(_weekly(spark, values)), "key", 26)
        assert kept.select("key").distinct().count() == expected


def test_reconcile_years_pairs(spark):
    cases = [(10, 5, 10, 10), (5, 10, 10, 10), (10, 9, 10, 9), (11, 9, 11, 9), (None, 8, None, 8),
             (10, -2, 10, 10), (2, -10, -10, -10), (-10, -5, -10, -10), (4, -4, 4, 4)]
    values = [1.0] * 105
    for i, (a, b, _, _) in enumerate(cases):
        values[i], values[i + 52] = a, b
    values[104] = 99.0
    out = cleaning.reconcile_years(_weekly(spark, values), "key").orderBy("ds").collect()
    got = [r["y"] for r in out]
    for i, (_, _, ea, eb) in enumerate(cases):
        assert (got[i], got[i + 52]) == (ea, eb), cases[i]
    assert got[104] == 99.0
    again = cleaning.reconcile_years(cleaning.reconcile_years(_weekly(spark, values), "key"), "key")
    assert [r["y"] for r in again.orderBy("ds").collect()] == got


def test_trend_bounds_by_stage(spark):
    df = spark.createDataFrame([("a", 5.0), ("a", 10.0), ("b", -2.0), ("b", 10.0)], "key string, y double")
    out = {r["key"]: r for r in cleaning.trend_bounds(df, "key").collect()}
    a, b = out["a"], out["b"]
    assert (a["fit_floor"], a["fit_cap"], a["backtest_cap"], a["forecast_floor"]) == (4.0, 11.0, 12.0, 4.0)
    assert (b["fit_floor"], b["backtest_floor"], b["forecast_floor"]) == (0.0, 0.0, -1.6)


def test_percent_error_divides_by_forecast(spark):
    rows = [("k", 10.0, 8.0), ("k", 20.0, 25.0), ("k", 5.0, 0.0), ("k", 8.0, 8.0)]
    pairs = spark.createDataFrame(rows, "key string, yhat double, y double")
    out = scoring.percent_error(pairs, "key").collect()[0]
    assert (out["percent_error"], out["percent_error_actual"], out["n_weeks"]) == (36, 15, 4)
    # a zero forecast is skipped by the forecast measure only
    with_zero = spark.createDataFrame(rows + [("k", 0.0, 3.0)], "key string, yhat double, y double")
    out = scoring.percent_error(with_zero, "key").collect()[0]
    assert (out["percent_error"], out["n_weeks"]) == (36, 4)
    assert out["percent_error_actual"] == 36  # (0.25 + 0.2 + 0 + 1) / 4


def test_rounding_is_half_even(spark):
    row = spark.range(1).select(round_percent(F.lit(0.125)).alias("a"), round_percent(F.lit(0.135)).alias("b"))
    assert tuple(row.collect()[0]) == (12, 14)


def test_clean_label_keeps_trailing_space(spark):
    row = spark.range(1).select(clean_label(F.lit('Café 12" Pan (Red)!')).alias("l")).collect()[0]
    assert row["l"] == "Caf 12 Pan Red "


def test_parse_sku_forms(spark):
    cases = {"200000004": 200000004, " 200000017  ": 200000017, "200000006.0": 200000006, "007": 7,
             "2.00E+08": None, "N/A": None, "": None, "#REF!": None, "1.5": None, None: None,
             "99999999999999999999999": None}
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r["raw"]: r["sku"] for r in df.select("raw", parse_sku("raw").alias("sku")).collect()}
    assert got == cases


def test_backlog_keeps_order_repeats_and_limit(spark):
    reqs = spark.createDataFrame(
        [(i + 1, "b", i + 1, str(s), dt.datetime(2019, 1, 1)) for i, s in enumerate([3, 1, 2, 3, 4])],
        "request_id bigint, batch_name string, line_no int, sku_raw string, submitted_at timestamp",
    )
    prods = tables.products(spark, [1, 2, 3, 4])
    parsed = requests.parse_requests(reqs, prods, batch_limit=3)
    assert sorted(r["sku"] for r in requests.requested_keys(parsed).collect()) == [1, 2, 3]
    forecast = spark.createDataFrame([(1,), (2,)], "sku bigint")  # key 3 is too sparse to forecast
    backlog = requests.backlog_lines(parsed, forecast).orderBy("request_id").collect()
    assert [r["sku"] for r in backlog] == [3, 3, 4]


def test_report_steps_follow_horizon(spark):
    from weekcast.operators.report import pivot_weeks

    config = ForecastConfig()
    steps = spark.range(1, 79).select(F.lit(1).alias("key"), F.col("id").cast("int").alias("step"),
                                      F.col("id").cast("double").alias("yhat"))
    row = pivot_weeks(steps, "key", config).collect()[0]
    assert (row["1"], row["52"]) == (27.0, 78.0)


def test_block_positions_equal_row_numbers(spark):
    from pyspark.sql import Window

    from weekcast.operators.ranking import position_in_group

    # one hot group holding most rows, line numbers with gaps and a tie
    rows = [("hot", n, n) for n in range(1, 200, 2)] + [("hot", 7, 1000), ("cold", 5, 2000), ("cold", 1, 2001)]
    df = spark.createDataFrame(rows, "g string, line int, id long")
    got = position_in_group(df, ["g"], "line", "id", block=8)
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("line", "id")))
    joined = got.join(want, ["g", "line", "id"])
    assert joined.count() == len(rows)
    assert joined.filter(F.col("position") != F.col("want")).count() == 0


def test_scale_settings_grow_with_input():
    from weekcast.session import scale_settings

    small = scale_settings(10 * 2**30, 64)
    large = scale_settings(100 * 2**40, 8000)
    assert int(large["spark.sql.adaptive.coalescePartitions.initialPartitionNum"]) == 100 * 2**40 // (256 * 2**20)
    assert int(small["spark.sql.adaptive.coalescePartitions.initialPartitionNum"]) == 192
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
