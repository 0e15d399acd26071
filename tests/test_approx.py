"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from compare import duckdb_result
from weekcast.plans import analytics_jobs
from weekcast.plans.reference_sql import FACTS, TRAIN_SERIES, _with


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_stores_within_five_percent(spark, tables_dir):
    got = {(r["sku"], r["fiscal_year"]): r["stores_est"]
           for r in analytics_jobs.approx_distinct_stores_by_sku(spark, tables_dir).collect()}
    exact = duckdb_result(tables_dir, _with(FACTS) + "SELECT sku, fiscal_year, count(DISTINCT store) AS n FROM facts GROUP BY ALL")
    assert len(got) == len(exact)
    for sku, year, n in exact.itertuples(index=False):
        est = got[(sku, year)]
        if n < 20:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


def test_distinct_skus_within_five_percent(spark, tables_dir):
    got = {r["fiscal_week"]: r["skus_est"] for r in analytics_jobs.approx_distinct_skus_per_week(spark, tables_dir).collect()}
    exact = duckdb_result(tables_dir, _with(FACTS) + "SELECT fiscal_week, count(DISTINCT sku) AS n FROM facts GROUP BY ALL")
    assert len(got) == len(exact)
    for week, n in exact.itertuples(index=False):
        assert abs(got[week] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, tables_dir):
    got = {r["dept_code"]: r for r in analytics_jobs.approx_weekly_units_quantiles(spark, tables_dir).collect()}
    values = duckdb_result(tables_dir, _with(FACTS, TRAIN_SERIES) + """,
dept AS (SELECT sku, min(dept_code) AS dept_code FROM products GROUP BY sku)
SELECT d.dept_code, s.y FROM series s JOIN dept d ON d.sku = s.key""")
    for dept, group in values.groupby("dept_code"):
        ys = sorted(group["y"])
        n = len(ys)
        assert got[dept]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            est = got[dept][col]
            lo = sum(1 for v in ys if v < est) + 1
            hi = sum(1 for v in ys if v <= est)
            # some rank the estimate holds lies within 1 percent of n of the exact rank
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (dept, col)


def test_heavy_items_listed_with_close_shares(spark, tables_dir):
    got = {r["item_key"]: r["share_est"] for r in analytics_jobs.approx_heavy_items(spark, tables_dir).collect()}
    exact = duckdb_result(tables_dir, """
SELECT item_key, 100.0 * count(*) / (SELECT count(*) FROM store_sales) AS share
FROM store_sales GROUP BY item_key""")
    for item, share in exact.itertuples(index=False):
        if share >= 1.0:
            assert item in got
        if share < 0.9:
            assert item not in got
        if item in got:
            assert abs(got[item] - share) <= 0.1
