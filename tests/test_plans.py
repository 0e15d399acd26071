"""Plan shape: pruned scans, no cross products, no unpartitioned windows, Python only in the fit."""

from __future__ import annotations

import re

import pytest

from weekcast.plans import analytics_jobs, model_jobs, request_jobs, series_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _bracket_groups(text: str) -> list[str]:
    groups, depth, start = [], 0, None
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start + 1 : i])
    return groups


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators printed without a partition list (empty lists are not printed)."""
    found = []
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        groups = _bracket_groups(line[line.index("Window [") + len("Window ") :])
        if len(groups) == 1 or (len(groups) == 2 and re.search(r" (ASC|DESC)", groups[1])):
            found.append(line.strip())
    return found

JOBS = [
    (series_jobs, "weekly_units_per_store"),
    (series_jobs, "training_series_build"),
    (series_jobs, "reconcile_years"),
    (request_jobs, "backlog_reasons"),
    (request_jobs, "resume_after_stop"),
    (analytics_jobs, "hierarchy_rollup_units"),
    (analytics_jobs, "top_skus_by_class"),
    (analytics_jobs, "sales_feed_quality_report"),
    (analytics_jobs, "late_row_restatement"),
    (analytics_jobs, "approx_distinct_stores_by_sku"),
    (model_jobs, "predict_closed_form"),
    (model_jobs, "backtest_closed_form"),
]


@pytest.mark.parametrize("module,name", JOBS)
def test_plan_shape(spark, small_dir, module, name):
    plan = _plan(getattr(module, name)(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert not unpartitioned_windows(plan)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(series_jobs.weekly_units_per_store(spark, small_dir))
    scan = [line for line in plan.splitlines() if "store_sales" in line][0]
    assert "GreaterThanOrEqual(date_key," in scan and "LessThanOrEqual(date_key," in scan
    assert "loaded_at" not in scan.split("ReadSchema:")[1]


def test_driver_gathers_no_parameters_of_series(spark, small_dir):
    from weekcast.config import DEFAULT
    from weekcast.operators import model
    from weekcast.plans.forecast import ForecastRun
    from weekcast.session import checkpointed
    from weekcast.sources.tables import load_tables

    run = ForecastRun(load_tables(spark, small_dir), DEFAULT)
    cleaned = checkpointed(run.training())
    fit = _plan(model.fit_closed_form(cleaned, run.tables.holidays, "sku", DEFAULT))
    for plan in (fit, _plan(model_jobs.predict_closed_form(spark, small_dir))):
        assert "SortMergeJoin [sku" in plan and "BroadcastHashJoin [sku" not in plan


@pytest.fixture
def narrow_partitions(spark, monkeypatch):
    """One shuffle partition to begin with, and one more for every 50 rows."""
    from weekcast import session

    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 50)
    yield lambda: int(spark.conf.get(name))
    spark.conf.set(name, before)


def test_shuffles_grow_with_the_feed(spark, small_dir, narrow_partitions):
    from weekcast.sources.tables import load_tables

    rows = load_tables(spark, small_dir).sales.count()
    assert narrow_partitions() == -(-rows // 50)


def test_shuffles_grow_with_a_batch_and_what_is_stored(spark, tmp_path, narrow_partitions):
    from weekcast.streaming.feed import DedupSink

    sink = DedupSink(str(tmp_path / "rows"))
    batch = spark.range(200).selectExpr("20180101 AS date_key", "id AS item_key", "1L AS store", "1D AS units", "timestamp'2018-01-02' AS loaded_at")
    sink(batch.unionByName(batch), 0)
    assert narrow_partitions() == 8
    sink(batch, 1)
    assert narrow_partitions() == 8
    sink(batch.unionByName(batch), 2)
    assert narrow_partitions() == 12
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 200


def test_only_the_fit_runs_python(spark, small_dir):
    from weekcast.config import DEFAULT
    from weekcast.operators import model
    from weekcast.plans.forecast import ForecastRun
    from weekcast.session import checkpointed
    from weekcast.sources.tables import load_tables

    run = ForecastRun(load_tables(spark, small_dir), DEFAULT)
    cleaned = checkpointed(run.training())
    plan = _plan(model.fit_map(cleaned, run.tables.holidays, "sku", DEFAULT))
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_window_check_finds_unpartitioned_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    base = spark.range(10).withColumn("g", F.col("id") % 2)
    bad = [Window.orderBy("id"), Window.partitionBy()]
    good = [Window.partitionBy("g").orderBy("id"), Window.partitionBy("g")]
    for w in bad:
        assert unpartitioned_windows(_plan(base.withColumn("r", F.count("id").over(w))))
    for w in good:
        assert not unpartitioned_windows(_plan(base.withColumn("r", F.count("id").over(w))))
