"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_result
from weekcast.plans import analytics_jobs, model_jobs, request_jobs, series_jobs, store_jobs
from weekcast.plans.reference_sql import reference_sql

MODULES = (series_jobs, request_jobs, model_jobs, analytics_jobs, store_jobs)
# jobs that read a streamed or sliced feed need that feed to be landed first
NOT_HERE = {"incremental_weekly_upsert", "streaming_weekly_units", "streaming_on_time_weekly_units",
            "streaming_feed_dedup"}


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(set(reference_sql()) - NOT_HERE))
def test_job_matches_reference_sql(spark, small_dir, name):
    result = _job(name)(spark, small_dir)
    expected = duckdb_result(small_dir, reference_sql()[name])
    assert diff(result, expected) is None, diff(result, expected)


@pytest.mark.parametrize("name", ["weekly_units_per_store", "backlog_reasons", "sales_feed_quality_report",
                                  "duplicate_feed_rows", "hierarchy_rollup_units", "trend_bounds"])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    result = _job(name)(spark, odd)
    expected = duckdb_result(odd, reference_sql()[name])
    assert diff(result, expected) is None, diff(result, expected)


def test_closed_form_fit_scalars_match_reference_sql(spark, small_dir):
    from weekcast.plans.reference_sql import FIT_MODELS_CLOSED_FORM_SCALARS

    fitted = model_jobs.fit_models_closed_form(spark, small_dir).drop("fourier", "holiday_effects")
    expected = duckdb_result(small_dir, FIT_MODELS_CLOSED_FORM_SCALARS)
    assert diff(fitted, expected) is None, diff(fitted, expected)
