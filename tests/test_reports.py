"""Report and backlog files, resume and merge."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from weekcast.operators import report, requests
from weekcast.plans import model_jobs, request_jobs
from weekcast.sources import reports as files

WEEKS = [str(i) for i in range(1, 53)]


def _report(spark, rows):
    schema = "sku bigint, sku_description string, percent_error bigint, " + ", ".join(f"`{w}` double" for w in WEEKS)
    return spark.createDataFrame([(s, d, e, *[float(i) for i in range(52)]) for s, d, e in rows], schema)


def test_report_csv_round_trip_keeps_spaces_and_quotes(spark, scratch_dir):
    # descriptions made up for the test: spaces, quotes, commas and an inch mark
    rows = [(1, " Caf 12 Pan Red ", 36), (2, 'Say "hi", please', None), (3, "", 0)]
    path = os.path.join(scratch_dir, files.REPORT_FILE.format(level="SKU"))
    files.write_report(_report(spark, rows), path)
    header = open(sorted(glob.glob(os.path.join(path, "part-*.csv")))[0], encoding="utf-8").readline().strip()
    assert header.startswith("SKU,SKUDescription,Percent Error(MAPE),1,2,3")
    back = files.read_report(spark, path).orderBy("SKU").collect()
    assert [r["SKUDescription"] for r in back][:2] == [" Caf 12 Pan Red ", 'Say "hi", please']
    assert [r["Percent Error(MAPE)"] for r in back] == [36, None, 0]
    assert sorted(r["sku"] for r in files.read_finished_keys(spark, path).collect()) == [1, 2, 3]


def test_backlog_file_is_pipe_separated_in_request_order(spark, scratch_dir):
    backlog = spark.createDataFrame(
        [(5, "b", 5, None, "N/A"), (1, "b", 1, 3, "3"), (3, "b", 3, 3, " 3 ")],
        "request_id bigint, batch_name string, line_no int, sku bigint, sku_raw string",
    )
    path = os.path.join(scratch_dir, files.BACKLOG_FILE)
    files.write_backlog(backlog, path)
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        lines += open(part, encoding="utf-8").read().splitlines()[1:]
    assert [line.split("|")[0] for line in lines] == ["1", "3", "5"]


def test_append_report_keeps_earlier_rows(spark):
    old = _report(spark, [(1, "old one", 10), (2, "old two", 20)])
    new = _report(spark, [(2, "new two", 5), (3, "new three", 7)]).drop("51", "52")
    merged = report.append_report(old, new, "sku").orderBy("sku").collect()
    assert [(r["sku"], r["sku_description"]) for r in merged] == [(1, "old one"), (2, "old two"), (3, "new three")]
    assert merged[2]["52"] is None


def test_annual_report_and_backlog_split_the_requests(spark, small_dir, scratch_dir):
    out = model_jobs.annual_forecast_report(spark, small_dir, output_dir=scratch_dir)
    report_skus = {r["sku"] for r in out.select("sku").collect()}
    assert out.count() == len(report_skus)
    run = model_jobs._run(spark, small_dir)
    parsed = run.parsed_requests
    backlog = requests.backlog_lines(parsed, out.select("sku"))
    done = parsed.join(backlog.select("request_id"), "request_id", "left_anti")
    # every line is either forecast (inside the limit, SKU reported) or in the backlog
    assert done.filter(~F.col("in_batch_limit") | ~F.col("sku").isin(list(report_skus))).count() == 0
    assert backlog.count() + done.count() == parsed.count()
    assert os.path.isdir(os.path.join(scratch_dir, "SalesUnits_forecast_result_by_SKU.csv"))
    assert os.path.isdir(os.path.join(scratch_dir, "tobeforecastedlist.csv"))
    nulls = out.select([F.count_if(F.col(w).isNull()).alias(w) for w in WEEKS]).collect()[0]
    assert sum(nulls) == 0


def test_resume_lines_exclude_finished_skus(spark, small_dir):
    left = request_jobs.resume_after_stop(spark, small_dir)
    finished = {r["sku"] for r in spark.read.parquet(f"{small_dir}/previous_report.parquet").select("sku").collect()}
    assert left.filter(F.col("sku").isin(list(finished))).count() == 0
    positions = left.groupBy("batch_name").agg(F.max("position").alias("p"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r["p"] == r["n"] for r in positions)


def test_request_file_keeps_order_repeats_and_raw_text(spark, scratch_dir):
    from weekcast.operators.requests import parse_requests
    from weekcast.sources.external import read_request_file

    path = os.path.join(scratch_dir, "requests.csv")
    # an uploaded list made up for the test, with padding, a spreadsheet float and junk
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("SKU\n200000004\n 200000017  \n200000004\n200000006.0\nN/A\n\n")
    reqs = read_request_file(spark, path, batch_name="upload-1")
    rows = reqs.orderBy("request_id").collect()
    assert [r["line_no"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r["sku_raw"] for r in rows][:5] == ["200000004", " 200000017  ", "200000004", "200000006.0", "N/A"]
    products = spark.createDataFrame([(1, 200000004), (2, 200000017)], "item_key bigint, sku bigint")
    parsed = parse_requests(reqs, products, batch_limit=500).orderBy("request_id").collect()
    assert [r["status"] for r in parsed][:5] == ["ok", "ok", "ok", "unknown", "invalid"]
    assert [r["repeat"] for r in parsed][:3] == [False, False, True]


def test_report_passes_through_extra_attributes(spark, small_dir):
    from pyspark.sql import functions as F

    from weekcast.config import DEFAULT
    from weekcast.plans.forecast import ForecastRun
    from weekcast.sources.tables import load_tables

    run = ForecastRun(load_tables(spark, small_dir), DEFAULT)
    vendors = run.tables.products.groupBy("sku").agg(
        F.min("vendor_number").alias("vendor_number"), F.min("vendor_name").alias("vendor_name")
    )
    rep, _ = run.report(None, "closed_form", label_col="sku_description", extra=vendors)
    assert rep.columns[:5] == ["sku", "sku_description", "vendor_number", "vendor_name", "percent_error"]
    joined = rep.join(vendors.withColumnRenamed("vendor_number", "v"), "sku")
    assert joined.filter(~F.col("vendor_number").eqNullSafe(F.col("v"))).count() == 0
