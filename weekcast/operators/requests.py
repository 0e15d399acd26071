"""Request lists: parsing typed SKUs, batch limits, repeats, backlog and resume.

Request lines keep their identity (``request_id``) and order (``line_no``
within ``batch_name``) throughout, so a backlog can be written back in the
order the lines were uploaded, with repeated and unusable lines kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.columns import parse_sku
from weekcast.operators.ranking import position_in_group


def parse_requests(requests: DataFrame, products: DataFrame, batch_limit: int | None) -> DataFrame:
    """Type every request line and flag what makes it usable.

    Adds ``sku`` (parsed or null), ``status`` (``ok`` for a known SKU,
    ``unknown`` for a parsed SKU missing from products, ``invalid``
    otherwise), ``repeat`` (an earlier line of the batch has the same SKU)
    and ``in_batch_limit`` (among the first ``batch_limit`` lines of its batch
    by line number; every line when the limit is None). Line ranks and first
    occurrences come from block-wise ranks and grouped minimums, so one huge
    batch or one SKU repeated on most lines is never handled by one task.
    """
    known = products.select(F.col("sku").alias("_known_sku")).distinct()
    parsed = requests.withColumn("sku", parse_sku("sku_raw"))
    first_line = (
        parsed.filter(F.col("sku").isNotNull())
        .groupBy("batch_name", "sku")
        .agg(F.min("line_no").alias("_first_line"))
    )
    if batch_limit is None:
        ranked = parsed.withColumn("in_batch_limit", F.lit(True))
    else:
        ranked = position_in_group(parsed, ["batch_name"], "line_no", "request_id", "_line_rank")
        ranked = ranked.withColumn("in_batch_limit", F.col("_line_rank") <= F.lit(batch_limit)).drop("_line_rank")
    return (
        ranked.join(known, ranked["sku"] == known["_known_sku"], "left")
        .join(first_line, ["batch_name", "sku"], "left")
        .withColumn(
            "status",
            F.when(F.col("sku").isNull(), F.lit("invalid"))
            .when(F.col("_known_sku").isNull(), F.lit("unknown"))
            .otherwise(F.lit("ok")),
        )
        .withColumn("repeat", F.coalesce(F.col("_first_line") < F.col("line_no"), F.lit(False)))
        .drop("_known_sku", "_first_line")
    )


def requested_keys(parsed: DataFrame) -> DataFrame:
    """Distinct known SKUs among the lines inside the batch limit: the keys to forecast."""
    return (
        parsed.filter(F.col("in_batch_limit") & (F.col("status") == "ok"))
        .select("sku")
        .distinct()
    )


def line_reasons(parsed: DataFrame, history: DataFrame, min_weeks: int) -> DataFrame:
    """Why each request line will or will not be forecast.

    ``history`` holds ``(sku, n_positive)`` for known SKUs. The reason is the
    first that applies: ``beyond_limit``, ``invalid``, ``unknown_sku``,
    ``sparse_history``, else ``forecast``.
    """
    joined = parsed.join(history.select("sku", "n_positive"), "sku", "left")
    n_pos = F.when(F.col("status") == "ok", F.coalesce(F.col("n_positive"), F.lit(0))).cast("int")
    reason = (
        F.when(~F.col("in_batch_limit"), F.lit("beyond_limit"))
        .when(F.col("status") == "invalid", F.lit("invalid"))
        .when(F.col("status") == "unknown", F.lit("unknown_sku"))
        .when(n_pos < min_weeks, F.lit("sparse_history"))
        .otherwise(F.lit("forecast"))
    )
    return joined.withColumn("n_positive", n_pos).withColumn("reason", reason)


def backlog_lines(parsed: DataFrame, forecast_skus: DataFrame) -> DataFrame:
    """Request lines that get no forecast: everything outside the limit or without a forecast SKU.

    ``forecast_skus`` holds the SKUs that received a report row. Repeated,
    null and invalid lines are all kept.
    """
    done = forecast_skus.select(F.col("sku").alias("_done")).distinct()
    in_run = parsed.join(done, parsed["sku"] == done["_done"], "left")
    forecast = F.col("in_batch_limit") & F.col("_done").isNotNull()
    return in_run.filter(~forecast).select("request_id", "batch_name", "line_no", "sku", "sku_raw")


def lines_to_resume(parsed: DataFrame, finished_skus: DataFrame) -> DataFrame:
    """Lines whose SKU is not in an earlier report, ranked within their batch.

    Unparsed lines (null SKU), repeats and unknown SKUs are all returned;
    ``position`` is the line's rank among the returned lines of its batch.
    """
    done = finished_skus.select(F.col("sku").alias("_done")).distinct()
    left = parsed.join(done, parsed["sku"] == done["_done"], "left_anti")
    return position_in_group(left, ["batch_name"], "line_no", "request_id")


def batch_summary(parsed: DataFrame, eligible_skus: DataFrame) -> DataFrame:
    """One row per batch: lines, invalid and unknown lines, repeats, forecastable SKUs, first upload."""
    ok = eligible_skus.select(F.col("sku").alias("_eligible")).distinct()
    joined = parsed.join(ok, parsed["sku"] == ok["_eligible"], "left")
    forecastable = F.when(
        F.col("in_batch_limit") & (F.col("status") == "ok") & F.col("_eligible").isNotNull(),
        F.col("sku"),
    )
    return joined.groupBy("batch_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "invalid").alias("invalid"),
        F.count_if(F.col("status") == "unknown").alias("unknown"),
        F.count_if(F.col("repeat")).alias("repeats"),
        F.count_distinct(forecastable).alias("forecastable"),
        F.min("submitted_at").alias("first_submitted"),
    )
