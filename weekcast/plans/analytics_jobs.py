"""Sales analytics, feed-quality and approximate-count jobs over the whole feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.config import DEFAULT
from weekcast.functions.columns import utc_date
from weekcast.operators import analytics as an
from weekcast.operators import calendar as cal
from weekcast.operators import series
from weekcast.session import checkpointed, run_dir
from weekcast.sources.tables import load_tables

FEED_COLUMNS = ["date_key", "item_key", "store", "units", "loaded_at"]
# HLL sketch size: 2^14 buckets, about 0.8 percent relative standard error
HLL_LG_K = 14
# rows per file of the validated feed table
ROWS_PER_FILE = 5_000_000


def _facts(spark: SparkSession, tables_dir: str):
    t = load_tables(spark, tables_dir)
    return t, series.sale_facts(t.sales, t.calendar)


def hierarchy_rollup_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per fiscal year with subtotals per SKU, class, department and year."""
    t, facts = _facts(spark, tables_dir)
    cells = an.with_hierarchy(an.period_cells(facts, ["fiscal_year"]), t.products)
    return an.hierarchy_rollup(cells)


def top_skus_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling SKUs of every class and fiscal year by net units."""
    t, facts = _facts(spark, tables_dir)
    cells = an.period_cells(facts, ["fiscal_year"], by_store=False)
    per_sku = (
        an.with_hierarchy(cells, t.products)
        .groupBy("class_code", "fiscal_year", "sku")
        .agg(F.sum("units").alias("net_units"))
    )
    top = an.top_by_group(per_sku, ["class_code", "fiscal_year"], "net_units", "sku", 10)
    return top.select("class_code", "fiscal_year", F.col("rank").cast("int"), "sku", "net_units")


def yoy_units_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net units per SKU and fiscal year against the year before."""
    t, facts = _facts(spark, tables_dir)
    cells = an.period_cells(facts, ["fiscal_year"], by_store=False)
    yearly = an.with_hierarchy(cells, t.products).groupBy("sku", "fiscal_year").agg(F.sum("units").alias("units"))
    return an.year_over_year(yearly, "sku").select(
        "sku", "fiscal_year", "units", "prior_units", "change", "change_pct"
    )


def seasonality_index_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per fiscal week of year relative to an average week, per class, over all history."""
    t, facts = _facts(spark, tables_dir)
    facts = facts.withColumn("week_of_year", (F.col("fiscal_week") % 100).cast("int"))
    cells = an.period_cells(facts, ["week_of_year"], by_store=False)
    weekly = (
        an.with_hierarchy(cells, t.products)
        .groupBy("class_code", "week_of_year")
        .agg(F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"))
    )
    return an.seasonality_index(checkpointed(weekly, "class_weeks"), "class_code")


def event_week_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department units in weeks holding a retail event against its other weeks."""
    t, facts = _facts(spark, tables_dir)
    window = cal.fiscal_window(t.calendar, 201501, 201852)
    depts = an.with_hierarchy(an.period_cells(facts, ["week_begin"], by_store=False), t.products)
    # a row for each department and week, written once: it also tells which departments there are
    totals = checkpointed(depts.groupBy("dept_code", "week_begin").agg(F.sum("units").alias("units")), "dept_weeks")
    keys = totals.select("dept_code").distinct()
    dept_weeks = (
        series.week_spine(keys, window, "dept_code")
        .select("dept_code", F.col("ds").alias("week_begin"))
        .join(totals, ["dept_code", "week_begin"], "left")
        .select("dept_code", "week_begin", F.coalesce(F.col("units"), F.lit(0.0)).alias("units"))
    )
    days = t.calendar.select(F.col("calendar_date").alias("ds"), "week_begin", "fiscal_week").filter(
        F.col("fiscal_week").between(window.start, window.end)
    )
    events = t.holidays.join(days, "ds").groupBy("holiday").agg(F.collect_set("week_begin").alias("_events"))
    name_weeks = events.withColumn("week_begin", F.explode(window.spine()["ds"])).select(
        "holiday", "week_begin", F.array_contains("_events", F.col("week_begin")).alias("event")
    )
    return an.event_lift(dept_weeks, name_weeks, "dept_code")


def returns_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold, units returned and the return rate of every SKU over all history."""
    t, facts = _facts(spark, tables_dir)
    cells = an.period_cells(facts, [], by_store=False)
    per_sku = an.with_hierarchy(cells, t.products).groupBy("sku").agg(
        F.coalesce(F.sum("sold_units"), F.lit(0.0)).alias("sold_units"),
        F.coalesce(-F.sum("neg_units"), F.lit(0.0)).alias("returned_units"),
        F.sum("return_rows").alias("return_rows"),
    )
    rate = F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units"))
    return per_sku.withColumn("return_rate", rate)


def store_coverage_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct selling stores and first and last sale date per SKU and fiscal year."""
    t, facts = _facts(spark, tables_dir)
    cells = an.with_hierarchy(an.period_cells(facts, ["fiscal_year"]), t.products)
    return cells.groupBy("sku", "fiscal_year").agg(
        F.count_distinct("store").alias("stores"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )


# ---------------------------------------------------------------- feed quality


def sales_feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily data-quality counts of the sales feed by load day."""
    t = load_tables(spark, tables_dir)
    feed = t.sales.withColumn("load_day", utc_date("loaded_at"))
    # distinct rows with their copies hold all that the counts need, so the feed is read once
    distinct_rows = feed.groupBy("load_day", *FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    copies_if = lambda condition: F.sum(F.when(condition, F.col("_copies")).otherwise(0))
    cells = distinct_rows.groupBy("load_day", "item_key", "date_key").agg(
        F.sum("_copies").alias("rows"),
        F.sum(F.col("_copies") - 1).alias("repeats"),
        copies_if(F.col("units").isNull()).alias("null_units"),
        copies_if(F.col("store").isNull()).alias("null_store"),
    )
    items = t.products.select("item_key", F.lit(True).alias("_known_item")).distinct()
    days = t.calendar.select("date_key", "calendar_date")
    joined = cells.join(items, "item_key", "left").join(days, "date_key", "left")
    late = F.col("calendar_date").isNotNull() & (F.datediff(F.col("load_day"), F.col("calendar_date")) > 7)
    per_day = joined.groupBy("load_day").agg(
        F.sum("rows").alias("rows"),
        F.sum("repeats").alias("repeats"),
        F.sum("null_units").alias("null_units"),
        F.sum("null_store").alias("null_store"),
        F.sum(F.when(F.col("_known_item").isNull(), F.col("rows")).otherwise(0)).alias("unknown_item"),
        F.sum(F.when(F.col("calendar_date").isNull(), F.col("rows")).otherwise(0)).alias("unknown_date"),
        F.sum(F.when(late, F.col("rows")).otherwise(0)).alias("late"),
    )
    return per_day.select(
        "load_day", "rows", "repeats", "null_units", "null_store", "unknown_item", "unknown_date", "late"
    )


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and units per sale week by how late they arrived."""
    t = load_tables(spark, tables_dir)
    cells = (
        t.sales.withColumn("load_day", utc_date("loaded_at"))
        .groupBy("date_key", "load_day")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("units").alias("units"))
    )
    days = t.calendar.select("date_key", "calendar_date", "fiscal_week")
    lag = F.datediff(F.col("load_day"), F.col("calendar_date"))
    return (
        cells.join(days, "date_key")
        .withColumn("lag", lag)
        .groupBy("fiscal_week")
        .agg(
            F.sum(F.when(F.col("lag") <= 2, F.col("rows")).otherwise(0)).alias("on_time"),
            F.sum(F.when(F.col("lag").between(3, 7), F.col("rows")).otherwise(0)).alias("days_late"),
            F.sum(F.when(F.col("lag").between(8, 35), F.col("rows")).otherwise(0)).alias("weeks_late"),
            F.sum(F.when(F.col("lag") > 35, F.col("rows")).otherwise(0)).alias("months_late"),
            F.coalesce(F.sum(F.when(F.col("lag") > 7, F.col("units"))), F.lit(0.0)).alias("late_units"),
        )
    )


def duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that arrived more than once, with their number of copies (nulls equal nulls)."""
    sales = load_tables(spark, tables_dir).sales
    return (
        sales.groupBy(*FEED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def sku_rekey_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs carried by several item keys, their disagreeing descriptions and feed rows."""
    t = load_tables(spark, tables_dir)
    multi = (
        t.products.groupBy("sku")
        .agg(
            F.array_sort(F.collect_list("item_key")).alias("item_keys"),
            F.array_sort(F.collect_set("sku_description")).alias("names"),
            F.count(F.lit(1)).alias("_items"),
        )
        .filter(F.col("_items") >= 2)
    )
    item_rows = t.sales.groupBy("item_key").agg(F.count(F.lit(1)).alias("_rows"))
    sku_items = t.products.join(multi.select("sku"), "sku", "left_semi").select("sku", "item_key")
    fact_rows = (
        sku_items.join(item_rows, "item_key", "left")
        .groupBy("sku")
        .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("fact_rows"))
    )
    return multi.join(fact_rows, "sku", "left").select("sku", "item_keys", "names", "fact_rows")


def late_row_restatement(spark: SparkSession, tables_dir: str, grace_days: int = 20) -> DataFrame:
    """Weekly units per store that changed once late-arriving rows were included.

    A fact is on time when its UTC load date is at most ``week_begin +
    grace_days``.
    """
    t, facts = _facts(spark, tables_dir)
    on_time = utc_date("loaded_at") <= F.date_add(F.col("week_begin"), grace_days)
    cells = facts.withColumn("_on", on_time).groupBy("item_key", "week_begin", "store").agg(
        F.sum("units").alias("units"),
        F.sum(F.when(F.col("_on"), F.col("units"))).alias("units_on"),
        F.count_if(F.col("_on")).alias("rows_on"),
        F.count_if(~F.col("_on")).alias("rows_late"),
    )
    per_week = (
        cells.join(t.products.select("item_key", "sku"), "item_key")
        .groupBy("sku", "week_begin")
        .agg(
            F.sum("units").alias("units"),
            F.count_distinct("store").alias("stores"),
            F.sum("units_on").alias("units_on"),
            F.count_distinct(F.when(F.col("rows_on") > 0, F.col("store"))).alias("stores_on"),
            F.sum("rows_late").alias("late_rows"),
        )
    )
    y_final = F.coalesce(F.try_divide(F.col("units"), F.col("stores")), F.lit(0.0))
    y_on = F.coalesce(F.try_divide(F.col("units_on"), F.col("stores_on")), F.lit(0.0))
    return (
        per_week.select("sku", "week_begin", y_on.alias("y_on_time"), y_final.alias("y_final"), "late_rows")
        .filter(F.col("y_on_time") != F.col("y_final"))
    )


def load_sales_feed(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate the raw feed: keep good rows for forecasting, quarantine the rest with a reason.

    Good rows are written as a table partitioned by fiscal week, bad rows to
    a quarantine table with the first failing reason (unknown_date,
    unknown_item, null_units, null_store), and the row count per reason to a
    small summary table; the good rows are returned, read back.
    """
    t = load_tables(spark, tables_dir)
    days = t.calendar.select("date_key", "fiscal_week", "week_begin", F.lit(True).alias("_day"))
    items = t.products.select("item_key", "sku", F.lit(True).alias("_item"))
    placed = t.sales.withColumn("_row", F.monotonically_increasing_id())
    checked = placed.join(days, "date_key", "left").join(items, "item_key", "left")
    reason = (
        F.when(F.col("_day").isNull(), F.lit("unknown_date"))
        .when(F.col("_item").isNull(), F.lit("unknown_item"))
        .when(F.col("units").isNull(), F.lit("null_units"))
        .when(F.col("store").isNull(), F.lit("null_store"))
    )
    checked = checked.withColumn("reason", reason)
    out_dir = output_dir or run_dir(spark, "sales_feed")
    good_cols = [*FEED_COLUMNS, "sku", "fiscal_week", "week_begin"]
    # Range-partition by week and place in the feed before the partitioned write: sampling gives a
    # heavy week many tasks, also one of identical rows, and packs light weeks together, so files stay near
    # ROWS_PER_FILE rows instead of every task writing a small file into every week.
    total = t.sales.count()
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // ROWS_PER_FILE))
    good = checked.filter(F.col("reason").isNull()).select(*good_cols, "_row")
    (
        good.repartitionByRange(tasks, "fiscal_week", "_row").drop("_row")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .partitionBy("fiscal_week")
        .parquet(f"{out_dir}/good")
    )
    quarantine = checked.filter(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    spark.read.parquet(f"{out_dir}/quarantine").groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows")
    ).write.mode("errorifexists").parquet(f"{out_dir}/reason_counts")
    # the schema is given, since a feed without a good row leaves no file to take it from
    return spark.read.schema(good.drop("_row").schema).parquet(f"{out_dir}/good").select(*good_cols)


# ---------------------------------------------------------------- approximate


def approx_distinct_stores_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct selling stores per SKU and fiscal year from mergeable HLL sketches."""
    t, facts = _facts(spark, tables_dir)
    per_item = facts.groupBy("item_key", "fiscal_year").agg(F.hll_sketch_agg("store", HLL_LG_K).alias("_s"))
    return (
        per_item.join(t.products.select("item_key", "sku"), "item_key")
        .groupBy("sku", "fiscal_year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("_s")).cast("double").alias("stores_est"))
    )


def approx_distinct_skus_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct SKUs sold per fiscal week from mergeable HLL sketches."""
    t, facts = _facts(spark, tables_dir)
    items = facts.groupBy("fiscal_week", "item_key").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        items.join(t.products.select("item_key", "sku"), "item_key")
        .groupBy("fiscal_week")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("sku", HLL_LG_K)).cast("double").alias("skus_est"))
    )


def approx_weekly_units_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weekly units per store per department."""
    t = load_tables(spark, tables_dir)
    window = cal.fiscal_window(t.calendar, DEFAULT.train_start, DEFAULT.train_end)
    weekly = series.units_per_store(t.sales, t.products, t.calendar, window, "sku")
    dept = t.products.groupBy("sku").agg(F.min("dept_code").alias("dept_code"))
    q = F.percentile_approx("y", [0.5, 0.9, 0.99], accuracy)
    return (
        weekly.join(dept, "sku")
        .groupBy("dept_code")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "dept_code", "n",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def approx_heavy_items(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Items holding at least ``min_share`` of all feed rows, with their share in percent.

    Row counts per item are combined map-side, so the hot items themselves
    never skew a task; only the per-item counts are shuffled.
    """
    sales = load_tables(spark, tables_dir).sales
    total = sales.count()
    per_item = sales.groupBy("item_key").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_item.select("item_key", (F.lit(100.0) * F.col("_rows") / F.lit(max(total, 1))).alias("share_est"))
        .filter(F.col("share_est") >= 100.0 * min_share)
    )
