"""Sales analytics over the whole feed: roll-ups, rankings, seasonality, returns.

Every operator starts from :func:`period_cells`, which aggregates the fact
rows per item, store and period with map-side partial aggregation before any
shuffle, so an item holding a large share of all rows costs one small row per
map task instead of a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def period_cells(facts: DataFrame, period: list[str], by_store: bool = True) -> DataFrame:
    """Sum facts per ``item_key`` (and ``store``) and period columns.

    Keeps ``units`` (null when all null), ``rows``, positive and negative
    unit sums, return rows and the first and last sale day.
    """
    keys = ["item_key", *period] + (["store"] if by_store else [])
    u = F.col("units")
    return facts.groupBy(*keys).agg(
        F.sum(u).alias("units"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(u > 0, u)).alias("sold_units"),
        F.sum(F.when(u < 0, u)).alias("neg_units"),
        F.count_if(u < 0).alias("return_rows"),
        F.min("calendar_date").alias("first_sale"),
        F.max("calendar_date").alias("last_sale"),
    )


def with_hierarchy(cells: DataFrame, products: DataFrame) -> DataFrame:
    return cells.join(products.select("item_key", "sku", "class_code", "dept_code"), "item_key")


def hierarchy_rollup(cells: DataFrame) -> DataFrame:
    """Units, rows and distinct stores per fiscal year at SKU, class, department and year level.

    Cells must carry ``fiscal_year, dept_code, class_code, sku, store``. The
    grand total is not produced.
    """
    levels = {0: "sku", 1: "class", 3: "dept", 7: "year"}
    rolled = cells.rollup("fiscal_year", "dept_code", "class_code", "sku").agg(
        F.sum("units").alias("units"),
        F.sum("rows").alias("rows"),
        F.count_distinct("store").alias("stores"),
        F.grouping_id("fiscal_year", "dept_code", "class_code", "sku").alias("_gid"),
    )
    level = F.element_at(F.create_map(*[x for k, v in levels.items() for x in (F.lit(k), F.lit(v))]), F.col("_gid"))
    return rolled.filter(F.col("_gid") != 15).select(
        "fiscal_year", "dept_code", "class_code", "sku", level.alias("level"), "units", "rows", "stores"
    )


def top_by_group(df: DataFrame, groups: list[str], value: str, tie: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value`` per group, ties broken by smaller ``tie``.

    ``row_number`` with a filter lets Spark insert a per-partition group
    limit before the shuffle, so only ``k`` rows per group and map task move.
    """
    order = Window.partitionBy(*groups).orderBy(F.col(value).desc_nulls_last(), F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def year_over_year(yearly: DataFrame, key: str) -> DataFrame:
    """Add ``prior_units`` (the key's units of the previous fiscal year), change and percent change."""
    by_year = Window.partitionBy(key).orderBy("fiscal_year")
    prev_year = F.lag("fiscal_year").over(by_year)
    prev_units = F.lag("units").over(by_year)
    prior = F.when(prev_year == F.col("fiscal_year") - 1, prev_units)
    out = yearly.withColumn("prior_units", prior)
    change = F.col("units") - F.col("prior_units")
    return out.withColumn("change", change).withColumn(
        "change_pct", F.try_divide(F.lit(100.0) * change, F.abs(F.col("prior_units")))
    )


def seasonality_index(weekly: DataFrame, key: str, weeks: int = 52) -> DataFrame:
    """Units per week of year relative to an average week, every week ``1..weeks`` per key.

    ``weekly`` holds ``(key, week_of_year, units)``; missing weeks count 0.
    """
    keys = weekly.select(key).distinct()
    spine = keys.select(key, F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week_of_year"))
    filled = spine.join(weekly, [key, "week_of_year"], "left").withColumn(
        "units", F.coalesce(F.col("units"), F.lit(0.0))
    )
    total = F.sum("units").over(Window.partitionBy(key))
    return filled.withColumn(
        "index", F.try_divide(F.col("units"), total / F.lit(float(weeks)))
    ).select(key, F.col("week_of_year").cast("int").alias("week_of_year"), "units", "index")


def event_lift(dept_weeks: DataFrame, name_weeks: DataFrame, key: str) -> DataFrame:
    """Mean weekly units in a holiday's event weeks over the mean in all other weeks.

    ``dept_weeks`` is gap-filled ``(key, week_begin, units)`` over the window;
    ``name_weeks`` has every holiday name with every week of the window, and whether the week is an
    ``event`` of that name. The other weeks are added up by themselves rather than as the total less
    the event weeks, so that no rounding residue stands for 0.
    """
    event = F.col("event")
    sums = dept_weeks.join(name_weeks, "week_begin").groupBy(key, "holiday").agg(
        F.count_if(event).cast("int").alias("event_weeks"),
        F.avg(F.when(event, F.col("units"))).alias("_event_mean"),
        F.avg(F.when(~event, F.col("units"))).alias("_other_mean"),
    )
    return sums.select(key, "holiday", "event_weeks", F.try_divide("_event_mean", "_other_mean").alias("lift"))
