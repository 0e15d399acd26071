"""Jobs on demand itself: recent weeks that are still arriving, slow sellers, gaps on the shelf, odd weeks, and lifetimes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.config import DEFAULT
from weekcast.functions.columns import utc_date
from weekcast.operators import demand, series
from weekcast.operators.clustering import group_shapes
from weekcast.operators.calendar import calendar_weeks, fiscal_window, window_of
from weekcast.plans.forecast import ForecastRun
from weekcast.session import checkpointed
from weekcast.sources.tables import load_tables

#: The last day that the feed is taken to have reached.
AS_OF = date(2018, 12, 29)
#: Pairs first sold in the first half year of the feed may have been on sale long before.
UNKNOWN_START = (201501, 201526)
#: Weeks without a sale after which a SKU has left a store.
SILENT_WEEKS = 26


def _departments(products: DataFrame) -> DataFrame:
    """Each SKU's smallest department."""
    return products.groupBy("sku").agg(F.min("dept_code").alias("dept_code"))


def recent_week_nowcast(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Final units of each SKU and week, estimated from what had arrived by the end of ``as_of``.

    Late rows are added as they came in for older weeks of the department. ``final`` holds all units that the feed has by now, to judge the estimate by.
    """
    t = load_tables(spark, tables_dir)
    day = F.lit(as_of)
    facts = series.sale_facts(t.sales, t.calendar).where(F.col("week_begin") <= day)
    loaded = utc_date("loaded_at")
    delay = F.greatest(F.lit(0), F.floor(F.datediff(loaded, "week_begin") / 7)).cast("int")
    seen = loaded <= day
    cells = facts.groupBy("item_key", "week_begin", "fiscal_week", F.when(seen, delay).alias("delay")).agg(F.sum(F.coalesce("units", F.lit(0.0))).alias("units"))
    items = t.products.select("item_key", "sku").join(_departments(t.products), "sku")
    age = F.floor(F.datediff(day, "week_begin") / 7).cast("int").alias("age")
    units = checkpointed(cells.join(items, "item_key").select("sku", "dept_code", "fiscal_week", age, "delay", "units"), "arrivals")
    factors = demand.run_off_factors(units.where("delay is not null").select("dept_code", "age", "delay", "units"), "dept_code")
    has_come = F.col("delay").isNotNull()
    weeks = units.groupBy("sku", "dept_code", "fiscal_week", "age").agg(
        F.sum(F.when(has_come, F.col("units"))).alias("seen"), F.sum("units").alias("final")
    ).where("seen is not null")
    return weeks.join(factors, ["dept_code", "age"], "left").select(
        "sku", "fiscal_week", "seen", (F.col("seen") * F.coalesce("factor", F.lit(1.0))).alias("estimate"), "final"
    )


def intermittent_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units to expect of each SKU in each store, from how often and how much it sells there, next to those of the holdout."""
    t = load_tables(spark, tables_dir)
    weeks = calendar_weeks(t.calendar)
    train = window_of(weeks, DEFAULT.train_start, DEFAULT.train_end)
    both = window_of(weeks, DEFAULT.train_start, DEFAULT.holdout_end)
    cells = series.store_week_cells(series.sale_facts(t.sales, t.calendar, both)).where(F.col("store").isNotNull())
    sold = (
        cells.join(t.products.select("item_key", "sku"), "item_key").groupBy("sku", "store", "week_begin").agg(F.sum("units").alias("units"))
        .where(F.col("units") > 0).withColumn("week", both.positions("week_begin"))
    )
    sold = checkpointed(sold, "selling-weeks")
    smoothed = demand.smoothed_demand(sold.where(F.col("week") <= len(train.weeks)), ["sku", "store"], len(train.weeks))
    later = sold.where(F.col("week") > len(train.weeks)).groupBy("sku", "store").agg((F.sum("units") / (len(both.weeks) - len(train.weeks))).alias("actual"))
    return smoothed.join(later, ["sku", "store"], "left").withColumn("actual", F.coalesce("actual", F.lit(0.0)))


def lost_sales_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells in which a store probably had none of a SKU to sell, and the units that it missed."""
    t = load_tables(spark, tables_dir)
    window = fiscal_window(t.calendar, DEFAULT.train_start, DEFAULT.train_end)
    facts = series.sale_facts(t.sales, t.calendar, window).where((F.col("units") > 0) & F.col("store").isNotNull())
    sales = (
        series.store_week_cells(facts).join(t.products.select("item_key", "sku"), "item_key")
        .groupBy("sku", "store", F.col("week_begin").alias("ds")).agg(F.sum("rows").alias("n"), F.sum("units").alias("units"))
    )
    return demand.shelf_gaps(checkpointed(sales, "store-sales"))


def odd_store_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a store's feed looks incomplete or inflated against its usual share of all rows."""
    t = load_tables(spark, tables_dir)
    weeks = calendar_weeks(t.calendar)
    facts = series.sale_facts(t.sales, t.calendar).where(F.col("store").isNotNull())
    rows = facts.groupBy("store", "week_begin").agg(F.count("*").alias("rows"))
    return demand.odd_weeks(checkpointed(rows, "store-rows"), window_of(weeks, 0, 999_999))


def sku_store_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long SKUs stay on sale in a store, by department.

    A SKU that still sold when the calendar or the store came to its end has not ended, but counts for as long as it was seen.
    """
    t = load_tables(spark, tables_dir)
    weeks = window_of(calendar_weeks(t.calendar), 0, 999_999)

    def spans(sales: DataFrame) -> DataFrame:
        facts = series.sale_facts(sales, t.calendar).where((F.col("units") > 0) & F.col("store").isNotNull())
        return facts.groupBy("item_key", "store").agg(F.min("week_begin").alias("first"), F.max("week_begin").alias("last"))

    pairs = (
        spans(t.sales).unionByName(spans(t.next_year_sales)).join(t.products.select("item_key", "sku"), "item_key")
        .groupBy("sku", "store").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    known = ~F.coalesce(weeks.fiscal_week_of("first").between(*UNKNOWN_START), F.lit(False))
    # weeks that begin before the store closes, or all
    closing = t.stores.groupBy("store").agg(F.max("closed_on").alias("closed_on")).where("closed_on is not null")
    open_weeks = F.size(F.filter(weeks.spine(), lambda w: w["ds"] < F.col("closed_on")))
    pairs = pairs.where(known).join(closing.select("store", open_weeks.alias("open_weeks")), "store", "left")
    first, last = weeks.positions("first"), weeks.positions("last")
    ended = F.coalesce("open_weeks", F.lit(len(weeks.weeks))) - last >= SILENT_WEEKS
    lifetimes = pairs.join(_departments(t.products), "sku").select("dept_code", (last - first + 1).alias("weeks"), ended.alias("ended"))
    return demand.staying_curve(lifetimes, "dept_code")


def substitute_skus(spark: SparkSession, tables_dir: str, before: int = 2018) -> DataFrame:
    """Which SKUs of the same class gained sales where a store dropped an item, from fiscal year ``before`` to the next."""
    t = load_tables(spark, tables_dir)
    weeks = calendar_weeks(t.calendar)

    def units(sales: DataFrame, year: int, name: str) -> DataFrame:
        facts = series.sale_facts(sales, t.calendar, window_of(weeks, year * 100 + 1, year * 100 + 99)).where(F.col("store").isNotNull())
        of_item = facts.groupBy("item_key", "store").agg(F.sum(F.coalesce("units", F.lit(0.0))).alias("units"))
        return of_item.join(t.products.select("item_key", "sku"), "item_key").groupBy("sku", "store").agg(F.sum("units").alias(name))

    last_day = F.date_add(F.lit(window_of(weeks, before * 100 + 101, before * 100 + 199).last_week), 6)
    closed = t.stores.where(F.col("closed_on") <= last_day).select("store").distinct().withColumn("closed", F.lit(True))
    families = t.products.groupBy("sku").agg(F.min("class_code").alias("family"))
    changes = units(t.sales, before, "before").join(units(t.next_year_sales, before + 1, "after"), ["sku", "store"], "left").join(closed, "store", "left")
    kept = F.col("after").isNotNull()
    known = changes.where(kept | F.col("closed").isNull()).join(families, "sku")
    return demand.substitutes(checkpointed(known.select("family", "store", "sku", kept.alias("kept"), "before", "after"), "store-changes"))


def demand_shape_groups(spark: SparkSession, tables_dir: str, groups: int = 8) -> DataFrame:
    """Forecastable SKUs grouped by how their sales spread over the twelve periods of the fiscal year.

    A shape holds each period's mean over both training years, relative to the mean of the periods; one without sales counts as average.
    """
    t = load_tables(spark, tables_dir)
    periods = t.calendar.groupBy(F.col("week_begin").alias("ds")).agg(F.min("fiscal_period").alias("period"))
    means = ForecastRun(t).training().where("y is not null").join(periods, "ds").groupBy("sku", "period").agg(F.avg("y").alias("y"))
    of = means.groupBy("sku").agg(F.avg("y").alias("usual"), F.map_from_entries(F.collect_list(F.struct("period", "y"))).alias("of")).where("usual > 0")
    shape = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda p: F.coalesce(F.try_element_at("of", p) / F.col("usual"), F.lit(1.0)))
    return group_shapes(checkpointed(of.select("sku", shape.alias("shape")), "shapes"), "sku", groups)
