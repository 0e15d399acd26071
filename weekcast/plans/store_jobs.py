"""Jobs at store level: series, coverage, allocation of a forecast, and the report against actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.config import DEFAULT
from weekcast.operators import series
from weekcast.operators.calendar import FiscalWindow, calendar_weeks, fiscal_window, window_of
from weekcast.plans.forecast import ForecastRun
from weekcast.session import checkpointed
from weekcast.sources.tables import RetailTables, load_tables

#: The 52 weeks before the holdout that tell how a SKU's sales spread over stores.
BASE_WEEKS = (201727, 201826)


def _store_units(cells: DataFrame, products: DataFrame, *by: str) -> DataFrame:
    """Units of each SKU in each store, from item-week-store cells; re-keyed items add up."""
    known = cells.where(F.col("store").isNotNull()).join(products.select("item_key", "sku"), "item_key")
    return known.where(F.col("sku").isNotNull()).groupBy("sku", "store", *by).agg(F.sum("units").alias("units"))


def store_level_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units of every SKU in every store that sells it, over the training weeks, weeks without a sale as 0."""
    t = load_tables(spark, tables_dir)
    window = fiscal_window(t.calendar, DEFAULT.train_start, DEFAULT.train_end)
    cells = series.store_week_cells(series.sale_facts(t.sales, t.calendar, window))
    per_store = _store_units(cells, t.products, "week_begin").groupBy("sku", "store").agg(
        F.map_from_entries(F.collect_list(F.struct("week_begin", "units"))).alias("_m")
    )
    return per_store.select("sku", "store", "_m", F.explode(window.spine()).alias("w")).select(
        "sku", "store", "w.ds", "w.fiscal_week",
        F.coalesce(F.try_element_at("_m", F.col("w.ds")), F.lit(0.0)).alias("units"),
    )


def report_vs_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week of the stored forecast report against the actual units per store of that week.

    A SKU reported more than once counts with its largest row. Weeks after the last one with any
    sale have no actual yet; a null or zero forecast has no percent error.
    """
    t = load_tables(spark, tables_dir)
    window = fiscal_window(t.calendar, DEFAULT.report_start, DEFAULT.report_end)
    weeks = [F.col(f"w{i:02d}") for i in range(1, DEFAULT.report_weeks + 1)]
    total = F.aggregate(F.filter(F.array(*weeks), lambda x: x.isNotNull()), F.lit(0.0), lambda a, x: a + x)
    total = F.when(F.coalesce(*weeks).isNotNull(), total).alias("total")
    best = t.previous_report.groupBy("sku").agg(F.max(F.struct(total, F.array(*weeks).alias("weeks")))["weeks"].alias("_weeks"))
    forecasts = best.select("sku", "_weeks", F.explode(window.spine()).alias("w")).select(
        "sku", "w.fiscal_week", "w.ds", F.element_at("_weeks", F.col("w.fiscal_week") % 100).alias("forecast")
    )
    totals = checkpointed(series.weekly_totals(t.next_year_sales, t.products, t.calendar, "sku", window), "actual_weeks")
    last = totals.agg(F.max("week_begin")).first()[0]
    actual = F.when(F.col("ds") <= F.lit(last).cast("date"), F.coalesce(F.try_divide("units", "stores"), F.lit(0.0)))
    gap = F.abs(F.try_divide(F.col("forecast") - F.col("actual"), F.col("forecast")))
    return (
        forecasts.join(totals.withColumnRenamed("week_begin", "ds"), ["sku", "ds"], "left").withColumn("actual", actual)
        .select("sku", "fiscal_week", "ds", "forecast", "actual", (F.lit(100.0) * gap).alias("percent_error"))
    )


def _store_dates(t: RetailTables) -> DataFrame:
    """One row per store: its first opening and last closing day."""
    return t.stores.groupBy("store").agg(F.min("opened_on").alias("opened_on"), F.max("closed_on").alias("closed_on"))


def store_coverage_change(spark: SparkSession, tables_dir: str, before: int = 2018) -> DataFrame:
    """Stores that each SKU gained and lost from fiscal year ``before`` to the next.

    Lost stores are ``closed`` or, where the store still sells, ``dropped``; gained ones are newly ``opened`` or
    ``added`` to the SKU's assortment. A store without a known date counts as dropped or added.
    """
    t = load_tables(spark, tables_dir)
    all_weeks = calendar_weeks(t.calendar)

    def sold(sales: DataFrame, year: int) -> tuple[FiscalWindow, DataFrame]:
        window = window_of(all_weeks, year * 100 + 1, year * 100 + 99)
        facts = series.sale_facts(sales, t.calendar, window).where(F.col("store").isNotNull())
        pairs = facts.select("item_key", "store").distinct().join(t.products.select("item_key", "sku"), "item_key")
        return window, pairs.where(F.col("sku").isNotNull()).select("sku", "store").distinct()

    _, old = sold(t.sales, before)
    window, new = sold(t.next_year_sales, before + 1)
    first = F.lit(window.weeks[0][0])
    last = F.date_add(F.lit(window.last_week), 6)
    pairs = (
        old.withColumn("_old", F.lit(True)).join(new.withColumn("_new", F.lit(True)), ["sku", "store"], "full")
        .join(_store_dates(t), "store", "left")
    )
    was, now = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    closed = F.coalesce(F.col("closed_on") <= last, F.lit(False))
    opened = F.coalesce(F.col("opened_on") >= first, F.lit(False))
    return pairs.groupBy("sku").agg(
        F.count_if(was).alias("stores_before"),
        F.count_if(now).alias("stores_after"),
        F.count_if(was & now).alias("kept"),
        F.count_if(was & ~now & closed).alias("closed"),
        F.count_if(was & ~now & ~closed).alias("dropped"),
        F.count_if(now & ~was & opened).alias("opened"),
        F.count_if(now & ~was & ~opened).alias("added"),
    )


def allocate(forecasts: DataFrame, base: DataFrame, stores: DataFrame, window: FiscalWindow) -> DataFrame:
    """Deal each SKU's weekly units to its open stores in proportion to their earlier sales.

    ``forecasts``: ``(sku, sellers, weeks)`` with units per selling store for each week of ``window``; ``base``:
    ``(sku, store, units)``; ``stores``: ``(store, opened_on, closed_on)``, where a missing store or date means open. A
    SKU's stores are gathered in one row, which the number of stores bounds, and a week's shares come from that row.
    """
    shops = (
        base.where(F.col("units") > 0).join(stores, "store", "left").groupBy("sku")
        .agg(F.collect_list(F.struct("store", "units", "opened_on", "closed_on")).alias("shops"))
    )
    weeks = forecasts.join(shops, "sku").select("*", F.posexplode(window.spine()).alias("place", "w"))
    is_open = lambda s: (s["opened_on"].isNull() | (s["opened_on"] <= F.col("ds"))) & (s["closed_on"].isNull() | (s["closed_on"] > F.col("ds")))
    opened = (
        weeks.select("sku", "sellers", "shops", "w.ds", F.get("weeks", "place").alias("forecast"))
        .withColumn("shops", F.filter("shops", is_open))
        .withColumn("total", F.aggregate("shops", F.lit(0.0), lambda a, s: a + s["units"]))
    )
    rows = opened.select("sku", "ds", "sellers", "forecast", "total", F.explode("shops").alias("shop"))
    return rows.select("sku", "shop.store", "ds", (F.col("shop.units") / F.col("total")).alias("share"), "sellers", "forecast").select(
        "sku", "store", "ds", "share", "sellers", (F.col("share") * F.greatest("forecast", F.lit(0.0)) * F.col("sellers")).alias("units")
    )


def store_allocation_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly units that each open store needs of every forecast SKU next fiscal year.

    The forecast is in units per selling store, so a SKU's total is that times the mean number of stores that
    sold it in a week of the base year.
    """
    t = load_tables(spark, tables_dir)
    run = ForecastRun(t, DEFAULT)
    run.cells = run.model_cells()  # one scan of the feed serves the forecast and the stores' shares
    report, _ = run.report()
    base_window = window_of(run.calendar_weeks, *BASE_WEEKS)
    cells = run.cells.where(F.col("week_begin").between(F.lit(base_window.weeks[0][0]), F.lit(base_window.last_week)))
    sellers = series.key_week_totals(cells, t.products, "sku").groupBy("sku").agg(
        (F.sum("stores") / F.lit(len(base_window.weeks))).alias("sellers")
    )
    weeks = F.array(*[F.col(str(i)) for i in range(1, DEFAULT.report_weeks + 1)]).alias("weeks")
    window = window_of(run.calendar_weeks, DEFAULT.report_start, DEFAULT.report_end)
    return allocate(report.select("sku", weeks).join(sellers, "sku"), _store_units(cells, t.products), _store_dates(t), window)
