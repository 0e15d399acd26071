"""Weekly units-per-store series from the sales feed.

The sales feed is the only large table. It is reduced in one pass to cells of
``(item_key, week_begin, store)`` with partial (map-side) aggregation, so a
single item holding a large share of all rows never lands in one task: its
cells hash on item, week and store together. Only the reduced cells meet the
product table and the series keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.operators.calendar import FiscalWindow, day_weeks
from weekcast.session import checkpointed

# hierarchy level -> (key column, display name column) of the products table
LEVELS = {
    "sku": ("sku", "sku_description"),
    "class": ("class_code", "class_name"),
    "dept": ("dept_code", "dept_name"),
}


def level_columns(level: str) -> tuple[str, str]:
    try:
        return LEVELS[level]
    except KeyError:
        raise ValueError(f"unknown hierarchy level {level!r}; expected one of {sorted(LEVELS)}")


def calendar_days(calendar: DataFrame, window: FiscalWindow | None = None) -> DataFrame:
    """Days of the calendar (all, or those of ``window``).

    The calendar has one row per day, so the planner's size-checked
    broadcast (``spark.sql.autoBroadcastJoinThreshold``, re-checked at run
    time by adaptive execution) ships it to every fact task; a calendar too
    large for that falls back to a shuffle join.
    """
    days = day_weeks(calendar)
    if window is not None:
        days = days.filter(F.col("fiscal_week").between(window.start, window.end))
    return days


def sale_facts(
    sales: DataFrame,
    calendar: DataFrame,
    window: FiscalWindow | None = None,
    items: DataFrame | None = None,
) -> DataFrame:
    """Sales rows whose date is in the calendar, with their week and fiscal year.

    With a ``window`` the fact scan also gets a date-key range predicate that
    Parquet row-group statistics can prune. With ``items`` (a frame holding
    ``item_key``) the rows are restricted to those items before any shuffle:
    the list is written out first, so that the planner knows its true size and its
    size-checked broadcast (``spark.sql.autoBroadcastJoinThreshold``) turns the
    semi-join into a map-side filter; a list above the threshold falls back to a
    shuffle join, where adaptive execution splits the partition of a hot item.
    Units that aren't a number count as missing.
    """
    units = F.when(~F.isnan("units"), F.col("units")).alias("units")
    facts = sales.select("date_key", "item_key", "store", units, "loaded_at")
    if window is not None:
        facts = facts.filter(window.date_key_filter())
    facts = facts.join(calendar_days(calendar, window), "date_key")
    if items is not None:
        facts = facts.join(checkpointed(items.select("item_key").distinct(), "items"), "item_key", "left_semi")
    return facts


def store_week_cells(facts: DataFrame) -> DataFrame:
    """``(item_key, week_begin, store, units, rows)``: facts summed per item, week and store.

    ``units`` is null when every unit in the cell is null; ``rows`` counts
    fact rows, repeats included. A null store stays a cell of its own.
    """
    return facts.groupBy("item_key", "week_begin", "store").agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("rows")
    )


def key_week_totals(cells: DataFrame, items: DataFrame, key: str) -> DataFrame:
    """``(key, week_begin, units, stores, rows)`` for every key and week with a fact.

    ``stores`` counts distinct non-null stores with a fact row, whatever their
    units, so a store selling one item of a re-keyed SKU under two item keys
    counts once.
    """
    return (
        cells.join(items.select("item_key", key), "item_key")
        .groupBy(key, "week_begin")
        .agg(
            F.sum("units").alias("units"),
            F.count_distinct("store").alias("stores"),
            F.sum("rows").alias("rows"),
        )
    )


def weekly_totals(
    sales: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    level: str = "sku",
    window: FiscalWindow | None = None,
    items: DataFrame | None = None,
) -> DataFrame:
    """Facts aggregated to ``(key, week_begin, units, stores, rows)`` at ``level``."""
    key, _ = level_columns(level)
    item_keys = products if items is None else items
    facts = sale_facts(sales, calendar, window, items)
    return key_week_totals(store_week_cells(facts), item_keys, key)


def week_spine(keys: DataFrame, window: FiscalWindow, key: str) -> DataFrame:
    """``(key, ds, fiscal_week)``: every distinct key with every week of ``window``."""
    return keys.select(key).distinct().select(key, F.explode(window.spine()).alias("w")).select(
        key, F.col("w.ds").alias("ds"), F.col("w.fiscal_week").alias("fiscal_week")
    )


def fill_weeks(totals: DataFrame, keys: DataFrame, window: FiscalWindow, key: str) -> DataFrame:
    """Gap-fill: one row per key and window week, ``0`` units and stores where nothing sold.

    Each key's sparse weekly totals are gathered into a map (at most one
    entry per window week, so bounded by the window, not the data), joined
    to the keys on the key alone, and the window's literal week list is
    exploded against that map. The dense keys-by-weeks rows are produced
    after the last shuffle, stay partitioned by key, and are never shuffled
    themselves; no cross join is planned, and the maps, which unpack to many times
    their stored size, are merged instead of gathered on the driver. ``y = units / stores``, ``0`` when
    there is no fact, no non-null unit or no store.
    """
    first, last = window.weeks[0][0], window.weeks[-1][0]
    per_key = (
        totals.filter(F.col("week_begin").between(F.lit(first), F.lit(last)))
        .groupBy(key)
        .agg(F.map_from_entries(F.collect_list(F.struct("week_begin", F.struct("units", "stores")))).alias("_m"))
    )
    cell = F.try_element_at(F.col("_m"), F.col("w.ds"))
    rows = (
        keys.select(key).distinct()
        .join(per_key.hint("merge"), key, "left")
        .select(key, "_m", F.explode(window.spine()).alias("w"))
        .select(
            key,
            F.col("w.ds").alias("ds"),
            F.col("w.fiscal_week").alias("fiscal_week"),
            cell["units"].alias("_units"),
            cell["stores"].alias("_stores"),
        )
    )
    return rows.select(
        key,
        "ds",
        "fiscal_week",
        F.coalesce(F.col("_units"), F.lit(0.0)).alias("units"),
        F.coalesce(F.col("_stores"), F.lit(0)).cast("bigint").alias("stores"),
        F.coalesce(F.try_divide(F.col("_units"), F.col("_stores")), F.lit(0.0)).alias("y"),
    )


def units_per_store(
    sales: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    window: FiscalWindow,
    level: str = "sku",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Gap-filled weekly units per selling store for every key at ``level`` over ``window``.

    ``keys`` restricts the series (a frame with the level's key column);
    by default every distinct key of ``products`` gets a series.
    """
    key, _ = level_columns(level)
    items = products.select("item_key", key)
    if keys is None:
        totals = weekly_totals(sales, items, calendar, level, window)
        keys = products.select(key)
    else:
        items = items.join(keys.select(key).distinct(), key, "left_semi")
        totals = weekly_totals(sales, items, calendar, level, window, items=items)
    return fill_weeks(totals, keys.filter(F.col(key).isNotNull()), window, key)


def truncated_rate_y(units: F.Column, stores: F.Column) -> F.Column:
    """``7 * trunc(units / (7 * stores))`` toward zero; 0 without stores or units."""
    rate = F.try_divide(units, stores * F.lit(7.0))
    return F.coalesce(F.lit(7.0) * rate.cast("bigint").cast("double"), F.lit(0.0))


def level_labels(products: DataFrame, level: str) -> DataFrame:
    """``(key, label)``: the smallest non-null display name of each key."""
    key, name = level_columns(level)
    return products.groupBy(key).agg(F.min(name).alias("label"))
