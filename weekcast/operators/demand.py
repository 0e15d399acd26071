"""Demand behind the feed: weeks still arriving, slow sellers, gaps on the shelf, odd weeks, and how long items stay.

All operators work on sums per item, store and week, which combine before any shuffle. What they sort or gather
is one series (a SKU in a store, or a store), which the number of weeks bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.operators.calendar import FiscalWindow


def run_off_factors(triangle: DataFrame, group: str) -> DataFrame:
    """``(group, age, factor)``: by how much the units of a week of that age will still grow.

    ``triangle``: ``(group, age, delay, units)``, the units seen so far by whole weeks since their week began (``age``) and
    weeks that they took to arrive (``delay``). From one delay to the next, units grow as they did over all older weeks; ``factor``
    multiplies the growth of all delays to come. A delay without units before or after it brings no growth.
    """
    by_delay = F.map_from_entries(F.collect_list(F.struct("delay", "units")))
    last = F.max(F.max("delay")).over(Window.partitionBy())
    ages = triangle.groupBy(group, "age", "delay").agg(F.sum("units").alias("units")).groupBy(group, "age").agg(by_delay.alias("of"), last.alias("last"))
    # units that had arrived after 0, 1, 2... weeks
    arrived = (
        "transform(sequence(0, last + 1), d -> aggregate(map_values(map_filter(of, (k, v) -> k <= d)), 0D, (a, v) -> a + coalesce(v, 0D)))"
    )
    steps = ages.withColumn("arrived", F.expr(arrived)).select(group, "age", "arrived", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("delay"))
    before, after = F.get("arrived", F.col("delay")), F.get("arrived", F.col("delay") + 1)
    growth = steps.where(F.col("age") > F.col("delay")).groupBy(group, "delay").agg(F.sum(before).alias("before"), F.sum(after).alias("after"))
    growth = growth.withColumn("growth", F.when((F.col("before") > 0) & (F.col("after") > 0), F.col("after") / F.col("before")).otherwise(1.0))
    later = Window.partitionBy(group).orderBy(F.col("delay").desc())
    return growth.select(group, F.col("delay").alias("age"), F.product("growth").over(later).alias("factor"))


def smoothed_demand(series: DataFrame, keys: list[str], weeks: int, least_weight: float = 0.05) -> DataFrame:
    """How often and how much each key sells: ``selling_weeks``, ``chance``, ``size`` and their product ``forecast``.

    ``series``: ``(keys, week, units)`` with ``week`` from 1 to ``weeks`` and units above 0; other weeks sold nothing. Both values are plain means
    at first; later each week moves ``chance``, and each selling week ``size``, by ``least_weight`` of the distance.
    """
    moves = [max(least_weight, 1 / week) for week in range(1, weeks + 1)]
    # what a selling week adds to the final chance, after all later weeks have moved it
    kept, weight = 1.0, []
    for move in reversed(moves):
        weight.append(move * kept)
        kept *= 1 - move
    adds = F.array(*[F.lit(w) for w in reversed(weight)])
    sold = F.array_sort(F.collect_list(F.struct("week", "units"))).alias("sold")
    size = (
        f"aggregate(sold, named_struct('k', 0, 'size', 0D), (a, s) -> named_struct('k', a.k + 1, 'size', "
        f"a.size + greatest({least_weight}D, 1D / (a.k + 1)) * (s.units - a.size))).size"
    )
    found = series.groupBy(*keys).agg(sold, F.sum(F.get(adds, F.col("week") - 1)).alias("chance"))
    return found.select(*keys, F.size("sold").alias("selling_weeks"), "chance", F.expr(size).alias("size")).withColumn("forecast", F.col("chance") * F.col("size"))


def shelf_gaps(sales: DataFrame, doubt: float = 0.01) -> DataFrame:
    """Weeks without a sale in which a store should have sold a SKU, going by the SKU's sales in all other stores.

    ``sales``: ``(sku, store, ds, n, units)``, the sales of weeks that had any. Between two selling weeks, sales are expected at the store's
    usual rate to those elsewhere; a gap counts if the chance of no sale at all is below ``doubt``. Returns ``first_week``,
    ``last_week``, ``weeks`` and ``lost_units``, which is null where the SKU sold elsewhere only during gaps.
    """
    upto = Window.partitionBy("sku").orderBy("ds")
    everywhere = sales.groupBy("sku", "ds").agg(F.sum("n").alias("all")).withColumn("upto", F.sum("all").over(upto))
    store = Window.partitionBy("sku", "store")
    in_order = store.orderBy("ds")
    rows = sales.join(everywhere, ["sku", "ds"]).select(
        "sku", "store", "ds", F.lag("ds").over(in_order).alias("before"),
        (F.col("upto") - F.col("all") - F.lag("upto").over(in_order)).alias("others"),  # sold elsewhere since the last selling week
        F.sum("n").over(store).alias("own"), F.sum("units").over(store).alias("own_units"),
        (F.max("upto").over(store) - F.min(F.col("upto") - F.col("all")).over(store) - F.sum("n").over(store)).alias("span"),
    )
    weeks = (F.datediff("ds", "before") / 7 - 1).cast("int")
    gaps = rows.withColumn("weeks", weeks).where((F.col("weeks") > 0) & (F.col("span") > 0))
    gaps = gaps.where(F.exp(-F.col("others") * F.col("own") / F.col("span")) < doubt)
    lost = F.try_divide(F.col("others") * F.col("own_units"), F.col("span") - F.sum("others").over(store))
    return gaps.select("sku", "store", F.date_add("before", 7).alias("first_week"), F.date_sub("ds", 7).alias("last_week"), "weeks", lost.alias("lost_units"))


def odd_weeks(rows: DataFrame, window: FiscalWindow, limit: float = 4.0) -> DataFrame:
    """Weeks in which a store sent far fewer or more rows than its share: ``(store, ds, rows, expected, score)``.

    ``rows``: ``(store, week_begin, rows)``. Square roots make gaps of busy and quiet stores alike; a store's gaps are measured from their median,
    in units of their median distance from it. A store's weeks run from its first to its last one, with 0 rows where it sent none.
    """
    of_store = rows.groupBy("store").agg(
        F.min("week_begin").alias("first"), F.max("week_begin").alias("last"), F.sum("rows").alias("all"),
        F.map_from_entries(F.collect_list(F.struct("week_begin", "rows"))).alias("of"),
    )
    totals = rows.groupBy(F.col("week_begin").alias("ds")).agg(F.sum("rows").alias("total"))
    weeks = of_store.select("*", F.explode(F.transform(window.spine(), lambda w: w["ds"])).alias("ds")).where(F.col("ds").between(F.col("first"), F.col("last")))
    store = Window.partitionBy("store")
    filled = weeks.select("store", "ds", "all", F.coalesce(F.try_element_at("of", F.col("ds")), F.lit(0)).alias("rows")).join(totals, "ds", "left")
    total = F.coalesce("total", F.lit(0))
    expected = filled.withColumn("expected", total * F.col("all") / F.sum(total).over(store))
    gaps = expected.withColumn("gap", 2 * (F.sqrt("rows") - F.sqrt("expected")))
    usual = gaps.withColumn("off", F.col("gap") - F.median("gap").over(store))
    score = F.col("off") / F.greatest(F.lit(1.0), 1.4826 * F.median(F.abs("off")).over(store))
    return usual.withColumn("score", score).where(F.abs("score") > limit).select("store", "ds", "rows", "expected", "score")


def staying_curve(lifetimes: DataFrame, group: str) -> DataFrame:
    """Share of a group's members that stay beyond each age, counting those that haven't ended while they were seen.

    ``lifetimes``: ``(group, weeks, ended)``. Returns ``(group, weeks, at_risk, ended, staying)`` for each age at which a member ended.
    """
    counts = lifetimes.groupBy(group, "weeks").agg(F.count("*").alias("members"), F.count_if(F.col("ended")).alias("ended"))
    older = Window.partitionBy(group).orderBy(F.col("weeks").desc())
    at_risk = counts.withColumn("at_risk", F.sum("members").over(older)).where(F.col("ended") > 0)
    staying = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.partitionBy(group).orderBy("weeks"))
    return at_risk.select(group, "weeks", "at_risk", "ended", staying.alias("staying"))


def substitutes(changes: DataFrame) -> DataFrame:
    """Which SKUs gained where another one was dropped, compared with stores that kept both.

    ``changes``: ``(family, store, sku, kept, before, after)``, the units of two years in stores that kept or dropped a SKU. Only
    SKUs that some store dropped are paired, each with the SKUs of its family that the same stores kept.
    """
    dropped = changes.where(~F.col("kept")).select("sku").distinct()
    own = changes.join(dropped, "sku", "left_semi").select("family", "store", "sku", F.col("kept").alias("stayed"), F.col("before").alias("units"))
    other = changes.where("kept").select("family", "store", F.col("sku").alias("substitute_sku"), "before", "after")
    stayed = F.col("stayed")
    pairs = own.join(other, ["family", "store"]).where("sku <> substitute_sku").groupBy("sku", "substitute_sku").agg(
        F.count_if(~stayed).alias("stores"), F.sum(F.when(~stayed, F.col("units"))).alias("lost_units"),
        *[F.sum(F.when(there, F.col(year))).alias(f"{name}_{year}") for name, there in (("left", ~stayed), ("stayed", stayed)) for year in ("before", "after")],
    )
    gained = F.col("left_after") - F.col("left_before") * F.col("stayed_after") / F.col("stayed_before")
    return pairs.where("stores > 0 and lost_units > 0 and stayed_before > 0").select(
        "sku", "substitute_sku", "stores", "lost_units", gained.alias("gained_units"), (gained / F.col("lost_units")).alias("transfer")
    )
