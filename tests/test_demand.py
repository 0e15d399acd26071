"""Jobs on demand against plain loops over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from weekcast.operators import demand
from weekcast.operators.clustering import group_shapes
from weekcast.plans import demand_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(request, data_root):
    """Folder, and the sales of both years with their SKU, department and week, read with pandas."""
    folder = f"{data_root}/{request.param}"
    read = lambda name: pd.read_parquet(f"{folder}/{name}.parquet")
    items = read("products")[["item_key", "sku", "dept_code"]]
    items["dept_code"] = items.groupby("sku")["dept_code"].transform("min")
    days = read("fiscal_days")[["date_key", "week_begin", "fiscal_week"]]
    days["week_begin"] = pd.to_datetime(days["week_begin"])
    joined = {name: read(name).merge(days, on="date_key") for name in ("store_sales", "next_year_sales")}
    weeks = days.drop_duplicates("week_begin").sort_values("week_begin").reset_index(drop=True)
    return folder, joined, items, weeks, read("stores")


def _rows(df) -> dict:
    return {tuple(r[:2]) if len(r) < 6 else tuple(r[:3]): tuple(r) for r in df.collect()}


def _close(found, expected):
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        for a, b in zip(found[key], row, strict=True):
            assert a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)), (found[key], row)


@pytest.mark.parametrize("as_of", [dt.date(2018, 12, 29), dt.date(2018, 3, 3)])
def test_nowcast(spark, feed, as_of):
    folder, joined, items, _, _ = feed
    facts = joined["store_sales"].merge(items, on="item_key")
    day = pd.Timestamp(as_of)
    facts = facts[facts.week_begin <= day]
    loaded = facts.loaded_at.dt.tz_convert("UTC").dt.tz_localize(None).dt.normalize() if facts.loaded_at.dt.tz else facts.loaded_at.dt.normalize()
    facts = facts.assign(units=facts.units.fillna(0), seen=loaded <= day, delay=((loaded - facts.week_begin).dt.days // 7).clip(lower=0), age=(day - facts.week_begin).dt.days // 7)
    growth = {}
    seen = facts[facts.seen]
    for dept, rows in seen.groupby("dept_code"):
        for d in range(int(seen.delay.max()) + 1):
            old = rows[rows.age > d]
            before, after = old.units[old.delay <= d].sum(), old.units[old.delay <= d + 1].sum()
            growth[dept, d] = after / before if before > 0 and after > 0 else 1.0
    expected = {}
    for (sku, week), rows in facts.groupby(["sku", "fiscal_week"]):
        if rows.seen.any():
            factor = math.prod(growth[rows.dept_code.iloc[0], d] for d in range(int(rows.age.iloc[0]), int(seen.delay.max()) + 1))
            total = rows.units[rows.seen].sum()
            expected[sku, week] = (sku, week, total, total * factor, rows.units.sum())
    _close(_rows(demand_jobs.recent_week_nowcast(spark, folder, as_of)), expected)


def test_slow_sellers(spark, feed):
    folder, joined, items, weeks, _ = feed
    facts = joined["store_sales"].merge(items, on="item_key")
    facts = facts[facts.fiscal_week.between(201627, 201848) & facts.store.notna()]
    numbers = {w: i for i, w in enumerate(weeks.week_begin[weeks.fiscal_week.between(201627, 201848)], 1)}
    expected = {}
    for (sku, store), rows in facts.groupby(["sku", "store"]):
        units = np.zeros(127)
        for week, own in rows.groupby("week_begin").units.sum().items():
            units[numbers[week]] = max(own, 0)
        chance = size = k = 0
        for i in range(1, 105):
            chance += max(0.05, 1 / i) * ((units[i] > 0) - chance)
            if units[i] > 0:
                k += 1
                size += max(0.05, 1 / k) * (units[i] - size)
        if k:
            expected[sku, store, k] = (sku, store, k, chance, size, chance * size, units[105:].mean())
    _close(_rows(demand_jobs.intermittent_forecast(spark, folder)), expected)


def _gaps(sales: dict) -> dict:
    """Gaps by a loop over all weeks; ``sales``: ``{(sku, store): {week: (n, units)}}``."""
    everywhere: dict = defaultdict(int)
    for (sku, _), own in sales.items():
        for week, (n, _) in own.items():
            everywhere[sku, week] += n
    expected = {}
    for (sku, store), own in sales.items():
        span = [min(own) + dt.timedelta(7 * i) for i in range((max(own) - min(own)).days // 7 + 1)]
        others = {w: everywhere[sku, w] - own.get(w, (0, 0))[0] for w in span}
        total, runs = sum(others.values()), []
        for week in span:
            if week not in own:
                if runs and runs[-1][-1] == week - dt.timedelta(7):
                    runs[-1].append(week)
                else:
                    runs.append([week])
        n, units = (sum(v[i] for v in own.values()) for i in (0, 1))
        runs = [run for run in runs if total and math.exp(-sum(others[w] for w in run) * n / total) < 0.01]
        outside = total - sum(others[w] for run in runs for w in run)
        for run in runs:
            expected[sku, store, run[0]] = (sku, store, run[0], run[-1], len(run), sum(others[w] for w in run) * units / outside if outside else None)
    return expected


def test_lost_sales(spark, feed):
    folder, joined, items, _, _ = feed
    facts = joined["store_sales"].merge(items, on="item_key")
    facts = facts[facts.fiscal_week.between(201627, 201826) & facts.store.notna() & (facts.units > 0)]
    sales: dict = defaultdict(dict)
    for (sku, store, week), rows in facts.groupby(["sku", "store", "week_begin"]):
        sales[sku, store][week.date()] = (len(rows), rows.units.sum())
    _close(_rows(demand_jobs.lost_sales_estimate(spark, folder)), _gaps(sales))


def test_planted_gap_is_found(spark):
    # made-up sales: five stores sell 4 a week, the first one has nothing in weeks 20 to 29
    start = dt.date(2017, 1, 1)
    rows = [(1, store, start + dt.timedelta(7 * w), 2, 4.0) for store in range(5) for w in range(60) if store or not 20 <= w < 30]
    rows += [(2, 9, start, 1, 1.0), (2, 9, start + dt.timedelta(70), 1, 1.0)]  # sold nowhere else
    found = demand.shelf_gaps(spark.createDataFrame(rows, "sku bigint, store bigint, ds date, n bigint, units double")).collect()
    assert [tuple(r) for r in found] == [(1, 0, start + dt.timedelta(140), start + dt.timedelta(203), 10, pytest.approx(40.0))]


def test_odd_store_weeks(spark, feed):
    folder, joined, _, weeks, _ = feed
    facts = joined["store_sales"]
    counts = facts[facts.store.notna()].groupby(["store", "week_begin"]).size().unstack("week_begin", fill_value=0).reindex(columns=weeks.week_begin, fill_value=0)
    totals, expected = counts.sum(), {}
    for store, rows in counts.iterrows():
        at = np.flatnonzero(rows.to_numpy())
        own, total = rows.to_numpy()[at[0] : at[-1] + 1], totals.to_numpy()[at[0] : at[-1] + 1]
        share = total * own.sum() / total.sum()
        gap = 2 * (np.sqrt(own) - np.sqrt(share))
        score = (gap - np.median(gap)) / max(1, 1.4826 * np.median(np.abs(gap - np.median(gap))))
        for i in np.flatnonzero(np.abs(score) > 4):
            ds = weeks.week_begin[at[0] + i].date()
            expected[store, ds] = (store, ds, own[i], share[i], score[i])
    _close(_rows(demand_jobs.odd_store_weeks(spark, folder)), expected)


def test_lifetimes(spark, feed):
    folder, joined, items, weeks, stores = feed
    facts = pd.concat(joined.values()).merge(items, on="item_key")
    facts = facts[facts.store.notna() & (facts.units > 0)]
    begins = list(weeks.week_begin)
    closed = stores.dropna(subset=["closed_on"]).groupby("store").closed_on.max().to_dict()
    seen = defaultdict(list)
    for (_, store), rows in facts.groupby(["sku", "store"]):
        first, last = rows.week_begin.min(), rows.week_begin.max()
        if begins.index(first) >= 26:
            silent = sum(w > last and (store not in closed or w < pd.Timestamp(closed[store])) for w in begins)
            seen[rows.dept_code.iloc[0]].append(((last - first).days // 7 + 1, silent >= 26))
    expected = {}
    for dept, pairs in seen.items():
        staying = 1.0
        for age in sorted({weeks for weeks, ended in pairs if ended}):
            at_risk, ended = sum(w >= age for w, _ in pairs), sum(w == age and e for w, e in pairs)
            staying *= 1 - ended / at_risk
            expected[dept, age] = (dept, age, at_risk, ended, staying)
    assert expected
    _close(_rows(demand_jobs.sku_store_lifetime(spark, folder)), expected)


def test_substitutes(spark, feed):
    folder, joined, _, weeks, stores = feed
    items = pd.read_parquet(f"{folder}/products.parquet")[["item_key", "sku", "class_code"]]
    family = items.groupby("sku").class_code.min().to_dict()
    units = []
    for name, year in (("store_sales", 2018), ("next_year_sales", 2019)):
        facts = joined[name].merge(items, on="item_key")
        facts = facts[(facts.fiscal_week // 100 == year) & facts.store.notna()]
        units.append(facts.assign(units=facts.units.fillna(0)).groupby(["sku", "store"]).units.sum().to_dict())
    old, new = units
    last = weeks.week_begin[weeks.fiscal_week // 100 == 2019].max() + pd.Timedelta(days=6)
    closed = set(stores.store[pd.to_datetime(stores.closed_on) <= last])
    kept, dropped = defaultdict(set), defaultdict(set)
    for sku, store in old:
        if (sku, store) in new:
            kept[sku].add(store)
        elif store not in closed:
            dropped[sku].add(store)
    expected = {}
    for sku in list(dropped):
        for other in list(kept):
            left, stayed = dropped[sku] & kept[other], kept[sku] & kept[other]
            if sku == other or family[sku] != family[other] or not left or not stayed:
                continue
            lost, base = sum(old[sku, s] for s in left), sum(old[other, s] for s in stayed)
            if lost > 0 and base > 0:
                gained = sum(new[other, s] for s in left) - sum(old[other, s] for s in left) * sum(new[other, s] for s in stayed) / base
                expected[sku, other, len(left)] = (sku, other, len(left), lost, gained, gained / lost)
    assert expected
    _close(_rows(demand_jobs.substitute_skus(spark, folder)), expected)


def test_planted_shapes_are_found(spark):
    rng = np.random.default_rng(2)
    centres = rng.uniform(0, 4, (5, 12))
    of = np.repeat(np.arange(5), [40, 30, 20, 10, 5])  # made-up shapes: five patterns with little noise, and repeated ones
    shapes = centres[of] + rng.normal(0, 0.05, (len(of), 12))
    shapes[1:4] = shapes[0]
    df = spark.createDataFrame([(i, [float(v) for v in shape]) for i, shape in enumerate(shapes)], "sku bigint, shape array<double>")
    found = {r["sku"]: r["group"] for r in group_shapes(df, "sku", 5).collect()}
    assert [found[i] for i in range(len(of))] == [int(g) + 1 for g in of]
    few = {r["sku"]: (r["group"], round(r["distance"], 12)) for r in group_shapes(df.where("sku in (0, 1, 2, 50)"), "sku").collect()}
    assert few == {0: (1, 0.0), 1: (1, 0.0), 2: (1, 0.0), 50: (2, 0.0)}
    assert group_shapes(df.where("sku < 0"), "sku").count() == 0


def test_shape_groups_are_settled(spark, data_root):
    rows = demand_jobs.demand_shape_groups(spark, f"{data_root}/sf0.01").toPandas()
    shapes, group = np.array(rows["shape"].tolist()), rows["group"].to_numpy()
    assert shapes.shape[1] == 12 and sorted(set(group)) == list(range(1, 9))
    assert np.allclose(shapes.mean(1), 1.0)
    sizes = np.bincount(group)[1:]
    assert (np.diff(sizes) <= 0).all()
    centres = np.array([shapes[group == g].mean(0) for g in range(1, 9)])
    distance = ((shapes[:, None] - centres[None]) ** 2).sum(2)
    assert np.allclose(distance[np.arange(len(group)), group - 1], rows["distance"])
    assert (distance.min(1) >= rows["distance"] - 1e-9).all()
    # none of many other starts does better by more than 5 percent
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(200):
        other = shapes[rng.choice(len(shapes), 8, replace=False)]
        for _ in range(50):
            near = ((shapes[:, None] - other[None]) ** 2).sum(2).argmin(1)
            other = np.array([shapes[near == g].mean(0) if (near == g).any() else other[g] for g in range(8)])
        best = min(best, ((shapes[:, None] - other[None]) ** 2).sum(2).min(1).sum())
    assert rows["distance"].sum() <= 1.05 * best


def test_no_feed(spark):
    empty = spark.createDataFrame([], "store bigint, week_begin date, rows bigint, dept_code int, age int, delay int, units double, sku bigint, ds date, n bigint, weeks int, ended boolean, week int")
    assert demand.run_off_factors(empty.select("dept_code", "age", "delay", "units"), "dept_code").count() == 0
    assert demand.shelf_gaps(empty.select("sku", "store", "ds", "n", "units")).count() == 0
    assert demand.staying_curve(empty.select("dept_code", "weeks", "ended"), "dept_code").count() == 0
    assert demand.smoothed_demand(empty.select("sku", "week", "units"), ["sku"], 104).where(F.lit(True)).count() == 0
