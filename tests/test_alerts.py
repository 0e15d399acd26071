"""Alerts for silent items: the stream against a plain loop over all sale days, also across restarts."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np

import tables as small
from weekcast.sources.tables import SALES_SCHEMA
from weekcast.streaming.alerts import AlertSink, run_alerts
from weekcast.streaming.feed import feed_stream


def _expected(rows) -> set:
    sold = defaultdict(set)
    for sku, day, store, units, loaded in rows:
        if units and units > 0 and store is not None and 0 <= (loaded.date() - day).days <= 7:
            sold[sku, store].add(day)
    latest = max(max(days) for days in sold.values())
    alerts = set()
    for (sku, store), days in sold.items():
        days = sorted(days)
        for n, day in enumerate(days, 1):
            if n >= 10:
                patience = max(28, 6 * (day - days[0]).days // (n - 1))
                followed = n < len(days) and (days[n] - day).days <= patience
                if not followed and (latest - day).days > patience + 7:
                    alerts.add((sku, store, day, n, patience))
    return alerts


def test_alerts_equal_a_plain_loop_and_survive_restarts(spark, scratch_dir):
    # made-up sales: items with different rhythms that stop, start again, or are reported late
    rng, start, rows = np.random.default_rng(4), dt.date(2015, 2, 1), []
    for sku in range(1, 9):
        for store in (1, 2, None):
            day = start + dt.timedelta(int(rng.integers(0, 60)))
            while day < start + dt.timedelta(600):
                late = int(rng.choice([0, 1, 1, 1, 3, 7, 8, 40]))
                rows.append((sku, day, store, float(rng.choice([1.0, 2.0, -1.0])), dt.datetime.combine(day, dt.time(12)) + dt.timedelta(late)))
                rows += rows[-1:] * int(rng.random() < 0.1)
                day += dt.timedelta(int(rng.integers(1, 4 + sku)) if rng.random() > 0.03 else int(rng.integers(25, 120)))
    rows.append((1, dt.date(2016, 9, 20), 1, None, dt.datetime(2016, 9, 21)))
    rows.sort(key=lambda row: row[4])
    landing, out, checkpoint = (os.path.join(scratch_dir, name) for name in ("landing", "out", "checkpoint"))
    products, calendar = small.products(spark, range(1, 9)), small.calendar(spark)
    found = None
    for part, chunk in enumerate(np.array_split(np.arange(len(rows)), 5)):
        data = [(int(rows[i][1].strftime("%Y%m%d")), 10_000 + rows[i][0], rows[i][2], rows[i][3], rows[i][4]) for i in chunk]
        spark.createDataFrame(data, SALES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if part in (1, 2, 4):  # the stream stops and goes on with what has come since
            found = run_alerts(feed_stream(spark, landing, 1), products, calendar, out, checkpoint)
    alerts = [tuple(row) for row in found.collect()]
    assert len(alerts) == len(set(alerts)) and len(alerts) > 5
    assert set(alerts) == _expected(rows)
    again = run_alerts(feed_stream(spark, landing, 1), products, calendar, out, checkpoint)
    assert again.count() == len(alerts)


def test_repeated_batch_replaces_its_alerts(spark, scratch_dir):
    # made-up sales: ten days in a row, then another item sells long after
    days = [dt.date(2015, 3, 1) + dt.timedelta(i) for i in range(10)]
    rows = [(day, 10_001) for day in days] + [(dt.date(2015, 6, 1), 10_002)]
    batch = spark.createDataFrame([(int(day.strftime("%Y%m%d")), item, 1, 1.0, dt.datetime.combine(day, dt.time(12))) for day, item in rows], SALES_SCHEMA)
    sink = AlertSink(small.products(spark, range(1, 9)), small.calendar(spark), scratch_dir)
    for batch_id in (0, 1, 1, 2, 2):
        sink(batch if batch_id == 0 else batch.limit(0), batch_id)
    assert [tuple(row)[:5] for row in spark.read.parquet(scratch_dir).collect()] == [(1, 1, days[-1], 10, 28)]
