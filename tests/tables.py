"""Small hand-built retail tables for edge-case tests."""

from __future__ import annotations

import datetime as dt

from weekcast.sources.tables import CALENDAR_SCHEMA, PRODUCTS_SCHEMA, SALES_SCHEMA

FIRST_SUNDAY = dt.date(2015, 1, 4)


def week_start(fiscal_week: int) -> dt.date:
    """Week-start date of a fiscal week in a calendar of 52-week years from 2015."""
    year, week = divmod(fiscal_week, 100)
    return FIRST_SUNDAY + dt.timedelta(weeks=(year - 2015) * 52 + week - 1)


def calendar(spark, years: int = 5):
    rows = []
    for i in range(years * 52 * 7):
        day = FIRST_SUNDAY + dt.timedelta(days=i)
        w = i // 7
        fiscal_year = 2015 + w // 52
        rows.append((int(day.strftime("%Y%m%d")), day, FIRST_SUNDAY + dt.timedelta(weeks=w),
                     fiscal_year * 100 + w % 52 + 1, fiscal_year, (w % 52) // 4 + 1))
    return spark.createDataFrame(rows, CALENDAR_SCHEMA)


def products(spark, skus):
    rows = [(10_000 + sku, sku, f"Item {sku}", 1, "Class", 1, "Dept", None, None) for sku in skus]
    return spark.createDataFrame(rows, PRODUCTS_SCHEMA)


def sales(spark, rows):
    """rows: (sku, day, store, units); the item key is 10000 + sku."""
    loaded = dt.datetime(2019, 1, 1)
    data = [(int(day.strftime("%Y%m%d")), 10_000 + sku, store, units, loaded) for sku, day, store, units in rows]
    return spark.createDataFrame(data, SALES_SCHEMA)
