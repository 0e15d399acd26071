"""Holiday tables: the built-in list, stacking, validation and flags per week.

A holiday table has one row per occurrence, ``(holiday, ds)``. It grows with
the years covered, not with sales, but flags are still computed with joins
and grouping rather than on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.sources.tables import HOLIDAYS_SCHEMA

# Built-in US public holidays used when the caller gives no holiday table:
# names and dates as given (35 rows). Labor Day 2017-09-03 and Columbus Day
# 2015-10-08 look like year typos but are kept as given.
US_PUBLIC_HOLIDAYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("New Year's Day", ("2017-01-01", "2018-01-01", "2019-01-01")),
    ("Birthday of Martin Luther King, Jr.", ("2017-01-16", "2018-01-15")),
    ("Washington's Birthday", ("2016-02-15", "2017-02-20", "2018-02-19")),
    ("Memorial Day", ("2016-05-30", "2017-05-29", "2018-05-28")),
    ("Independence Day", ("2015-07-04", "2016-07-04", "2017-07-04", "2018-07-04")),
    ("Labor Day", ("2015-09-07", "2016-09-05", "2017-09-04", "2017-09-03")),
    ("Columbus Day", ("2015-10-12", "2016-10-10", "2017-10-09", "2015-10-08")),
    ("Veteran's Day", ("2015-11-11", "2016-11-11", "2017-11-11", "2018-11-12")),
    ("Thanksgiving Day", ("2015-11-26", "2016-11-24", "2017-11-23", "2018-11-22")),
    ("Christmas", ("2015-12-25", "2016-12-25", "2017-12-25", "2018-12-25")),
)


def builtin_holidays(spark: SparkSession) -> DataFrame:
    """The built-in holiday list as a ``(holiday, ds)`` frame, in source order."""
    rows = [
        (name, dt.date.fromisoformat(day)) for name, days in US_PUBLIC_HOLIDAYS for day in days
    ]
    return spark.createDataFrame(rows, HOLIDAYS_SCHEMA)


def default_holidays(spark: SparkSession, caller: DataFrame | None, caller_gives: bool = False) -> DataFrame:
    """The caller's holiday table when given and non-empty, else the built-in list."""
    if caller is None or not caller_gives or caller.isEmpty():
        return builtin_holidays(spark)
    return caller.select("holiday", "ds")


def combine_holidays(*tables: DataFrame) -> DataFrame:
    """Stack holiday tables by column name, keeping every row (no de-duplication)."""
    first, *rest = [t.select("holiday", "ds") for t in tables]
    for t in rest:
        first = first.unionByName(t)
    return first


def _flags(dates: DataFrame, hits: DataFrame) -> DataFrame:
    """Group matched ``(ds, holiday)`` pairs onto every date, sorted and distinct."""
    names = hits.groupBy("ds").agg(F.array_sort(F.collect_set("holiday")).alias("holidays"))
    return (
        dates.join(names, "ds", "left")
        .select(
            "ds",
            F.coalesce(F.col("holidays"), F.array().cast("array<string>")).alias("holidays"),
        )
        .withColumn("n_holidays", F.size("holidays").cast("int"))
    )


def holiday_flags_exact(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Flag each date in ``dates`` (column ``ds``) with the holidays dated exactly on it.

    Names are compared as written; repeats collapse. A holiday that falls on
    another day of the week never matches a week-start date.
    """
    dates = dates.select("ds").distinct()
    hits = holidays.select("holiday", "ds").join(dates, "ds", "left_semi")
    return _flags(dates, hits)


def holiday_flags_week(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Flag each fiscal week with every holiday falling on any of its days.

    Holidays dated outside the calendar (such as a mistyped year) drop out.
    """
    days = calendar.select(F.col("calendar_date").alias("day"), F.col("week_begin").alias("ds"))
    hits = holidays.select("holiday", F.col("ds").alias("day")).join(days, "day").select("ds", "holiday")
    weeks = calendar.select(F.col("week_begin").alias("ds")).distinct()
    return _flags(weeks, hits)


def holidays_on_week_starts(holidays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Move each holiday to the start of the fiscal week holding its date.

    Rows dated outside the calendar drop out. Exact matching on the result
    then credits a holiday to its whole week.
    """
    days = calendar.select(F.col("calendar_date").alias("ds"), F.col("week_begin"))
    return holidays.select("holiday", "ds").join(days, "ds").select("holiday", F.col("week_begin").alias("ds"))


def normalized_name(c: F.Column) -> F.Column:
    """Holiday name trimmed, inner white-space runs made one space, lower-cased."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def holiday_table_check(holidays: DataFrame, calendar: DataFrame) -> DataFrame:
    """Report each distinct ``(holiday, ds)`` with the checks a holiday table should pass.

    ``copies`` (rows), ``in_calendar`` (a calendar day), ``norm_name`` and
    ``name_variants`` (raw spellings sharing it), ``on_week_start`` (a
    week-start date), plus ``suspicious`` when any check fails.
    """
    counted = holidays.groupBy("holiday", "ds").agg(F.count(F.lit(1)).alias("copies"))
    counted = counted.withColumn("norm_name", normalized_name(F.col("holiday")))
    variants = counted.groupBy("norm_name").agg(F.count_distinct("holiday").alias("name_variants"))
    days = calendar.select(F.col("calendar_date").alias("ds"), F.lit(True).alias("in_calendar")).distinct()
    starts = calendar.select(F.col("week_begin").alias("ds"), F.lit(True).alias("on_week_start")).distinct()
    return (
        counted.join(variants, "norm_name")
        .join(days, "ds", "left")
        .join(starts, "ds", "left")
        .select(
            "holiday",
            "ds",
            "copies",
            F.coalesce(F.col("in_calendar"), F.lit(False)).alias("in_calendar"),
            "norm_name",
            "name_variants",
            F.coalesce(F.col("on_week_start"), F.lit(False)).alias("on_week_start"),
        )
        .withColumn(
            "suspicious",
            (F.col("copies") > 1) | ~F.col("in_calendar") | (F.col("name_variants") > 1),
        )
    )
