"""Scalar column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A request line names a SKU when, trimmed, it is ASCII digits optionally
# followed by a decimal point and zeros (spreadsheets export 123 as "123.0").
SKU_TEXT_PATTERN = r"^[0-9]+(\.0*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_label(c: Column | str) -> Column:
    """Replace each run of characters other than ASCII letters and digits by one space.

    The result is not trimmed, so a label ending in punctuation keeps a
    trailing space.
    """
    return F.regexp_replace(_col(c), r"[^a-zA-Z0-9]+", " ")


def relative_gap(a: Column | str, b: Column | str) -> Column:
    """Signed symmetric difference ``(a - b) / (0.5 * (a + b))``; null when ``a + b = 0``."""
    a, b = _col(a), _col(b)
    return F.try_divide(a - b, F.lit(0.5) * (a + b))


def round_percent(fraction: Column | str) -> Column:
    """``100 * fraction`` rounded half to even, as a whole number."""
    return F.bround(_col(fraction) * F.lit(100.0), 0).cast("bigint")


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_sku(raw: Column | str) -> Column:
    """Parse a typed SKU: trimmed digits, optionally with ``.0...``; null otherwise.

    Leading zeros are allowed. Values too large for a bigint give null.
    """
    text = trim_space(raw)
    digits = F.regexp_extract(text, r"^([0-9]+)", 1)
    return F.when(text.rlike(SKU_TEXT_PATTERN), digits.try_cast("bigint"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = F.lit(86_400_000_000)
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def weekly_step(ds: Column | str, steps: Column | str | int) -> Column:
    """``ds + 7 * steps`` days."""
    s = F.lit(steps) if isinstance(steps, int) else _col(steps)
    return F.date_add(_col(ds), (s * F.lit(7)).cast("int"))
