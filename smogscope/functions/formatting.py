"""Number-to-text rendering for the report files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(x: str | Column) -> Column:
    """A double as the shortest decimal that reads back to it, e.g. 15.0 or -93.0.

    Spark's string cast already gives that text for ordinary magnitudes; for
    values it would write in E notation (below 1e-3 or from 1e7 up) the
    digits are taken from an exact decimal cast and trailing zeros are cut,
    keeping at least one digit after the point.
    """
    x = _col(x)
    plain = x.cast("string")
    exact = F.when(F.abs(x) < 1, x.cast("decimal(38,37)").cast("string")).otherwise(x.cast("decimal(38,18)").cast("string"))
    expanded = F.regexp_replace(exact, r"0+$", "")
    expanded = F.when(expanded.endswith("."), F.concat(expanded, F.lit("0"))).otherwise(expanded)
    return F.when(plain.contains("E"), expanded).otherwise(plain)


def padded_magnitude(x: str | Column) -> Column:
    """A non-negative magnitude with 8 decimals, zero-padded to 14 characters."""
    return F.format_string("%014.8f", _col(x))


def two_digit(n: str | Column) -> Column:
    """An integer zero-padded to two digits (week numbers)."""
    return F.format_string("%02d", _col(n))
