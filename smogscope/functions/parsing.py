"""Strict text-to-number checks used by the ingest jobs.

A field is accepted only when it is an optional minus sign followed by ASCII
digits, with nothing else around it (no spaces, plus sign, point or
exponent), and the value fits the target integer type.  Spark's own casts
trim whitespace and the CSV reader turns empty fields into NULL, so the
checks are spelled out here instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign and at least one ASCII digit, anchored at both ends.
INTEGER_TEXT = r"^-?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(text: str | Column) -> Column:
    """True when the text is a plain decimal integer (no range check)."""
    return _col(text).rlike(INTEGER_TEXT)


def parse_int(text: str | Column) -> Column:
    """The 32-bit value of a plain decimal integer, else NULL."""
    t = _col(text)
    return F.when(is_integer_text(t), t.try_cast("int"))


def parse_long(text: str | Column) -> Column:
    """The 64-bit value of a plain decimal integer, else NULL."""
    t = _col(text)
    return F.when(is_integer_text(t), t.try_cast("bigint"))
