"""Token extraction for word counts.

A token is a maximal run of characters other than space, tab, line feed,
carriage return and form feed.  Vertical tab and no-break space are token
characters.  Case, punctuation and exact code points are kept: there is no
folding or Unicode normalisation, so 'The' and 'the' are different words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: one or more characters that are not space, tab, LF, CR or form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(text: str | Column) -> Column:
    """All tokens of a line, in order, as an array<string>."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)
