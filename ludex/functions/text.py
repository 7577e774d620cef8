"""Column expressions for cleaning scraped text.

All but ``html_unescape`` are JVM-side expressions and stay inside whole-stage
code generation.  HTML entity decoding has no built-in, so it is an
Arrow-batched pandas UDF around the standard library's ``html.unescape``.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Plain decimal or integer text, optionally signed, as a number reader accepts it.
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_WHOLE = r"^[+-]?[0-9]+$"
# Spaces, tabs, carriage returns, newlines, form feeds and vertical tabs.
_WHITE = r"[ \t\r\n\f\u000B]+"


def strip_white(c: Column) -> Column:
    """Remove all white space (not just spaces, unlike ``trim``)."""
    return F.regexp_replace(c, _WHITE, "")


def trim_white(c: Column) -> Column:
    """Remove surrounding white space of any kind."""
    return F.regexp_replace(c, r"^[ \t\r\n\f\u000B]+|[ \t\r\n\f\u000B]+$", "")


def is_blank(c: Column) -> Column:
    """True when the text is '' or only white space (null stays null)."""
    return F.regexp_like(c, F.lit(r"^[ \t\r\n\f\u000B]*$"))


def parse_decimal(c: Column) -> Column:
    """Text read as a finite double after trimming; null for N/A, NaN or junk."""
    t = trim_white(c)
    value = t.try_cast("double")
    return F.when(F.regexp_like(t, F.lit(_DECIMAL)) & (F.abs(value) < float("inf")), value)


def parse_whole(c: Column) -> Column:
    """Trimmed text of an optional sign and ASCII digits as a long, else null."""
    t = trim_white(c)
    return F.when(F.regexp_like(t, F.lit(_WHOLE)), t.try_cast("long"))


def split_tags(c: Column) -> Column:
    """Split a ', '-joined tag string; null and '' give an empty list."""
    return F.when((c.isNull()) | (c == ""), F.array().cast("array<string>")).otherwise(F.split(c, ", ", -1))


@F.pandas_udf(StringType())
def html_unescape(s: pd.Series) -> pd.Series:
    """Decode HTML named and numeric character references."""
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) else v)


def page_count(total: Column, per_page: int = 100) -> Column:
    """ceil(total / per_page); 0 gives 0."""
    return F.floor((total + F.lit(per_page - 1)) / F.lit(per_page)).cast("long")
