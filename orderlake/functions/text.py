"""Text column helpers: strip, first line, white-space collapse, blank tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions import patterns as P


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware, unlike ``trim``)."""
    return F.regexp_replace(c, P.STRIP, "")


def first_line(c: Column) -> Column:
    return F.get(F.split(c, P.LINE_BREAK), 0)


def clean(c: Column) -> Column:
    """First line only, white-space runs to one space, ends stripped; '' becomes null."""
    collapsed = F.trim(F.regexp_replace(first_line(c), P.WHITESPACE_RUN, " "))
    return F.nullif(collapsed, F.lit(""))


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(~c.rlike(r"(?U)\S"), F.lit(True))


def non_blank(c: Column) -> Column:
    return ~is_blank(c)


def matched_group(text: Column, pattern: str, group: int = 1) -> Column:
    """The group of the first match, or null when the pattern does not match at all."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))
