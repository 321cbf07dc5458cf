"""Text clean-up as Spark column expressions (JVM side, inside codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode white space, non-breaking spaces included.
_WS = r"(?U)\s+"
_EDGE_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(col, _EDGE_WS, "")


def collapse_ws(col: Column) -> Column:
    """Collapse runs of Unicode white space to one space and trim.

    After the collapse the only white space left at either end is a single
    plain space, so a plain trim finishes the job.
    """
    return F.trim(F.regexp_replace(col, _WS, " "))


def blank_to_null(col: Column) -> Column:
    return F.when(col != "", col)


def clean_text(col: Column) -> Column:
    """Page text as the catalogue stores it: collapsed, trimmed, empty is null."""
    return blank_to_null(collapse_ws(col))


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text.

    Searches for the first non-space character, so a long page costs no more
    than its leading white space.
    """
    return col.isNull() | ~col.rlike(r"(?U)\S")


def last_path_segment(url: Column) -> Column:
    """Text after the last '/' of a url's path (query and fragment removed)."""
    return F.substring_index(F.regexp_extract(url, r"^([^?#]*)", 1), "/", -1)
