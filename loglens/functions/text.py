"""String column helpers with the semantics of line-oriented log tools.

All helpers are built from Spark's own expressions so that they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_hidden_file(path: Column) -> Column:
    """True for files that file readers skip: base names starting with ``_`` or ``.``."""
    base = F.substring_index(path, "/", -1)
    return base.startswith("_") | base.startswith(".")


def strip_query(path: Column) -> Column:
    """The path up to its first ``?`` (the whole path when there is none)."""
    return F.substring_index(path, "?", 1)


def is_ascii_int(s: Column) -> Column:
    """True when ``s`` is an optional sign followed by ASCII digits only."""
    return s.rlike("^[+-]?[0-9]+\\z")


def parse_int64(s: Column) -> Column:
    """``s`` as a signed 64-bit integer, null unless it is a sign plus ASCII digits in range."""
    return F.when(is_ascii_int(s), s.try_cast("bigint"))
