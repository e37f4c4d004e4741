"""Raw access-log lines to a typed table.

Each field is cut out on its own, so a malformed line keeps whatever fields it
has; the operators that consume the table decide which fields they require.

Fields follow the split rules of line-oriented log tools: split on one literal
character (space or ``"``), keep leading and inner empty tokens, drop trailing
empty ones.  Rather than splitting whole lines into arrays (the user agent and
long query strings would be cut into tokens nobody reads), every field is found
with anchored, allocation-light expressions: ``substring_index`` and ``locate``
walk to the delimiter they need and stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.logfields import CONTROL_AND_SPACE, event_time, log_date, quote_segment
from loglens.functions.text import parse_int64

LOG_FIELDS = ("host", "method", "path", "log_date", "status", "bytes_raw", "has_7_tokens", "bytes")


def _first_token(s: Column) -> Column:
    """First space token with trailing empty tokens dropped: null for a string of only spaces."""
    return F.when(~s.rlike("^ +\\z"), F.substring_index(s, " ", 1))


def _second_token(s: Column) -> Column:
    """Second space token, null unless some non-space character follows the first space."""
    tok = F.substring_index(F.substring_index(s, " ", 2), " ", -1)
    has_space = F.octet_length(F.substring_index(s, " ", 1)) < F.octet_length(s)
    after = F.regexp_extract(s, "(?s)^[^ ]* (.*)", 1)
    return F.when(has_space, F.when(tok != "", tok).when(after.rlike("[^ ]"), F.lit("")))


def parse_access_log(
    lines: DataFrame, col: str = "line", keep_line: bool = False, with_time: bool = False
) -> DataFrame:
    """Add the typed log fields of ``col`` and drop it (unless ``keep_line``).

    Every input row gives one output row; other columns pass through.

    * ``host``: first space token; ``''`` for an empty line or one starting with a
      space, null for a line of only spaces.
    * ``method``, ``path``: first and second space token of the request, the text
      between the first and second ``"`` (backslash escapes are not honoured).
    * ``log_date``: the logged day, ``dd/MMM/yyyy`` as written.
    * ``status``, ``bytes_raw``: first and second space token of the text after
      the request, trimmed of characters up to U+0020.
    * ``has_7_tokens``: the line has at least seven space tokens.
    * ``bytes``: ``bytes_raw`` as a signed 64-bit integer, null unless it is an
      optional sign plus ASCII digits within range.
    * ``event_time`` (only with ``with_time``): the bracketed time as a UTC
      instant, null unless it is exactly ``dd/MMM/yyyy:HH:mm:ss +hhmm``.
    """
    line = F.col(col)
    passthrough = [F.col(c) for c in lines.columns if c != col or keep_line]
    timed = ["event_time"] if with_time else []
    # Stage the two quoted segments once; the fields below read them.
    staged = lines.select(
        *passthrough,
        _first_token(line).alias("host"),
        quote_segment(line, 1).alias("_request"),
        F.btrim(quote_segment(line, 2), F.lit(CONTROL_AND_SPACE)).alias("_tail"),
        log_date(line).alias("log_date"),
        F.coalesce(line.rlike("^(?:[^ ]* ){6} *[^ ]"), F.lit(False)).alias("has_7_tokens"),
        *([event_time(line).alias("event_time")] if with_time else []),
    )
    request, tail = F.col("_request"), F.col("_tail")
    typed = staged.select(
        *passthrough,
        "host",
        _first_token(request).alias("method"),
        _second_token(request).alias("path"),
        "log_date",
        F.substring_index(tail, " ", 1).alias("status"),
        F.when(F.locate(" ", tail) > 0, F.substring_index(F.substring_index(tail, " ", 2), " ", -1)).alias(
            "bytes_raw"
        ),
        "has_7_tokens",
        *timed,
    )
    return typed.withColumn("bytes", parse_int64(F.col("bytes_raw")))
