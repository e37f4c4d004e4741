"""Column expressions for fields of Common and Combined Log Format lines.

``host ident user [dd/MMM/yyyy:HH:mm:ss Z] "method path protocol" status bytes``
optionally followed by ``"referrer" "user agent"`` and more fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# English month abbreviations as written in log timestamps.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
_MONTH_ALT = "|".join(MONTHS)

LOG_DATE_FORMAT = "dd/MMM/yyyy"
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Characters up to U+0020, which a Java-style trim removes from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

_STRICT_DAY = f"^[0-9]{{2}}/(?:{_MONTH_ALT})/[0-9]{{4}}\\z"
_STRICT_TIME = f"^[0-9]{{2}}/(?:{_MONTH_ALT})/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}\\z"


def bracket_text(line: Column) -> Column:
    """Text between the first ``[`` and the first ``]``; null when ``]`` comes first or either is missing."""
    inner = F.regexp_extract_all(line, F.lit("^[^\\[\\]]*\\[([^\\]]*)\\]"), 1)
    return F.get(inner, 0)


def log_date(line: Column) -> Column:
    """The logged day as written (``dd/MMM/yyyy``): bracket text up to its first ``:``.

    Null when the brackets are missing or reversed or there is no ``:``; empty when
    nothing precedes it.
    """
    return F.get(F.regexp_extract_all(line, F.lit("^[^\\[\\]]*\\[([^\\]:]*):[^\\]]*\\]"), F.lit(1)), 0)


def event_time(line: Column) -> Column:
    """The bracketed time converted to a UTC instant.

    Only ``dd/MMM/yyyy:HH:mm:ss +hhmm`` with an English month written with an
    upper-case first letter is accepted; anything else, including impossible
    dates and times, gives null.
    """
    t = bracket_text(line)
    return F.when(t.rlike(_STRICT_TIME), F.try_to_timestamp(t, F.lit(LOG_TIME_FORMAT)))


def utc_offset(line: Column) -> Column:
    """The ``+hhmm`` / ``-hhmm`` written after the time inside the brackets."""
    t = bracket_text(line)
    return F.when(t.rlike(_STRICT_TIME), F.substring(t, 22, 5))


def local_time(line: Column) -> Column:
    """The written date and time with the offset ignored, as a timestamp without time zone.

    Null unless the bracketed time is valid (see ``event_time``).  Built from the
    written day plus a day-time interval, so no session time zone (and none of
    its daylight-saving gaps) is involved.
    """
    t = bracket_text(line)
    day = F.try_to_date(F.substring(t, 1, 11), LOG_DATE_FORMAT).cast("timestamp_ntz")
    clock = F.make_dt_interval(
        F.lit(0),
        F.substring(t, 13, 2).cast("int"),
        F.substring(t, 16, 2).cast("int"),
        F.substring(t, 19, 2).cast("int"),
    )
    return F.when(event_time(line).isNotNull(), day + clock)


def calendar_day(log_date_col: Column) -> Column:
    """``dd/MMM/yyyy`` text as a date; null unless it is a valid date in exactly that form."""
    return F.when(log_date_col.rlike(_STRICT_DAY), F.try_to_date(log_date_col, LOG_DATE_FORMAT))


def file_day(file_name: Column) -> Column:
    """The ``yyyy/mm/dd`` directory just above the base name of a delivered log file."""
    m = F.regexp_extract(file_name, "([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*\\z", 1)
    return F.when(m != "", F.try_to_date(m, "yyyy/MM/dd"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC minute, hour...)."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def is_status_code(status: Column, first: str = "1-5") -> Column:
    """True when the status is exactly three ASCII digits whose first is in ``first``."""
    return status.rlike(f"^[{first}][0-9]{{2}}\\z")


def status_class(status: Column) -> Column:
    """``2xx`` style class for three-digit statuses starting 1 to 5, else ``other``."""
    return F.when(is_status_code(status), F.concat(F.substring(status, 1, 1), F.lit("xx"))).otherwise(
        F.lit("other")
    )


def quote_segment(line: Column, i: int) -> Column:
    """Segment ``i`` (0-based) of the line split on ``"``, null when absent.

    A segment is absent when the line has fewer than ``i`` quotes, or when it and
    everything after it is empty (trailing empty segments are dropped).  The
    common case, a non-empty segment, costs two byte-level searches; only an
    empty one pays for the check of what follows.
    """
    seg = F.substring_index(F.substring_index(line, '"', i + 1), '"', -1)
    if i == 0:
        return F.when(~line.rlike('^"+\\z'), seg)
    enough_quotes = F.octet_length(F.substring_index(line, '"', i)) < F.octet_length(line)
    after = F.regexp_extract(line, '(?s)^(?:[^"]*"){%d}(.*)' % (i + 1), 1)
    return F.when(enough_quotes, F.when(seg != "", seg).when(after.rlike('[^"]'), F.lit("")))


def referrer(line: Column) -> Column:
    """Segment 3 of the line split on ``"``: the referrer of a Combined Log Format line."""
    return quote_segment(line, 3)


def user_agent(line: Column) -> Column:
    """Segment 5 of the line split on ``"``: the user agent of a Combined Log Format line."""
    return quote_segment(line, 5)


def response_micros(line: Column) -> Column:
    """Response time in microseconds that some servers write after the user agent; null unless digits within 64 bits."""
    text = F.btrim(quote_segment(line, 6), F.lit(CONTROL_AND_SPACE))
    return F.when(text.rlike("^[0-9]+\\z"), text.try_cast("bigint"))


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL: after the first ``://`` up to ``/``, ``?``, ``:`` or the end.

    Null when there is no ``://`` or the host is empty.
    """
    h = F.lower(F.regexp_extract(url, "://([^/?:]*)", 1))
    return F.when(h != "", h)


def url_path(url: Column) -> Column:
    """Path of a URL after its host, with the query string removed ('' when none)."""
    return F.regexp_extract(url, "://[^/?]*(/[^?]*)?", 1)


