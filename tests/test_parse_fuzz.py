"""Differential test of the parser against a direct Python rendering of the field rules,
on random lines built from delimiter-heavy pieces."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loglens.operators.parse import LOG_FIELDS, parse_access_log


def java_split(s, sep):
    """str.split with trailing empty tokens dropped, as Java's String.split(sep) does."""
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts if s != "" else [""]


def expected(line):
    sp = java_split(line, " ")
    q = java_split(line, '"')
    host = sp[0] if sp else None
    req = java_split(q[1], " ") if len(q) > 1 else []
    method = req[0] if len(req) > 0 else None
    path = req[1] if len(req) > 1 else None
    start, end = line.find("["), line.find("]")
    inside = line[start + 1 : end] if 0 <= start < end else ""
    log_date = inside[: inside.find(":")] if ":" in inside else None
    if len(q) > 2:
        tail = java_split(q[2].strip("".join(chr(c) for c in range(0x21))), " ")
    else:
        tail = []
    status = tail[0] if len(tail) > 0 else None
    bytes_raw = tail[1] if len(tail) > 1 else None
    b = None
    if bytes_raw is not None and re.fullmatch(r"[+-]?[0-9]+", bytes_raw):
        v = int(bytes_raw)
        b = v if -(2**63) <= v < 2**63 else None
    return (host, method, path, log_date, status, bytes_raw, len(sp) >= 7, b)


PIECES = [" ", "  ", '"', '""', "[", "]", ":", "-", "GET", "/a?b=1", "200", "404", "12", "+7", "-4", "1.5",
          "\t", "\x00", "19/Dec/2020", "10.0.0.1", "x", "HTTP/1.1", "99999999999999999999"]


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=14).map("".join), min_size=1, max_size=40))
def test_parser_matches_field_rules(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "id int, line string")
    got = {r.id: tuple(r[f] for f in LOG_FIELDS) for r in parse_access_log(df).collect()}
    for i, s in enumerate(lines):
        assert got[i] == expected(s), s
