from pyspark.sql import functions as F

from edge_log import EDGE_PARSED, edge_lines_df
from loglens.operators.parse import LOG_FIELDS, parse_access_log


def test_parse_edge_lines(spark):
    parsed = parse_access_log(edge_lines_df(spark)).orderBy("id").collect()
    assert [tuple(r[f] for f in LOG_FIELDS) for r in parsed] == EDGE_PARSED


def test_parse_keeps_other_columns_and_every_row(spark):
    df = edge_lines_df(spark)
    parsed = parse_access_log(df, keep_line=True)
    assert parsed.columns == ["id", "line", *LOG_FIELDS]
    assert parsed.count() == df.count()


def test_event_time_strict_form(spark):
    lines = [
        ("a", 'h - - [19/Dec/2020:10:00:00 -0700] "GET / HTTP/1.1" 200 1', "2020-12-19 17:00:00"),
        ("b", 'h - - [01/Jan/2021:00:30:00 +0530] "GET / HTTP/1.1" 200 1', "2020-12-31 19:00:00"),
        ("c", 'h - - [19/dec/2020:10:00:00 -0700] "GET / HTTP/1.1" 200 1', None),
        ("d", 'h - - [31/Feb/2021:10:00:00 -0700] "GET / HTTP/1.1" 200 1', None),
        ("e", 'h - - [19/Dec/2020:10:00:00] "GET / HTTP/1.1" 200 1', None),
        ("f", 'h - - ]19/Dec/2020:10:00:00 -0700[ "GET / HTTP/1.1" 200 1', None),
        ("g", 'h - - [9/Dec/2020:10:00:00 -0700] "GET / HTTP/1.1" 200 1', None),
        ("h", 'h - - [19/Dec/2020:24:00:00 -0700] "GET / HTTP/1.1" 200 1', None),
    ]
    df = spark.createDataFrame(lines, "id string, line string, expected string")
    out = parse_access_log(df, with_time=True).select(
        "id", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss").alias("t"), "expected"
    )
    for r in out.collect():
        assert r.t == r.expected, r.id


def test_bytes_ranges(spark):
    raws = ["9223372036854775807", "9223372036854775808", "-9223372036854775808", "0x1F", "1,024", " 7", "٣"]
    lines = [(r, f'h - - [19/Dec/2020:10:00:00 -0700] "GET / HTTP/1.1" 200 {r}') for r in raws]
    df = spark.createDataFrame(lines, "raw string, line string")
    got = {r.raw: r.bytes for r in parse_access_log(df).collect()}
    assert got["9223372036854775807"] == 9223372036854775807
    assert got["9223372036854775808"] is None
    assert got["-9223372036854775808"] == -9223372036854775808
    assert got["0x1F"] is None and got["1,024"] is None and got["٣"] is None
