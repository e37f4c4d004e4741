"""A hand-written access log covering malformed lines, ties and size edge cases.

The lines are made up for the tests; the addresses are documentation ranges.
"""

EDGE_LINES = [
    '96.32.128.5 - - [19/Dec/2020:10:00:00 -0700] "GET /images/smilies/a.png HTTP/1.1" 200 100',
    '96.32.128.5 - - [19/Dec/2020:23:59:59 -0700] "GET /a?x=1 HTTP/1.1" 404 20 "-" "Mozilla/5.0 (X11)"',
    '96.32.128.50 - - [16/Jan/2022:00:00:01 +0100] "POST /a HTTP/1.1" 200 3000000000',
    '10.0.0.2 - - [19/Dec/2020:10:00:00 -0700] "GET /a HTTP/1.1" 200 3000000000',
    '10.0.0.2 - - [16/Jan/2022:10:00:00 -0700] "GET /a HTTP/1.1" 304 -',
    '10.0.0.2 - - [16/Jan/2022:10:00:00 -0700] "get /images/smilies HTTP/1.1" 200 12.5',
    '10.0.0.3 - - [19/Dec/2020:10:00:00 -0700] "-" 408 -',
    '10.0.0.3 - - [19/Dec/2020:10:00:00 -0700] "" 400 +7',
    '10.0.0.3 - - [16/Jan/2022:10:00:00 -0700] "GET  /b HTTP/1.1" 200  9',
    '10.0.0.4 - - [19/Dec/2020:10:00:00 -0700] "GET /q\\"x HTTP/1.1" 404 5',
    '10.0.0.4 - - [19/Dec/2020:10:00:00 -0700] "GET /images/smilies/b.png HTTP/1.1"',
    '10.0.0.4 - - [19/Dec/2020:10:00:00 -0700] "GET /c HTTP/1.1" 404',
    '96.32.128.5 "GET /a" 200 50',
    '',
    '   ',
    ' 10.0.0.5 - - [16/Jan/2022:10:00:00 -0700] "GET /c HTTP/1.1"\t200 -4',
    '10.0.0.6 - - [16/Jan/2022:10:00:00 -0700] "GET " 200 1',
    '10.0.0.6 - - ]19/Dec/2020:10:00:00[ "GET /d HTTP/1.1" 200 1',
]

# host, method, path, log_date, status, bytes_raw, has_7_tokens, bytes for each line above.
EDGE_PARSED = [
    ("96.32.128.5", "GET", "/images/smilies/a.png", "19/Dec/2020", "200", "100", True, 100),
    ("96.32.128.5", "GET", "/a?x=1", "19/Dec/2020", "404", "20", True, 20),
    ("96.32.128.50", "POST", "/a", "16/Jan/2022", "200", "3000000000", True, 3000000000),
    ("10.0.0.2", "GET", "/a", "19/Dec/2020", "200", "3000000000", True, 3000000000),
    ("10.0.0.2", "GET", "/a", "16/Jan/2022", "304", "-", True, None),
    ("10.0.0.2", "get", "/images/smilies", "16/Jan/2022", "200", "12.5", True, None),
    ("10.0.0.3", "-", None, "19/Dec/2020", "408", "-", True, None),
    ("10.0.0.3", "", None, "19/Dec/2020", "400", "+7", True, 7),
    ("10.0.0.3", "GET", "", "16/Jan/2022", "200", "", True, None),
    ("10.0.0.4", "GET", "/q\\", "19/Dec/2020", "x", "HTTP/1.1", True, None),
    ("10.0.0.4", "GET", "/images/smilies/b.png", "19/Dec/2020", None, None, True, None),
    ("10.0.0.4", "GET", "/c", "19/Dec/2020", "404", None, True, None),
    ("96.32.128.5", "GET", "/a", None, "200", "50", False, 50),
    ("", None, None, None, None, None, False, None),
    (None, None, None, None, None, None, False, None),
    ("", "GET", "/c", "16/Jan/2022", "200", "-4", True, -4),
    ("10.0.0.6", "GET", None, "16/Jan/2022", "200", "1", True, 1),
    ("10.0.0.6", "GET", "/d", None, "200", "1", True, 1),
]


def edge_lines_df(spark, with_key=False):
    if with_key:
        rows = [("logs/edge/2020/12/19/access.log", i * 100, line) for i, line in enumerate(EDGE_LINES)]
        return spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string")
    return spark.createDataFrame([(i, line) for i, line in enumerate(EDGE_LINES)], "id bigint, line string")
