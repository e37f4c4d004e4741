"""Visit jobs against DuckDB SQL, and their operators against brute force on visits of extreme length."""

import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations

import pytest

from loglens.operators import visits
from loglens.plans import visits as jobs
from oracle import assert_same, duck

CASES = [
    (jobs.related_pages, jobs.RELATED_PAGES_SQL),
    (jobs.concurrent_visits, jobs.CONCURRENT_VISITS_SQL),
    (jobs.visit_source_credit, jobs.VISIT_SOURCE_CREDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    tables_dir = os.path.join(data_root, scale)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


@pytest.mark.parametrize("chunk_pages", [1, 3, 256])
def test_pairs_of_long_and_short_visits(spark, monkeypatch, chunk_pages):
    monkeypatch.setattr(visits, "CHUNK_PAGES", chunk_pages)
    pick = random.Random(chunk_pages)
    seen = {v: {pick.randrange(60) for _ in range(pick.choice([1, 2, 2, 5, 40]))} for v in range(60)}
    rows = [(v, p) for v, pages in seen.items() for p in pages for _ in range(pick.choice([1, 2]))]
    expected = Counter(pair for pages in seen.values() for pair in combinations(sorted(pages), 2))
    pairs = visits.seen_together(spark.createDataFrame(rows, "visit int, page int"), ["visit"], "page").collect()
    assert {(r.page, r.other): r.visits for r in pairs} == expected


def test_one_visit_to_thousands_of_pages(spark):
    n = 1200
    path = lambda i: f"/p{i:04d}"
    views = spark.createDataFrame([(1, path(i)) for i in range(n)] + [(2, path(5)), (2, path(1199)), (2, "/unlisted")], "visit int, request_path string")
    pages = spark.createDataFrame([(path(i),) for i in range(n + 1)], "path string")
    found = visits.related_pages(views, ["visit"], pages, k=2)
    best = {(r.path, r.rank): (r.other_path, r.sessions) for r in found.collect()}
    assert len(best) == 2 * n
    assert best[path(5), 1] == (path(1199), 2) and best[path(5), 2] == (path(0), 1)
    assert best[path(0), 1] == (path(1), 1) and best[path(7), 2] == (path(1), 1)


def test_visits_that_stay_open_for_days(spark):
    pick = random.Random(1)
    at = lambda s: dt.datetime(2021, 3, 1) + dt.timedelta(seconds=s)
    spans = [(s, s + pick.choice([0, 1, 59, 60, 61, 4000])) for s in (pick.randrange(20_000) for _ in range(200))]
    spans += [(86_399, 4 * 86_400), (100, 86_400 * 2), (9 * 86_400, 9 * 86_400)]
    opened = Counter()
    minutes = {}
    for a, b in spans:
        for m in range(a // 60, b // 60 + 1):
            minutes[m] = minutes.get(m, 0) + 1
        opened.update(range(a, b + 1))
    peaks = Counter()
    for second, n in opened.items():
        peaks[second // 60] = max(peaks[second // 60], n)
    df = spark.createDataFrame([(at(a), at(b)) for a, b in spans], "start timestamp, end timestamp")
    got = {r.minute: (r.visits, r.peak) for r in visits.open_per_minute(df).collect()}
    assert got == {at(60 * m): (n, peaks[m]) for m, n in minutes.items()}


def test_credit_reaches_back_over_visits(spark):
    day = lambda n: dt.datetime(2021, 3, 1) + dt.timedelta(days=n)
    rows = [
        ("a", day(0), 1, day(0), "x.example", False),
        ("a", day(0), 2, day(0), "y.example", False),
        ("a", day(20), 1, day(20), None, True),  # y brought the client 20 days before
        ("a", day(20), 2, day(20), "z.example", True),  # too late for this visit's credit
        ("a", day(60), 1, day(60), None, True),  # all too long ago
        ("b", day(1), 1, day(1), None, False),
        ("b", day(2), 1, day(2), "x.example", True),
    ]
    df = spark.createDataFrame(rows, "host string, session_start timestamp, seq int, event_time timestamp, source string, converts boolean")
    got = {r.source: (r.visits, r.conversions) for r in visits.source_credit(df, 30 * 86_400).collect()}
    assert got == {"x.example": (2, 1), "y.example": (1, 1), "z.example": (1, 0), "": (2, 1)}
