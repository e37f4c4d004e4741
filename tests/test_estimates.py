"""Estimating jobs against exact answers from DuckDB, checked by their stated guarantees."""

import math
import os

import pytest

from loglens.operators import sketches
from loglens.plans import estimates
from loglens.plans.inputs import CORPUS_LINES_SQL, LOG_SQL
from oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def warehouse(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, duck(d)


def test_heavy_hitter_paths(spark, warehouse):
    d, con = warehouse
    exact = dict(con.execute(f"SELECT path, count(*) FROM ({LOG_SQL}) WHERE path IS NOT NULL GROUP BY path").fetchall())
    n = sum(exact.values())
    share = 0.001
    got = {r.path: r.hits_est for r in estimates.heavy_hitter_paths(spark, d, share).collect()}
    for path, hits in exact.items():
        if hits >= share * n:
            assert path in got
    for path, est in got.items():
        assert exact[path] >= share * n / 2
        assert abs(est - exact[path]) <= share * n / 2


def test_approx_top_ngrams(spark, warehouse):
    d, con = warehouse
    sql = f"""SELECT substring(line, i, 2) AS gram, count(*) FROM
      (SELECT line, unnest(range(1, length(line))) AS i FROM ({CORPUS_LINES_SQL}) WHERE length(line) >= 2) GROUP BY 1"""
    exact = dict(con.execute(sql).fetchall())
    g = sum(exact.values())
    k = 100
    kth = sorted(exact.values(), reverse=True)[k - 1]
    got = {r.gram: r.hits_est for r in estimates.approx_top_ngrams(spark, d, 2, k).collect()}
    assert len(got) <= k
    for gram, hits in exact.items():
        if hits >= 2 * kth:
            assert gram in got
    for gram, est in got.items():
        assert abs(est - exact[gram]) <= g / (10 * k)


def test_approx_distinct_ngrams(spark, warehouse):
    d, con = warehouse
    sql = f"""SELECT regexp_extract(file_name, '^corpus/([^/]*)/', 1), count(DISTINCT substring(line, i, 3)) FROM
      (SELECT file_name, line, unnest(range(1, length(line) - 1)) AS i FROM ({CORPUS_LINES_SQL}) WHERE length(line) >= 3) GROUP BY 1"""
    exact = dict(con.execute(sql).fetchall())
    got = {r.collection: r.distinct_est for r in estimates.approx_distinct_ngrams(spark, d).collect()}
    assert set(got) == set(exact)
    for c, v in exact.items():
        assert abs(got[c] - v) <= 0.05 * v


def test_approx_clients_per_day(spark, warehouse):
    d, con = warehouse
    day = "try_strptime(log_date, '%d/%b/%Y')::DATE"
    sql = f"""SELECT {day} AS day, count(DISTINCT host) FROM ({LOG_SQL})
      WHERE regexp_full_match(log_date, '[0-9]{{2}}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{{4}}') AND {day} IS NOT NULL
      GROUP BY 1"""
    exact = dict(con.execute(sql).fetchall())
    got = {r.day: r.clients_est for r in estimates.approx_clients_per_day(spark, d).collect()}
    assert set(got) == set(exact)
    close = sum(1 for k, v in exact.items() if abs(got[k] - v) <= 0.05 * v)
    assert close >= 0.95 * len(exact)


def test_approx_size_quantiles(spark, warehouse):
    d, con = warehouse
    sql = f"""SELECT CASE WHEN p.path IS NULL THEN 'unknown' WHEN p.section IS NULL THEN 'unassigned' ELSE p.section END,
        list_sort(list(l.bytes)) FROM (SELECT *, split_part(path, '?', 1) AS rp FROM ({LOG_SQL}) WHERE path IS NOT NULL AND bytes IS NOT NULL) l
      LEFT JOIN site_pages p ON p.path = l.rp GROUP BY 1"""
    exact = dict(con.execute(sql).fetchall())
    got = {r.section: r for r in estimates.approx_size_quantiles(spark, d).collect()}
    assert set(got) == set(exact)
    for section, values in exact.items():
        r = got[section]
        assert r["count"] == len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            want_rank = math.ceil(q * len(values))
            lo = sum(1 for v in values if v < r[name]) + 1
            hi = sum(1 for v in values if v <= r[name])
            assert lo - 0.01 * len(values) <= want_rank <= hi + 0.01 * len(values), (section, name)


def test_sample_is_reproducible_and_per_status(spark, warehouse):
    d, _ = warehouse
    a = {(r.status, r.file_name, r.byte_offset) for r in estimates.sample_log_lines(spark, d, 5, seed=3).collect()}
    b = {(r.status, r.file_name, r.byte_offset) for r in estimates.sample_log_lines(spark, d, 5, seed=3).collect()}
    c = {(r.status, r.file_name, r.byte_offset) for r in estimates.sample_log_lines(spark, d, 5, seed=4).collect()}
    assert a == b and a != c
    per = {}
    for s, _, _ in a:
        per[s] = per.get(s, 0) + 1
    assert max(per.values()) <= 5


def test_heavy_hitters_among_many_rare_values(spark):
    # 40,000 values that occur once and three frequent ones, around the share and below half of it.
    values = [str(i) for i in range(40000)] + ["a"] * 1000 + ["b"] * 460 + ["c"] * 150 + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(7)
    got = {r.v: r.hits_est for r in sketches.heavy_hitters(df, "v", 0.01).collect()}
    n = len(values) - 50
    assert "a" in got and "b" in got and "c" not in got and len(got) == 2
    assert abs(got["a"] - 1000) <= 0.005 * n and abs(got["b"] - 460) <= 0.005 * n


def test_frequent_items_of_nothing(spark):
    assert sketches.heavy_hitters(spark.createDataFrame([], "v string"), "v").count() == 0
