"""Graph and similarity jobs against brute-force computations over DuckDB results."""

import os

import numpy as np
import pytest

from loglens.operators.graph import components, pagerank
from loglens.plans import links
from oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def warehouse(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, duck(d)


def _power_iteration(edges, d=0.85, tol=1e-10):
    nodes = sorted({s for s, _ in edges} | {t for _, t in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.full(n, 1.0 / n)
    while True:
        new = np.full(n, (1 - d) / n) + d * r[out == 0].sum() / n
        for s, t in edges:
            new[idx[t]] += d * r[idx[s]] / out[idx[s]]
        change = np.abs(new - r).sum()
        r = new
        if change < tol:
            return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark, warehouse):
    d, con = warehouse
    edges = con.execute(links.INTERNAL_LINKS_SQL).fetchall()
    want = _power_iteration(edges)
    got = {r.path: r.rank for r in links.referrer_pagerank(spark, d).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for p, v in want.items():
        assert abs(got[p] - v) < 1e-9


def test_components_match_union_find(spark, warehouse):
    d, con = warehouse
    edges = con.execute(links.INTERNAL_LINKS_SQL).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, t in edges:
        a, b = find(s), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    want = {v: min(ms) for ms in members.values() for v in ms}
    got = {r.path: r.component for r in links.page_link_components(spark, d).collect()}
    assert got == want


def test_components_match_sql(spark, warehouse):
    d, con = warehouse
    assert_same(links.page_link_components(spark, d), con, links.PAGE_LINK_COMPONENTS_SQL)


def test_similar_files_match_sql(spark, warehouse):
    d, con = warehouse
    assert_same(links.similar_files_by_ngrams(spark, d), con, links.SIMILAR_FILES_SQL)


def test_small_graphs(spark):
    # A chain, a dangling node and a separate pair; names are made up for the test.
    df = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y")], "src string, dst string")
    ranks = {r.node: r.rank for r in pagerank(df).collect()}
    want = _power_iteration([("a", "b"), ("b", "c"), ("x", "y")])
    for k, v in want.items():
        assert abs(ranks[k] - v) < 1e-9
    comp = {r.node: r.component for r in components(df).collect()}
    assert comp == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}
