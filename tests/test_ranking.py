import random

import pytest
from pyspark.sql import functions as F

from loglens.operators.ranking import kth_smallest, numbered


@pytest.mark.parametrize("position", ["first", "middle", "last"])
def test_kth_smallest_matches_sorting(spark, position):
    rnd = random.Random(3)
    extremes = [-(2**63), -5, -1, 0, 1, 7, 255, 256, 2**40, 2**63 - 1]
    rows = [
        (k, rnd.choice(extremes + [rnd.randint(-(10**12), 10**12)]), rnd.randint(1, 4))
        for k in ("a", "b", "c")
        for _ in range(60)
    ]
    targets = []
    for k in ("a", "b", "c"):
        n = sum(w for kk, _, w in rows if kk == k)
        targets.append((k, {"first": 1, "middle": (n + 1) // 2, "last": n}[position]))
    df = spark.createDataFrame(rows, "k string, v bigint, w bigint")
    got = {r.k: r.v for r in kth_smallest(df, "k", "v", "w", spark.createDataFrame(targets, "k string, t bigint"), "t").collect()}
    for k, t in targets:
        ordered = sorted(v for kk, v, w in rows if kk == k for _ in range(w))
        assert got[k] == ordered[t - 1]


def test_numbers_follow_the_order_without_gaps(spark):
    rows = [(random.Random(i).choice(["b", "a", None]), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "k string, v bigint").repartition(7)
    got = sorted(numbered(df, [F.asc_nulls_last("k"), F.desc("v")]).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, 5001))
    assert [(r.k, r.v) for r in got] == sorted(rows, key=lambda r: (r[0] is None, r[0] or "", -r[1]))
    assert numbered(df.where("v < 0"), ["v"]).count() == 0
