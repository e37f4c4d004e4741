"""Client jobs: labels over time, distinct clients of periods, address ranges, and URL templates."""

import datetime as dt
import ipaddress
import os
import random
from collections import Counter, defaultdict

import pytest

from loglens.operators import history
from loglens.operators.addresses import heavy_ranges
from loglens.operators.templates import url_templates


@pytest.mark.parametrize("chapter", [1, 3, 100])
def test_latest_change_before_each_row(spark, monkeypatch, chapter):
    monkeypatch.setattr(history, "CHAPTER_CHANGES", chapter)
    pick = random.Random(chapter)
    changes = [(pick.choice("ab"), pick.randrange(30), i, pick.choice(["x", "y", None])) for i in range(60)]
    rows = [(i, pick.choice(["a", "a", "b", "c", None]), pick.choice([None, *range(-1, 32)])) for i in range(200)]
    got = history.valid_at(
        spark.createDataFrame(rows, "row int, k string, t int"), "k", "t",
        spark.createDataFrame(changes, "k string, at int, id int, label string"), ["at", "id"], ["id", "label"],
    )

    def expected(k, t):
        valid = [(at, i, label) for key, at, i, label in changes if key == k and t is not None and at <= t]
        return max(valid, key=lambda c: c[:2])[1:] if valid else (None, None)

    assert sorted(map(tuple, got.collect()), key=repr) == sorted(((i, k, t, *expected(k, t)) for i, k, t in rows), key=repr)


def test_ranges_match_brute_force(spark, data_root):
    pick = random.Random(6)
    hosts = [f"10.{pick.choice([0, 0, 7])}.{pick.randrange(4)}.{int(pick.expovariate(0.1)) % 256}" for _ in range(900)]
    hosts += [pick.choice(["2001:db8::", "2001:DB8:0:0:1::", "2001:db8:0:5::"]) + f"{int(pick.expovariate(0.2)):x}" for _ in range(900)]
    hosts += ["::ffff:192.0.2.1", "2001:db8::1%eth0", "010.0.0.1", "1.2.3", "256.1.1.1", "", "crawler.example", "1.2.3.4 "] * 5
    hits = Counter(hosts)

    addresses = []
    for host in hosts:
        try:
            addresses.append(ipaddress.ip_address(host if "%" not in host else ""))
        except ValueError:
            pass
    expected, covered = {}, set()
    for bits in ((32, 128), (24, 64), (16, 48), (8, 32)):
        members = defaultdict(list)
        for i, a in enumerate(addresses):
            members[ipaddress.ip_network((a, bits[a.version == 6]), strict=False)].append(i)
        for net, inside in members.items():
            own = [i for i in inside if i not in covered]
            if len(own) / len(addresses) >= 0.02:
                expected[f"{net.network_address.exploded}/{net.prefixlen}"] = (len(inside), len(own))
        covered |= {i for net, inside in members.items() if f"{net.network_address.exploded}/{net.prefixlen}" in expected for i in inside}
    got = heavy_ranges(spark.createDataFrame(list(hits.items()), "host string, hits bigint"), 0.02)
    assert {r.address_range: (r.hits, r.own_hits) for r in got.collect()} == expected
    assert heavy_ranges(spark.createDataFrame([("no address", 3)], "host string, hits bigint")).count() == 0


def brute_templates(paths, max_values):
    """The rule as it is stated: segment by segment over all paths."""
    split = {p: p.split("/") for p in paths}
    fixed = {p: [] for p in paths}
    for level in range(max(map(len, split.values()))):
        values = defaultdict(set)
        for p, segments in split.items():
            if level < len(segments):
                values[tuple(fixed[p])].add(segments[level])
        stars = {t for t, v in values.items() if len(v) > max_values}
        for p, segments in split.items():
            if level < len(segments):
                fixed[p] = fixed[p] + ["*" if tuple(fixed[p]) in stars else segments[level]]
    return {p: "/".join(t) for p, t in fixed.items()}


@pytest.mark.parametrize("max_values", [1, 4, 20])
def test_templates_match_brute_force(spark, max_values):
    pick = random.Random(max_values)
    part = lambda: pick.choice(["a", "b", "A", "", "*", "%2F", str(pick.randrange(40))])
    paths = ["/" + "/".join(part() for _ in range(pick.randrange(6))) for _ in range(400)] + ["*", "", "/x" * 300]
    rows = [(p + pick.choice(["", "?q=/1/2"]), pick.choice(["200", "304", "404", "2000", None])) for p in paths for _ in range(2)] + [(None, "200")]
    found = {p.split("?")[0] for p, status in rows if p is not None and status in ("200", "304")}
    hits = Counter(p.split("?")[0] for p, _ in rows if p is not None)
    got = url_templates(spark.createDataFrame(rows, "path string, status string"), max_values).collect()
    assert len(got) == len(found)
    assert {r.path: (r.template, r.hits) for r in got} == {p: (t, hits[p]) for p, t in brute_templates(found, max_values).items()}
    assert url_templates(spark.createDataFrame([], "path string, status string")).count() == 0
