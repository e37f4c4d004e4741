"""Periods of steady traffic, against all ways to cut a short series and against the daily hits of the log."""

import math
import os
import random
from fractions import Fraction

import numpy as np
import pytest

from loglens.operators.levels import level_periods
from loglens.plans import analytics


def _all_cuts(first, n, min_days):
    for end in range(first + min_days, n + 1):
        if end == n:
            yield [(first, n)]
        elif n - end >= min_days:
            for rest in _all_cuts(end, n, min_days):
                yield [(first, end), *rest]


def _best(hits, min_days, penalty):
    n = len(hits)
    if n < 2 * min_days:
        return [(0, n)]
    v = Fraction(sum((a - b) ** 2 for a, b in zip(hits, hits[1:])), 2 * (n - 1))
    each = Fraction(penalty * math.log(n)) * v

    def cost(cut):
        parts = [hits[a:b] for a, b in cut]
        return sum(sum(x * x for x in p) - Fraction(sum(p) ** 2, len(p)) for p in parts) + each * len(cut)

    return min(_all_cuts(0, n, min_days), key=lambda cut: (cost(cut), len(cut), cut))


@pytest.mark.parametrize("min_days", [1, 2, 3])
@pytest.mark.parametrize("penalty", [0, 0.5, 3])
def test_cheapest_of_all_cuts(min_days, penalty):
    pick = random.Random(min_days)
    series = [[pick.choice(levels) for _ in range(pick.randrange(1, 12))] for levels in ([0, 1], [3, 4, 90], [10**9, 10**9 + 5]) for _ in range(25)]
    series += [[5] * 9, [1, 1, 1, 9, 9, 9, 1, 1, 1], [0, 8, 0, 8, 0, 8], [7]]
    for hits in series:
        assert level_periods(np.array(hits), min_days, penalty) == _best(hits, min_days, penalty), hits


def test_planted_shift_is_found_and_steady_traffic_is_left_whole():
    noise = np.random.default_rng(5).integers(-20, 21, 120)
    assert level_periods(500 + noise, 7, 3) == [(0, 120)]
    shifted = 500 + noise + np.where(np.arange(120) >= 70, 300, 0)
    assert level_periods(shifted, 7, 3) == [(0, 70), (70, 120)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_periods_of_each_section_cover_all_days(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    days = sorted(r.day for r in analytics.hits_per_day(spark, tables_dir).collect())
    hits = {}
    for r in analytics.rolling_7day_hits(spark, tables_dir).collect():
        hits.setdefault(r.section, dict.fromkeys(days, 0))[r.day] = r.hits
    found = {}
    for r in analytics.traffic_shifts(spark, tables_dir).orderBy("section", "first_day").collect():
        found.setdefault(r.section, []).append((r.first_day, r.last_day, r.mean_hits))
    assert found.keys() == hits.keys()
    for section, periods in found.items():
        series = np.array([hits[section][d] for d in days])
        cut = [(days[a], days[b - 1], pytest.approx(series[a:b].mean())) for a, b in level_periods(series, 7, 3.0)]
        assert periods == cut and periods[0][0] == days[0] and periods[-1][1] == days[-1]
