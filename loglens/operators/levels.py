"""Lasting changes of a daily figure: the days cut into periods with a level of their own."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def level_periods(hits: np.ndarray, min_days: int, penalty: float) -> list[tuple[int, int]]:
    """``(first, behind last)`` of the periods that cost least.

    A period costs the squared differences between its values and their mean, plus ``penalty`` * ln(n) times
    the variance between neighbouring values.  Ties go to fewer periods, then to the earlier first
    differing cut.  Fewer than 2 * ``min_days`` values are one period.
    """
    n = len(hits)
    if n < 2 * min_days:
        return [(0, n)]
    values = hits - hits.mean()
    sums, squares = np.r_[0.0, np.cumsum(values)], np.r_[0.0, np.cumsum(values * values)]
    each = penalty * math.log(n) * np.mean(np.diff(hits.astype(float)) ** 2) / 2
    rounding = 1e-11 * squares[-1]  # costs that differ by less are equal
    # From each day on: the least cost, its number of periods and where the first one ends.
    cost, periods, end = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[n] = 0
    for i in range(n - min_days, -1, -1):
        ends = np.arange(i + min_days, n + 1)
        inside = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = np.maximum(inside, 0) + each + cost[ends]
        best = ends[total <= total.min() + rounding]
        end[i] = best[np.argmin(periods[best])]
        cost[i], periods[i] = total[end[i] - i - min_days], periods[end[i]] + 1
    found, at = [], 0
    while at < n:
        found.append((at, int(end[at])))
        at = found[-1][1]
    return found


def traffic_shifts(daily: DataFrame, days: DataFrame, min_days: int = 7, penalty: float = 3.0) -> DataFrame:
    """(section, first_day, last_day, mean_hits): each section's periods of steady traffic.

    ``daily`` has a row for each section and day with hits, ``days`` each ``day`` of the log once; days
    without a row count 0 hits.  A section's series, a figure a day, is cut in one task.
    """
    if min_days < 1:
        raise ValueError("min_days must be at least 1")
    order = Window.orderBy("day")  # one row a day
    placed = days.select("day", (F.row_number().over(order) - 1).alias("at"), F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        hits = np.zeros(int(rows["n"].iloc[0]), np.int64)
        hits[rows["at"]] = rows["hits"]
        found = level_periods(hits, min_days, penalty)
        section = rows["section"].iloc[0]
        return pd.DataFrame([(section, a, b - 1, hits[a:b].mean()) for a, b in found], columns=["section", "first", "last", "mean_hits"])

    series = daily.join(placed, "day").select("section", "at", "n", "hits")
    periods = series.groupBy("section").applyInPandas(cut, "section string, first int, last int, mean_hits double")
    firsts, lasts = (placed.select(F.col("at").alias(at), F.col("day").alias(f"{at}_day")) for at in ("first", "last"))
    return periods.join(firsts, "first").join(lasts, "last").select("section", "first_day", "last_day", "mean_hits")
