"""Bounded-memory summaries: frequent items, distinct counts, quantiles and samples.

Frequent items use Spark's ``approx_top_k`` aggregate.  Tracking m items, it
overestimates a count by at most 3 N / m of N values, and it finds every value
that occurs more than twice that often.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.ranking import top_k_per_group

#: The most items that ``approx_top_k`` can track.
MAX_TRACKED = 1_000_000


def frequent_items(df: DataFrame, col: str, k: int, tracked: int) -> DataFrame:
    """(value, hits_est, n): the ``k`` values with the highest estimates, and the number of non-null values."""
    if not 1 <= k <= tracked <= MAX_TRACKED:
        raise ValueError(f"need 1 <= k <= tracked <= {MAX_TRACKED}, got k={k}, tracked={tracked}")
    top = F.call_function("approx_top_k", F.col(col), F.lit(k), F.lit(tracked))
    summary = df.where(F.col(col).isNotNull()).agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    return summary.select("n", F.inline("top")).select(F.col("item").alias(col), F.col("count").alias("hits_est"), "n")


def heavy_hitters(df: DataFrame, col: str, share: float = 0.001) -> DataFrame:
    """(value, hits_est) for values holding at least ``share`` of the non-null values.

    Estimates exceed the true counts by at most a quarter of the share, so every
    value at or above the share is returned and none below three quarters of it.
    """
    if not 12 / MAX_TRACKED <= share <= 1:
        raise ValueError(f"share must be in [{12 / MAX_TRACKED}, 1]")
    items = frequent_items(df, col, k=math.ceil(2 / share), tracked=math.ceil(12 / share))
    return items.where(F.col("hits_est") >= F.lit(share) * F.col("n")).select(col, "hits_est")


def approx_distinct(df: DataFrame, group: list[str], col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``col`` values per group."""
    return df.groupBy(*group).agg(F.approx_count_distinct(col, rsd).alias("distinct_est"))


def approx_quantiles(df: DataFrame, group: list[str], col: str, qs: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles (rank error about count / accuracy) per group."""
    probs = list(qs.values())
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("count"), F.percentile_approx(col, probs, accuracy).alias("_q")
    )
    return agg.select(*group, "count", *[F.col("_q")[i].alias(name) for i, name in enumerate(qs)])


def hash_sample(df: DataFrame, group: list[str], per_group: int, seed: int, key: list[str]) -> DataFrame:
    """Up to ``per_group`` rows per group: those with the smallest seeded hash of ``key``.

    Reproducible for a seed, uniform without replacement within each group, and
    computed as a per-group top-k that Spark limits before and after its shuffle.
    """
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in key]))
    picked = top_k_per_group(hashed, group, per_group, [F.col("_h")] + [F.col(c) for c in key], "sample_rank")
    return picked.drop("_h")


#: Base-2 logarithm of the hashes that a sketch keeps: 128 KB at most, with a standard error of 0.8%.
SKETCH_SIZE = 14


def daily_sketches(df: DataFrame, col: str) -> DataFrame:
    """(day, sketch): a mergeable summary of each day's distinct non-null ``col`` values, of bounded size."""
    value = F.when(F.col(col).isNotNull(), F.xxhash64(col))  # sketches leave out empty strings
    return df.groupBy("day").agg(F.theta_sketch_agg(value, F.lit(SKETCH_SIZE)).alias("sketch"))


def distinct_in_periods(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """(first_day, last_day, distinct_est, returning_est) for each of ``periods`` (period, first_day, last_day).

    ``daily`` comes from :func:`daily_sketches`; several rows of a day are taken together.  ``returning_est``
    is how many of the period's values the period before it, by number, had too; null for the first.
    """
    days = periods.select("period", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = daily.join(days, "day").groupBy("period").agg(F.theta_union_agg("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    in_order = Window.orderBy("period")  # a row a period
    each = periods.join(merged, "period", "left").select("*", F.lag("sketch").over(in_order).alias("_before"), F.lag("period").over(in_order).alias("_earlier"))
    both = F.when(F.col("sketch").isNotNull() & F.col("_before").isNotNull(), F.theta_sketch_estimate(F.theta_intersection("sketch", "_before")))
    return each.select(
        "first_day",
        "last_day",
        F.coalesce(F.theta_sketch_estimate("sketch"), F.lit(0)).alias("distinct_est"),
        F.when(F.col("_earlier").isNotNull(), F.coalesce(both, F.lit(0))).alias("returning_est"),
    )
