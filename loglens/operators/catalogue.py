"""Requests joined to the site's page catalogue.

The log is first aggregated per request path (the path up to its first ``?``),
then joined to the catalogue.  A path that receives a large share of all
requests is a single pre-aggregated row by the time it meets the join, so hot
paths cannot skew it; the join's size is the number of distinct request paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import strip_query
from loglens.operators.ranking import kth_smallest
from loglens.sources.scratch import checkpoint_root


def with_request_path(log: DataFrame) -> DataFrame:
    """Rows with a path, plus ``request_path``: the path without its query string."""
    return log.where(F.col("path").isNotNull()).withColumn("request_path", strip_query(F.col("path")))


def section_traffic(log: DataFrame, pages: DataFrame) -> DataFrame:
    """(section, hits, total_bytes, pages) per catalogue section.

    Paths outside the catalogue count under ``unknown``; catalogue pages without
    a section under ``unassigned``.
    """
    per_path = with_request_path(log).groupBy("request_path").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("bytes").alias("bytes")
    )
    catalogue = pages.select(F.col("path").alias("request_path"), "section", F.lit(True).alias("listed"))
    joined = per_path.join(catalogue, "request_path", "left")
    section = (
        F.when(F.col("listed").isNull(), "unknown").when(F.col("section").isNull(), "unassigned").otherwise(F.col("section"))
    )
    return joined.groupBy(section.alias("section")).agg(
        F.sum("hits").cast("bigint").alias("hits"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count(F.when(F.col("listed"), 1)).alias("pages"),
    )


def section_of_rows(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Each row with a path, with its ``section`` as in ``section_traffic``.

    The catalogue is one row per page: Spark broadcasts it when its measured
    size allows and otherwise shuffles both sides, splitting a hot path's
    partition with adaptive skew handling.
    """
    rows = with_request_path(log)
    catalogue = pages.select(F.col("path").alias("request_path"), "section", F.lit(True).alias("listed"))
    section = (
        F.when(F.col("listed").isNull(), "unknown").when(F.col("section").isNull(), "unassigned").otherwise(F.col("section"))
    )
    return rows.join(catalogue, "request_path", "left").withColumn("section", section).drop("listed")


def daily_path_hits(log_with_day: DataFrame) -> DataFrame:
    """(request_path, day, n): rows per request path, or null without one, and day."""
    return log_with_day.groupBy(strip_query(F.col("path")).alias("request_path"), "day").agg(F.count(F.lit(1)).alias("n"))


def section_daily_hits(log_with_day: DataFrame, pages: DataFrame) -> DataFrame:
    """(section, day, hits): requests per catalogue section and day.

    Rows are counted per (request path, day) before meeting the catalogue, so
    the join sees one row per path and day however hot the path is.
    """
    return in_sections(daily_path_hits(log_with_day.where(F.col("path").isNotNull())), pages)


def in_sections(per_path_day: DataFrame, pages: DataFrame) -> DataFrame:
    """(section, day, hits) from :func:`daily_path_hits`."""
    catalogue = pages.select(F.col("path").alias("request_path"), "section", F.lit(True).alias("listed"))
    section = (
        F.when(F.col("listed").isNull(), "unknown").when(F.col("section").isNull(), "unassigned").otherwise(F.col("section"))
    )
    return (
        per_path_day.join(catalogue, "request_path", "left")
        .groupBy(section.alias("section"), "day")
        .agg(F.sum("n").cast("bigint").alias("hits"))
    )


def unlisted_paths(log: DataFrame, pages: DataFrame) -> DataFrame:
    """(path, hits, clients, not_found) for request paths not in the catalogue."""
    per_path = with_request_path(log).groupBy("request_path").agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("host").alias("clients"),
        F.count(F.when(F.col("status") == "404", 1)).alias("not_found"),
    )
    listed = pages.select(F.col("path").alias("request_path"))
    return per_path.join(listed, "request_path", "left_anti").withColumnRenamed("request_path", "path")


def unrequested_pages(log: DataFrame, pages: DataFrame) -> DataFrame:
    """(path, section, published_at) of catalogue pages no request asked for."""
    requested = with_request_path(log).select(F.col("request_path").alias("path")).distinct()
    return pages.join(requested, "path", "left_anti").select("path", "section", "published_at")


def response_times(log: DataFrame) -> DataFrame:
    """(path, requests, median_us, p95_us, total_us) per request path; ``log`` needs path and response_us.

    Median and 95th percentile are the exact values at positions ceil(n / 2) and
    ceil(95 n / 100).  A total beyond 64 bits is null.
    """
    checkpoint_root(log.sparkSession)
    timed = with_request_path(log.where(F.col("response_us").isNotNull()))
    # One row per path and response time, read by the totals and by the selection.
    per_time = timed.groupBy("request_path", "response_us").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = F.sum(F.col("response_us").cast("decimal(19,0)") * F.col("n").cast("decimal(19,0)"))
    stats = per_time.groupBy("request_path").agg(F.sum("n").alias("requests"), total.try_cast("bigint").alias("total_us"))
    positions = F.array(F.expr("(requests + 1) div 2"), F.expr("(95 * requests + 99) div 100"))
    targets = stats.select("request_path", F.explode(F.array_distinct(positions)).alias("position"))
    found = kth_smallest(per_time, "request_path", "response_us", "n", targets, "position")
    quantiles = found.groupBy("request_path").agg(F.min("response_us").alias("median_us"), F.max("response_us").alias("p95_us"))
    return stats.join(quantiles, "request_path").select(
        F.col("request_path").alias("path"), "requests", "median_us", "p95_us", "total_us"
    )


def size_mismatches(log: DataFrame, pages: DataFrame) -> DataFrame:
    """(path, size_bytes, served, median_bytes, off_by_half) for catalogue pages served with status 200.

    Sizes are counted per (path, size) first.  Counts and the off-size share are
    plain aggregates; the lower median (the size at position ceil(served / 2))
    comes from a radix selection that never gathers one page's sizes in a task.
    """
    rows = with_request_path(log).where((F.col("status") == "200") & F.col("bytes").isNotNull())
    per_size = rows.groupBy("request_path", "bytes").agg(F.count(F.lit(1)).alias("n"))
    sized = pages.where(F.col("size_bytes").isNotNull()).select(F.col("path").alias("request_path"), "size_bytes")
    checkpoint_root(log.sparkSession)
    joined = per_size.join(sized, "request_path").checkpoint(eager=True)  # one row per page and size, read three times
    served, nominal = (F.col(c).cast("decimal(38,0)") for c in ("bytes", "size_bytes"))  # doubling a large size overflows 64 bits
    off = (2 * served < nominal) | (served > 2 * nominal)
    stats = joined.groupBy("request_path", "size_bytes").agg(
        F.sum("n").cast("bigint").alias("served"),
        F.coalesce(F.sum(F.when(off, F.col("n"))), F.lit(0)).cast("bigint").alias("off_by_half"),
    )
    targets = stats.select("request_path", F.ceil(F.col("served") / 2).alias("target"))
    median = kth_smallest(joined, "request_path", "bytes", "n", targets, "target")
    return stats.join(median, "request_path").select(
        F.col("request_path").alias("path"),
        "size_bytes",
        "served",
        F.col("bytes").alias("median_bytes"),
        "off_by_half",
    )
