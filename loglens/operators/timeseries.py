"""Traffic over time: per day, per hour, per client and day, rolling windows and anomalies.

Windows here are partitioned by a bounded key (a section, an hour of the day, a
client's days) and ordered by time, so no window partition grows with the
number of log lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.logfields import calendar_day, is_status_code, status_class, utc_date, utc_floor
from loglens.sources.scratch import checkpoint_root


def _bytes_total(col: str = "bytes"):
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def with_day(log: DataFrame) -> DataFrame:
    """Rows whose logged day is a valid ``dd/MMM/yyyy`` date, with it as ``day``."""
    return log.withColumn("day", calendar_day(F.col("log_date"))).where(F.col("day").isNotNull())


def daily_hits(log: DataFrame) -> DataFrame:
    """(day, hits, total_bytes, clients) per valid logged day."""
    return with_day(log).groupBy("day").agg(
        F.count(F.lit(1)).alias("hits"),
        _bytes_total().alias("total_bytes"),
        F.countDistinct("host").alias("clients"),
    )


def hourly_hits_utc(log: DataFrame) -> DataFrame:
    """(hour, hits, errors, total_bytes) per UTC hour of event_time."""
    five = F.col("status").startswith("5") & (F.length("status") == 3)
    return (
        log.where(F.col("event_time").isNotNull())
        .groupBy(utc_floor(F.col("event_time"), 3600).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count(F.when(five, 1)).alias("errors"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        )
    )


def status_classes_per_day(log: DataFrame) -> DataFrame:
    """(day, class, hits): 2xx..5xx or other per valid logged day."""
    return (
        with_day(log)
        .groupBy("day", status_class(F.col("status")).alias("class"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def client_days(log: DataFrame) -> DataFrame:
    """(host, day, hits, total_bytes, errors) per client and valid logged day."""
    err = F.coalesce(is_status_code(F.col("status"), "45"), F.lit(False))
    return (
        with_day(log.where(F.col("host").isNotNull()))
        .groupBy("host", "day")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.coalesce(F.sum(F.coalesce("bytes", F.lit(0))), F.lit(0)).cast("bigint").alias("total_bytes"),
            F.count(F.when(err, 1)).alias("errors"),
        )
    )


def bytes_by_day_status(log: DataFrame) -> DataFrame:
    """(log_date, status, lines, total_bytes) over lines with a date, status and usable size."""
    return (
        log.dropna(subset=["log_date", "status", "bytes"])
        .groupBy("log_date", "status")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("bytes").cast("bigint").alias("total_bytes"))
    )


def weekly_profile(log: DataFrame) -> DataFrame:
    """(weekday, hour, hits, days, avg_hits) over local time as written (offset ignored).

    ``days`` counts the distinct local dates of that weekday with any traffic.
    """
    t = log.where(F.col("local_time").isNotNull()).select(
        (F.weekday("local_time") + 1).alias("weekday"),
        F.hour("local_time").alias("hour"),
        F.to_date("local_time").alias("date"),
    )
    # One pass: counts per (weekday, hour, date), then both views of that small table.
    checkpoint_root(log.sparkSession)
    per_date = t.groupBy("weekday", "hour", "date").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    per_slot = per_date.groupBy("weekday", "hour").agg(F.sum("n").cast("bigint").alias("hits"))
    per_weekday = per_date.groupBy("weekday").agg(F.countDistinct("date").alias("days"))
    # At most seven rows on the right: a bounded broadcast.
    return (
        per_slot.join(F.broadcast(per_weekday), "weekday")
        .withColumn("avg_hits", F.col("hits") / F.col("days"))
        .select(F.col("weekday").cast("int"), F.col("hour").cast("int"), "hits", "days", "avg_hits")
    )


def rolling_hits(daily: DataFrame, key: str, days: int = 7) -> DataFrame:
    """Add ``hits_{days}d``: hits of the ``key`` over the last ``days`` days, missing days as 0."""
    w = Window.partitionBy(key).orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn(f"hits_{days}d", F.sum("hits").over(w).cast("bigint"))


def hour_anomalies(hourly: DataFrame, lookback_days: int = 28, z_limit: float = 4.0) -> DataFrame:
    """(hour, hits, mean, std, z) for hours far from the same hour on the previous days.

    Hours with no traffic between the first and last observed hour count as 0.
    Only hours with traffic at that time of day within the last ``lookback_days``
    can stand out, so only those are generated: a line dated far off the others
    adds a few hours, not all those between.
    """
    # One row per hour with traffic, read by both the bounds and the windows.
    checkpoint_root(hourly.sparkSession)
    seen = hourly.select((F.unix_seconds("hour") / 3600).cast("bigint").alias("h"), "hits").checkpoint(eager=True)
    first, last = seen.agg(F.min("h"), F.max("h")).first()
    days_on = F.explode(F.sequence(F.lit(0), F.lit(lookback_days))).alias("d")
    hours = (
        seen.select("h", "hits", days_on)
        .groupBy((F.col("h") + 24 * F.col("d")).alias("h"))
        .agg(F.sum(F.when(F.col("d") == 0, F.col("hits")).otherwise(0)).cast("bigint").alias("hits"))
        .where(F.col("h") <= F.lit(last))
    )
    w = Window.partitionBy(F.col("h") % 24).orderBy("h").rangeBetween(-24 * lookback_days, -24)
    exact = F.col("hits").cast("decimal(18,0)")
    total, squares = F.coalesce(F.sum(exact).over(w), F.lit(0)), F.coalesce(F.sum(exact * exact).over(w), F.lit(0))
    spread = (lookback_days * squares.cast("double") - total.cast("double") * total.cast("double"))
    stats = hours.select(
        F.timestamp_seconds(F.col("h") * 3600).alias("hour"),
        "hits",
        (F.col("h") - F.lit(first) >= 24 * lookback_days).alias("has_history"),
        (total.cast("double") / lookback_days).alias("mean"),
        (F.sqrt(F.greatest(spread, F.lit(0.0))) / lookback_days).alias("std"),
    )
    z = (F.col("hits") - F.col("mean")) / F.col("std")
    return (
        stats.where(F.col("has_history") & (F.col("std") > 0))
        .withColumn("z", z)
        .where(F.abs("z") > z_limit)
        .select("hour", "hits", "mean", "std", "z")
    )


def client_span(log: DataFrame) -> DataFrame:
    """(host, first_seen, last_seen, active_days, hits) over timed lines."""
    rows = log.where(F.col("host").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy("host").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.countDistinct(utc_date(F.col("event_time"))).alias("active_days"),
        F.count(F.lit(1)).alias("hits"),
    )


def new_and_returning(log: DataFrame) -> DataFrame:
    """(day, clients, new_clients, returning) per UTC day.

    Each client contributes one row per active day; its first day comes from a
    window over its own days, which is bounded by the log's span in days.
    """
    rows = log.where(F.col("host").isNotNull() & F.col("event_time").isNotNull())
    host_days = rows.select("host", utc_date(F.col("event_time")).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("host"))
    flagged = host_days.withColumn("is_new", F.col("day") == first)
    return (
        flagged.groupBy("day")
        .agg(F.count(F.lit(1)).alias("clients"), F.count(F.when(F.col("is_new"), 1)).alias("new_clients"))
        .withColumn("returning", F.col("clients") - F.col("new_clients"))
    )


def weekly_retention(log: DataFrame) -> DataFrame:
    """(cohort_week, weeks_later, clients, cohort_size, retention): clients coming back in later weeks.

    Weeks start on Monday, 00:00 UTC; a client's cohort is the week it was first
    seen in.  Each client contributes one row per active week.
    """
    rows = log.where(F.col("host").isNotNull() & F.col("event_time").isNotNull())
    # Day 0 of the epoch was a Thursday.
    week = F.floor((F.floor(F.unix_seconds("event_time") / 86400) + 3) / 7).cast("int")
    active = rows.select("host", week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("host"))
    weekly = active.select(first.alias("cohort"), (F.col("week") - first).alias("weeks_later"))
    counts = weekly.groupBy("cohort", "weeks_later").agg(F.count(F.lit(1)).alias("clients"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("clients"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        F.date_from_unix_date(F.col("cohort") * 7 - 3).alias("cohort_week"),
        "weeks_later",
        "clients",
        "cohort_size",
        (F.col("clients") / F.col("cohort_size")).alias("retention"),
    )


def day_revisions(log: DataFrame, listing: DataFrame) -> DataFrame:
    """(day, landed_day, new_hits, hits_so_far, bytes_so_far, complete): a day's totals as its files landed.

    Lines are counted per file and day before they meet the file ``listing``;
    lines of unlisted files are left out.
    """
    per_file = with_day(log).groupBy("file_name", "day").agg(F.count(F.lit(1)).alias("n"), _bytes_total().alias("bytes"))
    landed = listing.groupBy("file_name").agg(utc_date(F.min("landed_at")).alias("landed_day"))
    daily = (
        per_file.join(landed, "file_name")
        .groupBy("day", "landed_day")
        .agg(F.sum("n").alias("new_hits"), F.sum("bytes").alias("bytes"))
    )
    so_far = Window.partitionBy("day").orderBy("landed_day")
    return daily.select(
        "day",
        "landed_day",
        "new_hits",
        F.sum("new_hits").over(so_far).alias("hits_so_far"),
        F.sum("bytes").over(so_far).alias("bytes_so_far"),
        (F.sum("new_hits").over(so_far) / F.sum("new_hits").over(Window.partitionBy("day"))).alias("complete"),
    )


def bursts(log: DataFrame, threshold: int = 60) -> DataFrame:
    """(host, minute, requests) for UTC minutes in which a client sent more than ``threshold`` requests."""
    rows = log.where(F.col("host").isNotNull() & F.col("event_time").isNotNull())
    return (
        rows.groupBy("host", utc_floor(F.col("event_time"), 60).alias("minute"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .where(F.col("requests") > threshold)
    )
