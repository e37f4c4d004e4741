"""Data-quality checks on delivered log files, lines and client labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.logfields import calendar_day, file_day
from loglens.functions.text import is_hidden_file

_WHITESPACE = " \t\n\r\f\x0b"


def defects_per_file(log: DataFrame) -> DataFrame:
    """Per file: lines and counts of each defect (a line may have several).

    ``log`` needs file_name, is_blank, event_time, method, path, status,
    bytes_raw and bytes.
    """
    c = F.col
    return log.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(c("is_blank"), 1)).alias("blank"),
        F.count(F.when(c("event_time").isNull(), 1)).alias("no_time"),
        F.count(F.when(c("method").isNull() | c("path").isNull(), 1)).alias("no_request"),
        F.count(F.when(~F.coalesce(c("status").rlike("^[0-9]{3}\\z"), F.lit(False)), 1)).alias("no_status"),
        F.count(F.when(c("bytes_raw").isNotNull() & (c("bytes_raw") != "-") & c("bytes").isNull(), 1)).alias(
            "bad_size"
        ),
    )


def late_lines(log: DataFrame, listing: DataFrame) -> DataFrame:
    """(server, late_days, lines): lines whose file's day is after the day they were logged.

    Lines are counted per file before the file ``listing`` names its server.
    """
    late = F.datediff(file_day(F.col("file_name")), calendar_day(F.col("log_date")))
    return (
        log.where(F.col("log_date").isNotNull())
        .select("file_name", late.alias("late_days"))
        .where(F.col("late_days") > 0)
        .groupBy("file_name", "late_days")
        .agg(F.count(F.lit(1)).alias("lines"))
        .join(listing.select("file_name", "server"), "file_name", "left")
        .groupBy("server", "late_days")
        .agg(F.sum("lines").alias("lines"))
        .withColumn("late_days", F.col("late_days").cast("int"))
    )


def redelivered(lines: DataFrame, source: str) -> DataFrame:
    """(source, file_name, copies, extra_rows) for files with some line delivered more than once."""
    per_line = lines.groupBy("file_name", "byte_offset").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("file_name").agg(
        F.max("n").alias("copies"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("extra_rows"),
    )
    return per_file.where(F.col("copies") > 1).select(F.lit(source).alias("source"), "*")


def landing_lag(listing: DataFrame) -> DataFrame:
    """Per server: files, the longest landing lag in hours and files that took over 48 hours.

    A file's lag runs from midnight UTC after its file day to when it landed.
    """
    day_end_micros = (F.unix_date(file_day(F.col("file_name"))).cast("bigint") + 1) * 86_400_000_000
    lag_hours = (F.unix_micros(F.col("landed_at")) - day_end_micros) / 3_600_000_000.0
    return (
        listing.select("server", lag_hours.alias("lag"))
        .groupBy("server")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.max("lag").alias("max_lag_hours"),
            F.count(F.when(F.col("lag") > 48, 1)).alias("late_files"),
        )
    )


def reconcile_listing(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """(file_name, kind): listed files without lines ('empty') and line files not listed ('unlisted')."""
    delivered = lines.select("file_name").distinct().withColumn("delivered", F.lit(True))
    listed = listing.select("file_name").distinct().withColumn("listed", F.lit(True))
    both = delivered.join(listed, "file_name", "full_outer")
    kind = F.when(F.col("delivered").isNull(), "empty").when(F.col("listed").isNull(), "unlisted")
    return both.select("file_name", kind.alias("kind")).where(F.col("kind").isNotNull())


def unusable_sizes(log: DataFrame) -> DataFrame:
    """(bytes_raw, lines): size fields that are neither ``-`` nor a usable integer."""
    bad = F.col("bytes_raw").isNotNull() & (F.col("bytes_raw") != "-") & F.col("bytes").isNull()
    return log.where(bad).groupBy("bytes_raw").agg(F.count(F.lit(1)).alias("lines"))


def offsets_per_server(log: DataFrame, listing: DataFrame) -> DataFrame:
    """(server, offset, lines, first_day, last_day) over lines with a valid time.

    ``log`` needs file_name, offset (as written), event_time and log_date; it is
    aggregated per file before the ``listing`` names the file's server.
    """
    day = calendar_day(F.col("log_date"))
    return (
        log.where(F.col("event_time").isNotNull())
        .groupBy("file_name", "offset")
        .agg(F.count(F.lit(1)).alias("lines"), F.min(day).alias("first_day"), F.max(day).alias("last_day"))
        .join(listing.select("file_name", "server"), "file_name", "left")
        .groupBy("server", "offset")
        .agg(F.sum("lines").alias("lines"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    )


def hidden_file_rows(lines: DataFrame, source: str) -> DataFrame:
    """(source, file_name, rows) for files readers skip, duplicates included."""
    return (
        lines.where(is_hidden_file(F.col("file_name")))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(source).alias("source"), "file_name", "rows")
    )


def label_checks(labels: DataFrame, log_hosts: DataFrame) -> DataFrame:
    """Per label host as written: events, distinct labels, withdrawn labels and whether the log has it.

    ``log_hosts`` is a one-column (host) DataFrame of hosts seen in the log, in any
    multiplicity.  It is first reduced to the labelled hosts with a semi join, so
    the distinct set that meets the labels is never larger than the labels.
    """
    per_host = labels.groupBy("host").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("label").alias("distinct_labels"),
        F.count(F.when(F.col("label").isNull(), 1)).alias("withdrawn"),
    )
    seen = log_hosts.join(per_host.select("host"), "host", "left_semi").distinct().withColumn("in_log", F.lit(True))
    return per_host.join(seen, "host", "left").withColumn("in_log", F.coalesce("in_log", F.lit(False)))


def host_key(host):
    """Client key for matching labels to log hosts: white space trimmed, lower case."""
    return F.lower(F.btrim(host, F.lit(_WHITESPACE)))


def current_labels(labels: DataFrame) -> DataFrame:
    """One row per host key with its current label: the latest label event, ties by larger id.

    A withdrawn (null) latest label means the host has no current label.
    """
    latest = F.struct("labeled_at", "label_id")
    per_key = labels.groupBy(host_key(F.col("host")).alias("host_key")).agg(
        F.max_by(F.struct("label", "labeled_at", "label_id"), latest).alias("cur"),
        F.count(F.lit(1)).alias("events"),
    )
    return per_key.where(F.col("cur.label").isNotNull()).select(
        "host_key", "cur.label", "cur.labeled_at", "cur.label_id", "events"
    )
