"""Client sessions: a client's requests in time order, split wherever the pause
since its previous request exceeds a gap.

A session is ordered per client, but one client (a crawler, a proxy) can send a
large share of all requests, so windows partitioned by client alone would put
that share into one task.  Rows are instead windowed by (client, time bucket):
each bucket is bounded by the client's request rate times the bucket length.
What crosses bucket borders (the previous request's time and fields, the
running row count and the latest session start) is carried by small per-bucket
summaries, which are windowed per client: one row per active bucket, bounded by
the log's time span rather than by its number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.sources.scratch import checkpoint_root

ORDER = ("_ts", "file_name", "byte_offset")


def _bucketed(rows: DataFrame, bucket_seconds: int) -> DataFrame:
    ts = F.unix_micros("event_time")
    return rows.withColumn("_ts", ts).withColumn("_b", F.floor(ts / F.lit(bucket_seconds * 1_000_000)))


def sessionize(
    rows: DataFrame,
    gap_minutes: float = 30,
    bucket_seconds: int = 60,
    keep: list[str] | None = None,
    previous: list[str] | None = None,
) -> DataFrame:
    """Assign every request to a session of its client.

    ``rows`` needs host, event_time, file_name and byte_offset, all non-null.
    Per host, rows are ordered by (event_time, file_name, byte_offset); a session
    starts at the first row and wherever the time since the previous row exceeds
    ``gap_minutes``.  Returns file_name, byte_offset, host, event_time, the
    ``keep`` columns, ``session_start`` (event_time of the session's first row),
    ``seq`` (1-based position in the session), ``is_start`` and, for each column
    in ``previous``, ``prev_<column>``: its value on the client's previous row.

    Rows cross the shuffle once, into (host, bucket) partitions.  The windowed
    rows are checkpointed there, keeping that partitioning, so the per-bucket
    summary and the final join read them back without another shuffle.
    """
    keep = list(keep or [])
    previous = list(previous or [])
    gap_us = int(gap_minutes * 60 * 1_000_000)
    cols = ["host", "event_time", "file_name", "byte_offset", *keep]
    rows = _bucketed(rows.select(*cols), bucket_seconds)
    in_bucket = Window.partitionBy("host", "_b").orderBy(*ORDER)
    prev_struct = F.struct(*previous) if previous else F.lit(None)

    # Pass 1, within each bucket: position, and starts caused by a gap inside the bucket.
    local = rows.select(
        "*",
        F.row_number().over(in_bucket).alias("_li"),
        F.lag("_ts").over(in_bucket).alias("_prev_in"),
        F.lag(prev_struct).over(in_bucket).alias("_prev_row_in"),
    ).withColumn("_gap_start", F.col("_prev_in").isNotNull() & (F.col("_ts") - F.col("_prev_in") > F.lit(gap_us)))
    local = _checkpointed(local)

    # Per bucket: its size, first and last time, latest in-bucket start and last row.
    per_bucket = local.groupBy("host", "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_ts").alias("_first"),
        F.max("_ts").alias("_last"),
        F.max(F.when(F.col("_gap_start"), F.struct(F.col("_li").alias("li"), F.col("event_time").alias("t")))).alias(
            "_gap_last"
        ),
        F.max_by(prev_struct, F.struct(*ORDER)).alias("_last_row"),
    )
    before = Window.partitionBy("host").orderBy("_b")
    prior = before.rowsBetween(Window.unboundedPreceding, -1)
    summary = per_bucket.select(
        "*",
        F.lag("_last").over(before).alias("_prev_last"),
        F.lag("_last_row").over(before).alias("_prev_bucket_row"),
        F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_before"),
    )
    first_starts = F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > F.lit(gap_us))
    summary = summary.withColumn("_first_starts", first_starts)
    last_start = F.when(
        F.col("_gap_last").isNotNull(),
        F.struct((F.col("_before") + F.col("_gap_last.li")).alias("g"), F.col("_gap_last.t").alias("t")),
    ).when(
        F.col("_first_starts"),
        F.struct((F.col("_before") + 1).alias("g"), F.timestamp_micros("_first").alias("t")),
    )
    summary = summary.withColumn("_bucket_start", last_start).select(
        "host",
        "_b",
        "_before",
        "_first_starts",
        "_prev_bucket_row",
        F.last("_bucket_start", ignorenulls=True).over(prior).alias("_start_before"),
    )

    # Pass 2: each row's session start is the latest start at or before it.
    joined = local.join(summary, ["host", "_b"])
    is_start = F.when(F.col("_li") == 1, F.col("_first_starts")).otherwise(F.col("_gap_start"))
    g = F.col("_before") + F.col("_li")
    flagged = joined.withColumn("is_start", is_start).withColumn("_g", g)
    started = F.when(F.col("is_start"), F.struct(F.col("_g").alias("g"), F.col("event_time").alias("t")))
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    start = F.coalesce(F.last(started, ignorenulls=True).over(upto), F.col("_start_before"))
    prev_row = F.coalesce("_prev_row_in", "_prev_bucket_row")
    return flagged.select(
        "file_name",
        "byte_offset",
        "host",
        "event_time",
        *keep,
        start.getField("t").alias("session_start"),
        (F.col("_g") - start.getField("g") + 1).cast("int").alias("seq"),
        "is_start",
        *[prev_row.getField(c).alias(f"prev_{c}") for c in previous],
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _order_key():
    return F.struct(F.unix_micros("event_time"), F.col("file_name"), F.col("byte_offset"))


def session_summaries(sessions: DataFrame) -> DataFrame:
    """One row per (host, session_start): end, requests, bytes, entry and exit paths, distinct paths.

    ``sessions`` is ``sessionize`` output keeping ``path`` and ``bytes``.  Every
    measure is a partial-then-final aggregate, so a long session is combined
    before its rows meet.
    """
    key = _order_key()
    return sessions.groupBy("host", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(F.coalesce("bytes", F.lit(0))), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.min_by(F.struct("path"), key).getField("path").alias("entry_path"),
        F.max_by(F.struct("path"), key).getField("path").alias("exit_path"),
        F.countDistinct("path").alias("distinct_paths"),
    )


def transitions(rows: DataFrame, gap_minutes: float = 30, bucket_seconds: int = 60) -> DataFrame:
    """(from_path, to_path, transitions, sessions) for consecutive requests in one session.

    Both paths must be non-null; query strings are removed.
    """
    sessions = sessionize(rows, gap_minutes, bucket_seconds, keep=["path"], previous=["path"])
    pairs = sessions.where(~F.col("is_start")).select(
        "host",
        "session_start",
        F.substring_index(F.col("prev_path"), "?", 1).alias("from_path"),
        F.substring_index(F.col("path"), "?", 1).alias("to_path"),
    )
    pairs = pairs.where(F.col("from_path").isNotNull() & F.col("to_path").isNotNull())
    return pairs.groupBy("from_path", "to_path").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct("host", "session_start").alias("sessions"),
    )


def funnel(rows: DataFrame, steps: list[str]) -> DataFrame:
    """(step, section, sessions, share): sessions that go through ``steps`` in order.

    ``rows`` needs host, session_start, seq and section.  A session reaches a step
    at its first row of that section after the row at which it reached the step
    before; other rows may lie between.  ``share`` is relative to the first step.
    """
    if not steps:
        raise ValueError("a funnel needs at least one step")
    session = ["host", "session_start"]
    wanted = _checkpointed(rows.where(F.col("section").isin(*steps)).select(*session, "seq", "section"))
    reached, counts = None, None
    for step, section in enumerate(steps, 1):
        candidates = wanted.where(F.col("section") == section)
        if reached is not None:
            candidates = candidates.join(reached, session).where(F.col("seq") > F.col("at"))
        reached = _checkpointed(candidates.groupBy(*session).agg(F.min("seq").alias("at")))
        row = reached.agg(F.count(F.lit(1)).alias("sessions")).select(F.lit(step).alias("step"), F.lit(section).alias("section"), "sessions")
        counts = row if counts is None else counts.union(row)
    started = F.first("sessions").over(Window.orderBy("step"))  # one row per step
    return counts.withColumn("share", F.when(started > 0, F.col("sessions") / started))


def landing_and_exit(summaries: DataFrame) -> DataFrame:
    """(path, entries, exits, single_page) from session summaries."""
    entries = summaries.where(F.col("entry_path").isNotNull()).select(
        F.col("entry_path").alias("path"),
        F.lit(1).alias("entry"),
        F.lit(0).alias("exit"),
        (F.col("requests") == 1).cast("int").alias("single"),
    )
    exits = summaries.where(F.col("exit_path").isNotNull()).select(
        F.col("exit_path").alias("path"), F.lit(0).alias("entry"), F.lit(1).alias("exit"), F.lit(0).alias("single")
    )
    return entries.unionByName(exits).groupBy("path").agg(
        F.sum("entry").cast("bigint").alias("entries"),
        F.sum("exit").cast("bigint").alias("exits"),
        F.sum("single").cast("bigint").alias("single_page"),
    )
