"""Session jobs: client sessions, their summaries, path transitions and landing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import sessions
from loglens.operators.catalogue import section_of_rows
from loglens.plans.inputs import LOG_SQL, log
from loglens.sources import tables


def timed_rows(spark: SparkSession, tables_dir: str, fields: list[str]) -> DataFrame:
    rows = log(spark, tables_dir, ["host", "event_time", *fields], with_time=True)
    return rows.where(F.col("host").isNotNull() & F.col("event_time").isNotNull())


def sessionize_clients(spark: SparkSession, tables_dir: str, gap_minutes: float = 30) -> DataFrame:
    """(file_name, byte_offset, host, session_start, seq) for every timed request."""
    out = sessions.sessionize(timed_rows(spark, tables_dir, []), gap_minutes)
    return out.select("file_name", "byte_offset", "host", "session_start", "seq")


def session_summary(spark: SparkSession, tables_dir: str, gap_minutes: float = 30) -> DataFrame:
    """One row per client session: end, requests, bytes, entry and exit path, distinct paths."""
    rows = sessions.sessionize(timed_rows(spark, tables_dir, ["path", "bytes"]), gap_minutes, keep=["path", "bytes"])
    return sessions.session_summaries(rows)


def path_transitions(spark: SparkSession, tables_dir: str, gap_minutes: float = 30) -> DataFrame:
    """(from_path, to_path, transitions, sessions) for consecutive requests within sessions."""
    return sessions.transitions(timed_rows(spark, tables_dir, ["path"]), gap_minutes)


def landing_exit_pages(spark: SparkSession, tables_dir: str, gap_minutes: float = 30) -> DataFrame:
    """(path, entries, exits, single_page): how often each path starts and ends sessions."""
    return sessions.landing_and_exit(session_summary(spark, tables_dir, gap_minutes))


def section_funnel(
    spark: SparkSession, tables_dir: str, steps: list[str] = ("home", "docs", "shop"), gap_minutes: float = 30
) -> DataFrame:
    """(step, section, sessions, share): how many sessions get through a sequence of site sections."""
    rows = sessions.sessionize(timed_rows(spark, tables_dir, ["path"]), gap_minutes, keep=["path"])
    return sessions.funnel(section_of_rows(rows, tables.site_pages(spark, tables_dir)), list(steps))


# DuckDB SQL stating what each job returns (with the default 30-minute gap).
SESSIONS_SQL = f"""
WITH r AS (
  SELECT file_name, byte_offset, host, event_time, path, bytes,
    lag(event_time) OVER (PARTITION BY host ORDER BY event_time, file_name, byte_offset) AS prev
  FROM ({LOG_SQL}) WHERE host IS NOT NULL AND event_time IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
      OVER (PARTITION BY host ORDER BY event_time, file_name, byte_offset) AS sid
  FROM r
)
SELECT *, min(event_time) OVER (PARTITION BY host, sid) AS session_start,
  CAST(row_number() OVER (PARTITION BY host, sid ORDER BY event_time, file_name, byte_offset) AS INT) AS seq
FROM s
"""

SESSIONIZE_SQL = f"SELECT file_name, byte_offset, host, session_start, seq FROM ({SESSIONS_SQL})"

SESSION_SUMMARY_SQL = f"""
SELECT host, session_start, max(event_time) AS session_end, count(*) AS requests,
  CAST(coalesce(sum(coalesce(bytes, 0)), 0) AS BIGINT) AS total_bytes,
  arg_min_null(path, (event_time, file_name, byte_offset)) AS entry_path,
  arg_max_null(path, (event_time, file_name, byte_offset)) AS exit_path,
  count(DISTINCT path) AS distinct_paths
FROM ({SESSIONS_SQL}) GROUP BY host, session_start
"""

PATH_TRANSITIONS_SQL = f"""
SELECT from_path, to_path, count(*) AS transitions, count(DISTINCT (host, session_start)) AS sessions FROM (
  SELECT host, session_start, split_part(path, '?', 1) AS to_path,
    split_part(lag(path) OVER (PARTITION BY host, session_start ORDER BY seq), '?', 1) AS from_path
  FROM ({SESSIONS_SQL})
) WHERE from_path IS NOT NULL AND to_path IS NOT NULL GROUP BY ALL
"""

LANDING_EXIT_SQL = f"""
WITH s AS ({SESSION_SUMMARY_SQL})
SELECT path, CAST(sum(e) AS BIGINT) AS entries, CAST(sum(x) AS BIGINT) AS exits, CAST(sum(o) AS BIGINT) AS single_page FROM (
  SELECT entry_path AS path, 1 AS e, 0 AS x, CASE WHEN requests = 1 THEN 1 ELSE 0 END AS o FROM s WHERE entry_path IS NOT NULL
  UNION ALL
  SELECT exit_path AS path, 0, 1, 0 FROM s WHERE exit_path IS NOT NULL
) GROUP BY path
"""

SECTION_FUNNEL_SQL = f"""
WITH r AS (
  SELECT host, session_start, seq,
    CASE WHEN p.path IS NULL THEN 'unknown' WHEN p.section IS NULL THEN 'unassigned' ELSE p.section END AS section
  FROM ({SESSIONS_SQL}) l LEFT JOIN site_pages p ON p.path = split_part(l.path, '?', 1) WHERE l.path IS NOT NULL
),
a AS (SELECT host, session_start, min(seq) AS at FROM r WHERE section = 'home' GROUP BY ALL),
b AS (SELECT host, session_start, min(seq) AS at FROM r JOIN a USING (host, session_start) WHERE section = 'docs' AND seq > a.at GROUP BY ALL),
c AS (SELECT host, session_start, min(seq) AS at FROM r JOIN b USING (host, session_start) WHERE section = 'shop' AND seq > b.at GROUP BY ALL),
n AS (
  SELECT 1 AS step, 'home' AS section, count(*) AS sessions FROM a
  UNION ALL SELECT 2, 'docs', count(*) FROM b UNION ALL SELECT 3, 'shop', count(*) FROM c
)
SELECT step, section, sessions, CASE WHEN (SELECT count(*) FROM a) > 0 THEN sessions / (SELECT count(*) FROM a) END AS share FROM n
"""
