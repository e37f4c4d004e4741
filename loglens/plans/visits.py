"""Visit jobs: related pages, visits open at once, and the sites that bring customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.logfields import referrer, url_host
from loglens.functions.text import strip_query
from loglens.operators import sessions, visits
from loglens.plans.analytics import SITE_HOST
from loglens.plans.inputs import LOG_SQL, log
from loglens.plans.sessions import SESSION_SUMMARY_SQL, SESSIONS_SQL, timed_rows
from loglens.sources import tables


def related_pages(spark: SparkSession, tables_dir: str, k: int = 5, gap_minutes: float = 30) -> DataFrame:
    """(path, rank, other_path, sessions): the ``k`` pages most often viewed in the same visits as each page."""
    rows = sessions.sessionize(timed_rows(spark, tables_dir, ["path"]), gap_minutes, keep=["path"])
    views = rows.where(F.col("path").isNotNull()).withColumn("request_path", strip_query(F.col("path")))
    return visits.related_pages(views, ["host", "session_start"], tables.site_pages(spark, tables_dir), k)


def concurrent_visits(spark: SparkSession, tables_dir: str, gap_minutes: float = 30) -> DataFrame:
    """(minute, visits, peak): visits open in each UTC minute, and in its busiest second."""
    rows = sessions.sessionize(timed_rows(spark, tables_dir, []), gap_minutes)
    spans = rows.groupBy("host", F.col("session_start").alias("start")).agg(F.max("event_time").alias("end"))
    return visits.open_per_minute(spans)


def visit_source_credit(
    spark: SparkSession, tables_dir: str, section: str = "shop", lookback_days: float = 30, gap_minutes: float = 30, site_host: str = SITE_HOST
) -> DataFrame:
    """(source, visits, conversions): the external sites that bring clients, and those credited with visits to ``section``."""
    source = url_host(referrer(F.col("line")))
    source = {"source": F.when(source != site_host, source)}
    rows = log(spark, tables_dir, ["host", "event_time", "path"], with_time=True, extra=source)
    rows = rows.where(F.col("host").isNotNull() & F.col("event_time").isNotNull())
    pages = tables.site_pages(spark, tables_dir).where(F.col("section") == section)
    goal = pages.select(F.col("path").alias("request_path"), F.lit(True).alias("converts"))
    rows = rows.withColumn("request_path", strip_query(F.col("path"))).join(goal, "request_path", "left")
    rows = sessions.sessionize(rows, gap_minutes, keep=["source", "converts"])
    return visits.source_credit(rows.withColumn("converts", F.coalesce("converts", F.lit(False))), int(lookback_days * 86_400))


# DuckDB SQL stating what each job returns (with the default parameters).
RELATED_PAGES_SQL = f"""
WITH v AS (
  SELECT DISTINCT host, session_start, p.path FROM ({SESSIONS_SQL}) l JOIN site_pages p ON p.path = split_part(l.path, '?', 1)
), n AS (
  SELECT a.path, b.path AS other_path, count(*) AS sessions
  FROM v a JOIN v b ON a.host = b.host AND a.session_start = b.session_start AND a.path <> b.path GROUP BY ALL
)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY sessions DESC, other_path) AS INT) AS rank, other_path, sessions
FROM n QUALIFY rank <= 5
"""

CONCURRENT_VISITS_SQL = f"""
WITH s AS (
  SELECT epoch(session_start)::BIGINT AS a, epoch(session_end)::BIGINT AS b FROM ({SESSION_SUMMARY_SQL})
), m AS (SELECT unnest(range(a // 60, b // 60 + 1)) AS m, a, b FROM s),
-- The number open is largest in a second in which a visit starts, or in the minute's first.
t AS (SELECT DISTINCT m, greatest(a, m * 60) AS t FROM m),
o AS (SELECT t.m, t.t, count(*) AS n FROM t JOIN m ON m.m = t.m AND a <= t AND t <= b GROUP BY ALL)
SELECT make_timestamp(m * 60000000) AS minute, any_value(visits) AS visits, max(n) AS peak
FROM o JOIN (SELECT m, count(*) AS visits FROM m GROUP BY m) USING (m) GROUP BY m
"""

VISIT_SOURCE_CREDIT_SQL = f"""
WITH r AS (
  SELECT host, session_start, event_time, file_name, byte_offset, seq, coalesce(p.section = 'shop', false) AS converts,
    nullif(nullif(lower(regexp_extract(string_split(line, '"')[4], '://([^/?:]*)', 1)), ''), '{SITE_HOST}') AS source
  FROM ({SESSIONS_SQL}) l JOIN ({LOG_SQL}) USING (host, event_time, file_name, byte_offset)
    LEFT JOIN site_pages p ON p.path = split_part(l.path, '?', 1)
), s AS (
  SELECT *, last_value(CASE WHEN source IS NOT NULL THEN {{'at': event_time, 'source': source}} END IGNORE NULLS)
    OVER (PARTITION BY host ORDER BY event_time, file_name, byte_offset ROWS UNBOUNDED PRECEDING) AS touch
  FROM r
), c AS (
  SELECT CASE WHEN touch IS NOT NULL AND event_time - touch.at <= INTERVAL 30 DAY THEN touch.source ELSE '' END AS source
  FROM s WHERE converts QUALIFY row_number() OVER (PARTITION BY host, session_start ORDER BY seq) = 1
), v AS (
  SELECT DISTINCT host, session_start, source FROM r WHERE source IS NOT NULL
  UNION ALL SELECT host, session_start, '' FROM r GROUP BY ALL HAVING count(source) = 0
)
SELECT source, CAST(sum(v) AS BIGINT) AS visits, CAST(sum(c) AS BIGINT) AS conversions
FROM (SELECT source, 1 AS v, 0 AS c FROM v UNION ALL SELECT source, 0, 1 FROM c) GROUP BY source
"""
