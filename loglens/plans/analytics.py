"""Traffic analyses over the typed log: time series, breakdowns and the page catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.logfields import local_time, referrer, response_micros, user_agent
from loglens.operators import breakdowns, catalogue, levels, templates, timeseries
from loglens.plans.inputs import LOG_SQL, TIMED_LOG_SQL, log
from loglens.sources import tables
from loglens.sources.scratch import checkpoint_root

# The site's own host name, excluded from external referrers and used to find internal links.
SITE_HOST = "www.lantern-goods.example"


def hits_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, hits, total_bytes, clients) per valid logged day."""
    return timeseries.daily_hits(log(spark, tables_dir, ["host", "log_date", "bytes"]))


def hits_per_server_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(server, day, hits, total_bytes, clients) per collecting server and valid logged day.

    The server comes from the file listing (null for unlisted files): the daily
    series operators compare across collectors.  Lines are combined per file,
    day and client before they meet the listing.
    """
    rows = timeseries.with_day(log(spark, tables_dir, ["host", "log_date", "bytes"]))
    per_file = rows.groupBy("file_name", "day", "host").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    servers = tables.log_files(spark, tables_dir).select("file_name", "server")
    return per_file.join(servers, "file_name", "left").groupBy("server", "day").agg(
        F.sum("n").alias("hits"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.countDistinct("host").alias("clients"),
    )


def hits_per_hour_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hour, hits, errors, total_bytes) per UTC hour."""
    return timeseries.hourly_hits_utc(log(spark, tables_dir, ["status", "bytes", "event_time"], with_time=True))


def status_class_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, class, hits): requests per logged day and status class."""
    return timeseries.status_classes_per_day(log(spark, tables_dir, ["log_date", "status"]))


def client_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(host, day, hits, total_bytes, errors) per client and logged day."""
    return timeseries.client_days(log(spark, tables_dir, ["host", "log_date", "status", "bytes"]))


def bytes_per_day_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(log_date, status, lines, total_bytes) over lines with a usable size."""
    return timeseries.bytes_by_day_status(log(spark, tables_dir, ["log_date", "status", "bytes"]))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(weekday, hour, hits, days, avg_hits): the average week in local time as logged."""
    rows = log(spark, tables_dir, [], extra={"local_time": local_time(F.col("line"))})
    return timeseries.weekly_profile(rows)


def rolling_7day_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(section, day, hits, hits_7d): daily hits per section with a seven-day running sum."""
    rows = timeseries.with_day(log(spark, tables_dir, ["path", "log_date"]))
    daily = catalogue.section_daily_hits(rows, tables.site_pages(spark, tables_dir))
    return timeseries.rolling_hits(daily, "section", 7).select("section", "day", "hits", "hits_7d")


def traffic_shifts(spark: SparkSession, tables_dir: str, min_days: int = 7, penalty: float = 3.0) -> DataFrame:
    """(section, first_day, last_day, mean_hits): periods in which a section's daily hits kept one level."""
    checkpoint_root(spark)
    rows = timeseries.with_day(log(spark, tables_dir, ["path", "log_date"]))
    # One row per request path and day, read for the days and for the sections.
    per_day = catalogue.daily_path_hits(rows).checkpoint(eager=True)
    daily = catalogue.in_sections(per_day.where("request_path is not null"), tables.site_pages(spark, tables_dir))
    return levels.traffic_shifts(daily, per_day.select("day").distinct(), min_days, penalty)


def traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hour, hits, mean, std, z) for UTC hours far from the same hour on the previous 28 days."""
    hourly = timeseries.hourly_hits_utc(log(spark, tables_dir, ["status", "bytes", "event_time"], with_time=True))
    return timeseries.hour_anomalies(hourly)


def client_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(host, first_seen, last_seen, active_days, hits) per client."""
    return timeseries.client_span(log(spark, tables_dir, ["host", "event_time"], with_time=True))


def new_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, clients, new_clients, returning) per UTC day."""
    return timeseries.new_and_returning(log(spark, tables_dir, ["host", "event_time"], with_time=True))


def client_weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cohort_week, weeks_later, clients, cohort_size, retention): of a week's new clients, how many come back."""
    return timeseries.weekly_retention(log(spark, tables_dir, ["host", "event_time"], with_time=True, dedupe=False))


def day_total_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, landed_day, new_hits, hits_so_far, bytes_so_far, complete): when a day's figures are final."""
    return timeseries.day_revisions(log(spark, tables_dir, ["log_date", "bytes"]), tables.log_files(spark, tables_dir))


def path_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, requests, median_us, p95_us, total_us) per request path, from servers that log response times."""
    rows = log(spark, tables_dir, ["path"], extra={"response_us": response_micros(F.col("line"))})
    return catalogue.response_times(rows)


def burst_clients(spark: SparkSession, tables_dir: str, threshold: int = 60) -> DataFrame:
    """(host, minute, requests) for minutes with more than ``threshold`` requests from one client."""
    return timeseries.bursts(log(spark, tables_dir, ["host", "event_time"], with_time=True), threshold)


def status_method_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(level, method, status, hits) with subtotals per method, per status and overall."""
    return breakdowns.status_method_rollup(log(spark, tables_dir, ["method", "status"]))


def error_rate_per_path(spark: SparkSession, tables_dir: str, min_hits: int = 100) -> DataFrame:
    """(path, hits, client_errors, server_errors, error_rate) for paths with enough traffic."""
    return breakdowns.error_rates(log(spark, tables_dir, ["path", "status"]), min_hits)


def not_found_paths(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """(rank, path, hits, clients): the paths most often answered 404."""
    return breakdowns.not_found_ranking(log(spark, tables_dir, ["host", "path", "status"]), k)


def top_paths_per_day(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(day, rank, path, hits): each logged day's ``k`` most requested paths."""
    rows = timeseries.with_day(log(spark, tables_dir, ["path", "log_date"]))
    return breakdowns.top_paths_daily(rows, k)


def top_referrer_hosts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """(rank, referrer_host, hits): external sites by requests referred."""
    rows = log(spark, tables_dir, [], extra={"referrer": referrer(F.col("line"))})
    return breakdowns.referrer_hosts(rows, SITE_HOST, k)


def user_agent_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_agent, hits, clients, declared_bot, share) per user-agent string."""
    rows = log(spark, tables_dir, ["host"], extra={"user_agent": user_agent(F.col("line"))})
    return breakdowns.agent_share(rows)


def response_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(class, bucket, lines): sizes in powers of two per status class."""
    return breakdowns.size_histogram(log(spark, tables_dir, ["status", "bytes"]))


def query_parameter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, name, uses, max_value_length) per base path and query parameter."""
    return breakdowns.query_parameters(log(spark, tables_dir, ["path"]))


def url_templates(spark: SparkSession, tables_dir: str, max_values: int = 20) -> DataFrame:
    """(path, template, hits): requested paths grouped by the kind of page, as in /forum/thread/*."""
    return templates.url_templates(log(spark, tables_dir, ["path", "status"]), max_values)


def scanner_clients(spark: SparkSession, tables_dir: str, min_paths: int = 20) -> DataFrame:
    """(host, not_found_paths, hits, not_found_share) for clients probing many missing paths."""
    return breakdowns.scanners(log(spark, tables_dir, ["host", "path", "status"]), min_paths)


def hits_per_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(section, hits, total_bytes, pages) per catalogue section."""
    rows = log(spark, tables_dir, ["path", "bytes"])
    return catalogue.section_traffic(rows, tables.site_pages(spark, tables_dir))


def unknown_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, hits, clients, not_found) for requested paths missing from the catalogue."""
    rows = log(spark, tables_dir, ["host", "path", "status"])
    return catalogue.unlisted_paths(rows, tables.site_pages(spark, tables_dir))


def pages_never_requested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, section, published_at) of catalogue pages nobody requested."""
    rows = log(spark, tables_dir, ["path"], dedupe=False)
    return catalogue.unrequested_pages(rows, tables.site_pages(spark, tables_dir))


def size_mismatch_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, size_bytes, served, median_bytes, off_by_half) for pages served at unexpected sizes."""
    rows = log(spark, tables_dir, ["path", "status", "bytes"])
    return catalogue.size_mismatches(rows, tables.site_pages(spark, tables_dir))


# DuckDB SQL stating what each job returns.
_DAY = (
    "CASE WHEN regexp_full_match(log_date, '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}') "
    "THEN try_strptime(log_date, '%d/%b/%Y')::DATE END"
)
_DAY_LOG_SQL = f"SELECT *, {_DAY} AS day FROM ({LOG_SQL})"
_REQ_SQL = f"SELECT *, split_part(path, '?', 1) AS request_path FROM ({LOG_SQL}) WHERE path IS NOT NULL"
_SECTION = (
    "CASE WHEN p.path IS NULL THEN 'unknown' WHEN p.section IS NULL THEN 'unassigned' ELSE p.section END"
)

HITS_PER_DAY_SQL = f"""
SELECT day, count(*) AS hits, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes, count(DISTINCT host) AS clients
FROM ({_DAY_LOG_SQL}) WHERE day IS NOT NULL GROUP BY day
"""

HITS_PER_SERVER_DAY_SQL = f"""
SELECT server, day, count(*) AS hits, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes, count(DISTINCT host) AS clients
FROM (SELECT *, {_DAY} AS day FROM ({TIMED_LOG_SQL})) WHERE day IS NOT NULL GROUP BY server, day
"""

HITS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour, count(*) AS hits,
  count(*) FILTER (WHERE starts_with(status, '5') AND length(status) = 3) AS errors,
  CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM ({LOG_SQL}) WHERE event_time IS NOT NULL GROUP BY hour
"""

STATUS_CLASS_SQL = f"""
SELECT day, CASE WHEN regexp_full_match(status, '[1-5][0-9][0-9]') THEN substr(status, 1, 1) || 'xx' ELSE 'other' END AS class,
  count(*) AS hits
FROM ({_DAY_LOG_SQL}) WHERE day IS NOT NULL GROUP BY ALL
"""

CLIENT_DAILY_SQL = f"""
SELECT host, day, count(*) AS hits, CAST(coalesce(sum(coalesce(bytes, 0)), 0) AS BIGINT) AS total_bytes,
  count(*) FILTER (WHERE regexp_full_match(status, '[45][0-9][0-9]')) AS errors
FROM ({_DAY_LOG_SQL}) WHERE day IS NOT NULL AND host IS NOT NULL GROUP BY host, day
"""

BYTES_PER_DAY_STATUS_SQL = f"""
SELECT log_date, status, count(*) AS lines, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ({LOG_SQL}) WHERE log_date IS NOT NULL AND status IS NOT NULL AND bytes IS NOT NULL GROUP BY ALL
"""

WEEKDAY_HOUR_SQL = f"""
WITH t AS (
  SELECT event_time + to_minutes(CAST((CASE WHEN substr(bt, 22, 1) = '-' THEN -1 ELSE 1 END)
            * (CAST(substr(bt, 23, 2) AS INT) * 60 + CAST(substr(bt, 25, 2) AS INT)) AS BIGINT)) AS lt
  FROM (SELECT *, regexp_extract(line, '^[^\\[\\]]*\\[([^\\]]*)\\]', 1) AS bt FROM ({LOG_SQL}))
  WHERE event_time IS NOT NULL
), s AS (SELECT CAST(isodow(lt) AS INT) AS weekday, CAST(hour(lt) AS INT) AS hour, count(*) AS hits FROM t GROUP BY ALL),
d AS (SELECT CAST(isodow(lt) AS INT) AS weekday, count(DISTINCT CAST(lt AS DATE)) AS days FROM t GROUP BY ALL)
SELECT weekday, hour, hits, days, hits / days AS avg_hits FROM s JOIN d USING (weekday)
"""

ROLLING_7DAY_SQL = f"""
WITH daily AS (
  SELECT {_SECTION} AS section, l.day, count(*) AS hits
  FROM (SELECT *, split_part(path, '?', 1) AS request_path FROM ({_DAY_LOG_SQL}) WHERE path IS NOT NULL AND day IS NOT NULL) l
  LEFT JOIN site_pages p ON p.path = l.request_path GROUP BY ALL
)
SELECT a.section, a.day, a.hits, CAST(sum(b.hits) AS BIGINT) AS hits_7d
FROM daily a JOIN daily b ON a.section = b.section AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.section, a.day, a.hits
"""

TRAFFIC_ANOMALIES_SQL = f"""
WITH h AS (SELECT date_trunc('hour', event_time) AS hour, count(*) AS hits FROM ({LOG_SQL}) WHERE event_time IS NOT NULL GROUP BY 1),
b AS (SELECT min(hour) AS lo, max(hour) AS hi FROM h),
g AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour, lo FROM b),
dense AS (SELECT g.hour, g.lo, coalesce(h.hits, 0) AS hits FROM g LEFT JOIN h USING (hour)),
s AS (
  SELECT hour, hits, lo,
    avg(hits) OVER w AS mean, stddev_pop(hits) OVER w AS std
  FROM dense WINDOW w AS (PARTITION BY hour(hour) ORDER BY hour ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT hour, hits, mean, std, (hits - mean) / std AS z FROM s
WHERE hour >= lo + INTERVAL 28 DAY AND std > 0 AND abs((hits - mean) / std) > 4
"""

CLIENT_FIRST_LAST_SQL = f"""
SELECT host, min(event_time) AS first_seen, max(event_time) AS last_seen,
  count(DISTINCT CAST(event_time AS DATE)) AS active_days, count(*) AS hits
FROM ({LOG_SQL}) WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY host
"""

NEW_CLIENTS_SQL = f"""
WITH hd AS (SELECT DISTINCT host, CAST(event_time AS DATE) AS day FROM ({LOG_SQL}) WHERE host IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT host, min(day) AS first_day FROM hd GROUP BY host)
SELECT day, count(*) AS clients, count(*) FILTER (WHERE day = first_day) AS new_clients,
  count(*) - count(*) FILTER (WHERE day = first_day) AS returning
FROM hd JOIN f USING (host) GROUP BY day
"""

BURST_CLIENTS_SQL = f"""
SELECT host, date_trunc('minute', event_time) AS minute, count(*) AS requests
FROM ({LOG_SQL}) WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL HAVING count(*) > 60
"""

STATUS_METHOD_ROLLUP_SQL = f"""
SELECT CASE grouping(method, status) WHEN 0 THEN 'both' WHEN 1 THEN 'method' WHEN 2 THEN 'status' ELSE 'all' END AS level,
  method, status, count(*) AS hits
FROM ({LOG_SQL}) GROUP BY GROUPING SETS ((method, status), (method), (status), ())
"""

ERROR_RATE_SQL = f"""
SELECT path, count(*) AS hits,
  count(*) FILTER (WHERE regexp_full_match(status, '4[0-9][0-9]')) AS client_errors,
  count(*) FILTER (WHERE regexp_full_match(status, '5[0-9][0-9]')) AS server_errors,
  (client_errors + server_errors) / hits AS error_rate
FROM ({LOG_SQL}) WHERE path IS NOT NULL GROUP BY path HAVING count(*) >= 100
"""

NOT_FOUND_PATHS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hits DESC, path) AS INT) AS rank, path, hits, clients FROM (
  SELECT path, count(*) AS hits, count(DISTINCT host) AS clients FROM ({LOG_SQL})
  WHERE status = '404' AND path IS NOT NULL GROUP BY path
) QUALIFY rank <= 100
"""

TOP_PATHS_PER_DAY_SQL = f"""
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY hits DESC, path) AS INT) AS rank, path, hits FROM (
  SELECT day, path, count(*) AS hits FROM ({_DAY_LOG_SQL}) WHERE day IS NOT NULL AND path IS NOT NULL GROUP BY ALL
) QUALIFY rank <= 5
"""

TOP_REFERRER_HOSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hits DESC, referrer_host) AS INT) AS rank, referrer_host, hits FROM (
  SELECT lower(regexp_extract(q[4], '://([^/?:]*)', 1)) AS referrer_host, count(*) AS hits
  FROM (SELECT CASE WHEN regexp_full_match(line, '"+') THEN [] ELSE string_split(rtrim(line, '"'), '"') END AS q FROM ({LOG_SQL}))
  WHERE contains(q[4], '://') GROUP BY 1
) WHERE referrer_host <> '' AND referrer_host <> '{SITE_HOST}' QUALIFY rank <= 20
"""

USER_AGENT_SHARE_SQL = f"""
WITH u AS (
  SELECT host, q[6] AS user_agent
  FROM (SELECT host, CASE WHEN regexp_full_match(line, '"+') THEN [] ELSE string_split(rtrim(line, '"'), '"') END AS q FROM ({LOG_SQL}))
  WHERE q[6] IS NOT NULL
)
SELECT user_agent, count(*) AS hits, count(DISTINCT host) AS clients,
  regexp_matches(lower(user_agent), 'bot|crawl|spider|fetch|curl') AS declared_bot,
  count(*) / (SELECT count(*) FROM u) AS share
FROM u GROUP BY user_agent
"""

SIZE_HISTOGRAM_SQL = f"""
SELECT CASE WHEN regexp_full_match(status, '[1-5][0-9][0-9]') THEN substr(status, 1, 1) || 'xx' ELSE 'other' END AS class,
  CAST(CASE WHEN bytes = 0 THEN 0 ELSE length(bin(bytes)) END AS INT) AS bucket, count(*) AS lines
FROM ({LOG_SQL}) WHERE bytes IS NOT NULL AND bytes >= 0 GROUP BY ALL
"""

QUERY_PARAMETERS_SQL = f"""
SELECT path, name, count(*) AS uses, CAST(max(vlen) AS INT) AS max_value_length FROM (
  SELECT split_part(path, '?', 1) AS path, split_part(piece, '=', 1) AS name,
    CASE WHEN contains(piece, '=') THEN length(piece) - length(split_part(piece, '=', 1)) - 1 ELSE 0 END AS vlen
  FROM (SELECT path, unnest(string_split(substr(path, strpos(path, '?') + 1), '&')) AS piece
        FROM ({LOG_SQL}) WHERE contains(path, '?'))
  WHERE piece <> ''
) GROUP BY ALL
"""

SCANNER_CLIENTS_SQL = f"""
SELECT host, count(DISTINCT path) FILTER (WHERE status = '404') AS not_found_paths, count(*) AS hits,
  count(*) FILTER (WHERE status = '404') / count(*) AS not_found_share
FROM ({LOG_SQL}) WHERE host IS NOT NULL AND path IS NOT NULL GROUP BY host
HAVING count(DISTINCT path) FILTER (WHERE status = '404') >= 20
"""

HITS_PER_SECTION_SQL = f"""
SELECT {_SECTION} AS section, count(*) AS hits, CAST(coalesce(sum(l.bytes), 0) AS BIGINT) AS total_bytes,
  count(DISTINCT p.path) AS pages
FROM ({_REQ_SQL}) l LEFT JOIN site_pages p ON p.path = l.request_path GROUP BY 1
"""

UNKNOWN_PATHS_SQL = f"""
SELECT request_path AS path, count(*) AS hits, count(DISTINCT host) AS clients,
  count(*) FILTER (WHERE status = '404') AS not_found
FROM ({_REQ_SQL}) l WHERE request_path NOT IN (SELECT path FROM site_pages) GROUP BY 1
"""

PAGES_NEVER_REQUESTED_SQL = f"""
SELECT path, section, published_at FROM site_pages WHERE path NOT IN (SELECT request_path FROM ({_REQ_SQL}))
"""

SIZE_MISMATCH_SQL = f"""
SELECT l.request_path AS path, p.size_bytes, count(*) AS served,
  list_sort(list(l.bytes))[CAST(ceil(count(*) / 2) AS INT)] AS median_bytes,
  count(*) FILTER (WHERE 2 * l.bytes < p.size_bytes OR l.bytes > 2 * p.size_bytes) AS off_by_half
FROM ({_REQ_SQL}) l JOIN site_pages p ON p.path = l.request_path
WHERE l.status = '200' AND l.bytes IS NOT NULL AND p.size_bytes IS NOT NULL GROUP BY 1, 2
"""

CLIENT_RETENTION_SQL = f"""
WITH w AS (
  SELECT DISTINCT host, CAST(date_trunc('week', event_time) AS DATE) AS week FROM ({LOG_SQL})
  WHERE host IS NOT NULL AND event_time IS NOT NULL
), f AS (SELECT host, min(week) AS cohort_week FROM w GROUP BY host),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT cohort_week, weeks_later, clients, cohort_size, clients / cohort_size AS retention FROM (
  SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INT) AS weeks_later, count(*) AS clients
  FROM w JOIN f USING (host) GROUP BY ALL
) JOIN s USING (cohort_week)
"""

DAY_REVISIONS_SQL = f"""
WITH r AS (
  SELECT l.day, CAST(f.landed_at AS DATE) AS landed_day, l.bytes FROM ({_DAY_LOG_SQL}) l
  JOIN (SELECT file_name, min(landed_at) AS landed_at FROM log_files GROUP BY file_name) f USING (file_name) WHERE l.day IS NOT NULL
)
SELECT day, landed_day, new_hits, CAST(sum(new_hits) OVER w AS BIGINT) AS hits_so_far, CAST(sum(new_bytes) OVER w AS BIGINT) AS bytes_so_far,
  sum(new_hits) OVER w / sum(new_hits) OVER (PARTITION BY day) AS complete
FROM (SELECT day, landed_day, count(*) AS new_hits, coalesce(sum(bytes), 0) AS new_bytes FROM r GROUP BY day, landed_day)
WINDOW w AS (PARTITION BY day ORDER BY landed_day)
"""

RESPONSE_TIMES_SQL = f"""
WITH t AS (
  SELECT request_path AS path, TRY_CAST(txt AS BIGINT) AS us FROM (
    SELECT request_path, regexp_replace(string_split(rtrim(line, '"'), '"')[7], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS txt FROM ({_REQ_SQL})
  ) WHERE regexp_full_match(txt, '[0-9]+')
)
SELECT path, count(*) AS requests, list_sort(list(us))[(count(*) + 1) // 2] AS median_us,
  list_sort(list(us))[(95 * count(*) + 99) // 100] AS p95_us, TRY_CAST(sum(us) AS BIGINT) AS total_us
FROM t WHERE us IS NOT NULL GROUP BY path
"""
