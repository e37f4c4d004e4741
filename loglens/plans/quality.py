"""Jobs that check the delivered log files, lines and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.logfields import utc_offset
from loglens.operators import quality
from loglens.plans.inputs import LOG_SQL, TIMED_LOG_SQL, log
from loglens.sources import tables


def malformed_lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visible log file: its lines and how many are blank, untimed, lack a request,
    a status or a usable size."""
    fields = ["method", "path", "status", "bytes_raw", "bytes", "event_time"]
    rows = log(spark, tables_dir, fields, with_time=True, extra={"is_blank": F.col("line").rlike("^ *\\z")})
    servers = tables.log_files(spark, tables_dir).select("file_name", "server")
    return quality.defects_per_file(rows).join(servers, "file_name", "left").select(
        "file_name", "server", "lines", "blank", "no_time", "no_request", "no_status", "bad_size"
    )


def late_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(server, late_days, lines): lines filed on a later day than they were logged."""
    return quality.late_lines(log(spark, tables_dir, ["log_date"]), tables.log_files(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log and text files, hidden ones included, whose lines were delivered more than once."""
    access = quality.redelivered(tables.access_lines(spark, tables_dir), "access_lines")
    text = quality.redelivered(tables.text_lines(spark, tables_dir), "text_lines")
    return access.unionByName(text)


def landing_lag_per_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server: listed files, the longest lag after the file's day and files later than 48 hours."""
    return quality.landing_lag(tables.log_files(spark, tables_dir))


def empty_or_unlisted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files without lines and delivered files missing from the listing."""
    return quality.reconcile_listing(tables.access_lines(spark, tables_dir), tables.log_files(spark, tables_dir))


def unusable_size_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(bytes_raw, lines): size values that are neither ``-`` nor a usable integer."""
    return quality.unusable_sizes(log(spark, tables_dir, ["bytes_raw", "bytes"]))


def utc_offsets_per_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(server, offset, lines, first_day, last_day): UTC offsets each server writes."""
    rows = log(spark, tables_dir, ["log_date", "event_time"], with_time=True, extra={"offset": utc_offset(F.col("line"))})
    return quality.offsets_per_server(rows, tables.log_files(spark, tables_dir))


def hidden_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, file_name, rows): lines in files that readers skip, copies included."""
    access = quality.hidden_file_rows(tables.access_lines(spark, tables_dir), "access_lines")
    text = quality.hidden_file_rows(tables.text_lines(spark, tables_dir), "text_lines")
    return access.unionByName(text)


def label_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled host: label events, distinct labels, withdrawals and presence in the log."""
    hosts = log(spark, tables_dir, ["host"], dedupe=False).select("host")
    return quality.label_checks(tables.client_labels(spark, tables_dir), hosts).select(
        "host", "events", "distinct_labels", "withdrawn", "in_log"
    )


def current_client_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(host_key, label, labeled_at, label_id, events): each client's current label."""
    return quality.current_labels(tables.client_labels(spark, tables_dir))


# DuckDB SQL stating what each job returns.
MALFORMED_LINES_SQL = f"""
SELECT file_name, server, count(*) AS lines,
  count(*) FILTER (WHERE regexp_full_match(line, ' *')) AS blank,
  count(*) FILTER (WHERE event_time IS NULL) AS no_time,
  count(*) FILTER (WHERE method IS NULL OR path IS NULL) AS no_request,
  count(*) FILTER (WHERE status IS NULL OR NOT regexp_full_match(status, '[0-9]{{3}}')) AS no_status,
  count(*) FILTER (WHERE bytes_raw IS NOT NULL AND bytes_raw <> '-' AND bytes IS NULL) AS bad_size
FROM ({TIMED_LOG_SQL}) GROUP BY file_name, server
"""

LATE_LINES_SQL = f"""
SELECT server, CAST(late_days AS INT) AS late_days, count(*) AS lines FROM (
  SELECT server,
    date_diff('day',
      CASE WHEN regexp_full_match(log_date, '[0-9]{{2}}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{{4}}')
           THEN try_strptime(log_date, '%d/%b/%Y')::DATE END,
      try_strptime(regexp_extract(file_name, '([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/[^/]*$', 1), '%Y/%m/%d')::DATE) AS late_days
  FROM ({TIMED_LOG_SQL}) WHERE log_date IS NOT NULL
) WHERE late_days > 0 GROUP BY server, late_days
"""

REDELIVERED_SQL = """
SELECT source, file_name, max(n) AS copies, CAST(sum(n) - count(*) AS BIGINT) AS extra_rows FROM (
  SELECT 'access_lines' AS source, file_name, byte_offset, count(*) AS n FROM access_lines GROUP BY ALL
  UNION ALL
  SELECT 'text_lines' AS source, file_name, byte_offset, count(*) AS n FROM text_lines GROUP BY ALL
) GROUP BY source, file_name HAVING max(n) > 1
"""

LANDING_LAG_SQL = """
SELECT server, count(*) AS files, max(lag) AS max_lag_hours, count(*) FILTER (WHERE lag > 48) AS late_files FROM (
  SELECT server,
    (epoch_us(landed_at) - epoch_us(CAST(strptime(regexp_extract(file_name, '([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE) + 1))
      / 3600000000.0 AS lag
  FROM log_files
) GROUP BY server
"""

EMPTY_OR_UNLISTED_SQL = """
SELECT file_name, 'empty' AS kind FROM (SELECT DISTINCT file_name FROM log_files
  EXCEPT SELECT DISTINCT file_name FROM access_lines)
UNION ALL
SELECT file_name, 'unlisted' AS kind FROM (SELECT DISTINCT file_name FROM access_lines
  EXCEPT SELECT DISTINCT file_name FROM log_files)
"""

UNUSABLE_SIZES_SQL = f"""
SELECT bytes_raw, count(*) AS lines FROM ({LOG_SQL})
WHERE bytes_raw IS NOT NULL AND bytes_raw <> '-' AND bytes IS NULL GROUP BY bytes_raw
"""

UTC_OFFSETS_SQL = f"""
SELECT server, substr(regexp_extract(line, '^[^\\[\\]]*\\[([^\\]]*)\\]', 1), 22, 5) AS "offset", count(*) AS lines,
  min(try_strptime(log_date, '%d/%b/%Y')::DATE) AS first_day, max(try_strptime(log_date, '%d/%b/%Y')::DATE) AS last_day
FROM ({TIMED_LOG_SQL}) WHERE event_time IS NOT NULL GROUP BY ALL
"""

HIDDEN_FILE_LINES_SQL = """
SELECT 'access_lines' AS source, file_name, count(*) AS "rows" FROM access_lines
WHERE regexp_matches(file_name, '(^|/)[_.][^/]*$') GROUP BY file_name
UNION ALL
SELECT 'text_lines' AS source, file_name, count(*) AS "rows" FROM text_lines
WHERE regexp_matches(file_name, '(^|/)[_.][^/]*$') GROUP BY file_name
"""

LABEL_QUALITY_SQL = f"""
SELECT host, count(*) AS events, count(DISTINCT label) AS distinct_labels,
  count(*) FILTER (WHERE label IS NULL) AS withdrawn,
  host IN (SELECT host FROM ({LOG_SQL}) WHERE host IS NOT NULL) AS in_log
FROM client_labels GROUP BY host
"""

CURRENT_LABELS_SQL = r"""
SELECT host_key, label, labeled_at, label_id, events FROM (
  SELECT lower(regexp_replace(host, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS host_key, label, labeled_at, label_id,
    count(*) OVER (PARTITION BY host_key) AS events,
    row_number() OVER (PARTITION BY host_key ORDER BY labeled_at DESC, label_id DESC) AS rn
  FROM client_labels
) WHERE rn = 1 AND label IS NOT NULL
"""
