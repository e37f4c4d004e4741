"""One log of all servers in time order, for tools that read a single log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.logfields import LOG_DATE_FORMAT, utc_date
from loglens.operators.ranking import numbered
from loglens.plans.inputs import LOG_SQL, log
from loglens.sources.scratch import fresh_folder

ORDER = ["event_time", "file_name", "byte_offset"]


def line_in_utc(line: Column, event_time: Column) -> Column:
    """``line`` with the text between its first ``[`` and ``]`` replaced by ``event_time`` in UTC, whatever the session's time zone."""
    second = F.pmod(F.unix_seconds(event_time), F.lit(86_400))
    clock = F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second % 3600 / 60), second % 60)
    before = F.substring_index(line, "[", 1)
    after = F.substring(line, F.length(F.substring_index(line, "]", 1)) + 1, F.length(line))
    return F.concat(before, F.lit("["), F.date_format(utc_date(event_time), LOG_DATE_FORMAT), F.lit(":"), clock, F.lit(" +0000"), after)


def merged_site_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """(position, event_time, file_name, byte_offset, line): all timed lines in order of time, with times in UTC.

    The lines are also written to ``out_dir`` as text files, which in the order of their names hold them in
    this order; each task writes its own range.  Lines without a usable time go to ``quarantine_dir``, as a
    table with their file and offset.  Both folders must not exist and default to fresh ones.
    """
    out_dir = out_dir or fresh_folder(spark, "merged_log")
    rows = log(spark, tables_dir, ["event_time", "line"], with_time=True, keep_line=True)
    untimed = rows.where(F.col("event_time").isNull()).select("file_name", "byte_offset", "line")
    untimed.write.parquet(quarantine_dir or f"{out_dir.rstrip('/')}_quarantine")
    timed = rows.where(F.col("event_time").isNotNull()).withColumn("line", line_in_utc(F.col("line"), F.col("event_time")))
    merged = numbered(timed, ORDER)
    merged.select("line").write.text(out_dir)
    return merged.select("position", *ORDER, "line")


# DuckDB SQL stating what the job returns.
MERGED_LOG_SQL = f"""
SELECT row_number() OVER (ORDER BY event_time, file_name, byte_offset) AS position, event_time, file_name, byte_offset,
  regexp_replace(line, '\\[[^\\]]*\\]', '[' || strftime(event_time, '%d/%b/%Y:%H:%M:%S') || ' +0000]') AS line
FROM ({LOG_SQL}) WHERE event_time IS NOT NULL
"""
