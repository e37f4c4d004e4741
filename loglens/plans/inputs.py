"""The inputs most jobs start from, built from a warehouse folder.

``log(spark, tables_dir, fields)`` is the typed access log: visible files only,
each delivered line once.  Parsing and projecting to the fields a job reads
happen before the de-duplication, so only those fields (not whole raw lines,
which can run to thousands of characters) cross its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.parse import parse_access_log
from loglens.sources import tables
from loglens.sources.lines import LINE_KEY, drop_hidden_files, once_per_line


def log(
    spark: SparkSession,
    tables_dir: str,
    fields: list[str] | None = None,
    with_time: bool = False,
    keep_line: bool = False,
    extra: dict[str, Column] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Typed log rows (``file_name``, ``byte_offset`` and ``fields``), one per delivered line.

    ``fields`` defaults to every parsed field (plus ``event_time`` with
    ``with_time`` and the raw ``line`` with ``keep_line``).  ``extra`` adds columns
    computed from the raw ``line`` before the de-duplication.  ``dedupe=False``
    keeps redelivered copies, for jobs that only ask whether a value occurs.
    """
    raw = drop_hidden_files(tables.access_lines(spark, tables_dir))
    extra = extra or {}
    parsed = parse_access_log(raw, keep_line=keep_line or bool(extra), with_time=with_time)
    base = list(fields) if fields is not None else [c for c in parsed.columns if c not in LINE_KEY]
    if extra and not keep_line and "line" in base:
        base.remove("line")
    parsed = parsed.select(*LINE_KEY, *base, *[e.alias(n) for n, e in extra.items()])
    parsed = computed_once(parsed, list(LINE_KEY))
    return once_per_line(parsed) if dedupe else parsed


def computed_once(df: DataFrame, plain: list[str]) -> DataFrame:
    """Compute every column of ``df`` except ``plain`` exactly once per row.

    Catalyst pushes a filter on a computed field below the projection that
    computes it by substituting the expression, so a job filtering on ``path``
    would extract the path twice per line, and a nested field (the path is cut
    out of the request, itself cut out of the line) many times over.  Wrapping
    the computed fields in a one-element ``explode`` stops that: filters on them
    stay above the generator, while filters on the ``plain`` columns (file
    names) still reach the scan.
    """
    computed = [c for c in df.columns if c not in plain]
    if not computed:
        return df
    packed = df.select(*plain, F.explode(F.array(F.struct(*computed))).alias("_fields"))
    return packed.select(*plain, *[F.col("_fields").getField(c).alias(c) for c in computed])


def timed_log(
    spark: SparkSession,
    tables_dir: str,
    fields: list[str] | None = None,
    keep_line: bool = False,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """The log with ``server`` from the file listing (null if unlisted) and ``event_time``."""
    listing = tables.log_files(spark, tables_dir).select("file_name", "server")
    if fields is not None and "event_time" not in fields:
        fields = [*fields, "event_time"]
    parsed = log(spark, tables_dir, fields, with_time=True, keep_line=keep_line, extra=extra)
    # The listing has one row per delivered file, a size that grows with the
    # number of files rather than lines; Spark broadcasts it when its measured
    # size is under the broadcast threshold and shuffles otherwise.
    return parsed.join(listing, "file_name", "left")


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text corpus lines of visible files, each delivered line once."""
    raw = drop_hidden_files(tables.text_lines(spark, tables_dir))
    return once_per_line(raw.select("file_name", "byte_offset", "line"))


# DuckDB SQL for the same inputs, used to check the jobs independently: it
# splits whole lines into lists where the Spark code searches for single
# delimiters.  Each is a SELECT over the raw tables registered as views under
# their table names.
VISIBLE_LINES_SQL = r"""
SELECT DISTINCT file_name, byte_offset, line FROM access_lines
WHERE NOT regexp_matches(file_name, '(^|/)[_.][^/]*$')
"""

LOG_SQL = rf"""
SELECT file_name, byte_offset, line,
  CASE WHEN regexp_full_match(line, ' +') THEN NULL ELSE sp[1] END AS host,
  req[1] AS method, req[2] AS path,
  CASE WHEN regexp_matches(line, '^[^\[\]]*\[[^\]:]*:[^\]]*\]') THEN regexp_extract(line, '^[^\[\]]*\[([^\]:]*):[^\]]*\]', 1) END AS log_date,
  tail[1] AS status, tail[2] AS bytes_raw, coalesce(len(sp) >= 7, false) AS has_7_tokens,
  CASE WHEN regexp_full_match(tail[2], '[+-]?[0-9]+') THEN TRY_CAST(tail[2] AS BIGINT) END AS bytes,
  CASE WHEN regexp_full_match(bt, '[0-9]{{2}}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}')
       THEN try_strptime(substr(bt, 1, 20), '%d/%b/%Y:%H:%M:%S')
            - to_minutes(CAST((CASE WHEN substr(bt, 22, 1) = '-' THEN -1 ELSE 1 END)
                              * (CAST(substr(bt, 23, 2) AS INT) * 60 + CAST(substr(bt, 25, 2) AS INT)) AS BIGINT))
  END AS event_time
FROM (
  SELECT *,
    CASE WHEN q[2] IS NULL THEN NULL WHEN regexp_full_match(q[2], ' +') THEN [] ELSE string_split(rtrim(q[2], ' '), ' ') END AS req,
    string_split(regexp_replace(q[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ') AS tail,
    CASE WHEN regexp_matches(line, '^[^\[\]]*\[[^\]]*\]') THEN regexp_extract(line, '^[^\[\]]*\[([^\]]*)\]', 1) END AS bt
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(line, ' +') THEN [] ELSE string_split(rtrim(line, ' '), ' ') END AS sp,
      CASE WHEN regexp_full_match(line, '"+') THEN [] ELSE string_split(rtrim(line, '"'), '"') END AS q
    FROM ({VISIBLE_LINES_SQL})
  )
)
"""

TIMED_LOG_SQL = f"""
SELECT l.*, f.server FROM ({LOG_SQL}) l LEFT JOIN log_files f USING (file_name)
"""

CORPUS_LINES_SQL = r"""
SELECT DISTINCT file_name, byte_offset, line FROM text_lines
WHERE NOT regexp_matches(file_name, '(^|/)[_.][^/]*$')
"""
