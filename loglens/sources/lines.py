"""Reading lines: raw text files, and delivered-line tables.

Two shapes of input carry log and corpus lines:

* raw text files in a folder (``read_lines``), read the way Hadoop-style file
  readers read them: LF, CR or CRLF endings, compressed files decoded by
  extension, files whose base name starts with ``_`` or ``.`` skipped;
* tables of delivered lines with ``file_name``, ``byte_offset`` and ``line``
  (``visible_lines``), where a redelivered file repeats rows with the same
  ``(file_name, byte_offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import is_hidden_file

LINE_KEY = ("file_name", "byte_offset")


def read_lines(spark: SparkSession, path: str, col: str = "line") -> DataFrame:
    """One row per line of the text files at ``path`` (a file, folder or glob).

    Blank lines are kept.  Bytes that are not valid UTF-8 become U+FFFD, as a
    Java text reader decodes them.
    """
    df = spark.read.text(path)
    return df.select(F.make_valid_utf8(F.col("value")).alias(col))


def drop_hidden_files(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Rows of files that readers see: base name not starting with ``_`` or ``.``."""
    return lines.where(~is_hidden_file(F.col(file_col)))


def once_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per delivered line.

    Rows sharing ``(file_name, byte_offset)`` are identical copies from a
    redelivered file, and every column of ``df`` must be a deterministic function
    of the line (raw or parsed fields), so removing duplicate rows keeps exactly
    one row per key.  That is a hash aggregate whose map-side partial step
    collapses copies before the shuffle, so a file delivered many times costs no
    more shuffle than one delivery.  Apply it after projecting to the columns a
    job needs so that only those cross the shuffle.
    """
    missing = [c for c in LINE_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"once_per_line needs the line key columns, missing {missing}")
    return df.distinct()


def visible_lines(lines: DataFrame) -> DataFrame:
    """Each line of a visible file once: hidden files skipped, blank lines kept."""
    return once_per_line(drop_hidden_files(lines))
