"""Jobs over the text corpus: character n-gram counts, rankings and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import ngrams
from loglens.operators.ranking import top_k
from loglens.plans.inputs import CORPUS_LINES_SQL, corpus_lines


def char_ngram_occurrences(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """(file_name, byte_offset, pos, gram): every gram occurrence with its code-point position."""
    return ngrams.char_ngram_positions(corpus_lines(spark, tables_dir), n, keep=["file_name", "byte_offset"])


def ngram_counts(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """(gram, hits) over all corpus lines."""
    return ngrams.ngram_counts(corpus_lines(spark, tables_dir), n)


def top_ngrams(spark: SparkSession, tables_dir: str, n: int = 2, k: int = 100) -> DataFrame:
    """(rank, gram, hits): the ``k`` most frequent grams, ties by gram."""
    return top_k(ngrams.ngram_counts(corpus_lines(spark, tables_dir), n), k, [F.desc("hits"), F.asc("gram")])


def ngram_counts_per_file(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """(file_name, gram, hits): gram counts within each corpus file."""
    return ngrams.ngram_counts_by(corpus_lines(spark, tables_dir), ["file_name"], n)


def ngram_counts_multi_n(spark: SparkSession, tables_dir: str, ns: list[int] = (1, 2, 3)) -> DataFrame:
    """(n, gram, hits) for each length in ``ns``, in one pass."""
    return ngrams.ngram_counts_multi(corpus_lines(spark, tables_dir), list(ns))


def distinctive_ngrams(spark: SparkSession, tables_dir: str, n: int = 2, k: int = 50) -> DataFrame:
    """(collection, rank, gram, hits, score): the grams that set each text collection apart."""
    collection = F.regexp_extract("file_name", "^corpus/([^/]*)/", 1)
    lines = corpus_lines(spark, tables_dir).withColumn("collection", collection)
    return ngrams.distinctive(ngrams.ngram_counts_by(lines, ["collection"], n), "collection", k)


def ngram_line_stats(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Per corpus file: lines, blank lines, code points, grams and the longest line."""
    lines = corpus_lines(spark, tables_dir)
    length = F.length("line")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line").rlike("^[\\t ]*\\z"), 1)).alias("blank"),
        F.sum(length).cast("bigint").alias("code_points"),
        F.sum(ngrams.gram_total(F.col("line"), n)).cast("bigint").alias("grams"),
        F.max(length).cast("int").alias("max_len"),
    )


# DuckDB SQL stating what each job returns with its default parameters.
def _grams_sql(n: int) -> str:
    return f"""
SELECT file_name, byte_offset, CAST(i AS INT) AS pos, substring(line, i, {n}) AS gram
FROM (SELECT file_name, byte_offset, line, unnest(range(1, length(line) - {n} + 2)) AS i
      FROM ({CORPUS_LINES_SQL}) WHERE length(line) >= {n})
"""


CHAR_NGRAM_OCCURRENCES_SQL = _grams_sql(2)

TOP_NGRAMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hits DESC, gram) AS INT) AS rank, gram, hits FROM (
  SELECT gram, count(*) AS hits FROM ({_grams_sql(2)}) GROUP BY gram
) QUALIFY rank <= 100
"""

NGRAM_COUNTS_PER_FILE_SQL = f"""
SELECT file_name, gram, count(*) AS hits FROM ({_grams_sql(2)}) GROUP BY ALL
"""

NGRAM_COUNTS_MULTI_N_SQL = f"""
SELECT 1 AS n, gram, count(*) AS hits FROM ({_grams_sql(1)}) GROUP BY gram
UNION ALL SELECT 2, gram, count(*) FROM ({_grams_sql(2)}) GROUP BY gram
UNION ALL SELECT 3, gram, count(*) FROM ({_grams_sql(3)}) GROUP BY gram
"""

DISTINCTIVE_NGRAMS_SQL = f"""
WITH c AS (
  SELECT regexp_extract(file_name, '^corpus/([^/]*)/', 1) AS collection, gram, count(*) AS hits FROM ({_grams_sql(2)}) GROUP BY ALL
), s AS (SELECT collection, sum(hits) AS size FROM c GROUP BY collection),
r AS (
  SELECT collection, gram, hits, CAST(hits AS DOUBLE) AS a,
    CAST((SELECT sum(hits) FROM c o WHERE o.gram = c.gram) - hits AS DOUBLE) AS b,
    CAST(size AS DOUBLE) AS sa, CAST((SELECT sum(size) FROM s) - size AS DOUBLE) AS sb
  FROM c JOIN s USING (collection)
)
SELECT collection, CAST(row_number() OVER (PARTITION BY collection ORDER BY score DESC, gram) AS INT) AS rank, gram, hits, score FROM (
  SELECT collection, gram, hits,
    2 * (a * ln(a / (sa * (a + b) / (sa + sb))) + CASE WHEN b > 0 THEN b * ln(b / (sb * (a + b) / (sa + sb))) ELSE 0 END) AS score
  FROM r WHERE a * sb > b * sa
) QUALIFY rank <= 50
"""

NGRAM_LINE_STATS_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE regexp_full_match(line, '[\\t ]*')) AS blank,
  CAST(sum(length(line)) AS BIGINT) AS code_points, CAST(sum(greatest(length(line) - 1, 0)) AS BIGINT) AS grams,
  CAST(max(length(line)) AS INT) AS max_len
FROM ({CORPUS_LINES_SQL}) GROUP BY file_name
"""
