"""Graph and similarity jobs: page importance and clusters from internal referrers,
and the most similar corpus files by character bigram profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.logfields import referrer
from loglens.operators import graph, ngrams, similarity
from loglens.plans.analytics import SITE_HOST
from loglens.plans.inputs import CORPUS_LINES_SQL, LOG_SQL, corpus_lines, log


def _internal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Whether an edge exists does not depend on how often its line was delivered.
    rows = log(spark, tables_dir, ["path"], extra={"referrer": referrer(F.col("line"))}, dedupe=False)
    return graph.internal_links(rows, SITE_HOST)


def referrer_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, rank): PageRank of pages over internal referrer links."""
    return graph.pagerank(_internal_links(spark, tables_dir)).select(F.col("node").alias("path"), "rank")


def page_link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, component): pages grouped into connected clusters, named by their smallest path."""
    return graph.components(_internal_links(spark, tables_dir)).select(F.col("node").alias("path"), "component")


def similar_files_by_ngrams(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(file_name, rank, other_file, similarity): each corpus file's ``k`` most similar files by bigrams."""
    counts = ngrams.ngram_counts_by(corpus_lines(spark, tables_dir), ["file_name"], 2)
    profiles = counts.select(F.col("file_name").alias("doc"), F.col("gram").alias("term"), F.col("hits").alias("weight"))
    return similarity.top_similar(profiles, k).select(
        F.col("doc").alias("file_name"), "rank", F.col("other").alias("other_file"), "similarity"
    )


# DuckDB SQL for the internal link graph (the edges both graph jobs start from)
# and for the file similarity ranking.
INTERNAL_LINKS_SQL = f"""
SELECT DISTINCT src, dst FROM (
  SELECT split_part(regexp_extract(q[4], '://[^/?]*(/[^?]*)?', 1), '?', 1) AS src, split_part(path, '?', 1) AS dst
  FROM (SELECT path, CASE WHEN regexp_full_match(line, '"+') THEN [] ELSE string_split(rtrim(line, '"'), '"') END AS q
        FROM ({LOG_SQL}))
  WHERE lower(regexp_extract(q[4], '://([^/?:]*)', 1)) = '{SITE_HOST}'
) WHERE src <> '' AND dst IS NOT NULL AND dst <> '' AND src <> dst
"""

SIMILAR_FILES_SQL = f"""
WITH g AS (
  SELECT file_name, substring(line, i, 2) AS gram, count(*) AS hits
  FROM (SELECT file_name, line, unnest(range(1, length(line))) AS i FROM ({CORPUS_LINES_SQL}) WHERE length(line) >= 2)
  GROUP BY ALL
), n AS (SELECT file_name, sum(hits * hits) AS sq FROM g GROUP BY file_name),
d AS (
  SELECT a.file_name AS f, b.file_name AS o, sum(a.hits * b.hits) AS dot
  FROM g a JOIN g b ON a.gram = b.gram AND a.file_name <> b.file_name GROUP BY ALL
), s AS (
  SELECT f, o, dot / sqrt(na.sq * nb.sq) AS similarity FROM d JOIN n na ON na.file_name = f JOIN n nb ON nb.file_name = o
  UNION ALL
  SELECT a.file_name, b.file_name, 0.0 FROM n a JOIN n b ON a.file_name <> b.file_name
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.f = a.file_name AND d.o = b.file_name)
)
SELECT f AS file_name, CAST(row_number() OVER (PARTITION BY f ORDER BY similarity DESC, o) AS INT) AS rank,
  o AS other_file, similarity
FROM s QUALIFY rank <= 5
"""

PAGE_LINK_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT src, dst FROM ({INTERNAL_LINKS_SQL}) UNION SELECT dst, src FROM ({INTERNAL_LINKS_SQL})
), reach(node, label) AS (
  SELECT src, src FROM e
  UNION
  SELECT e.dst, reach.label FROM reach JOIN e ON e.src = reach.node
)
SELECT node AS path, min(label) AS component FROM reach GROUP BY node
"""
