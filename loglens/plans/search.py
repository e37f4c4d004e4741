"""Site search: what visitors looked for, and the corpus texts that answer it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import strip_query
from loglens.operators import search
from loglens.plans.inputs import corpus_lines, log
from loglens.sources.scratch import fresh_folder

SEARCH_PATH = "/search"


def typed_query(path: Column) -> Column:
    """The decoded value of the first parameter ``q`` of a requested path; null if it has none.

    A ``%`` that begins no escape stands for itself.
    """
    parameters = F.split(F.when(F.contains(path, F.lit("?")), F.substring(path, F.length(strip_query(path)) + 2, F.length(path))), "&")
    value = F.get(F.filter(parameters, lambda p: F.substring_index(p, "=", 1) == "q"), F.lit(0))
    return F.try_url_decode(F.regexp_replace(F.substring(value, F.lit(3), F.length(value)), "%(?![0-9A-Fa-f]{2})", "%25"))


def site_search_results(spark: SparkSession, tables_dir: str, k: int = 5, index_dir: str | None = None) -> DataFrame:
    """(search, rank, asked, file_name, score, phrase_hits): the best texts for every search typed on the site.

    Texts that ``index_dir`` doesn't hold yet are added first; it defaults to a fresh folder.
    """
    index_dir = index_dir or fresh_folder(spark, "search_index")
    search.add_texts(corpus_lines(spark, tables_dir), index_dir)
    asked = log(spark, tables_dir, ["path"]).where(strip_query(F.col("path")) == SEARCH_PATH).groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    asked = asked.withColumn("search", F.array_join(search.words(typed_query(F.col("path"))), " ")).where(F.col("search") != "")
    asked = asked.groupBy("search").agg(F.sum("n").alias("asked")).checkpoint(eager=True)
    found = search.search(spark, index_dir, asked, k)
    return found.join(asked, "search").select("search", "rank", "asked", "file_name", "score", "phrase_hits")
