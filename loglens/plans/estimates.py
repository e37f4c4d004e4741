"""Jobs that trade exactness for bounded memory: frequent items, distinct counts,
quantiles, and a reproducible sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import catalogue, sketches, timeseries
from loglens.operators.ngrams import char_ngrams
from loglens.operators.parse import LOG_FIELDS
from loglens.plans.inputs import corpus_lines, log
from loglens.sources import tables
from loglens.sources.lines import drop_hidden_files


def heavy_hitter_paths(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """(path, hits_est): paths with at least ``share`` of all requests, in one bounded pass."""
    rows = log(spark, tables_dir, ["path"]).where(F.col("path").isNotNull())
    return sketches.heavy_hitters(rows, "path", share)


def approx_top_ngrams(spark: SparkSession, tables_dir: str, n: int = 2, k: int = 100) -> DataFrame:
    """(gram, hits_est): the ``k`` most frequent grams, estimated in one bounded pass.

    A gram is sure to be considered if it makes up more than 6 in 1000 k of all grams.
    """
    grams = char_ngrams(corpus_lines(spark, tables_dir), n)
    tracked = min(1000 * k, sketches.MAX_TRACKED)
    return sketches.frequent_items(grams, "gram", k, tracked).select("gram", "hits_est")


def approx_distinct_ngrams(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """(collection, distinct_est): distinct grams per corpus collection.

    Repeated lines add no distinct grams, so the lines are not de-duplicated:
    the estimate needs no shuffle of the text.
    """
    lines = drop_hidden_files(tables.text_lines(spark, tables_dir)).select(
        F.regexp_extract("file_name", "^corpus/([^/]*)/", 1).alias("collection"), "line"
    )
    grams = char_ngrams(lines, n, keep=["collection"])
    return sketches.approx_distinct(grams, ["collection"], "gram")


def approx_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, clients_est): distinct hosts per valid logged day, estimated."""
    rows = timeseries.with_day(log(spark, tables_dir, ["host", "log_date"], dedupe=False))
    return sketches.approx_distinct(rows, ["day"], "host").withColumnRenamed("distinct_est", "clients_est")


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(section, count, p50, p90, p99): response size quantiles per catalogue section."""
    rows = log(spark, tables_dir, ["path", "bytes"]).where(F.col("bytes").isNotNull())
    labelled = catalogue.section_of_rows(rows, tables.site_pages(spark, tables_dir))
    return sketches.approx_quantiles(labelled, ["section"], "bytes", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def sample_log_lines(spark: SparkSession, tables_dir: str, per_status: int = 20, seed: int = 42) -> DataFrame:
    """Up to ``per_status`` parsed log lines per status, chosen reproducibly by a seeded hash."""
    rows = log(spark, tables_dir, list(LOG_FIELDS))
    picked = sketches.hash_sample(rows, ["status"], per_status, seed, ["file_name", "byte_offset"])
    return picked.select("status", "sample_rank", "file_name", "byte_offset", *[c for c in LOG_FIELDS if c != "status"])
