"""A client profile table kept current by merging batches of daily traffic.

The store is a folder with two tables:

* ``profile/<version>-<id>``: the whole profile after a merge, keyed by host
  (hits, total_bytes, first_day, last_day, days), in a folder of its own;
* ``commits``: one row per merged day with the version and folder that merged it.

A merge reads the latest committed version, folds in the days of the batch
that no commit has recorded yet, writes the next version to a new folder and
only then records its days in ``commits``.  A day merged before is therefore
skipped, whatever the order of batches; a merge stopped before its commit
leaves a folder that no commit names and no reader opens.  Nothing is ever
overwritten.  One writer at a time is assumed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loglens.sources.scratch import checkpoint_root

PROFILE_COLUMNS = ("host", "hits", "total_bytes", "first_day", "last_day", "days")
_COMMITS_SCHEMA = "version int, folder string, day date"
_PROFILE_SCHEMA = "host string, hits bigint, total_bytes bigint, first_day date, last_day date, days bigint"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _latest(commits: DataFrame) -> tuple[int, str | None]:
    row = commits.agg(F.max_by(F.struct("version", "folder"), "version").alias("v")).collect()[0][0]
    return (int(row["version"]), row["folder"]) if row is not None else (0, None)


def current_profile(spark: SparkSession, store_dir: str) -> DataFrame:
    """The profile as of the latest committed merge (empty before the first)."""
    commits = _read_or_empty(spark, os.path.join(store_dir, "commits"), _COMMITS_SCHEMA)
    version, folder = _latest(commits)
    if version == 0:
        return spark.createDataFrame([], _PROFILE_SCHEMA)
    return spark.read.schema(_PROFILE_SCHEMA).parquet(os.path.join(store_dir, "profile", folder))


def merge_daily_traffic(spark: SparkSession, store_dir: str, daily: DataFrame) -> DataFrame:
    """Merge per-(host, day) traffic into the profile and return the profile after the merge.

    ``daily`` has host, day, hits and total_bytes, one row per host and day.
    Days already merged are ignored, so merging a batch again changes nothing.
    """
    commits_path = os.path.join(store_dir, "commits")
    commits = _read_or_empty(spark, commits_path, _COMMITS_SCHEMA)
    version, _ = _latest(commits)
    checkpoint_root(spark)
    daily = daily.checkpoint(eager=True)  # its days are looked up before it is merged
    fresh_days = daily.select("day").distinct().join(commits.select("day"), "day", "left_anti")
    if fresh_days.limit(1).count() == 0:
        return current_profile(spark, store_dir)
    batch = (
        daily.join(fresh_days, "day", "left_semi")
        .groupBy("host")
        .agg(
            F.sum("hits").cast("bigint").alias("b_hits"),
            F.sum("total_bytes").cast("bigint").alias("b_bytes"),
            F.min("day").alias("b_first"),
            F.max("day").alias("b_last"),
            F.count(F.lit(1)).alias("b_days"),
        )
    )
    prev = current_profile(spark, store_dir)
    merged = prev.join(batch, "host", "full_outer").select(
        "host",
        (F.coalesce("hits", F.lit(0)) + F.coalesce("b_hits", F.lit(0))).alias("hits"),
        (F.coalesce("total_bytes", F.lit(0)) + F.coalesce("b_bytes", F.lit(0))).alias("total_bytes"),
        F.least("first_day", "b_first").alias("first_day"),
        F.greatest("last_day", "b_last").alias("last_day"),
        (F.coalesce("days", F.lit(0)) + F.coalesce("b_days", F.lit(0))).alias("days"),
    )
    folder = f"{version + 1:06d}-{uuid.uuid4().hex}"
    target = os.path.join(store_dir, "profile", folder)
    merged.write.mode("errorifexists").parquet(target)
    fresh_days.select(F.lit(version + 1).alias("version"), F.lit(folder).alias("folder"), "day").write.mode(
        "append"
    ).parquet(commits_path)
    return spark.read.schema(_PROFILE_SCHEMA).parquet(target)


def profile_from_daily(daily: DataFrame) -> DataFrame:
    """The profile computed in one pass over all days, what merging every day must give."""
    return daily.groupBy("host").agg(
        F.sum("hits").cast("bigint").alias("hits"),
        F.sum("total_bytes").cast("bigint").alias("total_bytes"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
    )
