"""Intermediate tables in the shared folder that the session's checkpoint setting names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loglens.sources.scratch import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back, so that later steps don't compute it again."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
