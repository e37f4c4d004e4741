"""Values as they were at a given time, from a history of changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Changes of one key that travel together.
CHAPTER_CHANGES = 100


def valid_at(rows: DataFrame, key: str, time: str, changes: DataFrame, order: list[str], values: list[str]) -> DataFrame:
    """``rows`` with the ``values`` of the latest of ``changes`` that is not after ``time``, null if there is none.

    ``changes`` has ``key``, the ``order`` columns (its time first, then what breaks ties) and ``values``.
    Each key's changes are cut into chapters of up to ``CHAPTER_CHANGES``, each valid until the next one
    begins.  A row thus meets one chapter of its key, not all changes, and none is dropped or doubled.
    The history is broadcast only if it is small; if not, a key with very many rows is split by adaptive
    execution, which can do so as only ``rows`` are large.
    """
    change = F.struct(*order, *[F.col(v).alias(f"_{v}") for v in values])
    in_order = Window.partitionBy(key).orderBy(*order)
    placed = changes.select(key, change.alias("_change"), F.floor((F.row_number().over(in_order) - 1) / CHAPTER_CHANGES).alias("_chapter"))
    chapters = placed.groupBy(key, "_chapter").agg(F.sort_array(F.collect_list("_change")).alias("_changes"))
    begins = F.get("_changes", F.lit(0)).getField(order[0])
    ends = F.lead(begins).over(Window.partitionBy(key).orderBy("_chapter"))
    chapters = chapters.select(F.col(key).alias("_key"), "_changes", begins.alias("_begins"), ends.alias("_ends"))

    def in_chapter() -> Column:
        return (F.col("_key") == F.col(key)) & (F.col("_begins") <= F.col(time)) & (F.col("_ends").isNull() | (F.col(time) < F.col("_ends")))

    latest = F.array_max(F.filter("_changes", lambda c: c[order[0]] <= F.col(time)))
    joined = rows.join(chapters, in_chapter(), "left").withColumn("_latest", latest)
    return joined.select(*rows.columns, *[F.col("_latest").getField(f"_{v}").alias(v) for v in values])
