"""Exact de-duplication against a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by digest.
New documents are summed up per digest, anti-joined with the index and appended, so
old texts are never read again and neither side of the join needs another shuffle of
the index.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.key_filter import with_maybe
from loglens.llm.stored import stored
from loglens.sources.scratch import fresh_folder

BUCKETS = 64
#: Parts in which a table of documents is added to the index.
BATCHES = 4


def text_digest(text: Column) -> Column:
    """SHA-256 in hexadecimal of a text with A-Z in lower case; null counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lowered, 256)


def add_to_index(digests: DataFrame, table: str, path: str | None = None) -> None:
    """Appends the digests of ``digests`` (``doc_id, text_sha256``) that ``table`` doesn't have.

    Each comes with its largest ``doc_id`` as ``keep_id``.  The table is created when missing, in
    ``path`` if given, else in the warehouse.
    """
    spark = digests.sparkSession
    new = digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"))
    if spark.catalog.tableExists(table):
        new = new.join(spark.table(table).hint("merge"), "text_sha256", "left_anti")
    # A bucket's rows go to one task, so there is one file a bucket, however many tasks there are.
    bucket = F.pmod(F.hash("text_sha256"), F.lit(BUCKETS))
    writer = new.repartition(bucket).write.mode("append").format("parquet")
    writer = writer.bucketBy(BUCKETS, "text_sha256").sortBy("text_sha256")
    (writer.option("path", path) if path else writer).saveAsTable(table)


def exact_duplicates(docs: DataFrame, table: str | None = None) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (``doc_id, text``).

    Texts are equal when identical after lower-casing A-Z; null counts as empty.  Of texts new to the
    index ``table`` the row with the largest ``doc_id`` stays (one of them, if rows repeat); of texts
    that it already has, the row that came first; a batch that is given again keeps the same rows.
    ``group_size`` counts the equal rows of ``docs``.
    Without ``table`` the index starts empty, in the session's shared folder.
    """
    spark = docs.sparkSession
    path = None
    if table is None:
        path = fresh_folder(spark, "digest_index")
        table = path.rsplit("/", 1)[1].replace("-", "_")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("text_sha256"))
    digests = stored(rows, "text_digests")
    for batch in _highest_first(digests):
        add_to_index(batch, table, path)

    # Repeated rows go on as one with a count, so that exactly one of them can stay.
    counted = digests.groupBy("text_sha256", "doc_id").agg(F.count(F.lit(1)).alias("copies"))
    sizes = counted.groupBy("text_sha256").agg(F.sum("copies").alias("group_size"))
    groups = sizes.join(spark.table(table), "text_sha256")
    each = counted.join(groups, "text_sha256").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return each.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def _highest_first(digests: DataFrame) -> list[DataFrame]:
    """``digests`` in batches by ``doc_id``, the highest ids first, so that the first to bring a text is the one that stays."""
    bounds = sorted(set(digests.approxQuantile("doc_id", [i / BATCHES for i in range(1, BATCHES)], 0.05)), reverse=True)
    batches, rest = [], F.lit(True)
    for bound in bounds:
        above = F.coalesce(F.col("doc_id") >= bound, F.lit(False))
        batches.append(digests.where(rest & above))
        rest = ~above
    return [*batches, digests.where(rest)]


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, all columns included."""
    found = stored(exact_duplicates(docs).where("kept").select(F.col("text_sha256").alias("_digest"), F.col("doc_id").alias("_keep"), "group_size"), "kept_texts")
    copied = found.where("group_size > 1").select("_digest")
    # Texts without a copy pass; only the others are joined.
    rows = docs.select("doc_id", F.struct("*").alias("_row"), text_digest(F.col("text")).alias("_digest"))
    rows = with_maybe(rows, "_digest", copied)
    kept = with_maybe(found, "_digest", copied).where("maybe").select("_digest", "_keep")
    maybe = rows.where("maybe")
    same = (maybe["_digest"] == kept["_digest"]) & maybe["doc_id"].eqNullSafe(kept["_keep"])
    of_groups = maybe.join(kept, same, "left_semi").dropDuplicates(["_digest"])
    return rows.where(~F.col("maybe")).select("_row.*").union(of_groups.select("_row.*"))
