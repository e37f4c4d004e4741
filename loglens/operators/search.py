"""Full-text search: a stored index of words and their places, ranked answers and phrases.

An index folder holds ``places`` (word, file_name, byte_offset, position), one row for each
word of each line, sorted by word, and ``texts`` (file_name, n_words, batch), one row for
each text.  Each call that adds texts writes its places to a folder of their own and names
that folder in ``texts`` at the end.  Places that no text names come from an attempt that
stopped half-way, and are not read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loglens.operators.ranking import top_k_per_group
from loglens.sources.scratch import checkpoint_root

#: A word is a run of letters, marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: Words of searches that every task gets at most; with more, the scores of all texts are shuffled.
SENT_WORDS = 500_000


def words(text: Column) -> Column:
    """The words of ``text`` in order, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.lower(w))


def _texts(spark: SparkSession, index_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{index_dir}/texts")
    except AnalysisException:
        return None


def add_texts(lines: DataFrame, index_dir: str) -> None:
    """Add the files of ``lines`` (file_name, byte_offset, line) that ``index_dir`` doesn't hold yet."""
    known = _texts(lines.sparkSession, index_dir)
    if known is not None:
        lines = lines.join(known.select("file_name"), "file_name", "left_anti")
    batch = uuid.uuid4().hex
    places = lines.select(F.posexplode(words(F.col("line"))).alias("position", "word"), "file_name", "byte_offset")
    places = places.select("word", "file_name", "byte_offset", "position")
    # The file is part of the order, so that a frequent word is dealt to several tasks.
    places.repartitionByRange("word", "file_name", "byte_offset").sortWithinPartitions("word", "file_name", "byte_offset").write.parquet(
        f"{index_dir}/places/batch={batch}"
    )
    texts = lines.groupBy("file_name").agg(F.sum(F.size(words(F.col("line")))).alias("n_words"))
    texts.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{index_dir}/texts")


def search(spark: SparkSession, index_dir: str, searches: DataFrame, k: int = 5) -> DataFrame:
    """(search, rank, file_name, score, phrase_hits): the ``k`` texts that match each search best, by BM25.

    ``searches`` (search) are distinct, words separated by spaces.  ``phrase_hits`` counts the places where a
    line has all words of the search one after the other.  A search without any text has one row of rank 0.
    """
    checkpoint_root(spark)
    texts = _texts(spark, index_dir)
    places = spark.read.option("basePath", f"{index_dir}/places").schema(
        "word string, file_name string, byte_offset bigint, position int, batch string"
    ).parquet(f"{index_dir}/places")
    places = places.join(texts.select("batch").distinct(), "batch", "left_semi")
    terms = searches.select("search", F.posexplode(F.split("search", " ")).alias("i", "word"))
    wanted = terms.select("search", "word").distinct().checkpoint(eager=True)
    places = places.join(wanted.select("word").distinct(), "word", "left_semi").drop("batch")

    n_texts, mean = texts.agg(F.count(F.lit(1)), F.avg("n_words")).first()
    found = places.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("f")).checkpoint(eager=True)
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    rarity = F.log(1 + (F.lit(n_texts) - F.col("d") + 0.5) / (F.col("d") + 0.5))
    weight = 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("n_words") / F.lit(mean or 1.0))
    scored = found.join(spread, "word").join(texts, "file_name").select("word", "file_name", (rarity * weight).alias("part"))
    # A text's words are in one task, which scores it for every search; only its best texts are shuffled.
    if wanted.count() <= SENT_WORDS:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # given, as few rows can be much work
        scored, wanted = scored.repartition(tasks, "file_name"), F.broadcast(wanted)
    # Added up in a fixed order, so that equal texts have equal scores.
    parts = F.sort_array(F.collect_list("part"))
    scores = wanted.join(scored, "word").groupBy("search", "file_name").agg(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b).alias("score"))
    ranked = top_k_per_group(scores, ["search"], k, [F.desc("score"), F.asc("file_name")]).checkpoint(eager=True)

    begins = ranked.join(terms, "search").join(places, ["word", "file_name"]).withColumn("begin", F.col("position") - F.col("i"))
    whole = begins.groupBy("search", "file_name", "byte_offset", "begin").agg(F.count(F.lit(1)).alias("n"))
    whole = whole.where(F.col("n") == F.size(F.split("search", " ")))
    phrases = whole.groupBy("search", "file_name").agg(F.count(F.lit(1)).alias("phrase_hits"))
    ranked = ranked.join(phrases, ["search", "file_name"], "left").withColumn("phrase_hits", F.coalesce("phrase_hits", F.lit(0)))
    return searches.select("search").join(ranked, "search", "left").select("search", F.coalesce("rank", F.lit(0)).alias("rank"), "file_name", "score", "phrase_hits")
