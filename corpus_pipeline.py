"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  :func:`run` writes
every stage's result to the session's shared folder and reads it back as the next one's
documents, so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.exact_dedup import without_exact_duplicates
from loglens.llm.jaccard_join import near_duplicate_groups
from loglens.llm.language_id import in_known_languages, train_languages
from loglens.llm.packing import pack_documents
from loglens.llm.pii import without_personal_data
from loglens.llm.queries import tokenizer_file
from loglens.llm.stored import stored
from loglens.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with text in a language that the labelled ones show; others go."""
    return in_known_languages(docs, train_languages(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: 5-word shingles at least 80% alike.

    Rows that share a ``doc_id`` stay together if any of them stays; rows without one stay.
    """
    groups = near_duplicate_groups(docs, shingle_words=5, percent=80)
    never_kept = F.every(F.col("doc_id") != F.coalesce("component_id", "doc_id"))
    dropped = groups.where("doc_id is not null").groupBy("doc_id").agg(never_kept.alias("dropped")).where("dropped")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def anonymous_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data in their texts replaced by its kind."""
    return without_personal_data(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces in training sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=2)


STAGES = [
    ("language", known_languages),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_contents),
    ("personal_data", anonymous_texts),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stage's result over the ``documents`` table of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
