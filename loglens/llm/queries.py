"""Jobs over the ``documents`` table of a tables folder, with production settings.

Each takes ``(spark, tables_dir)`` and covers every row and whole text.  Tokenizer files
come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import chunked_bpe, exact_dedup, jaccard_join, language_id, mixing, packing, periodic_runs, pii, quality_rules, repeated_passages, secrets, token_counts, turn_trie
from loglens.llm.id_digests import id_digests
from loglens.llm.stored import stored
from loglens.operators.ranking import numbered
from loglens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, to find those beyond a context window."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), limit=4096)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are at least 90% alike."""
    return jaccard_join.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=90)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data stands in each document."""
    return pii.personal_data(read_table(spark, tables_dir, "documents"))


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, from a model that never saw the held-out quarter of documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.train_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return chunked_bpe.encoding_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens: which piece of which document lies where."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=2)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document and whether it stays."""
    return quality_rules.quality_verdicts(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where credentials and other secrets stand in each document."""
    return secrets.secrets(read_table(spark, tables_dir, "documents"))


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the 13-word runs that an earlier one has: word counts and the digest of what is left."""
    kept = repeated_passages.without_repeated_passages(read_table(spark, tables_dir, "documents"), length=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times all words takes.

    Sources in the order of their names weigh 5, 2 and 1 in turn; no word comes more than twice.
    """
    docs = read_table(spark, tables_dir, "documents")
    sources = numbered(docs.select("source").distinct(), [F.asc_nulls_last("source")])
    weights = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, (5, 2, 1))), ((F.col("position") - 1) % 3 + 1).cast("int")))
    mix = mixing.mix_sources(docs, weights, share=1.5, max_repeats=2)
    taken = F.coalesce(F.sum(F.when(F.col("shard").isNotNull(), F.col("length"))), F.lit(0))
    per_document = mix.groupBy("doc_id", "source", "row", "size", "source_size", "target").agg(taken.alias("taken"))
    return per_document.select("doc_id", "size", "source_size", "target", "taken")


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree of conversation beginnings: per node its members, children and leaves, what storing shared
    turns once saves, and a digest of the conversations that end there."""
    sequences = stored(turn_trie.conversation_sequences(turns, conversations), "conversations")
    ends = id_digests(sequences, "turns", "conv_id").select(F.col("first_id").alias("ends_id"), "ids_sha256")
    return turn_trie.beginnings(sequences).join(ends, "ends_id", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ids_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Runs of each document that repeat their words three times or more: how many, the one with most
    repetitions (the first of equal ones), and digests of all runs and of the text without the repetitions."""
    found = periodic_runs.without_periodic_runs(docs, min_length=24, min_periods=3)
    most = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)), _more_repeated)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def _more_repeated(best: Column, run: Column) -> Column:
    return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
