"""Document quality: repetition and symbol counts, and divergence from each language's usual text.

A document's character classes and common words are compared, as distributions,
with those of every language of the corpus by Jensen-Shannon distance.  Boilerplate,
shouting, symbol noise and word lists lie far from all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.blocks import text_blocks
from loglens.llm.words import WHITE, Words, windows

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: Byte classes: other signs, lower case, upper case, digits, white space, punctuation of prose, characters beyond ASCII.
CLASSES = np.zeros(256, np.int64)
CLASSES[97:123], CLASSES[65:91], CLASSES[48:58], CLASSES[WHITE] = 1, 2, 3, 4
CLASSES[np.frombuffer(b".,;:?'\"()-", np.uint8)] = 5
CLASSES[0xC0:], N_CLASSES = 6, 7
CONTINUATION = (np.arange(256) & 0xC0) == 0x80
COMMON_WORDS = 40
FEATURES = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, class_distance double, word_distance double"


def language_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each language of ``docs`` (``text, lang``): class shares, hashes of its common words, their shares.

    Counts cover all words of all documents with a ``lang``; tasks sum them before the shuffle.  Only each
    language's classes and ``COMMON_WORDS`` reach the driver.  The last word share is that of all other words.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in text_blocks(batches):
            words = Words(texts)
            hashes = words.hashes(words.starts, words.ends).view(np.int64)
            names, code = np.unique(np.array(langs.to_pylist(), object).astype(str), return_inverse=True)
            for k, lang in enumerate(names):
                own = code == k
                classes = sum(_classes(words, d) for d in np.flatnonzero(own))
                seen, n = np.unique(hashes[own[words.doc]], return_counts=True)
                kinds = np.repeat(np.array(["class", "word", "words"], object), [N_CLASSES, len(seen), 1])
                columns = [[lang] * len(kinds), kinds, np.r_[np.arange(N_CLASSES), seen, 0], np.r_[classes, n, n.sum()]]
                types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "kind", "key", "n"])

    rows = docs.where("lang is not null").select("lang", F.col("text").cast("binary").alias("text"))
    totals = rows.mapInArrow(count, "lang string, kind string, key long, n long").groupBy("lang", "kind", "key").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "key"))
    found: dict[str, dict] = {}
    for lang, kind, key, n in totals.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS).drop("rank").collect():
        found.setdefault(lang, {"class": {}, "word": {}, "words": {}})[kind][key] = n
    references = {}
    for lang, f in sorted(found.items()):
        classes = np.array([f["class"].get(c, 0) for c in range(N_CLASSES)], float)
        if f["words"].get(0):
            keys = np.array(sorted(f["word"]), np.int64)
            shares = np.array([f["word"][k] for k in keys.tolist()], float) / f["words"][0]
            references[lang] = classes / classes.sum(), keys, np.r_[shares, max(0.0, 1 - shares.sum())]
    return references


def _classes(words: Words, doc: int) -> np.ndarray:
    data = words.data[words.doc_starts[doc] : words.doc_ends[doc]]
    return np.bincount(CLASSES[data[~CONTINUATION[data]]], minlength=N_CLASSES)


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of ``p`` to ``q``."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return np.sqrt(np.clip(terms.sum(axis=1) / 2, 0, 1))


def quality_features(docs: DataFrame, references: dict) -> DataFrame:
    """Counts and distances (``FEATURES``) of every row of ``docs`` (``doc_id, text``); a null text has no words.

    Distances are to the nearest language; without words or references they are null.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            words = Words(texts)
            n = words.counts()
            classes = np.array([_classes(words, d) for d in range(len(texts))], float)
            distances = [_distances(words, classes, n, r) for r in references.values()]
            nearest = [np.min(d, axis=0) for d in zip(*distances)] or [np.full(len(texts), np.nan)] * 2
            columns = [
                n,
                words.per_doc(~WHITE[words.data] & ~CONTINUATION[words.data]),
                words.per_doc(SYMBOLS[words.data]),
                _repeated_lines(words),
                _repeated_words(words),
            ]
            arrays = [pa.array(c, pa.int64()) for c in columns] + [pa.array(d, pa.float64(), mask=(n == 0) | np.isnan(d)) for d in nearest]
            yield pa.RecordBatch.from_arrays([ids, *arrays], [c.split()[0] for c in FEATURES.split(", ")])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(measure, FEATURES)


def _distances(words: Words, classes: np.ndarray, n: np.ndarray, reference: tuple) -> tuple[np.ndarray, np.ndarray]:
    class_shares, keys, word_shares = reference
    hashes = words.hashes(words.starts, words.ends).view(np.int64)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    column = np.where(keys[at] == hashes, at, len(keys)) if len(keys) else np.zeros(len(hashes), np.int64)
    width = len(keys) + 1
    histogram = np.bincount(words.doc * width + column, minlength=len(n) * width).reshape(len(n), width)
    shares = lambda counts: counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    return js_distance(shares(classes), class_shares), js_distance(shares(histogram), word_shares)


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    ends = np.flatnonzero(words.data == 10)
    starts = np.r_[0, ends[:-1] + 1]
    some = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[some], ends[some]
    doc = np.searchsorted(words.doc_ends, starts)
    again = _again(words.hashes(starts, ends), doc, first_too=False)
    return np.bincount(doc[again], minlength=len(words.doc_ends))


def _repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Words inside runs of ``size`` words that occur at least twice in their text."""
    at, hashes = windows(words.hashes(words.starts, words.ends), words.doc, size)
    again = at[_again(hashes, words.doc[at], first_too=True)]
    covered = np.zeros(len(words.starts), bool)
    for k in range(size):
        covered[again + k] = True
    return np.bincount(words.doc[covered], minlength=len(words.doc_ends))


def _again(hashes: np.ndarray, doc: np.ndarray, first_too: bool) -> np.ndarray:
    """Which values occur before (or, with ``first_too``, anywhere else) in their own text."""
    order = np.lexsort((np.arange(len(hashes)), hashes, doc)) if not first_too else np.lexsort((hashes, doc))
    same = (hashes[order][1:] == hashes[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    again = np.zeros(len(hashes), bool)
    again[order[1:][same]] = True
    if first_too:
        again[order[:-1][same]] = True
    return again


def quality_verdicts(
    docs: DataFrame,
    min_words: int = 50,
    max_repeated: int = 50,
    max_class_distance: float = 0.25,
    max_word_distance: float = 0.47,
    min_words_for_distance: int = 50,
) -> DataFrame:
    """Features of every document with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` percent of them in
    repeated runs.  A document is kept if it doesn't fail there and lies near some language: its
    classes always count, its common words only from ``min_words_for_distance`` words on, since short
    texts miss common words by chance.  References come from all rows of ``docs`` with a ``lang``.
    """
    features = quality_features(docs, language_references(docs))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    usual = (F.coalesce("class_distance", F.lit(0.0)) <= max_class_distance) & (
        (F.col("n_words") < min_words_for_distance) | (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance)
    )
    return features.withColumn("base_failed", failed).withColumn("kept", ~failed & usual)
