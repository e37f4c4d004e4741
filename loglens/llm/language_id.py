"""Languages of mixed texts: script ranges, character trigrams and a Viterbi pass over the words.

Each word gets a log-likelihood under every language whose script it is written in.
The best path through a text's words pays a penalty for each change of language,
which gives spans; the text's language is the one with most letters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.blocks import text_blocks
from loglens.llm.words import WHITE, Words, lower_ascii

UNKNOWN = "und"
#: Scripts by the first byte of a letter in UTF-8; 0 has no letters.
SCRIPTS = np.zeros(256, np.int64)
for _script, (_first, _last) in enumerate(
    [
        (0x41, 0x5A),  # Latin, upper case
        (0x61, 0x7A),  # Latin, lower case
        (0xC3, 0xC9),  # Latin with marks
        (0xCE, 0xCF),  # Greek
        (0xD0, 0xD4),  # Cyrillic
        (0xD5, 0xD7),  # Armenian, Hebrew
        (0xD8, 0xDF),  # Arabic and its neighbours
        (0xE0, 0xE0),  # scripts of India and its neighbours
        (0xE1, 0xE1),  # Georgian, Ethiopic and others
        (0xE3, 0xE9),  # Japanese and Chinese
        (0xEA, 0xED),  # Korean
    ],
    1,
):
    SCRIPTS[_first : _last + 1] = max(1, _script - 2)
N_SCRIPTS = int(SCRIPTS.max()) + 1
LATIN = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
GRAM_BITS = 16
#: A script counts for a language from this share of its letters on.
SCRIPT_SHARE = 0.02
#: Log-likelihood of a word in a script that a language doesn't use.
WRONG_SCRIPT = -60.0


def _grams(data: np.ndarray) -> np.ndarray:
    """For each byte of a letter, a hash of it and its neighbours; other bytes get the hash one past the last.

    Case is ignored and every sign that isn't part of a letter counts as a space.
    """
    letter = (SCRIPTS[data] > 0) | (data >= 0x80)
    plain = np.where(letter, lower_ascii(data), np.uint8(32)).astype(np.uint32)
    around = np.r_[np.uint32(32), plain, np.uint32(32)]
    gram = around[:-2] << np.uint32(16) | plain << np.uint32(8) | around[2:]
    hashed = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
    return np.where(letter, hashed, np.uint32(1 << GRAM_BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # log-likelihood by trigram hash and language, zeros in the last row
    scripts: np.ndarray  # whether a language (column) uses a script (row)
    switch_penalty: float
    usual: int  # the language with most letters in the sample

    def word_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's log-likelihood under every language, and its number of letters."""
        grams = _grams(words.data)
        letters = np.r_[0, np.cumsum((SCRIPTS[words.data] > 0))]
        letters = letters[words.ends] - letters[words.starts]
        if not len(words.starts):
            return np.zeros((0, len(self.languages))), letters
        scores = np.empty((len(words.starts), len(self.languages)))
        for k in range(len(self.languages)):
            scores[:, k] = np.add.reduceat(self.scores[grams, k], words.starts)
        script = np.maximum.reduceat(SCRIPTS[words.data], words.starts)
        scores[~self.scripts[script]] = WRONG_SCRIPT
        scores[(letters == 0) | ~self.scripts[script].any(axis=1)] = 0
        return scores, letters

    def label(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's language on the best path of its text, and its letters.

        All texts of a block advance together, one word at a time.
        """
        scores, letters = self.word_scores(words)
        counts = words.counts()
        order = np.argsort(-counts, kind="stable")
        firsts, counts = words.first[:-1][order], counts[order]
        came_from = np.zeros(scores.shape, np.int32)
        stay = np.arange(len(self.languages), dtype=np.int32)
        best = np.zeros((len(order), len(self.languages)))
        active = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), "left")
        for t, n in enumerate(active):
            now = best[:n]
            top = now.argmax(axis=1)
            switched = now[np.arange(n), top] - self.switch_penalty
            change = switched[:, None] > now
            at = firsts[:n] + t
            came_from[at] = np.where(change, top[:, None], stay)
            best[:n] = np.where(change, switched[:, None], now) + scores[at]
        state = best.argmax(axis=1)
        labels = np.zeros(len(scores), np.int32)
        for t in range(len(active) - 1, -1, -1):
            at = firsts[: active[t]] + t
            labels[at] = state[: active[t]]
            state[: active[t]] = came_from[at, state[: active[t]]]
        return labels, letters

    def predict(self, texts: list[bytes], words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text its language (one past the last: unknown) and that language's share of
        letters, and each word's language."""
        n, k = len(texts), len(self.languages)
        if k:
            labels, letters = self.label(words)
            if len(letters):
                letters = letters * self.scripts[np.maximum.reduceat(SCRIPTS[words.data], words.starts)].any(axis=1)
            shares = np.bincount(words.doc * k + labels, letters, minlength=n * k).reshape(n, k)
        else:
            labels, shares = np.zeros(len(words.starts), np.int8), np.zeros((n, 1))
        total = shares.sum(axis=1)
        best = np.where(total > 0, shares.argmax(axis=1), self.usual)
        for d in np.flatnonzero(words.per_doc(LATIN[words.data]) == 0):
            # A first byte tells scripts apart, but not their letters from other signs.
            if not any(map(str.isalpha, texts[d].decode("utf-8", "replace"))):
                best[d], total[d] = k, 0
        return best, np.where(total > 0, shares.max(axis=1) / np.maximum(1, total), 0.0), labels


def train_languages(labelled: DataFrame, sample_per_language: int = 500, switch_penalty: float = 12.0) -> LanguageModel:
    """A model from ``labelled`` (``doc_id, text, lang``; rows without any of them are left out).

    It learns from at most ``sample_per_language`` documents of each language, those whose ids
    have the smallest hashes; tasks count trigrams, so only counts reach the driver.
    """
    rows = labelled.where("doc_id is not null and lang is not null and text is not null and trim(lang) <> ''")
    totals = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("total"))  # as few rows as the model has languages
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    # Four times the sample is enough to hold the smallest hashes, and bounds what a language's task ranks.
    few = rows.select("doc_id", "lang", place.alias("place")).join(F.broadcast(totals), "lang").where(F.col("place") * F.col("total") <= 4 * sample_per_language)
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    chosen = few.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample_per_language)
    chosen = chosen.select("doc_id", "lang").distinct()  # at most sample_per_language rows a language

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for langs, texts in text_blocks(batches):
            for lang, text in zip(langs.to_pylist(), texts):
                data = np.frombuffer(text, np.uint8)
                own = counts.setdefault(lang, np.zeros((1 << GRAM_BITS) + 1 + N_SCRIPTS, np.int64))
                own[: (1 << GRAM_BITS) + 1] += np.bincount(_grams(data), minlength=(1 << GRAM_BITS) + 1)
                own[(1 << GRAM_BITS) + 1 :] += np.bincount(SCRIPTS[data], minlength=N_SCRIPTS)
        for lang, own in counts.items():
            key = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(key), pa.string()), pa.array(key), pa.array(own[key])], ["lang", "key", "n"])

    texts = rows.join(chosen, ["doc_id", "lang"], "left_semi").select("lang", F.col("text").cast("binary").alias("text"))
    total = texts.mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(total["lang"].unique())
    counts = np.zeros(((1 << GRAM_BITS) + 1 + N_SCRIPTS, len(languages)))
    counts[total["key"].to_numpy(np.int64), np.searchsorted(languages, total["lang"].to_numpy())] = total["n"]
    grams, scripts = counts[: 1 << GRAM_BITS], counts[(1 << GRAM_BITS) + 1 :]
    scripts[0] = 0
    scores = np.log((grams + 0.1) / (grams.sum(axis=0) + 0.1 * len(grams)))
    uses = scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0))
    return LanguageModel(languages, np.vstack([scores, np.zeros(len(languages))]).astype(np.float32), uses, switch_penalty, int(scripts.sum(axis=0).argmax()) if languages else 0)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for every row of ``docs`` (``doc_id, text``).

    ``lang_pred`` is the language with most letters, ``score`` its share of them, and ``spans`` lists
    runs of words in one language (``lang``, first word, number of words).  A text that is null or has
    no letter gets ``und``; one in a script that no known language uses gets the most usual language.
    Both score 0 and have no spans.
    """
    names = np.array([*model.languages, UNKNOWN], object)
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            words = Words(texts)
            best, score, labels = model.predict(texts, words)
            starts = np.flatnonzero(np.r_[True, (labels[1:] != labels[:-1]) | (words.doc[1:] != words.doc[:-1])][: len(labels)])
            after = np.r_[starts[1:], len(labels)]
            own = score[words.doc[starts]] > 0
            starts, after = starts[own], after[own]
            doc = words.doc[starts]
            spans = pa.StructArray.from_arrays(
                [pa.array(names[labels[starts]], pa.string()), pa.array(starts - words.first[doc]), pa.array(after - starts)],
                fields=list(span),
            )
            offsets = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(names[best], pa.string()), pa.array(score), pa.ListArray.from_arrays(offsets, spans)],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>"
    return rows.mapInArrow(identify, schema)


def in_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose ``text`` has letters in a script of some known language, with all columns."""
    place = docs.columns.index("text")

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([pa.array(range(len(batch))), batch.column(place).cast(pa.binary())], ["row", "text"])
            for rows, block in text_blocks([texts]):
                _, score, _ = model.predict(block, Words(block))
                yield batch.take(rows.filter(pa.array(score > 0)))

    return docs.mapInArrow(keep, docs.schema)
