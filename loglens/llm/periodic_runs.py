"""Word runs that repeat themselves, as loops of a generator or a crawler leave in texts.

A dictionary of basic factors names every stretch of 1, 2, 4, 8 and so on words of a
text, equal stretches alike.  A stretch inside a run comes again one period later, and
then again, in an arithmetic progression; its next occurrence within twice its length
thus proposes the period.  The same names tell in a few steps how far a period holds
on either side, which gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.blocks import text_blocks
from loglens.llm.words import Words

RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text binary"
NAMES = ["doc_id", "n_words", "runs", "collapsed_text"]


class BasicFactors:
    """``names[k][i]`` names the ``2**k`` symbols from ``i`` on; stretches across the end of a text have none.

    ``symbols`` are the texts end to end, ``text`` says which of them each symbol is in.  Only stretches
    that come more than once in their text get a name of 0 or more, all others a negative one, so that
    levels end where nothing repeats.
    """

    def __init__(self, symbols: np.ndarray, text: np.ndarray):
        self.names: list[np.ndarray] = []
        order = np.lexsort((symbols, text))
        new = (np.diff(symbols[order]) != 0) | (np.diff(text[order]) != 0)
        named, places = self._level(len(symbols), order, new)
        while len(places):
            self.names.append(named)
            length = 1 << len(self.names) - 1
            # Both halves have to come again.  Halves in two texts stand side by side only once.
            places = places[places + length < len(symbols)]
            places = places[named[places + length] >= 0]
            key = named[places].astype(np.int64) << 32 | named[places + length]
            order = np.argsort(key, kind="stable")
            named, places = self._level(len(symbols), places[order], np.diff(key[order]) != 0)

    @staticmethod
    def _level(n: int, places: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Names of the stretches at ``places``, sorted with equal ones together and ``new`` where they change."""
        named = np.full(n, -1, np.int32)
        if not len(places):
            return named, places
        number = np.r_[0, np.cumsum(new)]
        repeated = (np.bincount(number) > 1)[number]
        named[places[repeated]] = number[repeated]
        return named, np.flatnonzero(named >= 0)

    def successors(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the named stretches of a level that come again, and the distance to the next occurrence."""
        places = np.flatnonzero(self.names[level] >= 0)
        order = places[np.argsort(self.names[level][places], kind="stable")]
        again = np.flatnonzero(np.diff(self.names[level][order]) == 0)
        return order[again], order[again + 1] - order[again]

    def agreement(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """How many symbols from ``left`` and ``right`` on are equal, forwards (``step`` 1) or before them (-1)."""
        total = np.zeros(len(left), np.int64)
        for level in reversed(range(len(self.names))):
            names, length = self.names[level], 1 << level
            a, b = (side + total if step > 0 else side - total - length for side in (left, right))
            inside = (a >= 0) & (b < len(names))
            a, b = np.where(inside, a, 0), np.where(inside, b, 0)
            total += length * (inside & (names[a] >= 0) & (names[a] == names[b]))
        return total


def find_runs(symbols: np.ndarray, text: np.ndarray, min_length: int, min_periods: int) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start, then period.

    A run is a longest stretch of one text whose symbols ``period`` apart are equal, for its smallest
    period, with at least ``min_length`` symbols and ``min_periods`` (3 or more) periods.
    """
    factors = BasicFactors(symbols, text)
    found = [np.zeros((0, 3), np.int64)]
    for level in range(len(factors.names)):
        places, distance = factors.successors(level)
        # Shorter periods were proposed by shorter stretches.
        near = (distance <= 1 << level) & (2 * distance > 1 << level)
        order = np.argsort(places[near])
        places, distance = places[near][order], distance[near][order]
        # Neighbouring places with one distance lie in the same run; the first speaks for them.
        first = np.r_[True, (np.diff(places) != 1) | (np.diff(distance) != 0)][: len(places)]
        places, distance = places[first], distance[first]
        before = factors.agreement(places, places + distance, -1)
        after = factors.agreement(places, places + distance, 1)
        length = before + after + distance
        long = length >= np.maximum(min_length, min_periods * distance)
        found.append(np.column_stack([places - before, length, distance])[long])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_periodic_runs(docs: DataFrame, min_length: int = 24, min_periods: int = 3) -> DataFrame:
    """The runs of every text of ``docs`` (``doc_id, text``) and the text with one period left of each.

    Returns ``doc_id, n_words, runs, collapsed_text`` for every row.  Words are separated by white space;
    ``runs`` are structs ``start, length, period`` in words, sorted.  A word goes if any run holds it after
    that run's first period; the others are joined by single spaces.  Null and empty texts have no words.
    Repeated rows each get a row; columns besides ``doc_id`` and ``text`` are ignored.
    """
    if min_periods < 3:
        raise ValueError("min_periods must be at least 3")

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            words = Words(texts)
            runs = find_runs(words.hashes(words.starts, words.ends), words.doc, min_length, min_periods)
            start, length, period = runs.T
            text = words.doc[start]
            last = np.searchsorted(text, np.arange(len(texts) + 1))
            covered = np.zeros(len(words.doc) + 1, np.int64)
            np.add.at(covered, start + period, 1)
            np.add.at(covered, start + length, -1)
            stays = np.cumsum(covered)[:-1] == 0
            left = [b" ".join(t.split()) for t in texts]
            for i in np.unique(text):
                here = slice(words.first[i], words.first[i + 1])
                left[i] = b" ".join(w for w, stay in zip(texts[i].split(), stays[here].tolist()) if stay)
            columns = [start - words.first[text], length, period]
            structs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(last, pa.int32()), structs)
            yield pa.RecordBatch.from_arrays([ids, pa.array(words.counts(), pa.int64()), lists, pa.array(left, pa.binary())], NAMES)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(collapse, RUNS).withColumn("collapsed_text", F.col("collapsed_text").cast("string"))
