"""Passages that an earlier document has too, word for word.

1. Every run of ``length`` words has an anchor, its short run of words with the smallest hash, so
   equal runs have equal anchors wherever they stand.  Anchors of one document only are dropped.
2. The words around the others are dealt by anchor to shards.  Equal surroundings go on as one,
   with the smallest document id, before they are shuffled.  Those of very frequent anchors are
   taken apart into their runs, which are dealt by their own hashes.
3. Each shard builds an FM-index of its surroundings.  Backward search finds every run of
   ``length`` words in it, and the suffixes found tell the first document that has the run.
4. Words inside a run that an earlier document has are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.blocks import text_blocks
from loglens.llm.fm_index import FMIndex
from loglens.llm.id_filter import IdFilter
from loglens.llm.stored import stored
from loglens.llm.words import RangeHashes, Words, windows

ANCHOR_WORDS = 7
#: Words of the surroundings that one index holds, besides those of its last anchor.
INDEX_WORDS = 1_500_000
#: The most places of an anchor whose surroundings stay whole and go to one index.
ANCHOR_PLACES = 20_000
#: Surroundings that a task holds to combine equal ones before the shuffle.
COMBINED_ROWS = 400_000
#: Stands for a missing ``doc_id``: such rows come after all others.
LAST = 2**63 - 1


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's anchors, the words from the first to behind the last run that each one
    stands for, and all words' hashes."""
    hashes = words.hashes(words.starts, words.ends)
    at, value = windows(hashes, words.doc, ANCHOR_WORDS)
    ranked = np.zeros(len(hashes), np.uint64)
    ranked[at] = value
    runs = np.flatnonzero(words.doc[: max(0, len(hashes) - length + 1)] == words.doc[length - 1 :])
    n = max(0, len(hashes) - length + 1)
    least, offset = ranked[:n].copy(), np.zeros(n, np.int32)
    for k in range(1, length - ANCHOR_WORDS + 1):
        later = ranked[k : n + k]
        np.copyto(offset, k, where=later < least)
        np.minimum(least, later, out=least)
    best = runs + offset[runs]
    first = np.flatnonzero(np.r_[True, best[1:] != best[:-1]][: len(best)])
    last = np.r_[first[1:], len(runs)][: len(first)] - 1
    return ranked[best[first]].view(np.int64), runs[first], runs[last] + length, hashes


def repeated_runs(docs: DataFrame, length: int = 13) -> DataFrame:
    """``doc_id, digest, starts``: first words of runs of ``length`` words that a document with a smaller id has too.

    ``digest`` tells texts with the same ``doc_id`` apart (see :func:`_digests`).  A document can have
    several rows.  A missing ``doc_id`` (in and out) is ``LAST``.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            words = Words(texts)
            keys, begin, _, _ = _anchors(words, length)
            yield pa.RecordBatch.from_arrays([pa.array(keys), ids.take(pa.array(words.doc[begin]))], ["key", "doc_id"])

    keys = rows.mapInArrow(anchors, "key long, doc_id long").groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("places"))
    keys = stored(keys.where("first < last").select("key", (F.col("places") > ANCHOR_PLACES).alias("frequent")), "shared_anchors")
    shared = IdFilter.of(keys.select("key"))
    frequent = IdFilter.of(keys.where("frequent").select("key"))  # others that pass are taken apart for nothing, everywhere alike

    def surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Of each block's shared anchors: keys, digests of the words around, their bounds, documents, texts' digests; then all words."""
        for ids, texts in text_blocks(batches):
            words = Words(texts)
            keys, begin, end, hashes = _anchors(words, length)
            wanted = shared.has(keys)
            keys, begin, end = keys[wanted], begin[wanted], end[wanted]
            apart = frequent.has(keys)
            begin, end, single = _taken_apart(begin, end, apart, length)
            doc = words.doc[begin]
            part = RangeHashes(hashes)(begin, end).view(np.int64)
            keys = np.r_[keys[~apart], part[single:]]
            yield keys, part, begin, end, ids.take(pa.array(doc)).to_numpy(), _digests(texts)[doc], begin - words.first[doc], hashes

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part, _, _, doc_id, digest, start, _ in surroundings(batches):
            yield pa.RecordBatch.from_arrays([*map(pa.array, (part, doc_id, digest, start))], ["part", "doc_id", "digest", "start"])

    def contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for keys, part, begin, end, doc_id, _, _, hashes in surroundings(batches):
            one = _first_of_equal(part, doc_id)
            short = (hashes >> np.uint64(32)).astype("<u4").tobytes()
            words = np.array([short[4 * a : 4 * b] for a, b in zip(begin[one].tolist(), end[one].tolist())] + [None], object)[:-1]
            held.append((keys[one], part[one], doc_id[one], words))
            size += len(one)
            if size >= COMBINED_ROWS:
                yield _combined(held)
                held, size = [], 0
        if held:
            yield _combined(held)

    # Reading the texts again costs less than keeping the surroundings of all anchors.
    around = rows.mapInArrow(places, "part long, doc_id long, digest long, start long")
    in_words = rows.mapInArrow(contents, "key long, part long, doc_id long, words binary")
    # Dealt by key alone, equal surroundings meet too: one shuffle serves both.
    distinct = in_words.repartition("key").groupBy("key", "part", "words").agg(F.min("doc_id").alias("first"))
    sharded = distinct.sortWithinPartitions("key").select("key", "part", "first", "words")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts, first, texts in _shards(batches):
            owner, offset, earliest = first_documents(texts, first, length)
            use = earliest < LAST
            yield pa.RecordBatch.from_arrays([pa.array(parts[owner[use]]), pa.array(offset[use]), pa.array(earliest[use])], ["part", "offset", "earliest"])

    found = sharded.mapInArrow(search, "part long, offset long, earliest long")
    per_part = found.groupBy("part").agg(F.collect_list(F.struct("offset", "earliest")).alias("runs"), F.min("earliest").alias("earliest"))
    hits = around.select("part", "doc_id", "digest", "start").join(per_part, "part").where("earliest < doc_id")
    runs = F.transform(F.filter("runs", lambda r: r["earliest"] < F.col("doc_id")), lambda r: r["offset"] + F.col("start"))
    return hits.select("doc_id", "digest", runs.alias("starts"))


def _digests(texts: list[bytes]) -> np.ndarray:
    """64 bits of each text's digest."""
    return np.frombuffer(b"".join(blake2b(text, digest_size=8).digest() for text in texts), "<i8")


def _taken_apart(begin: np.ndarray, end: np.ndarray, apart: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bounds of the surroundings that stay whole, then of each run of the others, and where those begin."""
    runs = end[apart] - begin[apart] - length + 1
    before = np.cumsum(runs) - runs
    first = np.repeat(begin[apart] - before, runs) + np.arange(runs.sum())
    return np.r_[begin[~apart], first], np.r_[end[~apart], first + length], int((~apart).sum())


def _first_of_equal(part: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Where each distinct ``part`` stands with its smallest document id."""
    order = np.lexsort((doc_id, part))
    return order[np.r_[True, part[order][1:] != part[order][:-1]][: len(order)]]


def _combined(held: list[tuple]) -> pa.RecordBatch:
    keys, part, doc_id, words = (np.concatenate(c) for c in zip(*held))
    one = _first_of_equal(part, doc_id)
    columns = [pa.array(keys[one]), pa.array(part[one]), pa.array(doc_id[one]), pa.array(words[one], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["key", "part", "doc_id", "words"])


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Rows, which come sorted by key, in groups of about ``INDEX_WORDS`` words that split no key."""
    parts, first, texts, size, last = [], [], [], 0, None
    for batch in batches:
        for key, part, doc_id, words in zip(*(c.to_pylist() for c in batch.columns)):
            if size > INDEX_WORDS and key != last:
                yield np.array(parts), np.array(first), texts
                parts, first, texts, size = [], [], [], 0
            parts.append(part)
            first.append(doc_id)
            texts.append(np.frombuffer(words, "<u4"))
            size, last = size + len(texts[-1]), key
    if parts:
        yield np.array(parts), np.array(first), texts


def first_documents(texts: list[np.ndarray], first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every run of ``length`` words: its text, its place there, and the smallest ``first`` of all texts that have it."""
    sizes = np.array([len(t) for t in texts])
    end = np.zeros(1, np.uint32)
    flat = np.concatenate([x for t in texts for x in (t, end)])
    symbols = np.unique(flat, return_inverse=True)[1].astype(np.int64) + 1
    bounds = np.r_[0, np.cumsum(sizes + 1)]
    symbols[bounds[1:] - 1] = 0
    owner = np.repeat(np.arange(len(texts)), np.maximum(sizes - length + 1, 0))
    offset = np.arange(len(owner)) - np.repeat(np.r_[0, np.cumsum(np.maximum(sizes - length + 1, 0))[:-1]], np.maximum(sizes - length + 1, 0))
    if not len(owner):
        return owner, offset, np.zeros(0, np.int64)
    index = FMIndex(symbols, length)
    starts = bounds[owner] + offset
    _, run, same = np.unique(RangeHashes(symbols)(starts, starts + length), return_index=True, return_inverse=True)
    low, high = index.find(starts[run], length)  # each distinct run once
    documents = np.r_[np.repeat(first, sizes + 1)[index.suffixes], LAST]
    ranges, back = np.unique(low, return_inverse=True)
    ends = np.zeros(len(ranges), np.int64)
    ends[back] = high
    smallest = np.minimum.reduceat(documents, np.c_[ranges, ends].ravel())[::2]
    return owner, offset, smallest[back][same]


def without_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs`` (``doc_id, text``).

    Removes each word inside a run of ``length`` words that also starts in a document with a smaller
    ``doc_id``; runs are judged on the input.  The words left are joined by single spaces.  Rows with
    the same ``doc_id`` never count as earlier than each other, rows without one come last, and a null
    text has no words.  Other columns are ignored.
    """
    runs = repeated_runs(docs, length)
    cuts = stored(runs.groupBy("doc_id", "digest").agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts")), "repeated_runs")
    touched = IdFilter.of(cuts.select("doc_id"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, n_words long, n_removed long, kept_text string"

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _kept(text_blocks([touched.apply(batch, wanted=False)]), None, length)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = 0
            for ids, texts in text_blocks([batch]):
                yield from _kept([(ids, texts)], batch.column(2).slice(place, len(texts)), length)
                place += len(texts)

    def with_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(map(touched.apply, batches)):
            yield pa.RecordBatch.from_arrays([ids, pa.array(texts, pa.binary()), pa.array(_digests(texts))], ["doc_id", "text", "digest"])

    maybe = rows.mapInArrow(with_digests, "doc_id long, text binary, digest long").join(cuts, ["doc_id", "digest"], "left")
    result = rows.mapInArrow(whole, schema).union(maybe.select("doc_id", "text", "starts").mapInArrow(cut, schema))
    return result.withColumn("doc_id", F.when(F.col("doc_id") < LAST, F.col("doc_id")))


def _kept(blocks: Iterable[tuple], starts: pa.Array | None, length: int) -> Iterator[pa.RecordBatch]:
    for ids, texts in blocks:
        totals, removed, kept = [], [], []
        for k, text in enumerate(texts):
            words = text.split()
            totals.append(len(words))
            runs = starts[k].values if starts is not None else None
            if runs is not None:
                change = np.zeros(len(words) + 1, np.int64)
                runs = runs.to_numpy()
                runs = runs[runs + length <= len(words)]
                np.add.at(change, runs, 1)
                np.add.at(change, runs + length, -1)
                words = [w for w, c in zip(words, np.cumsum(change).tolist()) if c == 0]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words).decode("utf-8", "replace"))
        yield pa.RecordBatch.from_arrays([ids, pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])
