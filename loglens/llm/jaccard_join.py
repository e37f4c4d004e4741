"""Near-duplicate groups: documents linked by the Jaccard similarity of their word shingles.

1. Each document becomes a set of shingles; equal sets share a fingerprint and go on as one.
2. Sets that share prefixes under several of many global orders (:mod:`loglens.llm.shingles`) meet:
   pair by pair, or all at once where very many share a prefix.  Their meetings form loose clusters;
   every link lies within one.
3. A cluster is sorted by set size and cut into blocks of bounded size.  A task compares two
   blocks: pairs that share too few prefixes are ruled out, the others are verified on the
   sets themselves, and pairs that are connected already are skipped.  It returns a spanning
   forest of the links, never all pairs.
4. Connected components of the forests are the groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.blocks import text_blocks
from loglens.llm.connected import connected
from loglens.llm.id_filter import IdFilter
from loglens.llm.shingles import LEVEL_SHIFT, ShingleSets, Similarity
from loglens.llm.stored import stored
from loglens.llm.words import mixed

#: Text bytes that become sets at once, unless one text alone is longer.  That takes some thirty times as much memory.
SET_BYTES = 500_000
#: Parts into which prefixes are dealt to find those that several sets have: at least these, and one for so many shingles.
PREFIX_PARTS, PART_SHINGLES = 1024, 250_000
#: Shingles of a block of a cluster, unless one set alone is larger.
BLOCK_SHINGLES = 400_000
#: Sets with the same prefix that are paired with each other; more of them meet in one cluster without being paired.
PAIRED_SETS = 32


def _fingerprints(sets: ShingleSets) -> np.ndarray:
    """A 64-bit hash of each set, null (0) for the empty set."""
    n = len(sets.sizes)
    if not n:
        return np.zeros(0, np.int64)
    sums = sets.slice_sums(np.ones(n, np.int64), np.arange(n))
    value = mixed(sums + mixed(sets.sizes.astype(np.uint64)))
    return np.where(sets.sizes > 0, value.view(np.int64), 0)


def _wanted_blocks(batches: Iterable[pa.RecordBatch], wanted: IdFilter) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and texts of the rows that ``wanted`` lets pass, in small blocks and without a second copy of a batch."""
    for ids, texts in text_blocks(batches, SET_BYTES):
        passes = wanted.passes(ids)
        if passes.any():
            yield ids.filter(pa.array(passes)), [text for text, own in zip(texts, passes) if own]


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Texts whose sets of ``shingle_words``-word shingles (A-Z in lower case) have a Jaccard similarity
    of at least ``percent`` / 100 are linked, and ``component_id`` is the smallest ``doc_id`` that
    links reach.  A null text or one without words has an empty set and links with nothing: its
    component is its own ``doc_id``.  Repeated rows and ids are allowed; other columns are ignored.
    """
    similarity = Similarity(percent)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches, SET_BYTES):
            found = ShingleSets.of_texts(texts, shingle_words)
            yield pa.RecordBatch.from_arrays([ids, pa.array(found.sizes), pa.array(_fingerprints(found))], ["doc_id", "n_shingles", "fingerprint"])

    sets = stored(rows.mapInArrow(describe, "doc_id long, n_shingles long, fingerprint long"), "shingle_sets")
    clusters = _clusters(rows, sets, shingle_words, similarity)
    forest = _verified_links(rows, sets, clusters, shingle_words, similarity)
    groups = connected(forest).select(F.col("node").alias("fingerprint"), F.col("component").alias("group"))
    grouped = sets.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    smallest = grouped.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return grouped.join(smallest, "group", "left").select("doc_id", "n_shingles", alone.alias("component_id"))


def _clusters(rows: DataFrame, sets: DataFrame, shingle_words: int, similarity: Similarity) -> DataFrame:
    """``fingerprint, cluster`` of the sets that share enough prefixes with different sets.

    Reading the texts twice costs less than keeping all prefixes.
    """
    # One document speaks for all with its set.  Others that pass by chance are counted too, which only costs time.
    speakers = stored(sets.where("n_shingles > 0").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).select("doc_id"), "distinct_sets")
    speaks = IdFilter.of(speakers)
    parts = max(PREFIX_PARTS, (sets.agg(F.sum("n_shingles")).first()[0] or 0) // PART_SHINGLES)

    def prefixes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys, fingerprints and the keys that a link needs; equal sets of a block count once."""
        found = ShingleSets.of_texts(texts, shingle_words)
        doc, keys, least = similarity.prefix_keys(found)
        fingerprints = _fingerprints(found)
        once = np.zeros(len(texts), bool)
        once[np.unique(fingerprints, return_index=True)[1]] = True
        own = once[doc]
        return keys[own].view(np.int64), fingerprints[doc[own]], least[own]

    def all_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _wanted_blocks(batches, speaks):
            yield _dealt_keys(prefixes(texts)[0], parts)

    # Most prefixes are one set's own: packed, they take a fraction of the memory that a row for each would.
    dealt = rows.mapInArrow(all_prefixes, "part long, keys binary").repartition("part").sortWithinPartitions("part")
    shared = stored(dealt.mapInArrow(_repeated_keys, "key long"), "shared_prefixes")
    maybe = IdFilter.of(shared)  # spares most prefixes, which only one set has, another shuffle

    def shared_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _wanted_blocks(batches, speaks):
            keys, fingerprints, least = prefixes(texts)
            passes = maybe.has(keys)
            keys, fingerprints, least = keys[passes], fingerprints[passes], least[passes]
            _, own, n = np.unique(np.c_[fingerprints, keys >> LEVEL_SHIFT], axis=0, return_inverse=True, return_counts=True)
            passes = n[own.ravel()] >= least
            yield pa.RecordBatch.from_arrays([pa.array(x[passes]) for x in (keys, fingerprints, least)], ["key", "fingerprint", "least"])

    # A linked set shares prefixes under several orders; one with fewer of them needs no verification.
    level = F.shiftright("key", LEVEL_SHIFT)
    found = rows.mapInArrow(shared_prefixes, "key long, fingerprint long, least long").join(shared, "key", "left_semi")
    found = found.groupBy("fingerprint", level.alias("level")).agg(F.collect_set("key").alias("keys"), F.max("least").alias("least"))
    found = stored(found.where(F.size("keys") >= F.col("least")).select("fingerprint", "least", F.explode("keys").alias("key")), "prefixes_met")
    first = found.groupBy("key").agg(F.min("fingerprint").alias("first"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    met = found.join(first, "key")
    together = met.where(F.col("sets") > PAIRED_SETS).select(F.col("first").alias("src"), F.col("fingerprint").alias("dst"))
    # Two sets that share no such prefix have to share as many others as a link needs.
    few = met.where(F.col("sets") <= PAIRED_SETS).groupBy("key").agg(F.collect_list(F.struct("fingerprint", "least")).alias("sets"))
    few = few.select(level.alias("level"), "sets", F.explode("sets").alias("one")).select("level", "one", F.explode("sets").alias("other"))
    few = few.where("one.fingerprint < other.fingerprint").groupBy("level", F.col("one.fingerprint").alias("src"), F.col("other.fingerprint").alias("dst"))
    paired = few.agg(F.count(F.lit(1)).alias("shared"), F.max(F.greatest("one.least", "other.least")).alias("least")).where("shared >= least")
    meetings = together.union(paired.select("src", "dst"))
    return stored(connected(meetings).select(F.col("node").alias("fingerprint"), F.col("component").alias("cluster")), "clusters")


def _dealt_keys(keys: np.ndarray, parts: int) -> pa.RecordBatch:
    """``part, keys``: the keys packed by their remainder modulo ``parts``; of equal ones two stay, which show that it is shared."""
    keys = np.sort(keys)
    keys = keys[np.r_[np.ones(min(2, len(keys)), bool), keys[2:] != keys[:-2]]]
    part = keys % parts
    order = np.argsort(part, kind="stable")
    own, first = np.unique(part[order], return_index=True)
    places = np.r_[first, len(keys)].astype(np.int32) * np.int32(8)
    packed = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(places), pa.py_buffer(keys[order])])
    return pa.RecordBatch.from_arrays([pa.array(own), packed], ["part", "keys"])


def _repeated_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key``: those that occur more than once, from rows of :func:`_dealt_keys` in the order of their parts."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for _, own in groupby(rows, itemgetter(0)):
        keys = np.sort(np.frombuffer(b"".join(packed for _, packed in own), np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(keys[1:][keys[1:] == keys[:-1]]))], ["key"])


def _verified_links(rows: DataFrame, sets: DataFrame, clusters: DataFrame, shingle_words: int, similarity: Similarity) -> DataFrame:
    """``src, dst``: links between sets that connect all linked sets of each cluster."""
    members = sets.join(clusters, "fingerprint").groupBy("cluster", "fingerprint", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    # Sets of one size are spread over its share of the cluster by their hashes.
    sizes = members.groupBy("cluster", "n_shingles").agg(F.sum("n_shingles").alias("total"))
    up_to = F.sum("total").over(Window.partitionBy("cluster").orderBy("n_shingles").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spread = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = F.col("up_to") - F.col("total") * (1 - spread)
    members = members.join(sizes.withColumn("up_to", up_to), ["cluster", "n_shingles"])
    members = stored(members.select("cluster", "fingerprint", "n_shingles", "doc_id", F.floor(place / BLOCK_SHINGLES).alias("block")), "cluster_members")
    # A block meets itself and each later one whose smallest set can link with its largest.
    blocks = members.groupBy("cluster", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    others = blocks.select("cluster", F.col("block").alias("other"), F.col("least").alias("other_least"))
    reach = (F.col("other") == F.col("block")) | (
        (F.col("other") > F.col("block")) & (100 * F.col("most") >= similarity.percent * F.col("other_least"))
    )
    meetings = blocks.join(others, "cluster").where(reach).select("cluster", F.col("block").alias("low"), F.col("other").alias("high"))
    sides = meetings.select("cluster", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))

    wanted = IdFilter.of(members.select("doc_id"))

    def to_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _wanted_blocks(batches, wanted):
            found = ShingleSets.of_texts(texts, shingle_words)
            parts = [found.hashes[a:b].tobytes() for a, b in zip(found.bounds, found.bounds[1:])]
            yield pa.RecordBatch.from_arrays([ids, pa.array(_fingerprints(found)), pa.array(parts, pa.binary())], ["doc_id", "fingerprint", "hashes"])

    hashes = rows.mapInArrow(to_sets, "doc_id long, fingerprint long, hashes binary").select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "fingerprint", "hashes")
    # Where a set goes is known before its hashes are joined, so that these are moved no more than needed.
    known = members.join(sides, ["cluster", "block"]).withColumn("doc_id", F.coalesce("doc_id", F.lit(0)))
    dealt = known.join(hashes, ["doc_id", "fingerprint"]).select("cluster", "low", "high", "block", "fingerprint", "hashes")
    dealt = dealt.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high", "fingerprint")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for low, high, block, ids, parts in _tasks(batches):
            pairs = spanning_links(parts, np.array(block), low, high, similarity)
            yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in pairs], pa.int64()), pa.array([ids[j] for _, j in pairs], pa.int64())], ["src", "dst"])

    return dealt.mapInArrow(link, "src long, dst long")


def _tasks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of each (cluster, low, high), which come one after the other, repeated ones once."""
    key, blocks, ids, parts = None, [], [], []
    for batch in batches:
        for cluster, low, high, block, fingerprint, hashes in zip(*(c.to_pylist() for c in batch.columns)):
            if (cluster, low, high) != key:
                if key:
                    yield key[1], key[2], blocks, ids, parts
                key, blocks, ids, parts = (cluster, low, high), [], [], []
            if ids and ids[-1] == fingerprint:
                continue
            blocks.append(block)
            ids.append(fingerprint)
            parts.append(np.frombuffer(hashes, np.uint64))
    if key:
        yield key[1], key[2], blocks, ids, parts


def spanning_links(parts: list[np.ndarray], block: np.ndarray, low: int, high: int, similarity: Similarity) -> list[tuple[int, int]]:
    """Links ``(i, j)`` between the sets ``parts`` that connect all that are linked, across ``low`` and ``high`` if these differ."""
    sizes = np.array([len(p) for p in parts], np.int64)
    sets = ShingleSets(np.concatenate(parts), np.r_[0, np.cumsum(sizes)])
    differ = int(similarity.differing(2 * int(sizes.max()))) + 1
    orders = min(differ + max(2, differ // 6), 256)  # fewer than differ: rules out less, but never a link
    sums = sets.slice_sums(np.full(len(parts), orders), np.arange(len(parts)))
    prefixes = sums.reshape(len(parts), orders)
    root, links = np.arange(len(parts)), []
    for i in range(1, len(parts)):
        total = sizes[:i] + sizes[i]
        most = similarity.differing(total)
        open_ = (root[:i] != root[i]) & (np.abs(sizes[:i] - sizes[i]) <= most)
        if low != high:
            open_ &= block[:i] != block[i]
        at = np.flatnonzero(open_)
        if not len(at):
            continue
        shared = (prefixes[at] == prefixes[i]).sum(axis=1)
        at, shared = at[shared >= orders - most[at]], shared[shared >= orders - most[at]]
        for j in at[np.argsort(-shared, kind="stable")].tolist():
            if root[j] != root[i] and len(np.intersect1d(parts[i], parts[j], assume_unique=True)) * 2 >= total[j] - most[j]:
                links.append((j, i))
                root[root == root[i]] = root[j]
    return links
