"""Documents as sets of word shingles, and exact candidate search among similar sets.

The search uses many global orders of the shingles.  Hashing deals all shingles into
slices, and the k-th order puts slice k first; a document's prefix under that order is
its part of the slice.  Two sets that differ in at most D shingles differ in at most D
slices, so with D + S slices they share whole prefixes under at least S orders.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loglens.llm.words import Words, lower_ascii, mixed, windows

#: Bits of a shingle's hash; the rest is room for the text's number in a block.
HASH_BITS = 50
#: Where the number of the size level begins in a prefix's key.
LEVEL_SHIFT = 56
_U = np.uint64


@dataclass
class ShingleSets:
    """Sets of several documents end to end: sorted hashes, and where each document's begin."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: list[bytes], size: int) -> ShingleSets:
        """Distinct runs of ``size`` words, A-Z in lower case; a shorter text is one run of all its words."""
        words = Words(texts)
        hashes = words.hashes(words.starts, words.ends, lower_ascii(words.data))
        at, value = windows(hashes, words.doc, size)
        docs, values = [words.doc[at]], [value]
        counts = words.counts()
        for short in range(1, size):
            own = np.flatnonzero(counts == short)
            if len(own):
                at = words.first[own]
                whole = mixed(np.full(len(own), short, _U))
                for k in range(short):
                    whole = mixed(whole * _U(31) + hashes[at + k])
                docs.append(own)
                values.append(whole)
        doc = np.concatenate(docs).astype(_U)
        keys = np.sort((doc << _U(HASH_BITS)) | (np.concatenate(values) >> _U(64 - HASH_BITS)))
        keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
        bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=_U) << _U(HASH_BITS))
        return cls(keys & _U((1 << HASH_BITS) - 1), bounds)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def slice_sums(self, n_slices: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """For each document of ``doc`` and each of its ``n_slices``, end to end: a hash of the slice's content."""
        sizes = self.sizes[doc]
        owner = np.repeat(np.arange(len(doc)), sizes)
        offset = np.repeat(self.bounds[doc] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(len(owner))
        token = mixed(self.hashes[offset.astype(np.int64)])
        begin = np.r_[0, np.cumsum(n_slices)]
        slot = begin[owner] + ((token >> _U(33)) % n_slices[owner].astype(_U)).astype(np.int64)
        total = int(begin[-1])
        low = np.bincount(slot, (token & _U(0xFFFFFFFF)).astype(float), total).astype(_U)
        high = np.bincount(slot, (token >> _U(32)).astype(float), total).astype(_U)
        return mixed(low + (high << _U(32)) * _U(5))


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``percent`` / 100."""

    percent: int

    def differing(self, total: np.ndarray | int):
        """The most shingles in which two linked sets of ``total`` shingles together can differ."""
        return total - 2 * -(-self.percent * total // (100 + self.percent))

    def least_size(self, size):
        """The smallest set that can link with one of ``size`` shingles."""
        return -(-self.percent * size // 100)

    def levels(self, largest: int) -> list[tuple[int, int, int, int]]:
        """``(first size, last size, orders, orders to agree on)`` of the size levels up to ``largest``.

        Two linked sets both belong to the level that has the larger one.
        """
        levels, start = [], 1
        while start <= largest:
            last = max(start, start * 7 // 5)
            differ = int(max(self.differing(2 * last), self.differing(2 * last - 1)))
            agree = max(2, differ // 4)
            levels.append((start, last, differ + agree, agree))
            start = last + 1
        return levels

    def prefix_keys(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(document, key, least)`` of the prefixes by which similar sets find each other.

        The key's bits from ``LEVEL_SHIFT`` on are the number of its size level.  Two linked sets share
        at least as many keys of one level as the larger ``least`` of the two says.  Sets that can only
        link with equal ones have none.

        Slices without a shingle agree between sets that have nothing else in common.  They give no key,
        unless so many of a set's slices are empty that a link could rest on these alone.
        """
        docs, keys, needs = [np.zeros(0, np.int64)], [np.zeros(0, _U)], [np.zeros(0, np.int64)]
        sizes = sets.sizes
        levels = self.levels(int(sizes.max(initial=0))) + self._next_level(int(sizes.max(initial=0)))
        for level, (start, last, orders, agree) in enumerate(levels):
            own = np.flatnonzero((sizes >= self.least_size(start)) & (sizes <= last) & (sizes > 0))
            if not len(own) or orders == agree:
                continue
            sums = sets.slice_sums(np.full(len(own), orders), own)
            order = np.tile(np.arange(orders, dtype=_U), len(own))
            key = mixed(sums + mixed(order * _U(1 << 32) + _U(start)))
            empty = (sums == mixed(np.zeros(1, _U))).reshape(len(own), orders)
            n_empty = empty.sum(axis=1)
            given = (~empty | (n_empty >= agree)[:, None]).ravel()
            docs.append(np.repeat(own, orders)[given])
            keys.append(((key >> _U(64 - LEVEL_SHIFT)) | _U(level << LEVEL_SHIFT))[given])
            needs.append(np.repeat(np.maximum(agree - n_empty, 1), orders)[given])
        return np.concatenate(docs), np.concatenate(keys), np.concatenate(needs)

    def _next_level(self, largest: int) -> list[tuple[int, int, int, int]]:
        """The levels above ``largest`` whose sets it can still link with."""
        levels = self.levels(largest * 2 + 2)
        return [x for x in levels if x[0] > largest and self.least_size(x[0]) <= largest]
