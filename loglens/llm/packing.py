"""Packing tokenised documents into fixed-length training sequences.

Every task packs the documents it reads, without a shuffle.  Documents fill whole
sequences first; the lengths left over are combined by minimum bin slack: a bitset
of reachable sums finds the multiset of remaining lengths that comes closest to the
capacity, and walking back through the bitsets tells which lengths it takes.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.blocks import text_blocks
from loglens.llm.word_encoder import word_encoder

#: Tokens that a task gathers before it packs them.
POOL_TOKENS = 4_000_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def fullest(lengths: Iterable[int], copies_of: Callable[[int], int], capacity: int) -> dict[int, int]:
    """The multiset of ``lengths``, each at most ``copies_of`` it, whose sum comes closest to ``capacity``.

    Bit ``s`` of a step's bitset says that the lengths so far can sum to ``s``.  ``lengths`` come
    longest first, which leaves short ones, easier to combine, for later sequences.
    """
    mask, reach, steps = (2 << capacity) - 1, 1, []
    for length in lengths:
        left, copies = min(copies_of(length), capacity // length), 1
        while left and not reach >> capacity:
            copies = min(copies, left)
            steps.append((reach, length, copies))
            reach |= reach << length * copies & mask
            left, copies = left - copies, copies * 2
        if reach >> capacity:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for before, length, copies in reversed(steps):
        if not before >> total & 1:
            taken[length] += copies
            total -= length * copies
    return dict(taken)


class Packer:
    """Lays documents into sequences of ``capacity`` tokens; ``ids`` are 4 bytes a token.

    A sequence that no multiset of remaining lengths fills is filled up with the start of one
    more document, whose rest waits for a later sequence, so that only the last sequences of a
    task are short; those have lengths that are powers of two.
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.sequence = first_sequence
        self.waiting: dict[int, list[tuple]] = {}
        self.lengths: list[int] = []  # those of waiting, sorted
        self.waiting_tokens = 0

    def add(self, doc_id, ids: bytes) -> Iterator[tuple]:
        """Takes a document in and gives the pieces that fill whole sequences."""
        tokens, start = len(ids) // 4, 0
        while tokens - start >= self.capacity:
            yield self._piece((doc_id, ids, start), self.capacity, 0)
            self.sequence += 1
            start += self.capacity
        if start < tokens:
            self._wait((doc_id, ids, start))

    def fill(self, keep: int = 0) -> Iterator[tuple]:
        """Fills sequences until at most ``keep`` tokens (or less than a sequence) wait."""
        while self.waiting_tokens >= max(self.capacity, keep):
            yield from self._sequence(self.capacity)

    def finish(self) -> Iterator[tuple]:
        """Lays out all that still waits."""
        yield from self.fill()
        while self.waiting_tokens:
            yield from self._sequence(1 << self.waiting_tokens.bit_length() - 1)

    def _wait(self, item: tuple) -> None:
        length = len(item[1]) // 4 - item[2]
        if length not in self.waiting:
            self.waiting[length] = []
            insort(self.lengths, length)
        self.waiting[length].append(item)
        self.waiting_tokens += length

    def _take(self, length: int) -> tuple:
        items = self.waiting[length]
        item = items.pop()
        if not items:
            del self.waiting[length]
            del self.lengths[bisect_left(self.lengths, length)]
        self.waiting_tokens -= length
        return item

    def _sequence(self, size: int) -> Iterator[tuple]:
        offset = 0
        for length, n in fullest(reversed(self.lengths), lambda k: len(self.waiting[k]), size).items():
            for _ in range(n):
                yield self._piece(self._take(length), length, offset)
                offset += length
        if offset < size:
            item = self._take(self.lengths[-1])
            yield self._piece(item, size - offset, offset)
            self._wait((item[0], item[1], item[2] + size - offset))
        self.sequence += 1

    def _piece(self, item: tuple, length: int, offset: int) -> tuple:
        doc_id, ids, start = item
        crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
        return doc_id, start, length, crc, len(ids) // 4, self.sequence, offset


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """The pieces of every document of ``docs`` (``doc_id, text``) and their places in sequences.

    A document is its token ids with ``end_id`` after them, so a null or empty text still has one
    token.  Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``: a piece
    holds ``length`` ids from ``start`` on and lies at ``offset`` in its sequence.  Repeated rows are
    packed each on their own; columns besides ``doc_id`` and ``text`` are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for doc_ids, texts in text_blocks(batches):
            pieces = []
            for doc_id, ids in zip(doc_ids.to_pylist(), encoder.encode(texts)):
                pieces += packer.add(doc_id, ids + end)
            if packer.waiting_tokens > POOL_TOKENS:
                pieces += packer.fill(POOL_TOKENS // 2)
            yield _batch(pieces)
        yield _batch(packer.finish())

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(pack, PIECES)


def _batch(pieces: Iterable[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in PIECES.split(", ")]
    columns = list(zip(*pieces)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
