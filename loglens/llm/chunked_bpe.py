"""Byte-level BPE encoding that reuses chunks shared by documents, and exact decoding.

A rolling hash over the text's bytes decides where chunks end, so a passage that
several documents share falls into the same chunks in each.  A chunk is encoded
once per worker.  Where two chunks meet, a window of whole words around the join
is encoded again and widened until its outer words agree with both chunks.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm.blocks import text_blocks
from loglens.llm.word_encoder import byte_signs

#: How a byte-level vocabulary of this kind splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A chunk ends, on average, after 2**CHUNK_BITS bytes.
CHUNK_BITS = 11
#: Word starts that a chunk holds at least, for the windows around its joins.
MIN_BREAKS = 8
#: Text bytes of chunks that a worker remembers; beyond it, it starts afresh.
REMEMBERED_BYTES = 24_000_000
#: White space in a row that goes to the tokenizers library; tiktoken fails from about a million on.
LONG_SPACE = 100_000


class Chunk:
    """Encoded text: its ids, where each ends in ``data``, and the breaks between words.

    A break is a space after a printable ASCII character.  No pre-token crosses it, so the
    ids on either side of a break depend on that side alone.
    """

    def __init__(self, data: bytes, ids: np.ndarray, sizes: np.ndarray):
        self.data, self.ids = data, ids
        self.ends = np.cumsum(sizes[ids])
        self.breaks = breaks(np.frombuffer(data, np.uint8))

    def index(self, at: int) -> int:
        """The number of ids before byte ``at``."""
        return int(np.searchsorted(self.ends, at, "right"))


def breaks(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero((data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)) + 1


class ChunkEncoder:
    """Encodes as ``Tokenizer.from_file(path).encode(text, add_special_tokens=False)`` and decodes likewise."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        byte_of = {sign: b for b, sign in enumerate(byte_signs())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.bpe = tiktoken.Encoding("chunks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = [s.encode() for s in special]
        self.plain = Tokenizer.from_file(tokenizer_file)
        self.plain.no_truncation()
        self.plain.no_padding()
        self.token_bytes = [b""] * self.bpe.n_vocab
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.token_bytes[i] = token
        self.sizes = np.array([len(t) for t in self.token_bytes], np.int64)
        self.gear = np.random.default_rng(7).integers(0, 2**32, 256, np.uint32)
        self.chunks: dict[bytes, Chunk] = {}
        self.remembered = 0

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if self.remembered > REMEMBERED_BYTES:
            self.chunks.clear()
            self.remembered = 0
        data = b"".join(texts)
        cuts = self._cuts(np.frombuffer(data, np.uint8))
        out, start = [], 0
        for text in texts:
            end = start + len(text)
            inner = cuts[np.searchsorted(cuts, start, "right") : np.searchsorted(cuts, end)]
            out.append(self._joined([self._chunk(data[a:b]) for a, b in self._spans(start, end, inner, data)]) if text else np.zeros(0, np.int64))
            start = end
        return out

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self.token_bytes[i] for i in ids.tolist()]).decode("utf-8", "replace")

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Places whose hash over the 32 bytes before them ends in zeros, at the start of a character."""
        if len(data) < 2:
            return np.zeros(0, np.int64)
        hashed = self.gear[data]
        for shift in (1, 2, 4, 8, 16):  # doubles the window each time
            hashed[shift:] = hashed[shift:] + (hashed[:-shift] << np.uint32(shift))
        at = np.flatnonzero(hashed[:-1] >> np.uint32(32 - CHUNK_BITS) == 0) + 1
        return at[(data[at] & 0xC0) != 0x80]

    @staticmethod
    def _spans(start: int, end: int, cuts: np.ndarray, data: bytes) -> Iterator[tuple[int, int]]:
        """Chunks of a document; one with few breaks between words goes on to the next cut."""
        for cut in [*cuts.tolist(), end]:
            if cut == end or len(breaks(np.frombuffer(data, np.uint8, cut - start, start))) >= MIN_BREAKS:
                yield start, cut
                start = cut

    def _ids(self, data: bytes) -> np.ndarray:
        text = data.decode("utf-8", "replace")
        if len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):  # too long a run for the faster encoder
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.int64)
        found = any(s in data for s in self.special)
        ids = self.bpe.encode(text, allowed_special="all") if found else self.bpe.encode_ordinary(text)
        return np.array(ids, np.int64)

    def _chunk(self, data: bytes) -> Chunk:
        chunk = self.chunks.get(data)
        if chunk is None:
            chunk = self.chunks[data] = Chunk(data, self._ids(data), self.sizes)
            self.remembered += len(data)
        return chunk

    def _joined(self, chunks: list[Chunk]) -> np.ndarray:
        left, parts, used = chunks[0], [], 0  # used: bytes of left whose ids are in parts
        for right in chunks[1:]:
            words = 1
            while True:
                own = left.breaks[left.breaks >= used]
                if words >= min(len(own), len(right.breaks)):  # too few words: encode both as one
                    data = left.data[used:] + right.data
                    left, used = Chunk(data, self._ids(data), self.sizes), 0
                    break
                a, a_next = own[-1 - words], own[-words]
                b_last, b = right.breaks[words - 1], right.breaks[words]
                window = self._ids(left.data[a:] + right.data[:b])
                outer_left = left.ids[left.index(a) : left.index(a_next)]
                outer_right = right.ids[right.index(b_last) : right.index(b)]
                if np.array_equal(window[: len(outer_left)], outer_left) and np.array_equal(window[len(window) - len(outer_right) :], outer_right):
                    parts += [left.ids[left.index(used) : left.index(a)], window]
                    left, used = right, b
                    break
                words += 1
        return np.concatenate([*parts, left.ids[left.index(used) :]])


@functools.lru_cache(maxsize=2)
def chunk_encoder(tokenizer_file: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_file)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs`` (``doc_id, text``).

    ``ids`` are little-endian unsigned 32-bit integers end to end and ``decoded`` the text that they
    stand for.  A null text counts as empty and has no ids; other columns are ignored.
    """
    return _encoded(docs, tokenizer_file, "ids binary, decoded string", lambda ids, text: (ids, text))


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: :func:`encode_documents` with digests for the contents."""

    def digests(ids: bytes, text: str) -> tuple:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return _encoded(docs, tokenizer_file, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _encoded(docs: DataFrame, tokenizer_file: str, columns: str, row) -> DataFrame:
    types = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [pa.field(name, types[kind]) for name, kind in (c.split() for c in columns.split(", "))]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_file)
        for doc_ids, texts in text_blocks(batches):
            values = zip(*(row(ids.astype("<u4").tobytes(), encoder.decode(ids)) for ids in encoder.encode(texts)))
            arrays = [pa.array(v, f.type) for v, f in zip(values, fields)]
            yield pa.RecordBatch.from_arrays([doc_ids, *arrays], ["doc_id", *(f.name for f in fields)])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(encode, f"doc_id long, {columns}")
