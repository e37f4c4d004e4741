"""Token ids of whole texts under a lower-casing BPE tokenizer with word ends.

White space separates words for such a tokenizer, so a text's ids are its words'
ids end to end.  Each distinct word of a block is encoded once: plain Latin words
all together by :mod:`loglens.llm.merging`, the few others by the tokenizers library.
"""

from __future__ import annotations

import functools
import json
import unicodedata

import numpy as np
from tokenizers import Tokenizer

from loglens.llm.merging import PairMerges

LETTER, NUMBER, OTHER, WHITE = range(4)
#: Character kinds up to U+017F, by which words fall into letters, single digits and other signs.
KIND = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x180)], np.int8)
KIND[32] = WHITE
#: Characters on whose lower case and composition Python and the library agree, without those of
#: contractions ('), special tokens (<) and other exceptions; the library encodes words with others.
PLAIN = np.array([chr(c).isprintable() and chr(c) not in "'<İŉ" for c in range(0x180)] + [False])
#: Words whose ids a Python worker remembers; beyond it, it starts afresh.
REMEMBERED = 300_000


class WordEncoder:
    """Encodes texts exactly as ``Tokenizer.from_file(path).encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        ids = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        self.merges = PairMerges(ids[:, 0], ids[:, 1], ids[:, 2], np.arange(len(ids)), len(vocab))
        signs = byte_signs()
        self.inner = np.array([vocab[c] for c in signs], np.int32)
        self.last = np.array([vocab[c + end] for c in signs], np.int32)
        self.ids: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
        words = [t.split() for t in texts]
        unseen = list(set().union(*words).difference(self.ids)) if words else []
        self._learn(unseen)
        return [b"".join(map(self.ids.__getitem__, w)) for w in words]

    def _learn(self, words: list[bytes]) -> None:
        if not words:
            return
        points = _points(b" ".join(words).decode("utf-8", "replace"))
        odd = np.add.reduceat(~PLAIN[np.minimum(points, len(PLAIN) - 1)], np.r_[0, np.flatnonzero(points == 32) + 1]) > 0
        for i in np.flatnonzero(odd):
            ids = self.tokenizer.encode(words[i].decode("utf-8", "replace"), add_special_tokens=False).ids
            self.ids[words[i]] = np.array(ids, "<u4").tobytes()
        plain = [words[i] for i in np.flatnonzero(~odd)]
        if plain:
            self.ids.update(zip(plain, self._merged(b" ".join(plain).decode().lower())))

    def _merged(self, text: str) -> list[bytes]:
        """The ids of each of the words in ``text``, which one space separates."""
        points = _points(text)
        kind = KIND[points]
        cut = np.r_[True, (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)]
        space = points == 32
        word = np.cumsum(space)[cut & ~space]
        data = np.frombuffer(text.encode(), np.uint8)
        first_byte = np.flatnonzero((data & 0xC0) != 0x80)
        starts = first_byte[cut]
        ends = np.r_[starts[1:], len(data)] - 1
        symbols = self.inner[data]
        symbols[ends] = self.last[data[ends]]
        symbols = symbols[data != 32]
        parts = ~space[cut]
        ids, left = self.merges.merge(symbols, (ends - starts + 1)[parts])
        per_word = np.bincount(word, left, minlength=np.count_nonzero(space) + 1).astype(np.int64)
        raw, at = ids.astype("<u4").tobytes(), (np.r_[0, np.cumsum(per_word)] * 4).tolist()
        return [raw[a:b] for a, b in zip(at, at[1:])]


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def byte_signs() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)
