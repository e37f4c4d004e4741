"""White-space words of many texts at once, as numpy arrays of places and hashes."""

from __future__ import annotations

import numpy as np

#: Bytes that separate words: space and the controls from tab to carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_U = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads 64-bit values evenly."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class Words:
    """Words ``[^\\x20\\x09-\\x0D]+`` of texts laid end to end in ``data``, a line end after each.

    ``starts`` and ``ends`` are byte places of words in ``data``, ``doc`` the text that each is in;
    ``doc_starts`` and ``doc_ends`` bound the texts, ``first`` is each text's first word.
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.doc_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        self.doc_starts = np.r_[0, self.doc_ends[:-1] + 1]
        white = WHITE[self.data]
        edge = np.flatnonzero(np.diff(np.r_[True, white].view(np.int8)))
        self.starts, self.ends = edge[::2], edge[1::2]
        self.doc = np.searchsorted(self.doc_ends, self.starts)
        self.first = np.searchsorted(self.starts, np.r_[self.doc_starts, len(self.data)])
        self._ranges: RangeHashes | None = None

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """How many of the bytes of each text have their flag set."""
        total = np.r_[0, np.cumsum(flags)]
        return total[self.doc_ends] - total[self.doc_starts]

    def hashes(self, starts: np.ndarray, ends: np.ndarray, data: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of the byte ranges, equal for equal bytes in any text."""
        if data is not None:
            return RangeHashes(data)(starts, ends)
        if self._ranges is None:
            self._ranges = RangeHashes(self.data)
        return self._ranges(starts, ends)


class RangeHashes:
    """Hashes of any ranges of ``values``, from running sums: equal ranges have equal hashes."""

    def __init__(self, values: np.ndarray):
        up = np.full(len(values) + 1, _BASE, _U)
        up[0] = 1
        np.multiply.accumulate(up, out=up)
        self.sums = np.r_[_U(0), np.cumsum((values.astype(_U) + _U(1)) * up[:-1], dtype=_U)]
        self.down = np.full(len(values) + 1, _INVERSE, _U)
        self.down[0] = 1
        np.multiply.accumulate(self.down, out=self.down)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return mixed(value ^ mixed((ends - starts).astype(_U)))


def windows(hashes: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of every run of ``size`` words of one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    at = np.flatnonzero(doc[:n] == doc[size - 1 :])
    value = np.zeros(n, _U)
    for k in range(size):
        value = (value + hashes[k : n + k]) * _U(_BASE)
    return at, mixed(value[at])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + (((data >= 65) & (data <= 90)) * np.uint8(32))
