"""Exact token counts under a SentencePiece BPE model.

Text is cut before every run of spaces, which no piece of such a model crosses.
Each distinct cut ("pre-token") of a block of documents is merged once, all of
them together (:mod:`loglens.llm.merging`), and a document's count is the sum
over its pre-tokens.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.blocks import text_blocks
from loglens.llm.merging import PairMerges

SPACE = "▁"
SPACE_BYTES = SPACE.encode()
PRE_TOKEN = re.compile(rb" *[^ ]+| +")
#: Pre-tokens whose counts a Python worker remembers; beyond it, it starts afresh.
REMEMBERED = 400_000


class PieceCounter:
    """Counts the pieces of texts as the SentencePiece library does for a BPE model with byte fallback."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        pieces = {model.id_to_piece(i): i for i in ids}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the model has pieces that cross a space")
        scores = {p: -model.get_score(i) for p, i in pieces.items()}
        ranks = {p: r for r, p in enumerate(sorted(pieces, key=scores.get))}
        splits = [(pieces[p[:k]], pieces[p[k:]], i, ranks[p]) for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces]
        self.merges = PairMerges(*zip(*splits), model.get_piece_size())
        self.symbol = np.full(0x110000, -1, np.int32)
        for p, i in pieces.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
        self.symbol[ord(" ")] = self.symbol[ord(SPACE)]
        self.counts: dict[bytes, int] = {}

    def count(self, texts: list[bytes]) -> list[int]:
        """The number of pieces of each text."""
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        cut = [self._pre_tokens(t) for t in texts]
        unseen = list(set().union(*cut).difference(self.counts)) if cut else []
        self.counts.update(zip(unseen, self._merged_counts(unseen)))
        return [sum(map(self.counts.__getitem__, words)) for words in cut]

    @staticmethod
    def _pre_tokens(text: bytes) -> list[bytes]:
        """Pre-tokens without the one space that each starts with; a text starts with an added one."""
        if not text:
            return []
        text = text.replace(SPACE_BYTES, b" ")  # the library writes spaces as this sign
        words = text.split(b" ")
        if b"" in words:
            words = [w[1:] for w in PRE_TOKEN.findall(b" " + text)]
        return words

    def _merged_counts(self, words: list[bytes]) -> list[int]:
        if not words:
            return []
        data = b" " + b"\n ".join(words)  # a line end is no piece, so nothing merges across it
        points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 2)
        ends[-1] -= 1
        characters = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        lengths = np.diff(np.r_[0, characters[ends - 1]])
        symbols = self.symbol[points]
        # A character without a piece of its own stands for its UTF-8 bytes and never merges.
        extra = np.where(symbols < 0, (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF), 0)
        _, left = self.merges.merge(symbols, lengths)
        starts = np.r_[0, np.cumsum(lengths)[:-1]]
        counts = left + np.add.reduceat(extra, starts)
        counts[:-1] -= 1  # the line end
        return counts.tolist()


@functools.lru_cache(maxsize=2)
def _counter(model_file: str) -> PieceCounter:
    return PieceCounter(model_file)


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id, text``).

    Counts leave out begin and end tokens.  A null text counts as empty (0 tokens), a null
    ``doc_id`` stays null, repeated rows each get a row, other columns are ignored.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for ids, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(map(len, texts), pa.int64()), pa.array(counter.count(texts), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
