"""A filter of bounded size that drops most rows without a wanted id before costly work on them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A filter has eight bits or more for each id, but at most these (32 MB); then more ids pass by chance.
MOST_BITS = 1 << 28
#: Bits of one of Spark's bitmaps.
BITMAP_BITS = 32768


@dataclass
class IdFilter:
    """Bits of ids modulo their number, which is a power of two.

    It lets all wanted ids and null pass, and others by chance; an exact join has to follow.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, ids: DataFrame) -> IdFilter:
        """The filter for ``ids``, a stored table of one column, which is read twice."""
        size = min(MOST_BITS, max(BITMAP_BITS, 1 << (8 * ids.count()).bit_length()))
        slot = F.pmod(F.col(ids.columns[0]), F.lit(size))
        maps = ids.where(slot.isNotNull()).groupBy(F.floor(slot / BITMAP_BITS).alias("map")).agg(F.bitmap_construct_agg(slot % BITMAP_BITS).alias("bits"))
        bits = np.zeros(size // 8, np.uint8)
        for number, part in maps.collect():  # at most MOST_BITS / BITMAP_BITS rows
            bits[number * BITMAP_BITS // 8 :][: len(part)] = np.frombuffer(part, np.uint8)
        return cls(bits)

    def has(self, ids: np.ndarray) -> np.ndarray:
        slot = ids % (8 * len(self.bits))
        return (self.bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0

    def apply(self, batch: pa.RecordBatch, wanted: bool = True) -> pa.RecordBatch:
        """The rows of ``batch`` whose first column, an id, may be wanted, or else all others."""
        return batch.filter(pa.array(self.passes(batch.column(0)) == wanted))

    def passes(self, ids: pa.Array) -> np.ndarray:
        """Which of ``ids`` may be wanted; null ones may."""
        return self.has(ids.fill_null(0).to_numpy(zero_copy_only=False)) | ids.is_null().to_numpy(zero_copy_only=False)
