"""Telling rows that may have a wanted key from those that can't, without a shuffle and on DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that stand for all keys.  64 of them are a row, so at most 262,144 rows are broadcast.
BITS = 1 << 24


def with_maybe(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``rows`` with ``maybe``: false where ``column`` is surely not in ``keys``, a table of one column.

    Beyond some ten million keys nearly all rows may have one; an exact join has to follow in any case.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(BITS))
    slots = keys.select(slot(keys.columns[0]).alias("slot"))
    bits = slots.groupBy((F.shiftright("slot", 6)).alias("_part")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("_bits"))
    placed = rows.withColumn("_slot", slot(column)).withColumn("_part", F.shiftright("_slot", 6))
    is_set = F.getbit("_bits", F.col("_slot").bitwiseAND(63).cast("int")) == 1
    return placed.join(F.broadcast(bits), "_part", "left").withColumn("maybe", F.coalesce(is_set, F.lit(False))).drop("_slot", "_part", "_bits")
