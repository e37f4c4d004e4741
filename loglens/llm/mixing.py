"""Mixing documents of several sources so that each gives its target share of the words.

Each source's documents lie end to end, in parts of bounded size, and are cut into
blocks of a fixed number of words.  Every source then deals the blocks that it owes to
the shards of the mix by a multinomial draw.  Which blocks these are follows from
pseudorandom permutations of the source's block numbers, so that no block comes a
second time before all have come once.  A join by block number says what lies where.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.stored import stored
from loglens.llm.words import mixed

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source that are laid end to end in one task, about.
PART_ROWS = 5_000
#: Blocks of a shard, about.
SHARD_BLOCKS = 4_096
#: Shards whose slots one task fills, about.
TASK_SHARDS = 16
#: Shards that one task draws for.
DRAWN_SHARDS = 4_096
#: ``count`` of a source's blocks, from number ``first`` on, go to the shards from ``low`` to before ``high``.
DRAWS = "key string, seed long, blocks long, low long, high long, first long, count long"
SLOTS = "key string, block long, shard long, slot long"


def permuted(places: np.ndarray, size: int, key: np.ndarray | int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` puts ``places``; each ``key`` has its own one.

    A Feistel network permutes the next power of four; places outside the range go through it again.
    """
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = places.astype(np.uint64)
    keys = np.broadcast_to(np.asarray(key).astype(np.uint64), out.shape)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            left, right = right, left ^ (mixed(right + mixed(keys[todo] + np.uint64(turn))) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _deal(width: int):
    """Blocks of rows of DRAWS dealt to the ranges of ``width`` shards between ``low`` and ``high``, by a multinomial draw."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, seed, blocks, low, high, first, count in zip(*(c.to_pylist() for c in batch.columns)):
                starts = np.arange(low, high, width)
                ends = np.minimum(starts + width, high)
                random = np.random.default_rng([seed & 0xFFFFFFFF, seed >> 32 & 0xFFFFFFFF, low, width])
                counts = random.multinomial(count, (ends - starts) / (high - low))
                before = first + np.cumsum(counts) - counts
                got = counts > 0
                n = int(got.sum())
                columns = [np.full(n, seed), np.full(n, blocks), starts[got], ends[got], before[got], counts[got]]
                yield pa.RecordBatch.from_arrays([pa.array([key] * n, pa.string()), *(pa.array(c, pa.int64()) for c in columns)], _names(DRAWS))

    return deal


def _slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The block in each slot of the shards, from what each source gives a shard and the slots before and in the shard."""
    for batch in batches:
        for key, seed, blocks, shard, first, count, before, size in zip(*(c.to_pylist() for c in batch.columns)):
            number = np.arange(first, first + count)
            again = mixed((number // blocks).astype(np.uint64) ^ np.uint64(seed & 2**64 - 1))
            block = permuted(number % blocks, blocks, again)
            slot = permuted(np.arange(before, before + count), size, shard)
            columns = [pa.array([key] * count, pa.string()), pa.array(block), pa.array(np.full(count, shard)), pa.array(slot)]
            yield pa.RecordBatch.from_arrays(columns, _names(SLOTS))


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def with_targets(sources: DataFrame, words: float, max_repeats: float) -> DataFrame:
    """``sources`` (``size, weight``) with ``target``: ``words`` shared out by weight.

    No target exceeds ``max_repeats`` times its source's size.  What that leaves over goes to the other
    sources by weight, until none is above its limit; only sums of all sources reach the driver.
    """
    limit = F.col("size") * F.lit(float(max_repeats))
    level, full = 0.0, -1
    while True:
        at_limit = F.col("weight") * F.lit(level) >= limit
        is_full = F.when(at_limit, 1).otherwise(0)
        total = sources.agg(F.sum(is_full), F.sum(F.when(at_limit, limit)), F.sum(F.when(~at_limit, F.col("weight")))).first()
        now_full, taken, open_weight = (x or 0 for x in total)
        if now_full == full or not open_weight:
            return sources.withColumn("target", F.when(at_limit, limit).otherwise(F.col("weight") * F.lit(level)))
        level, full = max(0.0, words - taken) / open_weight, now_full


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_repeats: int = 2, block_words: int = 128, seed: int = 0) -> DataFrame:
    """Which words of ``docs`` (``doc_id, source, text``) lie where in a mix of ``share`` times all words.

    ``weights`` (``source, weight``) says how sources share the mix, see :func:`with_targets`; those
    without a weight give nothing.  Returns ``doc_id, source, row, size, source_size, target, start,
    length, shard, slot``: the mix has ``length`` words of the document from word ``start`` on in slot
    ``slot`` of ``shard``.  Words that the mix leaves out have a row without a shard, and a document
    without words has one row.  No word comes more than ``max_repeats`` times.  The same rows give the
    same mix, in any order.

    A null source is a source of its own, a null text has no words.  ``source`` and ``row`` tell rows
    apart that repeat a ``doc_id`` or have none; other columns are ignored.
    """
    # A key that is never null, so that joins need no special case.
    key = lambda source: F.coalesce(F.concat(F.lit("="), source), F.lit(""))
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), key(F.col("source")).alias("key"), size.alias("size")), "document_sizes")
    rows, words = sized.agg(F.count(F.lit(1)), F.sum("size")).first()
    part = F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 + rows // PART_ROWS))
    sized = sized.withColumn("part", part)

    parts = sized.groupBy("key", "part").agg(F.ceil(F.sum("size") / block_words).alias("blocks"), F.sum("size").alias("size"))
    before = F.sum("blocks").over(Window.partitionBy("key").orderBy("part")) - F.col("blocks")
    parts = stored(parts.withColumn("first_block", before), "source_parts")
    sources = parts.groupBy("key").agg(F.sum("size").alias("size"), F.sum("blocks").alias("blocks"))
    shares = weights.select(key(F.col("source")).alias("key"), F.col("weight").cast("double").alias("weight"))
    sources = stored(sources.join(shares, "key", "left").fillna(0.0, ["weight"]), "sources")
    sources = stored(with_targets(sources, share * (words or 0), max_repeats), "source_targets")

    quota = F.least(F.round(F.col("target") * F.col("blocks") / F.col("size")).cast("long"), F.col("blocks") * max_repeats)
    owed = sources.where("size > 0").select("key", F.xxhash64("key", F.lit(seed)).alias("seed"), "blocks", quota.alias("count")).where("count > 0")
    shards = 1 + (owed.agg(F.sum("count")).first()[0] or 0) // SHARD_BLOCKS
    all_shards = owed.select("key", "seed", "blocks", F.lit(0).cast("long").alias("low"), F.lit(shards).cast("long").alias("high"), F.lit(0).cast("long").alias("first"), "count")
    ranges = all_shards.mapInArrow(_deal(DRAWN_SHARDS), DRAWS).repartition("key", "low")
    drawn = ranges.mapInArrow(_deal(1), DRAWS).withColumnRenamed("low", "shard").drop("high")
    # A shard's rows are few but stand for thousands of slots: tasks and the join below go by shards, not by the rows' bytes.
    drawn = drawn.repartition(1 + shards // TASK_SHARDS, "shard")
    in_shard = Window.partitionBy("shard")
    taken_before = F.sum("count").over(in_shard.orderBy("key")) - F.col("count")
    slots = drawn.select("*", taken_before.alias("before"), F.sum("count").over(in_shard).alias("size")).mapInArrow(_slots, SLOTS)

    end_to_end = Window.partitionBy("key", "part").orderBy("doc_id", "size")
    laid = sized.select("*", F.row_number().over(end_to_end).alias("row"), (F.sum("size").over(end_to_end.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("at"))
    its_blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words)))
    pieces = laid.select("*", F.explode_outer(its_blocks).alias("in_part"))
    start = F.greatest(F.lit(0), F.col("in_part") * block_words - F.col("at"))
    end = F.least("size", (F.col("in_part") + 1) * block_words - F.col("at"))
    pieces = pieces.select("doc_id", "key", "part", "row", "size", "in_part", start.alias("start"), (end - start).alias("length"))

    about = parts.select("key", "part", "first_block").join(sources.select("key", F.col("size").alias("source_size"), "target"), "key")
    pieces = pieces.join(about, ["key", "part"]).withColumn("block", F.col("first_block") + F.col("in_part"))
    return pieces.join(slots.hint("merge"), ["key", "block"], "left").select(
        "doc_id",
        F.expr("if(key = '', null, substring(key, 2))").alias("source"),
        F.concat_ws("-", "part", "row").alias("row"),
        "size",
        "source_size",
        "target",
        "start",
        "length",
        "shard",
        "slot",
    )
