"""Top-k helpers.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each partition keeps its own k best rows and only
those are merged, so nothing is fully sorted.  Top-k per group uses a
``row_number`` filter, which Spark turns into a group limit applied before the
shuffle as well as after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.sources.scratch import checkpoint_root


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column in front."""
    if k < 1:
        raise ValueError("k must be at least 1")
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *df.columns)


def top_k_per_group(
    df: DataFrame, group: list[str], k: int, order: list[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows in ``order`` within each group, ranked 1..k."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    return ranked.select(*group, rank_col, *[c for c in df.columns if c not in group])


def numbered(df: DataFrame, order: list[str | Column], name: str = "position") -> DataFrame:
    """``df`` with the column ``name``: 1, 2, 3 and so on in ``order``, without gaps over the whole table.

    Rows are dealt to tasks by ranges of ``order`` and sorted there, so no task sees all of them.
    Only the number of rows in each range, one figure a task, is added up in one place.  The order
    should tell rows apart: those that tie in all of it stay together and get numbers in any order.
    """
    checkpoint_root(df.sparkSession)
    sorted_ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = sorted_ranges.withColumn("_at", F.monotonically_increasing_id()).checkpoint(eager=True)
    task = F.shiftright("_at", 33)  # the upper bits of the id number the task, the lower ones its rows
    sizes = placed.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_task")) - F.col("_rows")
    starts = sizes.select("_task", before.alias("_before"))
    position = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    joined = placed.withColumn("_task", task).join(F.broadcast(starts), "_task")  # a row a task
    return joined.select(*df.columns, position.alias(name))


# Flipping the sign bit maps signed 64-bit order onto unsigned bit-pattern order.
_SIGN_BIT = -(2**63)


def kth_smallest(
    values: DataFrame, key: str, value: str, weight: str, targets: DataFrame, target: str, digit_bits: int = 16
) -> DataFrame:
    """(key, target, value): the value at 1-based position ``target`` of its key in ascending order.

    ``values`` holds (key, value, weight) with a value repeated ``weight`` times;
    ``targets`` holds distinct (key, target), several per key if wanted.  Radix selection over the 64-bit pattern,
    ``digit_bits`` bits per round: each round counts a key's candidates per next
    digit (at most 2**digit_bits rows per key), picks the digit where the running
    count reaches the target and keeps only values with that prefix.  No window
    ever holds more than 2**digit_bits rows of one key, however many distinct
    values the key has.  The small per-key state is checkpointed between rounds.
    """
    if 64 % digit_bits:
        raise ValueError("digit_bits must divide 64")
    checkpoint_root(values.sparkSession)
    data = values.select(
        key, F.col(value).bitwiseXOR(F.lit(_SIGN_BIT)).alias("_u"), F.col(weight).cast("bigint").alias("_w")
    ).checkpoint(eager=True)
    state = targets.select(
        key,
        F.col(target).cast("bigint").alias("_t"),
        F.lit(0).cast("bigint").alias("_p"),
        F.col(target).cast("bigint").alias("_r"),
    ).checkpoint(eager=True)
    running = Window.partitionBy(key, "_t").orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
    mask = (1 << digit_bits) - 1
    for level in range(64 // digit_bits):
        cand = data.join(state, key)
        if level:
            cand = cand.where(F.shiftrightunsigned("_u", 64 - digit_bits * level) == F.col("_p"))
        digit = F.shiftrightunsigned("_u", 64 - digit_bits * (level + 1)).bitwiseAND(F.lit(mask))
        per_digit = cand.groupBy(key, "_t", "_p", "_r", digit.alias("_d")).agg(F.sum("_w").alias("_n"))
        reached = per_digit.withColumn("_c", F.sum("_n").over(running)).where(F.col("_c") >= F.col("_r"))
        pick = reached.groupBy(key, "_t").agg(F.min_by(F.struct("_p", "_r", "_d", "_n", "_c"), "_d").alias("s"))
        state = pick.select(
            key,
            "_t",
            F.shiftleft("s._p", digit_bits).bitwiseOR(F.col("s._d")).alias("_p"),
            (F.col("s._r") - (F.col("s._c") - F.col("s._n"))).alias("_r"),
        ).checkpoint(eager=True)
    return state.select(key, F.col("_t").alias(target), F.col("_p").bitwiseXOR(F.lit(_SIGN_BIT)).alias(value))
