"""Digests of the ids of groups, however large a group is."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.ranking import numbered

#: Ids that are joined into one piece of text.
PIECE_IDS = 4096


def id_digests(rows: DataFrame, group: str, id_column: str) -> DataFrame:
    """``first_id, ids_sha256``: each group's smallest id, and the SHA-256 of its ids, ascending, joined by commas.

    ``group`` is a column of any type that can be sorted.  Tasks sort ranges of ids and join them into
    pieces; only these reach the task that feeds a group's digest, one after the other.
    """
    pieces = numbered(rows.select(F.col(group).alias("group"), F.col(id_column).alias("id")), ["group", "id"])
    ids = F.sort_array(F.collect_list("id"))
    pieces = pieces.groupBy("group", F.floor(F.col("position") / PIECE_IDS).alias("piece")).agg(ids.alias("ids"))
    pieces = pieces.select("group", "piece", F.get("ids", F.lit(0)).alias("first_id"), F.array_join("ids", ",").alias("text"))
    in_order = pieces.repartition("group").sortWithinPartitions("group", "piece")
    return in_order.select("group", "first_id", "text").mapInArrow(_digests, "first_id long, ids_sha256 string")


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, first, digest = None, None, None
    for batch in batches:
        done = []
        for value, first_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is None or value != group:
                if digest is not None:
                    done.append((first, digest.hexdigest()))
                group, first, digest = value, first_id, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield _batch(done)
    if digest is not None:
        yield _batch([(first, digest.hexdigest())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    first, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(digests, pa.string())], ["first_id", "ids_sha256"])
