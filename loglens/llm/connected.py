"""Connected components of large sparse graphs in few rounds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.stored import stored

#: Edges that one task joins up by itself.
TASK_EDGES = 500_000


def connected(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``src, dst``, integers): its component's smallest node.

    Tasks first join up the edges that they hold, a bounded number each.  Rounds of large and small
    stars then connect what different tasks found: every node points its larger neighbours, then
    itself and its smaller ones, to the smallest node that it knows, until all point to a root.
    Minima are combined before they are shuffled and joined back, so a node with very many
    neighbours fills no task.
    """
    links = stored(edges.where("src <> dst").select("src", "dst"), "links")
    links = stored(links.coalesce(-(-links.count() // TASK_EDGES) or 1).mapInArrow(_stars, "src long, dst long"), "links")
    while not _all_at_roots(links):
        both = links.union(links.select("dst", "src"))
        least = both.groupBy("src").agg(F.min("dst").alias("m"))
        large = both.join(least, "src").where("dst > src").select(F.col("dst").alias("src"), F.least("m", "src").alias("dst"))
        least = large.groupBy("src").agg(F.min("dst").alias("m"))
        small = large.join(least, "src").where("dst <> m").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        links = stored(small.union(least).distinct(), "links")
    roots = links.select("dst").distinct()
    return links.union(roots.select("dst", "dst")).toDF("node", "component")


def _all_at_roots(links: DataFrame) -> bool:
    ends = links.select(F.col("src").alias("node"), F.lit(1).alias("below")).union(links.select("dst", F.lit(0)))
    roles = ends.groupBy("node").agg(F.sum("below").alias("parents"), F.min("below").alias("leaf"))
    return roles.where("parents > 1 or (parents = 1 and leaf = 0)").isEmpty()


def _stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from each node to the smallest that it is connected with by the task's edges."""
    table = pa.Table.from_batches(batches, pa.schema([("src", pa.int64()), ("dst", pa.int64())]))
    nodes, ends = np.unique(np.concatenate([c.to_numpy() for c in table.columns]), return_inverse=True)
    src, dst = ends[: len(table)], ends[len(table) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[src], root[dst])
        new = root.copy()
        for side in (src, dst, root[src], root[dst]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    below = root != np.arange(len(nodes))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[below]), pa.array(nodes[root[below]])], ["src", "dst"])
