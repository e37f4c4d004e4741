"""The tree of conversation beginnings: how much several conversations share, and where they part.

Turns are numbered, so that a conversation is a sequence of numbers, and equal
conversations become one row with a count.  Sorted sequences are dealt to shards by
range.  Every shard builds a ternary search tree and adds up its branches.  Only nodes
on the way to a shard's first or last sequence can also lie in other shards; these few
are merged in the end.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.stored import stored

#: Turns of a shard, about.
SHARD_TURNS = 200_000
#: What a node passes on: ``edge`` is null inside a shard, 0 on the way to its first sequence, 1 on that to its
#: last.  ``parent_edge`` tells the same of the parent, whose smallest member is then only known after merging.
NODES = (
    "shard long, edge long, parent_edge long, depth long, turn long, n_bytes long, conv_id long, parent_conv_id long, "
    "ends_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"
)
MERGED = "shard long, edge long, parent_edge long, depth long, first boolean, conv_id long, ends_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"


def medians(n: int) -> Iterator[int]:
    """``range(n)`` in an order that keeps a search tree balanced: the middle, then those of both halves."""
    ranges = deque([(0, n)])
    while ranges:
        low, high = ranges.popleft()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


class TernaryTree:
    """Nodes are numbers, lists hold their parts.  Node 0 is the beginning that all share.

    ``below`` is a node's first child, ``less`` and ``more`` lead to its siblings with smaller and
    larger turns.  A node's parent always has a smaller number.
    """

    def __init__(self):
        self.turn, self.size, self.parent, self.depth = [-1], [0], [0], [0]
        self.below, self.less, self.more = [0], [0], [0]
        self.members, self.smallest, self.ends = [0], [None], [None]

    def insert(self, turns: list[int], sizes: list[int], members: int, smallest: int) -> None:
        node = 0
        self._count(node, members, smallest)
        for turn, size in zip(turns, sizes):
            node = self._child(node, turn, size)
            self._count(node, members, smallest)
        self.ends[node] = smallest

    def path(self, turns: list[int]) -> list[int]:
        nodes = [0]
        for turn in turns:
            nodes.append(self._child(nodes[-1], turn, 0))
        return nodes

    def _count(self, node: int, members: int, smallest: int) -> None:
        self.members[node] += members
        if self.smallest[node] is None or smallest < self.smallest[node]:
            self.smallest[node] = smallest

    def _child(self, parent: int, turn: int, size: int) -> int:
        links, at = self.below, parent
        while links[at]:
            at = links[at]
            if turn == self.turn[at]:
                return at
            links = self.less if turn < self.turn[at] else self.more
        new = links[at] = len(self.turn)
        for values, value in (
            (self.turn, turn), (self.size, size), (self.parent, parent), (self.depth, self.depth[parent] + 1),
            (self.below, 0), (self.less, 0), (self.more, 0), (self.members, 0), (self.smallest, None), (self.ends, None),
        ):
            values.append(value)
        return new

    def totals(self, open_nodes: set[int]) -> tuple[list[int], list[int], list[int]]:
        """Children, leaves and saved bytes of each node's branch.

        Nodes in ``open_nodes`` may go on in other shards: they only get what their closed branches hold.
        """
        n = len(self.turn)
        children, leaves, saved = [0] * n, [0] * n, [0] * n
        for node in reversed(range(n)):
            if node not in open_nodes:
                leaves[node] = leaves[node] or 1
                saved[node] += (self.members[node] - 1) * self.size[node]
                if node:
                    parent = self.parent[node]
                    children[parent] += 1
                    leaves[parent] += leaves[node]
                    saved[parent] += saved[node]
        return children, leaves, saved


def _shard_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard from its sorted rows ``turns, sizes, members, smallest``."""
    rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
    if not rows:
        return
    tree = TernaryTree()
    for i in medians(len(rows)):
        tree.insert(*rows[i])
    edge = dict.fromkeys(tree.path(rows[-1][0]), 1) | dict.fromkeys(tree.path(rows[0][0]), 0)
    children, leaves, saved = tree.totals(set(edge))
    edges = [edge.get(node) for node in range(len(tree.turn))]
    parents = [None, *tree.parent[1:]]
    columns = [
        [TaskContext.get().partitionId()] * len(edges),
        edges,
        [None if p is None else edges[p] for p in parents],
        tree.depth, tree.turn, tree.size, tree.smallest,
        [None if p is None else tree.smallest[p] for p in parents],
        tree.ends, tree.members, children, leaves, saved,
    ]
    yield _batch(columns, NODES)


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes that lie in several shards, from their parts in order of shard, edge and depth.

    Gives a row for each part, so that the nodes below it find their parent; ``first`` marks one of them.
    Only the way to the current node is held.
    """
    way: list[dict] = []

    def close() -> list[tuple]:
        node = way.pop()
        leaves = node["n_leaves"] or 1
        saved = node["saved_bytes"] + (node["n_convs"] - 1) * node["n_bytes"]
        if way:
            way[-1]["n_children"] += 1
            way[-1]["n_leaves"] += leaves
            way[-1]["saved_bytes"] += saved
        facts = node["conv_id"], node["ends_id"], node["n_convs"], node["n_children"], leaves, saved
        return [(*part, len(way), i == 0, *facts) for i, part in enumerate(node["parts"])]

    for batch in batches:
        closed = []
        for part in batch.to_pylist():
            depth = part["depth"]
            if depth < len(way) and way[depth]["turn"] == part["turn"]:
                node = way[depth]
                for name in ("n_convs", "n_children", "n_leaves", "saved_bytes"):
                    node[name] += part[name]
                for name in ("conv_id", "ends_id"):
                    node[name] = min((x for x in (node[name], part[name]) if x is not None), default=None)
            else:
                while len(way) > depth:
                    closed += close()
                node = part | {"parts": []}
                way.append(node)
            node["parts"].append((part["shard"], part["edge"], part["parent_edge"]))
        yield _batch(list(zip(*closed)), MERGED)
    closed = []
    while way:
        closed += close()
    yield _batch(list(zip(*closed)), MERGED)


def _batch(columns: list, schema: str) -> pa.RecordBatch:
    fields = [column.split() for column in schema.split(", ")]
    kinds = {"long": pa.int64(), "boolean": pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns or [()] * len(fields), fields)], [name for name, _ in fields])


def conversation_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, turns, sizes``: each conversation as the numbers of its turns, and the UTF-8 bytes of their texts.

    Turns (``conv_id, turn, role, text``) get the same number if role and text are equal; null is as good
    as empty.  They are taken in order of ``turn``, null first; rows that tie have a fixed order.
    ``conversations`` (``conv_id``) adds those without turns.  Rows without a ``conv_id`` are left out,
    other columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    said = stored(said.where("conv_id is not null"), "turns")
    numbers = said.groupBy("digest").agg(F.max("size").alias("size"))
    numbers = stored(numbers.select("digest", F.monotonically_increasing_id().alias("number")), "turn_numbers")
    turn = F.struct("turn", "digest", "number", "size").alias("t")
    each = said.join(numbers, "digest").select("conv_id", turn)
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(None).cast(each.schema["t"].dataType).alias("t"))
        each = each.union(silent)
    said = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))  # nulls aren't collected
    return said.select("conv_id", F.col("t.number").alias("turns"), F.col("t.size").alias("sizes"))


def beginnings(sequences: DataFrame) -> DataFrame:
    """A node for each different beginning of ``sequences`` (from :func:`conversation_sequences`).

    Returns ``conv_id, depth, parent_conv_id, ends_id, n_convs, n_children, n_leaves, saved_bytes``.
    ``conv_id`` is the smallest conversation with this beginning of ``depth`` turns, and ``ends_id`` the
    smallest that ends with it, if any.  ``n_leaves`` counts the ends without a longer beginning in a
    node's branch, itself included; ``saved_bytes`` is what the branch's turns take when stored once
    instead of for each conversation.  No conversations have no nodes.

    A conversation's turns must fit in a task's memory, at some 20 bytes each; equal conversations are
    one row, however many there are.
    """
    different = sequences.groupBy("turns", "sizes").agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("smallest"))
    different = stored(different, "different_conversations")
    shards = 1 + (different.agg(F.sum(F.size("turns") + 1)).first()[0] or 0) // SHARD_TURNS
    dealt = different.repartitionByRange(shards, "turns").sortWithinPartitions("turns")
    nodes = stored(dealt.mapInArrow(_shard_nodes, NODES), "shard_nodes")

    # At most two ways a shard.
    edges = nodes.where("edge is not null").repartition(1).sortWithinPartitions("shard", "edge", "depth")
    merged = stored(edges.mapInArrow(_merged, MERGED), "merged_nodes")
    parents = merged.select("shard", F.col("edge").alias("parent_edge"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    place = ["shard", "parent_edge", "depth"]
    inside = nodes.where("edge is null")
    columns = ["conv_id", "depth", "parent_conv_id", "ends_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    return (
        inside.where("parent_edge is null").select(*columns)
        .union(inside.where("parent_edge is not null").drop("parent_conv_id").join(parents, place).select(*columns))
        .union(merged.where("first").join(parents, place, "left").select(*columns))
    )
