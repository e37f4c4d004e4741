"""Link analysis of the site's internal referrer graph: PageRank and connected components.

Both are iterative.  Each round runs a few iterations as one Spark plan and then
cuts the lineage with a reliable checkpoint (written under the session's
checkpoint folder), so plans stay small and a lost executor recomputes at most
one round.  Convergence is tested on a single number per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.logfields import url_host, url_path
from loglens.functions.text import strip_query
from loglens.sources.scratch import checkpoint_root


def internal_links(rows: DataFrame, site_host: str) -> DataFrame:
    """(src, dst) distinct edges from an internal referrer's path to the requested path.

    ``rows`` needs ``referrer`` and ``path``.  Query strings are removed, empty
    paths and self-links dropped.
    """
    edges = rows.where(url_host(F.col("referrer")) == site_host.lower()).select(
        strip_query(url_path(F.col("referrer"))).alias("src"), strip_query(F.col("path")).alias("dst")
    )
    edges = edges.where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != "") & (F.col("dst") != "")
    )
    return edges.where(F.col("src") != F.col("dst")).distinct()


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000, per_round: int = 3
) -> DataFrame:
    """(node, rank) by power iteration until the L1 change of an iteration is below ``tol``.

    Teleportation is uniform and the rank of nodes without out-links is spread
    uniformly over all nodes, so ranks sum to 1.  Each iteration reads the
    previous ranks twice (the link flow and the dangling mass), so an unrolled
    plan doubles with every iteration; a round therefore holds only a few
    iterations before its checkpoint.
    """
    edges = _checkpointed(edges.select("src", "dst"))
    nodes = _checkpointed(
        edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = _checkpointed(
        edges.join(out_deg, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w"))
    )
    dangling_nodes = _checkpointed(nodes.join(out_deg.withColumnRenamed("src", "node"), "node", "left_anti"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    base = (1.0 - damping) / n

    def step(r: DataFrame) -> DataFrame:
        dangling = r.join(dangling_nodes, "node", "left_semi").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("m"))
        flow = (
            weighted.join(r.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        spread = F.lit(damping / n) * F.col("m")
        # ``dangling`` is one row: joining it on a constant key keeps the plan a broadcast of one row.
        return (
            nodes.join(flow, "node", "left")
            .withColumn("_one", F.lit(1))
            .join(F.broadcast(dangling.withColumn("_one", F.lit(1))), "_one")
            .select("node", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0)) + spread).alias("rank"))
        )

    done = 0
    while done < max_iter:
        prev = ranks
        steps = min(per_round, max_iter - done)
        for _ in range(steps - 1):
            prev = step(prev)
        nxt = _checkpointed(step(prev))
        change = (
            nxt.join(prev.withColumnRenamed("rank", "old"), "node")
            .agg(F.sum(F.abs(F.col("rank") - F.col("old"))))
            .collect()[0][0]
        )
        ranks = nxt
        done += steps
        if change < tol:
            return ranks
    raise RuntimeError(f"ranks still change by {change} after {done} iterations")


def components(edges: DataFrame, per_round: int = 4) -> DataFrame:
    """(node, component): each node labelled with the smallest node of its undirected component.

    Labels propagate as minima along edges until no label changes.
    """
    both = _checkpointed(
        edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    )
    labels = _checkpointed(
        both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("m")).select(
            "node", F.least("m", "node").alias("label")
        )
    )

    def step(lab: DataFrame) -> DataFrame:
        neighbour_min = (
            both.join(lab.withColumnRenamed("node", "dst"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("label").alias("m"))
        )
        return lab.join(neighbour_min, "node", "left").select("node", F.least("label", "m").alias("label"))

    changed = 1
    while changed:
        prev = labels
        for _ in range(per_round - 1):
            prev = step(prev)
        nxt = _checkpointed(step(prev))
        changed = nxt.join(prev.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).count()
        labels = nxt
    return labels.select("node", F.col("label").alias("component"))
