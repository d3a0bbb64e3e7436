"""Connected components of an edge list, by alternating large-star and small-star.

The algorithm of Kiveris et al. (2014): each round is a ``groupBy`` over the
edges, the edge set only shrinks towards stars around each component's least
node, and it converges in O(log^2 n) rounds, each checkpointed so lineage
stays short.  Node ids may be any orderable type (longs or structs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).filter(F.col("u") != F.col("v"))


def _large_star(e: DataFrame) -> DataFrame:
    d = _both_ways(e)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (d.join(m, "u").filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    d = _both_ways(e).filter(F.col("v") <= F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    j = d.join(m, "u")
    out = j.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        j.select("u", F.col("m").alias("v")))
    return out.filter(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label (least node id) of every node.

    ``nodes`` has a column ``node``; ``edges`` has ``u`` and ``v``.  Returns
    ``node, component``; isolated nodes are their own component.
    """
    e = cut_lineage(edges.select("u", "v").filter(F.col("u") != F.col("v"))
                    .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
    while True:
        nxt = cut_lineage(_small_star(_large_star(e)))
        canon = nxt.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        prev = e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        changed = canon.exceptAll(prev).limit(1).count() + prev.exceptAll(canon).limit(1).count()
        e = nxt
        if changed == 0:
            break
    d = _both_ways(e)
    label = d.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.first("u")).alias("component"))
    return (nodes.select("node").distinct().join(label, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
