"""Connected components of an edge list by alternating star steps.

Every node repeatedly links its neighbours to the smallest node it can see: first
its larger neighbours (large star), then its smaller ones (small star). The edge
set turns into one star per component, centred on the component's smallest node,
in a number of rounds that grows with the logarithm of its size; the loop ends when
a round changes nothing, so no component is ever cut short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewatch.functions.workspace import ensure_checkpoint_dir


def _star(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Link each node's ``neighbours`` (u, v), and the node itself, to the smallest
    of them all. A hub meets its neighbours in a join of two plain shuffles, which
    adaptive execution splits; hence the checkpoint of the minima."""
    lowest = neighbours.groupBy("u").agg(F.least("u", F.min("v")).alias("m")).checkpoint()
    return edges.join(lowest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected edges ``(src, dst)`` as ``(node, component)``,
    component being the smallest node id in it.

    Self-loops and repeated edges are ignored, edges with a null end too; a node
    without an edge to another node does not appear."""
    ensure_checkpoint_dir(edges.sparkSession)
    current = (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both, both).filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter(F.col("u") != F.col("v")).distinct().checkpoint()
        small = _star(large, large)
        current = (
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v")))
            .filter(F.col("u") != F.col("v"))
            .distinct()
            .checkpoint()
        )
        state = tuple(current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v") % 1000003)).first())
        if state == seen:
            break
        seen = state
    return (
        current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        .unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
    )
