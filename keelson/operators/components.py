"""Connected components of a graph given as an edge list.

Alternates two steps that keep connectivity and shorten paths: every node links its larger
neighbours to its smallest one, then its smaller neighbours and itself to the smallest. A
few rounds turn each component into a star around its smallest node. Both steps reduce each
node's neighbours to one minimum before joining it back, so a node with a large share of
all edges is aggregated in parts and its join can be split over tasks. Edges pack into small
files, which says little about their number, so no side of these joins is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import run_dir
from keelson.sources.store import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node that occurs on an edge to another node.

    ``component`` is the smallest node reachable from it. Edges with a NULL end and edges
    from a node to itself are ignored. Each round is written to the shared work folder.
    """
    root = run_dir(edges.sparkSession, "components")
    large, small = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    state = edges.where(F.col(a) != F.col(b)).select(large, small).distinct()
    state, seen = materialize(state, f"{root}/0"), None
    for step in range(1, max_rounds + 1):
        mark = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen or mark[0] == 0:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = mark
        linked = materialize(_link_larger(state), f"{root}/{step}-larger")
        state = materialize(_link_smaller(linked), f"{root}/{step}")
    raise RuntimeError("components did not settle; raise max_rounds")


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (around.hint("merge").join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.hint("merge").join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()
