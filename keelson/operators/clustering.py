"""Local clustering of an undirected graph: how many of a node's neighbours know each other.

Every edge points from the end with fewer neighbours to the one with more. A node then has
at most about the square root of twice the number of edges as targets, also one that is
linked to a third of all others. Each triangle is found once, where the targets of an edge's
two ends have a node in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import run_dir
from keelson.sources.store import materialize


def local_clustering(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, neighbours, linked_pairs) for every node with a link to another one.

    Direction, repeated links, links to oneself and links with a missing end don't count.
    """
    edges = links.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    root = run_dir(links.sparkSession, "clustering")
    edges = materialize(edges, f"{root}/edges")
    degrees = edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("neighbours"))
    sized = edges.join(degrees.toDF("a", "a_size"), "a").join(degrees.toDF("b", "b_size"), "b")
    low, high = F.struct(F.col("a_size"), F.col("a")), F.struct(F.col("b_size").alias("a_size"), F.col("b").alias("a"))
    turned = sized.select(F.least(low, high)["a"].alias("source"), F.greatest(low, high)["a"].alias("target"))
    turned = materialize(turned, f"{root}/turned")
    targets = turned.groupBy("source").agg(F.collect_list("target").alias("targets"))
    common = (turned.join(targets, "source").join(targets.toDF("target", "others"), "target")
              .select("source", "target", F.array_intersect("targets", "others").alias("common")).where(F.size("common") > 0))
    found = F.concat(F.array(F.struct(F.col("source").alias("node"), F.size("common").alias("n")),
                             F.struct(F.col("target").alias("node"), F.size("common").alias("n"))),
                     F.transform("common", lambda node: F.struct(node.alias("node"), F.lit(1).alias("n"))))
    triangles = common.select(F.inline(found)).groupBy("node").agg(F.sum("n").alias("linked_pairs"))
    return degrees.join(triangles, "node", "left").fillna(0, ["linked_pairs"])
