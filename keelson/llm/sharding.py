"""Sharding by a k-d tree over document metadata.

The tree splits a set of documents along its widest metadata dimension at the weighted
median, so that both sides hold their share of the bytes, and goes on until the leaves
reach the target. Medians are found without sorting: one aggregation per pass counts the
bytes of every node of a level in equal slices of its range, and the slice that holds the
median becomes the next range. Only these counts, at most ``SLICES`` per node, reach the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.keys import number_rows
from keelson.session import run_dir
from keelson.sources.store import materialize

POSITION_BITS, TIE_BITS = 31, 31
SLICES = 1024
TOLERANCE = 1 / 20_000  # of a node's bytes, by which a cut may miss its share


@dataclass
class Node:
    """A set of documents that becomes ``leaves`` shards, numbered from ``first`` on."""

    first: int
    leaves: int
    dimension: int = 0
    cut: int = -1  # keys up to this one go to the left side
    left: Node | None = None
    right: Node | None = None


def _position(value: Column, kind: str, low: float, high: float) -> Column:
    """A value's place in its dimension, 0 to 2**31 - 1; missing values take place 0.

    Numbers are placed by their logarithm within the table's range, other values by hash,
    which keeps equal ones together.
    """
    top = (1 << POSITION_BITS) - 1
    if kind == "number":
        scaled = F.log1p(F.greatest(value.cast("double") - low, F.lit(0.0)))
        widest = F.log1p(F.lit(max(high - low, 1e-9)))
        return F.coalesce(F.floor(F.least(scaled / widest, F.lit(1.0)) * top), F.lit(0)).cast("long")
    return F.coalesce(F.pmod(F.xxhash64(value), F.lit(top)), F.lit(0)).cast("long")


def _leaf(node: Node, keys: list[Column], of) -> Column:
    """The tree as one expression: ``of(leaf)`` for the leaf that a row falls into."""
    if node.left is None:
        return F.lit(of(node))
    return (F.when(keys[node.dimension] <= F.lit(node.cut), _leaf(node.left, keys, of))
            .otherwise(_leaf(node.right, keys, of)))


@dataclass
class Search:
    """The range of keys, ``low`` to ``high``, in which a node's weighted median lies."""

    node: Node
    low: int
    high: int
    target: float  # bytes that the left side should hold
    tolerance: float
    below: int = 0  # bytes of keys under ``low``

    @property
    def width(self) -> int:
        """Keys in one slice of the range."""
        return (self.high - self.low) // SLICES + 1

    def narrow(self, slices: list[tuple[int, int]]) -> None:
        """Go on in the slice that holds the median, or set the node's cut and empty the range."""
        for part, size in sorted(slices):
            if self.below + size >= self.target:
                break
            self.below += size
        start, width = self.low + part * self.width, self.width
        if width > 1 and size > self.tolerance:
            self.low, self.high = start, min(self.high, start + width - 1)
            return
        over = self.below + size - self.target
        self.node.cut = start + width - 1 if over <= self.target - self.below else start - 1
        self.low, self.high = 1, 0


def _split_level(rows: DataFrame, root: Node, level: list[Node], keys: list[Column]) -> None:
    """Cut every node of ``level`` at the weighted median of its widest dimension."""
    order = {id(node): i for i, node in enumerate(level)}
    here = rows.withColumn("_node", _leaf(root, keys, lambda n: order.get(id(n), -1))).where("_node >= 0")
    spans = here.groupBy("_node").agg(F.sum("_size").alias("size"), *[
        f(k).alias(f"{name}{d}") for d, k in enumerate(keys) for f, name in ((F.min, "low"), (F.max, "high"))])
    searches = [Search(node, 1, 0, 0, 0) for node in level]  # an empty range until it has rows
    for s in spans.collect():
        search, node = searches[s["_node"]], level[s["_node"]]
        node.dimension = max(range(len(keys)), key=lambda d: s[f"high{d}"] - s[f"low{d}"])
        search.low, search.high = s[f"low{node.dimension}"], s[f"high{node.dimension}"]
        search.target = s["size"] * (node.leaves // 2) / node.leaves
        search.tolerance = s["size"] * TOLERANCE
    while any(s.low <= s.high for s in searches):

        def of_node(values: list[int]) -> Column:
            return F.get(F.array(*[F.lit(v).cast("long") for v in values]), F.col("_node"))

        slices = (here.withColumns({"_key": F.get(F.array(*keys), of_node([n.dimension for n in level]).cast("int")),
                                    "_low": of_node([s.low for s in searches]),
                                    "_high": of_node([s.high for s in searches]),
                                    "_width": of_node([s.width for s in searches])})
                  .where("_key BETWEEN _low AND _high")
                  .groupBy("_node", F.expr("(_key - _low) div _width").alias("slice"))
                  .agg(F.sum("_size").alias("size")).collect())
        for i, search in enumerate(searches):
            if search.low <= search.high:
                search.narrow([(c["slice"], c["size"]) for c in slices if c["_node"] == i])


def kd_tree(rows: DataFrame, shards: int, keys: list[Column]) -> Node:
    """The tree over ``rows`` (with their bytes in ``_size``) whose leaves are the shards."""
    root = Node(0, shards)
    level = [root] if shards > 1 else []
    while level:
        _split_level(rows, root, level, keys)
        for node in level:
            half = node.leaves // 2
            node.left, node.right = Node(node.first, half), Node(node.first + half, node.leaves - half)
        level = [side for node in level for side in (node.left, node.right) if side.leaves > 1]
    return root


def kd_shards(docs: DataFrame, size: Column, dimensions: dict[str, str], shards: int | None = None,
              target_bytes: int | None = None, id_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` to every row: shards of near equal ``size``, slots from 0.

    ``dimensions`` maps metadata columns to "number" or "category". Give either the number
    of ``shards`` or their ``target_bytes``. Documents that agree in all dimensions are told
    apart by a hash of their id, so a value that a third of all rows share can be cut
    anywhere. Missing metadata counts as one value. The rows and their keys are written once
    and read about ten times, so ``docs`` should be narrow.
    """
    numbers = [c for c, kind in dimensions.items() if kind == "number"]
    stats = docs.agg(F.coalesce(F.sum(size), F.lit(0)).alias("_total"),
                     *[f(F.col(c).cast("double")).alias(f"{n}{c}")
                       for c in numbers for f, n in ((F.min, "low "), (F.max, "high "))]).first()
    if shards is None:
        shards = max(1, -(-stats["_total"] // target_bytes))
    tie = F.shiftrightunsigned(F.xxhash64(F.lit(1), F.col(id_col)), 64 - TIE_BITS)
    keys = [F.shiftleft(_position(F.col(c), kind, stats[f"low {c}"] or 0.0 if kind == "number" else 0.0,
                                  stats[f"high {c}"] or 0.0 if kind == "number" else 0.0), TIE_BITS)
            .bitwiseOR(tie) for c, kind in dimensions.items()]
    names = [f"_key{d}" for d in range(len(keys))]
    keyed = materialize(docs.withColumns({"_size": size, **dict(zip(names, keys))}),
                        run_dir(docs.sparkSession, "shard_keys"))
    keys = [F.col(n) for n in names]
    tree = kd_tree(keyed, shards, keys)
    placed = keyed.withColumn("shard", _leaf(tree, keys, lambda n: n.first).cast("int")).drop("_size", *names)
    numbered, _ = number_rows(placed, ["shard", id_col], "_number", 0)
    starts, start = [], 0
    counts = {r["shard"]: r["count"] for r in numbered.groupBy("shard").count().collect()}
    for shard in range(shards):
        starts.append(start)
        start += counts.get(shard, 0)
    slot = F.col("_number") - F.get(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("shard"))
    return numbered.withColumn("slot", slot).drop("_number")
