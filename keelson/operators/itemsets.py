"""Frequent sets: the groups of items that many baskets hold together, with exact counts.

Each basket is handed on once per item, to that item's group, with only the more common
items beside it. So every set is counted in one group, that of its rarest item. A rare
item's group has few baskets and a common item's baskets have few others left, which makes
most of them equal; equal ones are merged before a task sees them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _grow(found: list[int], items: np.ndarray, held: np.ndarray, least: int, out: list) -> None:
    """Add to ``out`` each frequent set that extends ``found`` by some of ``items``.

    ``held`` has one row of bits per item: the baskets with ``found`` that hold the item too.
    """
    counts = np.bitwise_count(held).sum(axis=1, dtype=np.int64)
    frequent = counts >= least
    items, held, counts = items[frequent], held[frequent], counts[frequent]
    for i, item in enumerate(items):
        out.append((found + [int(item)], int(counts[i])))
        if i + 1 < len(items):
            _grow(out[-1][0], items[i + 1:], held[i + 1:] & held[i], least, out)


def _sets_of_item(baskets: pd.DataFrame, least: int) -> pd.DataFrame:
    """The frequent sets of one item and more common ones, from that item's merged baskets."""
    out: list = []
    if baskets["baskets"].sum() >= least:
        sizes, times = baskets["others"].str.len().to_numpy(), baskets["baskets"].to_numpy()
        items, item = np.unique(np.concatenate(baskets["others"].to_list()), return_inverse=True)
        row = np.repeat(np.arange(len(baskets)), sizes)
        order = np.argsort(item, kind="stable")
        held = []
        for rows in np.split(row[order], np.cumsum(np.bincount(item))[:-1]):
            one = np.zeros(len(baskets), bool)
            one[rows] = True
            held.append(np.packbits(np.repeat(one, times)))
        held = np.stack(held)
        held = np.pad(held, ((0, 0), (0, -held.shape[1] % 8))).view(np.uint64)
        _grow([int(baskets["item"].iloc[0])], items, held, least, out)
    return pd.DataFrame(out, columns=["items", "freq"])


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """(items, freq): each set of two or more items that at least ``least`` baskets hold.

    ``baskets`` has an ``items`` column, arrays of different whole numbers, and other columns
    that together name a basket. It is read twice, so it should be stored.
    """
    keys = [c for c in baskets.columns if c != "items"]
    lines = baskets.where(F.size("items") > 1).select(*keys, F.explode("items").alias("item"))
    common = lines.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    ranked = lines.join(common, "item").groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("n", "item"))).alias("items"))
    places = ranked.select(F.col("items.item").alias("items"), F.posexplode("items.item").alias("at", "item"))
    others = F.slice("items", F.col("at") + 2, F.size("items"))
    merged = (places.where(F.col("at") + 1 < F.size("items")).select("item", others.alias("others"))
              .groupBy("item", "others").agg(F.count(F.lit(1)).alias("baskets")))
    return merged.groupBy("item").applyInPandas(lambda group: _sets_of_item(group, least), "items array<long>, freq long")
