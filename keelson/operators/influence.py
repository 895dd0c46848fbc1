"""Influence in a follower graph: PageRank as a series of ever smaller contributions.

Every member starts with one unit and passes a share of what it gets on to those it follows.
What arrives after 0, 1, 2, ... steps adds up to the members' influence, apart from its
scale. What members pass on who follow nobody goes to all alike, so it only changes the scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import run_dir
from keelson.sources.store import materialize

STEPS = 10  # between two writes


def page_rank(follows: DataFrame, followed: str, follower: str, damping: float = 0.85,
              tolerance: float = 0.0005) -> DataFrame:
    """(member, influence) for every id on either side of ``follows``; the mean influence is 1.

    Rows with a NULL side are ignored, repeated pairs count once, and members may follow
    themselves. Every value lies within the share ``tolerance`` of the exact one. Each round
    of ``STEPS`` steps is written to the shared work folder.
    """
    root = run_dir(follows.sparkSession, "influence")
    pairs = materialize(follows.where(F.col(followed).isNotNull() & F.col(follower).isNotNull())
                        .select(F.col(follower).alias("member"), F.col(followed).alias("to")).distinct(), f"{root}/pairs")
    shares = pairs.groupBy("member").agg((damping / F.count(F.lit(1))).alias("share"))
    links = materialize(pairs.join(shares, "member"), f"{root}/links")
    members = materialize(links.select("member").union(links.select("to")).distinct(), f"{root}/members")

    def passed(got: DataFrame) -> DataFrame:
        return (links.join(got, "member").groupBy(F.col("to").alias("member"))
                .agg(F.sum(F.col("share") * F.col("got")).alias("got")))

    got = members.withColumn("got", F.lit(1.0))
    for _ in range(STEPS - 1):
        got = members.join(passed(got), "member", "left").select("member", (1 + F.coalesce("got", F.lit(0.0))).alias("got"))
    state, step = materialize(got.withColumn("total", F.col("got")), f"{root}/0"), 0
    while True:
        step += 1
        new = state.select("member", "got")
        for _ in range(STEPS):
            new = passed(new)
        now = F.coalesce("new", F.lit(0.0))
        state = materialize(
            state.join(new.withColumnRenamed("got", "new"), "member", "left")
            .select("member", now.alias("got"), (F.col("total") + now).alias("total"), F.try_divide(now, "got").alias("shrunk")),
            f"{root}/{step}")
        # If no member got more than ``shrunk`` times what it got a round before, none ever will again.
        shrunk, largest, rest, mean = state.agg(
            F.max("shrunk"), F.max(F.col("got") / F.col("total")), F.sum("got"), F.avg("total")).first()
        if (mean is None or rest * damping / (1 - damping) <= tolerance
                or shrunk < 1 and largest * shrunk / (1 - shrunk) <= tolerance):
            return state.select("member", (F.col("total") / F.lit(mean)).alias("influence"))
