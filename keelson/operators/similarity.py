"""Similarity join of short texts by edit distance, without comparing all pairs.

A text is cut into two more pieces than edits are allowed. An edit damages one piece at most,
so at least two pieces survive whole in every text within the distance, and the edits before
them bound how far they have moved. Texts therefore meet by length and two pieces, and only
those that meet are compared. With two edits that is half of a text. One piece alone is often
a common first name or legal form, and the pairs that share it grow with the square of the texts.
The keys are many times the texts that Spark estimates them by, so they are merged rather
than broadcast.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACE = ("longer", "first", "second", "first_moved", "second_moved")


def _cut(length: Column, pieces: int, number: Column) -> Column:
    """Where a piece begins, from 0; the later pieces of an uneven text are one longer."""
    return F.floor(length * number / pieces).cast("int")


def _places(most: int) -> list[tuple[int, ...]]:
    """Where a text that is so much longer than another may hold its first two undamaged pieces.

    Every piece before or between them took an edit, and only edits before a piece move it.
    """
    last, moves = most + 1, range(-most, most + 1)
    return [(longer, i, j, x, y)
            for longer, (i, j), x, y in product(range(most + 1), combinations(range(last + 1), 2), moves, moves)
            if (i > 0 or x == 0) and (j > i + 1 or y == x) and (j < last or y == longer)
            and max(i, abs(x)) + max(j - i - 1, abs(y - x)) + abs(longer - y) <= most]


def _keys(texts: DataFrame, places: list[tuple[int, ...]], most: int) -> DataFrame:
    """(text, key): a digest of the two pieces at each of ``places`` that lies inside the text.

    A text of at most ``most`` characters may lose them all, so it meets every text of about its length.
    """
    listed = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(PLACE, place)]) for place in places])
    placed = texts.select("text", F.inline(listed)).withColumn("length", F.length("text") - F.col("longer"))
    length, long = F.col("length"), F.col("length") > most

    def begin(piece: str) -> Column:
        return _cut(length, most + 2, F.col(piece))

    def end(piece: str) -> Column:
        return _cut(length, most + 2, F.col(piece) + 1)

    def held(piece: str) -> Column:
        return F.when(long, F.substring("text", begin(piece) + F.col(f"{piece}_moved") + 1, end(piece) - begin(piece)))

    inside = (begin("first") + F.col("first_moved") >= 0) & (end("second") + F.col("second_moved") <= F.length("text"))
    return placed.where((length > 0) & inside & (long | (F.col("second") == 1))).select(
        "text", F.xxhash64("length", "first", "second", held("first"), held("second")).alias("key"))


def similar_pairs(texts: DataFrame, column: str, most: int = 2) -> DataFrame:
    """(a, b, distance): all pairs of distinct texts of ``column`` at most ``most`` edits apart, a < b.

    An edit inserts, deletes or replaces one code point. ``texts`` must hold each text once.
    """
    texts = texts.select(F.col(column).alias("text"))
    own = _keys(texts, [(0, i, j, 0, 0) for i, j in combinations(range(most + 2), 2)], most).withColumnRenamed("text", "a")
    # A text may hold the pieces of others that are as long or up to ``most`` characters shorter.
    other = _keys(texts, _places(most), most).withColumnRenamed("text", "b")
    met = own.hint("merge").join(other, "key").where((F.col("a") != F.col("b")) & ((F.length("b") > F.length("a")) | (F.col("a") < F.col("b"))))
    distance = F.levenshtein("a", "b", most)
    near = met.select("a", "b", distance.alias("distance")).where("distance >= 0").distinct()
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distance")
