"""Removal of passages that repeat across documents, by overlapping three-line windows.

Every three consecutive lines that are not blank form a window. One or two lines form one as
well if they hold many words, so a long paragraph is found between any neighbours. Windows
are compared over the whole corpus by a 128-bit hash. The first occurrence of a repeated
window, in order of doc_id and position, stays; all lines that a later occurrence covers go.
Each removed line is therefore still present at an earlier place.

All steps are built-in DataFrame functions. Occurrences are reduced to one first place per
window before they are joined back, so a passage that a third of all documents share is
aggregated in parts and its join can be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.session import run_dir
from keelson.sources.store import materialize

_BLANK = r"^\s*$"


def _windows(lines: Column, size: int, passage_words: int) -> Column:
    """Per window: the positions of its lines and two hashes of their text."""
    filled = F.filter(F.transform(lines, lambda line, i: F.struct(
        i.alias("place"), F.regexp_count(line, F.lit(r"\S+")).alias("words"))), lambda line: line["words"] > 0)

    def window(run: Column, length: int) -> Column:
        places = run["place"]
        texts = F.transform(places, lambda i: F.get(lines, i))
        return F.struct(places.alias("places"), F.xxhash64(texts).alias("h1"),
                        F.xxhash64(F.lit(length), F.reverse(texts)).alias("h2"))

    def runs(filled: Column, length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(filled) - (length - 1), F.lit(1)))
        found = F.filter(F.transform(starts, lambda at: F.slice(filled, at, length)), lambda run: F.size(run) == length)
        if length < size:
            found = F.filter(found, lambda run: F.aggregate(run["words"], F.lit(0), lambda a, b: a + b) >= passage_words)
        return F.transform(found, lambda run: window(run, length))

    # A one-element array binds the lines once instead of repeating their expression.
    return F.flatten(F.transform(F.array(filled), lambda filled: F.concat(*[runs(filled, n + 1) for n in range(size)])))


def repeated_lines(docs: DataFrame, size: int = 3, id_col: str = "doc_id", text_col: str = "text",
                   passage_words: int = 50) -> DataFrame:
    """(doc_id, digest, places): the line positions, from 0, that later occurrences of windows cover.

    Only documents with such lines return a row. Rows without doc_id or text take no part.
    Rows repeating a doc_id count as one document if their texts are equal, else as several;
    ``digest``, the text's xxhash64, tells those apart.
    """
    lines = F.split(F.col(text_col), "\n")
    windows = materialize(
        docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
        .select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("digest"), lines.alias("lines"))
        .select("doc_id", "digest", F.explode(_windows(F.col("lines"), size, passage_words)).alias("w"))
        .select("doc_id", "digest", "w.places", "w.h1", "w.h2"), run_dir(docs.sparkSession, "line_windows"))
    place = F.struct("doc_id", "digest", "places")
    first = materialize(
        windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first != last").drop("last"), run_dir(docs.sparkSession, "repeated_windows"))
    later = windows.join(first, ["h1", "h2"]).where(place != F.col("first"))
    return later.groupBy("doc_id", "digest").agg(F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"))


def drop_repeated_lines(docs: DataFrame, size: int = 3, id_col: str = "doc_id", text_col: str = "text",
                        removed_col: str | None = None, passage_words: int = 50) -> DataFrame:
    """``docs`` with the later occurrences of repeated windows cut from the texts.

    A window has ``size`` lines, or fewer that hold at least ``passage_words`` words. Returns
    every row and column. Texts without repeated windows and null and empty texts stay as they
    are; a text of which only blank lines would be left becomes empty. ``removed_col`` names a
    column to add with the number of lines removed.
    """
    found = repeated_lines(docs, size, id_col, text_col, passage_words).select(
        F.col("doc_id").alias("_repeated_id"), F.col("digest").alias("_repeated_digest"), F.col("places").alias("_repeated_places"))
    lines, places = F.split(F.col(text_col), "\n"), F.col("_repeated_places")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains(places, i)), "\n")
    text = (F.when(places.isNull(), F.col(text_col))
            .when(kept.rlike(_BLANK), F.lit("")).otherwise(kept))
    same = (F.col(id_col) == F.col("_repeated_id")) & (F.xxhash64(text_col) == F.col("_repeated_digest"))
    out = docs.join(found, same, "left").withColumn(text_col, text)
    if removed_col:
        out = out.withColumn(removed_col, F.coalesce(F.size(places), F.lit(0)).cast("int"))
    return out.drop("_repeated_id", "_repeated_digest", "_repeated_places")
