"""The corpus operators applied to whole tables, one function ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (
    decontamination,
    language,
    line_dedup,
    nearest,
    packing,
    private_data,
    quality,
    sharding,
    simhash,
    toxicity,
)
from keelson.llm.sampling import held_out
from keelson.session import run_dir
from keelson.sources.store import materialize
from keelson.sources.tables import table_path

SHARDS = 16


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of near equal size, close in length, language and source.

    A document's size is its text's UTF-8 bytes plus one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = materialize(
        _table(spark, data_dir, "documents").select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), "n_chars", "lang", "source"),
        run_dir(spark, "document_sizes"))
    placed = sharding.kd_shards(docs, F.col("size"),
                                {"n_chars": "number", "lang": "category", "source": "category"}, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4, radius=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), ranks)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the three-line passages that an earlier document or line has."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, removed_col="removed_lines")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of the labelled documents.

    ``lang_pred`` is the nearest language even where ``accepted`` is false because the text
    is unlike all texts seen in it.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.LanguageModel.fit(docs.where(~held_out()))
    return model.predict(docs).select("doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"),
                                      "score", "accepted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity and offending sentences, learned from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.ToxicityModel.fit(docs, labels.where(~held_out()))
    return model.score(docs).select("doc_id", held_out().alias("held_out"), "score",
                                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality, from its text and from its page metadata."""
    scores = quality.document_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scores.withColumn("keep", F.col("quality") >= 0.5)


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item of which it holds an exact or edited copy."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth embedding, by Euclidean distance."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors, 10)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts and a digest of standard forms, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = private_data.private_spans(docs, private_data.learned_weights(docs))
    standard = F.filter("spans", lambda s: s["standard"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(standard, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(standard), 256).alias("base_sha256"), listed("spans").alias("spans"))
