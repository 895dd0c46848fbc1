"""The pipeline's stages on odd and empty tables. All texts are made up."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from keelson.session import run_dir


def test_run_over_odd_rows(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, path = docs, f"{run_dir(spark, 'pipeline_test')}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if name != "packing":
            assert docs.dtypes == before.dtypes and 0.5 * before.count() < docs.count() <= before.count()
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, data_root, name, stage):
    data_dir = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert stage(spark, docs.limit(0), data_dir).count() == 0
