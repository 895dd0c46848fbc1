"""The corpus queries on a small table with nulls and repeated rows: digests and fixed columns redone plainly."""

from __future__ import annotations

import hashlib
import os
import zlib

import pandas as pd
import pytest
from tokenizers import Tokenizer

from keelson.llm import queries


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(odd_dir):
    docs = pd.read_parquet(os.path.join(odd_dir, "documents.parquet"))
    return {doc: text or "" for doc, text in zip(docs.doc_id, docs.text)}


def held_out(doc: int) -> bool:
    return zlib.crc32(str(doc).encode()) % 5 == 0


def test_shards(spark, odd_dir, texts):
    rows = queries.document_shards(spark, odd_dir).toPandas()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows[["doc_id", "size", "text_crc32"]].itertuples(index=False)
            } == {d: (len(t.encode()) + 1, zlib.crc32(t.encode())) for d, t in texts.items()}
    assert set(rows.law) == {"bytes"} and rows.shard.between(0, 15).all() and rows.grown_shard.isna().all()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard").slot)


def test_token_pieces(spark, odd_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = queries.packed_documents(spark, odd_dir).toPandas().sort_values(["doc_id", "piece"])
    for doc, pieces in list(rows.groupby("doc_id"))[::9]:
        ids = [*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 2]
        assert pieces.length.sum() == len(ids)
        for p in pieces.itertuples():
            part = b"".join(i.to_bytes(4, "little") for i in ids[p.start:p.start + p.length])
            assert p.ids_crc32 == zlib.crc32(part)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 1024


def test_near_duplicates(spark, odd_dir, texts):
    rows = queries.near_duplicate_documents(spark, odd_dir).toPandas()
    assert rows.doc_id.nunique() == len(texts) and rows.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    groups = rows.groupby("component_id")
    assert (groups.doc_id.min() == groups.doc_id.min().index).all()
    assert (rows.groupby("fingerprint").component_id.nunique() == 1).all()


def test_personal_data(spark, odd_dir, texts):
    for r in queries.personal_data(spark, odd_dir).collect():
        spans = [s.split(":") for s in r.spans.split(",") if s]
        counts = [r.n_email, r.n_ip, r.n_card, r.n_phone]
        assert sum(counts) <= len(spans) and all(0 <= int(a) < int(b) <= len(texts[r.doc_id]) for _, a, b in spans)
        if sum(counts) == len(spans):
            assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()


def test_scores(spark, odd_dir, texts):
    languages = queries.document_languages(spark, odd_dir).collect()
    toxicity = queries.document_toxicity(spark, odd_dir).collect()
    for rows in (languages, toxicity):
        assert {r.doc_id for r in rows} == set(texts)
        assert all(r.held_out == held_out(r.doc_id) and 0 <= r.score <= 1 for r in rows)
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, texts[r.doc_id]))) for r in languages)
    assert all(r.predicted == (r.score >= 0.5) for r in toxicity)
    quality = queries.document_quality(spark, odd_dir).collect()
    assert {r.doc_id for r in quality} == set(texts) and all(r.keep == (r.quality >= 0.5) for r in quality)
