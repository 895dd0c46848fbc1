"""Packing: an exact round trip of the tokens and a brute-force best fit. Texts are made up."""

from __future__ import annotations

import functools
import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keelson.llm import packing

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SAME_VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.cache
def plain_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(SAME_VOCABULARY)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["word", " ", "  ", "\n", "it's", " ", "é9", "<|endoftext|>", ",", "\x1c", "\t"]) | st.text()))
def test_ids_equal_those_of_another_library(parts):
    text = "".join(parts)
    with open(RANKS, "rb") as file:
        found = packing._encoding(file.read()).encode_to_numpy(text, allowed_special="all")
    assert found.tolist() == plain_tokenizer().encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", " \n" * 1_000_000 + "<|endoftext|>"])
def test_very_long_white_space_is_tokenized(documents, text):
    pieces = packing.token_pieces(documents([(1, text)]), RANKS, 1 << 22).collect()
    assert np.frombuffer(pieces[0].ids, "<u4").tolist() == [*plain_tokenizer().encode(text, add_special_tokens=False).ids, 2]


@given(st.lists(st.integers(1, 20), max_size=60))
def test_each_length_goes_to_the_tightest_open_bin(lengths):
    bins, offsets = packing.best_fit_decreasing(np.array(lengths, np.int64), 20)
    rooms: list[int] = []
    for row in np.argsort(-np.array(lengths, np.int64), kind="stable"):
        fits = [r for r in rooms if r >= lengths[row]]
        room = min(fits) if fits else 20
        assert offsets[row] == 20 - room
        if fits:
            rooms.remove(room)
        rooms.append(room - lengths[row])
    assert len(set(bins.tolist())) == len(rooms)


def test_sequences_hold_every_document_whole(documents):
    texts = {1: "Some words. " * 900, 2: None, 3: "", 4: "short one", 5: "short one", 6: "a\n b  c " * 50, 7: "x" * 300_000,
             8: "one <|endoftext|> two<|endoftext|>"}
    docs = documents(list(texts.items()))
    pieces = packing.token_pieces(docs, RANKS, 64)
    sequences, found = defaultdict(list), defaultdict(list)
    for r in packing.pack(pieces, 64, group_pieces=100).collect():
        assert r.length * 4 == len(r.ids) and (r.piece == 0 or r.length == 64)
        sequences[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    for doc, text in texts.items():
        ids = [i for _, part in sorted(found[doc]) for i in part]
        assert ids == plain_tokenizer().encode(text or "", add_special_tokens=False).ids + [2]


def test_empty_table(documents):
    pieces = packing.token_pieces(documents([]), RANKS)
    assert packing.pack(pieces).count() == 0
