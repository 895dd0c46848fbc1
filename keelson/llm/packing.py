"""Packing of tokenized documents into training sequences by best-fit decreasing.

Documents become pieces of at most one sequence's length. Pieces are dealt by hash into
groups of bounded size, each packed in its own task: longest pieces first, each into the
open sequence with the least room that still takes it. A segment tree over the possible
remaining capacities finds that sequence in logarithmic time. With tens of thousands of
pieces in a group, what the groups leave open beside one global packing is a few
sequences each.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.session import run_dir
from keelson.sources.store import materialize

GROUP_PIECES = 50_000  # pieces packed by one task
# How byte-level BPE splits a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}  # declared by the vocabulary beside its ranks


@functools.lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content; one per worker process, kept between its tasks."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=tokens, special_tokens=SPECIAL_TOKENS)


@functools.lru_cache(maxsize=1)
def _patient_encoding(vocabulary: bytes) -> Tokenizer:
    return Tokenizer.from_buffer(vocabulary)


def token_ids(text: str, ranks: bytes, vocabulary: bytes) -> np.ndarray:
    """The text's token ids; ``vocabulary`` states the same tokens as ``ranks`` for the slower tokenizer.

    The faster one gives up on a million white-space characters in a row.
    """
    try:
        return _encoding(ranks).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_patient_encoding(vocabulary).encode(text, add_special_tokens=False).ids)


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = 1024, end_token: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids) of every row of ``docs``.

    A document is its text's token ids followed by ``end_token``; a null text counts as
    empty and is the end token alone. Documents of up to ``capacity`` tokens are one piece.
    Longer ones are cut into pieces of ``capacity`` tokens, the first of which is shorter
    where the length leaves a remainder. ``ids`` holds little-endian unsigned 32-bit ids.

    ``rank_file`` is a byte-level BPE vocabulary in tiktoken's format. The same vocabulary in
    the format of tokenizers lies beside it, under the same name with suffix ``.json``. The
    strings of ``SPECIAL_TOKENS`` are one token each, also inside a text.
    """
    with open(rank_file, "rb") as file, open(os.path.splitext(rank_file)[0] + ".json", "rb") as same:
        ranks, vocabulary = file.read(), same.read()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):  # keeps the ids held at once small
                part, rows = batch.slice(at, 512), []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.append(token_ids(text or "", ranks, vocabulary), end_token).astype("<u4")
                    size = len(ids)
                    starts = [0, *range(size % capacity or capacity, size, capacity)]
                    rows += [(doc, k, a, b - a, ids[a:b].tobytes())
                             for k, (a, b) in enumerate(zip(starts, [*starts[1:], size]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), PIECE_TYPES)], PIECE_NAMES)

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids"]
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each length, longest first, into the fullest bin that still takes it.

    Leaf ``r`` of the tree counts the open bins with ``r`` units left, and each inner node
    the open bins below it. The tightest fit is the next non-empty leaf from the length on:
    climb until a right neighbour holds a bin, then descend to its leftmost leaf.
    """
    width = 1 << capacity.bit_length()
    tree, open_bins = [0] * (2 * width), [[] for _ in range(capacity + 1)]
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0

    def change(room: int, by: int) -> None:
        at = room + width
        while at:
            tree[at] += by
            at >>= 1

    for row in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[row])
        at = length + width
        if not tree[at]:
            while at > 1 and (at & 1 or not tree[at + 1]):
                at >>= 1
            at += at > 1
        if at > 1:
            while at < width:
                at = 2 * at if tree[2 * at] else 2 * at + 1
            room = at - width
            chosen = open_bins[room].pop()
            change(room, -1)
        else:
            room, chosen, made = capacity, made, made + 1
        bins[row], offsets[row] = chosen, capacity - room
        if room > length:
            open_bins[room - length].append(chosen)
            change(room - length, 1)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 1024, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, length, ...).

    Every sequence holds at most ``capacity`` tokens and is filled from offset 0 without
    gaps. The pieces are written once under a number each; only the numbers and lengths are
    packed, and their places joined back.
    """
    numbered = materialize(pieces.withColumn("_number", F.monotonically_increasing_id()),
                           run_dir(pieces.sparkSession, "token_pieces"))
    groups = max(1, -(-numbered.count() // group_pieces))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_number", ignore_index=True)
        bins, offsets = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        return pd.DataFrame({"_number": rows["_number"], "sequence_id": bins * groups + rows["_group"], "offset": offsets})

    places = (numbered.select("_number", "length", F.pmod(F.xxhash64("_number"), F.lit(groups)).alias("_group"))
              .groupBy("_group").applyInPandas(packed, "_number long, sequence_id long, offset long"))
    return numbered.join(places, "_number").drop("_number")
