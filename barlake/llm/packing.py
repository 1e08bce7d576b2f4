"""Packing tokenised documents into training sequences, best fit decreasing."""

from __future__ import annotations

import base64
import functools
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlake.llm.tables import stored

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _described(ranks: str) -> str:
    """The JSON file beside the rank file ``ranks``."""
    return f"{os.path.splitext(ranks)[0]}.json"


@functools.cache
def tokenizer(ranks: str) -> tiktoken.Encoding:
    """The byte-level tokenizer whose ranks lie in the file ``ranks``, with the special tokens of the JSON file beside it."""
    with open(_described(ranks), encoding="utf-8") as described:
        special = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    merges = {token: rank for token, rank in merges.items() if rank not in special.values()}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=special)


@functools.cache
def patient_tokenizer(ranks: str) -> Tokenizer:
    """The same tokenizer from the JSON file: slower, but with no limit to a run of white space."""
    return Tokenizer.from_file(_described(ranks))


def token_ids(text: str, ranks: str) -> np.ndarray:
    """The ids of a whole text."""
    try:
        return tokenizer(ranks).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a million white-space characters in a row exhaust its pattern search
        return np.array(patient_tokenizer(ranks).encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, doc_id: str, text: str, ranks: str, window: int, end_id: int) -> DataFrame:
    """Every document's ids, its end id included, cut into full windows and a rest."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, body in zip(batch.column(0), batch.column(1)):
                ids = np.append(token_ids(body.as_py() or "", ranks), end_id).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((key.as_py(), start, len(piece), zlib.crc32(piece), len(ids)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            )

    rows = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    return rows.mapInArrow(each, PIECES)


class OpenWindows:
    """Partly filled windows in a segment tree over their remaining capacity."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.held: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, sequence: int) -> None:
        """Keep an open window with ``room`` tokens left."""
        self.held[room].append(sequence)
        node = self.leaves + room
        while node and not self.any[node]:
            self.any[node] = True
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) of the tightest window that fits ``length``."""
        node = self.leaves + length
        while not self.any[node]:
            while node & 1:  # a right child: the next larger rooms lie beside an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.held[room].pop()
        while node and not self.held[room] and not (node < self.leaves and (self.any[2 * node] or self.any[2 * node + 1])):
            self.any[node] = False
            node >>= 1
        return room, sequence


def best_fit(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """(sequence, offset) of each piece, given longest first."""
    windows, opened, out = OpenWindows(window), 0, []
    for length in lengths:
        room, sequence = windows.take(length) or (window, opened)
        opened += room == window
        out.append((sequence, window - room))
        if room > length:
            windows.add(room - length, sequence)
    return out


def pack(
    docs: DataFrame,
    ranks: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = 2048,
    end_id: int = 1,
    batch_pieces: int = 5_000,
) -> DataFrame:
    """Sequences of at most ``window`` tokens that hold every token of every document once.

    Documents longer than a window are first cut into full windows.  The rest
    is packed best fit decreasing in batches of about ``batch_pieces`` pieces,
    each in its own task.  Returns a row per piece: ``doc_id``, ``start``,
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id``, ``offset`` and
    ``padded_length``, the length to which the sequence is padded: the window,
    or its own length where that is a power of two.  Null texts count as
    empty and hold only their end id; repeated rows and rows without an id are
    packed like any other.  An empty table gives an empty result; other
    columns are not read.
    ``ranks`` is the tokenizer's rank file, by default that of the byte-level
    vocabulary in ``TOKENIZER_DIR``; its JSON file lies beside it under the
    same name.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = stored(token_pieces(docs, doc_id, text, ranks, window, end_id), "pieces")
    batches = max(1, round(pieces.count() / batch_pieces))

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        length, batch = rows.column("length").to_numpy(), rows.column("batch")[0].as_py()
        placed = np.array(best_fit(length.tolist(), window), np.int64).reshape(-1, 2)
        filled = np.bincount(placed[:, 0], length).astype(np.int64)
        padded = np.where(filled & (filled - 1), window, filled)
        rows = rows.drop_columns("batch").append_column("sequence_id", pa.array((batch << 32) + placed[:, 0]))
        return rows.append_column("offset", pa.array(placed[:, 1])).append_column("padded_length", pa.array(padded[placed[:, 0]]))

    batch = F.pmod(F.xxhash64("doc_id", "start"), F.lit(batches)).alias("batch")
    return pieces.select("*", batch).groupBy("batch").applyInArrow(
        place, f"{PIECES}, sequence_id long, offset long, padded_length long"
    )
