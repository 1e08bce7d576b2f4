"""Encoding text to SentencePiece ids and back with a streaming Viterbi search.

For every boundary in a text exactly one piece can end its encoding there:
the one that merging would leave beside the piece before it.  The search
keeps that back-pointer for as many boundaries as the longest piece spans.
Once the paths from all of them meet in one boundary nothing later can change
what lies before it, and its ids are written out.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

SPACE = "▁"

_LETTER = "0-9A-Za-zÀ-ɏ"
#: ASCII marks and control characters.
_MARK = r"\x00-\x1F!-/:-@\[-^`{-~"

#: Stretches that no piece reaches across, as spaces only begin pieces; and shorter ones, for
#: vocabularies in which no piece goes on from a Latin letter or digit to a mark.
_STRETCH = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_SHORT_STRETCH = re.compile(
    rf"(?!\Z){SPACE}*[{_MARK}]*(?:[^{_MARK}{SPACE}]*[^{_LETTER}{_MARK}{SPACE}][{_MARK}]+)*[^{_MARK}{SPACE}]*"
)
_ONWARDS = re.compile(f"[{_LETTER}][{_MARK}]")

#: Encoded stretches a worker remembers, which bounds its memory.
_REMEMBERED = 1_000_000


class Pieces:
    """A vocabulary whose ids come from merging, and the search over it."""

    def __init__(self, model: str):
        source = sentencepiece.SentencePieceProcessor(model_file=model)
        every = range(source.get_piece_size())
        self.byte_ids = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        marks = {i for i in every if source.is_control(i) or source.is_unknown(i) or source.is_byte(i)}
        self.ids = {source.id_to_piece(i): i for i in every if i not in marks}
        self.rank = {piece: -source.get_score(i) for piece, i in self.ids.items()}
        self.ending: dict[str, int] = {}  # the longest piece that ends in each character
        for piece in self.ids:
            self.ending[piece[-1]] = max(len(piece), self.ending.get(piece[-1], 1))
        self.longest = max(self.ending.values())
        self.stretches = (_STRETCH if any(map(_ONWARDS.search, self.ids)) else _SHORT_STRETCH).findall
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.bytes = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.bytes |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)} | {source.unk_id(): " ⁇ ".encode()}

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best-ranked neighbours are merged for as long as any can be."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best == np.inf:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _beside(self, left: str, right: str) -> bool:
        """Whether merging leaves the two pieces as they are (``left`` may be empty)."""
        if len(self.pairs) >= _REMEMBERED:
            self.pairs.clear()
        found = self.pairs[left, right] = self.merged(left + right) == [x for x in (left, right) if x]
        return found

    def _ending_at(self, text: str, end: int, back: dict[int, str | bool], done: int) -> str | bool:
        """The piece that ends at a boundary; ``back`` holds those found since ``done``, the last settled one.

        ``False`` if it would begin before ``done``: nothing that follows goes through such a boundary.
        """
        found = back.get(end)
        if found is None:
            found = False
            ids, pairs = self.ids, self.pairs
            for start in range(max(done, end - self.ending.get(text[end - 1], 1)), end):
                piece = text[start:end]
                if piece in ids or end - start == 1:
                    left = back.get(start)
                    if left is None:
                        left = self._ending_at(text, start, back, done)
                    if left is False:
                        continue
                    fits = pairs.get((left, piece))
                    if fits or fits is None and self._beside(left, piece):
                        found = piece
                        break
            back[end] = found
        return found

    def _path(self, text: str, end: int, back: dict[int, str], done: int) -> list[str]:
        """The pieces between ``done`` and a later boundary."""
        path = []
        while end > done:
            path.append(self._ending_at(text, end, back, done))
            end -= len(path[-1])
        path.reverse()
        return path

    def search(self, text: str) -> Iterator[str]:
        """The pieces of a stretch, each given out as soon as it is certain."""
        back, done, window = {0: ""}, 0, 8 * self.longest
        for end in range(window, len(text), window):
            live = set(range(end - self.longest + 1, end + 1))
            while len(live) > 1:
                last = max(live)
                live.remove(last)
                live.add(last - len(self._ending_at(text, last, back, done)))
            meet = live.pop()
            yield from self._path(text, meet, back, done)
            back, done = {meet: back[meet]}, meet
        yield from self._path(text, len(text), back, done)

    def _packed(self, stretch: str) -> bytes:
        found = array("i")
        for piece in self.search(stretch):
            own = self.ids.get(piece)
            if own is None:
                found.extend(self.byte_ids[b] for b in piece.encode())
            else:
                found.append(own)
        return found.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        if not text:
            return np.zeros(0, np.int32)
        out, known = [], self.known
        for stretch in self.stretches(SPACE + text.replace(" ", SPACE)):
            packed = known.get(stretch)
            if packed is None:
                packed = self._packed(stretch)
                if len(stretch) <= 64:
                    if len(known) >= _REMEMBERED:
                        known.clear()
                    known[stretch] = packed
            out.append(packed)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; control ids stand for nothing."""
        table = self.bytes
        return b"".join([table.get(i, b"") for i in ids]).decode("utf-8", "replace").removeprefix(" ")


@functools.cache
def vocabulary(model: str) -> Pieces:
    """The vocabulary in the file ``model``, read once per process."""
    return Pieces(model)


def default_model() -> str:
    """The piece vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _added(rows: DataFrame, source: str, to: str, kind: DataType, convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``rows`` with a column made from another; a column that has its name is replaced."""
    fields = [f for f in rows.schema if f.name != to]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                columns = [part.column(f.name) for f in fields] + [convert(part.column(source))]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields] + [to])

    return rows.mapInArrow(each, StructType([*fields, StructField(to, kind)]))


def encode(docs: DataFrame, model: str | None = None, text: str = "text", to: str = "ids") -> DataFrame:
    """``docs`` with the ids of every whole text, the same ids the vocabulary's own library gives.

    Null and empty texts have no ids.  An empty table gives an empty result;
    all other columns stay as they are.
    """
    model = model or default_model()

    def convert(texts: pa.Array) -> pa.Array:
        ids = [vocabulary(model).encode(x.as_py() or "") for x in texts]
        bounds = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))

    return _added(docs, text, to, ArrayType(IntegerType()), convert)


def decode(encoded: DataFrame, model: str | None = None, ids: str = "ids", to: str = "text") -> DataFrame:
    """``encoded`` with the text of every list of ids (null: an empty text); unknown ids stand for nothing."""
    model = model or default_model()

    def convert(lists: pa.Array) -> pa.Array:
        own = vocabulary(model)
        return pa.array([own.decode(x.values.to_pylist() if x.is_valid else []) for x in lists], pa.string())

    return _added(encoded, ids, to, StringType(), convert)
