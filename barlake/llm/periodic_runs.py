"""Stretches of a text in which the same words come round again and again.

A stretch that repeats its first words four times or more holds each of its
words at least four times.  A word that is rarer than that therefore splits
the text, and may make other words rare in the parts, so the parts are split
again until none changes.  What survives is scanned lag by lag: for lag q only
the words at every q-th place are tried, as a stretch with period q cannot
miss two of them in a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm import rolling
from barlake.llm.tables import slices, utf8

#: (number of the first word, number of words, period)
Run = tuple[int, int, int]

FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def surviving_segments(words: np.ndarray, bounds: np.ndarray, copies: int, shortest: int) -> Iterator[tuple[int, int]]:
    """Parts of the texts between ``bounds`` in which every word occurs ``copies`` times, ``shortest`` words at least."""
    at = np.arange(len(words))
    segment = np.searchsorted(bounds, at, side="right")
    kinds = int(words.max(initial=0)) + 1
    while len(at):
        _, word, seen = np.unique(segment * kinds + words[at], return_inverse=True, return_counts=True)
        common = seen[word] >= copies
        split = np.zeros(int(segment[-1]) + 1, bool)
        split[segment[~common]] = True
        whole = ~split[segment]
        yield from _stretches(at[whole], segment[whole], shortest)
        left = common & ~whole
        parts = np.array(list(_stretches(at[left], segment[left], shortest)), np.int64).reshape(-1, 2)
        size = parts[:, 1] - parts[:, 0]
        segment = np.repeat(np.arange(len(parts)), size)
        at = np.arange(size.sum()) + np.repeat(parts[:, 0] - np.cumsum(size) + size, size)


def _stretches(at: np.ndarray, segment: np.ndarray, shortest: int) -> Iterator[tuple[int, int]]:
    """Unbroken stretches of word numbers within one segment, if long enough."""
    if len(at):
        cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(segment) != 0)) + 1
        first, last = at[np.concatenate(([0], cut))], at[np.concatenate((cut - 1, [len(at) - 1]))]
        long = last - first + 1 >= shortest
        yield from zip(first[long].tolist(), (last[long] + 1).tolist())


def _agreeing(words: np.ndarray, at: int, lag: int) -> int:
    """How many words from ``at`` on equal the one ``lag`` places later."""
    start, step = at, 64
    while at + lag < len(words):
        later = words[at + lag : at + lag + step]
        differ = np.flatnonzero(words[at : at + len(later)] != later)
        if len(differ):
            return at + int(differ[0]) - start
        at, step = at + len(later), 2 * step
    return at - start


def runs_of(words: np.ndarray, copies: int, shortest: int) -> list[Run]:
    """All runs of one segment by start and period: ``copies`` periods and ``shortest`` words long at least."""
    prefix, back = rolling.Prefix(rolling.mix(words.astype(np.uint64) + np.uint64(1))), words[::-1]
    found: list[Run] = []
    for lag in range(1, len(words) // copies + 1):
        tried = np.arange(0, len(words) - 2 * lag + 1, lag)
        tried = tried[prefix.stretches(tried, tried + lag) == prefix.stretches(tried + lag, tried + 2 * lag)]
        if not len(tried):
            continue
        for start, length, period in found:  # a run is found again at each multiple of its period
            if lag % period == 0 and length >= 2 * lag:
                tried = tried[(tried < start) | (tried + 2 * lag > start + length)]
        done = 0
        for at in tried.tolist():
            if at < done:
                continue
            before = _agreeing(back, len(words) - at - lag, lag)
            done = at + _agreeing(words, at, lag)
            length = done - at + before + lag
            if length >= max(shortest, copies * lag):
                found.append((at - before, length, lag))
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_runs(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", copies: int = 4, shortest: int = 6
) -> DataFrame:
    """Every run of repeated words, and the texts with each run cut to its first period.

    Words are runs of anything but ASCII white space.  A run is a longest
    stretch in which every word equals the one a period later, the period
    being the smallest possible; it spans at least ``copies`` periods and
    ``shortest`` words.  Runs may overlap.

    Returns ``doc_id``, ``n_words``, ``runs`` (by start, then period) and
    ``collapsed``: the words that no run contains behind its first period,
    joined by one space.  Null, empty and blank texts have no words and no
    runs.  Every row is handled alone, so repeated rows give repeated results
    and a null id stays null.  An empty table gives an empty result; other
    columns are not read.
    """
    if copies < 3:
        raise ValueError("runs of fewer than three periods can pass between the tried places")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column(1))
            for row, end in slices(bounds, rolling.SLICE):
                texts = [data[a:b].tobytes().split() for a, b in zip(bounds[row:end], bounds[row + 1 : end + 1])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), *_described(texts, copies, shortest)],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(each, FOUND)


def _described(texts: list[list[bytes]], copies: int, shortest: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Word counts, runs and collapsed texts."""
    known: dict[bytes, int] = {}
    numbers, first = count(), np.cumsum([0, *map(len, texts)])
    words = np.fromiter((known.setdefault(word, n) for text in texts for word, n in zip(text, numbers)), np.int64, first[-1])
    runs: list[list[Run]] = [[] for _ in texts]
    for start, end in surviving_segments(words, first, copies, shortest):
        text = int(np.searchsorted(first, start, side="right")) - 1
        runs[text] += [(start - int(first[text]) + at, length, period) for at, length, period in runs_of(words[start:end], copies, shortest)]
    collapsed = []
    for text, found in zip(texts, runs):
        found.sort(key=lambda run: (run[0], run[2]))
        kept = np.ones(len(text), bool)
        for start, length, period in found:
            kept[start + period : start + length] = False
        collapsed.append(b" ".join(compress(text, kept) if found else text))
    struct = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    held = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
    return pa.array(np.diff(first)), pa.array(held, pa.list_(struct)), pa.array(collapsed, pa.binary()).cast(pa.string())
