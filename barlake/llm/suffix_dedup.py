"""Removal of byte strings that occur more than once, by refining suffix buckets.

Suffixes start in the bucket of their first bytes.  A bucket is refined by
the buckets its suffixes' later offsets are in, which doubles the length on
which its members agree; the refined buckets are at once used for the next
doubling.  A suffix left alone in its bucket is done.  What still shares a
bucket at the wanted length repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm import repeats, rolling
from barlake.llm.tables import stored


def _bytes(data: np.ndarray, bounds: np.ndarray) -> repeats.Units:
    at = np.arange(len(data) + 1)
    return rolling.byte_values()[data], at[:-1], at[1:], bounds


def refined(prefix: rolling.Prefix, starts: np.ndarray, length: int, first: int = 50) -> np.ndarray:
    """The bucket of each suffix at ``starts`` that shares its first ``length`` bytes with another; -1 for the rest."""
    depth = min(first, length)
    bucket = prefix.grams(depth)
    active = np.arange(len(starts))
    shared = np.full(len(starts), -1)
    while len(active):
        _, inverse, members = np.unique(bucket[starts[active]], return_inverse=True, return_counts=True)
        again = members[inverse] > 1
        active = active[again]
        if depth == length:
            shared[active] = inverse[again]
            break
        step = min(depth, length - depth)
        bucket = rolling.mix(bucket[:-step] * np.uint64(3) + (bucket[step:] ^ np.uint64(depth)))
        depth += step
    return shared


def _seen_before(bucket: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Which suffixes share their bucket with one of an earlier row."""
    earliest = np.full(bucket.max(initial=-1) + 1, np.iinfo(np.int64).max)
    inside = bucket >= 0
    np.minimum.at(earliest, bucket[inside], row[inside])
    out = np.zeros(len(bucket), bool)
    out[inside] = earliest[bucket[inside]] < row[inside]
    return out


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400, gram: int = 48,
    others: Sequence[str] = (), keep_first: bool = False,
) -> DataFrame:
    """Texts without the bytes covered by a ``length``-byte string that starts anywhere else too.

    Texts are taken as UTF-8 bytes; strings never span two documents, may
    overlap, and are judged on the input, so all occurrences go.  With
    ``keep_first`` the first row of the table that holds a string keeps it,
    and characters are removed whole.  Returns ``doc_id``, ``n_bytes``,
    ``spans`` (removed byte ranges ``first`` to ``until``, in order; null:
    none), ``kept`` (the remaining bytes) and, if asked for, ``others``, a
    struct of further columns of the row.  Null counts as empty.  Every row is
    judged by its own text, whatever its id; rows that repeat a document
    repeat its strings.  An empty table gives an empty result; other columns
    are not read.
    """

    def compare(prefix: rolling.Prefix, starts: np.ndarray, row: np.ndarray) -> np.ndarray:
        bucket = refined(prefix, starts, length)
        return _seen_before(bucket, row) if keep_first else bucket >= 0

    kind = repeats.Repeats(
        units=_bytes, window=length, gram=gram, whole="first_id < doc_id" if keep_first else "n > 1", compare=compare
    )
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        *([F.struct(*others).alias("others")] if others else []),
    ), "texts")
    found = repeats.repeated_spans(rows.select("row", F.col("row").alias("doc_id"), "text"), kind)
    spans = repeats.whole_characters(F.col("text"), F.col("spans")) if keep_first else F.col("spans")
    return rows.join(found.hint("shuffle_hash"), "row", "left").withColumn("spans", spans).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        repeats.without_spans(F.col("text"), F.col("spans")).alias("kept"),
        *rows.columns[3:],
    )
