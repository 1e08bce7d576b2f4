"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints at most three bits apart agree in one of their two halves up to
a single bit.  Every half is therefore indexed once as it is and once for
each bit left out; documents to be linked meet under an equal entry, where
their whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import components
from barlake.llm.tables import stored

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)

#: Entries of one index key up to which all its pairs are compared at once.
_SMALL = 8


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles (no words: zero)."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends)], np.uint64)
    each = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(each[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """``(doc_id, print)`` of every document; the print's 64 bits are held in a signed long."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py() or "", shingle) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(each, "doc_id long, print long")


def _variants(value: Column, width: int, tag: Column) -> Column:
    """Index entries of a ``width``-bit value: itself, and itself without each bit."""
    masks = [0, *(1 << i for i in range(width))]
    return F.array(*(F.xxhash64(tag, F.lit(i), value.bitwiseAND(F.lit(~m))) for i, m in enumerate(masks)))


def _halves(value: Column, width: int) -> list[Column]:
    """The high and the low half of a value of ``width`` bits."""
    low = (1 << width // 2) - 1
    return [F.shiftrightunsigned(value, width // 2).bitwiseAND(F.lit(low)), value.bitwiseAND(F.lit(low))]


def _entries(prints: DataFrame, group_limit: int) -> DataFrame:
    """Index entries ``(key, print)`` under which fingerprints within three bits meet.

    Entries that more than ``group_limit`` fingerprints share are refined by
    the other half, itself cut in two: of two linked fingerprints one quarter
    again differs by a bit at most.  What then still shares an entry agrees
    in all but 18 bits, which bounds a group whatever the corpus holds.
    """
    high, low = _halves(F.col("print"), 64)
    coarse = prints.select(
        "print",
        F.explode(
            F.concat(
                F.transform(_variants(high, 32, F.lit(0)), lambda k: F.struct(k.alias("key"), low.alias("rest"))),
                F.transform(_variants(low, 32, F.lit(1)), lambda k: F.struct(k.alias("key"), high.alias("rest"))),
            )
        ).alias("entry"),
    ).select("print", "entry.key", "entry.rest")
    halves = prints.select(F.explode(F.array(*(F.struct(F.lit(i).alias("side"), h.alias("half")) for i, h in enumerate((high, low))))).alias("x"))
    crowded = halves.groupBy("x.side", "x.half").agg(F.count("*").alias("n")).where(F.col("n") > group_limit // 2)
    if crowded.isEmpty():
        return coarse.select("key", "print")
    crowded = crowded.select(F.explode(_variants(F.col("half"), 32, F.col("side"))).alias("key")).distinct()
    marked = coarse.join(crowded.withColumn("crowded", F.lit(True)), "key", "left")
    quarters = [_variants(q, 16, F.xxhash64("key", F.lit(i))) for i, q in enumerate(_halves(F.col("rest"), 32))]
    keys = F.when(F.col("crowded"), F.concat(*quarters)).otherwise(F.array("key"))
    return marked.select(F.explode(keys).alias("key"), "print")


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= distance  # of a signed number it would count the magnitude's bits


def _spanning(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of a group that links connect at all."""
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            hit = _near(left, at, distance)
            if hit.any():
                found, left = left[hit], left[~hit]
                reached.extend(found)
                yield np.full(len(found), at), found


def _links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside the groups of equal keys (sorted)."""
    start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    size = np.diff(np.concatenate((start, [len(keys)])))
    a, b = [prints[:0]], [prints[:0]]
    small = np.repeat(size <= _SMALL, size)
    for step in range(1, _SMALL):
        same = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        same = same[_near(prints[same], prints[same + step], distance)]
        a.append(prints[same])
        b.append(prints[same + step])
    for at in np.flatnonzero(size > _SMALL):
        for x, y in _spanning(np.unique(prints[start[at] : start[at] + size[at]]), distance):
            a.append(x)
            b.append(y)
    return np.concatenate(a), np.concatenate(b)


def links(prints: DataFrame, distance: int, group_limit: int = 20_000) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints at most ``distance`` bits apart.

    Not every such pair is returned, but enough to connect all that the pairs
    connect: a large group yields one link per fingerprint instead of all pairs.
    """
    if not 0 <= distance <= 3:
        raise ValueError("two halves find fingerprints up to three bits apart")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            prints = np.concatenate((prints, batch.column(1).to_numpy()))
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if done:
                yield pack(*_links(keys[:done], prints[:done], distance))
                keys, prints = keys[done:], prints[done:]
        if len(keys):
            yield pack(*_links(keys, prints, distance))

    def pack(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        pairs = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b)), 1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    entries = _entries(prints, group_limit).repartition("key").sortWithinPartitions("key")
    return entries.mapInArrow(search, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """Groups of documents whose fingerprints are linked directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id reachable.  Texts without words (null, empty) have
    fingerprint zero and link like any other.  Rows that repeat an id stay
    separate rows.  An empty table gives an empty result; other columns are
    not read.
    """
    rows = stored(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    classes = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "classes")
    roots = components(links(classes.select("print"), distance), "a", "b").toDF("print", "root")
    rooted = classes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    prints = rooted.join(named, "root").select("print", "component_id")
    return rows.join(prints, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
