"""Toxicity scores from subword embeddings, learned from labelled documents.

A word is the average of vectors held by itself and its character sequences,
so a misspelling nobody labelled still shares most of its parts with words
that were.  Word vectors are averaged over short passages and go through a
linear softmax; a document scores as its most toxic passage.  Vectors and
softmax are trained together.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm import rolling
from barlake.llm.tables import slices, utf8

#: Lengths in bytes of the character sequences, the spaces around a word included.
GRAMS = (4, 6, 8)
BITS = 18

_PLAIN = np.where(np.isin(np.arange(256), (9, 10, 11, 12, 13)), 32, np.arange(256)).astype(np.uint8)


def _padded(text: str) -> Column:
    return F.concat(F.lit(" "), F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), F.lit(" "))


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int32)


def _word_parts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Words' own buckets, texts' bounds in words, and per length all buckets with each word's range in them."""
    data = _PLAIN[data]
    starts, ends, hashes, inner = rolling.words(data, bounds)
    prefix, parts = rolling.Prefix(rolling.byte_values()[data]), []
    for length in GRAMS:
        if len(data) >= length:
            buckets = _buckets(prefix.grams(length))
            first = np.minimum(starts - 1, len(buckets))
            parts.append((buckets, first, np.maximum(ends + 2 - length, first)))
    return _buckets(hashes), inner, parts


@dataclass(frozen=True)
class ToxicityModel:
    """Each bucket's part in the toxic class's lead over the other, and the lead of an empty text."""

    lead: np.ndarray
    bias: float
    passage: int

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The score of every text, given padded, in lower case and end to end."""
        own, inner, parts = _word_parts(data, bounds)
        total, count = self.lead[own].astype(np.float64), np.ones(len(own))
        for buckets, first, until in parts:
            sums = np.concatenate(([0.0], np.cumsum(self.lead[buckets], dtype=np.float64)))
            total += sums[until] - sums[first]
            count += until - first
        sums = np.concatenate(([0.0], np.cumsum(total / count)))
        lead = np.zeros(len(bounds) - 1)
        for i, (a, b) in enumerate(zip(inner[:-1], inner[1:])):
            if width := min(self.passage, b - a):
                lead[i] = (sums[a + width : b + 1] - sums[a : b + 1 - width]).max() / width
        return 1 / (1 + np.exp(-np.clip(lead + self.bias, -50, 50)))


def _examples(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text its buckets, word by word, and the words' bounds in them."""
    out = []
    for text in texts:
        data = np.frombuffer(text.as_py().encode(), np.uint8)
        own, _, parts = _word_parts(data, np.array([0, len(data)]))
        ids, word = [own], [np.arange(len(own))]
        for buckets, first, until in parts:
            size = until - first
            word.append(np.repeat(word[0], size))
            ids.append(buckets[np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)])
        order = np.argsort(np.concatenate(word), kind="stable")
        sizes = np.bincount(np.concatenate(word), minlength=len(own))
        out.append((np.concatenate(ids)[order], np.concatenate(([0], np.cumsum(sizes)))))
    return out


def train(texts: pa.Array, toxic: np.ndarray, passage: int, size: int = 8, rate: float = 0.3, steps: int = 64_000) -> ToxicityModel:
    """Fit vectors and softmax by gradient steps, each on the passage that now looks most toxic."""
    examples, draw = _examples(texts), np.random.default_rng(0)
    vectors = (draw.random((1 << BITS, size)) - 0.5) / size
    weights, bias = draw.normal(size=(size, 2)) * 0.1, np.array([1.0, -1.0])
    rounds = int(np.clip(steps // max(1, len(examples)), 4, 20))
    for turn in range(rounds):
        pace = rate * (1 - turn / rounds)
        for at in draw.permutation(len(examples)):
            ids, bounds = examples[at]
            words = len(bounds) - 1
            if not words:
                continue
            width, parts = min(passage, words), np.diff(bounds)
            lead = np.concatenate(([0.0], np.cumsum(vectors[ids] @ (weights[:, 1] - weights[:, 0]))))[bounds]
            sums = np.concatenate(([0.0], np.cumsum(np.diff(lead) / parts)))
            first = int((sums[width:] - sums[:-width]).argmax())
            chosen = slice(first, first + width)
            ids = ids[bounds[first] : bounds[first + width]]
            share = np.repeat(1 / (parts[chosen] * width), parts[chosen])
            mean = share @ vectors[ids]
            odds = np.exp(mean @ weights + bias - (mean @ weights + bias).max())
            error = odds / odds.sum() - np.array([1 - toxic[at], toxic[at]])
            np.subtract.at(vectors, ids, (4 * width * pace * share)[:, None] * (weights @ error))
            weights -= pace * np.outer(mean, error)
            bias -= 0.1 * pace * error
    return ToxicityModel((vectors @ (weights[:, 1] - weights[:, 0])).astype(np.float32), float(bias[1] - bias[0]), passage)


def learn(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
    sample_docs: int = 8_000, passage: int = 3,
) -> ToxicityModel:
    """Train on about ``sample_docs`` labelled documents, chosen by a hash of their ids.

    The sample bounds the one task that trains.  Labels that are null or name
    no document are left out; without any label nothing is toxic.
    """
    known = labels.where(F.col(toxic).isNotNull()).select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic"))
    share = min(1.0, sample_docs / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    rows = docs.select(F.col(doc_id).alias("id"), _padded(text).alias("text")).join(F.broadcast(chosen), "id")

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("id").combine_chunks()
        model = train(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), passage)
        np.save(lead := io.BytesIO(), model.lead)
        return pa.table({"lead": pa.array([lead.getvalue()], pa.binary()), "bias": [model.bias]})

    found = rows.groupBy().applyInArrow(fit, "lead binary, bias double").collect()
    if not found:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), -50.0, passage)
    return ToxicityModel(np.load(io.BytesIO(found[0]["lead"])), found[0]["bias"], passage)


def score(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score)`` of every whole text, 0 to 1 and higher for toxic ones.

    Null and empty texts get the score of a text without words.  Rows that
    repeat an id are scored one by one; an empty table gives an empty result;
    other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column(1))
            found = [np.zeros(0)]
            for row, end in slices(bounds, rolling.SLICE):
                own = bounds[row : end + 1]
                found.append(shared.value.scores(data[own[0] : own[-1]], own - own[0]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found))], ["doc_id", "score"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), _padded(text)).mapInArrow(each, "doc_id long, score double")
