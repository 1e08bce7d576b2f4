"""Language identification with Bloom filters that answer for all languages at once.

Every language learned has one bit.  A slot of the filter holds the bits of
all languages that set it, so one lookup per hash function returns the set
of languages whose frequent character sequences include the one asked for.
A text is given to the language that owns most of its sequences, after
taking off what its filter would answer by chance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.llm.tables import slices, stored, utf8

#: Bytes in a sequence, and bytes handled at once.
GRAM = 4
_SLICE = 1 << 18

UNDETERMINED = "und"

#: Letters of ASCII and all bytes of other characters stand for themselves, the rest for a space.
_LETTER = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character sequences of the texts (lower case, end to end) and each text's bounds in them.

    Every text gets a space before and after it, so a single letter already
    has sequences; those without any letter are left out.
    """
    sizes, data = np.diff(bounds), data[bounds[0] : bounds[-1]]
    at = np.arange(len(data)) + np.repeat(2 * np.arange(len(sizes)) + 1, sizes)
    letters = np.full(len(data) + 2 * len(sizes) + GRAM, 32, np.uint8)
    letters[at] = _LETTER[data]
    wide = letters.astype(np.uint32)
    out = wide[: -GRAM + 1].copy()
    for i in range(1, GRAM):
        out |= wide[i : len(out) + i] << np.uint32(8 * i)
    ends = np.concatenate(([0], np.cumsum(sizes + 2)))
    inside = np.ones(len(out), bool)
    for i in range(1, GRAM - 1):  # sequences that would reach into the next text
        inside[ends[1:] - i] = False
    inside[ends[-1] :] = False
    inside &= out != 0x20202020
    return out[inside], np.concatenate(([0], np.cumsum(inside)))[ends]


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filter: ``slots`` holds a set of languages per slot, a row of words for every 64 languages."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @staticmethod
    def _probes(sequences: np.ndarray, slots: int) -> Iterator[np.ndarray]:
        shift = np.uint32(32 - (slots.bit_length() - 1))
        for odd in (0x9E3779B1, 0x85EBCA77):
            yield (sequences * np.uint32(odd) ^ (sequences >> np.uint32(15)) * np.uint32(odd)) >> shift

    @classmethod
    def of(cls, frequent: dict[str, list[int]], slots: int) -> LanguageFilter:
        """The filter of each language's frequent sequences; ``slots`` is a power of two."""
        languages = sorted(frequent)
        kind = next((t for t in (np.uint8, np.uint16, np.uint32) if len(languages) <= 8 * t().itemsize), np.uint64)
        held = np.zeros((-(-len(languages) // 64), slots), kind)
        fill = np.zeros(len(languages))
        for at, language in enumerate(languages):
            word, bit = held[at // 64], at % 64
            for probe in cls._probes(np.array(frequent[language], np.uint32), slots):
                word[probe] |= kind(1 << bit)
            fill[at] = ((word >> kind(bit)) & kind(1)).mean()
        return cls(languages, held, fill**2)

    def shares(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text and language, the share of its sequences the language owns."""
        sequences, ends = grams(data, bounds)
        one, two = self._probes(sequences, self.slots.shape[1])
        kind = self.slots.dtype.type
        total = np.diff(ends)
        out = np.zeros((len(total), len(self.languages)))
        for at in range(len(self.languages)):
            word, bit = divmod(at, 64)
            if not bit:
                owners = self.slots[word][one] & self.slots[word][two]
            found = np.concatenate(([0], np.cumsum((owners >> kind(bit)) & kind(1), dtype=np.int64)))[ends]
            out[:, at] = (np.diff(found) / np.maximum(total, 1) - self.chance[at]) / (1 - self.chance[at])
        return np.maximum(out, 0)


def _lower(text: str) -> Column:
    return F.lower(F.coalesce(F.col(text).cast("string"), F.lit("")))


def learn(
    docs: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = 2_000, frequent: int = 4_000,
    slots: int = 1 << 20,
) -> LanguageFilter:
    """Learn each language's ``frequent`` most frequent sequences from whole texts.

    Reads about ``sample_docs`` different texts of each language, chosen by a
    hash of the text, and each of them once.  Rows without a language are left out.
    """
    known = docs.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), _lower(text).alias("text"))
    texts = known.select("lang", F.xxhash64("text").alias("key")).distinct()
    sizes = stored(texts.groupBy("lang").agg(F.count("*").alias("size")), "languages")
    best: dict[str, list[int]] = {r["lang"]: [] for r in sizes.select("lang").collect()}
    if not best:
        return LanguageFilter.of(best, slots)
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.lit(sample_docs) / F.col("size") * (1 << 20)
    chosen = known.join(F.broadcast(sizes), "lang").where(drawn).select("lang", "text").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            data, bounds = utf8(batch.column(1))
            for row, end in slices(bounds, _SLICE):
                sequences, ends = grams(data, bounds[row : end + 1])
                owner = np.repeat(names[row:end], np.diff(ends))
                for name in set(names[row:end]):
                    value, n = np.unique(sequences[owner == name], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(value), pa.string()), pa.array(value.astype(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"],
                    )

    counted = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    most = counted.withColumn("place", place).where(F.col("place") <= frequent)
    best |= {r["lang"]: r["grams"] for r in most.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()}
    return LanguageFilter.of(best, slots)


def identify(
    docs: DataFrame, languages: LanguageFilter, doc_id: str = "doc_id", text: str = "text", others: Sequence[str] = ()
) -> DataFrame:
    """The language of every whole text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the language's part of all
    shares, 0 to 1) and, if asked for, ``others``, a struct of further columns
    of the row.  A null text or one without a letter is ``und`` with
    score 0; a text none of whose sequences is known gets the first language
    in text order with an even score.  With no language learned every text is
    ``und``.  An empty table gives an empty result; other columns are not read.
    """
    filters = docs.sparkSession.sparkContext.broadcast(languages)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = filters.value
        for batch in batches:
            data, bounds = utf8(batch.column(1))
            readable = batch.column(2).to_numpy(zero_copy_only=False)
            names, scores = [], []
            for row, end in slices(bounds, _SLICE):
                shares = known.shares(data, bounds[row : end + 1]) + 1e-9
                best = shares.argmax(1)
                names += [known.languages[i] for i in best]
                scores.append(shares[np.arange(len(best)), best] / shares.sum(1))
            score = np.where(readable, np.concatenate(scores), 0.0) if scores else np.zeros(0)
            name = [n if ok else UNDETERMINED for n, ok in zip(names, readable)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(name, pa.string()), pa.array(score), *batch.columns[3:]],
                ["doc_id", "lang_pred", "score", "others"][: len(batch.columns)],
            )

    has_letter = F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(languages.languages))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), _lower(text), has_letter, *([F.struct(*others).alias("others")] if others else []))
    if not languages.languages:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), *rows.columns[3:])
    result = StructType.fromDDL("doc_id long, lang_pred string, score double")
    return rows.mapInArrow(each, StructType([*result.fields, *rows.schema.fields[3:]]))
