"""Removal of long word passages that an earlier document already has.

Documents are joined on anchors, short word sequences that any two copies of
a passage choose alike.  Around a shared anchor the hashes of all windows of
the wanted length are compared, whole runs of them at once where they agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm import repeats, rolling
from barlake.llm.exact_dedup import SPACES
from barlake.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def _words(data: np.ndarray, bounds: np.ndarray) -> repeats.Units:
    starts, ends, hashes, inner = rolling.words(data, bounds)
    return hashes, starts, ends, inner


def _seen_earlier(prefix: rolling.Prefix, starts: np.ndarray, doc: np.ndarray, window: int) -> np.ndarray:
    """Which windows also start in a document with a smaller id."""
    hashes = prefix.stretches(starts, starts + window)
    order = np.lexsort((doc, hashes))
    new = np.concatenate(([True], np.diff(hashes[order].view(np.int64)) != 0))[: len(order)]
    earliest = doc[order][new][np.cumsum(new) - 1]
    out = np.zeros(len(starts), bool)
    out[order] = earliest < doc[order]
    return out


def remove_copied_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 50, gram: int = 12, others: Sequence[str] = ()
) -> DataFrame:
    """Texts without the words covered by a ``words``-word passage that a smaller id also has.

    Words are runs of anything but ASCII white space, compared unchanged;
    passages are judged on the input, not on what is left of it.  Returns
    ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (removed byte ranges;
    null: none) and ``kept`` (the remaining words joined by one space); if
    ``others`` are asked for, also the whole ``text`` and ``others``, a struct of
    further columns of the row.  Null and empty texts have no words.  Rows that repeat an id are judged each by
    its own text and do not count as earlier than each other; a null id counts
    as the largest.  An empty table gives an empty result; other columns are
    not read.
    """
    kind = repeats.Repeats(
        units=_words, window=words, gram=gram, whole="first_id < doc_id",
        compare=lambda prefix, starts, doc: _seen_earlier(prefix, starts, doc, words),
    )
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).cast("long").alias("own_id"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        *([F.struct(*others).alias("others")] if others else []),
    ), "texts")
    more = ["text", "others"] if others else []
    order = F.coalesce("own_id", F.lit(2**63 - 1)).alias("doc_id")
    spans = repeats.repeated_spans(rows.select("row", order, "text"), kind)
    kept = repeats.without_spans(F.col("text"), F.col("spans"), " ").cast("string")
    kept = F.btrim(F.regexp_replace(kept, SPACES, " "))
    count = lambda column: F.regexp_count(column, F.lit(WORD)).cast("long")
    return (
        rows.join(spans.hint("shuffle_hash"), "row", "left")
        .select(F.col("own_id").alias("doc_id"), "spans", count(F.col("text")).alias("n_words"), kept.alias("kept"), *more)
        .select("doc_id", "n_words", (F.col("n_words") - count(F.col("kept"))).alias("n_removed"), "spans", "kept", *more)
    )
