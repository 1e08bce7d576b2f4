"""Exact deduplication through an extendible-hash index kept on shared files.

A text's 64-bit key picks a slot of the directory, whose slots share a bucket
until the bucket holds too many entries; then the directory doubles and only
that bucket is split.  Every bucket has a folder of its own, and texts are
looked up through the directory, which names the one folder to read.  Copies
are combined by comparing whole texts under their key, so different texts with
one key form a chain of separate entries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.tables import stored
from barlake.plans.workspace import fresh_folder

SPACES = r"[\x20\x09-\x0D]+"

#: Doublings tried around the depth that evenly spread keys would need.
_SPREAD = 4


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space (null: empty)."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _slot(depth: int) -> Column:
    """The first ``depth`` bits of the key."""
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


def directory(entries: DataFrame, bucket_entries: int) -> tuple[DataFrame, int]:
    """Slots of the directory with their bucket and its local depth, and the global depth.

    A slot belongs to the shallowest bucket around it that holds at most
    ``bucket_entries`` entries.  A bucket still overfull at the last depth holds
    more equal keys than that and stays as it is, a long chain.
    """
    even = max(0, math.ceil(math.log2(max(1, entries.count()) / bucket_entries)))
    depth = even + _SPREAD
    slots = entries.groupBy(_slot(depth).alias("slot")).agg(F.count("*").alias("entries"))
    fits = []
    for local in range(max(0, even - _SPREAD), depth):
        bucket = F.shiftright("slot", depth - local)
        load = F.sum("entries").over(Window.partitionBy(bucket))
        fits.append(F.when(load <= bucket_entries, F.struct(F.lit(local).alias("depth"), bucket.alias("prefix"))))
    own = F.struct(F.lit(depth).alias("depth"), F.col("slot").alias("prefix"))
    found = slots.select("slot", F.coalesce(*fits, own).alias("found"))
    return found.select("slot", F.col("found.depth").alias("depth"), F.col("found.prefix").alias("bucket")), depth


@dataclass(frozen=True)
class TextIndex:
    """All distinct texts of a table by bucket, and the directory that leads to them.

    ``entries`` has a folder per bucket (its local ``depth`` and leading bits) and
    one row per text: ``key``, ``chain`` (its place among texts with the same
    key), ``text_sha256``, ``keep_id`` (smallest id) and ``group_size``.
    """

    entries: DataFrame
    slots: DataFrame
    depth: int

    def look_up(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", how: str = "left") -> DataFrame:
        """``doc_id``, ``text_sha256`` and the entry of every document's text (nulls where the index lacks it)."""
        body = normalised(F.col(text))
        probes = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("key"), F.sha2(body, 256).alias("text_sha256"))
        placed = probes.withColumn("slot", _slot(self.depth)).join(self.slots, "slot", how).drop("slot")
        return placed.join(self.entries, ["depth", "bucket", "key", "text_sha256"], how)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_entries: int = 1_000_000) -> TextIndex:
    """Write the index of all distinct texts and return it as stored.

    Spark combines copies in the tasks that read them, so a text that fills a
    third of the table sends one entry per task.
    """
    keyed = docs.select(F.col(doc_id).alias("id"), normalised(F.col(text)).alias("body"))
    texts = stored(
        keyed.groupBy(F.xxhash64("body").alias("key"), "body")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"),
        "texts",
    )
    slots, depth = directory(texts, bucket_entries)
    slots = stored(slots, "directory")
    chain = F.row_number().over(Window.partitionBy("key").orderBy("text_sha256"))
    entries = (
        texts.withColumn("chain", chain)
        .withColumn("slot", _slot(depth))
        .join(slots, "slot")
        .select("key", "chain", "text_sha256", "keep_id", "group_size", "depth", "bucket")
        .repartitionByRange("key")
        .sortWithinPartitions("depth", "bucket", "key", "chain")
    )
    folder = fresh_folder(docs.sparkSession, "text-index")
    entries.write.partitionBy("depth", "bucket").parquet(folder)
    return TextIndex(docs.sparkSession.read.schema(entries.schema).parquet(folder), slots, depth)


def exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_entries: int = 1_000_000
) -> DataFrame:
    """Which document stays of every group of equal texts.

    Texts are equal when identical after each run of ASCII white space became
    one space; null counts as empty.  Returns ``doc_id``, ``keep_id`` (the
    smallest id of the group), ``group_size``, ``kept`` and ``text_sha256`` for
    every row.  Rows that repeat an id and its text are all kept or all
    dropped; a row without an id stays only when no copy has one.  An empty
    table gives an empty result; other columns are not read.
    """
    found = build_index(docs, doc_id, text, bucket_entries).look_up(docs, doc_id, text, how="inner")
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
