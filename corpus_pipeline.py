"""From raw documents to packed training sequences, one stored stage after the other.

Run it with ``run(spark, root)`` on a root that holds ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import exact_dedup, language_id, packing, repeats, simhash, substring_dedup, suffix_dedup
from barlake.llm.tables import stored, table


#: Tells rows apart inside a stage, whatever their ids are.
ROW = "row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """Every document with a key of its own, stored so that repeated tasks agree on it."""
    return stored(docs.select(F.monotonically_increasing_id().alias(ROW), F.struct(*docs.columns).alias("document")), "rows")


def _first_of_each(rows: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """The document with the smallest id of every group (``groups`` names each key as ``doc_id``); those without an id come last."""
    doc_id = F.col("document.doc_id")
    order = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), ROW)
    members = rows.select(ROW, order.alias("order")).join(groups.select(F.col("doc_id").alias(ROW), group), ROW)
    first = members.groupBy(group).agg(F.min("order").alias("first")).select(f"first.{ROW}")
    return rows.join(first.hint("shuffle_hash"), ROW, "left_semi").select("document.*")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that can be told, which is filled in where ``lang`` is null.

    Null texts and texts without a letter go.  Where no row names a language
    to learn from, every text with a letter stays.
    """
    languages = language_id.learn(docs)
    if not languages.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, languages, others=docs.columns).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.select("others.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of equal texts, the one with the smallest id."""
    rows = _keyed(docs)
    return _first_of_each(rows, exact_dedup.exact_duplicates(rows, doc_id=ROW, text="document.text"), "keep_id")


def one_version(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group whose fingerprints differ in three bits or fewer."""
    rows = _keyed(docs)
    groups = simhash.near_duplicates(rows, doc_id=ROW, text="document.text", shingle=3, distance=3)
    return _first_of_each(rows, groups, "component_id")


def new_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of 50 words that an earlier row already has, which are often shorter than 400 bytes.

    A document of which nothing is left goes; one that nothing was cut from
    stays as it is.  The rows of a partition stay in order.
    """
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.monotonically_increasing_id().alias(ROW), "text", F.struct(*others).alias("rest"))
    left = substring_dedup.remove_copied_passages(rows, doc_id=ROW, words=50, others=["rest"]).sortWithinPartitions("doc_id")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(repeats.without_spans(F.col("text"), F.col("spans"), " ").cast("string"))
    left = left.where("spans is null or kept != ''").select(text.alias("text"), "others.rest")
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*(own.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns))


def unrepeated_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the strings of 400 bytes that an earlier row already has.

    Cut characters go whole.  A document of which nothing is left goes; one
    that nothing was cut from stays as it is.
    """
    others = [c for c in docs.columns if c != "text"]
    left = suffix_dedup.remove_repeats(docs, length=400, others=others, keep_first=True)
    own = {"text": F.col("kept").cast("string"), "n_chars": F.length(F.col("kept").cast("string")).cast("long")}
    left = left.where(F.col("spans").isNull() | F.col("kept").cast("string").rlike(r"\S"))
    return left.select(*(own.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of at most 2048 tokens that hold every document."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_copy),
    ("near duplicates", one_version),
    ("copied passages", new_passages),
    ("repeated strings", unrepeated_text),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of the documents below ``root``; every stage is stored before the next."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
