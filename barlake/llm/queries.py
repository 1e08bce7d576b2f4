"""The operators applied to whole tables below a root, with production parameters."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import (
    centroids,
    embedding_dedup,
    exact_dedup,
    language_id,
    packing,
    periodic_runs,
    pieces,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
    url_filter,
    warc,
)
from barlake.llm.tables import table
from barlake.llm.url_filter import ALLOW, BLOCK, Listed

#: Which sites and languages to take pages from.
SITES = (
    Listed(ALLOW, "com", "/"),
    Listed(BLOCK, "example.com", "/en/"),
    Listed(ALLOW, "www.example.com", "/en/"),
    Listed(BLOCK, "net", "/es/"),
    Listed(BLOCK, "net", "/fr/"),
)


def _fold(doc_id: str, folds: int) -> Column:
    """The fold a document falls in: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of one label at a cosine of 0.93 or more, with their links and component."""
    return embedding_dedup.linked_vectors(table(spark, root, "embeddings"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labels."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    scored = toxicity.score(docs, toxicity.learn(docs, labels.where(_fold("doc_id", 4) != 2)))
    held_out = (_fold("doc_id", 4) == 2).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def copied_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words left of every document without 50-word passages of earlier documents."""
    kept = substring_dedup.remove_copied_passages(table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes left of every document without 400-byte strings that occur again."""
    kept = suffix_dedup.remove_repeats(table(spark, root, "documents"))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose fingerprints differ in three bits or fewer, grouped."""
    return simhash.near_duplicates(table(spark, root, "documents"), shingle=3, distance=3)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from the archives written of all pages."""
    streams = warc.write_pages(table(spark, root, "pages"), date="2027-01-01T00:00:00Z")
    records = warc.read_records(warc.normalise(spark, streams))
    page = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")  # a page without an id: null
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, root, "documents")
    held_out = _fold("doc_id", 3) == 1
    found = language_id.identify(docs, language_id.learn(docs.where(~held_out)))
    return found.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text again."""
    encoded = pieces.encode(table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    again = pieces.decode(encoded.select("doc_id", "ids", F.xxhash64("text").alias("source")))
    restored = (F.xxhash64("text") == F.col("source")).alias("restored")
    return again.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", restored)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in training sequences of at most 2048 tokens."""
    return packing.pack(table(spark, root, "documents"))


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's cluster, with how tight the cluster and the whole clustering are."""
    found = centroids.cluster_vectors(table(spark, root, "embeddings"), size=64, clusters=8, rounds=10, scale=1024, seed="3")
    whole = lambda total: F.expr(f"try_cast({total} as long)").alias(total)  # null where a total exceeds 64 bits
    tight = found.assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("cluster_inertia"))
    sums = {row["cluster"]: row["cluster_inertia"] for row in tight.collect()}  # a row per centroid
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in found.centroids.tolist()]
    clusters = spark.createDataFrame(
        [(number, held, sum(sums.values()), digests[number]) for number, held in sums.items()],
        "cluster int, cluster_inertia decimal(38,0), inertia decimal(38,0), centroid_sha256 string",
    ).select("cluster", whole("cluster_inertia"), whole("inertia"), "centroid_sha256")
    return found.assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether to take each page, by the listed sites and what they teach about the others."""
    return url_filter.judge_urls(table(spark, root, "pages"), SITES)


def described_repetitions(docs: DataFrame) -> DataFrame:
    """Every document's most repetitive run, and digests of all its runs and of its text without repetitions."""
    steadiest = F.aggregate(
        F.col("runs"), F.get("runs", F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return periodic_runs.find_runs(docs).select("*", steadiest.alias("run")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "run.start", "run.length", "run.period",
        F.expr("1000 * run.length div run.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
