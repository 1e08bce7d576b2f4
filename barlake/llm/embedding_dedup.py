"""Near-duplicate vectors by cosine, with one cover tree per block of vectors.

The upper nodes of the trees are Spark rows: vectors of a label go to the
nearest of a bounded set of centres, and large nodes are cut into blocks.
Pairs of blocks that their covering radii cannot rule out become tasks, which
walk the trees of both blocks together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm import cover_tree
from barlake.llm.components import components
from barlake.llm.tables import stored


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of equally long vectors, scaled to length one in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(1, keepdims=True))


def _placed(usable: DataFrame, block_rows: int, most_centres: int) -> DataFrame:
    """Each vector with its node: the nearest centre of its label and length, and its distance."""
    sizes = usable.groupBy("label", "size").agg(F.count("*").alias("rows"))
    large = sizes.where(F.col("rows") > block_rows).orderBy(F.desc("rows"), "label", "size").limit(most_centres // 2).collect()
    total = sum(r["rows"] for r in large)
    wanted = [(r["label"], r["size"], min(-(-r["rows"] // block_rows), max(2, most_centres * r["rows"] // total)) / r["rows"]) for r in large]
    shares = usable.sparkSession.createDataFrame(wanted, "label long, size long, share double")
    # Centres of all labels come from one pass: every id draws a number from 0 to 1 that is the same in every run.
    drawn = F.shiftrightunsigned(F.xxhash64("vec_id"), 11) / float(2**53)
    found = usable.join(F.broadcast(shares), ["label", "size"]).where(drawn < F.col("share")).orderBy("vec_id")
    centres: dict[tuple[int, int], list] = {}
    for row in found.select("label", "size", "vector").collect():
        centres.setdefault((row["label"], row["size"]), []).append(row["vector"])
    known = usable.sparkSession.sparkContext.broadcast(
        {k: np.array(v) / np.linalg.norm(v, axis=1, keepdims=True) for k, v in centres.items()}
    )

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centre, far = np.zeros(len(batch), np.int64), np.full(len(batch), 2.0)
            label, size = (batch.column(n).to_numpy() for n in ("label", "size"))
            for (one, length), at in known.value.items():
                rows = np.flatnonzero((label == one) & (size == length))
                if len(rows):
                    cosine = _unit(batch.column("vector").take(pa.array(rows))) @ at.T
                    centre[rows] = cosine.argmax(1)
                    far[rows] = cover_tree.distance(cosine.max(1))
            yield batch.append_column("centre", pa.array(centre)).append_column("far", pa.array(far))

    placed = usable.mapInArrow(each, "vec_id long, label long, size long, vector array<double>, centre long, far double")
    placed = stored(placed, "placed-vectors")
    nodes = placed.groupBy("label", "size", "centre").agg(F.count("*").alias("rows"))
    block = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("rows") / block_rows))
    return placed.join(nodes, ["label", "size", "centre"]).withColumn("block", block)


def linked_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    cosine: float = 0.93,
    block_rows: int = 8_192,
    most_centres: int = 1_024,
) -> DataFrame:
    """Links among vectors of one label whose cosine reaches ``cosine``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable) and ``kept`` (whether that is
    the vector itself).  Vectors that are null, empty, zero or hold a null or
    non-finite component link with nothing, nor do vectors without a label or
    of different lengths.  Rows that repeat an id count as one vector, the
    first by label and content.  An empty table gives an empty result; other
    columns are not read.

    A task holds two blocks of about ``block_rows`` vectors.  Labels above
    that are divided around about ``most_centres`` centres in all.
    """
    rows = stored(
        vectors.groupBy(F.col(vec_id).cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col(label).cast("long").alias("label"), F.col(embedding).cast("array<double>").alias("vector"))).alias("first"))
        .select("vec_id", "first.label", "first.vector"),
        "vectors",
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    # Scaled by their largest component, so that squares of very small or large ones stay in range.
    largest = F.array_max(F.transform("vector", F.abs))
    scaled = F.transform("vector", lambda x: x / F.col("largest")).alias("vector")
    usable = usable.withColumn("largest", largest).select("vec_id", "label", F.size("vector").cast("long").alias("size"), scaled)
    placed = _placed(usable, block_rows, most_centres)
    found = stored(_linked(placed, cosine), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    roots = components(found, "vec_id", "other").toDF("vec_id", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return (
        rows.select("vec_id").join(counts, "vec_id", "left").join(roots, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
                component.eqNullSafe(F.col("vec_id")).alias("kept"))
    )


def _linked(placed: DataFrame, cosine: float) -> DataFrame:
    """Per vector and pair of blocks, its number of links and one vector it is connected to."""
    own = ["label", "size", "centre", "block"]
    within = float(cover_tree.distance(np.float64(cosine)))
    first = F.min(F.struct("far", "vec_id", "vector"))
    nodes = placed.groupBy(*own).agg(F.max("far").alias("radius"), first.alias("first"))
    nodes = stored(nodes.select(*own, "radius", F.col("first.far").alias("off"), F.col("first.vector").alias("vector")), "nodes")
    a, b = nodes.alias("a"), nodes.alias("b")
    length = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    dot = F.aggregate(F.zip_with("a.vector", "b.vector", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    apart = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * dot / length(F.col("a.vector")) / length(F.col("b.vector"))))
    # the points nearest to the two centres stand in for them, which widens the bound by their own distances
    reach = F.expr("a.radius + a.off + b.radius + b.off") + within + 1e-9
    ordered = F.expr("a.centre < b.centre or (a.centre = b.centre and a.block <= b.block)")
    pairs = a.join(b, ["label", "size"]).where(ordered & (apart <= reach)).select(
        "label", "size", F.array(*(F.struct(F.col(f"{x}.centre").alias("centre"), F.col(f"{x}.block").alias("block")) for x in "ab")).alias("ends")
    )
    pairs = pairs.withColumn("pair", F.concat_ws("/", "label", "size", "ends.centre", "ends.block"))
    sides = pairs.select("label", "size", "pair", F.explode(F.array_distinct("ends")).alias("end")).select("label", "size", "end.*", "pair")
    tasks = placed.join(sides, own).select("pair", "centre", "block", "vec_id", "vector")

    def walk(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("centre", "ascending"), ("block", "ascending"), ("vec_id", "ascending")]).combine_chunks()
        ids, unit = rows["vec_id"].to_numpy(), _unit(rows["vector"].combine_chunks())
        node = np.stack((rows["centre"].to_numpy(), rows["block"].to_numpy()), 1)
        cut = np.flatnonzero((node[1:] != node[:-1]).any(1)) + 1
        links = cover_tree.Links(unit, cosine)
        trees = [cover_tree.build(unit, part) for part in np.split(np.arange(len(ids)), cut)]
        if len(trees) == 1:
            links.inside(trees[0])
        else:
            links.across(*trees)
        hit = np.flatnonzero(links.count)
        root = links.groups()[hit]
        return pa.table({"vec_id": ids[hit], "n_links": links.count[hit], "other": ids[root]})

    return tasks.groupBy("pair").applyInArrow(walk, "vec_id long, n_links long, other long")
