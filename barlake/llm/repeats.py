"""Stretches of text that occur more than once, found from shared anchors.

Every window of the wanted length chooses one short gram inside it as its
anchor, by content alone.  Neighbouring windows with the same anchor form a
run, and only runs whose anchor occurs elsewhere are looked at again:

- a run that occurs elsewhere as a whole is decided at once;
- the other runs around an anchor differ somewhere; one copy of each is cut
  out of its text, and their windows are compared one by one.

A window that repeats thus costs nothing but its run, except at the edges of
what repeats.  No step emits pairs, and every count is combined before it is
shuffled, so a passage that a third of all documents share stays spread out.
Counts are stored before they are joined: Spark can then split a join whose key
holds many rows, which it cannot do above an aggregation in the same stage.
What is stored on the way goes as soon as the next table is made from it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm import rolling
from barlake.llm.tables import slices, stored, stored_meanwhile, utf8

RUNS = "row long, doc_id long, gram long, extent long, first long, until long"
SPANS = "row long, first long, until long"

#: Stores a table under a label, as :func:`stored` does.
Keep = Callable[[DataFrame, str], DataFrame]

#: (rows of units, first byte of every unit, end of every unit, bounds of the texts in units)
Units = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat.

    ``units`` turns texts into bytes or words, ``window`` units must match, and
    ``gram`` units make an anchor.  ``whole`` is a condition on a run's ``n`` (its
    occurrences), ``first_id`` (the smallest document with it) and ``doc_id``
    (the run's own) under which all its windows are repeats.  ``compare`` gets windows cut from
    runs, as equal-length arrays of hashes and documents, and marks repeats.
    """

    units: Callable[[np.ndarray, np.ndarray], Units]
    window: int
    gram: int
    whole: str
    compare: Callable[[rolling.Prefix, np.ndarray, np.ndarray], np.ndarray]


def anchored_runs(rows: DataFrame, kind: Repeats, gram: int) -> DataFrame:
    """Runs of windows with their anchor's hash, their own hash, and their bytes' bounds.

    ``rows`` are documents (``row``, ``doc_id``, ``text``), or pieces cut out of them,
    with the byte they begin at as ``first``; runs of pieces come with their bytes.
    """
    cut = "first" in rows.columns

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            data, bounds = utf8(batch.column(2))
            shift = batch.column(3).to_numpy() if cut else np.zeros(len(ids), np.int64)
            for row, end in slices(bounds, rolling.SLICE):
                own = bounds[row : end + 1]
                units, begins, ends, inner = kind.units(data[own[0] : own[-1]], own - own[0])
                for at in range(0, len(units), rolling.SLICE - kind.window + 1):
                    part = units[at : at + rolling.SLICE]
                    prefix = rolling.Prefix(part)
                    starts = rolling.window_starts(np.clip(inner - at, 0, len(part)), kind.window)
                    anchors, anchor, first, last = rolling.runs(prefix, starts, kind.window, gram)
                    if len(anchors):
                        extent = prefix.stretches(first, last + kind.window) ^ rolling.mix((anchor - first).astype(np.uint64))
                        text = np.searchsorted(inner, first + at, side="right") - 1
                        begin, until = begins[first + at] + own[0], ends[last + at + kind.window - 1] + own[0]
                        away = shift[row + text] - own[text]
                        columns = (places[row + text], ids[row + text], anchors.view(np.int64), extent.view(np.int64), begin + away, until + away)
                        found = pa.table([pa.array(c, pa.int64()) for c in columns], ["row", "doc_id", "gram", "extent", "first", "until"])
                        if cut:
                            bodies = [data[a:b].tobytes() for a, b in zip(begin, until)]
                            found = found.append_column("body", pa.array(bodies, pa.binary()))
                        yield from found.to_batches()

    return rows.mapInArrow(each, f"{RUNS}, body binary" if cut else RUNS)


def _cut_windows(batch: pa.Table, kind: Repeats) -> tuple[rolling.Prefix, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of cut-out runs: their prefix hashes, starts, run, and first and last byte in the document."""
    data, bounds = utf8(batch.column("body").combine_chunks())
    own = bounds - bounds[0]
    units, begins, ends, inner = kind.units(data[bounds[0] : bounds[-1]], own)
    starts = rolling.window_starts(inner, kind.window)
    run = np.searchsorted(inner, starts, side="right") - 1
    shift = batch.column("first").to_numpy()[run] - own[run]
    return rolling.Prefix(units), starts, run, begins[starts] + shift, ends[starts + kind.window - 1] + shift


def _joined(row: np.ndarray, first: np.ndarray, until: np.ndarray, run: np.ndarray) -> pa.RecordBatch:
    """Repeated windows of one run that overlap or touch, as one span each."""
    cut = np.flatnonzero((run[1:] != run[:-1]) | (first[1:] > until[:-1])) + 1
    head, tail = np.concatenate(([0], cut)), np.concatenate((cut, [len(run)])) - 1
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (row[head], first[head], until[tail])], ["row", "first", "until"])


def _compared(cuts: DataFrame, kind: Repeats, batch_bytes: int = 1 << 19) -> DataFrame:
    """Repeated spans among runs cut out around the same anchors, each anchor's in one task."""

    def settle(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        prefix, starts, run, first, until = _cut_windows(rows, kind)
        again = np.flatnonzero(kind.compare(prefix, starts, rows.column("doc_id").to_numpy()[run]))
        if len(again):
            yield _joined(rows.column("row").to_numpy()[run[again]], first[again], until[again], run[again])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        held = 0
        for batch in batches:
            part = pa.Table.from_batches([batch])
            grams = part.column("gram").to_numpy()
            at = 0
            for end in [*(np.flatnonzero(grams[1:] != grams[:-1]) + 1), len(grams)]:
                if waiting and held > batch_bytes and grams[at] != waiting[-1].column("gram")[-1].as_py():
                    yield from settle(pa.concat_tables(waiting))
                    waiting, held = [], 0
                group = part.slice(at, end - at)
                waiting.append(group)
                held += group.column("body").nbytes
                at = end
        if held:
            yield from settle(pa.concat_tables(waiting))

    return cuts.repartition("gram").sortWithinPartitions("gram").mapInArrow(each, SPANS)


def _counted(cuts: DataFrame, kind: Repeats, keep: Keep) -> DataFrame:
    """The same for anchors with many different runs: every window is a row and Spark groups equal ones."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            for at in range(0, len(rows), 1000):
                part = rows.slice(at, 1000)
                prefix, starts, run, first, until = _cut_windows(part, kind)
                hashes = prefix.stretches(starts, starts + kind.window).view(np.int64)
                own = [part.column(name).to_numpy()[run] for name in ("row", "doc_id", "gram")]
                columns = (*own, hashes, first, until)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "doc_id", "gram", "extent", "first", "until"])

    windows = keep(cuts.mapInArrow(each, RUNS), "windows")
    seen = windows.groupBy("gram", "extent").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    return windows.join(keep(seen.where("n > 1"), "seen-windows"), ["gram", "extent"]).where(kind.whole).select("row", "first", "until")


def _merged(spans: DataFrame) -> DataFrame:
    """Per row, its spans in order, overlapping and touching ones joined."""
    order = Window.partitionBy("row").orderBy("first", "until")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first") <= before, 0).otherwise(1)
    islands = spans.select("*", opens.alias("opens")).select(
        "*", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("island")
    )
    joined = islands.groupBy("row", "island").agg(F.min("first").alias("first"), F.max("until").alias("until"))
    return joined.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "until"))).alias("spans"))


def _told_apart(found: DataFrame, kind: Repeats, keep: Keep) -> DataFrame:
    """Runs whose anchor occurs again, with what is known of them.

    ``n`` counts the run's occurrences, ``first_id`` is the smallest document
    with it, and ``kinds`` the number of different runs around its anchor.
    ``differs`` marks the copies to compare window by window.
    """
    with stored_meanwhile(found.sparkSession) as briefly:
        with stored_meanwhile(found.sparkSession) as first:
            runs = first(found, "runs")
            twice = first(runs.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "grams")
            shared = briefly(runs.join(twice, "gram", "left_semi"), "shared-runs")
        extents = briefly(
            shared.groupBy("gram", "extent").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id")), "extents"
        )
        around = briefly(extents.groupBy("gram").agg(F.count("*").alias("kinds")), "kinds")
        known = shared.join(extents.join(around, "gram"), ["gram", "extent"])
        known = known.withColumn("differs", F.expr("kinds > 1 and doc_id = first_id"))
        return keep(known.where(F.expr(kind.whole) | F.col("differs")), "known-runs")


def _crowded(cuts: DataFrame, kind: Repeats, crowd: int, keep: Keep) -> DataFrame:
    """Repeated spans around anchors with many different runs.

    The runs are divided by new anchors almost as long as a window, which sets
    apart all that differ near the old one.  Only what is still crowded then
    is compared window by window across all tasks.
    """
    fine = anchored_runs(cuts.select("row", "doc_id", "body", "first"), kind, kind.window - kind.window // 7)
    known = _told_apart(fine, kind, keep)
    differing = known.where("differs").select("row", "doc_id", "gram", "kinds", "first", "body")
    return (
        known.where(kind.whole).select("row", "first", "until")
        .union(_compared(differing.where(F.col("kinds") <= crowd), kind))
        .union(_counted(differing.where(F.col("kinds") > crowd), kind, keep))
    )


def repeated_spans(docs: DataFrame, kind: Repeats, crowd: int = 500) -> DataFrame:
    """``(row, spans)``: the bytes of each text that windows found elsewhere cover.

    ``docs`` is a stored table of ``row`` (a number of its own for every row),
    ``doc_id`` (long, not null, by which documents come earlier or later) and
    ``text``.  At most ``crowd`` different runs around one anchor meet in a task.
    """
    docs = docs.select("row", "doc_id", "text")
    body = F.substring(F.col("text").cast("binary"), (F.col("first") + 1).cast("int"), (F.col("until") - F.col("first")).cast("int"))
    with stored_meanwhile(docs.sparkSession) as keep:
        known = _told_apart(anchored_runs(docs, kind, kind.gram), kind, keep)
        cuts = keep(
            docs.select("row", "text").join(known.where("differs").hint("shuffle_hash"), "row")
            .select("row", "doc_id", "gram", "kinds", "first", body.alias("body")),
            "cut-runs",
        )
        spans = (
            known.where(kind.whole).select("row", "first", "until")
            .union(_compared(cuts.where(F.col("kinds") <= crowd), kind))
            .union(_crowded(cuts.where(F.col("kinds") > crowd), kind, crowd, keep))
        )
        return stored(_merged(spans), "spans")


def whole_characters(text: Column, spans: Column) -> Column:
    """The spans, widened so that they never cut a character in two."""
    data = F.coalesce(text, F.lit("")).cast("binary")
    inner = lambda at: F.hex(F.substring(data, (at + 1).cast("int"), F.lit(1))).between("80", "BF")  # not a character's first byte

    def moved(at: Column, step: int) -> Column:
        return F.when(~inner(at), at).when(~inner(at + step), at + step).when(~inner(at + 2 * step), at + 2 * step).otherwise(at + 3 * step)

    return F.transform(spans, lambda span: F.struct(moved(span["first"], -1).alias("first"), moved(span["until"], 1).alias("until")))


def without_spans(text: Column, spans: Column, between: str = "") -> Column:
    """The bytes of ``text`` outside ``spans`` (null: none), with ``between`` in place of each span."""
    data = F.coalesce(text, F.lit("")).cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), spans["until"])
    ends = F.concat(spans["first"], F.array(F.octet_length(data).cast("long")))
    piece = lambda start, end: F.substring(data, (start + 1).cast("int"), (end - start).cast("int")).cast("string")
    return F.when(spans.isNull(), data).otherwise(F.array_join(F.zip_with(starts, ends, piece), between).cast("binary"))
