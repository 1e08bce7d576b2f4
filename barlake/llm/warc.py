"""Web archives: pages written as WARC records, and archives made seekable.

Spark writes an archive as one compressed stream, which can only be read from
its start.  The normaliser inflates such a stream once, writes every record
as a compressed member of its own, and beside each archive an index of where
the members lie.  Records are then read by seeking.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.tables import stored
from barlake.plans.workspace import fresh_folder

_END = "\r\n\r\n"
_HTTP = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8{_END}"

INDEX = "folder string, archive string, record_id string, offset long, length long"
RECORDS = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a column in base 32, as archives write digests."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(
    pages: DataFrame, date: str, page_id: str = "page_id", url: str = "url", html: str = "html",
    revisit_bytes: int = 0, records_per_archive: int = 5_000,
) -> str:
    """Write one record per page and return the folder of the archives, each a single gzip stream.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes the one
    with the smallest id is a response and the others revisit it.  Null html
    is an empty payload, a null url is left out.  A page without an id has an
    empty one in its record; it is a revisit where another copy has an id.
    Rows that repeat an id and its payload are records of one type.  An empty
    table gives archives without records; other columns are not read.
    """
    rows = pages.select(
        F.col(page_id).cast("string").alias("id"), F.col(page_id).alias("page"), F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(html).cast("string"), F.lit("")).alias("payload"),
    ).select("*", base32_sha1(F.col("payload")).alias("digest"), F.octet_length("payload").alias("bytes"))
    copies = rows.where(F.col("bytes") >= revisit_bytes).groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n"))
    # Stored, so that Spark can split the join where many pages share a payload.
    rows = rows.join(stored(copies.where("n > 1").select("digest", "first"), "payloads"), "digest", "left")
    revisits = F.coalesce(F.col("first") != F.col("page"), F.col("first").isNotNull()) & (F.col("bytes") >= revisit_bytes)

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    block = F.when(revisits, _HTTP).otherwise(F.concat(F.lit(_HTTP), F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("id", F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("X-Payload-Length", F.col("bytes").cast("string")),
        F.when(revisits, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        )).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    folder = fresh_folder(pages.sparkSession, "streams")
    writer = rows.select(F.concat(head, block)).write.option("lineSep", _END).option("maxRecordsPerFile", records_per_archive)
    writer.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(folder)
    return folder


def inflated_records(archive: BinaryIO, chunk: int = 1 << 18) -> Iterator[bytes]:
    """The records of a compressed archive, whether one stream or many, with their closing blank lines."""
    inflate, held, need = zlib.decompressobj(31), bytearray(), 0
    while block := archive.read(chunk):
        while block:
            held += inflate.decompress(block)
            block = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
        while True:
            if not need and (head := held.find(b"\r\n\r\n")) >= 0:
                need = head + 8 + int(_fields(bytes(held[:head]))["content-length"])
            if not need or len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError("an archive ends inside a record")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def normalise(spark: SparkSession, streams: str, level: int = 1) -> DataFrame:
    """Rewrite archives with a gzip member per record and return the index of all members.

    Each new archive has its part of the index beside it (``.idx``: record id,
    offset and length).  Files get their final name only when whole, so a
    repeated task replaces them with the same bytes.
    """
    folder = fresh_folder(spark, "archives")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, found = fs.FileSystem.from_uri(streams)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                own = posixpath.basename(path)
                name = own.split(".")[0] + ".warc.gz"
                part, rows, offset = f"{root}/.{uuid.uuid4().hex}", [], 0
                with (
                    source.open_input_stream(f"{found}/{own}", compression=None) as archive,
                    store.open_output_stream(part, compression=None) as out,
                ):
                    for record in inflated_records(archive):
                        pack = zlib.compressobj(level, zlib.DEFLATED, 31)
                        member = pack.compress(record) + pack.flush()
                        out.write(member)
                        rows.append((folder, name, _fields(record[: record.find(b"\r\n\r\n")])["warc-record-id"], offset, len(member)))
                        offset += len(member)
                with store.open_output_stream(f"{part}-idx", compression=None) as out:
                    out.write("".join(f"{r[2]} {r[3]} {r[4]}\n" for r in rows).encode())
                store.move(f"{part}-idx", f"{root}/{name}.idx")
                store.move(part, f"{root}/{name}")
                columns = zip(*rows) if rows else [[]] * 5
                kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["folder", "archive", "record_id", "offset", "length"]
                )

    found = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    return stored(found.load(f"{streams}/*.gz").select("path").mapInArrow(each, INDEX), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records an index names, each read from its offset and checked against its digest.

    An index without entries gives no records, a repeated entry its record again.

    ``payload`` is the page itself, and null for a revisit, whose length and
    digest are those of the full payload it stands for.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, source = None, None
        for batch in batches:
            rows = []
            for at in batch.to_pylist():
                if (at["folder"], at["archive"]) != path:
                    path = at["folder"], at["archive"]
                    store, root = fs.FileSystem.from_uri(path[0])
                    source = store.open_input_file(f"{root}/{path[1]}")
                source.seek(at["offset"])
                record = zlib.decompress(source.read(at["length"]), 31)
                rows.append(_parsed(record))
            columns = zip(*rows) if rows else [[]] * 6
            kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in RECORDS.split(", ")])

    return index.mapInArrow(each, RECORDS)


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    payload = rest[:-4].partition(b"\r\n\r\n")[2]
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"{fields['warc-record-id']} does not match its digest")
    return (
        fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"),
        int(fields["x-payload-length"]), digest, None if revisit else payload,
    )
