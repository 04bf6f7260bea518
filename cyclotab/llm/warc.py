"""Web archives as seekable Zstandard bundles.

A bundle holds WARC records in frames that can be decompressed on their own
and ends with the seek table of the Zstandard seekable format, so one record
is read by decompressing one frame. Bundles are written by Spark's own file
sink: a task that is lost or run twice leaves no half-written archive, and any
store that Spark can write to will do.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclotab.llm.common import new_folder, read_table

# Values of the Zstandard seekable format: a skippable frame's magic number
# and the number that closes the seek table.
SKIPPABLE_FRAME = 0x184D2A5E
SEEK_TABLE_END = b"\xb1\xea\x92\x8f"

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 8 << 20
SMALLEST_REVISIT = 1000

RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, intact boolean, bundle string, frame int, frame_offset long, "
                 "record_bytes long")


def with_revisits(pages: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """Add digest, size and ``refers_to`` to ``pages`` (``page_id``, ``url``, ``html``).

    Among pages with equal payloads of at least ``smallest`` bytes the largest
    ``page_id`` keeps the payload and the others refer to it. Null html counts
    as an empty payload.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).select(
        "*", F.octet_length("html").cast("long").alias("payload_bytes"),
        F.sha1(F.col("html").cast("binary")).alias("payload_digest"))
    keepers = (rows.where(F.col("payload_bytes") >= smallest).groupBy("payload_digest")
               .agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies")).where("copies > 1")
               .drop("copies"))
    return rows.join(keepers, "payload_digest", "left").withColumn(
        "refers_to", F.when(F.col("keeper") != F.col("page_id"), F.col("keeper"))).drop("keeper")


def _record(page_id, url, html: str, size: int, digest: str, refers_to) -> bytes:
    """One WARC record; a revisit carries the digest and length of the payload it leaves out."""
    block = b"" if refers_to is not None else html.encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            f"X-Payload-Length: {size}", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn rows into whole bundles, one output value each. The value lacks the
    seek table's last four bytes, which the file sink appends as its separator."""
    press = zstandard.ZstdCompressor(level=3)
    frames: list[bytes] = []
    table: list[bytes] = []
    waiting: list[bytes] = []
    held = 0

    def close_frame() -> None:
        raw = b"".join(waiting)
        frames.append(press.compress(raw))
        table.append(struct.pack("<II", len(frames[-1]), len(raw)))
        waiting.clear()

    def bundle() -> pa.RecordBatch:
        footer = b"".join(table) + struct.pack("<IB", len(table), 0)
        whole = b"".join([*frames, struct.pack("<II", SKIPPABLE_FRAME, len(footer) + 4), footer])
        frames.clear()
        table.clear()
        raw = pa.array([whole], pa.binary())
        return pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.string(), 1, raw.buffers())], ["value"])

    for batch in batches:
        columns = [batch.column(name) for name in
                   ("page_id", "url", "html", "payload_bytes", "payload_digest", "refers_to")]
        for i in range(batch.num_rows):
            waiting.append(_record(*(c[i].as_py() for c in columns)))
            held += len(waiting[-1])
            if held >= FRAME_BYTES:
                close_frame()
                held = 0
                if sum(map(len, frames)) >= BUNDLE_BYTES:
                    yield bundle()
    if waiting:
        close_frame()
    if frames:
        yield bundle()


def write_bundles(pages: DataFrame, path: str) -> None:
    """Write ``pages`` as bundles below ``path``, one file per bundle. An empty
    table gives an empty folder."""
    (with_revisits(pages).mapInArrow(_pack, "value string")
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", SEEK_TABLE_END.decode("latin-1")).text(path))


def seek_table(bundle: bytes) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from the end of the bundle."""
    if bundle[-4:] != SEEK_TABLE_END:
        raise ValueError("the bundle has no seek table")
    (count,) = struct.unpack_from("<I", bundle, len(bundle) - 9)
    sizes = struct.iter_unpack("<II", bundle[len(bundle) - 9 - 8 * count:len(bundle) - 9])
    frames, start = [], 0
    for packed, _ in sizes:
        frames.append((start, packed))
        start += packed
    return frames


def records_of(raw: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, headers and block of each record of a decompressed frame."""
    at = 0
    while at < len(raw):
        stop = raw.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in raw[at:stop].decode().split("\r\n")[1:])
        end = stop + 4 + int(head["Content-Length"])
        yield at, end + 4 - at, head, raw[stop + 4:end]
        at = end + 4


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.strip().split(" ")[0] for field in RECORD_SCHEMA.split(",")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(),
             pa.string(), pa.int32(), pa.int64(), pa.int64()]
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            data = content.as_py()
            for number, (start, size) in enumerate(seek_table(data)):
                rows = []
                for at, length, head, block in records_of(zstandard.decompress(data[start:start + size])):
                    digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    kind = head["WARC-Type"]
                    rows.append((_page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), kind,
                                 _page(head.get("WARC-Refers-To")), int(head["X-Payload-Length"]), digest,
                                 kind == "revisit" or hashlib.sha1(block).hexdigest() == digest,
                                 path.as_py(), number, at, length))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived record: its headers, whether the payload matches its
    digest, and where it lies (bundle, frame, offset inside the frame)."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return files.mapInArrow(_index, RECORD_SCHEMA)


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            data = batch.column("content")[row].as_py()
            frames, opened, out = seek_table(data), {}, []
            for want in batch.column("wanted")[row].as_py():
                number = want["frame"]
                if number not in opened:
                    start, size = frames[number]
                    opened = {number: zstandard.decompress(data[start:start + size])}
                raw = opened[number][want["frame_offset"]:want["frame_offset"] + want["record_bytes"]]
                _, _, _, block = next(records_of(raw))
                out.append((want["page_id"], block.decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.string()), strict=True)],
                ["page_id", "html"])


def fetch_payloads(spark: SparkSession, path: str, index: DataFrame) -> DataFrame:
    """The payloads (``page_id``, ``html``) of the response records in ``index``,
    usually a filtered :func:`read_index`; only their frames are decompressed."""
    wanted = (index.where("record_type = 'response'")
              .groupBy(F.col("bundle").alias("path"))
              .agg(F.sort_array(F.collect_list(F.struct("frame", "frame_offset", "record_bytes", "page_id")))
                   .alias("wanted")))
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.join(wanted, "path").mapInArrow(_fetch, "page_id long, html string")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every stored web page and return what the archives hold per page."""
    path = new_folder(spark, "warc")
    write_bundles(read_table(spark, data_dir, "pages"), path)
    return read_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "bundle", "frame",
        "frame_offset", "intact")
