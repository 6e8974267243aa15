"""WARC archives as seekable Zstandard bundles.

Each task writes its records into bundles: records in independent frames, and a
seek table as a skippable last frame, so that ordinary Zstandard tools read the
whole bundle and this module any single frame. An index maps record ids to a
bundle, a frame and the offset inside the unpacked frame. Equal payloads are
stored once; later records revisit the first.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from streamlens.llm.common import batch_of, read_rows, written
from streamlens.session import new_run_dir

FRAME_BYTES = 1 << 20  # unpacked records a frame gathers before it closes
BUNDLE_BYTES = 256 << 20  # packed bytes after which a task begins the next bundle
READ_BYTES = 64 << 20  # unpacked records a task reads back, on average
MIN_SHARED = 100  # smaller payloads are always stored
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = pa.schema({"page_id": pa.int64(), "bundle": pa.string(), "frame": pa.int64(), "at": pa.int64(), "size": pa.int64()})
CONTENTS = pa.schema({"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
                      "record_type": pa.string(), "refers_to": pa.int64()})


def header_text(value) -> str:
    """A header value on one line: control characters are percent-encoded."""
    return "".join(c if c.isprintable() else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace")) for c in str(value))


def record(page_id, url, payload: bytes | None, digest: str, size: int, refers_to) -> bytes:
    """One WARC record: a response with its payload, or a revisit without."""
    kind = "response" if refers_to is None else "revisit"
    block = HTTP + (payload or b"") if refers_to is None else HTTP
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Target-URI": url,
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha256:{digest}", "X-Payload-Length": size,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {header_text(v)}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a record; the payload of a revisit is empty."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    if len(block) != int(fields["Content-Length"]):
        raise ValueError(f"record {fields.get('WARC-Record-ID')} is cut short")
    return fields, block.partition(b"\r\n\r\n")[2]


class BundleWriter:
    """Bundles under ``folder``, a URI that every executor can write."""

    def __init__(self, folder: str):
        self.fs, self.root = pafs.FileSystem.from_uri(folder)
        self.fs.create_dir(self.root)
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.file = None
        self.frame: list[bytes] = []
        self.filled = 0

    def add(self, data: bytes) -> tuple[str, int, int]:
        """Bundle, frame and offset of the new record."""
        if self.filled and self.filled + len(data) > FRAME_BYTES:
            self.end_frame()
        if self.file is None:
            # The name is new for each attempt, so a repeated task never meets old files.
            self.name, self.sizes, self.packed = f"{uuid.uuid4().hex}.warc.zst", [], 0
            self.file = self.fs.open_output_stream(f"{self.root}/{self.name}", compression=None)
        at = self.filled
        self.frame.append(data)
        self.filled += len(data)
        return self.name, len(self.sizes), at

    def end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.frame))
        self.file.write(packed)
        self.sizes.append((len(packed), self.filled))
        self.packed += len(packed)
        self.frame, self.filled = [], 0
        if self.packed >= BUNDLE_BYTES:
            self.close()

    def close(self) -> None:
        if self.frame:
            self.end_frame()
        if self.file is not None:
            table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
            self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
            self.file.close()
            self.file = None


class BundleReader:
    """Single frames of one bundle, found through its seek table."""

    def __init__(self, folder: str, name: str):
        fs, root = pafs.FileSystem.from_uri(folder)
        self.file = fs.open_input_file(f"{root}/{name}")
        end = self.file.size()
        frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        sizes = [*struct.iter_unpack("<II", self.file.read_at(8 * frames, end - 9 - 8 * frames))]
        self.starts = [0]
        for packed, _ in sizes:
            self.starts.append(self.starts[-1] + packed)
        self.sizes = [size for _, size in sizes]

    def frame(self, k: int) -> bytes:
        packed = self.file.read_at(self.starts[k + 1] - self.starts[k], self.starts[k])
        return zstandard.ZstdDecompressor().decompress(packed, max_output_size=self.sizes[k])


def archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id, url, html``); returns the index.

    Of equal payloads of at least ``MIN_SHARED`` bytes the one with the smallest
    id is a response and the others revisit it. Null html is an empty payload;
    null ids are written, but never referred to unless no equal payload has an
    id. Rows that repeat an id and payload are written each. The index is
    written before it is returned, so it names only complete bundles.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = (pages.select("page_id", "url", body.alias("body")).withColumn("digest", F.sha2("body", 256))
             .withColumn("size", F.octet_length("body").cast("long")))
    shared = F.col("size") >= MIN_SHARED
    firsts = (pages.where(shared).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    marked = (pages.join(firsts, "digest", "left")
              .withColumn("refers_to", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")))
              .withColumn("body", F.when(F.col("refers_to").isNull(), F.col("body"))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles = BundleWriter(folder)
        for batch in batches:
            places = []
            for row in range(len(batch)):
                page, url, payload, digest, size, refers = (batch[c][row].as_py() for c in fields)
                data = record(page, url, payload, digest, size, refers)
                places.append((page, *bundles.add(data), len(data)))
            yield batch_of(places, INDEX)
        bundles.close()

    fields = ["page_id", "url", "body", "digest", "size", "refers_to"]
    return written(marked.select(*fields).mapInArrow(write, from_arrow_schema(INDEX)), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read every record that ``index`` names and check its payload.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    Rows are sorted by place, so each frame is unpacked once per task.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = frame = reader = data = None
        for batch in batches:
            found = []
            for place in batch.to_pylist():
                if place["bundle"] != bundle:
                    bundle, frame, reader = place["bundle"], None, BundleReader(folder, place["bundle"])
                if place["frame"] != frame:
                    frame, data = place["frame"], reader.frame(place["frame"])
                fields, payload = parse_record(data[place["at"]:place["at"] + place["size"]])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                size, refers = int(fields["X-Payload-Length"]), fields.get("WARC-Refers-To")
                if refers is None and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                    raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
                page, refers = (None if x in (None, "<urn:page:None>") else int(x[len("<urn:page:"):-1])
                                for x in (fields["WARC-Record-ID"], refers))
                found.append((page, size, digest, fields["WARC-Type"], refers))
            yield batch_of(found, CONTENTS)

    total = index.agg(F.sum("size")).first()[0] or 0
    places = index.repartitionByRange(1 + total // READ_BYTES, "bundle", "frame").sortWithinPartitions("bundle", "frame", "at")
    return places.mapInArrow(read, from_arrow_schema(CONTENTS))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages in a new folder and read them back."""
    folder = f"{new_run_dir(spark, 'warc')}/bundles"
    index = archive(read_rows(spark, base_dir, "pages", "page_id", "url", "html"), folder)
    return read_records(index, folder)
