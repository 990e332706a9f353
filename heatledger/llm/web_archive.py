"""Pages as WARC records in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A bundle ends with the
seek table of the Zstandard seekable format, and an index maps each record id to its
frame and its place inside that frame, so one record is read by opening one frame.
Bundles are rows of a table, so they live wherever Spark's tables live; the bytes of
``archive`` are a complete ``.warc.zst`` file.

A page whose payload equals that of a page with a smaller id is written as a revisit
record, without the payload.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.llm.shared import saved, with_lookup

#: Bytes of records in a frame, and of frames in a bundle.
FRAME_BYTES, BUNDLE_BYTES = 1 << 18, 1 << 23

#: Payloads shorter than this are always written.
LEAST_SHARED_BYTES = 100

#: Magic numbers of the seekable format: the skippable frame and the seek table's end.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

ENTRY = pa.struct([("record_id", pa.string()), ("frame", pa.int32()), ("start", pa.int64()), ("length", pa.int64())])
BUNDLES = pa.schema([("bundle_id", pa.string()), ("archive", pa.binary()), ("index", pa.list_(ENTRY))])
BUNDLES_SQL = ("bundle_id string, archive binary, "
               "index array<struct<record_id: string, frame: int, start: bigint, length: bigint>>")


def record_id(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def page_id(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("urn:page:")
    return int(number) if number else None


def record(page: int | None, url: str | None, payload: bytes, first: int | None, written_at: str) -> bytes:
    """One WARC record: a response, or a revisit of page ``first`` without the payload."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{record_id(page)}>",
        "WARC-Date": written_at,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first is not None:
        fields |= {"WARC-Refers-To": f"<{record_id(first)}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """A record's fields, the payload length its HTTP head states, and the payload it holds."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


class Bundle:
    """Frames under construction, with the index of their records."""

    def __init__(self):
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.open: list[bytes] = []
        self.held = self.size = 0
        self.index: list[dict] = []

    def add(self, name: str, data: bytes) -> None:
        self.index.append({"record_id": name, "frame": len(self.frames), "start": self.held, "length": len(data)})
        self.open.append(data)
        self.held += len(data)
        if self.held >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            frame = self.compress(b"".join(self.open))
            self.frames.append(frame)
            self.sizes.append((len(frame), self.held))
            self.size += len(frame)
            self.open, self.held = [], 0

    def finish(self) -> bytes:
        """All frames and the footer that lists their sizes."""
        self.close_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        return b"".join([*self.frames, struct.pack("<II", SKIPPABLE, len(table)), table])


def frame_places(archive: bytes) -> list[tuple[int, int]]:
    """Start and end of every frame, from the seek table at the end of ``archive``."""
    count, _, magic = struct.unpack("<IBI", archive[-9:])
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end")
    at, places = 0, []
    for size, _ in struct.iter_unpack("<II", archive[-9 - 8 * count:-9]):
        places.append((at, at + size))
        at += size
    return places


def read_record(archive: bytes, entry: dict) -> bytes:
    """The record an index entry points to; only its frame is decompressed."""
    start, end = frame_places(archive)[entry["frame"]]
    frame = zstandard.ZstdDecompressor().decompress(archive[start:end])
    return frame[entry["start"]:entry["start"] + entry["length"]]


def archived(df: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html",
             written_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every row as a record and return the saved table of bundles.

    NULL payloads are empty.  Of equal payloads of at least 100 bytes the row with
    the smallest id holds the payload; rows that repeat that id hold it too.  Rows
    without an id are written, and refer to a page with an id if one has their payload.
    """
    rows = df.select(F.col(key).cast("long").alias("page"), F.col(url).alias("url"),
                     F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = saved(rows.filter(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
                   .agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("n"))
                   .filter("n > 1 and first is not null").drop("n"), "shared-payloads")
    marked = with_lookup(rows, shared, ["digest"]).select(
        "page", "url", "payload", F.when(~F.col("page").eqNullSafe(F.col("first")), F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, bundle = TaskContext.get().partitionId(), 0, Bundle()

        def finished() -> pa.RecordBatch:
            row = {"bundle_id": f"{task:06d}-{number:06d}", "archive": bundle.finish(), "index": bundle.index}
            return pa.RecordBatch.from_pylist([row], BUNDLES)

        for batch in batches:
            for page, target, text, first in zip(*batch.columns):
                bundle.add(record_id(page.as_py()), record(
                    page.as_py(), target.as_py(), text.as_py().encode(), first.as_py(), written_at))
                if bundle.size >= BUNDLE_BYTES:
                    yield finished()
                    number, bundle = number + 1, Bundle()
        if bundle.index:
            yield finished()

    return saved(marked.mapInArrow(write, BUNDLES_SQL), "web-archive")


def records(bundles: DataFrame) -> DataFrame:
    """Read every record back: id, payload size and digest, type, and what a revisit refers to.

    The digest of a response is that of the payload found, which must equal the one
    its record states; a revisit states the digest of the payload it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for archive, index in zip(batch.column(0), batch.column(1)):
                data, rows, opened, frame = archive.as_py(), [], -1, b""
                places = frame_places(data)
                for entry in index.as_py():
                    if entry["frame"] != opened:
                        opened = entry["frame"]
                        frame = unpack.decompress(data[slice(*places[opened])])
                    fields, size, payload = parsed(frame[entry["start"]:entry["start"] + entry["length"]])
                    stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != stated:
                        raise ValueError(f"damaged record {entry['record_id']}")
                    refers = fields.get("WARC-Refers-To")
                    rows.append((page_id(entry["record_id"]), size, stated, fields["WARC-Type"],
                                 page_id(refers and refers[1:-1])))
                yield pa.RecordBatch.from_arrays([
                    pa.array(column, kind) for column, kind in
                    zip(zip(*rows), [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()])],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return bundles.select("archive", "index").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
