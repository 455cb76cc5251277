"""Web archives: WARC records in Zstandard files with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; every
record after it is one frame of its own, so a reader can start at any record.
A page whose payload occurred before is a revisit record that names the first.

Spark's text writer puts the frames into files. It ends every row with a
separator, for which an empty skippable frame serves; readers pass over it.

Defined results: a missing page has an empty payload; repeated rows give
repeated records; an empty table gives archives without records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

DICTIONARY_MAGIC, SEPARATOR_MAGIC = 0x184D2A5D, 0x184D2A50
SEPARATOR = struct.pack("<II", SEPARATOR_MAGIC, 0)
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def train_dictionary(pages: DataFrame, samples: int = 256, size: int = 64 << 10) -> bytes:
    """A dictionary from ``samples`` pages, drawn by a hash of their id; empty if they are too few."""
    # Ids are drawn first, so that tasks don't each send their own best pages.
    drawn = pages.filter("html <> ''").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(samples)
    texts = pages.join(F.broadcast(drawn.distinct()), "page_id", "left_semi").select(F.substring("html", 1, 64 << 10))
    texts = [(r[0] or "").encode() for r in texts.collect()]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Target-URI: " + (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: list[bytes]) -> dict[str, str]:
    return {k.decode().lower(): v.strip().decode() for k, _, v in (line.partition(b":") for line in lines)}


def parse_record(record: bytes) -> tuple:
    """The fields of ``RECORD_SCHEMA``; raises ValueError if lengths or digest don't hold."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = _headers(lines)
    length = int(fields["content-length"])
    if not version.startswith(b"WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"not a whole WARC record: {head[:200]!r}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_headers(http.split(b"\r\n")[1:])["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    kind = fields["warc-type"]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged payload in {fields['warc-record-id']}")
    page = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None
    return (
        page("warc-record-id"), fields["warc-target-uri"], kind, page("warc-refers-to"), digest, size,
        payload if kind == "response" else None,
    )


def _write(dictionary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page_id, url, html, first = row
                record = record_bytes(page_id, url, (html or "").encode(), None if first == page_id else first)
                frames.append(packer.compress(record))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["value"])
            frames = []

    return run


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as archives into the new folder ``path``."""
    dictionary = train_dictionary(pages)
    hashed = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("sha1"))
    first = hashed.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    rows = hashed.join(first, "sha1").select("page_id", "url", "html", "first_id")
    frames = rows.mapInArrow(_write(dictionary), "value binary")
    frames.select(F.col("value").cast("string")).write.option("lineSep", SEPARATOR.decode()).text(path)


def archive_records(content: bytes) -> Iterator[bytes]:
    """Decode one record for each frame, with the dictionary found on the way."""
    view, at = memoryview(content), 0
    unpacker = zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic in (DICTIONARY_MAGIC, SEPARATOR_MAGIC):
            if magic == DICTIONARY_MAGIC and size:
                shared = zstandard.ZstdCompressionDict(bytes(view[at + 8 : at + 8 + size]))
                unpacker = zstandard.ZstdDecompressor(dict_data=shared)
            at += 8 + size
            continue
        frame = unpacker.decompressobj()
        parts, step = [], 1 << 14
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(view[at : at + step]))
            at += step
        at = min(at, len(view)) - len(frame.unused_data)
        yield b"".join(parts)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for batch in batches:
        for content in batch.column(0):
            rows: list[tuple] = []
            for record in archive_records(content.as_py()):
                rows.append(parse_record(record))
                if len(rows) == 1000:
                    yield packed(rows)
                    rows = []
            if rows:
                yield packed(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in a folder; a revisit has no payload of its own."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read, RECORD_SCHEMA)
