"""Write web pages to compressed WARC archives and read them back.

An archive is a file of zstandard frames, one per record, so a reader can start anywhere. A
dictionary trained on the archive's own first pages comes first, in a skippable frame. Pages
that repeat the payload of another become short ``revisit`` records that refer to it.

Spark's text writer puts the frames out, so archives go to any store that Spark can write,
under its commit protocol. The line separator it adds is an empty skippable frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sources.scratch import Scratch

DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = "P*M\x18\0\0\0\0"
DICTIONARY_BYTES = 16_384
SAMPLE_PAGES = 128
SAMPLE_BYTES = 8_192
LEVEL = 3
CREATED = "2024-01-01T00:00:00Z"

_RECORD = (
    "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string,"
    " refers_to long"
)


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response, or a revisit when ``refers_to`` names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_uri(page_id)}",
        f"WARC-Date: {CREATED}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:  # a line break would end the header
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head.append(f"WARC-Refers-To: {_uri(refers_to)}")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple:
    """Fields of a record as in ``read_archives``; raises ``ValueError`` if it breaks the format."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('WARC-Record-ID')} has a wrong version or length")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"])
    kind, named = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or digest(payload) != named):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its payload digest")

    def number(name: str) -> int | None:
        value = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(value) if value else None

    return (
        number("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, payload if kind == "response" else None,
        size, named, number("WARC-Refers-To"),
    )


def frame_end(data: memoryview, start: int) -> int:
    """Where the zstandard frame that starts at ``start`` ends, from its block headers."""
    at = start + zstd.frame_header_size(data[start : start + 18])
    last = False
    while not last:
        header = int.from_bytes(data[at : at + 3], "little")
        last = bool(header & 1)
        at += 3 + (1 if header >> 1 & 3 == 1 else header >> 3)
    return at + 4 * zstd.get_frame_parameters(data[start : start + 18]).has_checksum


def read_archive(data: bytes) -> Iterator[tuple]:
    """Every record of an archive, one frame at a time."""
    view, at, reader = memoryview(data), 0, zstd.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_MAGIC and at == 0 and size:
                reader = zstd.ZstdDecompressor(zstd.ZstdCompressionDict(bytes(view[8 : 8 + size])))
            at += 8 + size
            continue
        end = frame_end(view, at)
        yield read_record(reader.decompress(view[at:end]))
        at = end


def _train(samples: list[bytes]) -> bytes:
    """A dictionary for pages like ``samples``; none if they are too few or too small to learn from."""
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8).as_bytes()
    except zstd.ZstdError:
        return b""


def write_archives(
    pages: DataFrame, path: str, least_bytes: int = 0, key: str = "page_id", url: str = "url", html: str = "html"
) -> None:
    """Write ``pages`` below ``path``, one archive per partition.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest key is
    the response and the others revisit it. Null payloads are empty. Rows that repeat both
    key and payload of a response are responses too. Pages without a key are never referred
    to unless all their copies lack one.
    """
    payload = F.encode(F.coalesce(F.col(html).cast("string"), F.lit("")), "UTF-8")
    light = pages.select(F.col(key).cast("long").alias("id"), F.sha1(payload).alias("sha"), F.length(payload).alias("n"))
    first = light.where(F.col("n") >= least_bytes).groupBy("sha").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("c"))
    revisits = (
        light.join(first.where("c > 1 AND first IS NOT NULL"), "sha")
        .where("id IS NULL OR id > first")
        .where(F.col("n") >= least_bytes)
        .select("id", "sha", "first")
        .distinct()
    )
    records = pages.select(
        F.col(key).cast("long").alias("id"), F.col(url).cast("string").alias("url"), payload.alias("payload"),
        F.sha1(payload).alias("sha"),
    ).alias("p")
    same = F.col("p.id").eqNullSafe(F.col("r.id")) & (F.col("p.sha") == F.col("r.sha"))
    joined = records.join(revisits.alias("r"), same, "left").select("p.id", "p.url", "p.payload", "r.first")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            payloads = batch.column(2).to_pylist()
            frames = []
            if writer is None:
                words = _train([p[:SAMPLE_BYTES] for p in payloads[:SAMPLE_PAGES] if p])
                frames.append(struct.pack("<II", DICTIONARY_MAGIC, len(words)) + words)
                known = zstd.ZstdCompressionDict(words) if words else None
                writer = zstd.ZstdCompressor(level=LEVEL, dict_data=known, write_checksum=True)
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), payloads, batch.column(3).to_pylist(), strict=True)
            frames += [writer.compress(write_record(*row)) for row in rows]
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    framed = joined.mapInArrow(compress, "frame binary")
    framed.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``: ids, URL, type, payload (null for revisits), its size and digest.

    An archive is read by one task, which holds it and one record at a time. A damaged
    record fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _RECORD.split(",")]
        types = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for batch in batches:
            for archive in batch.column(0):
                rows: list[tuple] = []
                for record in read_archive(archive.as_py()):
                    rows.append(record)
                    if len(rows) == 256:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, _RECORD)


def warc_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive every row of ``pages``, read the archives back and list their records."""
    path = Scratch(spark, "warc").folder("archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
