"""Web archives in which a repeated payload is stored once.

Pages are first written as they come, one WARC response record each.  Their headers, a few
hundred bytes against whole pages, are then shuffled by payload digest: of equal payloads one
stays the response, and every other record becomes a revisit that refers to it.  A second pass
over the archives writes them anew with fresh headers, leaving repeated payloads out.  Every
record is a gzip member of its own, as web archive tools expect.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.llm.common import new_file, open_address, read_table, store
from pathlight.plans.workspace import new_run_dir

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER_SCHEMA = ("archive string, position long, page_id long, url string, payload_bytes long, "
                 "payload_digest string, record_type string, refers_to long")
GZIP_LEVEL = 2
#: Bytes fetched from an archive at a time.
READ_BYTES = 1 << 20
#: Headers handed to Spark at a time.
HEADER_ROWS = 4096


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, upper case, without a prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_uri(page_id: int | None) -> str:
    """The record id of a page, from which ``page_of`` gets the page back."""
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str | None) -> int | None:
    found = re.search(r"-?\d+", uri or "")
    return int(found[0]) if found else None


def make_record(page_id: int | None, url: str | None, payload: bytes | None, size: int,
                digest: str, refers_to: int | None = None) -> bytes:
    """A compressed WARC record: a response, or a revisit when ``payload`` is None.

    A revisit keeps the HTTP headers, whose length field tells the size of the payload that
    the record it refers to holds.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    block = http.encode() + (payload or b"")
    revisit = payload is None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Date": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Profile": IDENTICAL_PAYLOAD, "WARC-Refers-To": record_uri(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(GZIP_LEVEL, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one at a time."""
    data, parts, unpacker = b"", [], zlib.decompressobj(wbits=31)
    while data or (data := stream.read(READ_BYTES)):
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            parts, unpacker = [], zlib.decompressobj(wbits=31)
    if parts:
        raise ValueError("the archive ends inside a record")


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, the payload's full size, and the payload itself (none in a revisit)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def _headers(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in HEADER_SCHEMA.split(", ")]
    kinds = [pa.string() if c.endswith("string") else pa.int64() for c in HEADER_SCHEMA.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _new_archive(folder: str):
    return new_file(folder, f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz")


def _open_archive(address: str):
    files, path = open_address(address)
    return files.open_input_stream(path, compression=None)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a response record for each row of ``pages(page_id, url, html)`` below ``folder``
    and return the records' headers."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream = _new_archive(folder)
        position = 0
        with stream:
            for batch in batches:
                rows = []
                for page_id, url, html in zip(*batch.columns):
                    page_id, url, payload = page_id.as_py(), url.as_py(), html.as_py() or b""
                    digest = payload_digest(payload)
                    stream.write(make_record(page_id, url, payload, len(payload), digest))
                    rows.append((path, position, page_id, url, len(payload), digest, "response", None))
                    position += 1
                yield _headers(rows)

    return store(pages.select("page_id", "url", F.col("html").cast("binary"))
                 .mapInArrow(write, HEADER_SCHEMA), folder, "headers")


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Decide each record's type from ``headers`` alone: of records with equal payloads of at
    least ``min_bytes`` bytes the largest ``page_id`` is the response and the others refer to
    it; smaller payloads are all responses.

    Records that repeat a ``page_id`` with the same payload are told apart by their place in
    the archives.  Records without a ``page_id`` refer to one that has it.
    """
    place = F.struct("page_id", "archive", "position")
    originals = (headers.where(F.col("payload_bytes") >= min_bytes)
                 .groupBy("payload_digest").agg(F.max(place).alias("original")))
    joined = headers.drop("record_type", "refers_to").join(originals, "payload_digest", "left")
    repeats = F.col("original").isNotNull() & (place != F.col("original"))
    return joined.select(
        "archive", "position", "page_id", "url", "payload_bytes", "payload_digest",
        F.when(repeats, "revisit").otherwise("response").alias("record_type"),
        F.when(repeats, F.col("original.page_id")).alias("refers_to"))


def rewrite_archives(headers: DataFrame, folder: str) -> DataFrame:
    """Write each archive named in ``headers`` anew below ``folder``, with the record types
    that ``headers`` states; returns the new archives as ``(archive)``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream = _new_archive(folder)
        source, records, at = None, None, 0
        with stream:
            for batch in batches:
                for row in batch.to_pylist():
                    if row["archive"] != source:
                        source, at = row["archive"], 0
                        records = members(_open_archive(source))
                    while at <= row["position"]:
                        record, at = next(records), at + 1
                    payload = None if row["record_type"] == "revisit" else parse_record(record)[2]
                    stream.write(make_record(row["page_id"], row["url"], payload, row["payload_bytes"],
                                             row["payload_digest"], row["refers_to"]))
        yield pa.record_batch([[path]], names=["archive"])

    return store(headers.repartition("archive").sortWithinPartitions("archive", "position")
                 .mapInArrow(write, "archive string"), folder, "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The header of every record in ``archives(archive)``.  A response's digest is computed from its payload and must equal its header's."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            rows = []
            for position, record in enumerate(members(_open_archive(path))):
                fields, size, payload = parse_record(record)
                digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                if kind == "response" and (payload_digest(payload) != digest or len(payload) != size):
                    raise ValueError(f"record {position} of {path} is damaged")
                rows.append((path, position, page_of(fields["WARC-Record-ID"]), fields["WARC-Target-URI"],
                             size, digest, kind, page_of(fields.get("WARC-Refers-To"))))
                if len(rows) == HEADER_ROWS:
                    yield _headers(rows)
                    rows = []
            yield _headers(rows)

    return archives.repartitionByRange(max(1, archives.count()), "archive").mapInArrow(read, HEADER_SCHEMA)


def deduplicated_archive(pages: DataFrame, run_dir: str, min_bytes: int = 0) -> DataFrame:
    """Archive ``pages(page_id, url, html)`` below ``run_dir`` with equal payloads stored once,
    and return the archives' headers as read back.

    Null pages count as empty.  An empty table gives archives without records.
    """
    headers = write_archives(pages, f"{run_dir}/as-crawled")
    decided = resolve_revisits(headers, min_bytes)
    return read_archives(rewrite_archives(decided, f"{run_dir}/deduplicated"))


def run_deduplicated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table and list its records."""
    run_dir = new_run_dir(spark, "web-archive")
    return (deduplicated_archive(read_table(spark, data_dir, "pages"), run_dir)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))
