"""Removing lines that many documents repeat, such as menus and disclaimers.

Most lines occur once, and shuffling them to find that out would be a waste.  Two Bloom filters
tell repeated lines apart beforehand: one holds the lines seen once, the other those seen again.
Each task fills its own pair; merged, they hold every line that two documents share.  Only lines
in the second filter are shuffled, as hashes, to count their documents exactly and to choose the
document that keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.llm.common import read_table, sent_if_small, store
from pathlight.plans.workspace import new_run_dir

#: Shorter lines are never removed, nor are lines of fewer documents.
LINE_CHARACTERS, LINE_DOCUMENTS = 40, 5
#: Bits of a filter for each line there can be, and at most: 128 MB a filter.  A corpus that
#: needs more gets fuller filters, so more lines are counted exactly; the result is the same.
BITS_PER_LINE, MOST_BITS = 8, 1 << 30
#: Filters are merged in pieces of so many bytes.
PIECE_BYTES = 1 << 18
#: Lines added to a filter at once.
LINES_AT_ONCE = 1 << 16

SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, characters: int = LINE_CHARACTERS) -> bytes | None:
    """What must be equal for two lines to count as repeats, as a 128-bit hash; None if the line is
    too short.  Case of A-Z and space at the ends don't matter."""
    key = line.strip(SPACE)
    if len(key) < characters or not key.isascii() and len(key.decode("utf-8", "replace")) < characters:
        return None
    return xxhash.xxh3_128_digest(key.lower())


def line_keys(text: bytes | None) -> set[bytes]:
    keys = set(map(line_key, (text or b"").split(b"\n")))
    keys.discard(None)
    return keys


def probes(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each key in a filter; ``keys`` has two 64-bit halves in a row."""
    return keys[:, 0] % np.uint64(bits), keys[:, 1] % np.uint64(bits)


def holds(bloom: np.ndarray, places: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    one, two = ((bloom[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8)) & 1 for p in places)
    return (one & two).astype(bool)


def add(bloom: np.ndarray, places: tuple[np.ndarray, np.ndarray], which: np.ndarray) -> None:
    for p in places:
        p = p[which]
        np.bitwise_or.at(bloom, p >> np.uint64(3), np.left_shift(1, p & np.uint64(7)).astype(np.uint8))


def as_keys(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)


def fill(once: np.ndarray, again: np.ndarray, keys: np.ndarray) -> None:
    """Add keys to the filter of lines seen, and to the other one if they are there already."""
    bits = 8 * len(once)
    different, first, times = np.unique(keys[:, 0], return_index=True, return_counts=True)
    places = probes(keys[first], bits)
    add(again, places, holds(once, places))
    # Keys that share their first half may differ in the second, so all of them are added.
    repeated = np.isin(keys[:, 0], different[times > 1])
    add(again, probes(keys, bits), repeated)
    add(once, probes(keys, bits), np.ones(len(keys), bool))


def repeated_lines_filter(docs: DataFrame) -> bytes:
    """The Bloom filter of all lines that two or more rows of ``docs(text)`` share.

    Its size follows the length of all texts up to ``MOST_BITS``, so it can be sent to every task.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = max(1, min(MOST_BITS, size // LINE_CHARACTERS * BITS_PER_LINE) // (8 * PIECE_BYTES))
    length = pieces * PIECE_BYTES

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again, waiting = np.zeros(length, np.uint8), np.zeros(length, np.uint8), []
        for batch in batches:
            for text in batch.column(0):
                waiting.extend(line_keys(text.as_py()))
                if len(waiting) >= LINES_AT_ONCE:
                    fill(once, again, as_keys(waiting))
                    waiting = []
        if waiting:
            fill(once, again, as_keys(waiting))
        pack = zstandard.ZstdCompressor(level=1).compress
        for piece in range(pieces):
            part = slice(piece * PIECE_BYTES, (piece + 1) * PIECE_BYTES)
            if once[part].any():
                yield pa.record_batch([[piece], [pack(once[part].tobytes())], [pack(again[part].tobytes())]],
                                      names=["piece", "once", "again"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, pack = zstandard.ZstdDecompressor().decompress, zstandard.ZstdCompressor(level=1).compress
        current, once, again = None, None, None
        for batch in batches:
            for piece, more_once, more_again in zip(*batch.columns):
                if piece.as_py() != current:
                    if current is not None:
                        yield pa.record_batch([[current], [pack(again.tobytes())]], names=["piece", "again"])
                    current, once, again = piece.as_py(), np.zeros(PIECE_BYTES, np.uint8), np.zeros(PIECE_BYTES, np.uint8)
                more = np.frombuffer(unpack(more_once.as_py()), np.uint8)
                again |= np.frombuffer(unpack(more_again.as_py()), np.uint8) | (once & more)
                once |= more
        if current is not None:
            yield pa.record_batch([[current], [pack(again.tobytes())]], names=["piece", "again"])

    filters = docs.select(F.col("text").cast("binary")).mapInArrow(seen, "piece long, once binary, again binary")
    merged = (filters.repartition("piece").sortWithinPartitions("piece")
              .mapInArrow(merge, "piece long, again binary"))
    whole = bytearray(length)
    for row in merged.collect():
        at = row.piece * PIECE_BYTES
        whole[at:at + PIECE_BYTES] = zstandard.decompress(bytes(row.again))
    return bytes(whole)


def repeated_lines(docs: DataFrame, run_dir: str, documents: int = LINE_DOCUMENTS) -> DataFrame:
    """``(doc_id, lines)``: the keys of the lines that each document loses.

    Those are the lines that at least ``documents`` documents hold, except in the one with the
    largest ``doc_id``.  Rows that share a ``doc_id`` are one document; rows without one
    neither count nor lose lines.
    """
    bloom = docs.sparkSession.sparkContext.broadcast(repeated_lines_filter(docs))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = np.frombuffer(bloom.value, np.uint8)
        for batch in batches:
            rows, keys = [], []
            for row, text in enumerate(batch.column(1)):
                own = line_keys(text.as_py())
                rows.extend([row] * len(own))
                keys.extend(own)
            found = np.flatnonzero(holds(again, probes(as_keys(keys), 8 * len(again))))
            ids = batch.column(0).take(pa.array(np.array(rows, int)[found]))
            yield pa.record_batch([ids, pa.array([keys[i] for i in found], pa.binary())], names=["doc_id", "line"])

    found = store(docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary"))
                  .mapInArrow(suspects, f"doc_id {kind}, line binary").distinct(), run_dir, "suspects")
    frequent = store(found.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
                     .where(F.col("n") >= documents).select("line", "keeper"), run_dir, "frequent")
    lost = store(found.join(frequent, "line").where(F.col("doc_id") != F.col("keeper"))
                 .groupBy("doc_id").agg(F.collect_list("line").alias("lines")), run_dir, "lost")
    return sent_if_small(lost, lost.agg(F.sum(F.size("lines"))).first()[0] or 0)


def drop_repeated_lines(docs: DataFrame, run_dir: str, documents: int = LINE_DOCUMENTS) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)`` for each row of ``docs(doc_id, text)``, without the
    lines that many documents repeat.  The other lines stay as they are, joined by newlines.  Null
    and empty texts are one empty line."""
    lines = repeated_lines(docs, run_dir, documents)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, lost in zip(batch.column(1), batch.column(2)):
                text, lost = text.as_py() or b"", lost.as_py()
                before.append(text.count(b"\n") + 1)
                kept = None
                if lost:
                    lost = set(lost)
                    kept = [line for line in text.split(b"\n") if line_key(line) not in lost]
                dropped.append(before[-1] - len(kept) if lost else 0)
                texts.append(b"\n".join(kept) if lost else text)
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.binary()), pa.array(before, pa.int64()),
                                   pa.array(dropped, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])

    return (docs.select("doc_id", F.col("text").cast("binary")).join(lines, "doc_id", "left")
            .mapInArrow(rewrite, f"doc_id {kind}, text binary, n_lines long, n_dropped long")
            .withColumn("text", F.col("text").cast("string")))


def run_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated lines from the ``documents`` table and describe what is left of each text."""
    return (drop_repeated_lines(read_table(spark, data_dir, "documents"), new_run_dir(spark, "repeated-lines"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))
