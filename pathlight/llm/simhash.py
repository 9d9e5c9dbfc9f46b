"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Each text becomes 64 bits, each bit the majority vote of its shingles' hashes.  Comparing all
fingerprints with all others would grow with the square of the corpus, so they are first
dealt into buckets that lose no link: cut into ``radius + 2`` blocks, two fingerprints that
differ in at most ``radius`` bits agree on two whole blocks.  A bucket's fingerprints are
compared exactly, tile by tile, in order of their bit counts; tiles whose bit counts differ
by more than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.llm.common import read_table, sent_if_small, store, whole_groups
from pathlight.llm.components import connected_components, merge_groups
from pathlight.plans.workspace import new_run_dir

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Rows of a bucket that one task compares with each other; larger buckets are split.
BUCKET_ROWS = 8192
TILE = 256
#: Shingle hashes whose bits are counted at once, which bounds memory for very long texts.
COUNTED_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 when it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[min(shingle_words, len(words)) - 1:] - 1
    first = np.concatenate(([0], ends[:len(last) - 1]))
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), COUNTED_AT_ONCE):
        spans = zip(first[at:at + COUNTED_AT_ONCE].tolist(), last[at:at + COUNTED_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of each row of ``docs(doc_id, text)``; fingerprint as a signed
    64-bit integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(found, "u8").view("i8"))],
                                  names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary"))
            .mapInArrow(compute, f"doc_id {kind}, fingerprint long"))


def link_tiles(cell: np.ndarray, bits: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by cell and bit count: the position of a row of the same group, the
    row's own if it begins one.  Groups join rows of one cell within ``radius`` bits."""
    ones, root, n = np.bitwise_count(bits).astype(np.int16), np.arange(len(bits)), len(bits)
    for a in range(0, n, TILE):
        a_end = min(a + TILE, n)
        for b in range(a, n, TILE):
            if b > a and (cell[b] != cell[a_end - 1] or ones[b] - ones[a_end - 1] > radius):
                break
            near = np.bitwise_count(bits[a:a_end, None] ^ bits[None, b:b + TILE]) <= radius
            near &= cell[a:a_end, None] == cell[None, b:b + TILE]
            left, right = np.nonzero(near)
            merge_groups(root, left + a, right + b)
    return root


def near_duplicates(docs: DataFrame, run_dir: str, shingle_words: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null, empty and blank
    texts have fingerprint zero and link like any other.  Rows that share a ``doc_id`` count as
    one document; those without one stay alone, with a null component, unless their text's
    fingerprint belongs to a group.  Other columns of ``docs`` are not looked at.
    """
    prints = store(fingerprints(docs, shingle_words), run_dir, "fingerprints")
    firsts = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                   run_dir, "distinct")
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(x | y))))
            for i, (x, y) in enumerate(combinations(masks, 2))]
    rows = firsts.where("first is not null").withColumn("bucket", F.explode(F.array(*keys)))
    large = store(rows.groupBy("bucket").agg(F.count("*").alias("n"))
                  .where(F.col("n") > BUCKET_ROWS)
                  .select("bucket", F.ceil(F.col("n") / (BUCKET_ROWS // 2)).alias("parts")),
                  run_dir, "large")
    # A large bucket is cut into parts, and every two parts meet in a cell of their own.
    part = F.pmod(F.xxhash64("fingerprint", "bucket"), F.coalesce("parts", F.lit(1)))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))
    cells = (rows.join(large, "bucket", "left").withColumn("part", part)
             .withColumn("other", other)
             .select(F.xxhash64("bucket", F.least("part", "other"),
                                F.greatest("part", "other")).alias("cell"), "fingerprint", "first")
             .repartition("cell")
             .sortWithinPartitions("cell", F.bit_count("fingerprint")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            root = link_tiles(table.column(0).to_numpy(), table.column(1).to_numpy().view("u8"), radius)
            linked = np.flatnonzero(root != np.arange(len(root)))
            ids = table.column(2)
            yield pa.record_batch([ids.take(pa.array(linked)), ids.take(pa.array(root[linked]))],
                                  names=["a", "b"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    groups = connected_components(cells.mapInArrow(link, f"a {kind}, b {kind}"), run_dir)
    named = (firsts.join(groups, F.col("first") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def without_near_duplicates(docs: DataFrame, run_dir: str) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that of the smallest ``doc_id``.
    Rows without a ``doc_id`` can't be told apart by their group and stay."""
    kept = store(near_duplicates(docs, run_dir).where(F.col("doc_id") == F.col("component_id"))
                 .groupBy("doc_id").agg(F.count("*").alias("rows")).withColumnRenamed("doc_id", "kept"),
                 run_dir, "kept")
    once, repeated = kept.where("rows = 1"), kept.where("rows > 1")
    return (docs.join(sent_if_small(once), docs["doc_id"] == once["kept"], "left_semi")
            .union(docs.join(sent_if_small(repeated), docs["doc_id"] == repeated["kept"], "left_semi")
                   .dropDuplicates(["doc_id"]))
            .union(docs.where(docs["doc_id"].isNull())))


def run_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicate texts of the ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"),
                           new_run_dir(spark, "near-duplicate-documents"))
