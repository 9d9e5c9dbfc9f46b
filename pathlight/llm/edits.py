"""Fingerprints of texts that stay alike when a text is edited.

A reader walks over a text and notes the character it stands on at every step; whether it then
moves on depends on the step and the character alone.  All texts share these random choices, so
two readers in equal passages fall into step again soon after an edit, and texts a few edits
apart differ in few of their steps.  The walk takes about two steps a character.

A fingerprint samples one bit at some of the steps: at each of the first 64, then at 64 of the
next 64, of the next 128, of the next 256 and so on.  Each such *span* describes as much of the
text as all spans before it, so a short fingerprint serves texts of any length, and the
likeness of two fingerprints estimates the share of steps at which their texts agree.

Looking for texts that are alike begins with *bands*, halves of a text's last complete spans:
only fingerprints that share a band are compared bit by bit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlight.llm.common import read_table, store
from pathlight.plans.workspace import new_run_dir

#: Bits sampled from each span.
SPAN_BITS = 64
#: Complete spans whose halves are a text's bands.
BAND_SPANS = 3
#: Fingerprints this much alike belong to near copies.
LEAST_LIKENESS = 0.8
#: Texts whose walks are taken side by side have about this many characters together.
SIDE_BY_SIDE = 1 << 25
#: Documents of a range of ids, on average.
RANGE_ROWS = 5_000


def _random(numbers: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit values of the given ones, the same on every machine."""
    x = numbers.astype("u8") * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


#: An odd factor for each step; they repeat after 65,536 steps.  The two highest bits of factor
#: times character are the choice to move on and the bit to sample.
FACTORS = list((_random(np.arange(1 << 16)) >> np.uint64(32)).astype("u4") | np.uint32(1))


def sampled_steps(span: int) -> list[int]:
    """The steps at which ``span`` samples its bits, one in each of 64 equal stretches."""
    width = 1 << max(0, span - 1)
    places = np.arange(SPAN_BITS)
    inside = _random(places + SPAN_BITS * (span + 1)) % np.uint64(width)
    return ((0 if span == 0 else SPAN_BITS * width) + places * width + inside.astype(int)).tolist()


def walk(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The sampled bits of each text, a row of 64-bit spans, and how many samples its walk
    reached."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4") + np.uint32(1)
    ends = np.cumsum(lengths + 1) - 1
    codes[ends] = 0  # no choice moves a reader on from here
    walking = np.flatnonzero(lengths)
    at, reached, spans, step = (ends - lengths)[walking], np.zeros(len(texts), np.int64), [], 0
    while len(walking):
        bits = np.zeros(len(texts), "u8")
        for number, sampled in enumerate(sampled_steps(len(spans))):
            for factor in (FACTORS[s & 0xFFFF] for s in range(step, sampled + 1)):
                choice = codes[at]
                choice *= factor
                at += choice >> 31
            step = sampled + 1
            bits[walking] |= (choice >> 30 & 1).astype("u8") << np.uint64(number)
            reached[walking] += choice > 0
            ahead = codes[at] > 0
            if not ahead.all():
                walking, at = walking[ahead], at[ahead]
                if not len(walking):
                    break
        spans.append(bits)
    return np.array(spans, "u8").reshape(len(spans), len(texts)).T, reached


def to_hex(bits: np.ndarray, reached: np.ndarray) -> list[str]:
    """Each fingerprint as text: the number of samples in four digits, then 16 digits a span."""
    return [f"{n:04x}" + "".join(f"{span:016x}" for span in row[:-(-n // SPAN_BITS)])
            for row, n in zip(bits.tolist(), reached.tolist())]


def from_hex(prints: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``to_hex``."""
    reached = np.array([int(p[:4], 16) for p in prints], np.int64)
    bits = np.zeros((len(prints), -(-int(reached.max(initial=0)) // SPAN_BITS)), "u8")
    for row, p in enumerate(prints):
        bits[row, :(len(p) - 4) // 16] = [int(p[i:i + 16], 16) for i in range(4, len(p), 16)]
    return bits, reached


def _reached_in_spans(reached: np.ndarray, spans: int) -> np.ndarray:
    return np.clip(reached[:, None] - SPAN_BITS * np.arange(spans), 0, SPAN_BITS)


def likeness(bits: np.ndarray, reached: np.ndarray, others: np.ndarray, others_reached: np.ndarray
             ) -> np.ndarray:
    """How alike each fingerprint is to the other in its place, from 0 to 1.

    Where they share no band they are unlike, 0, unless both texts are too short for one.  Else
    it is the share of steps at which the two walks agree, as estimated from all sampled
    bits: half of the bits of unlike characters agree by chance, and steps that one walk doesn't reach
    count as unlike.  Equal fingerprints, also those of empty texts, have likeness 1.
    """
    spans = bits.shape[1]
    own, other = _reached_in_spans(reached, spans), _reached_in_spans(others_reached, spans)
    both, either = np.minimum(own, other), np.maximum(own, other)
    differing = bits ^ others
    compared = np.where(both > 0, ~np.uint64(0) >> (SPAN_BITS - np.maximum(both, 1)).astype("u8"), np.uint64(0))
    width = 2.0 ** np.maximum(0, np.arange(spans) - 1)
    steps = (either * width).sum(axis=1)
    agreeing = ((both - 2.0 * np.bitwise_count(differing & compared)) * width).sum(axis=1)
    halves = np.ascontiguousarray(differing).view("u4").reshape(len(bits), spans, 2) == 0
    last = np.minimum(reached, others_reached)[:, None] // SPAN_BITS
    first = np.maximum(reached, others_reached)[:, None] // SPAN_BITS - BAND_SPANS
    banded = (np.arange(spans) < last) & (np.arange(spans) >= first)
    candidates = (halves.any(axis=2) & banded).any(axis=1) | (last[:, 0] == 0) & (first[:, 0] <= 1 - BAND_SPANS)
    return np.where(steps == 0, 1.0, np.where(candidates, np.maximum(0, agreeing / np.maximum(steps, 1)), 0.0))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint)`` of each row of ``docs(doc_id, text)``.  Null texts count as empty
    ones, whose fingerprint is ``0000``.  Whole texts are read, however long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = to_hex(*walk([t or "" for t in batch.column(1).to_pylist()]))
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.string())], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(
        compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def bands(fingerprint: Column) -> Column:
    """The keys under which a fingerprint is found: the halves of its last complete spans with
    their places, or all of it if no span is complete."""
    complete = F.floor((F.length(fingerprint) - 4) / 16) - F.when(
        F.conv(F.substring(fingerprint, 1, 4), 16, 10).cast("int") % SPAN_BITS > 0, 1).otherwise(0)
    halves = F.sequence(F.greatest(F.lit(0), complete - BAND_SPANS) * 2, complete * 2 - 1)
    return F.when(complete < 1, F.array(fingerprint)).otherwise(F.transform(halves, lambda half: F.concat(
        half.cast("string"), F.lit(":"), fingerprint.substr((half * 8 + 5).cast("int"), F.lit(8)))))


def find_near_copies(queries: DataFrame, prints: DataFrame, run_dir: str, least: float = LEAST_LIKENESS
                     ) -> DataFrame:
    """``(query_id, doc_id, likeness)`` for the documents of ``prints`` that are alike to those of
    ``queries``; both hold ``(doc_id, fingerprint)`` as returned by ``fingerprints``.

    Equal fingerprints are compared once and expanded at the end, so copies cost no
    comparisons.  A document is not its own copy.
    """

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        bits, reached = from_hex([*left, *right])
        half = len(left)
        return pd.Series(likeness(bits[:half], reached[:half], bits[half:], reached[half:]))

    def banded(rows: DataFrame, name: str) -> DataFrame:
        return (rows.select(F.col("fingerprint").alias(name)).distinct()
                .withColumn("band", F.explode(bands(F.col(name)))))

    pairs = banded(queries, "left").join(banded(prints, "right"), "band").select("left", "right").distinct()
    near = store(pairs.withColumn("likeness", compare("left", "right")).where(F.col("likeness") >= least),
                 run_dir, "alike")
    named = queries.select(F.col("doc_id").alias("query_id"), F.col("fingerprint").alias("left"))
    return (near.join(named, "left").join(prints.withColumnRenamed("fingerprint", "right"), "right")
            .where("query_id <> doc_id").select("query_id", "doc_id", "likeness"))


def with_following(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` in ranges of ids, each in descending order and closed by the first
    row of the range that follows; after the last range comes the first row of all.

    Columns: ``range``, ``closes`` (true for the added rows), ``doc_id`` and ``text``.  Every text
    is shuffled once, and those that close a range once more.
    """
    ranges = max(2, docs.count() // RANGE_ROWS)
    cuts = docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    order = F.xxhash64("text")
    ranged = Bucketizer(splits=[-np.inf, *sorted({0.0, *cuts}), np.inf], inputCol="at", outputCol="range").transform(
        docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).cast("double").alias("at"), order.alias("order"))
    ).select("doc_id", "text", "order",
             F.when(F.col("doc_id").isNull(), F.shiftright("order", 58) - 32).otherwise(F.col("range")).cast("int")
             .alias("range"))
    # One row for each range, so a single task orders them.
    down = Window.orderBy(F.desc("range"))
    firsts = ranged.groupBy("range").agg(F.max(F.struct("doc_id", "order")).alias("first"))
    closing = firsts.select("first", F.coalesce(F.lag("range").over(down), F.min("range").over(Window.partitionBy()))
                            .alias("closed"))
    same = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.order") == F.col("order"))
    own = F.struct(F.col("range"), F.lit(False).alias("closes"))
    added = F.struct(F.col("closed").alias("range"), F.lit(True).alias("closes"))
    return (ranged.join(F.broadcast(closing), same, "left")
            .select("doc_id", "text", "order", F.explode(
                F.when(F.col("closed").isNull(), F.array(own)).otherwise(F.array(own, added))).alias("place"))
            .select("place.*", "doc_id", "text", "order")
            .repartition("range").sortWithinPartitions("range", "closes", F.desc("doc_id"), F.desc("order"))
            .drop("order"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How much each row's fingerprint resembles those of an edited text and of the next row.

    The edited text of a row of ``docs(doc_id, text)`` has its last third, rounded down,
    replaced by as many characters from the start of the next document, or all if it has fewer.
    Documents follow each other by descending ``doc_id``, and the first follows the last; rows with equal
    ids are ordered by a hash of their texts, and those without an id come last.  A single row
    follows itself, and an empty table gives an empty result.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns))
            while len(held) > 1:
                end, characters = 2, 0
                while end < len(held) and characters < SIDE_BY_SIDE:
                    characters += len(held[end][3] or "")
                    end += 1
                if compared := _compared(held[:end]):
                    yield compared
                held = held[end - 1:]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_following(docs).mapInArrow(
        compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def _compared(rows: list[tuple]) -> pa.RecordBatch | None:
    """The comparison of all rows but the last with those behind them; rows that close a range have
    none."""
    texts = [text or "" for *_, text in rows]
    own = [i for i, (_, closes, *_) in enumerate(rows[:-1]) if not closes]
    if not own:
        return None
    edited = []
    for i in own:
        replaced = len(texts[i]) // 3
        edited.append(texts[i][:len(texts[i]) - replaced] + texts[i + 1][:replaced])
    bits, reached = walk(texts + edited)
    here, after, changed = np.array(own), np.array(own) + 1, np.arange(len(own)) + len(texts)
    prints = to_hex(bits, reached)
    return pa.record_batch({
        "doc_id": pa.array([rows[i][2] for i in own]),
        "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
        "fingerprint": pa.array([prints[i] for i in own]),
        "edited_fingerprint": pa.array(prints[len(texts):]),
        "near_edited": pa.array(likeness(bits[here], reached[here], bits[changed], reached[changed])),
        "near_next": pa.array(likeness(bits[here], reached[here], bits[after], reached[after])),
    })


def run_edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint the ``documents`` table and compare each text with an edited one."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
