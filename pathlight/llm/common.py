"""Words, shared folders and table reads used by several corpus operators."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Maps A-Z to a-z, keeps 0-9, a-z and every byte of a non-ASCII character, and turns all
#: other ASCII into spaces, so that ``bytes.split`` then yields the words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of digits, letters and non-ASCII characters."""
    return (text or b"").translate(WORD_BYTES).split()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``run_dir`` and read it back, which cuts its lineage:
    later steps read the stored rows even when executors are lost."""
    path = f"{run_dir}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows that are sent to every task rather than shuffling the texts they are joined with.
SENT_ROWS = 1_000_000


def sent_if_small(stored: DataFrame, rows: int | None = None) -> DataFrame:
    """``stored``, a table with short rows, to be broadcast if it has ``SENT_ROWS`` rows at most and
    joined by shuffling otherwise.  ``rows`` tells how many it has if they are known or long."""
    rows = stored.count() if rows is None else rows
    return F.broadcast(stored) if rows <= SENT_ROWS else stored


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def sample_rows(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, the same ones in every run: those with the smallest hash of
    ``key``.  Only for fitting models on a bounded sample."""
    return df.orderBy(F.xxhash64(F.col(key)), F.col(key)).limit(rows)


def ranked(rows: DataFrame, group: str, order: list[str], run_dir: str) -> DataFrame:
    """``rows`` with ``rank``, each row's place in its group from 0 on, and ``size``, the rows of the
    group.  ``group`` must not hold nulls; nulls in ``order`` come first, and rows equal in all of
    ``order`` are ranked in any order.

    Rows are dealt out by range first, so that even one group with all rows is ranked by many
    tasks.  The ranges are stored below ``run_dir``, a fresh folder.
    """
    dealt = store(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()), run_dir, "dealt")
    parts = dealt.groupBy(group, "part").agg(F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(group, "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"),
                          F.sum("rows").over(whole).alias("size"))
    within = Window.partitionBy(group, "part").orderBy(*order)
    return (dealt.withColumn("rank", F.row_number().over(within) - 1).join(starts, [group, "part"])
            .select(*rows.columns, (F.col("start") + F.col("rank")).alias("rank"), "size"))


def open_address(address: str) -> tuple[pafs.FileSystem, str]:
    """File system and path there of a shared folder or a file in it, for tasks that write or read
    binary files.  ``address`` is a plain path or a URI as Spark takes it, such as ``s3a://bucket/folder``;
    files are named by their whole address, so that any machine finds them."""
    parts = urlsplit(address)
    if parts.scheme in ("", "file"):
        return pafs.LocalFileSystem(), os.path.abspath(parts.path)
    return pafs.FileSystem.from_uri(store_uri(address))


def store_uri(address: str) -> str:
    """``address`` with the scheme's common name; Hadoop calls the client for S3 ``s3a`` or ``s3n``."""
    return re.sub("^s3[an]://", "s3://", address)


def new_file(folder: str, name: str) -> tuple[str, pa.NativeFile]:
    """Address and open stream of a new file in ``folder``, which is created if need be."""
    files, root = open_address(folder)
    files.create_dir(root, recursive=True)
    return f"{folder.rstrip('/')}/{name}", files.open_output_stream(f"{root}/{name}", compression=None)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches sorted by their first column anew, so that none splits a group of equal
    values there.  Holds a group in memory at most, besides a batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        first = batch.column(0).to_numpy()
        last_group = int(np.searchsorted(first, first[-1]))
        if held and held[-1].column(0)[0].as_py() != first[0]:
            yield _joined(held)
            held = []
        if last_group:
            yield _joined([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
