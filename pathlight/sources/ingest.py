"""Clean loads and idempotent merges of the raw traffic tables.

``load_web_tables`` reads the three raw exports against their declared schemas, removes
repeated rows and separates unusable rows in one pass per table: every distinct row gets a
``status`` (``kept``, ``null_key`` or ``unknown_session``) and the table is written once,
partitioned by that status.  The clean table is the ``status=kept`` folder; the others are
the quarantine, each folder named by its reason.

``merge_new_rows`` adds a delivery to a stored table keyed by an id: ids already stored are
skipped and new ids are appended, so replaying a delivery adds nothing.  Sources guarantee
that every copy of an id carries the same values, so keeping one row per id is exact.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pathlight.operators.spread import spread
from pathlight.sources.tables import (
    ORDERS,
    PAGEVIEWS,
    SESSIONS,
    TABLE_KEYS,
    TABLE_SCHEMAS,
    read_table,
    table_path,
)

SESSION_ID = "website_session_id"
KEPT = "kept"
NULL_KEY = "null_key"
UNKNOWN_SESSION = "unknown_session"


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been stored there yet.  With a ``schema``,
    a table to which only empty batches were written is read as empty."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def classify_rows(name: str, table: DataFrame, session_ids: DataFrame) -> DataFrame:
    """Distinct rows of ``table`` with a ``status`` column.

    ``null_key``: the row's id or session id is NULL.  ``unknown_session``: a pageview or
    order whose session id has no row in ``session_ids``.  ``kept``: everything else.
    """
    distinct = spread(table).distinct()
    key = TABLE_KEYS[name]
    null_key = F.col(key).isNull() | F.col(SESSION_ID).isNull()
    if name == SESSIONS:
        return distinct.withColumn(
            "status", F.when(null_key, F.lit(NULL_KEY)).otherwise(F.lit(KEPT)))
    known = session_ids.where(F.col(SESSION_ID).isNotNull()).select(
        SESSION_ID, F.lit(True).alias("_known"))
    return (distinct.join(spread(known, SESSION_ID), SESSION_ID, "left")
            .withColumn("status", F.when(null_key, F.lit(NULL_KEY))
                        .when(F.col("_known").isNull(), F.lit(UNKNOWN_SESSION))
                        .otherwise(F.lit(KEPT)))
            .drop("_known"))


def load_web_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean load of the three tables from ``data_dir`` into ``out_dir``.

    Writes ``<out_dir>/<table>/status=<status>/`` per table (clean rows under ``kept``) and
    returns one summary row per table: ``rows_read``, ``duplicate_rows``, ``bad_rows``,
    ``orphan_rows`` and ``rows_kept``.  ``out_dir`` should be a fresh folder per run; the
    clean tables of a rerun are new folders, so earlier output is never appended to.
    """
    raw = {name: read_table(spark, table_path(data_dir, name), name)
           for name in (SESSIONS, PAGEVIEWS, ORDERS)}
    session_ids = raw[SESSIONS].select(SESSION_ID)
    summaries = []
    for name, table in raw.items():
        target = os.path.join(out_dir, name)
        classify_rows(name, table, session_ids).write.partitionBy("status").parquet(target)
        stored = spark.read.parquet(target)
        status = F.col("status")
        counts = stored.select(
            F.lit(0).alias("rows_read"),
            (status == KEPT).cast("long").alias("rows_kept"),
            (status == NULL_KEY).cast("long").alias("bad_rows"),
            (status == UNKNOWN_SESSION).cast("long").alias("orphan_rows"),
            F.lit(1).alias("distinct_rows"))
        read = table.select(F.lit(1).alias("rows_read"), *[
            F.lit(0).alias(c) for c in ("rows_kept", "bad_rows", "orphan_rows", "distinct_rows")])
        totals = counts.unionByName(read).agg(
            *[F.sum(c).cast("long").alias(c) for c in
              ("rows_read", "rows_kept", "bad_rows", "orphan_rows", "distinct_rows")])
        summaries.append(totals.select(
            F.lit(name).alias("table_name"),
            F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
            F.coalesce(F.col("rows_read") - F.col("distinct_rows"), F.lit(0)).alias("duplicate_rows"),
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("bad_rows", "orphan_rows", "rows_kept")]))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def clean_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The clean rows of ``name`` written by :func:`load_web_tables`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        os.path.join(out_dir, name, f"status={KEPT}"))


#: Partition column of tables that are stored by ranges of an id.
ID_RANGE = "id_range"


def id_range(key: str) -> Column:
    """The range of about a million values that an id is in.  Shops number their rows as they come,
    so new rows and those they belong to are in few ranges."""
    return F.shiftright(F.col(key), 20)


def in_partitions(stored: DataFrame, name: str, rows: DataFrame) -> DataFrame:
    """The partitions of ``stored``, a table partitioned by ``name``, whose value occurs in
    ``rows``; Spark lists and reads no others.

    The values are collected to become part of the filter.  Each is a folder of the table, so
    there are only as many as there are days or months.
    """
    values = [row[0] for row in rows.select(name).distinct().collect()]
    wanted = F.col(name).isin([v for v in values if v is not None])
    return stored.where(wanted | F.col(name).isNull() if None in values else wanted)


def merge_new_rows(spark: SparkSession, store: str, delivery: DataFrame, key: str,
                   partition_col: tuple[str, object] | None = None) -> DataFrame:
    """Append the rows of ``delivery`` whose ``key`` is not yet in the table at ``store``.

    ``partition_col`` is ``(name, expression)``: the stored table is partitioned by that
    derived column (for example the date of ``created_at``; NULL gets its own partition).
    Because a key's values never change between deliveries, its partition value is fixed,
    so only the stored partitions that the delivery touches are read.  Returns the stored
    table after the merge.
    """
    parts = []
    if partition_col is not None:
        pname, pexpr = partition_col
        delivery = delivery.withColumn(pname, pexpr)
        parts = [pname]
    rows = spread(delivery, key).dropDuplicates([key])
    stored = read_stored(spark, store, rows.schema)
    if stored is not None:
        have = stored.select(key, *parts)
        for p in parts:
            have = in_partitions(have, p, delivery)
        rows = rows.join(spread(have.select(key), key), key, "left_anti").select(*rows.columns)
    schema = rows.schema
    if parts:
        # Few files per partition value; adaptive execution still splits a hot value.
        rows = rows.hint("rebalance", *parts)
    rows.write.mode("append").partitionBy(*parts).parquet(store)
    return spark.read.schema(schema).parquet(store)
