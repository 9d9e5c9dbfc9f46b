"""An exactly-once keyed table sink for streaming aggregates in update mode.

Each micro-batch carries the new value of every key it changed.  ``ChangeTable.write_batch``
stores those rows under ``batch_id=<n>`` with dynamic partition overwrite, so when Spark
replays a batch after a failure or restart it rewrites the same partition instead of
adding a second copy.  ``ChangeTable.current`` reads the table as of now: for every key the
row of its highest batch id (``max_by``, combined map-side).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.sources.ingest import read_stored

BATCH = "batch_id"


class ChangeTable:
    """Rows keyed by ``keys``; the value columns are whatever the stream writes."""

    def __init__(self, path: str, keys: Sequence[str]) -> None:
        self.path = path
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` target: store the batch's changed rows under its batch id."""
        (batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .hint("rebalance")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.path))

    def current(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame | None:
        """The latest row of every key, with ``columns`` in that order (None before the first
        batch has been written)."""
        log = read_stored(spark, self.path)
        if log is None:
            return None
        values = [c for c in columns if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]
                             ).select(*columns)
