"""Pageviews that have streamed in, the state of the jobs that count them per session.

A pageview can be delivered again at any time, so every id has to be remembered for good.  A state
store would look each of them up on its own and keep them in memory.  Here a micro-batch is stored as
it is, by ranges of session ids, and the ranges that it touches are counted again by a batch query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.operators.pages import PV_ID, SESSION_ID, URL
from pathlight.sources.ingest import ID_RANGE, id_range, in_partitions
from pathlight.streaming.sink import BATCH

LOG_SCHEMA = f"{PV_ID} long, {SESSION_ID} long, {URL} string, {BATCH} long, {ID_RANGE} long"


class ViewLog:
    """The pageviews of all micro-batches so far.  ``path`` belongs below the stream's checkpoint, as
    both only make sense together."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store a micro-batch, in place of an earlier attempt at it.  Returns the pageviews so far, with
        the ``batch_id`` each came in, of all sessions in the id ranges that the micro-batch touches."""
        (batch.select(PV_ID, SESSION_ID, URL, F.lit(batch_id).cast("long").alias(BATCH),
                      id_range(SESSION_ID).alias(ID_RANGE))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH, ID_RANGE).parquet(self.path))
        # Read in the caller's session: the one of a micro-batch has adaptive execution turned off.
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self.path)
        return in_partitions(log, ID_RANGE, log.where(F.col(BATCH) == batch_id))
