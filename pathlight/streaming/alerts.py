"""One alert for each session that turns out to be automated, while its pageviews stream in.

Pageviews may arrive in any order and repeatedly; an alert is raised with the micro-batch that makes it
due, once, and never changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pathlight.operators.pages import PV_ID, SESSION_ID, URL
from pathlight.plans.robots import MOST_PAGEVIEWS, ROBOTS_PAGE
from pathlight.sources.ingest import read_stored
from pathlight.streaming.sink import BATCH, ChangeTable
from pathlight.streaming.views import ViewLog

ALERT_SCHEMA = f"{SESSION_ID} long, pageviews_seen long, {BATCH} long"


def robot_alerts(pageviews: DataFrame, most_pageviews: int = MOST_PAGEVIEWS, page: str = ROBOTS_PAGE) -> DataFrame:
    """``(website_session_id, pageviews_seen)`` of sessions with more than ``most_pageviews`` pageviews or
    a view of ``page``; ``pageviews_seen`` stops at the number that is enough for an alert."""
    return (pageviews.select(PV_ID, SESSION_ID, URL).distinct().groupBy(SESSION_ID)
            .agg(F.count("*").alias("views"), F.count_if(F.col(URL) == page).alias("robot_views"))
            .where((F.col("views") > most_pageviews) | (F.col("robot_views") > 0))
            .select(SESSION_ID, F.least("views", F.lit(most_pageviews + 1)).cast("long").alias("pageviews_seen")))


def start_robot_alerts(pageview_stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
                       ) -> StreamingQuery:
    """Append alerts to the Parquet table at ``table_path``, each exactly once, also after a restart."""
    spark = pageview_stream.sparkSession
    log, table = ViewLog(spark, os.path.join(checkpoint, "pageviews")), ChangeTable(table_path, [SESSION_ID])

    def alert(batch: DataFrame, batch_id: int) -> None:
        due = robot_alerts(log.add(batch, batch_id))
        stored = read_stored(spark, table_path, ALERT_SCHEMA)
        if stored is not None:
            raised = stored.where(F.col(BATCH) < batch_id).select(F.col(SESSION_ID).alias("raised"))
            due = due.join(raised, F.col(SESSION_ID).eqNullSafe(F.col("raised")), "left_anti")
        table.write_batch(due, batch_id)

    writer = (pageview_stream.writeStream.option("checkpointLocation", checkpoint).queryName("robot_alerts")
              .foreachBatch(alert))
    return (writer.trigger(**trigger) if trigger else writer).start()


def robot_alerts_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The alerts raised so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(table_path).select(SESSION_ID, "pageviews_seen")
