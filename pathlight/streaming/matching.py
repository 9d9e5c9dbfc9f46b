"""Orders matched with views of the confirmation page while both stream in.

An order and a view can only match within an hour, so both sides have a watermark and Spark forgets
rows once no match is possible any more.  Orders are written as they arrive and matches as they
are found; the current table combines them.  Taking the earliest match there makes rows that are
delivered twice harmless, so no ids are remembered for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pathlight.operators.periods import ts_literal
from pathlight.plans.reconciliation import CONFIRMATION_PAGE

SESSION_ID = "website_session_id"
COLUMNS = ("order_id", SESSION_ID, "ordered_at", "confirmed_at")


def event_time(wall_clock: Column) -> Column:
    """A wall-clock time as the instant that watermarks need, whatever the session's time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ts_literal("1970-01-01"), wall_clock))


def order_matches(order_stream: DataFrame, pageview_stream: DataFrame, sessions: DataFrame,
                  within: str = "1 hour", lateness: str = "1 day", page: str = CONFIRMATION_PAGE) -> DataFrame:
    """A row for every order of a known session, and one for each view that confirms it.

    An order's time is its session's start.  Rows may arrive in any order as long as none is
    ``lateness`` behind the latest one.
    """
    orders = (order_stream.select("order_id", SESSION_ID)
              .join(sessions.select(SESSION_ID, F.col("created_at").alias("ordered_at")), SESSION_ID)
              .withColumn("order_time", event_time(F.col("ordered_at"))).withWatermark("order_time", lateness))
    views = (pageview_stream.where((F.col("pageview_url") == page) & F.col("created_at").isNotNull())
             .select(F.col(SESSION_ID).alias("viewer"), F.col("created_at").alias("confirmed_at"),
                     event_time(F.col("created_at")).alias("view_time")).withWatermark("view_time", lateness))
    latest = F.col("order_time") + F.expr(f"INTERVAL {within}")
    matches = orders.join(views, (F.col(SESSION_ID) == F.col("viewer")) & (F.col("view_time") >= F.col("order_time"))
                          & (F.col("view_time") <= latest))
    return matches.select(*COLUMNS).unionByName(
        orders.withColumn("confirmed_at", F.lit(None).cast("timestamp_ntz")).select(*COLUMNS))


def start_order_matching(order_stream: DataFrame, pageview_stream: DataFrame, sessions: DataFrame, table_path: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append orders and matches to the Parquet table at ``table_path``."""
    writer = (order_matches(order_stream, pageview_stream, sessions).writeStream.outputMode("append")
              .format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
              .queryName("order_matching"))
    return (writer.trigger(**trigger) if trigger else writer).start()


def order_matching_table(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per order so far; ``confirmed_at`` is its earliest confirmation, or NULL."""
    return (spark.read.parquet(table_path).groupBy("order_id", SESSION_ID, "ordered_at")
            .agg(F.min("confirmed_at").alias("confirmed_at")))


# --- reference SQL (DuckDB) ----------------------------------------------------------------

ORDER_MATCHING_SQL = """
SELECT order_id, website_session_id, s.created_at AS ordered_at, min(p.created_at) AS confirmed_at
FROM (SELECT DISTINCT * FROM web_orders) o JOIN website_sessions s USING (website_session_id)
LEFT JOIN website_pageviews p ON p.website_session_id = s.website_session_id
    AND pageview_url = '/thank-you-for-your-order' AND p.created_at BETWEEN s.created_at AND s.created_at + INTERVAL 1 HOUR
GROUP BY ALL
"""
