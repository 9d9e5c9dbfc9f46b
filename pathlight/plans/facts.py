"""The per-session fact table: one row per session with traffic class, channel, landing page,
page count, bounce flag, orders and revenue.

``session_summary`` computes it from the three tables.  ``SessionSummaryStore`` keeps a stored
copy current as batches of sessions, pageviews and orders arrive, in any order and possibly
replayed:

1. each batch is merged by id into stored copies of the three tables (an id already stored
   is skipped), so a pageview or order that arrives before its session simply waits in its
   store until the session comes;
2. the session dates the batch can change are found (dates of new sessions, and of stored
   sessions named by the batch's pageviews and orders);
3. exactly those date partitions of the fact table are recomputed from the stores and
   overwritten (dynamic partition overwrite), so replaying a batch rewrites the same rows.

Sessions are stored by day, pageviews and orders by ranges of their session's id, and a merge
reads only the days and ranges it needs.  Only to learn the dates of sessions are the ids and
dates of all of them read.

Per-session aggregates use only map-side combinable functions, so the robot session that
holds a tenth of all pageviews never lands in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.functions.classify import channel, traffic_class
from pathlight.operators.orders import session_orders
from pathlight.operators.pages import session_page_counts
from pathlight.operators.spread import spread
from pathlight.plans.workspace import new_run_dir
from pathlight.sources.ingest import ID_RANGE, id_range, in_partitions, merge_new_rows, read_stored
from pathlight.sources.tables import read_web_tables

SESSION_ID = "website_session_id"
DATE_PART = "session_date"

SUMMARY_COLUMNS = ("website_session_id", "created_at", "device_type", "traffic_class",
                   "channel", "pageviews", "first_pageview_id", "landing_page", "bounced",
                   "orders", "revenue")


def session_summary(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per session of ``sessions`` (see the module docstring for the columns).

    Pageview and order ids count once however often they repeat; rows naming unknown sessions
    drop out of the left joins.  ``bounced`` is true exactly when the session has one
    distinct pageview id.
    """
    pages = session_page_counts(pageviews).select(
        SESSION_ID, "pageviews", "first_pageview_id", "landing_page")
    buys = session_orders(orders).select(SESSION_ID, "orders", "revenue")
    base = sessions.select(SESSION_ID, "created_at", "device_type",
                           traffic_class().alias("traffic_class"), channel().alias("channel"))
    joined = spread(base, SESSION_ID).join(pages, SESSION_ID, "left").join(buys, SESSION_ID, "left")
    return joined.select(
        SESSION_ID, "created_at", "device_type", "traffic_class", "channel",
        F.coalesce("pageviews", F.lit(0)).cast("long").alias("pageviews"),
        "first_pageview_id", "landing_page",
        (F.coalesce("pageviews", F.lit(0)) == 1).alias("bounced"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        "revenue")


def write_session_summary(summary: DataFrame, path: str) -> DataFrame:
    """Store the fact table partitioned by the date of ``created_at``; returns it read back."""
    (summary.withColumn(DATE_PART, F.to_date("created_at"))
     .hint("rebalance", DATE_PART)
     .write.partitionBy(DATE_PART).parquet(path))
    return read_session_summary(summary.sparkSession, path)


def read_session_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SUMMARY_COLUMNS)


def build_session_summary(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Compute the fact table from the tables in ``data_dir`` and store it at ``path``."""
    t = read_web_tables(spark, data_dir)
    return write_session_summary(session_summary(t.sessions, t.pageviews, t.orders), path)


class SessionSummaryStore:
    """A stored fact table kept current by merging batches (see the module docstring).

    ``root`` holds ``sessions/``, ``pageviews/``, ``orders/`` (the merged inputs) and
    ``summary/`` (the fact table, partitioned by session date).
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.sessions_path = os.path.join(root, "sessions")
        self.pageviews_path = os.path.join(root, "pageviews")
        self.orders_path = os.path.join(root, "orders")
        self.summary_path = os.path.join(root, "summary")

    def merge(self, sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> None:
        """Merge one batch and recompute the session dates it can change."""
        spark = self.spark
        stored_sessions = merge_new_rows(spark, self.sessions_path, sessions, SESSION_ID,
                                         (DATE_PART, F.to_date("created_at")))
        part = (ID_RANGE, id_range(SESSION_ID))
        stored_pageviews = merge_new_rows(spark, self.pageviews_path, pageviews, "website_pageview_id", part)
        stored_orders = merge_new_rows(spark, self.orders_path, orders, "order_id", part)

        named = (sessions.select(SESSION_ID)
                 .unionByName(pageviews.select(SESSION_ID))
                 .unionByName(orders.select(SESSION_ID)).distinct())
        dates = (stored_sessions.select(SESSION_ID, DATE_PART)
                 .join(named, SESSION_ID, "left_semi").select(DATE_PART))

        cohort = in_partitions(stored_sessions, DATE_PART, dates)
        ids = cohort.select(SESSION_ID, id_range(SESSION_ID).alias(ID_RANGE))
        wanted = spread(ids.select(SESSION_ID), SESSION_ID)
        pages, buys = (in_partitions(stored, ID_RANGE, ids).join(wanted, SESSION_ID, "left_semi").drop(ID_RANGE)
                       for stored in (stored_pageviews, stored_orders))
        summary = session_summary(cohort.drop(DATE_PART), pages, buys)
        (summary.withColumn(DATE_PART, F.to_date("created_at"))
         .hint("rebalance", DATE_PART)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DATE_PART).parquet(self.summary_path))

    def table(self) -> DataFrame:
        """The current fact table (empty columns when nothing was merged yet)."""
        stored = read_stored(self.spark, self.summary_path)
        if stored is None:
            raise RuntimeError("no batch has been merged yet")
        return stored.select(*SUMMARY_COLUMNS)


def run_session_summary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_session_summary(spark, data_dir,
                                 os.path.join(new_run_dir(spark, "session_summary"), "summary"))


SESSION_SUMMARY_BUILD_SQL = """
WITH pv AS (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url
            FROM website_pageviews),
p AS (SELECT website_session_id, COUNT(*) AS pageviews, MIN(website_pageview_id) AS first_id,
             arg_min_null(pageview_url, website_pageview_id) AS landing_page
      FROM pv GROUP BY 1),
o AS (SELECT website_session_id, COUNT(DISTINCT order_id) AS orders,
             CAST(SUM(price_usd) AS DECIMAL(38,2)) AS revenue
      FROM (SELECT DISTINCT * FROM web_orders) GROUP BY 1)
SELECT s.website_session_id, s.created_at, s.device_type,
    CASE WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct type in search'
         WHEN utm_source IS NULL AND http_referer = 'https://www.gsearch.com' THEN 'organic gsearch'
         WHEN utm_source IS NULL AND http_referer = 'https://www.bsearch.com' THEN 'organic bsearch'
         ELSE 'paid marketing' END AS traffic_class,
    CASE WHEN utm_source IS NULL AND http_referer IS NULL
             THEN 'direct type in search - no direct cost-related marketing'
         WHEN utm_source IS NULL
              AND http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com')
             THEN 'organic search - no direct cost-related marketing'
         WHEN utm_source = 'socialbook' THEN 'social media marketing'
         ELSE 'paid marketing' END AS channel,
    COALESCE(p.pageviews, 0) AS pageviews, p.first_id AS first_pageview_id, p.landing_page,
    COALESCE(p.pageviews, 0) = 1 AS bounced,
    COALESCE(o.orders, 0) AS orders, o.revenue
FROM website_sessions s
LEFT JOIN p USING (website_session_id)
LEFT JOIN o USING (website_session_id)
"""
