"""Orders against views of the confirmation page, which ought to tell the same story."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.functions.calendar import month_parts
from pathlight.operators.orders import MONEY_SUM, session_orders
from pathlight.plans.workspace import new_run_dir, save_named_table
from pathlight.sources.tables import read_web_tables

SESSION_ID = "website_session_id"
CONFIRMATION_PAGE = "/thank-you-for-your-order"


def tracked_sessions(pageviews: DataFrame, orders: DataFrame, page: str = CONFIRMATION_PAGE) -> DataFrame:
    """Every session that saw the confirmation page or placed an order, with its orders and
    revenue, and ``tracking``: ``matched``, ``confirmed_only`` or ``ordering_only``."""
    confirmed = pageviews.where(F.col("pageview_url") == page).select(SESSION_ID).distinct()
    both = (confirmed.withColumn("confirmed", F.lit(True))
            .join(session_orders(orders).select(SESSION_ID, "orders", "revenue"), SESSION_ID, "full"))
    tracking = (F.when(F.col("orders").isNull(), "confirmed_only").when(F.col("confirmed").isNull(), "ordering_only")
                .otherwise("matched"))
    return both.select(SESSION_ID, tracking.alias("tracking"), "orders", "revenue")


def order_tracking_reconciliation(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, run_dir: str
                                  ) -> DataFrame:
    """Per month of the session's start, how many sessions both tables agree on and how many not.

    Stored below ``run_dir`` are the sessions compared, as ``order_tracking``, and those on which the
    tables disagree, as ``order_tracking_exceptions``.  Sessions without a row in ``sessions`` have no
    month and are counted together.
    """
    tracked = save_named_table(
        tracked_sessions(pageviews, orders).join(sessions.select(SESSION_ID, *month_parts("created_at")), SESSION_ID, "left"),
        run_dir, "order_tracking")
    save_named_table(tracked.where("tracking <> 'matched'"), run_dir, "order_tracking_exceptions")
    kind, unconfirmed = F.col("tracking"), F.col("tracking") == "ordering_only"
    return tracked.groupBy("yr", "mo").agg(
        *[F.count_if(kind == k).alias(k) for k in ("matched", "confirmed_only", "ordering_only")],
        F.coalesce(F.sum(F.when(unconfirmed, F.col("orders"))), F.lit(0)).alias("unconfirmed_orders"),
        F.sum(F.when(unconfirmed, F.col("revenue"))).cast(MONEY_SUM).alias("unconfirmed_revenue"))


def run_order_tracking_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return order_tracking_reconciliation(t.sessions, t.pageviews, t.orders, new_run_dir(spark, "order-tracking"))


# --- reference SQL (DuckDB) ----------------------------------------------------------------

ORDER_TRACKING_RECONCILIATION_SQL = """
WITH ids AS (
    SELECT website_session_id AS id FROM web_orders
    UNION SELECT website_session_id FROM website_pageviews WHERE pageview_url = '/thank-you-for-your-order'
), flagged AS (
    SELECT id, id IN (SELECT website_session_id FROM web_orders) AS ordering, id IN (
        SELECT website_session_id FROM website_pageviews WHERE pageview_url = '/thank-you-for-your-order') AS confirmed
    FROM ids
), dated AS (
    SELECT f.*, CAST(year(created_at) AS INT) AS yr, CAST(month(created_at) AS INT) AS mo
    FROM flagged f LEFT JOIN website_sessions ON website_session_id = id
), unconfirmed AS (
    SELECT yr, mo, count(*) AS n, CAST(sum(price_usd) AS DECIMAL(38, 2)) AS revenue
    FROM dated JOIN (SELECT DISTINCT * FROM web_orders) ON website_session_id = id WHERE NOT confirmed GROUP BY ALL
), months AS (
    SELECT yr, mo, count(*) FILTER (confirmed AND ordering) AS matched, count(*) FILTER (NOT ordering) AS confirmed_only,
        count(*) FILTER (NOT confirmed) AS ordering_only FROM dated GROUP BY ALL
)
SELECT m.*, coalesce(n, 0) AS unconfirmed_orders, revenue AS unconfirmed_revenue
FROM months m LEFT JOIN unconfirmed u ON u.yr IS NOT DISTINCT FROM m.yr AND u.mo IS NOT DISTINCT FROM m.mo
"""
