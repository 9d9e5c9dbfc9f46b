"""Conversion, revenue and margin: orders attributed to the sessions that placed them.

An order belongs to its session and to the month (weekday, hour, channel ...) in which that
session started.  Orders are first totalled per session (de-duplicated, map-side combined)
and joined one-to-one to sessions, so the reports use plain counts and sums instead of
distinct counts over a fanned-out join.  Orders naming no existing session drop out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.functions.calendar import month_parts, weekday
from pathlight.functions.classify import channel
from pathlight.functions.ratios import money_ratio, pct
from pathlight.operators.orders import (
    MONEY_SUM,
    distinct_orders,
    margin_expr,
    order_months,
    session_orders,
)
from pathlight.operators.periods import known_sessions
from pathlight.plans.outputs import exported
from pathlight.sources.tables import read_web_tables

SESSION_ID = "website_session_id"
MAIN_PRODUCTS = (1, 2, 3, 4)


def sessions_with_orders(sessions: DataFrame, orders: DataFrame,
                         products: Sequence[int] = ()) -> DataFrame:
    """Every session with its order totals (0 orders and NULL revenue when it has none)."""
    totals = session_orders(orders, products)
    joined = sessions.join(totals, SESSION_ID, "left")
    fill = {"orders": 0, **{f"product{p}_orders": 0 for p in products}}
    return joined.fillna(fill)


def paid_search_conversion(sessions: DataFrame, orders: DataFrame, base: str = "gsearch",
                           other: str = "bsearch") -> DataFrame:
    """Per month and device: sessions, orders and conversion % of two paid sources, and the
    second source's sessions as a % of the first's.  A session with two orders counts twice,
    so conversion can exceed 100."""
    src = F.col("utm_source")
    paid = sessions.where(src.isin(base, other)).select(
        SESSION_ID, "created_at", "device_type", "utm_source")
    joined = sessions_with_orders(paid, orders)
    monthly = joined.groupBy(*month_parts("created_at"), "device_type").agg(
        F.count_if(src == base).alias("b_sessions"),
        F.sum(F.when(src == base, F.col("orders")).otherwise(0)).alias("b_orders"),
        F.count_if(src == other).alias("o_sessions"),
        F.sum(F.when(src == other, F.col("orders")).otherwise(0)).alias("o_orders"),
    )
    return monthly.select(
        "yr", "mo", "device_type",
        F.col("b_sessions").alias(f"{base}_sessions"),
        F.col("b_orders").alias(f"{base}_orders"),
        pct("b_orders", "b_sessions").alias(f"{base}_cvr"),
        F.col("o_sessions").alias(f"{other}_sessions"),
        F.col("o_orders").alias(f"{other}_orders"),
        pct("o_orders", "o_sessions").alias(f"{other}_cvr"),
        pct("o_sessions", "b_sessions").alias(f"{other}_pct_of_{base}"),
    ).orderBy(F.col("device_type").asc_nulls_first(), "yr", "mo")


def monthly_order_kpis(sessions: DataFrame, orders: DataFrame,
                       products: Sequence[int] = MAIN_PRODUCTS) -> DataFrame:
    """Monthly orders, conversion %, revenue per session and order counts per product."""
    joined = sessions_with_orders(sessions.select(SESSION_ID, "created_at"), orders, products)
    monthly = joined.groupBy(*month_parts("created_at")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
        *[F.sum(f"product{p}_orders").alias(f"product{p}_orders") for p in products],
    )
    return monthly.select(
        "yr", "mo", "orders",
        pct("orders", "sessions").alias("conv_rt"),
        money_ratio("revenue", "sessions", 2).alias("revenue_per_session"),
        *[f"product{p}_orders" for p in products],
    ).orderBy("yr", "mo")


def product_revenue_margin(sessions: DataFrame, orders: DataFrame,
                           products: Sequence[int] = MAIN_PRODUCTS) -> DataFrame:
    """Monthly revenue and margin (price minus cost) per product.

    Only orders with a product count; a month whose orders are all of other products has a
    row of NULL measures, and a month without such orders has no row.
    """
    with_product = orders.where(F.col("primary_product_id").isNotNull())
    placed = order_months(sessions, with_product)
    prod = F.col("primary_product_id")
    aggs = []
    for p in products:
        aggs += [F.sum(F.when(prod == p, F.col("price_usd"))).cast(MONEY_SUM)
                 .alias(f"product{p}_revenue"),
                 F.sum(F.when(prod == p, margin_expr())).cast(MONEY_SUM)
                 .alias(f"product{p}_margin")]
    return placed.groupBy(*month_parts("created_at")).agg(*aggs).orderBy("yr", "mo")


def session_order_totals(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, revenue, margin and distinct products of each existing session with orders."""
    per_session = distinct_orders(orders).groupBy(SESSION_ID).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price_usd").cast(MONEY_SUM).alias("revenue"),
        F.sum(margin_expr()).cast(MONEY_SUM).alias("margin"),
        F.count_distinct("primary_product_id").alias("products"),
    )
    return known_sessions(per_session, sessions)


def revenue_per_session_by_channel(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly sessions, orders, revenue and revenue per session for each channel."""
    s = sessions.select(SESSION_ID, "created_at", channel().alias("channel"))
    monthly = sessions_with_orders(s, orders).groupBy(*month_parts("created_at"), "channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )
    return monthly.withColumn("revenue_per_session",
                              money_ratio("revenue", "sessions", 2))


def conversion_by_source_device(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly sessions, orders and conversion % for every source and device as stored."""
    s = sessions.select(SESSION_ID, "created_at", "utm_source", "device_type")
    monthly = sessions_with_orders(s, orders).groupBy(
        *month_parts("created_at"), "utm_source", "device_type").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders"))
    return monthly.withColumn("cvr", pct("orders", "sessions"))


def campaign_monthly_sessions(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly sessions, orders and revenue per (utm_source, utm_campaign) as tagged."""
    s = sessions.select(SESSION_ID, "created_at", "utm_source", "utm_campaign")
    return sessions_with_orders(s, orders).groupBy(
        *month_parts("created_at"), "utm_source", "utm_campaign").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )


def weekday_hour_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders and conversion % per weekday (Monday 0) and hour of session start."""
    s = sessions.select(SESSION_ID, weekday("created_at").alias("weekday"),
                        F.hour("created_at").alias("hr"))
    cells = sessions_with_orders(s, orders).groupBy("weekday", "hr").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders"))
    return cells.withColumn("cvr", pct("orders", "sessions"))


def product_first_order(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product: first order time (session start), lowest order id, orders, revenue and
    margin over the product's lifetime; dates product launches."""
    placed = order_months(sessions, orders.where(F.col("primary_product_id").isNotNull()))
    return placed.groupBy("primary_product_id").agg(
        F.min("created_at").alias("first_order_at"),
        F.min("order_id").alias("first_order_id"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("price_usd").cast(MONEY_SUM).alias("revenue"),
        F.sum(margin_expr()).cast(MONEY_SUM).alias("margin"),
    )


# --- runners -------------------------------------------------------------------------------

def run_paid_search_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return exported(paid_search_conversion(t.sessions, t.orders), "paid_search_conversion")


def run_monthly_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return exported(monthly_order_kpis(t.sessions, t.orders), "monthly_order_kpis")


def run_product_revenue_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return exported(product_revenue_margin(t.sessions, t.orders), "product_revenue_margin")


def run_session_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return session_order_totals(t.sessions, t.orders)


def run_revenue_per_session_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return revenue_per_session_by_channel(t.sessions, t.orders)


def run_conversion_by_source_device(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return conversion_by_source_device(t.sessions, t.orders)


def run_campaign_monthly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return campaign_monthly_sessions(t.sessions, t.orders)


def run_weekday_hour_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return weekday_hour_orders(t.sessions, t.orders)


def run_product_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return product_first_order(t.sessions, t.orders)


# --- reference SQL (DuckDB) ----------------------------------------------------------------
# Written with distinct counts over the raw join, independently of the per-session rewrite.

SESSION_ORDER_TOTALS_SQL = """
WITH o AS (SELECT DISTINCT * FROM web_orders)
SELECT o.website_session_id, COUNT(DISTINCT order_id) AS orders,
    CAST(SUM(price_usd) AS DECIMAL(38,2)) AS revenue,
    CAST(SUM(price_usd - cogs_usd) AS DECIMAL(38,2)) AS margin,
    COUNT(DISTINCT primary_product_id) AS products
FROM o WHERE o.website_session_id IN (SELECT website_session_id FROM website_sessions)
GROUP BY 1
"""

REVENUE_PER_SESSION_BY_CHANNEL_SQL = """
WITH o AS (SELECT DISTINCT * FROM web_orders),
s AS (SELECT website_session_id, created_at, CASE
        WHEN utm_source IS NULL AND http_referer IS NULL
            THEN 'direct type in search - no direct cost-related marketing'
        WHEN utm_source IS NULL
             AND http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com')
            THEN 'organic search - no direct cost-related marketing'
        WHEN utm_source = 'socialbook' THEN 'social media marketing'
        ELSE 'paid marketing' END AS channel
      FROM website_sessions),
m AS (
    SELECT year(s.created_at) AS yr, month(s.created_at) AS mo, channel,
        COUNT(DISTINCT s.website_session_id) AS n, COUNT(DISTINCT o.order_id) AS orders,
        SUM(o.price_usd) AS revenue
    FROM s LEFT JOIN o USING (website_session_id) GROUP BY 1, 2, 3
)
SELECT CAST(yr AS INT) AS yr, CAST(mo AS INT) AS mo, channel, n AS sessions, orders,
    CAST(revenue AS DECIMAL(38,2)) AS revenue,
    CAST((2 * CAST(revenue * 100 AS BIGINT) + n) // NULLIF(2 * n, 0) AS DOUBLE) / 100
        AS revenue_per_session
FROM m
"""

CONVERSION_BY_SOURCE_DEVICE_SQL = """
WITH m AS (
    SELECT year(s.created_at) AS yr, month(s.created_at) AS mo, s.utm_source, s.device_type,
        COUNT(DISTINCT s.website_session_id) AS n, COUNT(DISTINCT o.order_id) AS orders
    FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
    GROUP BY 1, 2, 3, 4
)
SELECT CAST(yr AS INT) AS yr, CAST(mo AS INT) AS mo, utm_source, device_type,
    n AS sessions, orders,
    CAST((2 * orders * 1000 + n) // NULLIF(2 * n, 0) AS DOUBLE) / 10 AS cvr
FROM m
"""

CAMPAIGN_MONTHLY_SESSIONS_SQL = """
WITH o AS (SELECT DISTINCT * FROM web_orders)
SELECT CAST(year(s.created_at) AS INT) AS yr, CAST(month(s.created_at) AS INT) AS mo,
    s.utm_source, s.utm_campaign,
    COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
    CAST(SUM(o.price_usd) AS DECIMAL(38,2)) AS revenue
FROM website_sessions s LEFT JOIN o USING (website_session_id)
GROUP BY 1, 2, 3, 4
"""

WEEKDAY_HOUR_ORDERS_SQL = """
WITH m AS (
    SELECT isodow(s.created_at) - 1 AS weekday, hour(s.created_at) AS hr,
        COUNT(DISTINCT s.website_session_id) AS n, COUNT(DISTINCT o.order_id) AS orders
    FROM website_sessions s LEFT JOIN web_orders o USING (website_session_id)
    GROUP BY 1, 2
)
SELECT CAST(weekday AS INT) AS weekday, CAST(hr AS INT) AS hr, n AS sessions, orders,
    CAST((2 * orders * 1000 + n) // NULLIF(2 * n, 0) AS DOUBLE) / 10 AS cvr
FROM m
"""

PRODUCT_FIRST_ORDER_SQL = """
WITH o AS (SELECT DISTINCT * FROM web_orders WHERE primary_product_id IS NOT NULL)
SELECT o.primary_product_id, MIN(s.created_at) AS first_order_at,
    MIN(o.order_id) AS first_order_id, COUNT(DISTINCT o.order_id) AS orders,
    CAST(SUM(o.price_usd) AS DECIMAL(38,2)) AS revenue,
    CAST(SUM(o.price_usd - o.cogs_usd) AS DECIMAL(38,2)) AS margin
FROM o JOIN website_sessions s USING (website_session_id)
GROUP BY 1
"""
