"""The clean load job: raw exports in, clean tables, quarantine and a load summary out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathlight.plans.workspace import new_run_dir
from pathlight.sources.ingest import load_web_tables


def run_load_web_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables of ``data_dir`` into a fresh run folder and return the summary."""
    return load_web_tables(spark, data_dir, new_run_dir(spark, "load_web_tables"))


LOAD_WEB_TABLES_SQL = """
WITH s AS (SELECT DISTINCT * FROM website_sessions),
p AS (SELECT DISTINCT * FROM website_pageviews),
o AS (SELECT DISTINCT * FROM web_orders),
ids AS (SELECT DISTINCT website_session_id FROM website_sessions
        WHERE website_session_id IS NOT NULL)
SELECT 'website_sessions' AS table_name,
    (SELECT COUNT(*) FROM website_sessions) AS rows_read,
    (SELECT COUNT(*) FROM website_sessions) - (SELECT COUNT(*) FROM s) AS duplicate_rows,
    (SELECT COUNT(*) FROM s WHERE website_session_id IS NULL) AS bad_rows,
    0 AS orphan_rows,
    (SELECT COUNT(*) FROM s WHERE website_session_id IS NOT NULL) AS rows_kept
UNION ALL
SELECT 'website_pageviews',
    (SELECT COUNT(*) FROM website_pageviews),
    (SELECT COUNT(*) FROM website_pageviews) - (SELECT COUNT(*) FROM p),
    (SELECT COUNT(*) FROM p WHERE website_pageview_id IS NULL OR website_session_id IS NULL),
    (SELECT COUNT(*) FROM p WHERE website_pageview_id IS NOT NULL
        AND website_session_id IS NOT NULL
        AND website_session_id NOT IN (SELECT website_session_id FROM ids)),
    (SELECT COUNT(*) FROM p WHERE website_session_id IN (SELECT website_session_id FROM ids)
        AND website_pageview_id IS NOT NULL)
UNION ALL
SELECT 'web_orders',
    (SELECT COUNT(*) FROM web_orders),
    (SELECT COUNT(*) FROM web_orders) - (SELECT COUNT(*) FROM o),
    (SELECT COUNT(*) FROM o WHERE order_id IS NULL OR website_session_id IS NULL),
    (SELECT COUNT(*) FROM o WHERE order_id IS NOT NULL AND website_session_id IS NOT NULL
        AND website_session_id NOT IN (SELECT website_session_id FROM ids)),
    (SELECT COUNT(*) FROM o WHERE website_session_id IN (SELECT website_session_id FROM ids)
        AND order_id IS NOT NULL)
"""
