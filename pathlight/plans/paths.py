"""Page inventory, navigation paths, session depth and data-quality audits.

Pageviews repeat as identical rows and one robot session holds a large share of them, so
every per-session or per-url statistic here is a ``groupBy`` whose partial aggregate runs
map-side; successors inside a session come from :func:`pathlight.operators.sequence.next_row`,
which never gathers a whole session in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.functions.calendar import month_parts
from pathlight.functions.ratios import ratio
from pathlight.operators.orders import distinct_orders
from pathlight.operators.pages import session_page_counts
from pathlight.operators.sequence import next_row
from pathlight.sources.tables import ORDERS, PAGEVIEWS, SESSIONS, TABLE_KEYS, read_web_tables

SESSION_ID = "website_session_id"
PV_ID = "website_pageview_id"
URL = "pageview_url"


def page_view_counts(pageviews: DataFrame) -> DataFrame:
    """Per url as stored: distinct pageviews, distinct sessions, first and last timed view."""
    per_session = (pageviews.select(PV_ID, SESSION_ID, URL, "created_at").distinct()
                   .groupBy(URL, SESSION_ID)
                   .agg(F.count(F.lit(1)).alias("n"), F.min("created_at").alias("lo"),
                        F.max("created_at").alias("hi")))
    return per_session.groupBy(URL).agg(
        F.sum("n").alias("pageviews"), F.count(F.lit(1)).alias("sessions"),
        F.min("lo").alias("first_seen"), F.max("hi").alias("last_seen"))


def first_pageview_row(pageviews: DataFrame) -> DataFrame:
    """The lowest-id pageview of each session id found in pageviews, with its stored values."""
    return pageviews.groupBy(SESSION_ID).agg(
        F.min(PV_ID).alias(PV_ID),
        F.min_by("created_at", F.col(PV_ID)).alias("created_at"),
        F.min_by(URL, F.col(PV_ID)).alias(URL))


def pageview_id_time_disagreement(pageviews: DataFrame) -> DataFrame:
    """Sessions whose lowest-id timed pageview is not their earliest-timed one.

    The earliest-timed pageview is the one with the least ``created_at``, ties going to the
    lower id; pageviews without a time are ignored.
    """
    timed = pageviews.where(F.col("created_at").isNotNull())
    by_time = F.struct(F.col("created_at"), F.col(PV_ID))
    firsts = timed.groupBy(SESSION_ID).agg(
        F.min(PV_ID).alias("first_by_id"),
        F.min_by(PV_ID, by_time).alias("first_by_time"),
        F.min_by(URL, F.col(PV_ID)).alias("url_by_id"),
        F.min_by(URL, by_time).alias("url_by_time"),
        F.min_by("created_at", F.col(PV_ID)).alias("time_by_id"),
        F.min("created_at").alias("time_by_time"))
    return firsts.where(F.col("first_by_id") != F.col("first_by_time"))


def sessions_without_pageviews(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Sessions that no pageview row names (a left anti join)."""
    return sessions.select(SESSION_ID, "created_at", "utm_source", "device_type").join(
        pageviews.select(SESSION_ID).distinct(), SESSION_ID, "left_anti")


def pages_per_session_histogram(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Number of sessions per count of distinct pageviews, 0 included."""
    counts = session_page_counts(pageviews).select(SESSION_ID, "pageviews")
    per_session = sessions.select(SESSION_ID).join(counts, SESSION_ID, "left").select(
        F.coalesce(F.col("pageviews"), F.lit(0).cast("long")).alias("pages"))
    return per_session.groupBy("pages").agg(F.count(F.lit(1)).alias("sessions"))


def session_duration_stats(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Monthly sessions with two or more timed pageviews, mean and longest duration (s)."""
    timed = (pageviews.where(F.col("created_at").isNotNull())
             .select(PV_ID, SESSION_ID, "created_at").distinct()
             .groupBy(SESSION_ID)
             .agg(F.count(F.lit(1)).alias("n"), F.min("created_at").alias("lo"),
                  F.max("created_at").alias("hi"))
             .where(F.col("n") >= 2)
             .select(SESSION_ID, F.timestamp_diff("SECOND", F.col("lo"), F.col("hi"))
                     .alias("duration")))
    joined = timed.join(sessions.select(SESSION_ID, *month_parts("created_at")), SESSION_ID)
    return joined.groupBy("yr", "mo").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(F.col("duration").cast("double")).alias("avg_seconds"),
        F.max("duration").cast("long").alias("max_seconds"))


def exit_page_counts(pageviews: DataFrame) -> DataFrame:
    """Per url: sessions viewing it, sessions leaving from it, and the exit rate."""
    viewers = (pageviews.select(URL, SESSION_ID).distinct().groupBy(URL)
               .agg(F.count(F.lit(1)).alias("sessions")))
    exits = (pageviews.groupBy(SESSION_ID).agg(F.max_by(URL, F.col(PV_ID)).alias(URL))
             .groupBy(URL).agg(F.count(F.lit(1)).alias("exits")))
    joined = viewers.join(exits, viewers[URL].eqNullSafe(exits[URL]), "left").select(
        viewers[URL], "sessions", F.coalesce("exits", F.lit(0).cast("long")).alias("exits"))
    return joined.withColumn("exit_rate", ratio("exits", "sessions", 4))


def pageview_transitions(pageviews: DataFrame) -> DataFrame:
    """Each distinct pageview with the next one of its session by id (``next_*`` columns)."""
    distinct = pageviews.select(PV_ID, SESSION_ID, URL).distinct()
    return next_row(distinct, SESSION_ID, PV_ID, [URL])


def page_transition_counts(pageviews: DataFrame) -> DataFrame:
    """Moves from one page to the next within sessions: count and distinct sessions."""
    moves = pageview_transitions(pageviews).where(F.col(f"next_{PV_ID}").isNotNull())
    per_session = (moves.groupBy(F.col(URL).alias("from_url"),
                                 F.col(f"next_{URL}").alias("to_url"), SESSION_ID)
                   .agg(F.count(F.lit(1)).alias("n")))
    return per_session.groupBy("from_url", "to_url").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("sessions"))


def orders_without_session(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct orders naming a session that is missing from the session table."""
    missing = distinct_orders(orders).join(sessions.select(SESSION_ID), SESSION_ID, "left_anti")
    return missing.select("order_id", SESSION_ID, "primary_product_id", "price_usd", "cogs_usd")


def duplicate_rows_audit(sessions: DataFrame, pageviews: DataFrame,
                         orders: DataFrame) -> DataFrame:
    """Per table: rows, distinct rows, distinct ids, repeated ids and conflicting ids.

    One pass per table: rows are grouped by every column (repeats collapse map-side), then
    the distinct rows are grouped by id, so an id with several distinct rows conflicts and
    an id on several rows repeats.  NULL ids are counted as rows but are not ids.
    """
    def audit(name: str, df: DataFrame) -> DataFrame:
        key = TABLE_KEYS[name]
        by_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        by_id = by_row.groupBy(key).agg(F.sum("copies").alias("rows"),
                                        F.count(F.lit(1)).alias("versions"))
        is_id = F.col(key).isNotNull()
        return by_id.agg(
            F.sum("rows").alias("rows"),
            F.sum("versions").alias("distinct_rows"),
            F.count_if(is_id).alias("distinct_ids"),
            F.count_if(is_id & (F.col("rows") > 1)).alias("repeated_ids"),
            F.count_if(is_id & (F.col("versions") > 1)).alias("conflicting_ids"),
        ).select(F.lit(name).alias("table_name"),
                 *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                   for c in ("rows", "distinct_rows", "distinct_ids", "repeated_ids",
                             "conflicting_ids")])

    return (audit(SESSIONS, sessions).unionByName(audit(PAGEVIEWS, pageviews))
            .unionByName(audit(ORDERS, orders)))


# --- runners -------------------------------------------------------------------------------

def run_page_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_view_counts(read_web_tables(spark, data_dir).pageviews)


def run_first_pageview_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_pageview_row(read_web_tables(spark, data_dir).pageviews)


def run_pageview_id_time_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return pageview_id_time_disagreement(read_web_tables(spark, data_dir).pageviews)


def run_sessions_without_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return sessions_without_pageviews(t.sessions, t.pageviews)


def run_pages_per_session_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return pages_per_session_histogram(t.sessions, t.pageviews)


def run_session_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return session_duration_stats(t.sessions, t.pageviews)


def run_exit_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return exit_page_counts(read_web_tables(spark, data_dir).pageviews)


def run_page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_transition_counts(read_web_tables(spark, data_dir).pageviews)


def run_orders_without_session(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return orders_without_session(t.sessions, t.orders)


def run_duplicate_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return duplicate_rows_audit(t.sessions, t.pageviews, t.orders)


# --- reference SQL (DuckDB) ----------------------------------------------------------------

PAGE_VIEW_COUNTS_SQL = """
SELECT pageview_url, COUNT(DISTINCT website_pageview_id) AS pageviews,
    COUNT(DISTINCT website_session_id) AS sessions,
    MIN(created_at) AS first_seen, MAX(created_at) AS last_seen
FROM website_pageviews GROUP BY 1
"""

FIRST_PAGEVIEW_ROW_SQL = """
WITH f AS (SELECT website_session_id, MIN(website_pageview_id) AS id
           FROM website_pageviews GROUP BY 1)
SELECT DISTINCT f.website_session_id, p.website_pageview_id, p.created_at, p.pageview_url
FROM f JOIN website_pageviews p ON p.website_pageview_id = f.id
"""

PAGEVIEW_ID_TIME_DISAGREEMENT_SQL = """
WITH pv AS (SELECT DISTINCT * FROM website_pageviews WHERE created_at IS NOT NULL),
byid AS (SELECT website_session_id, MIN(website_pageview_id) AS first_by_id FROM pv GROUP BY 1),
earliest AS (SELECT website_session_id, MIN(created_at) AS t FROM pv GROUP BY 1),
bytime AS (
    SELECT pv.website_session_id, MIN(pv.website_pageview_id) AS first_by_time
    FROM pv JOIN earliest e ON e.website_session_id = pv.website_session_id
                           AND pv.created_at = e.t
    GROUP BY 1
)
SELECT i.website_session_id, i.first_by_id, t.first_by_time,
    a.pageview_url AS url_by_id, b.pageview_url AS url_by_time,
    a.created_at AS time_by_id, b.created_at AS time_by_time
FROM byid i JOIN bytime t USING (website_session_id)
JOIN pv a ON a.website_pageview_id = i.first_by_id
JOIN pv b ON b.website_pageview_id = t.first_by_time
WHERE i.first_by_id <> t.first_by_time
"""

SESSIONS_WITHOUT_PAGEVIEWS_SQL = """
SELECT website_session_id, created_at, utm_source, device_type FROM website_sessions s
WHERE NOT EXISTS (SELECT 1 FROM website_pageviews p
                  WHERE p.website_session_id = s.website_session_id)
"""

PAGES_PER_SESSION_HISTOGRAM_SQL = """
WITH c AS (
    SELECT s.website_session_id, COUNT(DISTINCT p.website_pageview_id) AS pages
    FROM website_sessions s LEFT JOIN website_pageviews p USING (website_session_id)
    GROUP BY 1
)
SELECT pages, COUNT(*) AS sessions FROM c GROUP BY 1
"""

SESSION_DURATION_STATS_SQL = """
WITH d AS (
    SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS n,
        epoch(MAX(created_at)) - epoch(MIN(created_at)) AS secs
    FROM website_pageviews WHERE created_at IS NOT NULL GROUP BY 1
)
SELECT CAST(year(s.created_at) AS INT) AS yr, CAST(month(s.created_at) AS INT) AS mo,
    COUNT(*) AS sessions, AVG(secs) AS avg_seconds, CAST(MAX(secs) AS BIGINT) AS max_seconds
FROM d JOIN website_sessions s USING (website_session_id)
WHERE n >= 2
GROUP BY 1, 2
"""

EXIT_PAGE_COUNTS_SQL = """
WITH last AS (SELECT website_session_id, MAX(website_pageview_id) AS id
              FROM website_pageviews GROUP BY 1),
ex AS (SELECT DISTINCT l.website_session_id, p.pageview_url
       FROM last l JOIN website_pageviews p ON p.website_pageview_id = l.id),
v AS (SELECT pageview_url, COUNT(DISTINCT website_session_id) AS sessions
      FROM website_pageviews GROUP BY 1),
e AS (SELECT pageview_url, COUNT(*) AS exits FROM ex GROUP BY 1)
SELECT v.pageview_url, v.sessions, COALESCE(e.exits, 0) AS exits,
    CAST((2 * COALESCE(e.exits, 0) * 10000 + v.sessions) // NULLIF(2 * v.sessions, 0)
         AS DOUBLE) / 10000 AS exit_rate
FROM v LEFT JOIN e ON v.pageview_url IS NOT DISTINCT FROM e.pageview_url
"""

PAGE_TRANSITION_COUNTS_SQL = """
WITH pv AS (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url
            FROM website_pageviews),
m AS (
    SELECT website_session_id, pageview_url AS from_url,
        lead(pageview_url) OVER w AS to_url, lead(website_pageview_id) OVER w AS next_id
    FROM pv WINDOW w AS (PARTITION BY website_session_id ORDER BY website_pageview_id)
)
SELECT from_url, to_url, COUNT(*) AS transitions, COUNT(DISTINCT website_session_id) AS sessions
FROM m WHERE next_id IS NOT NULL GROUP BY 1, 2
"""

ORDERS_WITHOUT_SESSION_SQL = """
SELECT DISTINCT * FROM web_orders o
WHERE o.website_session_id NOT IN (SELECT website_session_id FROM website_sessions)
"""

DUPLICATE_ROWS_AUDIT_SQL = """
SELECT 'website_sessions' AS table_name, COUNT(*) AS rows,
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM website_sessions)) AS distinct_rows,
    COUNT(DISTINCT website_session_id) AS distinct_ids,
    (SELECT COUNT(*) FROM (SELECT website_session_id FROM website_sessions
        WHERE website_session_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS repeated_ids,
    (SELECT COUNT(*) FROM (SELECT website_session_id FROM (SELECT DISTINCT * FROM website_sessions)
        WHERE website_session_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS conflicting_ids
FROM website_sessions
UNION ALL
SELECT 'website_pageviews', COUNT(*),
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM website_pageviews)),
    COUNT(DISTINCT website_pageview_id),
    (SELECT COUNT(*) FROM (SELECT website_pageview_id FROM website_pageviews
        WHERE website_pageview_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)),
    (SELECT COUNT(*) FROM (SELECT website_pageview_id FROM (SELECT DISTINCT * FROM website_pageviews)
        WHERE website_pageview_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
FROM website_pageviews
UNION ALL
SELECT 'web_orders', COUNT(*),
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM web_orders)),
    COUNT(DISTINCT order_id),
    (SELECT COUNT(*) FROM (SELECT order_id FROM web_orders
        WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)),
    (SELECT COUNT(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM web_orders)
        WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
FROM web_orders
"""
