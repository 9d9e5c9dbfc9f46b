"""Approximate dashboard statistics over all pageviews, with bounded error and bounded state.

* Distinct sessions per page and month use HyperLogLog sketches merged map-side: a few bytes for
  the many pages with few sessions, and at most 16 KB whatever the traffic.
* Pages-per-session quantiles use Spark's mergeable quantile summaries
  (``percentile_approx``), whose rank error is at most ``n / accuracy``.
* The monthly top pages are counted per (month, url) -- partial counts combine map-side --
  and ranked with a window limited to ten rows, which Spark applies per partition before
  the shuffle, so no month's url list is gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlight.functions.calendar import month_parts
from pathlight.operators.pages import distinct_pageviews, session_page_counts
from pathlight.plans.rollup import SKETCH_BITS
from pathlight.sources.tables import read_web_tables

SESSION_ID = "website_session_id"
PV_ID = "website_pageview_id"
URL = "pageview_url"


def approx_distinct_sessions_monthly(pageviews: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct sessions per (month of the pageview, url) for timed pageviews.

    A sketch has ``2 ** bits`` counters, by default for a standard error of 0.8%; counts of a few
    dozen come out nearly exact.  Repeated rows cannot change a sketch.
    """
    timed = pageviews.where(F.col("created_at").isNotNull())
    return (timed.groupBy(*month_parts("created_at"), URL)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(SESSION_ID, bits)).alias("sessions_est")))


def approx_pages_per_session_quantiles(sessions: DataFrame, pageviews: DataFrame,
                                       accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of distinct pages per session, by month of start.

    Rank error is at most ``n / accuracy`` (0.01% of the month's sessions by default);
    returned values are actual page counts and are ordered, as one sketch gives all three.
    """
    pages = session_page_counts(pageviews).select(SESSION_ID, "pageviews")
    per_session = sessions.select(SESSION_ID, "created_at").join(pages, SESSION_ID, "inner")
    q = F.percentile_approx("pageviews", [0.5, 0.9, 0.99], accuracy)
    monthly = per_session.groupBy(*month_parts("created_at")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return monthly.select("yr", "mo", "n", *[F.col("q")[i].cast("long").alias(name)
                                             for i, name in enumerate(("p50", "p90", "p99"))])


def approx_top_pages(pageviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed urls of each month (timed, non-NULL urls; views are distinct
    pageview ids), ranked by views descending, ties by url ascending."""
    timed = pageviews.where(F.col("created_at").isNotNull() & F.col(URL).isNotNull())
    views = distinct_pageviews(timed.select(PV_ID, URL, *month_parts("created_at")))
    counts = views.groupBy("yr", "mo", URL).agg(F.count(F.lit(1)).alias("views_est"))
    w = Window.partitionBy("yr", "mo").orderBy(F.col("views_est").desc(), F.col(URL).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("yr", "mo", F.col("rank").cast("int").alias("rank"), URL, "views_est")


def run_approx_distinct_sessions_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_sessions_monthly(read_web_tables(spark, data_dir).pageviews)


def run_approx_pages_per_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return approx_pages_per_session_quantiles(t.sessions, t.pageviews)


def run_approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_pages(read_web_tables(spark, data_dir).pageviews)


# Exact counterparts: the estimates must lie within the stated error of these.
EXACT_DISTINCT_SESSIONS_MONTHLY_SQL = """
SELECT CAST(year(created_at) AS INT) AS yr, CAST(month(created_at) AS INT) AS mo, pageview_url,
       COUNT(DISTINCT website_session_id) AS sessions
FROM website_pageviews WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
"""

EXACT_MONTHLY_PAGE_VIEWS_SQL = """
SELECT CAST(year(created_at) AS INT) AS yr, CAST(month(created_at) AS INT) AS mo, pageview_url,
       COUNT(DISTINCT website_pageview_id) AS views
FROM website_pageviews WHERE created_at IS NOT NULL AND pageview_url IS NOT NULL
GROUP BY 1, 2, 3
"""
