"""Landing pages and bounce rates, before and during a landing-page A/B test.

A session's landing page is the url of its lowest pageview id, whatever the timestamps say,
and it bounced when it has exactly one distinct pageview id (a reload is a second id, so not
a bounce).  Cohorts filter on the session's start; a qualifying session keeps all its
pageviews, even those timed after the period.  Sessions without pageviews are in no cohort.

Plan shape: one aggregate of pageviews by session (``operators.pages.session_landing``,
combined map-side, so the robot session that holds a tenth of all pageviews never lands in
one task), joined one-to-one to the filtered sessions, then grouped by landing page.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlight.functions.calendar import month_parts, week_start
from pathlight.functions.classify import channel
from pathlight.functions.ratios import money_ratio, ratio
from pathlight.operators.orders import MONEY_SUM, session_orders
from pathlight.operators.pages import session_landing
from pathlight.operators.periods import before, between, ts_literal
from pathlight.plans.workspace import new_run_dir, save_named_table
from pathlight.sources.tables import read_web_tables

SESSION_ID = "website_session_id"

BASELINE_BEFORE = "2012-06-09 00:00:00"
TEST_START = "2012-06-19 00:00:00"
TEST_END = "2012-09-01 00:00:00"
TEST_PAGE = "/lander-1"
CONTROL_PAGE = "/home"


def paid_nonbrand(source: str = "gsearch", campaign: str = "nonbrand") -> Column:
    """Sessions tagged with one paid source and campaign (exact match)."""
    return (F.col("utm_source") == source) & (F.col("utm_campaign") == campaign)


def page_first_seen(pageviews: DataFrame, urls: tuple[str, ...] = (TEST_PAGE,)) -> DataFrame:
    """Earliest timed view of each listed url; a url never seen has no row.

    The url list and the NULL-time filter reach the Parquet scan as pushed filters.
    """
    return (pageviews
            .where(F.col("pageview_url").isin(*urls) & F.col("created_at").isNotNull())
            .groupBy("pageview_url")
            .agg(F.min("created_at").alias("first_pageview")))


def landed_sessions(sessions: DataFrame, pageviews: DataFrame, cohort: Column | None = None,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Sessions matching ``cohort`` that have pageviews, with landing page and bounce flag.

    Columns: ``website_session_id``, ``first_pageview_id``, ``last_pageview_id``,
    ``landing_page``, ``bounced`` and the session columns named in ``keep``.
    """
    # Pageviews are summed up per session first, map-side, so that a session with a large share
    # of them is one row when it is joined.
    members = sessions if cohort is None else sessions.where(cohort)
    return session_landing(pageviews).join(members.select(SESSION_ID, *keep), SESSION_ID, "inner")


def bounce_by(landed: DataFrame, *keys: str | Column) -> DataFrame:
    """Sessions, bounced sessions and bounce rate (4 places) per group of ``keys``."""
    return (landed.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if("bounced").alias("bounce_sessions"))
            .withColumn("bounce_rate", ratio("bounce_sessions", "sessions", 4)))


def session_first_pageview(sessions: DataFrame, pageviews: DataFrame,
                           start: str = TEST_START, end: str = TEST_END) -> DataFrame:
    """Lowest pageview id of each session started in [start, end] that has pageviews."""
    return landed_sessions(sessions, pageviews, between("created_at", start, end)).select(
        SESSION_ID, "first_pageview_id")


def session_landing_page(sessions: DataFrame, pageviews: DataFrame,
                         start: str = TEST_START, end: str = TEST_END) -> DataFrame:
    """Url of the lowest-id pageview of each session started in [start, end]."""
    return landed_sessions(sessions, pageviews, between("created_at", start, end)).select(
        SESSION_ID, "landing_page")


def bounced_sessions(sessions: DataFrame, pageviews: DataFrame,
                     start: str = TEST_START, end: str = TEST_END) -> DataFrame:
    """Sessions started in [start, end] with exactly one distinct pageview id."""
    landed = landed_sessions(sessions, pageviews, between("created_at", start, end))
    return landed.where("bounced").select(
        SESSION_ID, "landing_page", F.lit(1).cast("long").alias("number_of_pages"))


def bounce_rate_baseline(sessions: DataFrame, pageviews: DataFrame,
                         before_ts: str = BASELINE_BEFORE) -> DataFrame:
    """Bounce rate per landing page for sessions started before ``before_ts``."""
    return bounce_by(landed_sessions(sessions, pageviews, before("created_at", before_ts)),
                     "landing_page")


def bounce_rate_test(sessions: DataFrame, pageviews: DataFrame, start: str = TEST_START,
                     end: str = TEST_END) -> DataFrame:
    """Bounce rate per landing page for sessions started in [start, end]; no source filter."""
    return bounce_by(landed_sessions(sessions, pageviews, between("created_at", start, end)),
                     "landing_page")


def landing_page_weekly_trend(sessions: DataFrame, pageviews: DataFrame,
                              source: str = "gsearch", campaign: str = "nonbrand") -> DataFrame:
    """Weekly (Monday-based) sessions and bounce rate per landing page of paid traffic."""
    landed = landed_sessions(sessions, pageviews, paid_nonbrand(source, campaign),
                             keep=("created_at",))
    return bounce_by(landed, week_start("created_at").alias("week_start"), "landing_page")


def monthly_landing_bounce(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Monthly sessions and bounce rate for every landing page over the whole span."""
    landed = landed_sessions(sessions, pageviews, keep=("created_at",))
    return bounce_by(landed, *month_parts("created_at"), "landing_page")


def bounce_rate_by_channel_device(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Bounce rate per marketing channel and device over all sessions with pageviews."""
    s = sessions.select(SESSION_ID, channel().alias("channel"), "device_type")
    landed = landed_sessions(s, pageviews, keep=("channel", "device_type"))
    return bounce_by(landed, "channel", "device_type")


def ab_test_conversion_by_landing(sessions: DataFrame, pageviews: DataFrame,
                                  orders: DataFrame, start: str = TEST_START,
                                  end: str = TEST_END) -> DataFrame:
    """Orders, conversion rate and revenue per landing page of paid nonbrand test sessions."""
    cohort = between("created_at", start, end) & paid_nonbrand()
    landed = landed_sessions(sessions, pageviews, cohort)
    with_orders = landed.join(session_orders(orders), SESSION_ID, "left")
    return (with_orders.groupBy("landing_page")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
                 F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
            .select("landing_page", "sessions", "orders",
                    ratio("orders", "sessions", 4).alias("conv_rate"), "revenue",
                    money_ratio("revenue", "sessions", 2).alias("revenue_per_session")))


def ab_counts(sessions: DataFrame, pageviews: DataFrame, control: str = CONTROL_PAGE,
              variant: str = TEST_PAGE, start: str = TEST_START,
              end: str = TEST_END) -> DataFrame:
    """One row: sessions and bounces landing on the control (n1, b1) and variant (n2, b2)."""
    rates = bounce_rate_test(sessions, pageviews, start, end)
    lp = F.col("landing_page")
    one = rates.agg(
        F.coalesce(F.sum(F.when(lp == control, F.col("sessions"))), F.lit(0)).alias("n1"),
        F.coalesce(F.sum(F.when(lp == control, F.col("bounce_sessions"))), F.lit(0)).alias("b1"),
        F.coalesce(F.sum(F.when(lp == variant, F.col("sessions"))), F.lit(0)).alias("n2"),
        F.coalesce(F.sum(F.when(lp == variant, F.col("bounce_sessions"))), F.lit(0)).alias("b2"),
    )
    return one.select(*[F.col(c).cast("long").alias(c) for c in ("n1", "b1", "n2", "b2")])


@F.pandas_udf(T.DoubleType())
def two_sided_normal_p(z: pd.Series) -> pd.Series:
    """P(|N(0,1)| > |z|) = erfc(|z| / sqrt 2); NULL stays NULL."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2.0)) if pd.notna(v) else None)


def with_proportions(counts: DataFrame) -> DataFrame:
    """``counts`` with the bounce rates ``p1`` and ``p2``, their difference ``diff``, and ``z``, the
    difference in standard errors of the pooled rate; NULL where a divisor is 0."""
    n1, b1, n2, b2 = (F.col(x).cast("double") for x in ("n1", "b1", "n2", "b2"))
    p = F.try_divide(b1 + b2, n1 + n2)
    se = F.sqrt(p * (F.lit(1.0) - p) * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    rates = counts.select("*", F.try_divide(b1, n1).alias("p1"), F.try_divide(b2, n2).alias("p2"), se.alias("se"))
    return (rates.withColumn("diff", F.col("p2") - F.col("p1"))
            .withColumn("z", F.try_divide("diff", "se")).drop("se"))


def ab_test_bounce_significance(sessions: DataFrame, pageviews: DataFrame,
                                control: str = CONTROL_PAGE, variant: str = TEST_PAGE,
                                start: str = TEST_START, end: str = TEST_END) -> DataFrame:
    """Two-proportion z test of the variant's bounce rate against the control's."""
    with_z = with_proportions(ab_counts(sessions, pageviews, control, variant, start, end))
    return with_z.select("n1", "b1", "n2", "b2", "p1", "p2", "diff", "z",
                         two_sided_normal_p("z").alias("p_value"))


def ab_test_bootstrap_interval(sessions: DataFrame, pageviews: DataFrame,
                               replicates: int = 2000, confidence: float = 0.95,
                               seed: int = 20120619, control: str = CONTROL_PAGE,
                               variant: str = TEST_PAGE, start: str = TEST_START,
                               end: str = TEST_END) -> DataFrame:
    """Percentile bootstrap interval for the variant-minus-control bounce-rate difference.

    Resampling each landing page's sessions with replacement changes only how many of them
    bounced, and that count is exactly Binomial(n, b / n).  So Spark first reduces the test
    window to the four counts, then draws the replicates in parallel (a seeded stream per
    landing page and partition of ``spark.range``), and takes the interval with Spark's exact percentile.
    """
    spark = sessions.sparkSession
    counts = ab_counts(sessions, pageviews, control, variant, start, end)
    n_parts = max(1, min(64, replicates // 250))

    def draw(batches):
        streams = None
        for pdf in batches:
            if pdf.empty:
                continue
            if streams is None:  # a partition's batches continue its streams, whatever their size
                first = int(pdf["rep"].iloc[0])
                streams = [np.random.default_rng([seed, first, page]) for page in range(2)]
            n1, b1 = int(pdf["n1"].iloc[0]), int(pdf["b1"].iloc[0])
            n2, b2 = int(pdf["n2"].iloc[0]), int(pdf["b2"].iloc[0])
            size = len(pdf)
            r1 = streams[0].binomial(n1, b1 / n1, size) / n1 if n1 else np.full(size, np.nan)
            r2 = streams[1].binomial(n2, b2 / n2, size) / n2 if n2 else np.full(size, np.nan)
            yield pd.DataFrame({"rep": pdf["rep"].to_numpy(), "diff": r2 - r1})

    # The four counts are one row; a constant key attaches them to every replicate.
    one_row = counts.withColumn("_one", F.lit(0))
    reps = (spark.range(0, replicates, 1, n_parts).withColumnRenamed("id", "rep")
            .withColumn("_one", F.lit(0))
            .join(F.broadcast(one_row), "_one").drop("_one"))
    diffs = reps.mapInPandas(draw, "rep long, diff double").where(~F.isnan("diff"))
    alpha = (1.0 - confidence) / 2.0
    interval = diffs.agg(F.percentile("diff", F.lit(alpha)).alias("ci_low"),
                         F.percentile("diff", F.lit(1.0 - alpha)).alias("ci_high"),
                         F.count(F.lit(1)).alias("replicates"))
    n1, b1, n2, b2 = (F.col(x) for x in ("n1", "b1", "n2", "b2"))
    observed = counts.select(
        "n1", "b1", "n2", "b2",
        (F.try_divide(b2.cast("double"), F.nullif(n2, F.lit(0)))
         - F.try_divide(b1.cast("double"), F.nullif(n1, F.lit(0)))).alias("diff"))
    return (observed.withColumn("_one", F.lit(0))
            .join(interval.withColumn("_one", F.lit(0)), "_one", "left").drop("_one")
            .withColumn("confidence", F.lit(confidence)))


def sessions_in_periods(sessions: DataFrame, before_ts: str = BASELINE_BEFORE,
                        start: str = TEST_START, end: str = TEST_END) -> DataFrame:
    """Sessions per test period: baseline, the uncovered gap, test and after."""
    ts = F.col("created_at")
    period = (F.when(before(ts, before_ts), "baseline")
              .when(ts < F.lit(start).cast("timestamp_ntz"), "gap")
              .when(between(ts, start, end), "test")
              .otherwise("after"))
    return sessions.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("created_at").alias("first_start"),
        F.max("created_at").alias("last_start"))


def landing_page_ab_test(spark: SparkSession, sessions: DataFrame, pageviews: DataFrame,
                         run_dir: str, test_page: str = TEST_PAGE,
                         before_ts: str = BASELINE_BEFORE, start: str = TEST_START,
                         end: str = TEST_END) -> DataFrame:
    """The whole landing-page test: date the test page's launch, keep per-session landing
    and bounce intermediates for both periods as named tables, then compare bounce rates.

    Steps, in order:

    1. ``launch``: first timed view of the test page (one scalar, fetched first).
    2. ``ab_landing_pages``: one row per session of either period with its landing page.
    3. ``ab_bounced_sessions``: the bounced subset of those sessions.
    4. Per period and landing page: sessions, bounces and rate, read from the stored tables.

    The named tables are temporary views over Parquet written below ``run_dir``; a rerun
    re-points them at its own run folder.
    """
    launch_row = page_first_seen(pageviews, (test_page,)).collect()
    launch = launch_row[0]["first_pageview"] if launch_row else None

    ts = F.col("created_at")
    period = F.when(before(ts, before_ts), "baseline").when(between(ts, start, end), "test")
    cohort = sessions.select(SESSION_ID, period.alias("period")).where(F.col("period").isNotNull())
    landed = session_landing(pageviews).join(cohort, SESSION_ID, "inner")
    landing_pages = save_named_table(
        landed.select(SESSION_ID, "period", "landing_page", "bounced"), run_dir,
        "ab_landing_pages")
    bounced = save_named_table(
        landing_pages.where("bounced").select(SESSION_ID, "period", "landing_page"), run_dir,
        "ab_bounced_sessions")

    flagged = landing_pages.select(SESSION_ID, "period", "landing_page").join(
        bounced.select(SESSION_ID, F.lit(True).alias("bounced")), SESSION_ID, "left")
    report = (flagged.groupBy("period", "landing_page")
              .agg(F.count(F.lit(1)).alias("sessions"),
                   F.count_if(F.col("bounced").isNotNull()).alias("bounce_sessions"))
              .withColumn("bounce_rate", ratio("bounce_sessions", "sessions", 4)))
    launch_lit = F.lit(None).cast("timestamp_ntz") if launch is None else ts_literal(launch)
    return report.withColumn("launch", launch_lit)


# --- runners -------------------------------------------------------------------------------

def run_page_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_first_seen(read_web_tables(spark, data_dir).pageviews)


def run_session_first_pageview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return session_first_pageview(t.sessions, t.pageviews)


def run_session_landing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return session_landing_page(t.sessions, t.pageviews)


def run_bounced_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return bounced_sessions(t.sessions, t.pageviews)


def run_bounce_rate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return bounce_rate_baseline(t.sessions, t.pageviews)


def run_bounce_rate_test(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return bounce_rate_test(t.sessions, t.pageviews)


def run_landing_page_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return landing_page_weekly_trend(t.sessions, t.pageviews)


def run_monthly_landing_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return monthly_landing_bounce(t.sessions, t.pageviews)


def run_bounce_rate_by_channel_device(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return bounce_rate_by_channel_device(t.sessions, t.pageviews)


def run_ab_test_conversion_by_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return ab_test_conversion_by_landing(t.sessions, t.pageviews, t.orders)


def run_ab_test_bounce_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return ab_test_bounce_significance(t.sessions, t.pageviews)


def run_ab_test_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return ab_test_bootstrap_interval(t.sessions, t.pageviews)


def run_sessions_in_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_in_periods(read_web_tables(spark, data_dir).sessions)


def run_landing_page_ab_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return landing_page_ab_test(spark, t.sessions, t.pageviews,
                                new_run_dir(spark, "landing_page_ab_test"))


# --- reference SQL (DuckDB) ----------------------------------------------------------------
# A session's landing page is the url of its lowest pageview id, and it bounced if that id is also
# its highest.

_LANDED_SQL = """
SELECT website_session_id, arg_min_null(pageview_url, website_pageview_id) AS landing_page,
    min(website_pageview_id) AS lowest, max(website_pageview_id) AS highest
FROM website_pageviews
WHERE website_session_id IN (SELECT website_session_id FROM website_sessions WHERE {period})
GROUP BY website_session_id
"""

_BOUNCE_SQL = """
SELECT landing_page, count(*) AS sessions, count(*) FILTER (lowest = highest) AS bounce_sessions,
    CAST((20000 * bounce_sessions + sessions) // (2 * sessions) AS DOUBLE) / 10000 AS bounce_rate
FROM ({landed}) GROUP BY landing_page
"""

_BASELINE_SQL = _LANDED_SQL.format(period="created_at < TIMESTAMP '2012-06-09'")
_TEST_SQL = _LANDED_SQL.format(
    period="created_at >= TIMESTAMP '2012-06-19' AND created_at <= TIMESTAMP '2012-09-01'")

PAGE_FIRST_SEEN_SQL = """
SELECT pageview_url, MIN(created_at) AS first_pageview
FROM website_pageviews
WHERE pageview_url IN ('/lander-1') AND created_at IS NOT NULL
GROUP BY 1
"""

BOUNCE_RATE_BASELINE_SQL = _BOUNCE_SQL.format(landed=_BASELINE_SQL)

BOUNCE_RATE_TEST_SQL = _BOUNCE_SQL.format(landed=_TEST_SQL)

SESSION_FIRST_PAGEVIEW_SQL = f"SELECT website_session_id, lowest AS first_pageview_id FROM ({_TEST_SQL})"

SESSION_LANDING_PAGE_SQL = f"SELECT website_session_id, landing_page FROM ({_TEST_SQL})"

BOUNCED_SESSIONS_SQL = f"""
SELECT website_session_id, landing_page, 1 AS number_of_pages FROM ({_TEST_SQL}) WHERE lowest = highest
"""

LANDING_PAGE_WEEKLY_TREND_SQL = """
WITH pv AS (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url
            FROM website_pageviews),
s AS (SELECT website_session_id, created_at FROM website_sessions
      WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'),
per AS (
    SELECT pv.website_session_id, arg_min_null(pageview_url, website_pageview_id) AS landing_page,
           COUNT(*) AS n
    FROM pv JOIN s USING (website_session_id) GROUP BY 1
), g AS (
    SELECT CAST(s.created_at AS DATE) - CAST(isodow(s.created_at) - 1 AS INT) AS week_start,
           landing_page, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE n = 1) AS bounce_sessions
    FROM per JOIN s USING (website_session_id) GROUP BY 1, 2
)
SELECT week_start, landing_page, sessions, bounce_sessions,
    CAST((2 * bounce_sessions * 10000 + sessions) // NULLIF(2 * sessions, 0) AS DOUBLE) / 10000
        AS bounce_rate
FROM g
"""

MONTHLY_LANDING_BOUNCE_SQL = """
WITH pv AS (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url
            FROM website_pageviews),
per AS (
    SELECT pv.website_session_id, arg_min_null(pageview_url, website_pageview_id) AS landing_page,
           COUNT(*) AS n
    FROM pv JOIN website_sessions USING (website_session_id) GROUP BY 1
), g AS (
    SELECT year(s.created_at) AS yr, month(s.created_at) AS mo, landing_page,
           COUNT(*) AS sessions, COUNT(*) FILTER (WHERE n = 1) AS bounce_sessions
    FROM per JOIN website_sessions s USING (website_session_id) GROUP BY 1, 2, 3
)
SELECT CAST(yr AS INT) AS yr, CAST(mo AS INT) AS mo, landing_page, sessions, bounce_sessions,
    CAST((2 * bounce_sessions * 10000 + sessions) // NULLIF(2 * sessions, 0) AS DOUBLE) / 10000
        AS bounce_rate
FROM g
"""

BOUNCE_RATE_BY_CHANNEL_DEVICE_SQL = """
WITH pv AS (SELECT DISTINCT website_pageview_id, website_session_id FROM website_pageviews),
per AS (SELECT website_session_id, COUNT(*) AS n FROM pv GROUP BY 1),
s AS (SELECT website_session_id, device_type, CASE
        WHEN utm_source IS NULL AND http_referer IS NULL
            THEN 'direct type in search - no direct cost-related marketing'
        WHEN utm_source IS NULL
             AND http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com')
            THEN 'organic search - no direct cost-related marketing'
        WHEN utm_source = 'socialbook' THEN 'social media marketing'
        ELSE 'paid marketing' END AS channel
      FROM website_sessions),
g AS (
    SELECT channel, device_type, COUNT(*) AS sessions,
           COUNT(*) FILTER (WHERE n = 1) AS bounce_sessions
    FROM per JOIN s USING (website_session_id) GROUP BY 1, 2
)
SELECT *, CAST((2 * bounce_sessions * 10000 + sessions) // NULLIF(2 * sessions, 0) AS DOUBLE)
          / 10000 AS bounce_rate
FROM g
"""

AB_TEST_CONVERSION_BY_LANDING_SQL = """
WITH pv AS (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url
            FROM website_pageviews),
s AS (SELECT website_session_id FROM website_sessions
      WHERE created_at BETWEEN TIMESTAMP '2012-06-19 00:00:00' AND TIMESTAMP '2012-09-01 00:00:00'
        AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'),
per AS (
    SELECT pv.website_session_id, arg_min_null(pageview_url, website_pageview_id) AS landing_page
    FROM pv JOIN s USING (website_session_id) GROUP BY 1
), o AS (SELECT DISTINCT * FROM web_orders),
g AS (
    SELECT landing_page, COUNT(DISTINCT per.website_session_id) AS sessions,
           COUNT(DISTINCT o.order_id) AS orders, SUM(o.price_usd) AS revenue
    FROM per LEFT JOIN o USING (website_session_id) GROUP BY 1
)
SELECT landing_page, sessions, orders,
    CAST((2 * orders * 10000 + sessions) // NULLIF(2 * sessions, 0) AS DOUBLE) / 10000 AS conv_rate,
    CAST(revenue AS DECIMAL(38,2)) AS revenue,
    CAST((2 * CAST(revenue * 100 AS BIGINT) + sessions) // NULLIF(2 * sessions, 0) AS DOUBLE)
        / 100 AS revenue_per_session
FROM g
"""

SESSIONS_IN_PERIODS_SQL = """
SELECT CASE WHEN created_at < TIMESTAMP '2012-06-09 00:00:00' THEN 'baseline'
            WHEN created_at < TIMESTAMP '2012-06-19 00:00:00' THEN 'gap'
            WHEN created_at <= TIMESTAMP '2012-09-01 00:00:00' THEN 'test'
            ELSE 'after' END AS period,
       COUNT(DISTINCT website_session_id) AS sessions,
       MIN(created_at) AS first_start, MAX(created_at) AS last_start
FROM website_sessions GROUP BY 1
"""

LANDING_PAGE_AB_TEST_JOB_SQL = f"""
WITH base AS ({BOUNCE_RATE_BASELINE_SQL}),
test AS ({BOUNCE_RATE_TEST_SQL}),
launch AS ({PAGE_FIRST_SEEN_SQL})
SELECT 'baseline' AS period, landing_page, sessions, bounce_sessions, bounce_rate,
       (SELECT MAX(first_pageview) FROM launch) AS launch FROM base
UNION ALL
SELECT 'test' AS period, landing_page, sessions, bounce_sessions, bounce_rate,
       (SELECT MAX(first_pageview) FROM launch) AS launch FROM test
"""
