"""Page tests beyond a single comparison: early stopping, equal visitors, and sales.

Sessions, landing pages and bounces are those of ``landing``; every report starts from one row per
session, so a session with many pageviews weighs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlight.functions.calendar import week_start
from pathlight.functions.classify import channel
from pathlight.functions.ratios import money_ratio, ratio
from pathlight.operators.orders import MONEY_SUM, session_orders
from pathlight.operators.periods import between, ts_literal
from pathlight.plans.landing import (
    CONTROL_PAGE,
    SESSION_ID,
    TEST_END,
    TEST_PAGE,
    TEST_START,
    landed_sessions,
    two_sided_normal_p,
    with_proportions,
)
from pathlight.plans.traffic import CHANNEL_CASE_SQL
from pathlight.sources.tables import read_web_tables

#: The O'Brien-Fleming constant for 11 looks at a two-sided level of 0.05.
ELEVEN_LOOKS = 2.092

OLD_BILLING, NEW_BILLING = "/billing", "/billing-2"


def page_counts(control: str, variant: str) -> list[Column]:
    """Sessions and bounces landing on the control (n1, b1) and on the variant (n2, b2)."""
    page = F.col("landing_page")
    return [F.count_if(page == control).alias("n1"), F.count_if((page == control) & F.col("bounced")).alias("b1"),
            F.count_if(page == variant).alias("n2"), F.count_if((page == variant) & F.col("bounced")).alias("b2")]


def landing_page_sequential_test(sessions: DataFrame, pageviews: DataFrame, control: str = CONTROL_PAGE,
                                 variant: str = TEST_PAGE, start: str = TEST_START, end: str = TEST_END,
                                 constant: float = ELEVEN_LOOKS) -> DataFrame:
    """The landing-page test looked at after every week, with a rule for stopping early.

    Looking often finds a difference by chance sooner or later.  The limit for ``z`` is therefore
    high at first and falls with the square root of the looks taken; ``constant`` must fit their
    number.  Once a look crosses its limit the test counts as ``stopped``.  Weeks without
    sessions repeat the counts before them.
    """
    monday = week_start(ts_literal(start))
    weeks = (sessions.sparkSession.range(1).select(F.posexplode(F.sequence(
        monday, week_start(ts_literal(end)), F.expr("INTERVAL 7 DAYS"))).alias("place", "week_start")))
    landed = landed_sessions(sessions, pageviews, between("created_at", start, end), keep=("created_at",))
    weekly = (landed.where(F.col("landing_page").isin(control, variant))
              .groupBy(week_start("created_at").alias("week_start")).agg(*page_counts(control, variant)))
    so_far = Window.orderBy("look")  # one row a week
    looks = (weeks.withColumn("look", F.col("place") + 1).join(weekly, "week_start", "left")
             .select("look", "week_start", F.count("*").over(Window.partitionBy()).alias("looks"),
                     *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("n1", "b1", "n2", "b2")]))
    boundary = constant * F.sqrt(F.col("looks") / F.col("look"))
    crossed = F.coalesce(F.abs("z") >= F.col("boundary"), F.lit(False))
    return (with_proportions(looks.withColumn("boundary", boundary))
            .select("look", "week_start", "n1", "b1", "n2", "b2", "p1", "p2", "z", "boundary",
                    F.bool_or(crossed).over(so_far).alias("stopped")))


def adjusted_landing_page_effect(sessions: DataFrame, pageviews: DataFrame, control: str = CONTROL_PAGE,
                                 variant: str = TEST_PAGE, start: str = TEST_START, end: str = TEST_END
                                 ) -> DataFrame:
    """The difference in bounce rate between two landing pages among equal visitors.

    Visitors are compared within strata, a marketing channel with a device, and the differences are
    averaged with Mantel-Haenszel weights.  Only strata with sessions on both pages tell anything
    about the difference; ``plain_diff`` ignores the strata.
    """
    visitors = sessions.select(SESSION_ID, "created_at", "device_type", channel().alias("channel"))
    landed = landed_sessions(visitors, pageviews, between("created_at", start, end), keep=("channel", "device_type"))
    strata = (landed.where(F.col("landing_page").isin(control, variant)).groupBy("channel", "device_type")
              .agg(*page_counts(control, variant)))
    n1, b1, n2, b2 = (F.col(c).cast("double") for c in ("n1", "b1", "n2", "b2"))
    n, b, both = n1 + n2, b1 + b2, (F.col("n1") > 0) & (F.col("n2") > 0)
    sums = strata.agg(
        F.count_if(both).alias("strata"),
        (F.try_divide(F.sum(b2), F.sum(n2)) - F.try_divide(F.sum(b1), F.sum(n1))).alias("plain_diff"),
        F.sum(F.when(both, (b2 * n1 - b1 * n2) / n)).alias("excess"),
        F.sum(F.when(both, n1 * n2 / n)).alias("weight"),
        F.sum(F.when(both, n1 * n2 * b * (n - b) / (n * n * (n - 1)))).alias("variance"))
    return sums.select(
        "strata", "plain_diff", F.try_divide("excess", "weight").alias("adjusted_diff"),
        F.try_divide(F.col("excess"), F.sqrt("variance")).alias("z")).withColumn("p_value", two_sided_normal_p("z"))


def billing_page_test(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, old: str = OLD_BILLING,
                      new: str = NEW_BILLING) -> DataFrame:
    """Orders and revenue of the old and the new billing page while both were in use.

    The pages ran side by side from the first session that saw the new one to the last that saw the
    old one.  A session that saw both counts for the page it saw first, by pageview id.
    """
    url = F.col("pageview_url")
    viewed = (pageviews.where(url.isin(old, new)).groupBy(SESSION_ID)
              .agg(F.min_by("pageview_url", "website_pageview_id").alias("billing_page"),
                   F.bool_or(url == old).alias("saw_old"), F.bool_or(url == new).alias("saw_new"))
              .join(sessions.select(SESSION_ID, "created_at"), SESSION_ID))
    window = viewed.agg(F.min(F.when(F.col("saw_new"), F.col("created_at"))).alias("window_start"),
                        F.max(F.when(F.col("saw_old"), F.col("created_at"))).alias("window_end"))
    # ``window`` is one row; a constant key attaches it to every session.
    cohort = (viewed.withColumn("one", F.lit(1)).join(F.broadcast(window.withColumn("one", F.lit(1))), "one")
              .where(F.col("created_at").between(F.col("window_start"), F.col("window_end"))))
    return (cohort.join(session_orders(orders), SESSION_ID, "left")
            .groupBy("billing_page", "window_start", "window_end")
            .agg(F.count("*").alias("sessions"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
                 F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
            .select("billing_page", "window_start", "window_end", "sessions", "orders",
                    ratio("orders", "sessions", 4).alias("conv_rate"), "revenue",
                    money_ratio("revenue", "sessions", 2).alias("revenue_per_session")))


def run_landing_page_sequential_test(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return landing_page_sequential_test(t.sessions, t.pageviews)


def run_adjusted_landing_page_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return adjusted_landing_page_effect(t.sessions, t.pageviews)


def run_billing_page_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return billing_page_test(t.sessions, t.pageviews, t.orders)


# --- reference SQL (DuckDB) ----------------------------------------------------------------

LANDED_SQL = """
landed AS (
    SELECT s.website_session_id, s.created_at, s.utm_source, s.http_referer, s.device_type,
        arg_min(p.pageview_url, p.website_pageview_id) AS page, COUNT(DISTINCT p.website_pageview_id) = 1 AS bounced
    FROM website_sessions s JOIN (SELECT website_session_id, website_pageview_id,
        coalesce(pageview_url, '<none>') AS pageview_url FROM website_pageviews) p USING (website_session_id)
    WHERE s.created_at BETWEEN '2012-06-19 00:00:00' AND '2012-09-01 00:00:00'
    GROUP BY ALL
)"""

LANDING_PAGE_SEQUENTIAL_TEST_SQL = f"""
WITH {LANDED_SQL}, looks AS (
    SELECT CAST(i AS INT) AS look, CAST(DATE '2012-06-18' + CAST(7 * (i - 1) AS INT) AS DATE) AS week_start
    FROM range(1, 12) t(i)
), counts AS (
    SELECT look, week_start, count(*) FILTER (page = '/home') AS n1, count(*) FILTER (page = '/home' AND bounced) AS b1,
        count(*) FILTER (page = '/lander-1') AS n2, count(*) FILTER (page = '/lander-1' AND bounced) AS b2
    FROM looks LEFT JOIN landed ON created_at < week_start + INTERVAL 7 DAYS GROUP BY ALL
), rates AS (
    SELECT *, b1 / nullif(n1, 0) AS p1, b2 / nullif(n2, 0) AS p2, (b1 + b2) / nullif(n1 + n2, 0) AS p FROM counts
), scores AS (
    SELECT *, (p2 - p1) / nullif(sqrt(p * (1 - p) * (1 / nullif(n1, 0) + 1 / nullif(n2, 0))), 0) AS z,
        2.092 * sqrt(11 / look) AS boundary FROM rates
)
SELECT look, week_start, n1, b1, n2, b2, p1, p2, z, boundary,
    EXISTS (SELECT 1 FROM scores e WHERE e.look <= s.look AND abs(e.z) >= e.boundary) AS stopped FROM scores s
"""

#: Without ``p_value``, for which DuckDB has no function.
ADJUSTED_LANDING_PAGE_EFFECT_SQL = f"""
WITH {LANDED_SQL}, strata AS (
    SELECT {CHANNEL_CASE_SQL} AS channel, device_type,
        count(*) FILTER (page = '/home') * 1.0::DOUBLE AS n1, count(*) FILTER (page = '/home' AND bounced) AS b1,
        count(*) FILTER (page = '/lander-1') * 1.0::DOUBLE AS n2, count(*) FILTER (page = '/lander-1' AND bounced) AS b2
    FROM landed WHERE page IN ('/home', '/lander-1') GROUP BY ALL
), plain AS (SELECT sum(b2) / nullif(sum(n2), 0) - sum(b1) / nullif(sum(n1), 0) AS plain_diff FROM strata),
sums AS (
    SELECT count(*) AS strata, sum((b2 * n1 - b1 * n2) / (n1 + n2)) AS excess, sum(n1 * n2 / (n1 + n2)) AS weight,
        sum(n1 * n2 * (b1 + b2) * (n1 + n2 - b1 - b2) / ((n1 + n2) * (n1 + n2) * (n1 + n2 - 1))) AS variance
    FROM strata WHERE n1 > 0 AND n2 > 0
)
SELECT strata, plain_diff, excess / nullif(weight, 0) AS adjusted_diff, excess / nullif(sqrt(variance), 0) AS z
FROM sums, plain
"""

BILLING_PAGE_TEST_JOB_SQL = """
WITH seen AS (
    SELECT website_session_id AS id, s.created_at, arg_min(pageview_url, website_pageview_id) AS billing_page,
        bool_or(pageview_url = '/billing') AS old, bool_or(pageview_url = '/billing-2') AS new
    FROM website_pageviews p JOIN website_sessions s USING (website_session_id)
    WHERE pageview_url IN ('/billing', '/billing-2') GROUP BY ALL
), side_by_side AS (
    SELECT min(created_at) FILTER (new) AS window_start, max(created_at) FILTER (old) AS window_end FROM seen
), cohort AS (SELECT * FROM seen, side_by_side WHERE created_at BETWEEN window_start AND window_end),
sales AS (
    SELECT billing_page, count(DISTINCT order_id) AS orders, CAST(sum(price_usd) AS DECIMAL(38, 2)) AS revenue
    FROM cohort JOIN (SELECT DISTINCT * FROM web_orders) ON website_session_id = id GROUP BY 1
), counted AS (SELECT billing_page, window_start, window_end, count(*) AS sessions FROM cohort GROUP BY ALL)
SELECT billing_page, window_start, window_end, sessions, coalesce(orders, 0) AS orders,
    round(coalesce(orders, 0)::DECIMAL(18, 0) / sessions, 4)::DOUBLE AS conv_rate, revenue,
    ((2 * (revenue * 100)::BIGINT + sessions) // (2 * sessions)) / 100 AS revenue_per_session
FROM counted LEFT JOIN sales USING (billing_page)
"""
