"""Report semantics on small hand-built tables: rounding, classification, bounces, funnels.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal


from pathlight.functions.ratios import pct, ratio
from pathlight.plans import conversion, landing, seasonality
from pathlight.sources.tables import ORDERS, PAGEVIEWS, SESSIONS, TABLE_SCHEMAS


def ts(s):
    return dt.datetime.fromisoformat(s)


def sessions_df(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[SESSIONS])


def pageviews_df(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[PAGEVIEWS])


def orders_df(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[ORDERS])


def test_ratio_rounds_ties_away_from_zero_exactly(spark):
    pairs = [(23, 80), (1, 8), (0, 5), (5, 0), (None, 3), (1051, 1001), (2, 3), (-23, 80)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [tuple(r) for r in df.select(pct("n", "d").alias("p"),
                                       ratio("n", "d", 1).alias("r"),
                                       ratio("n", "d", 4).alias("f")).collect()]
    assert got == [
        (28.8, 0.3, 0.2875), (12.5, 0.1, 0.125), (0.0, 0.0, 0.0), (None, None, None),
        (None, None, None), (105.0, 1.0, 1.05), (66.7, 0.7, 0.6667), (-28.8, -0.3, -0.2875),
    ]


def test_bounce_uses_lowest_id_and_reload_is_not_a_bounce(spark):
    s = sessions_df(spark, [
        (1, ts("2012-06-20 09:00:00"), "gsearch", "nonbrand", None, "desktop"),
        (2, ts("2012-06-20 09:00:00"), "gsearch", "nonbrand", None, "desktop"),
        (3, ts("2012-06-20 09:00:00"), "gsearch", "nonbrand", None, "desktop"),
        (4, ts("2012-09-01 00:00:00"), "gsearch", "nonbrand", None, "desktop"),
        (5, ts("2012-09-01 00:00:01"), "gsearch", "nonbrand", None, "desktop"),
        (6, ts("2012-06-20 09:00:00"), None, None, None, "desktop"),
    ])
    pv = pageviews_df(spark, [
        # session 1: lowest id is /lander-1 although it is timed later
        (11, ts("2012-06-20 09:05:00"), 1, "/lander-1"),
        (12, ts("2012-06-20 09:01:00"), 1, "/products"),
        # session 2: the same url twice with two ids -- not a bounce
        (21, ts("2012-06-20 09:00:00"), 2, "/home"),
        (22, ts("2012-06-20 09:00:30"), 2, "/home"),
        # session 3: one pageview delivered twice -- a bounce
        (31, ts("2012-06-20 09:00:00"), 3, "/home"),
        (31, ts("2012-06-20 09:00:00"), 3, "/home"),
        # session 4 starts on the window's last instant, session 5 just after
        (41, ts("2012-09-01 00:00:00"), 4, "/home"),
        (51, ts("2012-09-01 00:00:01"), 5, "/home"),
        # session 6: one untimed pageview without a url -- a bounce on a NULL landing page
        (61, None, 6, None),
    ])
    got = {r["landing_page"]: (r["sessions"], r["bounce_sessions"], r["bounce_rate"])
           for r in landing.bounce_rate_test(s, pv).collect()}
    assert got == {"/lander-1": (1, 0, 0.0), "/home": (3, 2, 0.6667), None: (1, 1, 1.0)}


def test_orders_follow_their_session_month_and_count_each_id_once(spark):
    s = sessions_df(spark, [
        (1, ts("2012-03-31 23:59:59"), "gsearch", "nonbrand", None, "desktop"),
        (2, ts("2012-04-01 00:00:00"), "gsearch", "nonbrand", None, "desktop"),
        (3, ts("2012-04-02 00:00:00"), "bsearch", "nonbrand", None, "mobile"),
    ])
    o = orders_df(spark, [
        (100, 1, 1, Decimal("49.99"), Decimal("19.49")),
        (100, 1, 1, Decimal("49.99"), Decimal("19.49")),   # repeated delivery
        (101, 2, 2, Decimal("59.99"), None),                # no cost: revenue only
        (102, 2, None, Decimal("10.00"), Decimal("1.00")),  # no product
        (103, 99, 1, Decimal("49.99"), Decimal("19.49")),   # unknown session
    ])
    kpis = {(r["yr"], r["mo"]): r.asDict() for r in conversion.monthly_order_kpis(s, o).collect()}
    assert kpis[(2012, 3)]["orders"] == 1 and kpis[(2012, 3)]["conv_rt"] == 100.0
    assert kpis[(2012, 4)]["orders"] == 2 and kpis[(2012, 4)]["conv_rt"] == 100.0
    assert kpis[(2012, 4)]["revenue_per_session"] == 35.0
    assert kpis[(2012, 4)]["product2_orders"] == 1
    margin = {(r["yr"], r["mo"]): r.asDict()
              for r in conversion.product_revenue_margin(s, o).collect()}
    assert margin[(2012, 4)]["product2_revenue"] == Decimal("59.99")
    assert margin[(2012, 4)]["product2_margin"] is None
    assert margin[(2012, 3)]["product1_margin"] == Decimal("30.50")


def test_hour_profile_averages_only_hours_with_sessions(spark):
    s = sessions_df(spark, [
        (1, ts("2012-04-02 10:15:00"), None, None, None, "desktop"),   # Monday
        (2, ts("2012-04-02 10:45:00"), None, None, None, "desktop"),
        (3, ts("2012-04-09 10:05:00"), None, None, None, "desktop"),   # next Monday
        (4, ts("2012-04-08 10:05:00"), None, None, None, "desktop"),   # Sunday
    ])
    rows = {r["hr"]: r.asDict() for r in seasonality.hourly_weekday_sessions(s).collect()}
    assert list(rows) == [10]
    assert rows[10]["mon"] == 1.5 and rows[10]["sun"] == 1.0 and rows[10]["tue"] is None
    assert rows[10]["avg_overall"] == 1.3
