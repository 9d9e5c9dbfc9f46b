"""Page tests and order tracking on hand-built sessions.  All rows are made up."""

import math
from decimal import Decimal

from pathlight.plans import experiments, landing, reconciliation
from pathlight.plans.workspace import new_run_dir
from tests.helpers import rows_of, sql_rows
from tests.test_semantics import orders_df, pageviews_df, sessions_df, ts


def visits(spark, groups):
    """Sessions and pageviews for ``(page, device, start, sessions, bounces)`` groups."""
    sessions, views = [], []
    for page, device, start, n, bounces in groups:
        for i in range(n):
            number = len(sessions) + 1
            sessions.append((number, ts(start), "gsearch", "nonbrand", None, device))
            views += [(10 * number + k, ts(start), number, page) for k in range(1 if i < bounces else 2)]
    return sessions_df(spark, sessions), pageviews_df(spark, views)


def test_equal_visitors_reveal_an_effect_that_plain_rates_hide(spark):
    # On both devices the new page loses 10 points fewer visitors, but it got more of the mobile ones, who leave often.
    s, p = visits(spark, [("/home", "desktop", "2012-07-01 10:00:00", 80, 24), ("/home", "mobile", "2012-07-01 10:00:00", 20, 16),
                          ("/lander-1", "desktop", "2012-07-01 10:00:00", 20, 4), ("/lander-1", "mobile", "2012-07-01 10:00:00", 80, 56),
                          ("/home", None, "2012-07-01 10:00:00", 5, 0)])
    row = experiments.adjusted_landing_page_effect(s, p).first()
    assert row.strata == 2 and row.plain_diff > 0.15
    assert abs(row.adjusted_diff + 0.1) < 1e-12
    assert row.z < 0 and abs(row.p_value - math.erfc(abs(row.z) / math.sqrt(2))) < 1e-12
    alone = experiments.adjusted_landing_page_effect(s, p.where("pageview_url = '/home'")).first()
    assert alone.strata == 0 and alone.adjusted_diff is None and alone.z is None and alone.p_value is None


def test_adjusted_effect_matches_sql(spark, odd_dir):
    names, expected = sql_rows(odd_dir, experiments.ADJUSTED_LANDING_PAGE_EFFECT_SQL)
    found = experiments.run_adjusted_landing_page_effect(spark, odd_dir).select(*names)
    assert rows_of(map(tuple, found.collect())) == rows_of(expected)


def test_sequential_test_stops_early_and_stays_stopped(spark):
    s, p = visits(spark, [("/home", "desktop", "2012-06-20 10:00:00", 200, 180), ("/lander-1", "desktop", "2012-06-20 10:00:00", 200, 20),
                          ("/home", "desktop", "2012-08-28 10:00:00", 3000, 0), ("/lander-1", "desktop", "2012-08-28 10:00:00", 3000, 180)])
    looks = experiments.landing_page_sequential_test(s, p).orderBy("look").collect()
    assert [r.look for r in looks] == list(range(1, 12))
    assert looks[0].n1 == looks[9].n1 == 200 and looks[10].n1 == 3200
    assert looks[0].stopped and abs(looks[10].z) < looks[10].boundary and looks[10].stopped
    whole = landing.ab_test_bounce_significance(s, p).first()
    assert (looks[10].n1, looks[10].b1, looks[10].n2, looks[10].b2) == (whole.n1, whole.b1, whole.n2, whole.b2)
    assert looks[10].z == whole.z
    none = experiments.landing_page_sequential_test(s.limit(0), p).collect()
    assert len(none) == 11 and all(r.n1 == 0 and r.z is None and not r.stopped for r in none)


def test_order_tracking_exceptions_are_stored(spark):
    s = sessions_df(spark, [(i, ts("2013-05-01 10:00:00"), None, None, None, None) for i in (1, 2, 3)])
    p = pageviews_df(spark, [(i, None, i, "/thank-you-for-your-order") for i in (1, 2)] * 2)
    o = orders_df(spark, [(7, 1, 1, None, None), (8, 3, 1, None, None), (9, 99, 1, Decimal(5), None)] + [(9, 99, 1, Decimal(5), None)])
    found = reconciliation.order_tracking_reconciliation(s, p, o, new_run_dir(spark, "test"))
    assert rows_of(map(tuple, found.collect())) == rows_of([(2013, 5, 1, 1, 1, 1, None), (None, None, 0, 0, 1, 1, 5)])
    exceptions = {r.website_session_id: r.tracking for r in spark.table("order_tracking_exceptions").collect()}
    assert exceptions == {2: "confirmed_only", 3: "ordering_only", 99: "ordering_only"}
