"""Cleaning, robots, page sequences, change points and rollups.  All hand-built rows are made up."""

import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np

from pathlight.plans import cleaning, exports, robots, rollup, trends
from pathlight.plans.workspace import new_run_dir
from pathlight.sources.tables import WebTables, read_web_tables
from tests.helpers import rows_of, sql_rows
from tests.test_semantics import sessions_df


def test_clean_values_stay_as_they_are(spark):
    values = [" HTTP://www.GSearch.com/ / ", "http://", "https://a.b/?q=1", "", " ", "?x", "/", "//", "/ /", " /Home/?a\nb",
              "/products/ ", "home/", "ÄB\t", "gsearch ", None]
    table = spark.createDataFrame([(v,) for v in values], "v string")
    rules = [cleaning.clean_tag, cleaning.clean_referer, cleaning.clean_page]
    once = table.select("v", *[r(table.v).alias(r.__name__) for r in rules])
    got = {r.v: r for r in once.collect()}
    assert got[values[0]].clean_referer == "https://www.gsearch.com"
    assert got["/"].clean_page == got["//"].clean_page == got["/ /"].clean_page == "/"
    assert got[" /Home/?a\nb"].clean_page == "/home" and got["home/"].clean_page == "home"
    assert got["gsearch "].clean_tag == "gsearch" and got["ÄB\t"].clean_tag == "Äb\t"
    assert all(got[v][r.__name__] is None for v in ("", " ") for r in rules) and got["?x"].clean_page is None
    again = once.select(*[r(once[r.__name__]).alias(r.__name__) for r in rules])
    assert rows_of(map(tuple, again.collect())) == rows_of(map(tuple, once.drop("v").collect()))


def test_published_tables_are_clean_and_whole(spark, odd_dir):
    t = read_web_tables(spark, odd_dir)
    listed = cleaning.run_clean_traffic_values(spark, odd_dir)
    clean = {(r.column_name, r.raw_value): r.clean_value for r in listed.collect()}
    stored = spark.table("clean_sessions")
    assert stored.columns == t.sessions.columns and stored.count() == t.sessions.count()
    raw = Counter(clean.get(("utm_source", r[0])) for r in t.sessions.select("utm_source").collect())
    assert raw == Counter(r[0] for r in stored.select("utm_source").collect())
    assert spark.table("clean_pageviews").count() == t.pageviews.select("website_pageview_id").distinct().count()


def test_reports_without_robots(spark, odd_dir):
    t = read_web_tables(spark, odd_dir)
    found = robots.automated_sessions(t.pageviews)
    assert rows_of(map(tuple, found.collect())) == rows_of(sql_rows(odd_dir, robots.AUTOMATED_SESSIONS_SQL)[1])
    people = WebTables(t.sessions.join(found, "website_session_id", "left_anti"),
                       t.pageviews.join(found, "website_session_id", "left_anti"), t.orders)
    out = new_run_dir(spark, "test")
    long = robots.robot_excluded_reports(people, new_run_dir(spark, "test"), out).collect()
    assert all(os.path.exists(os.path.join(out, name)) for name in exports.dashboard_reports(people))
    kpis = {(r.yr, r.mo, r.measure): r.value for r in long if r.report == "monthly_order_kpis"}
    plain = exports.dashboard_reports(people)["monthly_order_kpis"].collect()
    assert len(kpis) == 7 * len(plain)
    assert all(kpis[r.yr, r.mo, m] == r[m] for r in plain for m in ("orders", "conv_rt", "revenue_per_session"))
    assert not any(r.measure == "types_of_traffic_sources" for r in long)


def subsequences(path, longest):
    return {tuple(path[i] for i in places) for n in range(1, longest + 1) for places in combinations(range(len(path)), n)}

def test_cuts_are_the_best_of_all(spark):
    draw = np.random.default_rng(3)
    for n in (1, 2, 5, 8):
        for _ in range(20):
            x, cost = draw.integers(0, 3, n).astype(float), draw.choice([0.0, 0.3, 1.0])

            def price(cuts):
                edges = [0, *cuts, n]
                return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + cost * len(cuts)

            ways = [c for k in range(n) for c in combinations(range(1, n), k)]
            assert tuple(trends.best_cuts(x, cost)) == min(ways, key=lambda c: (round(price(c), 9), len(c), c))


def test_planted_shift_is_found_and_steady_traffic_has_none(spark):
    rows, start = [], np.datetime64("2013-01-07T10:00:00")
    for day in range(7 * 20):
        for channel, n in ((None, 3), ("socialbook", 2 if day < 70 else 9)):
            rows += [(len(rows) + i, (start + np.timedelta64(day, "D")).item(), channel, None, None, None) for i in range(n)]
    found = trends.traffic_change_points(sessions_df(spark, rows)).collect()
    assert [(r.channel, str(r.week_start), r.mean_before, r.mean_after) for r in found] == [
        ("social media marketing", "2013-03-18", 14.0, 63.0)]


def test_estimates_of_the_rollup_lie_within_their_error(spark, odd_dir):
    found = rollup.run_distinct_session_rollup(spark, odd_dir)
    got = {(r.period, r.period_start, r.pageview_url): r.sessions_est for r in found.collect()}
    exact = {row[:3]: row[3] for row in sql_rows(odd_dir, rollup.DISTINCT_SESSIONS_SQL)[1]}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= (2 if n < 40 else 0.05 * n) for k, n in exact.items())
