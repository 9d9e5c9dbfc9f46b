"""Page reach against a direct linear solve, and approximate statistics against exact ones."""

import numpy as np

from pathlight.plans import approx, reach
from pathlight.plans.reach import EXIT, TARGET, page_moves
from pathlight.sources.tables import read_web_tables
from tests.helpers import duck


def solve_reach(moves):
    """Exact absorbing-chain solution with numpy, from the move counts."""
    out = {}
    for src, dst, n in moves:
        out.setdefault(src, {})[dst] = out.setdefault(src, {}).get(dst, 0) + n
    states = sorted(s for s in out if s != TARGET)
    idx = {s: i for i, s in enumerate(states)}
    a = np.eye(len(states))
    b = np.zeros(len(states))
    for s in states:
        total = sum(out[s].values())
        for dst, n in out[s].items():
            p = n / total
            if dst == TARGET:
                b[idx[s]] += p
            elif dst != EXIT:
                a[idx[s], idx[dst]] -= p
    x = np.linalg.solve(a, b)
    result = {s: x[idx[s]] for s in states}
    result[TARGET] = 1.0
    return result


def test_reach_matches_linear_solve(spark, small_dir):
    pv = read_web_tables(spark, small_dir).pageviews
    moves = [tuple(r) for r in page_moves(pv).collect()]
    want = solve_reach(moves)
    got = {r["pageview_url"]: r["reach"] for r in reach.page_reach_probability(pv).collect()}
    assert set(got) == set(want)
    for url, value in want.items():
        assert abs(got[url] - value) < 1e-9, url


def test_reach_on_made_up_paths(spark):
    from pathlight.sources.tables import PAGEVIEWS, TABLE_SCHEMAS
    # Made-up sessions: two of three /cart visitors confirm; /home always goes to /cart;
    # the url-less last view of session 3 is dropped, so /cart is where it exits.
    rows = [(1, None, 1, "/home"), (2, None, 1, "/cart"), (3, None, 1, TARGET),
            (4, None, 2, "/home"), (5, None, 2, "/cart"), (6, None, 2, TARGET),
            (7, None, 3, "/home"), (8, None, 3, "/cart"), (9, None, 3, None)]
    pv = spark.createDataFrame(rows, TABLE_SCHEMAS[PAGEVIEWS])
    got = {r["pageview_url"]: (r["reach"], r["out_moves"])
           for r in reach.page_reach_probability(pv).collect()}
    assert abs(got["/home"][0] - 2 / 3) < 1e-12 and got["/home"][1] == 3
    assert abs(got["/cart"][0] - 2 / 3) < 1e-12 and got["/cart"][1] == 3
    assert got[TARGET] == (1.0, 2)


def test_distinct_session_estimates_within_bounds(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        pv = read_web_tables(spark, data_dir).pageviews
        est = {(r["yr"], r["mo"], r["pageview_url"]): r["sessions_est"]
               for r in approx.approx_distinct_sessions_monthly(pv).collect()}
        exact = {(r[0], r[1], r[2]): r[3] for r in
                 duck(data_dir).execute(approx.EXACT_DISTINCT_SESSIONS_MONTHLY_SQL).fetchall()}
        assert set(est) == set(exact)
        for k, n in exact.items():
            assert abs(est[k] - n) <= (2 if n < 40 else 0.05 * n), k


def test_top_pages_are_exact_counts_ranked(spark, small_dir):
    pv = read_web_tables(spark, small_dir).pageviews
    got = [tuple(r) for r in approx.approx_top_pages(pv).collect()]
    exact = duck(small_dir).execute(approx.EXACT_MONTHLY_PAGE_VIEWS_SQL).fetchall()
    by_month = {}
    for yr, mo, url, n in exact:
        by_month.setdefault((yr, mo), []).append((-n, url))
    want = []
    for (yr, mo), items in by_month.items():
        for rank, (neg, url) in enumerate(sorted(items)[:10], 1):
            want.append((yr, mo, rank, url, -neg))
    assert sorted(got) == sorted(want)


def test_page_quantiles_are_actual_values_in_order(spark, small_dir):
    t = read_web_tables(spark, small_dir)
    rows = approx.approx_pages_per_session_quantiles(t.sessions, t.pageviews).collect()
    assert rows
    for r in rows:
        assert 1 <= r["p50"] <= r["p90"] <= r["p99"]
        assert r["n"] > 0
