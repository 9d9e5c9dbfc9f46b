"""Learned and statistical reports on traffic that the tests make up, with known answers."""

import math
import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from pathlight.plans import approx, landing, models
from pathlight.sources.tables import PAGEVIEWS, TABLE_SCHEMAS, read_web_tables
from pathlight.streaming import jobs
from tests.test_semantics import orders_df, pageviews_df, sessions_df, ts


def made_up_sessions(spark, rows):
    """Sessions from ``rows``, SQL that gives ``website_session_id``, ``created_at`` and more."""
    columns = ", ".join(f.name if f.name in rows else f"NULL AS {f.name}"
                        for f in TABLE_SCHEMAS["website_sessions"])
    schema = TABLE_SCHEMAS["website_sessions"]
    return spark.sql(f"SELECT {columns} FROM ({rows})").select(
        *[F.col(f.name).cast(f.dataType) for f in schema])


def test_conversion_model_finds_who_orders(spark):
    # Eight in ten mobile visitors order, one in ten others.
    sessions = made_up_sessions(spark, """
        SELECT id AS website_session_id, timestamp_ntz'2014-01-01 00:00:00' + make_dt_interval(0, id) AS created_at,
               IF(id % 2 = 0, 'mobile', 'desktop') AS device_type FROM range(4000)""")
    buyers = F.expr("IF(device_type = 'mobile', website_session_id DIV 2 % 10 < 8, website_session_id DIV 2 % 10 < 1)")
    bought = sessions.where(buyers).selectExpr(
        "website_session_id AS order_id", "website_session_id", "1L AS primary_product_id",
        "CAST(10 AS DECIMAL(12,2)) AS price_usd", "CAST(1 AS DECIMAL(12,2)) AS cogs_usd")
    pageviews = pageviews_df(spark, [(1, None, 0, "/home"), (2, None, 0, None), (3, None, 1, "")])
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "model")
    scored = models.session_conversion_model(sessions, pageviews, bought, folder)
    assert scored.count() == scored.select("website_session_id").distinct().count() == 4000
    means = dict(scored.where("held_out").groupBy(F.col("website_session_id") % 2).agg(F.avg("probability")).collect())
    assert abs(means[0] - 0.8) < 0.05 and abs(means[1] - 0.1) < 0.05
    quality = {r.held_out: r for r in models.conversion_quality(scored).collect()}
    assert quality[True].sessions + quality[False].sessions == 4000
    assert 600 < quality[True].sessions < 1000
    assert quality[True].auc > 0.8 and quality[True].log_loss < 0.5
    # The stored model gives the same probabilities again.
    again = PipelineModel.load(f"{folder}/model").transform(spark.read.parquet(f"{folder}/features"))
    first = again.orderBy("website_session_id").first()
    assert math.isclose(first.probability[1], scored.orderBy("website_session_id").first().probability)


def test_robots_are_told_by_volume_duration_and_pages(spark):
    s = sessions_df(spark, [(i, ts("2014-01-01 00:00:00"), None, None, None, "desktop") for i in (1, 2, 3)])
    views = [(i, ts("2014-01-01 00:00:00"), 1, "/home") for i in range(100)]       # 100 pages at once
    views += [(200, ts("2014-01-01 00:00:00"), 2, "/home"), (201, ts("2014-01-02 00:00:01"), 2, "/home")]
    views += [(300, None, 3, "/home"), (300, None, 3, "/home")]                    # one untimed view, twice
    views += [(400, ts("2014-01-01 00:00:00"), 4, "/robots.txt")]                  # not in the session table
    got = {r.website_session_id: r for r in models.robot_session_detection(
        s, pageviews_df(spark, views), volume_quantile=0.5).collect()}
    assert {i: r.reasons for i, r in got.items()} == {1: ["volume"], 2: ["duration"], 3: [], 4: ["robot_pages"]}
    assert [got[i].is_robot for i in (1, 2, 3, 4)] == [True, True, False, True]
    assert got[3].pageviews == 1 and got[4].device_type is None


def test_forecast_repeats_a_steady_week(spark):
    # Ten sessions on each weekday, three on Saturdays and Sundays, for twenty weeks.
    s = made_up_sessions(spark, """
        SELECT day * 10 + n AS website_session_id,
               timestamp_ntz'2014-01-06 12:00:00' + make_dt_interval(CAST(day AS INT)) AS created_at
        FROM (SELECT id AS day, explode(sequence(0, IF(id % 7 < 5, 9, 2))) AS n FROM range(140))""")
    rows = models.session_volume_forecast(s, horizon=14).collect()
    assert len(rows) == 14
    for r in rows:
        want = 10.0 if r.weekday < 5 else 3.0
        assert (r.sessions_forecast, r.low, r.high, r.backtest_mape) == (want, want, want, 0.0)


def bounce_test_tables(spark, home, lander):
    """Sessions that land on either page in the test window; ``home`` and ``lander`` give how many
    leave at once and how many look further."""
    pages, rows = [], []
    for url, (left, stayed) in (("/home", home), ("/lander-1", lander)):
        for n in range(left + stayed):
            i = len(rows)
            rows.append((i, ts("2012-07-01 10:00:00"), "gsearch", "nonbrand", None, "desktop"))
            pages += [(10 * i, None, i, url)] + ([(10 * i + 1, None, i, "/products")] if n >= left else [])
    return sessions_df(spark, rows), pageviews_df(spark, pages)


def test_bounce_difference_and_its_interval(spark):
    tables = bounce_test_tables(spark, home=(120, 80), lander=(90, 110))
    row = landing.ab_test_bounce_significance(*tables).first()
    assert (row.n1, row.b1, row.n2, row.b2) == (200, 120, 200, 90)
    z = (0.45 - 0.6) / math.sqrt(0.525 * 0.475 * (1 / 200 + 1 / 200))
    assert math.isclose(row.z, z, rel_tol=1e-6)
    assert math.isclose(row.p_value, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-5)
    interval = landing.ab_test_bootstrap_interval(*tables).first()
    error = 1.96 * math.sqrt(0.6 * 0.4 / 200 + 0.45 * 0.55 / 200)
    assert interval.replicates == 2000 and math.isclose(interval["diff"], -0.15)
    assert abs(interval.ci_low - (-0.15 - error)) < 0.02 and abs(interval.ci_high - (-0.15 + error)) < 0.02
    assert landing.ab_test_bootstrap_interval(*tables).first() == interval


def test_bounce_tests_without_a_variant(spark):
    tables = bounce_test_tables(spark, home=(3, 2), lander=(0, 0))
    assert landing.ab_test_bounce_significance(*tables).first().p_value is None
    assert landing.ab_test_bootstrap_interval(*tables).first().ci_low is None


def test_page_quantiles_are_within_their_rank_error(spark, small_dir):
    t = read_web_tables(spark, small_dir)
    accuracy = 50
    counts = t.pageviews.groupBy("website_session_id").agg(F.count_distinct("website_pageview_id").alias("n"))
    exact = {}
    for r in t.sessions.join(counts, "website_session_id").select("created_at", "n").collect():
        exact.setdefault((r.created_at.year, r.created_at.month), []).append(r.n)
    got = approx.approx_pages_per_session_quantiles(t.sessions, t.pageviews, accuracy).collect()
    assert {(r.yr, r.mo): r["n"] for r in got} == {month: len(n) for month, n in exact.items()}
    for r in got:
        values = exact[r.yr, r.mo]
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, upto = sum(v < value for v in values), sum(v <= value for v in values)
            assert below - len(values) / accuracy - 1 <= share * len(values) <= upto + len(values) / accuracy + 1


def test_late_sessions_are_left_out_once_their_hour_is_closed(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = TABLE_SCHEMAS["website_sessions"]
    deliveries = [["2014-01-01 10:05:00", "2014-01-01 10:50:00", "2014-01-01 11:10:00"],
                  ["2014-01-01 10:59:59", "2014-01-01 14:30:00"],    # 10 to 11 is still open
                  ["2014-01-01 10:30:00", "2014-01-01 20:00:00"],    # and now it is not
                  ["2014-01-01 20:10:00"]]
    for n, times in enumerate(deliveries):
        rows = [(10 * n + i, ts(t), None, None, None, None) for i, t in enumerate(times)]
        sessions_df(spark, rows).write.parquet(f"{folder}/in/{n}")
        stream = spark.readStream.schema(schema).parquet(f"{folder}/in/*")
        query = jobs.start_hourly_sessions_watermark(stream, f"{folder}/out", f"{folder}/state",
                                                     trigger={"availableNow": True})
        query.awaitTermination()
    got = spark.read.parquet(f"{folder}/out").collect()
    assert sorted((str(r.session_date), r.hr, r.sessions) for r in got) == [
        ("2014-01-01", 10, 3), ("2014-01-01", 11, 1), ("2014-01-01", 14, 1)]
