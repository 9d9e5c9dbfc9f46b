"""Streams that count pageviews per session: what they remember and what a restart changes."""

import tempfile

from pathlight.sources.tables import PAGEVIEWS, TABLE_SCHEMAS
from pathlight.streaming import alerts, jobs
from pathlight.streaming.views import ViewLog

SCHEMA = TABLE_SCHEMAS[PAGEVIEWS]


def views(spark, rows):
    """Pageviews from ``(id, session, url)``."""
    return spark.createDataFrame([(i, None, session, url) for i, session, url in rows], SCHEMA)


def deliver(spark, folder, rows, start):
    """Add a delivery and let the stream that ``start`` opens process it; returns its state operators."""
    views(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    query = start(spark.readStream.schema(SCHEMA).parquet(f"{folder}/in"))
    query.awaitTermination()
    assert query.exception() is None
    return [operator for progress in query.recentProgress for operator in progress["stateOperators"]]


def test_session_summary_needs_no_state_store(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sessions = spark.createDataFrame([(1,), (2,), (1 << 30,)], "website_session_id long")

    def start(stream):
        return jobs.start_session_summary(stream, sessions, f"{folder}/out", f"{folder}/state", {"availableNow": True})

    assert not deliver(spark, folder, [(7, 1, "/b"), (7, 1, "/b"), (8, 2, None), (9, 3, "/x")], start)
    assert not deliver(spark, folder, [(5, 1, "/a"), (7, 1, "/b"), (10, 1 << 30, "/c")], start)
    assert sorted(map(tuple, jobs.session_summary_table(spark, f"{folder}/out").collect())) == [
        (1, 2, 5, "/a", False), (2, 1, 8, None, True), (1 << 30, 1, 10, "/c", True)]


def test_an_alert_is_raised_once_and_needs_no_state_store(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def start(stream):
        return alerts.start_robot_alerts(stream, f"{folder}/out", f"{folder}/state", {"availableNow": True})

    def raised():
        return sorted(map(tuple, alerts.robot_alerts_table(spark, f"{folder}/out").collect()))

    sixty = [(i, 1, "/home") for i in range(60)]
    assert not deliver(spark, folder, [*sixty, (900, 2, "/robots.txt"), (901, 3, None)], start)
    assert raised() == [(2, 1)]
    deliver(spark, folder, [*sixty, *[(i, 1, None) for i in range(60, 100)], (902, 2, "/home")], start)
    assert raised() == [(2, 1)]
    deliver(spark, folder, [(i, 1, "/home") for i in range(100, 150)], start)
    deliver(spark, folder, [(i, 1, "/home") for i in range(150, 170)], start)
    assert raised() == [(1, 101), (2, 1)]


def test_a_repeated_micro_batch_replaces_its_first_attempt(spark):
    log = ViewLog(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/pageviews")
    log.add(views(spark, [(1, 1, "/a"), (2, 1 << 30, "/b")]), 0)
    for _ in range(2):
        again = log.add(views(spark, [(3, 1, "/c")]), 1)
        assert sorted(again.select("website_pageview_id", "batch_id").collect()) == [(1, 0), (3, 1)]
