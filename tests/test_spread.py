"""Rows are dealt out by id before repeats are dropped, however few they are; all rows here are made up."""

import tempfile

import pytest
from pyspark.sql import functions as F

from pathlight.operators.pages import distinct_pageviews
from pathlight.plans.approx import approx_top_pages
from pathlight.plans.facts import session_summary
from pathlight.sources.ingest import classify_rows, merge_new_rows
from pathlight.sources.tables import PAGEVIEWS
from tests.test_semantics import orders_df, pageviews_df, sessions_df, ts


@pytest.fixture(scope="module")
def pageviews(spark):
    return pageviews_df(spark, [(i // 2, ts("2014-01-01 12:00:00"), i // 4, "/home") for i in range(400)])


def tasks(rows):
    """How many tasks hold some of ``rows``."""
    return rows.select(F.spark_partition_id()).distinct().count()


def partitions(spark):
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_distinct_pageviews(spark, pageviews):
    found = distinct_pageviews(pageviews)
    assert (found.count(), tasks(found)) == (200, partitions(spark))


def test_top_pages(pageviews):
    top = approx_top_pages(pageviews)
    assert [r.views_est for r in top.collect()] == [200]
    assert "REPARTITION_BY_NUM" in top._jdf.queryExecution().executedPlan().toString()


def test_clean_load(spark, pageviews):
    found = classify_rows(PAGEVIEWS, pageviews, pageviews.select("website_session_id").distinct())
    assert (found.count(), tasks(found)) == (200, partitions(spark))


def test_session_facts(spark, pageviews):
    sessions = sessions_df(spark, [(i, ts("2014-01-01 12:00:00"), None, None, None, None) for i in range(100)])
    found = session_summary(sessions, pageviews, orders_df(spark, []))
    assert (found.where("pageviews = 2").count(), tasks(found)) == (100, partitions(spark))


def test_merge(spark, pageviews):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/pageviews"
    for delivery in (pageviews.where("website_pageview_id < 100"), pageviews):
        stored = merge_new_rows(spark, store, delivery, "website_pageview_id")
    assert stored.count() == 200
    assert stored.select(F.input_file_name()).distinct().count() == 2 * partitions(spark)
