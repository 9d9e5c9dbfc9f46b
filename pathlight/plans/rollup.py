"""Distinct sessions per page for any period, from small daily summaries.

Distinct counts of days don't add up to those of a month, since a session may span days.  Sketches do:
a day's sketch holds what its sessions' ids hash to in at most 16 KB, and merging days
gives the sketch of the month.  The pageviews are read once, when their day is summarised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.operators.pages import SESSION_ID, URL
from pathlight.plans.workspace import new_run_dir, save_named_table
from pathlight.sources.tables import read_web_tables

#: 2 ** 14 counters a sketch: a standard error of 0.8 %.
SKETCH_BITS = 14


def daily_sketches(pageviews: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``(day, pageview_url, sessions)``: a sketch of the sessions that viewed each page on each day."""
    return (pageviews.where("created_at IS NOT NULL").groupBy(F.to_date("created_at").alias("day"), URL)
            .agg(F.hll_sketch_agg(SESSION_ID, bits).alias("sessions")))


def distinct_sessions(sketches: DataFrame, period: str) -> DataFrame:
    """Estimated sessions per page in each ``day``, ``month`` or ``year``, from daily sketches alone."""
    start = F.col("day") if period == "day" else F.trunc("day", period)
    return (sketches.groupBy(start.alias("period_start"), URL)
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("sessions_est"))
            .select(F.lit(period).alias("period"), "period_start", URL, "sessions_est"))


def distinct_session_rollup(pageviews: DataFrame, run_dir: str) -> DataFrame:
    """Store a sketch per day and page below ``run_dir`` and estimate days, months and years from them."""
    stored = save_named_table(daily_sketches(pageviews), run_dir, "daily_session_sketches")
    return reduce(DataFrame.unionByName, [distinct_sessions(stored, p) for p in ("day", "month", "year")])


def run_distinct_session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_session_rollup(read_web_tables(spark, data_dir).pageviews, new_run_dir(spark, "session-rollup"))


# --- reference SQL (DuckDB) ----------------------------------------------------------------

#: Exact counts, which the estimates come near to.
DISTINCT_SESSIONS_SQL = """
SELECT p AS period, date_trunc(p, created_at)::DATE AS period_start, pageview_url,
    count(DISTINCT website_session_id) AS sessions
FROM website_pageviews, (VALUES ('day'), ('month'), ('year')) t(p) WHERE created_at IS NOT NULL GROUP BY ALL
"""
