"""When visitors come: sessions per calendar hour and the hour-by-weekday profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.functions.calendar import weekday
from pathlight.functions.ratios import ratio
from pathlight.plans.outputs import exported
from pathlight.sources.tables import read_web_tables

WEEKDAY_COLUMNS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def hourly_session_counts(sessions: DataFrame) -> DataFrame:
    """Sessions started in each calendar hour that has any (empty hours have no row).

    Columns: ``session_date``, ``hr``, ``weekday`` (Monday 0), ``sessions``.  Session ids are
    unique, so the count is combined map-side.
    """
    ts = F.col("created_at")
    return (
        sessions
        .groupBy(F.to_date(ts).alias("session_date"), F.hour(ts).alias("hr"))
        .agg(F.count(F.lit(1)).alias("sessions"))
        .select("session_date", "hr", weekday("session_date").alias("weekday"), "sessions")
    )


def hourly_weekday_sessions(sessions: DataFrame) -> DataFrame:
    """Mean sessions per hour of day, overall and per weekday, over hours that had sessions.

    Hours without sessions are absent rather than zero, so every non-NULL mean is at least 1.
    Means are sum / count rounded exactly to one place; a weekday without that hour is NULL.
    """
    hourly = hourly_session_counts(sessions)
    aggs = [F.sum("sessions").alias("n_all"), F.count(F.lit(1)).alias("d_all")]
    for i, name in enumerate(WEEKDAY_COLUMNS):
        on_day = F.col("weekday") == F.lit(i)
        aggs += [F.sum(F.when(on_day, F.col("sessions"))).alias(f"n_{name}"),
                 F.count_if(on_day).alias(f"d_{name}")]
    profile = hourly.groupBy("hr").agg(*aggs)
    return profile.select(
        "hr",
        ratio("n_all", "d_all", 1).alias("avg_overall"),
        *[ratio(f"n_{d}", f"d_{d}", 1).alias(d) for d in WEEKDAY_COLUMNS],
    ).orderBy("hr")


def run_hourly_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_session_counts(read_web_tables(spark, data_dir).sessions)


def run_hourly_weekday_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return exported(hourly_weekday_sessions(read_web_tables(spark, data_dir).sessions), "hourly_weekday_sessions")


HOURLY_SESSION_COUNTS_SQL = """
SELECT CAST(created_at AS DATE) AS session_date, CAST(hour(created_at) AS INT) AS hr,
       CAST(isodow(CAST(created_at AS DATE)) - 1 AS INT) AS weekday,
       COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions
GROUP BY 1, 2, 3
"""

HOURLY_WEEKDAY_SESSIONS_SQL = """
WITH h AS (
    SELECT CAST(created_at AS DATE) AS d, hour(created_at) AS hr,
           isodow(CAST(created_at AS DATE)) - 1 AS wd,
           COUNT(DISTINCT website_session_id) AS n
    FROM website_sessions GROUP BY 1, 2, 3
), a AS (
    SELECT hr, SUM(n) AS s, COUNT(*) AS c,
        SUM(n) FILTER (WHERE wd = 0) AS s0, COUNT(*) FILTER (WHERE wd = 0) AS c0,
        SUM(n) FILTER (WHERE wd = 1) AS s1, COUNT(*) FILTER (WHERE wd = 1) AS c1,
        SUM(n) FILTER (WHERE wd = 2) AS s2, COUNT(*) FILTER (WHERE wd = 2) AS c2,
        SUM(n) FILTER (WHERE wd = 3) AS s3, COUNT(*) FILTER (WHERE wd = 3) AS c3,
        SUM(n) FILTER (WHERE wd = 4) AS s4, COUNT(*) FILTER (WHERE wd = 4) AS c4,
        SUM(n) FILTER (WHERE wd = 5) AS s5, COUNT(*) FILTER (WHERE wd = 5) AS c5,
        SUM(n) FILTER (WHERE wd = 6) AS s6, COUNT(*) FILTER (WHERE wd = 6) AS c6
    FROM h GROUP BY hr
)
SELECT CAST(hr AS INT) AS hr,
    CAST((2 * s * 10 + c) // NULLIF(2 * c, 0) AS DOUBLE) / 10 AS avg_overall,
    CAST((2 * s0 * 10 + c0) // NULLIF(2 * c0, 0) AS DOUBLE) / 10 AS mon,
    CAST((2 * s1 * 10 + c1) // NULLIF(2 * c1, 0) AS DOUBLE) / 10 AS tue,
    CAST((2 * s2 * 10 + c2) // NULLIF(2 * c2, 0) AS DOUBLE) / 10 AS wed,
    CAST((2 * s3 * 10 + c3) // NULLIF(2 * c3, 0) AS DOUBLE) / 10 AS thu,
    CAST((2 * s4 * 10 + c4) // NULLIF(2 * c4, 0) AS DOUBLE) / 10 AS fri,
    CAST((2 * s5 * 10 + c5) // NULLIF(2 * c5, 0) AS DOUBLE) / 10 AS sat,
    CAST((2 * s6 * 10 + c6) // NULLIF(2 * c6, 0) AS DOUBLE) / 10 AS sun
FROM a ORDER BY hr
"""
