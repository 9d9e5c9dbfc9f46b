"""The dashboard reports without sessions that look automated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.operators.pages import PV_ID, SESSION_ID, URL
from pathlight.plans.exports import GROWING_REPORTS, dashboard_reports
from pathlight.plans.outputs import stored_report, write_report_csv
from pathlight.plans.workspace import new_export_dir, new_run_dir, save_named_table
from pathlight.sources.tables import WebTables, read_web_tables

#: More pageviews than people make in a session, and a page that only robots ask for.
MOST_PAGEVIEWS = 100
ROBOTS_PAGE = "/robots.txt"

REPORT_KEYS = {"yr": "int", "mo": "int", "device_type": "string", "hr": "int", "utm_source": "string",
               "utm_campaign": "string", "http_referer": "string"}
#: A label, neither key nor measure.
LABELS = ("types_of_traffic_sources",)


def automated_sessions(pageviews: DataFrame, most_pageviews: int = MOST_PAGEVIEWS, page: str = ROBOTS_PAGE
                       ) -> DataFrame:
    """``(website_session_id)`` of sessions with more than ``most_pageviews`` pageviews or a view of
    ``page``."""
    return (pageviews.select(PV_ID, SESSION_ID, URL).distinct().groupBy(SESSION_ID)
            .agg(F.count("*").alias("views"), F.count_if(F.col(URL) == page).alias("robot_views"))
            .where((F.col("views") > most_pageviews) | (F.col("robot_views") > 0)).select(SESSION_ID))


def in_long_form(report: DataFrame, name: str) -> DataFrame:
    """One row for each row and measure of ``report``, with its keys; keys it doesn't have are NULL."""
    measures = [c for c in report.columns if c not in REPORT_KEYS and c not in LABELS]
    keys = [F.col(k) if k in report.columns else F.lit(None).cast(kind).alias(k) for k, kind in REPORT_KEYS.items()]
    return (report.select(F.lit(name).alias("report"), *keys, *[F.col(m).cast("double").alias(m) for m in measures])
            .unpivot(["report", *REPORT_KEYS], measures, "measure", "value"))


def robot_excluded_reports(tables: WebTables, run_dir: str, out_dir: str) -> DataFrame:
    """All dashboard reports as if automated sessions had never been recorded, in long form.

    The sessions left out are stored below ``run_dir`` as ``automated_sessions``; each report is computed once
    and also written as CSV below ``out_dir``.
    """
    robots = save_named_table(automated_sessions(tables.pageviews), run_dir, "automated_sessions")
    people = WebTables(tables.sessions.join(robots, SESSION_ID, "left_anti"), tables.pageviews, tables.orders)
    parts = []
    for name, report in dashboard_reports(people).items():
        one_file = name not in GROWING_REPORTS
        stored = stored_report(report, f"people-{name}", one_file)
        keys = [k for k in REPORT_KEYS if k in report.columns]
        write_report_csv(stored if one_file else stored.orderBy(*keys), out_dir, name, one_file)
        parts.append(in_long_form(stored, name))
    return reduce(DataFrame.unionByName, parts)


def run_robot_excluded_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return robot_excluded_reports(read_web_tables(spark, data_dir), new_run_dir(spark, "robot-excluded-reports"),
                                  new_export_dir(spark, "robot-excluded-reports"))


# --- reference SQL (DuckDB) ----------------------------------------------------------------

AUTOMATED_SESSIONS_SQL = """
SELECT website_session_id FROM website_pageviews GROUP BY 1
HAVING count(DISTINCT website_pageview_id) > 100 OR coalesce(bool_or(pageview_url = '/robots.txt'), false)
"""
