"""The dashboard run: the six dashboard reports, each handed over as a CSV folder.

Every run writes into a fresh folder below the export root (``pathlight.export.dir``, else the
shared work folder), one sub-folder per report, and returns how many data rows each file
holds, counted from what was written.  A dashboard reads the newest run folder, so a rerun
supersedes the previous files without this job deleting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.plans.conversion import (
    monthly_order_kpis,
    paid_search_conversion,
    product_revenue_margin,
)
from pathlight.plans.outputs import write_report_csv
from pathlight.plans.seasonality import hourly_weekday_sessions
from pathlight.plans.traffic import channel_mix_monthly, traffic_source_breakdown
from pathlight.plans.workspace import new_export_dir
from pathlight.sources.tables import WebTables, read_web_tables


#: Reports whose length grows with the traffic; the others have a row per month or hour.
GROWING_REPORTS = ("traffic_source_breakdown",)


def dashboard_reports(tables: WebTables) -> dict[str, DataFrame]:
    """The six dashboard reports with default parameters, each in its report's sort order."""
    s, o = tables.sessions, tables.orders
    return {
        "traffic_source_breakdown": traffic_source_breakdown(s),
        "paid_search_conversion": paid_search_conversion(s, o),
        "channel_mix_monthly": channel_mix_monthly(s).orderBy("yr", "mo"),
        "hourly_weekday_sessions": hourly_weekday_sessions(s),
        "monthly_order_kpis": monthly_order_kpis(s, o),
        "product_revenue_margin": product_revenue_margin(s, o),
    }


def export_dashboard(spark: SparkSession, tables: WebTables, out_dir: str) -> DataFrame:
    """Write each dashboard report as CSV below ``out_dir``; one row per report with the
    number of data rows written."""
    counts = []
    for name, report in dashboard_reports(tables).items():
        path = write_report_csv(report, out_dir, name, one_file=name not in GROWING_REPORTS)
        written = spark.read.option("header", True).csv(path)
        counts.append(written.agg(F.count(F.lit(1)).cast("long").alias("rows_written"))
                      .select(F.lit(name).alias("report"), "rows_written"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_dashboard_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_dashboard(spark, read_web_tables(spark, data_dir), new_export_dir(spark, "dashboard"))
