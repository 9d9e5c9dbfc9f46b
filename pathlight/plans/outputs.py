"""Exports for dashboards: one CSV folder per report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from pathlight.plans.workspace import new_export_dir, new_run_dir


def write_report_csv(report: DataFrame, root: str, name: str, one_file: bool = True) -> str:
    """Write ``report`` as CSV with a header row into ``<root>/<name>`` and return the path.

    Most reports have a row per month or hour and become one file in the report's sort order.  With
    ``one_file=False``, for reports that grow with the traffic, every part of the sorted report is a
    file with a header of its own, and the files' names follow the order.  NULL becomes an empty
    field while an empty string is written quoted, so the two stay apart.  The target folder
    must not exist yet: callers give each run its own ``root``.
    """
    path = os.path.join(root, name)
    ((report.coalesce(1) if one_file else report)
     .write
     .option("header", True)
     .option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .csv(path))
    return path


def stored_report(report: DataFrame, name: str, one_file: bool = True) -> DataFrame:
    """``report`` stored in a fresh folder and read back, so that it is computed once however often it
    is used."""
    path = os.path.join(new_run_dir(report.sparkSession, name), "report")
    (report.coalesce(1) if one_file else report).write.parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def exported(report: DataFrame, name: str) -> DataFrame:
    """Write ``report``, one row per month, hour or the like, as CSV into a new folder below the export
    root, and return it."""
    stored = stored_report(report, name)
    write_report_csv(stored, new_export_dir(report.sparkSession, name), name)
    return stored


def exported_in_parts(report: DataFrame, name: str, order: list) -> DataFrame:
    """Like ``exported``, for reports of any length: sorted by ``order`` in as many files as it takes."""
    stored = stored_report(report, name, one_file=False).orderBy(*order)
    write_report_csv(stored, new_export_dir(report.sparkSession, name), name, one_file=False)
    return stored
