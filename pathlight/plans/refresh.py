"""Incremental upkeep of the stored monthly order report.

New data arrives in batches of days (sessions of those days with their orders).  A refresh:

1. merges the batch's sessions into a session store partitioned by session month and its
   orders into an order store partitioned by the month of their session (both by id, so a
   replayed day adds nothing; orders of unknown sessions cannot be placed in a month and are
   left out, as the report leaves them out);
2. finds the months the batch touches -- a handful for a day's batch, so the list is small
   and reaches the scans as partition filters;
3. recomputes :func:`monthly_order_kpis` for exactly those months from the stores and
   overwrites only their partitions of the stored report.

Each month is recomputed whole from its stored rows, so batches may come in any order and
the final report equals the report over all the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.plans.conversion import monthly_order_kpis
from pathlight.sources.ingest import merge_new_rows, read_stored

SESSION_ID = "website_session_id"
MONTH = "session_month"

REPORT_COLUMNS = ("yr", "mo", "orders", "conv_rt", "revenue_per_session", "product1_orders",
                  "product2_orders", "product3_orders", "product4_orders")


class MonthlyReportStore:
    """Stores below ``root``: ``sessions/``, ``orders/`` and the report in ``report/``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.sessions_path = os.path.join(root, "sessions")
        self.orders_path = os.path.join(root, "orders")
        self.report_path = os.path.join(root, "report")

    def refresh(self, sessions: DataFrame, orders: DataFrame) -> None:
        """Merge one batch and rewrite the report months it touches."""
        spark = self.spark
        month_of = F.date_trunc("month", F.col("created_at")).cast("date")
        stored_sessions = merge_new_rows(
            spark, self.sessions_path,
            sessions.select(SESSION_ID, "created_at"), SESSION_ID, (MONTH, month_of))
        placed = orders.join(
            stored_sessions.select(SESSION_ID, MONTH), SESSION_ID, "inner")
        stored_orders = merge_new_rows(spark, self.orders_path, placed, "order_id", (MONTH, F.col(MONTH)))

        touched_rows = (sessions.select(month_of.alias(MONTH))
                        .unionByName(placed.select(MONTH)).distinct().collect())
        touched = sorted(r[MONTH] for r in touched_rows)
        if not touched:
            return
        in_months = F.col(MONTH).isin(touched)
        month_sessions = stored_sessions.where(in_months)
        month_orders = stored_orders.where(in_months).drop(MONTH)
        report = monthly_order_kpis(month_sessions.drop(MONTH), month_orders)
        (report.hint("rebalance", "yr", "mo")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("yr", "mo").parquet(self.report_path))

    def report(self) -> DataFrame:
        stored = read_stored(self.spark, self.report_path)
        if stored is None:
            raise RuntimeError("no batch has been refreshed yet")
        return stored.select(*REPORT_COLUMNS).orderBy("yr", "mo")
