"""Structured Streaming versions of the session, hourly, funnel and revenue aggregates.

Every job takes a streaming DataFrame (pageviews, sessions or orders arriving in any order),
keeps its aggregate as Spark streaming state (the session summary: as stored pageviews), and
writes each micro-batch's changed rows to a :class:`~pathlight.streaming.sink.ChangeTable`
through ``foreachBatch``; progress lives in the checkpoint folder, so a stopped job resumes
where it left off and a replayed batch overwrites its own output.

* Late rows are never dropped by the update-mode jobs: their state has no watermark, so a
  row arriving long after later ones still updates its key.  The state grows with the
  number of keys (sessions, hours, months); use the RocksDB state store for large runs.
* Repeated deliveries: a session or order id is remembered once seen (``dropDuplicates`` on
  the id), so copies arriving far apart still count once.  Pageviews are too many for that:
  the session summary keeps them in a :class:`~pathlight.streaming.views.ViewLog`.  The
  funnel flags are a ``max`` of 0/1 values, which repeats cannot change, so that job keeps
  no id state.
* :func:`start_hourly_sessions_watermark` is the bounded-state variant: each hour closes
  once the watermark passes it plus a lateness allowance, is written once in append mode,
  and sessions arriving later are dropped.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pathlight.functions.calendar import weekday
from pathlight.operators.orders import MONEY_SUM, margin_expr
from pathlight.operators.pages import session_page_counts
from pathlight.operators.periods import known_sessions, ts_literal
from pathlight.plans.funnel import FUNNEL_PAGES, funnel_cohort, step_counts
from pathlight.streaming.sink import BATCH, ChangeTable
from pathlight.streaming.views import ViewLog

SESSION_ID = "website_session_id"
URL = "pageview_url"

SESSION_SUMMARY_COLUMNS = ("website_session_id", "pageviews", "first_pageview_id",
                           "landing_page", "bounced")
HOURLY_COLUMNS = ("session_date", "hr", "weekday", "sessions")
REVENUE_COLUMNS = ("yr", "mo", "orders", "revenue", "margin")
FLAG_COLUMNS = (SESSION_ID, *[p.made_it for p in FUNNEL_PAGES])


def _start(changes: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str,
           name: str, trigger: dict | None) -> StreamingQuery:
    writer = (changes.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .queryName(name)
              .foreachBatch(write_batch))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# --- per-session summary -------------------------------------------------------------------

def start_session_summary(pageview_stream: DataFrame, sessions: DataFrame, table_path: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Page count, lowest pageview id and its url per known session; each micro-batch counts the
    sessions again that it brings pageviews of."""
    table = ChangeTable(table_path, [SESSION_ID])
    log = ViewLog(pageview_stream.sparkSession, os.path.join(checkpoint, "pageviews"))

    def update(batch: DataFrame, batch_id: int) -> None:
        views = log.add(batch, batch_id)
        changed = views.where(F.col(BATCH) == batch_id).select(SESSION_ID).distinct()
        summary = known_sessions(known_sessions(session_page_counts(views), changed), sessions)
        table.write_batch(summary.withColumn("bounced", F.col("pageviews") == 1), batch_id)

    return _start(pageview_stream, update, checkpoint, "session_summary", trigger)


def session_summary_table(spark, table_path: str) -> DataFrame | None:
    return ChangeTable(table_path, [SESSION_ID]).current(spark, SESSION_SUMMARY_COLUMNS)


# --- hourly sessions -----------------------------------------------------------------------

def _hour_keys(ts: str = "created_at") -> list:
    return [F.to_date(ts).alias("session_date"), F.hour(ts).alias("hr")]


def start_hourly_sessions(session_stream: DataFrame, table_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Sessions per calendar hour; a late session updates its hour's row."""
    changes = (session_stream.select(SESSION_ID, "created_at")
               .dropDuplicates([SESSION_ID])
               .groupBy(*_hour_keys())
               .agg(F.count(F.lit(1)).alias("sessions")))
    return _start(changes, ChangeTable(table_path, ["session_date", "hr"]).write_batch, checkpoint,
                  "hourly_sessions", trigger)


def hourly_sessions_table(spark, table_path: str) -> DataFrame | None:
    current = ChangeTable(table_path, ["session_date", "hr"]).current(
        spark, ("session_date", "hr", "sessions"))
    if current is None:
        return None
    return current.select("session_date", "hr", weekday("session_date").alias("weekday"),
                          "sessions")


def start_hourly_sessions_watermark(session_stream: DataFrame, output_path: str,
                                    checkpoint: str, lateness: str = "2 hours",
                                    trigger: dict | None = None) -> StreamingQuery:
    """Hourly counts that close each hour once the watermark (latest session start seen
    minus ``lateness``) passes its end; closed hours are appended to Parquet once and
    sessions arriving after their hour closed are dropped, so state stays bounded."""
    # Wall-clock times are counted in seconds, so the session's time zone can't shift an hour.
    seconds = (F.col("created_at") - ts_literal("1970-01-01")).cast("interval second").cast("long")
    counts = (session_stream.select(SESSION_ID, F.timestamp_seconds(seconds).alias("event_time"))
              .withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("sessions")))
    hours = F.floor(F.unix_seconds("w.start") / 3600)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hours / 24).cast("int"))
    out = counts.select(day.alias("session_date"), F.pmod(hours, F.lit(24)).cast("int").alias("hr"),
                        weekday(day).alias("weekday"), "sessions")
    writer = (out.writeStream.outputMode("append").format("parquet")
              .option("path", output_path).option("checkpointLocation", checkpoint)
              .queryName("hourly_sessions_watermark"))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# --- funnel --------------------------------------------------------------------------------

def start_funnel_flags(pageview_stream: DataFrame, sessions: DataFrame, table_path: str,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per cohort session, whether it has viewed each funnel page so far (0/1 ``max``)."""
    cohort = sessions.where(funnel_cohort()).select(SESSION_ID)
    url = F.col(URL)
    changes = (pageview_stream.select(SESSION_ID, URL)
               .where(url.isin(*[p.url for p in FUNNEL_PAGES]))
               .join(cohort, SESSION_ID, "left_semi")
               .groupBy(SESSION_ID)
               .agg(*[F.max((url == p.url).cast("int")).alias(p.made_it)
                      for p in FUNNEL_PAGES]))
    return _start(changes, ChangeTable(table_path, [SESSION_ID]).write_batch, checkpoint,
                  "funnel_flags", trigger)


def funnel_counts_table(spark, table_path: str) -> DataFrame | None:
    """Step counts per segment from the current session flags: a session whose later
    ``/home`` view arrived has moved to the home segment."""
    flags = ChangeTable(table_path, [SESSION_ID]).current(spark, FLAG_COLUMNS)
    return None if flags is None else step_counts(flags)


# --- monthly revenue -----------------------------------------------------------------------

def start_monthly_revenue(order_stream: DataFrame, sessions: DataFrame, table_path: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Orders, revenue and margin per month of the ordering session's start."""
    months = sessions.select(SESSION_ID, F.year("created_at").alias("yr"),
                             F.month("created_at").alias("mo"))
    changes = (order_stream.dropDuplicates(["order_id"])
               .join(months, SESSION_ID, "inner")
               .groupBy("yr", "mo")
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.sum("price_usd").cast(MONEY_SUM).alias("revenue"),
                    F.sum(margin_expr()).cast(MONEY_SUM).alias("margin")))
    return _start(changes, ChangeTable(table_path, ["yr", "mo"]).write_batch, checkpoint,
                  "monthly_revenue", trigger)


def monthly_revenue_table(spark, table_path: str) -> DataFrame | None:
    return ChangeTable(table_path, ["yr", "mo"]).current(spark, REVENUE_COLUMNS)
