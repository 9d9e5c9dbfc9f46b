"""Stored jobs: clean load, idempotent merges, fact-table upsert, refresh, export, streams."""

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from pathlight.plans import conversion, exports, facts
from pathlight.plans.outputs import write_report_csv
from pathlight.plans.refresh import MonthlyReportStore
from pathlight.sources.ingest import clean_table, in_partitions, load_web_tables, merge_new_rows
from pathlight.sources.tables import PAGEVIEWS, SESSIONS, read_web_tables
from pathlight.streaming import jobs
from tests.helpers import rows_of
from tests.test_semantics import orders_df, pageviews_df, sessions_df, ts


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_clean_load_separates_bad_and_orphan_rows(spark, odd_dir):
    out = os.path.join(fresh(), "load")
    summary = {r["table_name"]: r.asDict() for r in load_web_tables(spark, odd_dir, out).collect()}
    raw = read_web_tables(spark, odd_dir)
    assert summary[SESSIONS]["orphan_rows"] == 0
    for name, df in ((SESSIONS, raw.sessions), (PAGEVIEWS, raw.pageviews)):
        s = summary[name]
        assert s["rows_read"] == df.count()
        assert s["rows_kept"] == clean_table(spark, out, name).count()
        assert (s["rows_read"] - s["duplicate_rows"] - s["bad_rows"] - s["orphan_rows"]
                == s["rows_kept"])
    kept = clean_table(spark, out, PAGEVIEWS)
    assert kept.join(raw.sessions, "website_session_id", "left_anti").count() == 0


def test_merge_keeps_each_id_once_whatever_the_order(spark, odd_dir):
    pv = read_web_tables(spark, odd_dir).pageviews
    cut = pv.approxQuantile("website_pageview_id", [0.5], 0.0)[0]
    k = F.col("website_pageview_id")
    late, early = pv.where(k >= cut), pv.where(k <= cut)
    store = os.path.join(fresh(), "pv")
    for delivery in (late, early, late, early):
        merge_new_rows(spark, store, delivery, "website_pageview_id",
                       ("view_date", F.to_date("created_at")))
    stored = spark.read.parquet(store).drop("view_date")
    assert stored.count() == pv.select("website_pageview_id").distinct().count()
    assert rows_of(stored.select(*pv.columns).collect()) == rows_of(pv.distinct().collect())


def test_merge_reads_only_the_days_of_a_delivery(spark):
    store, day = os.path.join(fresh(), "rows"), ("day", F.to_date("at"))
    rows = spark.sql("SELECT id, IF(id = 5, NULL, timestamp_ntz'2020-01-01 12:00:00' + make_dt_interval(id)) AS at "
                     "FROM range(6)")
    merge_new_rows(spark, store, rows, "id", day)
    for wanted in ([2], [5], [1, 5], []):
        delivery = rows.where(F.col("id").isin(wanted))
        read = in_partitions(spark.read.parquet(store), "day", delivery.withColumn(*day))
        assert sorted(r.id for r in read.collect()) == wanted
        if wanted:
            plan = read._jdf.queryExecution().executedPlan().toString()
            assert "day" in plan.split("PartitionFilters: [")[1].split("]")[0]
        assert merge_new_rows(spark, store, delivery, "id", day).count() == 6


def test_upsert_equals_full_build(spark, odd_dir):
    t = read_web_tables(spark, odd_dir)
    cut = t.sessions.approxQuantile("website_session_id", [0.5], 0.0)[0]
    sid = F.col("website_session_id")
    store = facts.SessionSummaryStore(spark, fresh())
    # Pageviews and orders all arrive with the first batch, before half of their sessions.
    store.merge(t.sessions.where(sid >= cut), t.pageviews, t.orders)
    store.merge(t.sessions.where(sid < cut), t.pageviews.limit(0), t.orders.limit(0))
    store.merge(t.sessions.where(sid >= cut), t.pageviews, t.orders)
    full = facts.session_summary(t.sessions, t.pageviews, t.orders)
    assert rows_of(store.table().collect()) == rows_of(full.collect())


def test_late_rows_reach_sessions_far_apart(spark):
    # Made-up ids in different ranges, so that a merge leaves some of the stored rows unread.
    first, second, third = 7, 5 << 20, 9 << 20
    s = sessions_df(spark, [(i, ts(f"2014-01-0{n} 12:00:00"), None, None, None, None)
                            for n, i in enumerate((first, second, third), 1)])
    pv = pageviews_df(spark, [(1, None, first, "/home"), (2, None, second, "/home"), (3, None, second, "/cart"),
                              (4, None, third, None), (5, None, 2 << 20, "/home")])
    o = orders_df(spark, [(1, second, 1, Decimal("9.99"), None), (2, third, None, None, None)])
    store = facts.SessionSummaryStore(spark, fresh())
    key = F.col("website_session_id")
    store.merge(s.where(key < third), pv.where("website_pageview_id < 3"), o.where(key == third))
    store.merge(s.where(key == third), pv.where("website_pageview_id <> 3"), o.limit(0))
    store.merge(s.limit(0), pv.where("website_pageview_id = 3"), o)
    assert rows_of(store.table().collect()) == rows_of(facts.session_summary(s, pv, o).collect())


def test_refresh_equals_full_report(spark, odd_dir):
    t = read_web_tables(spark, odd_dir)
    day = F.to_date("created_at")
    mid = t.sessions.select(F.datediff(day, F.lit("1970-01-01").cast("date")).alias("d")) \
        .approxQuantile("d", [0.5], 0.0)[0]
    first = F.datediff(day, F.lit("1970-01-01").cast("date")) < mid
    store = MonthlyReportStore(spark, fresh())
    for cond in (~first, first, ~first):
        s = t.sessions.where(cond)
        store.refresh(s, t.orders.join(s.select("website_session_id"), "website_session_id",
                                       "left_semi"))
    full = conversion.monthly_order_kpis(t.sessions, t.orders)
    assert rows_of(store.report().collect()) == rows_of(full.collect())


def test_single_days_in_any_order_give_the_full_report(spark):
    # Made-up days; the first to arrive has no orders.
    days = {"2013-01-31": [1, 2], "2013-02-01": [3], "2012-12-05": [4, 5]}
    orders = {2: (10, 1, Decimal("9.99")), 3: (11, 2, None), 5: (12, None, Decimal("1.00"))}
    s = sessions_df(spark, [(i, ts(f"{d} 23:59:59"), None, None, None, None) for d, ids in days.items() for i in ids])
    o = orders_df(spark, [(o, i, product, price, None) for i, (o, product, price) in orders.items()])
    store = MonthlyReportStore(spark, fresh())
    store.refresh(s.where("website_session_id = 1"), o.limit(0))
    for ids in ([3], [4, 5], [1, 2], [3]):
        wanted = F.col("website_session_id").isin(ids)
        store.refresh(s.where(wanted), o.where(wanted))
    assert rows_of(store.report().collect()) == rows_of(conversion.monthly_order_kpis(s, o).collect())


def test_exported_values_read_back_as_they_were(spark, odd_dir):
    tables, root = read_web_tables(spark, odd_dir), fresh()
    for name, report in exports.dashboard_reports(tables).items():
        path = write_report_csv(report, root, name, one_file=name not in exports.GROWING_REPORTS)
        # Empty fields are NULL; empty strings are quoted, and read as a word of their own here.
        stored = spark.read.schema(report.schema).option("header", True).option("emptyValue", "(empty)").csv(path)
        expected = [["(empty)" if v == "" else v for v in row] for row in report.collect()]
        assert rows_of(map(tuple, stored.collect())) == rows_of(expected)


def test_dashboard_export_writes_every_report(spark, small_dir):
    out = os.path.join(fresh(), "dash")
    tables = read_web_tables(spark, small_dir)
    written = {r["report"]: r["rows_written"]
               for r in exports.export_dashboard(spark, tables, out).collect()}
    reports = exports.dashboard_reports(tables)
    assert set(written) == set(reports)
    for name, df in reports.items():
        assert written[name] == df.count()
        with open(next(os.path.join(out, name, f) for f in os.listdir(os.path.join(out, name))
                       if f.endswith(".csv"))) as fh:
            assert fh.readline().strip().split(",")[0] == df.columns[0]


def test_streamed_session_summary_survives_restart(spark, odd_dir):
    t = read_web_tables(spark, odd_dir)
    root = fresh()
    incoming, table, ckpt = (os.path.join(root, x) for x in ("in", "table", "ckpt"))
    cut = t.pageviews.approxQuantile("website_pageview_id", [0.5], 0.0)[0]
    k = F.col("website_pageview_id")
    schema = t.pageviews.schema
    for i, part in enumerate([t.pageviews.where(k >= cut), t.pageviews.where(k < cut),
                              t.pageviews.where(k >= cut)]):
        part.write.parquet(os.path.join(incoming, f"delivery-{i}"))
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .parquet(os.path.join(incoming, "delivery-*")))
        q = jobs.start_session_summary(stream, t.sessions, table, ckpt, {"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None
    got = jobs.session_summary_table(spark, table)
    known = t.pageviews.join(t.sessions.select("website_session_id"), "website_session_id",
                             "left_semi")
    want = facts.session_summary(t.sessions, known, t.orders.limit(0)).where("pageviews > 0") \
        .select(*jobs.SESSION_SUMMARY_COLUMNS)
    assert rows_of(got.collect()) == rows_of(want.collect())
