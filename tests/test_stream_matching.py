"""Streams of orders, confirmations and robots in small made-up deliveries."""

import os

from pathlight.plans.workspace import new_run_dir
from pathlight.sources.tables import ORDERS, PAGEVIEWS, TABLE_SCHEMAS
from pathlight.streaming import alerts, matching
from tests.test_semantics import orders_df, pageviews_df, sessions_df, ts

THANKS = "/thank-you-for-your-order"


def deliver(spark, root, name, table, number):
    table.write.parquet(os.path.join(root, name, f"delivery-{number}"))
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(os.path.join(root, name, "delivery-*"))


def test_orders_meet_their_confirmation_in_any_order(spark):
    root = new_run_dir(spark, "test")
    s = sessions_df(spark, [(1, ts("2013-01-01 23:50:00"), None, None, None, None),
                            (2, ts("2013-01-05 10:00:00"), None, None, None, None)])
    orders = [[(1, 1, 1, None, None), (3, 99, 1, None, None)], [(2, 2, 1, None, None), (2, 2, 1, None, None)]]
    views = [[(5, ts("2013-01-02 00:20:00"), 1, THANKS), (6, ts("2013-01-02 00:10:00"), 1, THANKS), (7, None, 1, THANKS)],
             [(8, ts("2013-01-05 11:00:01"), 2, THANKS), (9, ts("2013-01-05 10:30:00"), 2, "/home")]]
    for number in (0, 1):
        streams = (deliver(spark, root, ORDERS, orders_df(spark, orders[number]), number),
                   deliver(spark, root, PAGEVIEWS, pageviews_df(spark, views[number]), number))
        matching.start_order_matching(*streams, s, f"{root}/table", f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    found = matching.order_matching_table(spark, f"{root}/table").orderBy("order_id").collect()
    assert [tuple(r) for r in found] == [(1, 1, ts("2013-01-01 23:50:00"), ts("2013-01-02 00:10:00")),
                                         (2, 2, ts("2013-01-05 10:00:00"), None)]


def test_one_alert_per_robot_also_after_a_restart(spark):
    root = new_run_dir(spark, "test")
    people = [(i, None, 5, "/home") for i in range(1000, 1100)]
    deliveries = [[(i, None, 7, "/home") for i in range(60)] + people,
                  [(i, None, 7, "/home") for i in range(50, 130)] + people + [(2000, None, 8, "/robots.txt")],
                  [(i, None, 7, "/robots.txt") for i in range(500, 510)] + [(2001, None, 8, None)]]
    for number, rows in enumerate(deliveries):
        stream = deliver(spark, root, PAGEVIEWS, pageviews_df(spark, rows), number)
        alerts.start_robot_alerts(stream, f"{root}/table", f"{root}/checkpoint", {"availableNow": True}).awaitTermination()
    found = [tuple(r) for r in alerts.robot_alerts_table(spark, f"{root}/table").collect()]
    assert sorted(found) == [(7, 101), (8, 1)]
