"""What moved traffic and revenue: new levels, launches, and the parts of a month's change."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlight.functions.calendar import month_parts, week_start
from pathlight.functions.classify import channel
from pathlight.functions.ratios import money_ratio, ratio
from pathlight.operators.orders import MONEY_SUM, distinct_orders
from pathlight.plans.conversion import MAIN_PRODUCTS, sessions_with_orders
from pathlight.plans.traffic import CHANNEL_CASE_SQL
from pathlight.sources.tables import read_web_tables

SESSION_ID = "website_session_id"

#: How much better two levels must fit than one, in units of the series' own noise.
CUT_COST = 1.5
#: The share of all orders with which a product counts as launched.
LAUNCH_SHARE = 0.05


# --- new levels ----------------------------------------------------------------------------

def best_cuts(x: np.ndarray, cost_of_cut: float) -> list[int]:
    """Where to cut a series into runs, so that the squared distances to the runs' means and the cost
    of the cuts are least together.  Of equal ways the one with the fewest cuts, then with the
    earliest ones."""
    n = len(x)
    sums, squares = np.concatenate(([0.0], np.cumsum(x))), np.concatenate(([0.0], np.cumsum(x * x)))
    best, cuts, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for start in reversed(range(n)):
        ends = np.arange(start + 1, n + 1)
        total = sums[ends] - sums[start]
        spread = np.maximum(0, squares[ends] - squares[start] - total * total / (ends - start))
        costs = spread + best[ends] + np.where(ends < n, cost_of_cut, 0.0)
        equal = np.flatnonzero(costs <= costs.min() + 1e-9)
        ways = cuts[ends[equal]] + (ends[equal] < n)
        pick = equal[np.argmin(ways)]
        best[start], cuts[start], following[start] = costs[pick], ways.min(), ends[pick]
    found, at = [], following[0] if n else n
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def traffic_change_points(sessions: DataFrame, cut_cost: float = CUT_COST) -> DataFrame:
    """The weeks in which a channel's traffic moved to a new level.

    Levels are compared as logarithms, so doubling counts the same in a small channel and a large one.
    Only whole weeks count.  A channel's weeks, one number each, are cut in one task.
    """
    day = F.to_date("created_at")
    span = sessions.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    # The first Monday on or after the first date, and the last week that ends by the last date.
    first = week_start(F.date_add(F.lit(span.first).cast("date"), 6))
    last = F.date_sub(week_start(F.date_add(F.lit(span.last).cast("date"), 1)), 7)
    weekly = (sessions.groupBy(channel().alias("channel"), week_start("created_at").alias("week_start"))
              .agg(F.count("*").alias("sessions"))
              .withColumn("first", first).withColumn("last", last))

    def cut(weeks: pd.DataFrame) -> pd.DataFrame:
        start, end = pd.Timestamp(weeks["first"].iloc[0]), pd.Timestamp(weeks["last"].iloc[0])
        mondays = pd.date_range(start, end, freq="7D")
        counts = weeks.assign(at=pd.to_datetime(weeks["week_start"])).set_index("at")["sessions"].reindex(mondays, fill_value=0)
        counts = counts.to_numpy(float)
        x = np.log1p(counts)
        cuts = best_cuts(x, cut_cost * math.log(len(x)) * np.mean(np.diff(x) ** 2)) if len(x) > 1 else []
        edges = [0, *cuts, len(x)]
        means = [counts[a:b].mean() for a, b in zip(edges, edges[1:]) if b > a]
        return pd.DataFrame({"channel": weeks["channel"].iloc[0], "week_start": mondays[cuts].date,
                             "mean_before": means[:-1], "mean_after": means[1:]})

    return weekly.groupBy("channel").applyInPandas(
        cut, "channel string, week_start date, mean_before double, mean_after double")


# --- the parts of a change in revenue ------------------------------------------------------

def revenue_change_drivers(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each month's change in revenue, split into what the number of sessions, the channel mix,
    conversion and order value contributed.

    The four effects replace the old month's figures by the new ones in that order, so they add up to
    the change.  Months whose preceding month has no sessions have no row.
    """
    month = F.trunc(F.to_date("created_at"), "month")
    visits = sessions.select(SESSION_ID, month.alias("month"), channel().alias("channel"))
    cells = (sessions_with_orders(visits, orders).groupBy("month", "channel")
             .agg(F.count("*").alias("n"), F.sum("orders").alias("orders"),
                  F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue")))
    # A row of each month's channels meets that of the month before; all are a few per month.
    both = (cells.select("month", "channel", F.struct("n", "orders", "revenue").alias("now"))
            .join(cells.select(F.add_months("month", 1).alias("month"), "channel",
                               F.struct("n", "orders", "revenue").alias("old")), ["month", "channel"], "full"))
    of_month = Window.partitionBy("month")

    def figures(side: str) -> tuple:
        n, placed, revenue = (F.coalesce(F.col(f"{side}.{c}"), F.lit(0)).cast("double") for c in ("n", "orders", "revenue"))
        everyone = F.sum(n).over(of_month)
        return everyone, F.try_divide(n, everyone), F.coalesce(F.try_divide(placed, n), F.lit(0.0)), F.try_divide(revenue, placed)

    (s0, m0, k0, a0), (s1, m1, k1, a1) = figures("old"), figures("now")
    parts = both.select("month", "old", "now", s0.alias("s0"), m0.alias("m0"), k0.alias("k0"),
                        F.coalesce(a0, a1, F.lit(0.0)).alias("a0"), s1.alias("s1"), m1.alias("m1"), k1.alias("k1"),
                        F.coalesce(a1, a0, F.lit(0.0)).alias("a1")).where("s0 > 0 AND s1 > 0")
    effects = {"volume_effect": "(s1 - s0) * m0 * k0 * a0", "mix_effect": "s1 * (m1 - m0) * k0 * a0",
               "conversion_effect": "s1 * m1 * (k1 - k0) * a0", "value_effect": "s1 * m1 * k1 * (a1 - a0)"}
    return (parts.groupBy(*month_parts("month"))
            .agg(*[F.coalesce(F.sum(f"{side}.revenue"), F.lit(0)).cast(MONEY_SUM).alias(name)
                   for side, name in (("old", "previous_revenue"), ("now", "revenue"))],
                 *[(F.round(F.sum(F.expr(effect)), 4) + 0.0).alias(name) for name, effect in effects.items()]))


# --- product launches ----------------------------------------------------------------------

def product_launch_impact(sessions: DataFrame, orders: DataFrame, products: Sequence[int] = MAIN_PRODUCTS,
                          launch_share: float = LAUNCH_SHARE) -> DataFrame:
    """Traffic, orders and revenue in the two months before and after each product's launch.

    A product is launched in the first month in which it is the main product of at least
    ``launch_share`` of all orders, since stray orders come before.  Products that never reach it have no
    rows, and months outside the data count as empty.
    """
    visits = sessions.select(SESSION_ID, F.trunc(F.to_date("created_at"), "month").alias("month"))
    monthly = visits.groupBy("month").agg(F.count("*").alias("sessions"))
    sold = (distinct_orders(orders).join(visits, SESSION_ID).groupBy("month", "primary_product_id")
            .agg(F.count("*").alias("orders"), F.sum("price_usd").alias("revenue")))
    # From here on there is a row per month and product.
    shares = sold.withColumn("all_orders", F.sum("orders").over(Window.partitionBy("month")))
    launches = (shares.where(F.col("primary_product_id").isin(*products)
                             & (F.col("orders") >= F.col("all_orders") * F.lit(str(launch_share)).cast("decimal(10,6)")))
                .groupBy("primary_product_id").agg(F.min("month").alias("launch_month")))
    offsets = F.array(*[F.struct(F.lit(p).alias("period"), F.lit(o).alias("offset"))
                        for p, o in (("before", -2), ("before", -1), ("after", 1), ("after", 2))])
    periods = (launches.select("primary_product_id", "launch_month", F.explode(offsets).alias("at"))
               .select("primary_product_id", "launch_month", "at.period",
                       F.add_months("launch_month", F.col("at.offset")).alias("month")))
    own = F.col("sold.primary_product_id") == F.col("periods.primary_product_id")
    keys = ["primary_product_id", "period", "launch_month"]
    sales = (periods.alias("periods").join(sold.alias("sold"), "month", "left").groupBy(*[f"periods.{k}" for k in keys])
             .agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
                  F.coalesce(F.sum(F.when(own, F.col("orders"))), F.lit(0)).alias("product_orders"),
                  F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
                  F.sum(F.when(own, F.col("revenue"))).cast(MONEY_SUM).alias("product_revenue")))
    traffic = periods.join(monthly, "month", "left").groupBy(*keys).agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).alias("sessions"))
    return traffic.join(sales, keys).select(
        *keys, "sessions", "orders", "product_orders", ratio("orders", "sessions", 4).alias("conv_rate"), "revenue",
        "product_revenue", money_ratio("revenue", "sessions", 2).alias("revenue_per_session"))


def run_traffic_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_change_points(read_web_tables(spark, data_dir).sessions)


def run_revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return revenue_change_drivers(t.sessions, t.orders)


def run_product_launch_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return product_launch_impact(t.sessions, t.orders)


# --- reference SQL (DuckDB) ----------------------------------------------------------------

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH sales AS (
    SELECT website_session_id AS id, count(*) AS orders, sum(price_usd) AS revenue
    FROM (SELECT DISTINCT * FROM web_orders) GROUP BY 1
), cells AS (
    SELECT date_trunc('month', created_at)::DATE AS month, {CHANNEL_CASE_SQL} AS channel, count(*)::DOUBLE AS n,
        coalesce(sum(orders), 0)::DOUBLE AS orders, coalesce(sum(revenue), 0)::DECIMAL(38, 2) AS revenue
    FROM website_sessions LEFT JOIN sales ON id = website_session_id GROUP BY ALL
), months AS (SELECT month, sum(n) AS s, sum(revenue) AS revenue FROM cells GROUP BY 1),
grid AS (
    SELECT m.month, channel, s, coalesce(n, 0) / s AS m, coalesce(orders / n, 0) AS k, c.revenue / nullif(orders, 0) AS a
    FROM months m CROSS JOIN (SELECT DISTINCT channel FROM cells) LEFT JOIN cells c USING (month, channel)
), pairs AS (
    SELECT b.month, a.s AS s0, b.s AS s1, a.m AS m0, b.m AS m1, a.k AS k0, b.k AS k1,
        coalesce(a.a, b.a, 0)::DOUBLE AS a0, coalesce(b.a, a.a, 0)::DOUBLE AS a1
    FROM grid a JOIN grid b ON b.month = a.month + INTERVAL 1 MONTH AND a.channel = b.channel
)
SELECT year(p.month)::INT AS yr, month(p.month)::INT AS mo, o.revenue AS previous_revenue, n.revenue AS revenue,
    round(sum((s1 - s0) * m0 * k0 * a0), 4) + 0 AS volume_effect, round(sum(s1 * (m1 - m0) * k0 * a0), 4) + 0 AS mix_effect,
    round(sum(s1 * m1 * (k1 - k0) * a0), 4) + 0 AS conversion_effect, round(sum(s1 * m1 * k1 * (a1 - a0)), 4) + 0 AS value_effect
FROM pairs p JOIN months n ON n.month = p.month JOIN months o ON p.month = o.month + INTERVAL 1 MONTH GROUP BY ALL
"""

PRODUCT_LAUNCH_IMPACT_JOB_SQL = """
WITH placed AS (
    SELECT date_trunc('month', s.created_at)::DATE AS month, o.*
    FROM (SELECT DISTINCT * FROM web_orders) o JOIN website_sessions s USING (website_session_id)
), launches AS (
    SELECT p AS id, min(month) AS launch_month FROM range(1, 5) t(p), (SELECT DISTINCT month FROM placed) m
    WHERE (SELECT 20 * count(*) FILTER (primary_product_id = p) >= count(*) FROM placed x WHERE x.month = m.month)
    GROUP BY 1
), periods AS (
    SELECT id, launch_month, period, (launch_month + to_months(o::INT))::DATE AS month
    FROM launches, (VALUES ('before', -2), ('before', -1), ('after', 1), ('after', 2)) v(period, o)
), measured AS (
    SELECT id, period, launch_month,
        (SELECT count(*) FROM website_sessions WHERE date_trunc('month', created_at) IN (SELECT month FROM periods q
            WHERE q.id = p.id AND q.period = p.period)) AS sessions,
        count(order_id) AS orders, count(order_id) FILTER (primary_product_id = id) AS product_orders,
        sum(price_usd)::DECIMAL(38, 2) AS revenue,
        (sum(price_usd) FILTER (primary_product_id = id))::DECIMAL(38, 2) AS product_revenue
    FROM periods p LEFT JOIN placed USING (month) GROUP BY ALL
)
SELECT id::INT AS primary_product_id, period, launch_month, sessions, orders, product_orders,
    ((2 * orders * 10000 + sessions) // nullif(2 * sessions, 0)) / 10000 AS conv_rate, revenue, product_revenue,
    ((2 * (revenue * 100)::BIGINT + sessions) // nullif(2 * sessions, 0)) / 100 AS revenue_per_session
FROM measured
"""
