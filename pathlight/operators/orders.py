"""Per-session and per-month order summaries.

Orders repeat as identical rows; they are de-duplicated with ``distinct`` (a shuffle on the
whole row, evenly spread) and then summed per session with map-side combining, so plain
counts and sums replace distinct counts and a session with many orders never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_ID = "website_session_id"
MONEY_SUM = "decimal(38,2)"


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id (copies of an id are identical rows)."""
    return orders.distinct()


def margin_expr() -> F.Column:
    """Margin of one order: NULL when price or cost is NULL, so sums skip it."""
    return F.col("price_usd") - F.col("cogs_usd")


def session_orders(orders: DataFrame, products: Sequence[int] = ()) -> DataFrame:
    """Order totals of each session that has orders.

    Columns: ``website_session_id``, ``orders`` (distinct order ids), ``revenue`` (sum of
    price, NULL when no order has one), ``margin`` (sum of price minus cost over orders with
    both), and ``product{N}_orders`` for each product N in ``products``.
    """
    aggs = [
        F.count(F.lit(1)).alias("orders"),
        F.sum("price_usd").cast(MONEY_SUM).alias("revenue"),
        F.sum(margin_expr()).cast(MONEY_SUM).alias("margin"),
    ]
    aggs += [F.count_if(F.col("primary_product_id") == F.lit(p)).alias(f"product{p}_orders")
             for p in products]
    return distinct_orders(orders).groupBy(SESSION_ID).agg(*aggs)


def order_months(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct orders of existing sessions with the session's start attached.

    Columns: the order columns plus ``created_at`` of the session.  Orders of unknown
    sessions drop out of the inner join.
    """
    return distinct_orders(orders).join(
        sessions.select(SESSION_ID, "created_at"), SESSION_ID, "inner")
