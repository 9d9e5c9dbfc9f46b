"""Per-session building blocks shared by many reports."""

from pathlight.operators.orders import distinct_orders, order_months, session_orders
from pathlight.operators.pages import (
    distinct_pageviews,
    session_landing,
    session_page_counts,
)
from pathlight.operators.periods import before, between, known_sessions

__all__ = [
    "before",
    "between",
    "distinct_orders",
    "distinct_pageviews",
    "known_sessions",
    "order_months",
    "session_landing",
    "session_orders",
    "session_page_counts",
]
