"""Column expressions shared by the reports."""

from pathlight.functions.calendar import month_parts, week_start, weekday
from pathlight.functions.classify import (
    CHANNEL_RULES,
    TRAFFIC_CLASS_RULES,
    TrafficRule,
    classify,
)
from pathlight.functions.ratios import pct, ratio

__all__ = [
    "CHANNEL_RULES",
    "TRAFFIC_CLASS_RULES",
    "TrafficRule",
    "classify",
    "month_parts",
    "pct",
    "ratio",
    "week_start",
    "weekday",
]
