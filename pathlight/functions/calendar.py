"""Calendar parts of wall-clock timestamps (``timestamp_ntz``: no zone conversion)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_parts(ts: Column | str) -> list[Column]:
    """``yr`` and ``mo`` (both int) of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return [F.year(c).alias("yr"), F.month(c).alias("mo")]


def weekday(ts: Column | str) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.weekday(c)


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the date of ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.to_date(c)
    return F.date_sub(day, F.weekday(day))
