"""Session cohorts: time periods and existence filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ts_literal(value: str | dt.datetime) -> Column:
    """A wall-clock timestamp literal; a date string means midnight."""
    # As text, since Spark would move a datetime literal into the session's time zone.
    return F.lit(str(value)).cast("timestamp_ntz")


def before(col: str | Column, cutoff: str | dt.datetime) -> Column:
    """``col < cutoff`` (exclusive)."""
    c = F.col(col) if isinstance(col, str) else col
    return c < ts_literal(cutoff)


def between(col: str | Column, start: str | dt.datetime, end: str | dt.datetime) -> Column:
    """``start <= col <= end`` (both inclusive)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(ts_literal(start), ts_literal(end))


def known_sessions(df: DataFrame, sessions: DataFrame,
                   key: str = "website_session_id") -> DataFrame:
    """Rows of ``df`` whose session exists in ``sessions`` (a left semi join)."""
    return df.join(sessions.select(key), key, "left_semi")
