"""Per-session pageview summaries.

Pageviews are the largest table and one session (a monitoring robot) can hold a large share
of them, so every per-session aggregate here is built from aggregates that Spark merges
map-side (``min``, ``max``, ``min_by``, ``count``): a hot session collapses to one partial row
per input partition before the shuffle, and no task ever receives a whole session.

``session_landing`` uses only aggregates that repeated rows cannot change, so it needs no
de-duplication: the lowest pageview id, the highest, the url of the lowest, and whether they
are equal (a bounce is exactly one distinct pageview id).  ``session_page_counts`` needs the
exact number of distinct ids, so it first drops repeated rows after a shuffle on the id
(evenly spread, as ids are unique) and then counts with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlight.operators.spread import spread

PV_ID = "website_pageview_id"
SESSION_ID = "website_session_id"
URL = "pageview_url"


def distinct_pageviews(pageviews: DataFrame) -> DataFrame:
    """One row per pageview id.  Copies of an id are identical rows, so ``distinct`` is exact."""
    return spread(pageviews, PV_ID).distinct()


def session_landing(pageviews: DataFrame) -> DataFrame:
    """Landing page and bounce flag of every session that has pageviews.

    Columns: ``website_session_id``, ``first_pageview_id`` (lowest id, whatever the
    timestamps), ``last_pageview_id`` (highest id), ``landing_page`` (url of the lowest id,
    as stored), ``bounced`` (exactly one distinct pageview id).
    """
    return (
        pageviews
        .groupBy(SESSION_ID)
        .agg(
            F.min(PV_ID).alias("first_pageview_id"),
            F.max(PV_ID).alias("last_pageview_id"),
            F.min_by(URL, PV_ID).alias("landing_page"),
        )
        .withColumn("bounced", F.col("first_pageview_id") == F.col("last_pageview_id"))
    )


def session_page_counts(pageviews: DataFrame) -> DataFrame:
    """Distinct pageview count, lowest id and landing page of every session with pageviews.

    Columns: ``website_session_id``, ``pageviews``, ``first_pageview_id``, ``landing_page``.
    """
    return (
        distinct_pageviews(pageviews.select(PV_ID, SESSION_ID, URL))
        .groupBy(SESSION_ID)
        .agg(
            F.count(F.lit(1)).alias("pageviews"),
            F.min(PV_ID).alias("first_pageview_id"),
            F.min_by(URL, PV_ID).alias("landing_page"),
        )
    )
