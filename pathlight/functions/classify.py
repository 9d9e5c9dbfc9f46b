"""Ordered traffic-classification rules turned into one ``CASE WHEN`` expression.

A rule matches on ``utm_source`` and ``http_referer``; the first matching rule wins and
sessions matching none get the fallback label.  Comparisons are exact: case, white space,
scheme and trailing slashes matter and an empty string is not NULL, so dirty variants fall
through to the fallback.  A NULL comparison never matches (it falls through, as in SQL).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GSEARCH_REFERER = "https://www.gsearch.com"
BSEARCH_REFERER = "https://www.bsearch.com"


@dataclass(frozen=True)
class TrafficRule:
    """One classification rule.

    ``source_is_null`` / ``referer_is_null`` require the column to be NULL; ``sources`` /
    ``referers`` require it to equal one of the values.  Unset parts do not constrain.
    """

    label: str
    source_is_null: bool = False
    sources: tuple[str, ...] = ()
    referer_is_null: bool = False
    referers: tuple[str, ...] = ()

    def predicate(self, source: Column, referer: Column) -> Column:
        parts = []
        if self.source_is_null:
            parts.append(source.isNull())
        if self.sources:
            parts.append(source.isin(*self.sources))
        if self.referer_is_null:
            parts.append(referer.isNull())
        if self.referers:
            parts.append(referer.isin(*self.referers))
        if not parts:
            return F.lit(True)
        cond = parts[0]
        for p in parts[1:]:
            cond = cond & p
        return cond


# Traffic classes: untagged traffic split into direct and organic per search engine; all
# tagged traffic (social included) and untagged traffic from other sites is paid.
TRAFFIC_CLASS_RULES: tuple[TrafficRule, ...] = (
    TrafficRule("direct type in search", source_is_null=True, referer_is_null=True),
    TrafficRule("organic gsearch", source_is_null=True, referers=(GSEARCH_REFERER,)),
    TrafficRule("organic bsearch", source_is_null=True, referers=(BSEARCH_REFERER,)),
)
TRAFFIC_CLASS_FALLBACK = "paid marketing"

# Marketing channels: one organic channel for both engines, and social media on its own.
CHANNEL_RULES: tuple[TrafficRule, ...] = (
    TrafficRule("direct type in search - no direct cost-related marketing",
                source_is_null=True, referer_is_null=True),
    TrafficRule("organic search - no direct cost-related marketing",
                source_is_null=True, referers=(GSEARCH_REFERER, BSEARCH_REFERER)),
    TrafficRule("social media marketing", sources=("socialbook",)),
)
CHANNEL_FALLBACK = "paid marketing"

DIRECT_CHANNEL = CHANNEL_RULES[0].label
ORGANIC_CHANNEL = CHANNEL_RULES[1].label
SOCIAL_CHANNEL = CHANNEL_RULES[2].label
PAID_CHANNEL = CHANNEL_FALLBACK


def classify(rules: tuple[TrafficRule, ...], fallback: str,
             source: Column | str = "utm_source",
             referer: Column | str = "http_referer") -> Column:
    """First-match-wins label for each row, as a single ``CASE WHEN`` column."""
    src = F.col(source) if isinstance(source, str) else source
    ref = F.col(referer) if isinstance(referer, str) else referer
    expr = None
    for rule in rules:
        cond = rule.predicate(src, ref)
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    return F.lit(fallback) if expr is None else expr.otherwise(F.lit(fallback))


def traffic_class(source: Column | str = "utm_source",
                  referer: Column | str = "http_referer") -> Column:
    """Traffic class with the default rules."""
    return classify(TRAFFIC_CLASS_RULES, TRAFFIC_CLASS_FALLBACK, source, referer)


def channel(source: Column | str = "utm_source",
            referer: Column | str = "http_referer") -> Column:
    """Marketing channel with the default rules."""
    return classify(CHANNEL_RULES, CHANNEL_FALLBACK, source, referer)
