"""One spelling for each source, campaign, referrer and page.

Tracking tags and urls arrive in variants that exact comparison keeps apart: ``GSearch``,
``gsearch `` and ``/products/?from=mail``.  The rules here bring them to one spelling and leave a clean value as
it is, so that cleaning twice changes nothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.operators.pages import distinct_pageviews
from pathlight.plans.workspace import new_run_dir, save_named_table
from pathlight.sources.tables import read_web_tables


def _lower(value: Column) -> Column:
    """``value`` without leading spaces and with A-Z in lower case; other letters stay."""
    return F.ltrim(F.translate(value, string.ascii_uppercase, string.ascii_lowercase))


def _present(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def clean_tag(value: Column) -> Column:
    """A tracking source or campaign: lower case, without spaces around it."""
    return _present(F.rtrim(_lower(value)))


def clean_referer(value: Column) -> Column:
    """A referring site: without its query, always ``https``, and without slashes at the end."""
    site = _lower(F.substring_index(value, "?", 1))
    secure = F.when(site.startswith("http://"), F.concat(F.lit("https://"), F.substring(site, 8, 1 << 30))).otherwise(site)
    return _present(F.rtrim(secure, F.lit(" /")))


def clean_page(value: Column) -> Column:
    """A page's path: without its query and without slashes at the end, but for the first one."""
    page = _lower(F.substring_index(value, "?", 1))
    rest = F.rtrim(page, F.lit(" /"))
    return _present(F.when(page.startswith("/") & (rest == ""), "/").otherwise(rest))


SESSION_RULES = {"utm_source": clean_tag, "utm_campaign": clean_tag, "http_referer": clean_referer}
PAGEVIEW_RULES = {"pageview_url": clean_page}


def cleaned(table: DataFrame, rules: dict) -> DataFrame:
    """``table`` with the columns named in ``rules`` cleaned and all others as they are."""
    return table.withColumns({name: rule(F.col(name)) for name, rule in rules.items()})


def spellings(table: DataFrame, rules: dict) -> DataFrame:
    """Every value found in the columns of ``rules`` with its clean spelling and the number of rows
    that carry it."""
    pairs = [F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")) for name in rules]
    found = (table.select(F.explode(F.array(*pairs)).alias("value")).select("value.*")
             .where("raw_value IS NOT NULL").groupBy("column_name", "raw_value").agg(F.count("*").alias("ids")))
    clean = F.coalesce(*[F.when(F.col("column_name") == name, rule(F.col("raw_value"))) for name, rule in rules.items()])
    return found.select("column_name", "raw_value", clean.alias("clean_value"), "ids")


def clean_traffic_values(sessions: DataFrame, pageviews: DataFrame, run_dir: str) -> DataFrame:
    """Write the cleaned tables below ``run_dir`` and list every spelling with its clean one.

    The tables are also registered as ``clean_sessions`` and ``clean_pageviews``; a pageview that was
    delivered twice is stored once.
    """
    save_named_table(cleaned(sessions, SESSION_RULES), run_dir, "clean_sessions")
    save_named_table(cleaned(distinct_pageviews(pageviews), PAGEVIEW_RULES), run_dir, "clean_pageviews")
    pages = distinct_pageviews(pageviews.select("website_pageview_id", "pageview_url"))
    return spellings(sessions, SESSION_RULES).unionByName(spellings(pages, PAGEVIEW_RULES))


def run_clean_traffic_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_web_tables(spark, data_dir)
    return clean_traffic_values(t.sessions, t.pageviews, new_run_dir(spark, "clean-traffic-values"))


# --- reference SQL (DuckDB) ----------------------------------------------------------------

CLEAN_TRAFFIC_VALUES_SQL = r"""
WITH raw AS (
    SELECT 'utm_source' AS column_name, utm_source AS raw_value, website_session_id AS id FROM website_sessions
    UNION ALL SELECT 'utm_campaign', utm_campaign, website_session_id FROM website_sessions
    UNION ALL SELECT 'http_referer', http_referer, website_session_id FROM website_sessions
    UNION ALL SELECT 'pageview_url', pageview_url, website_pageview_id FROM website_pageviews
), counted AS (
    SELECT column_name, raw_value, count(DISTINCT id) AS ids FROM raw WHERE raw_value IS NOT NULL GROUP BY ALL
), lowered AS (
    SELECT *, column_name IN ('http_referer', 'pageview_url') AS is_url, ltrim(translate(
        CASE WHEN is_url THEN regexp_replace(raw_value, '\?(.|\n)*', '') ELSE raw_value END,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS v FROM counted
)
SELECT column_name, raw_value, nullif(CASE
    WHEN column_name = 'pageview_url' AND v[1] = '/' THEN '/' || rtrim(v[2:], ' /')
    WHEN column_name = 'http_referer' THEN rtrim(regexp_replace(v, '^http://', 'https://'), ' /')
    WHEN is_url THEN rtrim(v, ' /') ELSE rtrim(v, ' ') END, '') AS clean_value, ids
FROM lowered
"""
