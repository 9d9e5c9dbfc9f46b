"""Declared schemas and readers for the web-traffic tables.

Input contract relied on by the reports:

* ``website_sessions``: one row per ``website_session_id`` (never NULL, never repeated),
  ``created_at`` never NULL.
* ``website_pageviews``: ``website_pageview_id`` and ``website_session_id`` never NULL; rows
  sharing a pageview id are identical copies (repeated deliveries).
* ``web_orders``: ``order_id`` and ``website_session_id`` never NULL; rows sharing an order
  id are identical copies.

Pageviews and orders may name sessions that are missing from ``website_sessions``; reports
that attribute them to sessions leave those rows out.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SESSIONS = "website_sessions"
PAGEVIEWS = "website_pageviews"
ORDERS = "web_orders"

MONEY = T.DecimalType(12, 2)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    SESSIONS: T.StructType([
        T.StructField("website_session_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("http_referer", T.StringType()),
        T.StructField("device_type", T.StringType()),
    ]),
    PAGEVIEWS: T.StructType([
        T.StructField("website_pageview_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("pageview_url", T.StringType()),
    ]),
    ORDERS: T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("primary_product_id", T.IntegerType()),
        T.StructField("price_usd", MONEY),
        T.StructField("cogs_usd", MONEY),
    ]),
}

# The id column of each table.
TABLE_KEYS = {SESSIONS: "website_session_id", PAGEVIEWS: "website_pageview_id",
              ORDERS: "order_id"}


class SchemaMismatchError(ValueError):
    """A stored table does not carry the declared column names and types."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` below ``data_dir`` (one Parquet file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatchError` unless every declared column exists with its type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table stored as Parquet and project it onto its declared schema.

    The file footer's schema is checked against the declaration first, so a type change
    upstream fails loudly here instead of producing wrong numbers later.  Only metadata is
    read at this point; column pruning and filters still reach the scan.
    """
    declared = TABLE_SCHEMAS[name]
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, name)
    return df.select(*[f.name for f in declared.fields])


@dataclass(frozen=True)
class WebTables:
    """The three input tables of the reports."""

    sessions: DataFrame
    pageviews: DataFrame
    orders: DataFrame


def read_web_tables(spark: SparkSession, data_dir: str) -> WebTables:
    """Read ``website_sessions``, ``website_pageviews`` and ``web_orders`` from a folder."""
    return WebTables(
        sessions=read_table(spark, table_path(data_dir, SESSIONS), SESSIONS),
        pageviews=read_table(spark, table_path(data_dir, PAGEVIEWS), PAGEVIEWS),
        orders=read_table(spark, table_path(data_dir, ORDERS), ORDERS),
    )
