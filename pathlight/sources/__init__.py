"""Table schemas, readers and ingest jobs for the three web-traffic tables."""

from pathlight.sources.tables import (
    ORDERS,
    PAGEVIEWS,
    SESSIONS,
    TABLE_SCHEMAS,
    SchemaMismatchError,
    WebTables,
    read_table,
    read_web_tables,
)

__all__ = [
    "ORDERS",
    "PAGEVIEWS",
    "SESSIONS",
    "TABLE_SCHEMAS",
    "SchemaMismatchError",
    "WebTables",
    "read_table",
    "read_web_tables",
]
