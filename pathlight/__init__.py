"""pathlight: clickstream analytics for an online shop, built on Spark DataFrames.

The library reads three tables -- visitor sessions, the pageviews inside them and the
orders they place -- and computes traffic-source breakdowns, conversion rates, seasonality
profiles, product revenue and margin, landing-page bounce rates for A/B tests and purchase
funnels.  Every analysis is a function from DataFrames to a DataFrame, so Catalyst plans the
whole computation and nothing is collected to the driver.

Subpackages:

* ``sources``   -- declared schemas, table readers, clean loads and idempotent ingest merges.
* ``functions`` -- column expressions: exact ratios, calendar parts, traffic classification.
* ``operators`` -- reusable per-session building blocks (landing page, page counts, orders).
* ``plans``     -- the reports and jobs, each a DataFrame function plus a runner over a folder.
* ``streaming`` -- Structured Streaming versions of the session, hourly, funnel and revenue
  aggregates.
"""

__version__ = "0.1.0"
