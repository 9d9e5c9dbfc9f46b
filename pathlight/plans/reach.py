"""Probability of reaching the order confirmation page from each page, by a Markov chain of
observed page-to-page moves.

Moves are the within-session transitions of :func:`pathlight.plans.paths.pageview_transitions`
over the pageviews that have a url, plus one move from each session's last such page to a
virtual ``exit`` state.  ``P(a, b)`` is the share of moves leaving ``a`` that go to ``b``; the
confirmation page and ``exit`` absorb.  ``reach(u)`` solves

    reach(target) = 1,  reach(exit) = 0,
    reach(u) = P(u, u) reach(u) + sum over b != u of P(u, b) reach(b)

and is computed by repeated squaring of the transition matrix with the two end states made
absorbing: after ``k`` squarings, ``P^(2^k)(u, target)`` is the probability of having
reached the target within ``2^k`` moves, which rises to ``reach(u)``.  The matrix is a
DataFrame of non-zero ``(src, dst, p)`` entries; a squaring is one self-join on the middle
state and a sum per pair, so twenty squarings cover paths of a million moves.  Squaring
stops when no value moves by more than ``tolerance``; each product is checkpointed, which
cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.plans.paths import pageview_transitions
from pathlight.plans.workspace import cut_lineage
from pathlight.sources.tables import read_web_tables

SESSION_ID = "website_session_id"
PV_ID = "website_pageview_id"
URL = "pageview_url"
TARGET = "/thank-you-for-your-order"
EXIT = "exit"


def page_moves(pageviews: DataFrame) -> DataFrame:
    """Move counts ``(src, dst, moves)``.

    Pageviews without a url are dropped first; the rest of each session, in pageview-id
    order, gives a move from each page to the next and from its last page to ``exit``.
    """
    steps = pageview_transitions(pageviews.where(F.col(URL).isNotNull()))
    nxt = F.col(f"next_{PV_ID}")
    inner = (steps.where(nxt.isNotNull())
             .select(F.col(URL).alias("src"), F.col(f"next_{URL}").alias("dst")))
    exits = (steps.where(nxt.isNull())
             .select(F.col(URL).alias("src"), F.lit(EXIT).alias("dst")))
    return (inner.unionByName(exits).groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("moves")))


def page_reach_probability(pageviews: DataFrame, target: str = TARGET,
                           tolerance: float = 1e-12, max_squarings: int = 40) -> DataFrame:
    """``pageview_url``, ``reach`` and ``out_moves`` for every url with a move leaving it,
    and for the target page (reach 1)."""
    all_moves = cut_lineage(page_moves(pageviews))
    out_all = all_moves.groupBy("src").agg(F.sum("moves").alias("out_moves"))
    moves = all_moves.where(F.col("src") != F.lit(target))
    out = moves.groupBy("src").agg(F.sum("moves").alias("out_moves"))
    spark = moves.sparkSession
    absorbing = spark.createDataFrame([(target, target, 1.0), (EXIT, EXIT, 1.0)],
                                      "src string, dst string, p double")
    step = (moves.join(out, "src")
            .select("src", "dst", (F.col("moves") / F.col("out_moves")).alias("p"))
            .unionByName(absorbing))
    step = cut_lineage(step)
    reach = None
    for _ in range(max_squarings):
        a = step.select(F.col("src"), F.col("dst").alias("mid"), F.col("p").alias("pa"))
        b = step.select(F.col("src").alias("mid"), F.col("dst"), F.col("p").alias("pb"))
        squared = (a.join(b, "mid").groupBy("src", "dst")
                   .agg(F.sum(F.col("pa") * F.col("pb")).alias("p"))
                   .where(F.col("p") > 0.0))
        step = cut_lineage(squared)
        new = step.where(F.col("dst") == F.lit(target)).select(
            F.col("src").alias("url"), F.col("p").alias("reach"))
        if reach is not None:
            delta = (new.join(reach.withColumnRenamed("reach", "old"), "url", "full")
                     .agg(F.max(F.abs(F.coalesce("reach", F.lit(0.0))
                                      - F.coalesce("old", F.lit(0.0)))).alias("d"))
                     .first()["d"])
            if delta is None or delta <= tolerance:
                reach = new
                break
        reach = new
    else:
        raise RuntimeError(f"reach has not settled after {max_squarings} squarings")
    states = out.select(F.col("src").alias("url")).unionByName(
        spark.createDataFrame([(target,)], "url string"))
    result = (states.join(reach, "url", "left")
              .join(out_all.withColumnRenamed("src", "url"), "url", "left"))
    return result.select(F.col("url").alias(URL),
                         F.coalesce("reach", F.lit(0.0)).alias("reach"),
                         F.coalesce("out_moves", F.lit(0)).cast("long").alias("out_moves"))


def run_page_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_reach_probability(read_web_tables(spark, data_dir).pageviews)
