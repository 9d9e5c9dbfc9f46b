"""Mixing sources in given proportions by weighted fair queueing.

Every source's documents are shuffled and queued.  A document's finish time is the number of
words of its source up to it, divided by the source's target; it counts as finished with half of
its own words, so a source ends at most half a document off its target.  In the order of finish
times all sources advance at the pace of their targets, so wherever the common queue is
cut, the mix has the wanted proportions; it is cut where the budget is used up.  A source whose
target exceeds its size is queued again.

Running totals over billions of rows are computed in slices: totals of slices first, then
within each slice, so that no source has to fit in one task.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlight.llm.common import read_table, sent_if_small, store
from pathlight.plans.workspace import new_run_dir

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the corpus.
BUDGET = 1.5
#: How often a document may be taken.
ROUNDS = 2
#: Rows of a slice, on average.
SLICE_ROWS = 5_000

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(units: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                   rounds: int = ROUNDS) -> DataFrame:
    """``(source, source_size, target)`` for ``units(source, size)``.

    Targets share ``budget`` times all sizes by weight.  None exceeds ``rounds`` times its
    source's size; the excess is shared by the others.  With sources in ascending order of limit
    per weight, the first ones reach their limit, and the largest share per weight that
    remains for any is the common one.
    """
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limit = (F.col("source_size") * rounds).cast("double")
    ranked = sizes.withColumn("weight", weight).withColumn("limit", limit)
    everything = Window.partitionBy()
    onwards = (Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
               .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    before = F.sum("limit").over(everything) - F.sum("limit").over(onwards)
    wanted = F.sum("source_size").over(everything) * budget
    shares = ranked.withColumn("share", (wanted - before) / F.sum("weight").over(onwards))
    return shares.select("source", "source_size", F.least(
        "limit", F.max("share").over(everything) * F.col("weight")).alias("target"))


def plan_mix(docs: DataFrame, run_dir: str, weights: tuple[int, ...] = WEIGHTS,
             budget: float = BUDGET, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """Decide how often each row of ``docs(doc_id, text, source)`` is taken.

    Returns the documents as ``(doc_id, source, place, size)`` and the plan as ``(doc_id, source,
    place, source_size, target, copies)``.  ``place``, a hash of id and text, shuffles them the
    same way in every run.  Rows that are equal in all of these are taken equally often.  A null
    source is a source of its own, the last one, and null texts have size 0.
    """
    rows = store(docs.select(
        "doc_id", "source", F.xxhash64("doc_id", "text").alias("place"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        run_dir, "sizes")
    targets = store(source_targets(rows, weights, budget, rounds), run_dir, "targets")
    slices = max(1, rows.count() // SLICE_ROWS)

    units = (rows.groupBy("doc_id", "source", "place").agg(F.sum("size").alias("size"))
             .withColumn("slice", F.floor((F.col("place") / 2.0 ** 64 + 0.5) * slices)))
    sums = units.groupBy("source", "slice").agg(F.sum("size").alias("in_slice"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("of"), F.col("slice").alias("part"),
                         F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)).alias("start"))
    within = (Window.partitionBy("source", "slice").orderBy("place", "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queued = (units.withColumn("done", F.sum("size").over(within) - F.col("size") / 2)
              .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
              .withColumn("done", F.col("start") + F.col("done")).drop("of", "part", "start", "slice"))
    named = targets.withColumnRenamed("source", "of")
    finish = F.transform(F.sequence(F.lit(0), F.lit(rounds - 1)), lambda r: F.when(
        F.col("target") > 0, (F.col("done") + r * F.col("source_size")) / F.col("target")).otherwise(0.0))
    queued = store(queued.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of")
                   .withColumn("finish", finish), run_dir, "queue")

    wanted = F.sum("source_size") * budget
    last = _last_finish(queued.select("size", F.explode("finish").alias("finish")),
                        targets.agg(wanted).first()[0] or 0.0, slices)
    copies = F.size(F.filter("finish", lambda f: f <= last))
    return rows, queued.select("doc_id", "source", "place", "source_size", "target", copies.alias("copies"))


def _last_finish(queue: DataFrame, budget: float, slices: int) -> float:
    """The finish time up to which ``queue(size, finish)`` fits the budget."""
    queue = queue.withColumn("slice", F.floor(F.col("finish") * slices))
    totals = (queue.groupBy("slice").agg(F.sum("size").alias("in_slice"))
              .withColumn("total", F.sum("in_slice").over(Window.orderBy("slice"))))
    cut = totals.where(F.col("total") > budget).orderBy("slice").first()
    if cut is None:
        return float("inf")
    rest = (queue.where(F.col("slice") == cut.slice).groupBy("finish").agg(F.sum("size").alias("size"))
            .withColumn("total", F.sum("size").over(Window.orderBy("finish")) + (cut.total - cut.in_slice)))
    last = rest.where(F.col("total") <= budget).agg(F.max("finish")).first()[0]
    if last is None:  # the cut lies between two slices
        last = queue.where(F.col("slice") < cut.slice).agg(F.max("finish")).first()[0]
    return -1.0 if last is None else last


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join documents with their plan; nulls match nulls."""
    plan = plan.select("source_size", "target", "copies", *[F.col(c).alias(f"plan_{c}") for c in ("doc_id", "source", "place")])
    same = (F.col("place") == F.col("plan_place")) & F.col("doc_id").eqNullSafe(F.col("plan_doc_id"))
    return (rows.join(plan, same & F.col("source").eqNullSafe(F.col("plan_source")))
            .drop("plan_doc_id", "plan_source", "plan_place"))


def mix_documents(docs: DataFrame, run_dir: str, weights: tuple[int, ...] = WEIGHTS,
                  budget: float = BUDGET, rounds: int = ROUNDS) -> DataFrame:
    """The mix itself: rows of ``docs``, with the columns of ``docs``, each as often as taken."""
    _, plan = plan_mix(docs, run_dir, weights, budget, rounds)
    plan = store(plan.where("copies > 0").select(
        F.struct("doc_id", "source", "place").alias("planned"), "copies"), run_dir, "taken")
    place = F.xxhash64(docs["doc_id"], docs["text"])
    same = ((plan["planned.place"] == place) & plan["planned.doc_id"].eqNullSafe(docs["doc_id"])
            & plan["planned.source"].eqNullSafe(docs["source"]))
    return (docs.join(sent_if_small(plan), same)
            .select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                    F.explode(F.sequence(F.lit(1), plan["copies"])))
            .select("row.*"))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the ``documents`` table and tell how many words of each document are taken."""
    rows, plan = plan_mix(read_table(spark, data_dir, "documents"), new_run_dir(spark, "source-mix"))
    return _planned(rows, plan).select("doc_id", "size", "source_size", "target",
                                       (F.col("size") * F.col("copies")).alias("taken"), "source")
