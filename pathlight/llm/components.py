"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlight.llm.common import store


def connected_components(links: DataFrame, run_dir: str) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, where ``component`` is the
    smallest node it is connected to.

    Every round points each node at the smallest neighbour of its neighbours, so long chains
    shrink quickly; it ends when a round changes nothing.  Minima are combined before the
    shuffle and no neighbour list is ever gathered, so a hub with millions of links is no
    problem.  Nulls and self-links are ignored; an empty table gives an empty result.  Rounds
    are stored below ``run_dir``, which must be shared by the cluster.
    """
    stars = store(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
        run_dir, "links-0")
    before = _signature(stars)
    for step in count(1):
        if not before[0]:
            break
        lowest = (stars.union(stars.select("low", "node")).groupBy("node")
                  .agg(F.min("low").alias("m"))
                  .select(F.col("node").alias("low"), F.least("node", "m").alias("m")))
        outer = stars.join(lowest, "low").select("node", F.col("m").alias("low")).distinct()
        inner = outer.groupBy("node").agg(F.min("low").alias("m"))
        moved = (outer.join(inner, "node").where(F.col("low") != F.col("m"))
                 .select(F.col("low").alias("node"), F.col("m").alias("low")))
        stars = store(moved.union(inner).distinct(), run_dir, f"links-{step}")
        after = _signature(stars)
        if after == before:
            break
        before = after
    return stars.select("node", F.col("low").alias("component"))


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def merge_groups(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of linked positions in place.  ``root`` holds the first position of each
    one's group."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root[:] = root[root]
