"""Near-duplicate vectors by cosine, compared within cells of a spherical k-means.

Vectors belong to the cell of their nearest centre, and only a cell's vectors are compared.
Two similar vectors may lie on either side of a border, so each vector also visits the cells
whose border is closer than two similar vectors can be apart; that loses no link.  Cells are
compared in blocks by matrix products, however many vectors they hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.llm.common import read_table, sample_rows, store, whole_groups
from pathlight.llm.components import connected_components, merge_groups
from pathlight.plans.workspace import new_run_dir

SIMILARITY = 0.98
#: Centres: one for so many vectors, up to a limit, fitted on a bounded sample.
VECTORS_PER_CENTRE, MOST_CENTRES, FITTED_VECTORS = 1_000, 256, 20_000
#: Vectors of a cell that one group of a task compares with as many others.
BLOCK_ROWS = 4_096
TILE = 1_024


def to_matrix(column: pa.ListArray) -> np.ndarray:
    """Unit vectors in double precision from lists of one length."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    flat /= np.abs(flat).max(axis=1, keepdims=True)  # else squares of extreme values overflow
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, wanted: int, steps: int = 12) -> np.ndarray:
    """Spherical k-means: unit centres of unit vectors."""
    picked = np.random.default_rng(7).choice(len(vectors), min(wanted, len(vectors)), replace=False)
    centres = vectors[np.sort(picked)].copy()
    for _ in range(steps):
        cell = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, vectors)
        sizes = np.linalg.norm(sums, axis=1)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def cells_of(vectors: np.ndarray, centres: np.ndarray, similarity: float
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, cell, at_home)`` for each vector's own cell and those that it visits.

    Whatever is within the angle of ``similarity`` of a vector lies in one of them: a
    neighbour in another cell is across the plane between two centres, so the vector is within
    that angle of the plane.
    """
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    reach = np.sqrt(max(0.0, 1 - similarity ** 2)) + 1e-7
    visits = near[np.arange(len(near)), home][:, None] - near <= reach * apart[home] + 1e-9
    rows, cells = np.nonzero(visits)
    return rows, cells, cells == home[rows]


def compare(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, asks: np.ndarray,
            similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For vectors of one group: how many vectors (copies count) each of those that ask is
    linked with, itself included, and each one's group as a position."""
    found, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    asking, others = np.flatnonzero(asks), np.flatnonzero(~asks)
    for a in range(0, len(asking), TILE):
        mine = asking[a:a + TILE]
        for b in range(0, len(others), TILE):
            theirs = others[b:b + TILE]
            linked = vectors[mine] @ vectors[theirs].T >= similarity
            found[mine] += linked @ copies[theirs]
            left, right = np.nonzero(linked)
            merge_groups(root, mine[left], theirs[right])
    return found, root


def near_vectors(vectors: DataFrame, run_dir: str, similarity: float = SIMILARITY) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors(vec_id, embedding,
    label)``.

    Vectors of the same label and length are linked if their cosine is at least ``similarity``.
    ``n_links`` counts the others that a vector is linked with, ``component_id`` is the smallest
    ``vec_id`` reachable over links, and the vector of that id is kept.  Vectors that are null,
    zero or hold a null or non-finite component, and those without a label or an id, link with
    nothing.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
              & F.exists("embedding", lambda x: x != 0))
    # Equal vectors are compared once.
    distinct = store(vectors.where(usable).groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                     .withColumn("length", F.size("embedding")), run_dir, "distinct")
    centres = {}
    for length, rows in distinct.groupBy("length").count().orderBy(F.desc("count")).limit(8).collect():
        sample = sample_rows(distinct.where(F.col("length") == length).select("first", "embedding"),
                             "first", FITTED_VECTORS).toArrow().column("embedding").combine_chunks()
        wanted = min(MOST_CENTRES, -(-rows // VECTORS_PER_CENTRE))
        centres[length] = fit_centres(to_matrix(sample), wanted)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            for length in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                rows, cells, home = np.arange(len(part)), np.zeros(len(part), int), np.ones(len(part), bool)
                if length in centres:
                    rows, cells, home = cells_of(to_matrix(part.column(3)), centres[length], similarity)
                taken = part.take(pa.array(rows))
                yield pa.record_batch([*taken.columns, pa.array(cells, pa.int32()), pa.array(home)],
                                      names=["first", "label", "length", "embedding", "copies", "cell", "home"])

    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    placed = store(distinct.select("first", "label", "length", "embedding", "copies").mapInArrow(
        place, f"first {kinds['first']}, label {kinds['label']}, length int, "
               f"embedding {kinds['embedding']}, copies long, cell int, home boolean"), run_dir, "placed")

    # A cell is cut into parts.  Each part asks, and every part answers each that asks.
    where = ["label", "length", "cell"]
    parts = store(placed.groupBy(*where).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts")), run_dir, "parts")
    rows = placed.join(parts, where).withColumn("part", F.pmod(F.xxhash64("first", "cell"), "parts"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    rows = (rows.where("home").select("*", every, F.lit(True).alias("asks"))
            .union(rows.select("*", every, F.lit(False).alias("asks"))))
    met = F.when(F.col("asks"), F.struct("part", "other")).otherwise(
        F.struct(F.col("other").alias("part"), F.col("part").alias("other")))
    groups = (rows.select(F.xxhash64(*where, met).alias("meeting"), "first", "copies", "asks", "embedding")
              .repartition("meeting").sortWithinPartitions("meeting", "first"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            meeting = group.column(0).to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], meeting[1:] != meeting[:-1])))
            for a, b in zip(starts, [*starts[1:], len(group)]):
                part = group.slice(a, b - a)
                ids, asks = part.column(1).to_numpy(), part.column(3).to_numpy(zero_copy_only=False)
                found, root = compare(ids, part.column(2).to_numpy(), to_matrix(part.column(4)), asks, similarity)
                told = np.flatnonzero(asks | (root != np.arange(len(root))))
                yield pa.record_batch([pa.array(ids[told]), pa.array(ids[root[told]]), pa.array(found[told])],
                                      names=["a", "b", "found"])

    links = store(groups.mapInArrow(link, f"a {kinds['first']}, b {kinds['first']}, found long"), run_dir, "links")
    counts = links.groupBy("a").agg(F.sum("found").alias("found"))
    components = connected_components(links.select("a", "b"), run_dir)
    groups = (distinct.join(counts, F.col("first") == F.col("a")).join(
        components, F.col("first") == F.col("node"), "left")
        .select(F.col("label").alias("of"), F.col("embedding").alias("value"),
                (F.col("found") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    same = usable & (F.col("label") == F.col("of")) & (F.col("embedding") == F.col("value"))
    component = F.coalesce("component_id", "vec_id")
    return (vectors.select("vec_id", "embedding", "label").join(groups, same, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def run_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicate vectors of the ``embeddings`` table."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), new_run_dir(spark, "near-duplicate-vectors"))
