"""A manifest that proves which rows a dataset holds.

Every row has a digest, its leaf.  The leaves of a group are hashed in pairs, the results in pairs
again, and so on up to one digest for the group; the groups' digests are joined in the same way
to the root of the dataset.  Whoever knows the root can check a single row with the siblings
on its way up, its *proof*, without the other rows.

What is stored are records that map a digest to its children.  A proof is found from the root
downwards: the binary digits of a leaf's rank tell which child to follow, the other one is
collected, and the list is reversed at the end.  A tree is cut into segments of ten levels.  A
task hashes or descends one segment, at most 1,024 leaves of it, so no tree has to fit in one
task, and a proof in a billion rows takes three steps.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.llm.common import ranked, read_table, sent_if_small, store
from pathlight.plans.workspace import new_run_dir

#: Levels of a tree that one task hashes together.
SEGMENT_LEVELS = 10

RECORDS = "tree string, segment long, digest string, children array<string>, top boolean, size long"
#: The part of the tree that joins all groups; no group's key is empty.
TOP_TREE = ""


def row_digest(columns: Iterable[Column]) -> Column:
    """SHA-256 over the values of ``columns``, each with its length in bytes, so that no two rows
    read alike; a null is a dash."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values
    ]).cast("binary"), 256)


def tree_key(group: Column) -> Column:
    """A key that orders groups like their names, bytewise and null first, and is never null or
    empty."""
    return F.when(group.isNull(), "-").otherwise(F.concat(F.lit("="), group.cast("string")))


@dataclass
class Trees:
    """Stored trees: ``layers`` holds the records of each layer of segments, leaves first,
    ``roots`` has ``(tree, digest)``, and a segment has ``levels`` levels."""

    layers: list[DataFrame]
    roots: DataFrame
    levels: int


def _hash_segment(nodes: pa.Table, segment_levels: int) -> pa.Table:
    """The records of all digests above the nodes of one segment."""
    nodes = nodes.sort_by("rank")
    tree, segment, size = (nodes.column(c)[0].as_py() for c in ("tree", "segment", "size"))
    digests, records = nodes.column("digest").to_pylist(), []
    for _ in range(min(segment_levels, (size - 1).bit_length())):
        pairs = [digests[i:i + 2] for i in range(0, len(digests), 2)]
        digests = [sha256("".join(p).encode()).hexdigest() for p in pairs]
        records += zip(digests, pairs)
    records = records or [(digests[0], [])]
    n, above = len(records), -(-size >> segment_levels)
    return pa.table({
        "tree": pa.array([tree] * n, pa.string()), "segment": pa.array([segment] * n, pa.int64()),
        "digest": pa.array([d for d, _ in records], pa.string()),
        "children": pa.array([c for _, c in records], pa.list_(pa.string())),
        "top": pa.array([i == n - 1 for i in range(n)]), "size": pa.array([above] * n, pa.int64())})


def build_trees(leaves: DataFrame, run_dir: str, levels: int = SEGMENT_LEVELS) -> Trees:
    """Hash ``leaves(tree, rank, size, digest)`` up to one root for each tree.  A lone leaf is its
    tree's root."""

    def hash_segment(nodes: pa.Table) -> pa.Table:
        return _hash_segment(nodes, levels)

    layers, nodes = [], leaves.select("tree", "rank", "size", "digest")
    while True:
        segments = nodes.withColumn("segment", F.shiftright("rank", levels))
        records = store(segments.groupBy("tree", "segment").applyInArrow(hash_segment, RECORDS),
                        run_dir, f"records-{len(layers)}")
        layers.append(records)
        nodes = records.where("top").select("tree", F.col("segment").alias("rank"), "size", "digest")
        if nodes.where("size > 1").isEmpty():
            return Trees(layers, nodes.select("tree", "digest"), levels)


def _descend_segment(wanted: pa.Table, records: pa.Table) -> pa.Table:
    """Follow the digits of each wanted rank from the segment's top to a leaf.

    A step of a path is the sibling passed by, after ``<`` if it stands before the node and ``>`` if
    behind, or empty where a node has none.
    """
    children, top, above = {}, None, []
    for digest, below, is_top in zip(*(records.column(c).to_pylist() for c in ("digest", "children", "top"))):
        if digest is None:
            above = below
        else:
            children[digest] = below
            top = digest if is_top else top
    height, node = 0, top
    while children.get(node):
        height, node = height + 1, children[node][0]
    found, paths = [], []
    for rank in wanted.column("rank").to_pylist():
        node, path = top, list(above)
        for level in reversed(range(height)):
            digit, below = rank >> level & 1, children[node]
            path.append("" if len(below) == 1 else "<>"[1 - digit] + below[1 - digit])
            node = below[digit]
        found.append(node)
        paths.append(path)
    return (wanted.drop_columns(["segment"]).append_column("digest", pa.array(found, pa.string()))
            .append_column("path", pa.array(paths, pa.list_(pa.string()))))


def find_paths(trees: Trees, requests: DataFrame, above: DataFrame) -> DataFrame:
    """``requests(tree, rank, ...)`` with the leaf's ``digest`` and its ``path`` from the root down.

    ``above(tree, path)`` holds the path to each tree's own root, empty if there is none.  The
    segments on the way are found first, each once, so no request has to start at the root.
    """
    ranks = requests.select("tree", "rank")
    for height in reversed(range(len(trees.layers))):
        wanted = requests if height == 0 else ranks.select(
            "tree", F.shiftright("rank", trees.levels * height).alias("rank")).distinct()
        segments = above if "segment" in above.columns else above.withColumn("segment", F.lit(0).cast("long"))
        records = trees.layers[height].select("tree", "segment", "digest", "children", "top").unionByName(
            segments.select("tree", "segment", F.lit(None).cast("string").alias("digest"),
                            F.col("path").alias("children"), F.lit(False).alias("top")))
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema)
        paths = (wanted.withColumn("segment", F.shiftright("rank", trees.levels)).groupBy("tree", "segment")
                 .cogroup(records.groupBy("tree", "segment"))
                 .applyInArrow(_descend_segment, f"{fields}, digest string, path array<string>"))
        above = paths.select("tree", F.col("rank").alias("segment"), "path")
    return paths


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""

    def join(below: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("<"), F.concat(sibling, below))
                      .otherwise(F.concat(below, sibling)).cast("binary"), 256)

    return F.aggregate(proof, leaf, join)


def prove_rows(leaves: DataFrame, run_dir: str, levels: int = SEGMENT_LEVELS) -> tuple[DataFrame, str | None]:
    """Proofs for all rows of ``leaves(tree, doc_id, leaf, ...)`` and the root of the dataset.

    ``tree`` is made by ``tree_key``.  Rows are ordered by ``doc_id``, null first, and then by ``leaf``.
    Returned are the given columns with ``subroot``, the digest of the row's tree, and ``proof``,
    the steps from the leaf up to the root.  The root of an empty dataset is None.
    """
    placed = store(ranked(leaves, "tree", ["doc_id", "leaf"], f"{run_dir}/ranks"), run_dir, "leaves")
    trees = build_trees(placed.withColumnRenamed("leaf", "digest"), f"{run_dir}/groups", levels)
    groups = trees.roots.select(F.lit(TOP_TREE).alias("tree"), F.col("tree").alias("group"), "digest")
    groups = store(ranked(groups, "tree", ["group"], f"{run_dir}/group-ranks"), run_dir, "subroots")
    joined = build_trees(groups, f"{run_dir}/top", levels)
    start = joined.roots.select("tree", F.array().cast("array<string>").alias("path"))
    above = find_paths(joined, groups.select("tree", "rank", "group"), start)
    above = store(above.select(F.col("group").alias("tree"), "path", F.col("digest").alias("subroot")), run_dir, "above")
    paths = find_paths(trees, placed.drop("size"), above)
    root = joined.roots.first()
    return (paths.join(sent_if_small(above.select("tree", "subroot")), "tree")
            .select(*leaves.columns, "subroot", F.reverse("path").alias("proof")), root and root.digest)


def check_changed_rows(docs: DataFrame, run_dir: str, levels: int = SEGMENT_LEVELS) -> DataFrame:
    """Prove every row of ``docs(doc_id, source, lang, n_chars, text)``, a seventh of them changed.

    A change adds one to ``n_chars``.  ``verified`` tells whether the row as it is found, together with
    the stored siblings, still leads to the root; rows whose ``n_chars`` is null stay as they are.
    Null languages form a tree of their own, repeated rows have a leaf each, and an empty table
    gives an empty result.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [F.col("n_chars") + 1 if i == 3 else field for i, field in enumerate(fields)]
    altered = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaves = (docs.select(tree_key(F.col("lang")).alias("tree"), "doc_id", row_digest(fields).alias("leaf"),
                          F.when(altered, row_digest(changed)).alias("altered")))
    proved, root = prove_rows(leaves, run_dir, levels)
    siblings = F.concat_ws("", F.transform("proof", lambda step: F.substring(step, 2, 64)))
    return (proved.withColumn("folded_root", fold(F.coalesce("altered", "leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", F.lit(root).alias("root"),
                    F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.lit(root)).alias("verified")))


def run_dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest of the ``documents`` table and check changed rows against it."""
    return check_changed_rows(read_table(spark, data_dir, "documents"), new_run_dir(spark, "dataset-manifest"))
