"""A trie of conversations that tells how much of them begins alike.

Conversations that share their first turns share a path from the root, so a model can read the
shared part once.  Each turn is known by a digest of its role and text; the texts themselves stay
where they are.

The trie is built as a burst trie.  A *container* holds the rest of all conversations that begin
with the same turns, at first all of them in one.  A container that is too large bursts into one for
each next turn, until every container fits in a task.  There its conversations are sorted and
swept once: what a conversation doesn't share with the one before it becomes new nodes.  The
burst containers are nodes, too, and are summed up from those below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.llm.common import read_table, sent_if_small, store
from pathlight.plans.workspace import new_run_dir

#: Turns in a container beyond which it bursts.
CONTAINER_TURNS = 4096
#: Ids of conversations that end alike are joined in slices of this width first.
ID_SLICE = 4096

NO_ENDS = sha256(b"").hexdigest()
NODES = ("head string, above string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")


def turn_lists(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: each conversation's turns in order, as ``(id, bytes)``.

    Turns are ordered by ``turn``, null first, and turns with the same number by the digest of their
    content.  A null role or text is empty.  Rows without a ``conv_id`` belong to no conversation.
    A conversation takes 50 bytes a turn in the task that orders it.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    known = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", known.alias("id"), F.octet_length(text).cast("long").alias("bytes"))
    return (conversations.where("conv_id IS NOT NULL").select("conv_id", turn.alias("turn"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["bytes"].alias("bytes")))
                    .alias("turns")))


def with_shared_openings(turns: DataFrame, family: int = 5, most: int = 8) -> DataFrame:
    """Conversations as if every ``family`` neighbouring ids had been continued from the first one's
    opening: of ``turns(conv_id, turns)``, up to ``most`` opening turns, a number that depends on the
    id, are replaced by those of the family's first conversation."""
    opening = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)
    firsts = turns.where(F.col("conv_id") % family == 0).select(
        F.col("conv_id").alias("first"), F.slice("turns", 1, most).alias("opening"))
    own = F.slice("turns", opening.cast("int") + 1, F.greatest(F.size("turns"), F.lit(1)))
    return (turns.join(firsts, F.col("conv_id") - F.col("conv_id") % family == F.col("first"), "left")
            .select("conv_id", F.when(F.col("first").isNull(), own).otherwise(
                F.concat(F.slice("opening", 1, opening.cast("int")), own)).alias("turns")))


def distinct_conversations(turns: DataFrame, run_dir: str) -> DataFrame:
    """``(turns, conv_id, n, ends)``: each different list of turns once, with the smallest of its
    ids, how many conversations have it, and the SHA-256 of their ids.

    Ids are joined slice by slice, and a task hashes the slices one after the other, so a
    conversation that a third of all others repeat needs no memory for its ids.
    """
    known = store(turns.withColumn("list", F.md5(F.concat_ws("", "turns.id").cast("binary"))), run_dir, "lists")
    slices = (known.groupBy("list", F.floor(F.col("conv_id") / ID_SLICE).alias("slice"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            names, digests = [], []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == current:
                    digest.update(b",")
                else:
                    if digest:
                        names.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = name, sha256()
                digest.update(ids.encode())
            yield pa.record_batch([pa.array(names, pa.string()), pa.array(digests, pa.string())], names=["list", "ends"])
        if digest:
            yield pa.record_batch([[current], [digest.hexdigest()]], names=["list", "ends"])

    ends = (slices.repartition("list").sortWithinPartitions("list", "slice").select("list", "ids")
            .mapInArrow(hash_ids, "list string, ends string"))
    lists = known.groupBy("list").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"),
                                      F.first("turns").alias("turns"))
    return store(lists.join(ends, "list").select("turns", "conv_id", "n", "ends"), run_dir, "distinct")


def _sweep(head: str, above: str | None, depth: int, size: int, rows: list[tuple]) -> list[tuple]:
    """The nodes of one container, its head first.  ``rows`` are its sorted conversations: the turns
    left, the smallest id, the number of copies, and the digest of their ids."""
    parent, sizes, depths = [-1], [size or 0], [depth]
    convs, total, ends = [None], [0], [NO_ENDS]
    path, before = [0], []
    for turns, conv_id, n, ids in rows:
        shared = 0
        for a, b in zip(turns, before):
            if a["id"] != b["id"]:
                break
            shared += 1
        del path[shared + 1:]
        for turn in turns[shared:]:
            parent.append(path[-1])
            path.append(len(sizes))
            sizes.append(turn["bytes"])
            depths.append(depths[parent[-1]] + 1)
            convs.append(None)
            total.append(0)
            ends.append(NO_ENDS)
        convs[path[-1]], total[path[-1]], ends[path[-1]] = conv_id, n, ids
        before = turns
    children, leaves, saved = [0] * len(sizes), [0] * len(sizes), [0] * len(sizes)
    for i in reversed(range(len(sizes))):  # a node stands behind its parent
        leaves[i] = leaves[i] or 1
        saved[i] += (total[i] - 1) * sizes[i]
        if i:
            p = parent[i]
            convs[p] = convs[i] if convs[p] is None else min(convs[p], convs[i])
            total[p] += total[i]
            children[p] += 1
            leaves[p] += leaves[i]
            saved[p] += saved[i]
    return [(head if i == 0 else None, above if i == 0 else None, convs[i], depths[i], convs[parent[i]] if i else None,
             total[i], children[i], leaves[i], saved[i], ends[i]) for i in range(len(sizes))]


def _node_batch(rows: list[tuple]) -> pa.RecordBatch:
    fields = [f.split() for f in NODES.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.record_batch([pa.array(c, pa.string() if kind == "string" else pa.int64())
                            for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place, rows, nodes = None, [], []
    for batch in batches:
        for head, above, depth, size, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if place and place[0] != head:
                nodes += _sweep(*place, rows)
                rows = []
                if len(nodes) > CONTAINER_TURNS:
                    yield _node_batch(nodes)
                    nodes = []
            place = head, above, depth, size
            rows.append(row)
    if place:
        yield _node_batch(nodes + _sweep(*place, rows))


def build_trie(lists: DataFrame, run_dir: str, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """The nodes of the trie over ``lists(turns, conv_id, n, ends)``.

    A node stands for all conversations that begin with the same ``depth`` turns, and is named by the
    smallest ``conv_id`` among them.  There are as many rounds of bursting as the turns that begin
    more than ``container_turns`` turns of different conversations.  No conversations, no nodes.
    """
    waiting = lists.select(F.lit("").alias("head"), F.lit(None).cast("string").alias("above"),
                           F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"),
                           "turns", "conv_id", "n", "ends")
    containers, burst = [], []
    for step in count():
        held = waiting.groupBy("head").agg(F.sum(F.size("turns") + 1).alias("turns"), F.count("*").alias("lists"))
        large = store(held.where((F.col("turns") > container_turns) & (F.col("lists") > 1)).select("head"),
                      run_dir, f"large-{step}")
        heads = large.count()
        if not heads:
            containers.append(waiting)
            break
        large = sent_if_small(large, heads)
        containers.append(waiting.join(large, "head", "left_anti"))
        opened = store(waiting.join(large, "head", "left_semi"), run_dir, f"opened-{step}")
        ending = F.size("turns") == 0
        burst.append(opened.groupBy("head").agg(
            F.min("above").alias("above"), F.min("depth").alias("depth"), F.min("size").alias("size"),
            F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"),
            F.coalesce(F.min(F.when(ending, F.col("ends"))), F.lit(NO_ENDS)).alias("ends_sha256")))
        following = F.element_at("turns", 1)
        waiting = opened.where(~ending).select(
            F.md5(F.concat("head", following["id"]).cast("binary")).alias("head"), F.col("head").alias("above"),
            (F.col("depth") + 1).alias("depth"), following["bytes"].alias("size"),
            F.slice("turns", 2, F.size("turns")).alias("turns"), "conv_id", "n", "ends")
    together = reduce(DataFrame.unionByName, containers)
    swept = store(together.repartition("head").sortWithinPartitions("head", "turns")
                  .mapInArrow(_sweep_containers, NODES), run_dir, "swept")
    if not burst:
        return swept.drop("head", "above")

    tops, inner = swept.where("head IS NOT NULL"), swept.where("head IS NULL")
    for step in reversed(range(len(burst))):
        below = tops.groupBy(F.col("above").alias("head")).agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"))
        summed = store(burst[step].join(below, "head").select(
            "head", "above", "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
            "n_children", "n_leaves", (F.col("below") + (F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
            "ends_sha256"), run_dir, f"summed-{step}")
        tops = tops.unionByName(summed)
    heads = reduce(DataFrame.unionByName, burst).select("head")
    parents = store(tops.join(heads, "head", "left_semi").select(
        F.col("head").alias("above"), F.col("conv_id").alias("parent")), run_dir, "parents")
    tops = (tops.join(sent_if_small(parents), "above", "left")
            .withColumn("parent_conv_id", F.col("parent")).select(*inner.columns))
    return inner.unionByName(tops).drop("head", "above")


def conversation_trie(conversations: DataFrame, run_dir: str, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """The trie of ``conversations(conv_id, turn, role, text)`` after ``with_shared_openings``.

    Per node: ``n_convs``, the conversations through it; ``n_children`` and ``n_leaves``, the childless
    nodes below or at it; ``saved_tokens``, the bytes that needn't be read again in its subtree;
    and ``ends_sha256`` over the ids of the conversations that end there.
    """
    turns = with_shared_openings(store(turn_lists(conversations), run_dir, "turns"))
    return build_trie(distinct_conversations(turns, run_dir), run_dir, container_turns)


def run_conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of the ``conversations`` table."""
    return conversation_trie(read_table(spark, data_dir, "conversations"), new_run_dir(spark, "conversation-trie"))
