"""Conversation tries against prefixes counted in plain Python.  All chat turns are made up."""

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from pathlight.llm import conversations
from pathlight.plans.workspace import new_run_dir

SCHEMA = "conv_id long, turn int, role string, text string, head string, n int"


def rebuilt(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns[conv_id].append((role or "", text or ""))
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 9
        yield c, tuple(turns.get(c - c % 5, [])[:h] + own[h:])


def nodes(rows):
    members, ended = defaultdict(list), defaultdict(list)
    for c, turns in rebuilt(rows):
        ended[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        yield (min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
               sum(len(p) == len(prefix) + 1 for p in below),
               sum(not any(q[:-1] == p for q in below if q) for p in below),
               sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
               sha256(",".join(map(str, sorted(ended[prefix]))).encode()).hexdigest())


def made_up_rows():
    pick, rows = random.Random(4), []
    for c in range(0, 120):
        if c % 5 or c % 3:  # some families lack their first conversation
            length = pick.choice([1, 2, 3, 6, 10])
            rows += [(c, t if t else None, "user" if t % 2 else None, pick.choice(["hi", "é", None, "what now?"]))
                     for t in range(length)]
    rows += [(c, t, "user", f"the same turn {t}") for c in range(5000, 14000, 100) for t in range(9)]
    return rows + [(777, t, "assistant", "again") for t in range(60)]


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


@pytest.mark.parametrize("container_turns", [4096, 20])
def test_nodes_equal_counted_prefixes(spark, container_turns):
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows] + [(None, 1, "user", "nobody's turn", "x", 1)], SCHEMA)
    found = conversations.conversation_trie(table.repartition(6), new_run_dir(spark, "test"), container_turns)
    assert found.columns == COLUMNS
    assert Counter(map(tuple, found.collect())) == Counter(nodes(rows))


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, 1, "user", "a"), (1, 1, "user", "a"), (2, None, None, None)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = conversations.conversation_trie(table, new_run_dir(spark, "test"))
    assert Counter(map(tuple, found.collect())) == Counter(nodes(rows))
    assert conversations.conversation_trie(table.limit(0), new_run_dir(spark, "test")).collect() == []
