"""Merkle proofs against trees hashed in plain Python, on made-up rows."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from pathlight.llm import manifest
from pathlight.plans.workspace import new_run_dir

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, rank int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def hashed_up(nodes):
    """The root of a list of digests, and for each one its siblings with their side."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, place in zip(proofs, places):
            other = place ^ 1
            proof.append((other < place, nodes[other]) if other < len(nodes) else None)
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        places = [p // 2 for p in places]
    return nodes[0], proofs


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row[:5])
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in names:
        groups[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[lang] = hashed_up([leaf_of(r) for r in groups[lang]])
    root, tops = hashed_up([trees[lang][0] for lang in names])
    for lang, top in zip(names, tops):
        subroot, proofs = trees[lang]
        for row, proof in zip(groups[lang], proofs):
            doc_id, source, _, n_chars, text = row
            changed = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0 and n_chars is not None
            folded = leaf_of((doc_id, source, lang, n_chars + changed, text)) if changed else leaf_of(row)
            for step in proof + top:
                folded = digest(folded) if step is None else digest(step[1], folded) if step[0] else digest(folded, step[1])
            yield (doc_id, leaf_of(row), subroot, root, digest(*[s[1] for s in proof + top if s]), folded,
                   folded == root)


@pytest.mark.parametrize("levels", [10, 2])
def test_every_row_is_proved(spark, levels):
    rows = [(i, f"s{i % 3}" if i % 11 else None, ["en", "de", None, "", "en", "en"][i % 6], i if i % 5 else None,
             "é" * (i % 7) if i % 4 else None, "x", 0) for i in range(150)]
    rows += [(900, "a", "lone", 3, "abc", "x", 1), (None, None, None, None, None, None, None), rows[0], rows[0],
             (901, "b", "fr", 5, "long " * 50_000, "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = manifest.check_changed_rows(docs, new_run_dir(spark, "test"), levels)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    got = found.collect()
    assert Counter(map(tuple, got)) == Counter(expected(rows))
    assert 0 < sum(not r.verified for r in got) < len(got) / 4


def test_one_row_and_none(spark):
    table = spark.createDataFrame([(1, "a", "en", 3, "abc", "x", 0)], SCHEMA)
    assert [tuple(r) for r in manifest.check_changed_rows(table, new_run_dir(spark, "test")).collect()] == list(
        expected([(1, "a", "en", 3, "abc")]))
    assert manifest.check_changed_rows(table.limit(0), new_run_dir(spark, "test")).collect() == []
