"""Edit fingerprints against walks taken one character at a time, on made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from pathlight.llm import edits
from pathlight.plans.workspace import new_run_dir

PICK = random.Random(7)
TEXTS = ["".join(PICK.choices("abc déß\n中😀", k=n)) for n in (1, 2, 5, 31, 32, 33, 64, 200, 1000, 1000, 3000)]
TEXTS += [None, "", "\x00\x00", "  ", TEXTS[8], TEXTS[8], "long " * 9_000]


def walked(text):
    """The characters under the reader at every step, with the bit that could be sampled."""
    at, step, seen = 0, 0, []
    while at < len(text):
        choice = (ord(text[at]) + 1) * int(edits.FACTORS[step % 65536]) % 2 ** 32
        seen.append(choice >> 30 & 1)
        at, step = at + (choice >> 31), step + 1
    return seen


def fingerprint(text):
    seen, spans, reached = walked(text or ""), [], 0
    while edits.sampled_steps(len(spans))[0] < len(seen):
        bits = [seen[s] if s < len(seen) else None for s in edits.sampled_steps(len(spans))]
        reached += sum(b is not None for b in bits)
        spans.append(sum((b or 0) << i for i, b in enumerate(bits)))
    return f"{reached:04x}" + "".join(f"{s:016x}" for s in spans)


def compared(rows):
    """Expected rows for ``(doc_id, text)`` pairs with distinct ids."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0), reverse=True)
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        n = len(text) // 3
        edited = text[:len(text) - n] + after[:n]
        yield (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), fingerprint(text), fingerprint(edited))


@pytest.mark.parametrize("range_rows", [5000, 3])
def test_neighbours_and_edited_texts(spark, monkeypatch, range_rows):
    monkeypatch.setattr(edits, "RANGE_ROWS", range_rows)
    rows = [(i * 7 - 30, t) for i, t in enumerate(TEXTS)] + [(None, "a text without an id")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, closes int, order string")
    found = edits.compare_with_edits(docs.repartition(5)).collect()
    assert sorted(map(tuple, (r[:5] for r in found)), key=str) == sorted(compared(rows), key=str)
    alike = {r.doc_id: r for r in found}
    assert all(0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1 for r in found)
    assert alike[15 * 7 - 30 + 7].near_next == 1  # an equal text follows
    assert all(r.near_edited > 0.4 for r in found if r.n_chars > 20)


def test_single_empty_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    alone = edits.compare_with_edits(spark.createDataFrame([(1, "abcdef")], schema)).first()
    assert alone.edited_sha256 == hashlib.sha256(b"abcdab").hexdigest() and alone.near_next == 1
    assert edits.compare_with_edits(spark.createDataFrame([], schema)).collect() == []
    repeated = edits.compare_with_edits(spark.createDataFrame([(1, "abc"), (1, "abc"), (1, None), (None, None)] * 2, schema))
    assert repeated.count() == 8


def test_likeness_follows_the_share_of_changed_characters():
    # Of this many characters, two seldom agree by chance.
    letters = [chr(i) for i in range(0x400, 0x4FF)]
    texts = ["".join(PICK.choices(letters, k=4000)) for _ in range(200)]
    for changed in (0.1, 0.3, 0.5):
        kept = [t[:int(4000 * (1 - changed))] + o[int(4000 * (1 - changed)):] for t, o in zip(texts, texts[1:] + texts[:1])]
        bits, reached = edits.walk(texts + kept)
        near = edits.likeness(bits[:200], reached[:200], bits[200:], reached[200:])
        assert abs(near.mean() - (1 - changed)) < 0.06
    bits, reached = edits.walk(texts)
    assert edits.likeness(bits, reached, np.roll(bits, 1, 0), np.roll(reached, 1)).max() < 0.3


def test_search_finds_edited_copies_only(spark):
    texts = ["".join(PICK.choices("abcdefgh ", k=900)) for _ in range(40)]
    rows = list(enumerate(texts + [t[:700] + "#" + t[700:] for t in texts] + texts[:5] + ["tiny", "tiny", "", None]))
    prints = edits.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"))
    pairs = {(r.query_id, r.doc_id) for r in edits.find_near_copies(
        prints.where("doc_id < 40 or doc_id >= 85"), prints, new_run_dir(spark, "test")).collect()}
    near = {(i, i + 40) for i in range(40)}
    assert {(i, 80 + i) for i in range(5)} | {(85, 86), (86, 85), (87, 88), (88, 87)} <= pairs
    assert len(near & pairs) >= 36
    assert all((a - b) % 40 == 0 or min(a, b) >= 85 for a, b in pairs)
