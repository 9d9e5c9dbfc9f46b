"""What the corpus operators should return, worked out row by row in plain Python."""

import base64
import hashlib
import re
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import xxhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = " \t\n\x0b\x0c\r"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def held_out(doc_id):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5 == 0


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def leaks(docs, items):
    """``docs`` and ``items`` are pairs of an id and a text."""
    passages = defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            passages[tuple(w[i:i + n])].add(item)
    lengths = {len(p) for p in passages}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (p := tuple(w[i:i + n])) in passages:
                    hit.update(range(i, i + n))
                    found |= passages[p]
        names = sorted(str(i) for i in found if i is not None)
        yield (doc_id, len(w), len(hit), len(names),
               hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit))


def phrases(docs):
    known = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for doc_id, text in docs:
        w = words(text)
        at = [(i, label) for p, label in known.items() for i in range(len(w)) if tuple(w[i:i + len(p)]) == p]
        starts = [i for i, _ in at]
        yield (doc_id, len(w), len(at), min(starts, default=None), max(starts, default=None),
               ",".join(sorted({label for _, label in at})))


def archive(pages):
    largest = defaultdict(lambda: -1)
    for page_id, html in pages:
        largest[html or ""] = max(largest[html or ""], page_id)
    for page_id, html in pages:
        payload, first = (html or "").encode(), largest[html or ""]
        yield (page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
               "response" if page_id == first else "revisit", None if page_id == first else first)


def token_ids(docs, model):
    start = 0
    for doc_id, text in sorted(docs):
        ids = model.encode(text or "", add_special_tokens=False).ids + [1]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def simhash(text):
    w = [x for x in re.split(f"[{SPACE}]+", (text or "").translate(LOWER)) if x]
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_texts(docs):
    prints = {doc_id: simhash(text) for doc_id, text in docs}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    group = smallest_reachable(prints, links)
    return [(d, f"{prints[d]:016x}", group[d]) for d in prints]


def near_vectors(rows):
    """``rows`` are triples of an id, a vector and a label."""
    usable = {}
    for vec_id, vector, label in rows:
        if label is not None and vector and None not in vector:
            v = np.array(vector, float)
            if np.isfinite(v).all() and v.any():
                usable[vec_id] = v / np.linalg.norm(v), label
    links = [(a, b) for a, b in combinations(usable, 2) if usable[a][1] == usable[b][1]
             and len(usable[a][0]) == len(usable[b][0]) and usable[a][0] @ usable[b][0] >= 0.98]
    group = smallest_reachable([r[0] for r in rows], links)
    count = defaultdict(int)
    for pair in links:
        for n in pair:
            count[n] += 1
    return [(i, count[i], group[i], group[i] == i) for i, _, _ in rows]


def targets(sizes, weights=(5, 2, 1), budget=1.5):
    """Targets by source, from their sizes."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, out = budget * sum(sizes.values()), set(names), {}
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > 2 * sizes[s]}
        for s in full or free:
            out[s] = 2.0 * sizes[s] if full else share * weight[s]
        left -= sum(out[s] for s in full)
        free = free - full if full else set()
    return out


def without_repeated_lines(docs):
    holders = defaultdict(set)

    def key(line):
        k = line.strip(SPACE).translate(LOWER)
        return k if len(k) >= 40 else None

    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and key(line):
                holders[key(line)].add(doc_id)
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders.get(key(x), ())) < 5 or doc_id == max(holders[key(x)])]
        yield doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()
