"""Licence phrases and notices in documents, including misspelt notices.

Phrases are found word by word.  Longer notices may differ in a few characters: a notice that
allows ``e`` edits is cut into ``e + 1`` pieces, one of which every match must hold unchanged.
An automaton finds all pieces in one pass, and only around them does the ``regex`` library
look for the notice with a bounded number of errors.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from pathlight.llm.common import plain_words, read_table

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices as their words are read: lower case, without punctuation.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "all rights reserved": "reserved",
}
#: How a notice names its licence, where other licences differ by a few characters only.  The first
#: number is the version, and "version 2" may stand without its zero.
NAMED_BY = {
    "licensed under the apache license version 2 0": regex.compile(r"^\D* (?:2 ?0 |2 (?![1-9]))"),
    "released under the mit license": regex.compile(r" mit \S"),
    "subject to the terms of the mozilla public license": regex.compile(" (?:mozilla){e<=2} "),
    "licensed under a creative commons attribution": regex.compile(r" (?:attribution){e<=2} (?!no|share)"),
    "creative commons attribution noncommercial": regex.compile(r"commercial (?!no|share)"),
}
#: One edit is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 12


@lru_cache
def _search() -> tuple[ahocorasick.Automaton, dict[str, tuple[int, regex.Pattern]]]:
    seeds, patterns = ahocorasick.Automaton(), {}
    places: dict[str, list[tuple[str, int]]] = {}
    for notice in NOTICES:
        edits = len(notice) // CHARACTERS_PER_EDIT
        patterns[notice] = edits, regex.compile(f"(?b)(?:{notice}){{e<={edits}}}")
        cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
        for a, b in zip(cuts, cuts[1:]):
            places.setdefault(notice[a:b], []).append((notice, a))
    for piece, where in places.items():
        seeds.add_word(piece, (len(piece), where))
    seeds.make_automaton()
    return seeds, patterns


def _names_licence(notice: str, line: str, start: int, end: int) -> bool:
    """Whether the match from ``start`` to ``end``, read in whole words and with the word behind
    it, names the notice's own licence."""
    if notice not in NAMED_BY:
        return True
    first = line.rfind(" ", 0, start + 1) + 1
    behind = " ".join(line[end:end + 40].split(" ", 2)[:2])
    return bool(NAMED_BY[notice].search(f" {line[first:end]}{behind} "))


def find_notices(line: str) -> list[tuple[str, int, int, int]]:
    """``(label, start, end, edits)`` of the notices in space-joined words, as positions of
    characters.  Of overlapping matches for one notice the closest stays.  Edits never turn one
    licence into another: what names it must match."""
    seeds, patterns = _search()
    tried, found = set(), {}
    for last, (length, where) in seeds.iter(line):
        for notice, offset in where:
            start = last + 1 - length - offset
            if (notice, start) in tried:
                continue
            tried.add((notice, start))
            edits, pattern = patterns[notice]
            begin = max(0, start - edits)
            if match := pattern.search(line[begin:start + len(notice) + edits]):
                span = sum(match.fuzzy_counts), match.start() + begin, match.end() + begin
                if not _names_licence(notice, line, *span[1:]):
                    continue
                # Pieces are found in order, so only the last spans can overlap this one.
                spans = found.setdefault(notice, [])
                at = len(spans)
                while at and spans[at - 1][2] > span[1] - 2 * len(notice):
                    at -= 1
                near = [s for s in spans[at:] if s[1] < span[2] and span[1] < s[2]]
                if not near or span < min(near):
                    spans[at:] = [s for s in spans[at:] if s not in near] + [span]
    return sorted((NOTICES[n], a, b, edits) for n, spans in found.items() for edits, a, b in spans)


def scan_text(text: bytes | None) -> tuple:
    """What ``scan_notices`` returns for a text, without its id."""
    words = plain_words(text)
    line = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        at = line.find(wanted := f" {phrase} ".encode())
        while at >= 0:
            places.append(at)
            base.add(label)
            at = line.find(wanted, at + 1)
    # A word's number is that of the spaces before it, which are listed once.
    starts = np.searchsorted(np.flatnonzero(np.frombuffer(line, np.uint8) == 32), places).tolist() if places else []
    readable = line.decode("utf-8", "replace")
    spans = find_notices(readable)
    spaces = [i for i, c in enumerate(readable) if c == " "][1:] if spans else []
    near = [{"label": label, "first_word": bisect_left(spaces, max(1, a + 1)), "last_word": bisect_left(spaces, b),
             "edits": edits, "notice": readable[a:b]} for label, a, b, edits in spans]
    best = max([float(bool(base)), *(1 - n["edits"] / max(1, len(n["notice"])) for n in near)])
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | {n["label"] for n in near})), best, near)


SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, notices array<struct<label: string, first_word: long, "
          "last_word: long, edits: int, notice: string>>")
NOTICE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                    ("edits", pa.int32()), ("notice", pa.string())])
KINDS = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(NOTICE)]


def scan_notices(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of each row of ``docs(doc_id, text)``.

    ``n_base`` counts the places where a phrase's words stand consecutively, ``first_word`` and
    ``last_word`` are the smallest and largest of them (words count from 0; null if none), and
    ``base_labels`` names them.  ``notices`` lists each notice with its words, edits and text;
    its labels join the base ones in ``labels``.  ``score`` is 1 for an exact phrase or notice,
    less for one with edits and 0 without any.  A null text counts as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", *(c.split()[0] for c in SCHEMA.split(", ")[:7]), "notices"]
        for batch in batches:
            rows = list(zip(*(scan_text(t.as_py()) for t in batch.column(1)))) or [()] * len(KINDS)
            yield pa.record_batch([batch.column(0), *map(pa.array, rows, KINDS)], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary"))
            .mapInArrow(scan, f"doc_id {kind}, {SCHEMA}"))


def run_licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the ``documents`` table for licence phrases and notices."""
    return scan_notices(read_table(spark, data_dir, "documents"))
