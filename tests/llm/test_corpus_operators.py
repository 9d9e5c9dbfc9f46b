"""Every corpus operator against plain Python, on small made-up rows with odd ones among them."""

import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pathlight.llm import (common, decontamination, embeddings, language, lines, mixing, notices, simhash, tokens, toxicity,
                           warc)
from pathlight.plans.workspace import new_run_dir
from tests.llm import brute_force

SHARED_LINE = "  This line stands in many documents, for a TEST of repeats.\t"


def made_up_texts() -> list[tuple]:
    """Invented word sequences, with copies, near copies, passages of others, and odd texts."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdeéßñ", k=pick.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(12, 90))) for _ in range(40)]
    texts += texts[:4] + [t + " tail" for t in texts[4:8]]
    texts += [f"{texts[i]}\n{SHARED_LINE}\n{SHARED_LINE.strip().lower()}" for i in range(6)]
    texts += [None, "", " \n\t", "A", "under CC-BY; all rights\nreserved. All Rights Reserved", "0 " * 30_000,
              "licensed under the apache licence version 2.0", "a\x00b\x1fc\x7f\U0001F600 İ Σ"]
    return [(i * 3, t, f"source {i % 4}" if i % 9 else None) for i, t in enumerate(texts)]


TEXTS = made_up_texts()
PAIRS = [(i, t) for i, t, _ in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, s, len(t or ""), "x") for i, t, s in TEXTS]
    # "copies" and "lines" are names that operators use, too.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copies long, lines string")


def rows_of(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def test_benchmark_leaks(spark, docs):
    known = PAIRS[2][1].split()
    items = [(1, ", ".join(known[:11])), (2, " ".join(known[:11])), (None, " ".join(known[1:12])), (3, "A"),
             (4, None), (5, "..."), (6, "0 " * 12), (7, " ".join(PAIRS[5][1].split()[-10:]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark, new_run_dir(spark, "test"))
    expected = {r[0]: r for r in brute_force.leaks(PAIRS, items)}
    got = {r.doc_id: r for r in found.collect()}
    assert {i: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for i, r in got.items()} == {
        i: tuple(r[1:]) for i, r in expected.items()}
    assert got[6].item_ids == ["1", "2"]
    clean = decontamination.without_leaks(docs, benchmark, new_run_dir(spark, "test"))
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, r in expected.items() if not r[5]}
    none = decontamination.find_leaks(docs, benchmark.limit(0), new_run_dir(spark, "test"))
    assert none.where("contaminated").count() == 0 and none.count() == len(TEXTS)


def test_phrases_and_misspelt_notices(docs):
    found = notices.scan_notices(docs)
    assert rows_of(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == Counter(
        brute_force.phrases(PAIRS))
    misspelt = next(i for i, t in PAIRS if t and "apache licence" in t)
    row = found.where(found.doc_id == misspelt).first()
    assert row.labels == "apache-2.0" and 0.9 < row.score < 1 and row.notices[0].edits == 1


@pytest.mark.parametrize("text, labels", [
    ("Released under the MPL license, MIT", ""),
    ("released under the MIT license", "mit"),
    ("relesed under the MIT licence.", "mit"),
    ("Licensed under the Apache License, Version 1.0", ""),
    ("Licensed under the Apache License, Version 1.1; 2 authors", ""),
    ("Licensed under the Apache License, Version 2.0 (3 files)", "apache-2.0"),
    ("Licensed under the Apache License, Version 2", "apache-2.0"),
    ("Licensed under the Apache License, Version 2, and more", "apache-2.0"),
    ("Licensed under the Appache Licence, Verson 2.0", "apache-2.0"),
    ("subject to the terms of the Nokia public license", ""),
    ("subject to the terms of the Mozila public license", "mpl"),
    ("Licensed under a Creative Commons Attribution 4.0 licence", "cc-by"),
    ("Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives licence", "cc-by-nc-nd"),
    ("Licensed under a Creative Commons Attribution-NonCommercial licence", "cc-by-nc"),
    ("Licensed under a Creative Comons Attribution-ShareAlike licence", "cc-by-sa"),
])
def test_edits_do_not_turn_one_licence_into_another(text, labels):
    # Made-up notices for the test, some misspelt on purpose.
    assert ",".join(label for label, *_ in notices.find_notices(" " + " ".join(
        w.decode() for w in notices.plain_words(text.encode())) + " ")) == labels


def test_many_notices_take_seconds():
    text = b"cc by, released under the MIT license\n" * 50_000
    began = time.process_time()
    found = notices.scan_text(text)
    assert found[1:4] == (50_000, 0, 7 * 49_999) and len(found[-1]) == 50_000
    assert found[-1][-1]["last_word"] == found[0] - 1
    assert time.process_time() - began < 30


def test_archive(spark, docs):
    pages = docs.selectExpr("doc_id AS page_id", "concat('http://a/', doc_id) AS url", "text AS html")
    read = warc.deduplicated_archive(pages, new_run_dir(spark, "test"))
    assert rows_of(read, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == Counter(
        brute_force.archive(PAIRS))


def test_token_files(spark, docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], tokens.WORD_MODEL)
    files = tokens.write_token_files(docs, new_run_dir(spark, "test"), model)
    assert rows_of(tokens.token_checksums(files), "doc_id", "start", "n_tokens", "ids_crc32") == Counter(
        brute_force.token_ids(PAIRS, Tokenizer.from_file(model)))
    assert {r.doc_id for r in tokens.read_token_files(files, [6, 9]).collect()} == {6, 9}


def test_near_duplicate_texts(spark, docs):
    found = simhash.near_duplicates(docs, new_run_dir(spark, "test"))
    expected = brute_force.near_texts(PAIRS)
    assert rows_of(found, "doc_id", "fingerprint", "component_id") == Counter(expected)
    kept = simhash.without_near_duplicates(docs.union(docs.limit(3)), new_run_dir(spark, "test"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({group for _, _, group in expected})


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 8)
    start = " ".join(f"w{i}" for i in range(200))
    rows = [(i, f"{start} {i}") for i in range(60)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), new_run_dir(spark, "test"))
    assert rows_of(found, "doc_id", "fingerprint", "component_id") == Counter(brute_force.near_texts(rows))


@pytest.mark.parametrize("block", [4096, 16])
def test_near_duplicate_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block)
    monkeypatch.setattr(embeddings, "VECTORS_PER_CENTRE", 20)
    draw = np.random.default_rng(5)
    bases = draw.normal(size=(12, 8))
    vectors = [(bases[i % 12] + draw.normal(size=8) * 0.09).tolist() for i in range(150)]
    vectors += [vectors[0]] * 5 + [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0],
                                   [float("inf")] * 8, [2.0, 4.0]]
    rows = [(i, v, None if i % 31 == 0 else i % 2) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = embeddings.near_vectors(table, new_run_dir(spark, "test"))
    assert rows_of(found, "vec_id", "n_links", "component_id", "kept") == Counter(brute_force.near_vectors(rows))


def test_source_mix(spark, docs):
    sizes = defaultdict(int)
    longest = defaultdict(int)
    for _, text, source in TEXTS:
        size = len([w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w])
        sizes[source] += size
        longest[source] = max(longest[source], size)
    wanted = brute_force.targets(sizes)
    mixed = mixing.mix_documents(docs, new_run_dir(spark, "test"))
    taken = defaultdict(int)
    for row in mixed.collect():
        taken[row.source] += len([w for w in (row.text or "").replace("\n", " ").replace("\t", " ").split(" ") if w])
    assert mixed.columns == docs.columns
    for source, target in wanted.items():
        assert abs(taken[source] - target) <= longest[source]
    again = mixing.mix_documents(docs, new_run_dir(spark, "test"))
    assert rows_of(mixed, "doc_id") == rows_of(again, "doc_id")
    assert mixing.mix_documents(docs.limit(0), new_run_dir(spark, "test")).count() == 0


def test_repeated_lines(spark, docs):
    found = lines.drop_repeated_lines(docs, new_run_dir(spark, "test")).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(cast(text AS binary), 256) AS kept")
    expected = Counter(brute_force.without_repeated_lines(PAIRS))
    assert rows_of(found, "doc_id", "n_lines", "n_dropped", "kept") == expected
    assert sum(row[2] for row in expected) == 10


def test_languages_of_held_out_texts(spark):
    pick = random.Random(1)
    words = {"xx": ["abra", "cada", "bra", "ara"], "yy": ["ötö", "kötö", "tök", "ök"]}
    rows = [(i, " ".join(pick.choices(words[lang], k=9)), lang) for i in range(200) for lang in [["xx", "yy"][i % 2]]]
    rows += [(900, None, "xx"), (901, "12 \u00bd \u00b2..", "yy"), (902, "abra cada", None)]
    found = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    told = {r.doc_id: r for r in found.collect()}
    assert all(told[i].lang_pred == lang for i, text, lang in rows[:200])
    assert [told[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "xx"]
    assert all(told[i].held_out == brute_force.held_out(i) for i in told)


def test_rare_letters_tell_languages_apart(spark):
    # Made-up texts that share 80 letters and differ in one rarer letter.
    pick = random.Random(2)
    shared = ["".join(chr(0x4E00 + 4 * i + j) for j in range(4)) for i in range(20)] * 2
    rows = [(i, " ".join([*pick.sample(shared, 40), "шщ"[i % 2]]), ["xx", "yy"][i % 2]) for i in range(200)]
    found = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {i: lang for i, _, lang in rows}


def test_toxic_clauses(spark):
    # Made-up insults for the test.
    rows = [(1, "you are a worthless idiot"), (2, "you are not an idiot"), (3, "he said you are an idiot"),
            (4, "a quiet day"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_documents(docs, labels, new_run_dir(spark, "test")).collect()}
    assert score[1] > 0.5 > score[3] > score[4] == score[5] == score[6]
    assert score[2] < score[1] and score[2] > score[4]


def test_negation_and_reported_speech_soften_an_insult():
    # Made-up sentences for the test.
    plain, *softer = [toxicity.emitted(text, toxicity.Symbols(frozenset())) @ toxicity.PRIOR for text in (
        "you are an idiot", "you aren't an idiot", "you aren\u2019t an idiot", "he said: you are an idiot",
        "he said, you are an idiot", "she wrote you are an idiot")]
    assert all(0 < score < plain for score in softer)
    after = toxicity.emitted("he said hello. you are an idiot", toxicity.Symbols(frozenset())) @ toxicity.PRIOR
    assert after == plain


def test_files_are_found_by_their_whole_address(spark, docs, tmp_path):
    folder = f"file://{tmp_path}/shared"
    files = tokens.write_token_files(docs, f"{folder}/ids", os.path.join(os.environ["TOKENIZER_DIR"], tokens.WORD_MODEL))
    assert all(r.path.startswith(f"{folder}/ids/part-") for r in files.collect())
    held = tokens.token_checksums(files)
    assert held.count() == len(TEXTS) and {r.file for r in held.collect()} <= {r.path for r in files.collect()}
    pages = docs.selectExpr("doc_id AS page_id", "lines AS url", "text AS html")
    read = warc.deduplicated_archive(pages, f"{folder}/archive")
    assert all(r.archive.startswith(f"{folder}/archive/deduplicated/") for r in read.collect())
    assert common.store_uri("s3a://bucket/ids") == "s3://bucket/ids"


def test_threats_name_their_target_before_or_after(spark):
    # Made-up threats for the test, and harmless German sentences full of the article "die".
    german = "Sie sah die Katze. Ihr gefiel die Stadt. Er gab ihr die Hand. Sie will die Blumen. Ihr kennt die Frau."
    rows = [(1, "I will kill you"), (2, "you I will kill"), (3, "I will kill time"), (4, "I will kill you. " * 5),
            (5, german), (6, "a quiet day"), (7, "you will die"), (8, "I will not kill you")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_documents(docs, labels, new_run_dir(spark, "test")).collect()}
    assert score[1] == score[2] == score[7] > score[8] > score[6]
    assert score[1] > score[3] > score[6]
    assert score[4] > 0.5 and score[5] == score[6]
