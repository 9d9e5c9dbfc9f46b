"""Benchmark passages inside training documents, found by winnowed fingerprints.

A benchmark item leaks if ten consecutive words of it stand in a document.  To find them
without comparing texts, every text is reduced to fingerprints: of the hashes of the short word
sequences inside ten words, the smallest is kept.  Equal passages keep equal fingerprints, so
joining on them finds every shared passage of ten words or more.  Each hit is then extended:
the words around it are compared with the items' words themselves.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.llm.common import read_table, sent_if_small, store
from pathlight.plans.workspace import new_run_dir

#: Fingerprints that every task gets at once, 8 bytes each.  A larger benchmark is looked for in
#: several passes over the documents.
SENT_FINGERPRINTS = 1_000_000
#: Words that a document must share with an item; shorter items must occur whole.
WINDOW_WORDS = 10
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words before A-Z are lower-cased.
CASED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The lower-cased words of a text, an empty list for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def text_key(text: Column) -> Column:
    """Tells texts apart; copies share a key and are looked at once."""
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def sequence_words(window: int) -> int:
    """Words of the hashed sequences in a window: half of it, so that each window has several
    to choose from."""
    return (window + 1) // 2


def fingerprints(texts: DataFrame, window: int) -> DataFrame:
    """Winnow ``texts(words, ...)``: rows ``(words, ..., start, fingerprint)`` for windows of
    ``window`` words.

    A window's fingerprint is the smallest hash of its word sequences.  Neighbouring windows
    mostly share it, and then only the first stands for them; after as many windows as there are
    sequences in one, a new row begins in any case.
    """
    size = sequence_words(window)
    span = window - size + 1
    others = texts.columns
    hashed = texts.select(*others, F.transform(
        "words", lambda w, i: F.xxhash64(w, *[F.get("words", i + j) for j in range(1, size)])).alias("hashes"))
    # Sequences that would run past the end of the text are in no window.
    windows = F.greatest(F.size("hashes") - (window - 1), F.lit(0))
    smallest = hashed.select(*others, F.transform(
        F.slice("hashes", 1, windows),
        lambda h, i: F.least(h, *[F.get("hashes", i + j) for j in range(1, span)]) if span > 1 else h
    ).alias("smallest"))
    chosen = smallest.select(*others, F.transform(
        "smallest", lambda h, i: F.when((i % span == 0) | (h != F.get("smallest", i - 1)), h)).alias("chosen"))
    # Outer, as Spark would otherwise work out before it, too, which lists are empty.
    return (chosen.select(*others, F.posexplode_outer("chosen").alias("start", "fingerprint"))
            .where("fingerprint is not null"))


def benchmark_passages(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(length, passage, items_key, item_ids)``: the different windows of all items' texts as
    space-joined words, and the items that hold each, as sorted strings.

    ``items_key`` stands for the list where texts are concerned, so that an instruction that
    thousands of items begin with costs a text no more than any other passage.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    passages = (items.select("item_id", "words", length.alias("length"), F.explode(
                    F.sequence(F.lit(1), F.size("words") - length + 1)).alias("at"))
                .groupBy("length", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("passage"))
                .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    return passages.select("length", "passage", list_key("item_ids").alias("items_key"), "item_ids")


def list_key(strings: str) -> Column:
    """A short key that equal lists of strings share."""
    return F.md5(F.to_json(strings).cast("binary"))


def leaked_texts(docs: DataFrame, passages: DataFrame, run_dir: str) -> DataFrame:
    """``(text_key, n_hit, items_keys)`` for each different text of ``docs(doc_id, text)`` that holds
    one of the stored :func:`benchmark_passages`.

    ``n_hit`` counts the words inside any such passage and ``items_keys`` are those of the
    passages, sorted.
    """
    texts = docs.select(text_key(F.col("text")).alias("text_key"), words_of(F.col("text")).alias("words"))
    hits = None
    for length in sorted(row.length for row in passages.select("length").distinct().collect()):
        known = passages.where(F.col("length") == length).select(F.split("passage", " ").alias("words"))
        known = store(fingerprints(known, length).select("fingerprint").distinct(), run_dir, f"known-{length}")
        passes = -(-known.count() // SENT_FINGERPRINTS)
        for number in range(passes):
            part = known.where(F.pmod("fingerprint", F.lit(passes)) == number)
            # A hit stands for as many windows as share its fingerprint; their words are cut out
            # where the hit is found, so the texts themselves are never shuffled.
            around = F.slice("words", F.col("start") + 1, 2 * length - sequence_words(length))
            found = (fingerprints(texts, length).join(F.broadcast(part), "fingerprint")
                     .select("text_key", "start", F.lit(length).alias("length"), around.alias("around")))
            hits = found if hits is None else hits.union(found)
    if hits is None:
        return docs.sparkSession.createDataFrame([], "text_key string, n_hit long, items_keys array<string>")

    compared = (hits.withColumn("shift", F.explode(F.sequence(F.lit(0), F.size("around") - F.col("length"))))
                .select("text_key", "length", (F.col("start") + F.col("shift")).alias("start"),
                        F.array_join(F.slice("around", F.col("shift") + 1, F.col("length")), " ").alias("passage")))
    leaks = compared.join(passages.select("length", "passage", "items_key"), ["length", "passage"]).groupBy("text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
        F.array_sort(F.collect_set("items_key")).alias("items_keys"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(s["end"] - F.greatest(s["start"], done["end"]), F.lit(0))).alias("n"),
            F.greatest(s["end"], done["end"]).alias("end")),
        lambda done: done["n"].cast("long"))
    return store(leaks.select("text_key", covered.alias("n_hit"), "items_keys"), run_dir, "leaks")


def item_lists(leaks: DataFrame, passages: DataFrame) -> DataFrame:
    """``(items_keys, n_items, item_ids, items_sha256)`` for the different ``items_keys`` of ``leaks``:
    the items of all those passages, as sorted strings, and the SHA-256 of the comma-joined list.

    Texts that leak the same passages share a row, however many they are.
    """
    ids = passages.select("items_key", "item_ids").dropDuplicates(["items_key"])
    merged = (leaks.select("items_keys").distinct().select("items_keys", F.explode("items_keys").alias("items_key"))
              .join(ids, "items_key").groupBy("items_keys")
              .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids")))
    return merged.select("items_keys", F.size("item_ids").cast("long").alias("n_items"), "item_ids",
                         F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, run_dir: str) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, item_ids, items_sha256, contaminated)`` for every row of
    ``docs(doc_id, text)``, repeated ones included.

    ``item_ids`` are the items that a document shares passages with; items without an id count for
    ``n_hit`` only.  Null and empty texts have no words and are never contaminated, nor is
    anything if the benchmark is empty.
    """
    passages = store(benchmark_passages(benchmark), run_dir, "passages")
    leaks = leaked_texts(docs, passages, run_dir)
    lists = store(item_lists(leaks, passages), run_dir, "item-lists")
    return (docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                        F.coalesce(F.regexp_count("text", F.lit(CASED_WORD)), F.lit(0)).cast("long").alias("n_words"))
            .join(leaks, "text_key", "left").join(lists, "items_keys", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("n_items", F.lit(0)).alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.coalesce("items_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, run_dir: str) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    passages = store(benchmark_passages(benchmark), run_dir, "passages")
    leaks = sent_if_small(leaked_texts(docs, passages, run_dir).select("text_key"))
    return docs.join(leaks, text_key(docs["text"]) == leaks["text_key"], "left_anti")


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look for the passages of ``benchmark`` in ``documents``."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                       new_run_dir(spark, "benchmark-leaks"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
