"""Toxicity scores from a weighted grammar of insults and threats.

Words are first mapped to a few symbols (insult, threat, target, negation, reporting verb),
then three small transducers read each clause: one marks insults and threats aimed at somebody,
one those under a negation, one those inside reported speech.  Composed, they are a single
machine that reads a clause once.  What it emits, such as "targeted insult" or "negated
insult", carries a weight, so a clause counts by its meaning and not by its words alone.

Besides a short list of known insults, words and word stems that mark toxic documents are
learned from labelled ones, in any language; so are the weights, which stay near sensible
ones where labels are few.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.llm.common import held_out, read_table, sample_rows, store
from pathlight.plans.workspace import new_run_dir

# Symbols of the input alphabet; a sentence ends at END, and a clause also at PAUSE.
OTHER, END, STRONG, INSULT, THREAT, TARGET, NEGATION, REPORT, PAUSE = range(9)
# What a transducer adds to an insult or a threat.
TARGETED, NEGATED, REPORTED = 8, 16, 32

LEXICON = {
    INSULT: "idiot moron loser scum trash worthless stupid pathetic disgusting clown dumb "
            "imbecile bastard garbage vermin idiota estúpido imbécil basura imbécile ordure "
            "dummkopf abschaum trottel",
    THREAT: "kill hurt destroy strangle stab shoot burn töten umbringen tuer matar",
    TARGET: "you your yours ur they them he she him her vous tu toi du ihr dich euch sie tú "
            "usted ustedes ellos",
    NEGATION: "not no never nobody isnt arent wasnt werent dont doesnt didnt cant couldnt wont wouldnt nicht kein keine nie pas jamais ni nunca",
    REPORT: "said says called calls claimed wrote writes quoted told sagte schrieb dit écrit "
            "dijo escribió",
}
KNOWN = {word: symbol for symbol, words in LEXICON.items() for word in words.split()}
#: "die" is a threat if one of these English words is so many words away at most; otherwise it is
#: taken for the German article.
NEAR_DIE = frozenset("you your they he she him them to should must would could gonna go and the a".split())
DIE_REACH = 3

#: A word, with the "n't" of English negations, or a mark.
PIECE = re.compile(r"[^\W\d_]+(?:(?<=n)['\u2019]t(?![^\W\d_]))?|[.,;:!?\n]")
APOSTROPHES = str.maketrans("", "", "'\u2019")
STEM_LENGTHS = (4, 5, 6)
#: Words after a negation that it still covers.
NEGATION_REACH = 3

#: Labelled documents that a model is fitted on, at most.
FITTED_ROWS = 20_000
#: A term is learned if so many toxic documents hold it, and its share among toxic documents
#: is so many times that among the others.
TOXIC_DOCS, TIMES_LIKELIER = 6, 20

Arcs = dict[tuple[int, int], tuple[int, int]]
HITS = (STRONG, INSULT, THREAT)


def target_arcs() -> Arcs:
    """State 1 once somebody is named.  Clauses that name somebody anywhere start in it, as the
    target may follow: "I will kill you"."""
    return {(0, TARGET): (1, 0)} | {(1, hit): (1, TARGETED) for hit in HITS}


def negation_arcs() -> Arcs:
    """The state counts the words that a negation still covers."""
    arcs = {(s, NEGATION): (NEGATION_REACH, 0) for s in range(NEGATION_REACH + 1)}
    for s in range(1, NEGATION_REACH + 1):
        arcs |= {(s, x): (s - 1, NEGATED if x in HITS else 0)
                 for x in (OTHER, TARGET, REPORT, *HITS)}
    return arcs


def report_arcs() -> Arcs:
    """State 1 once a reporting verb has opened someone else's words."""
    return {(0, REPORT): (1, 0)} | {(1, hit): (1, REPORTED) for hit in HITS}


def compose(first: Arcs, second: Arcs) -> Arcs:
    """One machine that marks what either marks.  States are numbered as they are reached from
    the pair of start states; arcs that are not listed keep the state and add nothing."""
    numbers, arcs, waiting = {(0, 0): 0}, {}, [(0, 0)]
    while waiting:
        a, b = waiting.pop()
        for symbol in range(8):
            a_next, a_mark = first.get((a, symbol), (a, 0))
            b_next, b_mark = second.get((b, symbol), (b, 0))
            if (a_next, b_next) not in numbers:
                numbers[a_next, b_next] = len(numbers)
                waiting.append((a_next, b_next))
            arcs[numbers[a, b], symbol] = numbers[a_next, b_next], a_mark | b_mark
    return arcs


GRAMMAR = compose(compose(target_arcs(), negation_arcs()), report_arcs())
NAMED = GRAMMAR[0, TARGET][0]
#: Everything the grammar can emit, and its weight before anything is learned.
EMITTED = [hit | mark for hit in HITS for mark in range(0, 64, 8)]
PRIOR = np.array([{STRONG: 3.0, INSULT: 2.0, THREAT: 0.3}[e & 7]
                  * (1.5 if e & TARGETED else 1) * (4 if e & TARGETED and e & 7 == THREAT else 1)
                  * (0.3 if e & NEGATED else 1) * (0.5 if e & REPORTED else 1) for e in EMITTED]
                 # The length of a text with hits, as long texts hold some by chance; only learned.
                 + [0.0])
PRIOR_BIAS = -2.5


class Symbols(dict):
    """Looks a lower-cased word's symbol up, remembering words seen before."""

    def __init__(self, terms: frozenset[str]):
        super().__init__(dict.fromkeys(".;!?\n", END) | dict.fromkeys(",:", PAUSE))
        self.terms = terms

    def __missing__(self, word: str) -> int:
        learned = word in self.terms or any(
            f"{word[:n]}*" in self.terms for n in STEM_LENGTHS if len(word) > n)
        symbol = STRONG if learned else KNOWN.get(word.translate(APOSTROPHES), OTHER)
        if len(self) < 500_000:
            self[word] = symbol
        return symbol


def emitted(text: str | None, symbols: Symbols) -> np.ndarray:
    """How often the grammar emits each of ``EMITTED`` in a text, and the text's length in words
    and marks if it emits anything, on a log scale."""
    counts = np.zeros(len(EMITTED) + 1)
    words = PIECE.findall((text or "").lower())
    read = bytearray(map(symbols.__getitem__, words))
    for at, word in enumerate(words):
        if word == "die" and read[at] == OTHER and not NEAR_DIE.isdisjoint(
                words[max(0, at - DIE_REACH):at + DIE_REACH + 1]):
            read[at] = THREAT
    for sentence in read.split(bytes([END])):
        if not any(hit in sentence for hit in HITS):
            continue
        reported = False
        for clause in sentence.split(bytes([PAUSE])):
            state = NAMED if TARGET in clause else 0
            if reported:  # "he said: ..." opens all that follows in the sentence
                state = GRAMMAR[state, REPORT][0]
            for symbol in clause:
                state, marks = GRAMMAR[state, symbol]
                if symbol in HITS:
                    counts[EMITTED.index(symbol | marks)] += 1
                    counts[-1] = len(words)
            reported = reported or REPORT in clause
    return np.log1p(counts)


def text_terms(text: str | None) -> set[str]:
    """The words of a text and their stems; a stem ends with an asterisk."""
    words = {w for w in PIECE.findall((text or "").lower()) if len(w) > 2}
    return words | {f"{w[:n]}*" for n in STEM_LENGTHS for w in words if len(w) > n}


def learn_terms(sample: DataFrame) -> frozenset[str]:
    """Words and stems of ``sample(text, toxic)`` that mark toxic documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                (toxic if label.as_py() else clean).update(text_terms(text.as_py()))
        terms = list(toxic.keys() | clean.keys())
        for at in range(0, len(terms), 50_000):
            part = terms[at:at + 50_000]
            yield pa.record_batch([pa.array(part), pa.array([toxic[t] for t in part], pa.int64()),
                                   pa.array([clean[t] for t in part], pa.int64())],
                                  names=["term", "toxic", "clean"])

    sizes = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    ratio = ((F.col("toxic") + 0.5) / (sizes[0] + 1)) / ((F.col("clean") + 0.5) / (sizes[1] + 1))
    found = (sample.select("text", (F.col("toxic") == 1).alias("toxic"))
             .mapInArrow(counted, "term string, toxic long, clean long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((F.col("toxic") >= TOXIC_DOCS) & (ratio >= TIMES_LIKELIER)))
    # The fitted sample bounds how many there can be.
    return frozenset(row.term for row in found.collect())


def fit_weights(features: np.ndarray, toxic: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Bias and weights of a logistic regression that is pulled towards ``PRIOR``."""
    prior = np.concatenate(([PRIOR_BIAS], PRIOR))
    x, w = np.column_stack((np.ones(len(features)), features)), prior.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + pull * (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w)), slope)
        w -= np.clip(step, -2, 2)
    return w


def train(docs: DataFrame, labels: DataFrame, run_dir: str,
          rows: int = FITTED_ROWS) -> Callable[[Column], Column]:
    """Learn from ``labels(doc_id, toxic)`` of ``docs(doc_id, text)``; returns the score, between
    0 and 1, as a function of a text column.

    Fits on at most ``rows`` labelled documents outside the held-out fifth.  Without any, the
    known insults and their default weights are used.  Null and empty texts get the lowest
    score.
    """
    chosen = sample_rows(labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
                         .select("doc_id", "toxic"), "doc_id", rows)
    # At most ``rows`` pairs of numbers, so the documents need not be shuffled.
    sample = store(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select("text", "toxic"), run_dir, "labelled")
    terms = learn_terms(sample)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = Symbols(terms)
        for batch in batches:
            found = [emitted(text.as_py(), symbols).tolist() for text in batch.column(0)]
            yield pa.record_batch([pa.array(found, pa.list_(pa.float64())),
                                   batch.column(1).cast(pa.float64())], names=["found", "toxic"])

    known = sample.mapInArrow(measured, "found array<double>, toxic double").toPandas()
    weights = np.concatenate(([PRIOR_BIAS], PRIOR))
    if len(known):
        weights = fit_weights(np.array(known["found"].tolist()), known["toxic"].to_numpy())

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        symbols = Symbols(terms)
        for batch in texts:
            sums = [weights[0] + emitted(text, symbols) @ weights[1:] for text in batch]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))

    return score


def score_documents(docs: DataFrame, labels: DataFrame, run_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every row of ``docs(doc_id, text)``."""
    score = train(docs, labels, run_dir)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(docs: DataFrame, labels: DataFrame, run_dir: str) -> DataFrame:
    """The rows of ``docs`` that score below one half."""
    return docs.where(train(docs, labels, run_dir)("text") < 0.5)


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ``documents`` table, learning from ``labels``."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                           new_run_dir(spark, "toxicity"))
