"""Language identification with string kernels.

Two texts are alike by the character sequences of one to three letters that both hold, counting
each once.  This kernel is approximated by a few hundred landmark texts (Nyström), and a ridge
regression per language is fitted on a bounded sample.  Texts are then scored in batches: a
matrix of present sequences times the landmarks gives the kernel, and that times the fitted
coefficients gives a value per language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlight.llm.common import held_out, read_table, sent_if_small

#: Numbers for character sequences, at most; a prime.  Alphabets with more sequences share them.
COLUMNS = 262_139
#: Texts that are fitted: so many a language at most, and so many in all.
TEXTS_PER_LANGUAGE, FITTED_TEXTS = 400, 4000
#: Only texts of so many characters at most are fitted, which bounds what is held in memory.  Texts of
#: any length are scored.
FITTED_CHARACTERS = 100_000
LANDMARKS = 240
RIDGE = 1e-3
UNDETERMINED = "und"
#: Texts scored by one matrix product, and characters of a text read at once.
SCORED_TOGETHER, CHARACTERS = 128, 1 << 20

LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    """Whether a text has any letter; fractions and superscripts are none."""
    return any(found[0].isalpha() for found in LETTER.finditer(text or ""))


class Sequences:
    """Finds which character sequences a text holds, as sorted numbers."""

    def __init__(self, letters: str):
        """Tells all of ``letters`` apart; other characters and the gaps between words are one."""
        self.letters = len(letters) + 1
        sequences = self.letters + self.letters ** 2 + self.letters ** 3
        self.size, self.shared = min(sequences, COLUMNS), sequences > COLUMNS
        self.code = np.zeros(0x110000, np.int64 if sequences >= 2 ** 31 else np.int32)
        self.code[[ord(c) for c in letters]] = np.arange(1, self.letters)
        self.present = np.zeros(self.size, bool)

    def of(self, text: str | None) -> np.ndarray:
        text = (text or "").lower()
        self.present[:] = False
        for at in range(0, len(text), CHARACTERS):
            chars = self.code[np.frombuffer(
                f" {text[max(0, at - 2):at + CHARACTERS]} ".encode("utf-32-le", "surrogatepass"), "<u4")]
            pairs = chars[:-1] * self.letters + chars[1:]
            triples = pairs[:-1] * self.letters + chars[2:]
            for numbers in (chars, self.letters + pairs, self.letters + self.letters ** 2 + triples):
                self.present[numbers % self.size if self.shared else numbers] = True
        return np.flatnonzero(self.present)


def kernel(found: list[np.ndarray], column: np.ndarray, landmarks: np.ndarray,
           landmark_norms: np.ndarray) -> np.ndarray:
    """Shared sequences of each text with each landmark, over the geometric mean of how many
    both have.  ``column`` gives a sequence's place in ``landmarks``, or the last, unused one."""
    present = np.zeros((len(found), len(landmarks) + 1), np.float32)
    for row, sequences in enumerate(found):
        present[row, column[sequences]] = 1
    norms = np.sqrt([max(1, len(s)) for s in found])
    return (present[:, :-1] @ landmarks) / (norms[:, None] * landmark_norms)


def fit(texts: list[str], languages: list[str]) -> Callable[[Column], Column]:
    """Learn from texts and their languages; returns ``struct(lang, score)`` as a function of a
    text column.  The score, between 0 and 1, grows with the margin.  Texts that are null or
    have no letter are ``und`` with score 0, as is every text if nothing could be learned."""
    names = sorted(set(languages))
    letters = Counter()
    for text in texts:
        letters.update(LETTER.findall(text.lower()))
    alphabet = "".join(c for c, _ in sorted(letters.items(), key=lambda x: (-x[1], x[0])))
    model = None
    if names:
        sequences = Sequences(alphabet)
        found = [sequences.of(t) for t in texts]
        chosen = found[:LANDMARKS]
        vocabulary = np.unique(np.concatenate(chosen))
        column = np.full(sequences.size, len(vocabulary), np.int32)
        column[vocabulary] = np.arange(len(vocabulary))
        landmarks = np.zeros((len(vocabulary), len(chosen)), np.float32)
        for i, s in enumerate(chosen):
            landmarks[column[s], i] = 1
        norms = np.sqrt([max(1, len(s)) for s in chosen])
        alike = np.concatenate([kernel(found[i:i + SCORED_TOGETHER], column, landmarks, norms)
                                for i in range(0, len(found), SCORED_TOGETHER)]).astype(float)
        values, vectors = np.linalg.eigh(alike[:len(chosen)])
        kept = values > 1e-6 * values[-1]
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        features = alike @ whiten
        wanted = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
        ridge = RIDGE * len(texts) * np.eye(features.shape[1])
        model = column, landmarks.astype(bool), norms, whiten @ np.linalg.solve(
            features.T @ features + ridge, features.T @ wanted)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if model:
            place, marks, sizes, weights = model
            marks, reader = marks.astype(np.float32), Sequences(alphabet)
        for batch in batches:
            out = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0}, index=batch.index)
            rows = [i for i, t in enumerate(batch) if model and has_letter(t)]
            for at in range(0, len(rows), SCORED_TOGETHER):
                part = rows[at:at + SCORED_TOGETHER]
                values = kernel([reader.of(batch.iat[i]) for i in part], place, marks, sizes) @ weights
                out.iloc[part, 0] = [names[i] for i in values.argmax(axis=1)]
                out.iloc[part, 1] = np.clip((values.max(axis=1) + 1) / 2, 0, 1)
            yield out

    return predict


def train(docs: DataFrame) -> Callable[[Column], Column]:
    """Fit on a bounded sample of ``docs(doc_id, text, lang)`` outside the held-out fifth, with
    the same number of texts from each language where there are enough."""
    usable = (docs.where(F.col("lang").isNotNull() & (F.length("text") <= FITTED_CHARACTERS) & ~held_out(F.col("doc_id")))
              .select("doc_id", "lang", F.xxhash64("doc_id").alias("order")))
    # The smallest hashes are chosen.  Each language sends about four times as many rows as are wanted to
    # be ranked, however many it has.
    sizes = usable.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("texts"))
    early = (F.col("order") / 2.0 ** 64 + 0.5) * F.col("texts") <= 4 * TEXTS_PER_LANGUAGE
    chosen = (usable.join(sent_if_small(sizes), (F.col("lang") == F.col("of")) & early)
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("order", "doc_id")))
              .where(F.col("place") <= TEXTS_PER_LANGUAGE)
              .select("doc_id", "lang", "place").orderBy("place", "lang").limit(FITTED_TEXTS))
    # At most FITTED_TEXTS ids, so the documents need not be shuffled.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("text", "lang", "place").toPandas().sort_values(["place", "lang"]))
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def identify_languages(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` of every row of ``docs(doc_id, text, lang)``."""
    predict = train(docs)
    return (docs.select("doc_id", predict("text").alias("found"))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                    F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def run_language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each text of the ``documents`` table."""
    return identify_languages(read_table(spark, data_dir, "documents"))
