"""A text corpus made ready for training, in five stages.

Toxic documents go, one document of each group of near copies stays, documents that hold
benchmark passages go, sources are mixed in their proportions, and what is left is written as
token ids.  Each stage takes the documents that the one before has kept, and all but the last
return documents with all of their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathlight.llm import decontamination, mixing, simhash, tokens, toxicity
from pathlight.llm.common import read_table, store
from pathlight.plans.workspace import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"), new_run_dir(spark, "toxicity"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.without_near_duplicates(docs, new_run_dir(spark, "near-duplicate-documents"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"),
                                         new_run_dir(spark, "benchmark-leaks"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_documents(docs, new_run_dir(spark, "source-mix"))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return tokens.encode_corpus(docs)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix sources", mix_sources),
    ("write token ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.  Every stage's result is stored in the shared
    folder before the next one reads it."""
    docs, run_dir = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, sf_dir), run_dir, f"stage-{number}")
    return docs
