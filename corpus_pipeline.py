"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept, as
``(spark, documents, data_dir)``, and returns those that it keeps, with the same
columns; the last returns the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import decontamination, language, near_duplicates, packing, quality
from riskframe.operators.components import settled
from riskframe.llm.queries import trusted_ids
from riskframe.sources.tables import read_table

#: Texts whose language is less certain than this are rejected.
MIN_LANGUAGE_SCORE = 0.3
#: Texts less likely in their language than all but this share of its labelled texts are in none of the known ones.
UNLIKELY_SHARE = 0.005


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for trusted text of their language."""
    return quality.judge_quality(docs, trusted_ids(spark, data_dir)).where("accepted").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents have.

    The languages are learnt from the documents themselves; where none has a
    known language, there is nothing to compare with and all documents stay.
    A text in another language is nearest to one of them too, but less likely in
    it than nearly all of its own texts.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs
    least = language.least_likelihoods(docs, model, UNLIKELY_SHARE)
    usual = F.lit(False)
    for name, likelihood in least.items():
        usual |= (F.col("_language") == name) & (F.col("_likelihood") >= likelihood)
    judged = language.identify_language(docs, model, output="_language", score="_score", likelihood="_likelihood")
    return judged.where(usual & (F.col("_score") >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, and one row of it."""
    groups = near_duplicates.near_duplicates(docs)
    return near_duplicates.keep_first(docs, groups)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs."""
    return decontamination.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the training sequences, with their tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is kept before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = settled(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
