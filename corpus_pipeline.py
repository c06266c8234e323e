"""From raw documents to a training mixture.

Each stage takes what the one before it kept, decides on whole texts and returns
documents. Between stages the documents are written as Parquet to the cluster's
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signinwin.llm import language, leaks, mixing, neardup, pii
from signinwin.llm.tables import read, stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language that the labelled ones teach."""
    return language.keep_known_languages(docs, language.learn(docs, F.lit(True)))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return neardup.without_near_duplicates(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return leaks.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def no_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by placeholders."""
    return pii.without_pii(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents to the target weights of their sources, in random order."""
    return mixing.mix(docs, mixing.repetition_rates(docs))


STAGES = [
    ("languages", known_languages),
    ("near_duplicates", one_of_each),
    ("benchmark_leaks", no_benchmarks),
    ("private_data", no_private_data),
    ("mixture", mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
