"""Jobs over the corpus tables, each ``(spark, data_dir) -> DataFrame``, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import alignment, katz, language, leaks, mixing, neardup, negatives, pagetext, pii, secretscan, topk, urls, warc
from .tables import read

URLS_ALLOWED = ("com/", "www.example.com/en/")
URLS_BLOCKED = ("example.com/en/", "net/es/", "net/fr/")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One epoch of documents, large sources damped to the square root of their size, in random order."""
    docs = read(spark, data_dir, "documents")
    return mixing.mix(docs, mixing.repetition_rates(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and the place."""
    return leaks.leaked_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page as plain text."""
    return pagetext.page_texts(read(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    The fifth whose id hashes to 0 is held out, so that accuracy can be measured on it.
    """
    docs = read(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    found = language.predict(docs, language.learn(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits", "n_letters", "n_phrases")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    docs = read(spark, data_dir, "documents")
    return secretscan.secret_spans(docs, secretscan.learn_secrets(docs))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return topk.top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its host's path templates."""
    return urls.judge_urls(read(spark, data_dir, "pages"), URLS_ALLOWED, URLS_BLOCKED)


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.pii_spans(read(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return neardup.near_duplicates(read(spark, data_dir, "documents"), words=4, percent=80)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back through their index."""
    index = warc.write_archives(read(spark, data_dir, "pages"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document, and how usual its links are.

    ``tokenizers`` is the folder with both vocabularies, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    rows = alignment.align(read(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups"), 256)).alias("groups_sha256")
    rows = rows.select("doc_id", "n_a", "n_b", "n_groups", digest, "links")
    return alignment.with_support(rows).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                               "groups_sha256")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three hard negatives for each of the five best positives of every fiftieth vector.

    Every seventh vector gets the next label, so that some near neighbours are negatives.
    """
    vectors = read(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of them.

    The tenth whose id hashes to 0 is held out, so that the model can be measured on it.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10)) == 0
    return (katz.katz_scores(read(spark, data_dir, "documents"), ~held_out)
            .select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
