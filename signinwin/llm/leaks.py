"""Benchmark passages that leaked into documents.

Documents are compared with a benchmark item through windows of the item's own
length. A window's SimHash is matched with those of the items by multi-index
Hamming blocks: fingerprints that differ in at most ``radius`` bits agree in one of
``radius + 1`` blocks, so an equi-join on the blocks finds all of them. Candidates
are verified exactly by the weighted similarity of their word shingles.

A window that shares no shingle with any item has similarity 0, so only windows
laid through a shared shingle are fingerprinted. Items too short for a shingle are
looked up word for word. Everything is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import small, stored

WORDS = 5
_BITS = 64
#: Characters of scripts that put no spaces between words.
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def _words(text: str) -> Column:
    """Lower-cased runs of letters and digits; in scripts without spaces, every letter."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), _UNSPACED, " $1 "), r"[^\p{L}\p{N}]+"), "")


def _runs(words: Column, length: int = WORDS) -> Column:
    """Starts, from 1, of all runs of ``length`` words."""
    n = F.size(words)
    return F.when(n >= length, F.sequence(F.lit(1), n - (length - 1))).otherwise(F.array().cast("array<int>"))


def _shingles(words: Column) -> Column:
    """Hashes of all runs of ``WORDS`` words, in order, repeated ones included."""
    return F.transform(_runs(words), lambda i: F.xxhash64(F.slice(words, i, WORDS)))


def _placed_shingles(words: Column, length: int = WORDS) -> Column:
    """As ``_shingles``, each with its position from 0 and the number of words in the text."""
    return F.transform(_runs(words, length), lambda i: F.struct(
        (i - 1).alias("pos"), F.size(words).alias("n"), F.xxhash64(F.slice(words, i, length)).alias("shingle")))


def _simhash(words: Column) -> Column:
    """A bit is set if more than half of the words' hashes have it, repeated words counting again."""
    def one(hashes: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.lit(_BITS - 1)), F.lit(0).cast("long"), lambda bits, i: F.when(
            F.size(F.filter(hashes, lambda h: F.getbit(h, i) == 1)) * 2 > F.size(hashes),
            bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), i))).otherwise(bits))
    return _let(F.transform(words, lambda w: F.xxhash64(w)), one)


def _blocks(fingerprint: str, radius: int) -> Column:
    """(block, bits) of ``radius + 1`` blocks that together cover the fingerprint."""
    cuts = [i * _BITS // (radius + 1) for i in range(radius + 2)]
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"),
                 F.shiftrightunsigned(fingerprint, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)).alias("bits"))
        for i, (lo, hi) in enumerate(zip(cuts, cuts[1:], strict=False))]))


def _similarity(a: str, b: str) -> Column:
    """Shared over all shingles, each weighing as often as it occurs."""
    def times(shingles: str, s: Column) -> Column:
        return F.size(F.filter(shingles, lambda x: x == s))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0),
                         lambda total, s: total + F.least(times(a, s), times(b, s)))
    return _let(shared, lambda n: n / (F.size(a) + F.size(b) - n))


def _short_matches(docs: DataFrame, items: DataFrame, max_broadcast: int) -> DataFrame | None:
    """As ``_matches``, for ``items`` (item_id, words) of fewer than ``WORDS`` words; None if there are none."""
    short = items.where(F.size("words").between(1, WORDS - 1)).select(
        "item_id", F.size("words").alias("n_words"), F.xxhash64("words").alias("shingle"))
    lengths = sorted(r["n_words"] for r in short.select("n_words").distinct().collect())
    if not lengths:
        return None
    placed = docs.select(F.md5("text").alias("text_id"), F.inline(_let(_words("text"), lambda words: F.concat(
        *[_placed_shingles(words, n) for n in lengths]))))
    return (placed.join(small(short, max_broadcast), "shingle").groupBy("text_id", "item_id")
            .agg(F.lit(1.0).alias("similarity"), F.min("pos").alias("first_word"), F.min("n_words").alias("n_words")))


def _matches(docs: DataFrame, benchmark: DataFrame, similarity: float, radius: int, max_broadcast: int) -> DataFrame:
    """(text_id, item_id, similarity, first_word, n_words) of each text and item that match, at their best window."""
    worded = benchmark.select("item_id", _words("text").alias("words"))
    short = _short_matches(docs, worded, max_broadcast)
    items = stored(worded.where(F.size("words") >= WORDS)
                   .select("item_id", F.size("words").alias("n_words"), _let(F.col("words"), _shingles).alias("item"),
                           _simhash(F.col("words")).alias("item_print")), "items")
    parts = items.select("n_words", F.posexplode("item").alias("at", "shingle")).distinct()
    placed = docs.select(F.md5("text").alias("text_id"), F.inline(_let(_words("text"), lambda words: _placed_shingles(words))))
    first = F.greatest(F.lit(0), F.least(F.col("pos") - F.col("at"), F.col("n") - F.col("n_words")))
    windows = stored(placed.join(small(parts, max_broadcast), "shingle")
                     .select("text_id", first.alias("first_word"), "n_words").distinct(), "windows")
    cut = (docs.select(F.md5("text").alias("text_id"), "text").join(small(windows, max_broadcast), "text_id")
           .select("text_id", "first_word", "n_words",
                   F.slice(_words("text"), F.col("first_word") + 1, F.col("n_words")).alias("words"))
           .dropDuplicates(["text_id", "first_word", "n_words"]))
    prints = stored(cut.select("text_id", "first_word", "n_words", _let(F.col("words"), _shingles).alias("window"),
                               _simhash(F.col("words")).alias("window_print")), "prints")
    near = F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= radius
    pairs = (prints.select("*", _blocks("window_print", radius).alias("key"))
             .join(small(items.select("*", _blocks("item_print", radius).alias("key")), max_broadcast), ["n_words", "key"])
             .where(near).select("text_id", "item_id", "first_word", "n_words", "window", "item")
             .dropDuplicates(["text_id", "item_id", "first_word"]))
    long = (pairs.withColumn("similarity", _similarity("window", "item")).where(F.col("similarity") >= similarity)
            .groupBy("text_id", "item_id").agg(F.max(F.struct("similarity", -F.col("first_word"), "n_words")).alias("best"))
            .select("text_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("first_word"), "best.n_words"))
    return long if short is None else long.unionByName(short)


def leaked_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 20,
                 max_broadcast: int = 200_000) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and its best window.

    Columns: doc_id, item_id, similarity (0 to 1), first_word (from 0) and n_words
    of the window. Words are runs of letters and digits in any case, and single letters
    in scripts without spaces, such as Chinese or Thai; shingles have five. Items with
    fewer words match where all their words follow each other, even a single one.
    Texts and items that are null or have no words match nothing. Items
    with equal texts, and documents with equal texts, are reported each. At a
    similarity of 0.8 fingerprints differ in about 10 of 64 bits, and in more than
    the default radius once in some thousand times.
    """
    found = _matches(docs, benchmark, similarity, radius, max_broadcast)
    return (docs.select("doc_id", F.md5("text").alias("text_id")).join(found, "text_id").drop("text_id").distinct())


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = 20,
                  max_broadcast: int = 200_000, min_words: int = 3) -> DataFrame:
    """``docs`` without the rows that hold a passage of the benchmark; all columns stay.

    Items of fewer than ``min_words`` words, such as the answer "Yes", remove nothing: clean texts are
    full of them.
    """
    benchmark = benchmark.where(F.size(_words("text")) >= min_words)
    found = stored(_matches(docs, benchmark, similarity, radius, max_broadcast).select("text_id").distinct(), "leaks")
    return docs.join(small(found, max_broadcast), F.md5(docs["text"]) == found["text_id"], "left_anti")
