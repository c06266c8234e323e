"""Near-duplicate documents by MinHash with tensored banding.

Documents are sets of word shingles. Two small collections of ``halves`` half
keys, each of ``rows`` minhashes, give ``halves ** 2`` table keys by pairing every
half of the first with every half of the second. So the tables cost about the
square root of the minhashes that separate ones would need. Candidates that share
a key are confirmed on their full sets.

Work stays about linear in the copies of a text. Equal sets are joined first and
stand for one another. In each bucket every member is compared with the smallest
id, and what matches becomes one group. Only members of other groups are then
compared across groups, and of those only texts that can match anything: if over a
fifth of a text's shingles are all its own, as in pages that merely share a passage,
nothing can be similar to it. No bucket is capped and no link that shares a key is
lost. With the
defaults, a pair at exactly 0.8 shares no key once in 5,000 times, one at 0.9 once
in 1.5 million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from .components import components
from .tables import stored

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(32)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``words`` words in UTF-8 ``text``.

    A-Z is lower-cased and ASCII white space parts words. Fewer words form one
    shingle together; no words, an empty set.
    """
    parts = text.lower().split()
    if len(parts) < words:
        return np.array([xxh3_64_intdigest(b" ".join(parts), 1)] if parts else [], np.uint64)
    each = np.fromiter(map(xxh3_64_intdigest, parts), np.uint64, len(parts))
    n = len(parts) - words + 1
    out = each[:n].copy()
    for i in range(1, words):
        out = (out ^ (out >> _FOLD)) * _MIX + each[i:i + n]
    return np.unique((out ^ (out >> _FOLD)) * _MIX)


def _factors(n: int) -> np.ndarray:
    return np.random.default_rng(20).integers(1, 1 << 63, (n, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def minhashes(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set, as int32."""
    low = np.full(len(factors), ~np.uint64(0))
    for at in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[at:at + 4096] * factors).min(1))
    return (low >> _FOLD).astype(np.uint32).view(np.int32)


def _sketch(batches: Iterator[pa.RecordBatch], words: int, n: int) -> Iterator[pa.RecordBatch]:
    factors = _factors(n)
    for batch in batches:
        sizes, ids, sketches = [], [], []
        for text in batch.column("text"):
            s = shingle_set(text.as_buffer().to_pybytes() if text.is_valid else b"", words)
            sizes.append(len(s))
            ids.append(xxh3_128_digest(s.tobytes()) if len(s) else None)
            sketches.append(minhashes(s, factors) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
             pa.array(sketches, pa.list_(pa.int32()))], ["doc_id", "n_shingles", "set_id", "sketch"])


def _alike(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    last, s = b"", shingle_set(b"", words)
    for batch in batches:
        alike = []
        for x, y in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
            x = x.as_buffer().to_pybytes()
            if x != last:
                last, s = x, shingle_set(x, words)
            other = shingle_set(y.as_buffer().to_pybytes(), words)
            both = len(np.intersect1d(s, other, assume_unique=True))
            alike.append(100 * both >= percent * (len(s) + len(other) - both))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(alike, pa.bool_())],
                                         ["a", "b", "alike"])


def _confirm(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b, alike) of every pair (a, b), by their full sets."""
    texts = docs.select("doc_id", "text")
    return (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(partial(_alike, words=words, percent=percent), "a BIGINT, b BIGINT, alike BOOLEAN"))


def _keys(halves: int, rows: int) -> Column:
    s = F.col("sketch")
    return F.explode(F.array(*[
        F.xxhash64(F.lit(i * halves + j), *[s[i * rows + k] for k in range(rows)],
                   *[s[(halves + j) * rows + k] for k in range(rows)])
        for i in range(halves) for j in range(halves)]))


def _shingle_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            s = shingle_set(text.as_buffer().to_pybytes(), words).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(s), doc_id)), pa.array(s)], ["doc_id", "shingle"])


def _linkable(docs: DataFrame, ids: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``ids`` that could be linked with another of them.

    A document can't be if too many of its shingles occur in no other: even a text
    that had all the rest would not be similar enough.
    """
    shingles = (docs.where("text IS NOT NULL").join(ids, "doc_id", "left_semi")
                .mapInArrow(partial(_shingle_rows, words=words), "doc_id BIGINT, shingle BIGINT"))
    own = shingles.groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
    alone = own.where("doc_id = last").groupBy("doc_id").agg(F.count("*").alias("alone"))
    sizes = shingles.groupBy("doc_id").agg(F.count("*").alias("n"))
    return (sizes.join(alone, "doc_id", "left")
            .where(100 * (F.col("n") - F.coalesce("alone", F.lit(0))) >= percent * F.col("n")).select("doc_id"))


def _across(x: pd.DataFrame, y: pd.DataFrame, words: int, percent: int) -> pd.DataFrame:
    """A link from each document of ``x`` to each other component of ``y`` that holds one like it."""
    sets = [shingle_set(t.encode(), words) for t in y["text"]]
    sizes = np.array([len(s) for s in sets], np.int64)
    shingles = np.concatenate([*sets, np.array([], np.uint64)])
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], np.repeat(np.arange(len(sets)), sizes)[order]
    ids, parts = y["doc_id"].to_numpy(), y["component"].to_numpy()
    links = []
    for doc_id, part, text in zip(x["doc_id"], x["component"], x["text"], strict=True):
        s = shingle_set(text.encode(), words)
        low, high = np.searchsorted(shingles, s, "left"), np.searchsorted(shingles, s, "right")
        n = high - low
        found = owner[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        both = np.bincount(found, minlength=len(sets))
        alike = (100 * both >= percent * (len(s) + sizes - both)) & (parts != part)
        links += [(doc_id, ids[np.flatnonzero(alike & (parts == p))[0]]) for p in np.unique(parts[alike])]
    return pd.DataFrame(links, columns=["a", "b"]).astype("int64")


def _links_across(met: DataFrame, docs: DataFrame, words: int, percent: int, block: int = 512) -> DataFrame:
    """Links (a, b) between components, for rows (first, doc_id, component, apart) that share ``first``.

    Each row ``apart`` is compared with all rows of its set. Large sets are dealt
    into blocks, so that a task holds two blocks of texts at most.
    """
    blocks = (met.groupBy("first").agg(F.ceil(F.count("*") / block).cast("int").alias("ys"),
                                       F.ceil(F.count_if("apart") / block).cast("int").alias("xs"))
              .where("xs > 0"))
    rows = met.join(blocks, "first").join(docs.where("text IS NOT NULL"), "doc_id")

    def dealt(own: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64("doc_id"), F.col(own)).cast("int").alias(own[0])
        # New column names keep the two sides apart.
        return (rows.toDF(*rows.columns)
                .select("first", "doc_id", "component", "apart", "text", place,
                        F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[0])))

    task = ["first", "x", "y"]
    return (dealt("xs", "ys").where("apart").groupBy(*task).cogroup(dealt("ys", "xs").groupBy(*task))
            .applyInPandas(partial(_across, words=words, percent=percent), "a BIGINT, b BIGINT").distinct())


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, halves: int = 9, rows: int = 2) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): set size, group and whether the document is its group's first.

    Documents are linked if their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more; a group is everything reachable by links.
    Columns: doc_id, n_shingles, component_id (the group's smallest doc_id) and
    kept (doc_id is that one). Texts that are null or without words are linked
    with nothing. Rows without a doc_id are compared with nothing: their
    component_id is null and they are kept. Rows that share a doc_id count as one
    document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = stored(docs.mapInArrow(partial(_sketch, words=words, n=2 * halves * rows),
                                  "doc_id BIGINT, n_shingles BIGINT, set_id BINARY, sketch ARRAY<INT>"), "sketches")
    filled = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")), "sets")
    nodes = stored(filled.join(classes.select("set_id", "doc_id"), ["doc_id", "set_id"], "left_semi")
                   .select("doc_id", "sketch").dropDuplicates(["doc_id"]), "nodes")

    keys = nodes.select("doc_id", _keys(halves, rows).alias("key"))
    first = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    buckets = stored(keys.join(first.select("key", "first"), "key").where("doc_id <> first"), "buckets")
    tried = stored(_confirm(buckets.select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct(),
                            docs, words, percent), "pairs")

    links = tried.where("alike").select("a", "b")
    groups = components(links)
    # What the first of each bucket didn't gather is tried with the other groups that it met.
    part = groups.withColumnRenamed("node", "doc_id")
    first_part = groups.toDF("first", "first_component")
    met = stored(buckets.select("first", "doc_id").distinct().join(part, "doc_id", "left")
                 .join(first_part, "first", "left")
                 .select("first", "doc_id", F.coalesce("component", "doc_id").alias("component"),
                         (F.coalesce("component", "doc_id") != F.coalesce("first_component", "first")).alias("apart")),
                 "met")
    apart = met.where("apart")
    if not apart.isEmpty():
        open_sets = met.join(apart.select("first").distinct(), "first", "left_semi")
        able = _linkable(docs, open_sets.select("doc_id").union(open_sets.select("first")).distinct(), words, percent)
        new = stored(_links_across(open_sets.join(able, "doc_id"), docs, words, percent), "links")
        if not new.isEmpty():
            groups = components(groups.toDF("a", "b").unionByName(new))
    linked = (classes.join(groups, F.col("doc_id") == F.col("node"), "left").where("n > 1 OR node IS NOT NULL")
              .select("set_id", F.coalesce("component", "doc_id").alias("component")))
    group = F.coalesce("component", "doc_id")
    return (sets.select("doc_id", "n_shingles", "set_id").join(linked, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), group).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest doc_id.

    ``options`` are those of ``near_duplicates``. All columns stay. Of rows that
    repeat both doc_id and text, one stays.
    """
    found = stored(near_duplicates(docs, **options), "near-duplicates")
    out = docs.join(found.where("NOT kept").select("doc_id"), "doc_id", "left_anti")
    repeated = found.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        once = out.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        out = out.join(repeated, "doc_id", "left_anti").unionByName(once)
    return out.select(docs.columns)
