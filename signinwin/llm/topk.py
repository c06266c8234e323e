"""Exact top-k search by inner product over an impact-ordered index.

Vectors are spread over blocks of bounded size. Each block keeps, per dimension, a
posting list ordered by descending size of the component. A query reads segments of
all lists score at a time: first those whose quantised impact (query component times
posting component) is highest, then those of the next lower power of two. What is
unread can add at most a known amount to any score, so after each level the
vectors that can still be among the best are known for certain. Reading stops once
they are few, and only they are scored in full.

Every query meets every block, in groups of queries, and each pair of block and
group is one task's work. The best of all blocks are then ranked per query.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import default_parallelism

FOUND = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Integer components floor(256 * x), shorter vectors filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = np.floor(256 * np.asarray(v, np.float64))
    return out


class ImpactIndex:
    """Postings of a block of vectors (rows of ``data``), by dimension and descending size."""

    def __init__(self, ids: np.ndarray, data: np.ndarray):
        self.ids, self.data = ids, data
        sizes = np.abs(data)
        self.rows = np.ascontiguousarray(np.argsort(-sizes, axis=0, kind="stable").T)
        self.values = np.ascontiguousarray(np.take_along_axis(data, self.rows.T, 0).T)
        self.falling = -np.abs(self.values)

    def search(self, query_id: int, query: np.ndarray, k: int, few: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than the query's own; equal scores go to the smaller id."""
        own = self.ids == query_id
        k = min(k, len(self.ids) - int(own.sum()))
        if k <= 0:
            return self.ids[:0], self.ids[:0]
        score = np.zeros(len(self.ids), np.int64)
        used = np.flatnonzero(query)
        weight = np.abs(query[used])
        read = np.zeros(len(used), np.int64)
        top = int((weight * -self.falling[used, 0]).max()) if len(used) else 0
        level = 1 << max(0, top.bit_length() - 1)
        possible = np.flatnonzero(~own)
        while len(possible) > max(few, k):
            unread = 0
            for i, d in enumerate(used):
                # Up to here the posting's size times the weight reaches the level.
                stop = int(np.searchsorted(self.falling[d], -(-(-level // int(weight[i]))), "right"))
                if stop > read[i]:
                    part = slice(read[i], stop)
                    score[self.rows[d, part]] += query[d] * self.values[d, part]
                    read[i] = stop
                if read[i] < len(self.ids):
                    unread += int(weight[i]) * int(-self.falling[d, read[i]])
            partial_scores = score[~own]
            kth = np.partition(partial_scores, -k)[-k]
            # Each score is within ``unread`` of its partial sum, so the k-th best is at least kth - unread.
            possible = np.flatnonzero((score >= kth - 2 * unread) & ~own)
            if not unread:
                break
            level = level >> 1 or 1
        exact = self.data[possible] @ query
        order = np.lexsort((self.ids[possible], -exact))[:k]
        return self.ids[possible][order], exact[order]


def _search_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    found: list[pd.DataFrame] = []
    if len(queries) and len(vectors):
        width = max(queries["vector"].map(len).max(), vectors["vector"].map(len).max())
        index = ImpactIndex(vectors["vec_id"].to_numpy(np.int64), _matrix(vectors["vector"], width))
        few = max(4 * k, len(vectors) // 64)
        for query_id, query in zip(queries["vec_id"], _matrix(queries["vector"], width), strict=True):
            ids, scores = index.search(query_id, query, k, few)
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, block_rows: int = 16_384,
          group_bytes: int = 64_000_000) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that ``is_query``, its ``k`` best among all others.

    ``vectors`` has vec_id and embedding. Components become floor(256 * x); the
    score is their integer inner product, shorter vectors counting as filled up
    with zeros. Equal scores go to the smaller vec_id. Rows whose vec_id or vector
    is null, or whose vector holds null, infinite or NaN components, take no part.
    Scores must fit 64 bits.
    """
    x = F.col("vector")
    sound = x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
                           is_query.alias("is_query"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))))
    n, asked, width = rows.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))).first()
    blocks = -(-n // block_rows) or 1
    # Vectors are copied once per group of queries, so groups are as large as a task's memory allows.
    groups = max(-(-asked * 8 * (width or 1) // group_bytes), -(-default_parallelism(vectors.sparkSession) // blocks)) or 1

    def part(parts: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    queries = (rows.where("is_query").select("vec_id", "vector", part(groups, 1).alias("group"), every(blocks).alias("block")))
    data = rows.select("vec_id", "vector", part(blocks, 2).alias("block"), every(groups).alias("group"))
    found = (queries.groupBy("block", "group").cogroup(data.groupBy("block", "group"))
             .applyInPandas(partial(_search_block, k=k), FOUND))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
