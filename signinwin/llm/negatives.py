"""Hard negatives for contrastive training, mined by a secondary sort.

For an anchor, rows of its own label are positives and those of other labels
negatives. A negative is hard for a positive if its score comes close to the
positive's, but stays far enough below it not to be a mislabelled positive.

Anchors meet all rows in blocks of bounded size. A block keeps only what can still
count: an anchor's best positives, and per positive the best rows in its window of
scores. The rest is one shuffle: keys of (anchor, descending score, id) are sorted within
partitions, and an iterator reads them in that order. A positive opens a window when
it comes by, negatives are handed out to the windows they fall in, and no anchor's rows are
ever gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FOUND = "anchor_id BIGINT, vec_id BIGINT, score BIGINT"
MINED = ("anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT, positive_score BIGINT, "
         "negative_score BIGINT")
#: Scores that a task computes at once.
_AT_ONCE = 4_000_000


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


def _scores(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Inner products of each anchor with all rows; in floating point where that is exact."""
    top = int(np.abs(anchors).max(initial=0)) * int(np.abs(rows).max(initial=0)) * anchors.shape[1]
    kind = np.float64 if top < 1 << 53 else np.int64
    a, r = anchors.astype(kind), rows.astype(kind).T
    step = max(1, _AT_ONCE // max(1, len(rows)))
    for at in range(0, len(a), step):
        yield from (a[at:at + step] @ r).astype(np.int64)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by id."""
    near = np.arange(len(scores))
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _positives(anchor: pd.Series, other: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    places = np.flatnonzero(~other & (ids != anchor["vec_id"]))
    return places[_first(scores[places], ids[places], k)]


def _in_windows(anchor: pd.Series, other: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int, low: int,
                high: int) -> np.ndarray:
    kept = []
    for positive in set(anchor["positive_scores"]):
        places = np.flatnonzero(other & (100 * scores >= low * positive) & (100 * scores <= high * positive))
        kept.append(places[_first(scores[places], ids[places], k)])
    return np.unique(np.concatenate(kept))


def _meet_block(anchors: pd.DataFrame, rows: pd.DataFrame, choose: Callable[..., np.ndarray]) -> pd.DataFrame:
    found: list[pd.DataFrame] = []
    if len(anchors) and len(rows):
        width = max(anchors["vector"].map(len).max(), rows["vector"].map(len).max())
        ids, labels = rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy()
        every = _scores(_matrix(anchors["vector"], width), _matrix(rows["vector"], width))
        for (_, anchor), scores in zip(anchors.iterrows(), every, strict=True):
            places = choose(anchor, labels != anchor["label"], scores, ids)
            found.append(pd.DataFrame({"anchor_id": anchor["vec_id"], "vec_id": ids[places], "score": scores[places]}))
    return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []}).astype("int64")


def _meet(anchors: DataFrame, rows: DataFrame, choose: Callable[..., np.ndarray], groups: int, blocks: int) -> DataFrame:
    """What ``choose`` keeps of every block of ``rows`` for every anchor."""
    def part(parts: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    anchors = anchors.toDF(*anchors.columns)  # new columns, as the anchors are rows too
    a = anchors.select("*", part(groups, 1).alias("group"), every(blocks).alias("block"))
    r = rows.select("vec_id", "label", "vector", part(blocks, 2).alias("block"), every(groups).alias("group"))
    return (a.groupBy("block", "group").cogroup(r.groupBy("block", "group"))
            .applyInPandas(partial(_meet_block, choose=choose), FOUND))


def open_windows(entries: Iterator[tuple[tuple[int, int, int, int], None]], positives: int, negatives: int, low: int,
                 high: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Rows of ``MINED`` from sorted keys (anchor, -score, whether it is a negative, id).

    Only the anchor's open windows are held: at most ``positives``, each with its
    positive's id and score and how many negatives it has had.
    """
    anchor, seen = None, 0
    windows: list[list[int]] = []
    for (anchor_id, fallen, negative, vec_id), _ in entries:
        if anchor_id != anchor:
            anchor, seen, windows = anchor_id, 0, []
        score = -fallen
        if not negative:
            if seen < positives:
                windows.append([vec_id, score, 0])
            seen += 1
            continue
        windows = [w for w in windows if w[2] < negatives and 100 * score >= low * w[1]]
        for w in windows:
            if 100 * score <= high * w[1]:
                w[2] += 1
                yield anchor_id, w[0], w[2], vec_id, w[1], score


def _spread(parts: int, key: tuple[int, int, int, int]) -> int:
    return (key[0] * 0x9E3779B97F4A7C15 >> 32) % parts


def _one_each(rows: DataFrame) -> DataFrame:
    """``rows`` with one row per vec_id: of repeated ones the smallest by label, then vector."""
    repeated = rows.groupBy("vec_id").count().where("count > 1").select("vec_id")
    if repeated.isEmpty():
        return rows
    one = (rows.join(repeated, "vec_id", "left_semi").groupBy("vec_id")
           .agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"))
    return rows.join(repeated, "vec_id", "left_anti").unionByName(one)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, block_rows: int = 16_384, group_bytes: int = 64_000_000) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives in the positive's window.

    ``vectors`` has vec_id, label and embedding. Components become floor(256 * x);
    the score is their integer inner product, which must fit 64 bits, shorter vectors counting as
    filled up with zeros. Higher scores come first, equal ones by smaller vec_id. An anchor's
    positives are its first ``positives`` other rows of the same label. A negative has
    another label and ``low`` to ``high`` percent of the positive's score.

    Columns are those of ``MINED``; ``rank`` counts a positive's negatives from 1. Rows with a null
    vec_id, label or vector, or a null, infinite or NaN component, take no part. Of rows that
    repeat a vec_id one counts, the smallest by label and vector. Anchors without positives, and
    positives without negatives in their window, give no row, as does an empty table.
    """
    if not 0 <= low <= high <= 100:
        raise ValueError("a window reaches from low to high percent of the positive's score, 100 at most")
    x = F.col("vector")
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                           F.col("embedding").cast("array<double>").alias("vector"),
                           F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
            .withColumn("vector", F.transform(x, lambda c: F.floor(256 * c))))
    rows = _one_each(rows)
    n, asked, width = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    blocks = -(-n // block_rows) or 1
    groups = -(-asked * 8 * (width or 1) // group_bytes) or 1
    anchors = rows.where("is_anchor").select("vec_id", "label", "vector")

    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    best = (_meet(anchors, rows, partial(_positives, k=positives), groups, blocks)
            .withColumn("place", place).where(F.col("place") <= positives).drop("place"))
    aims = best.groupBy("anchor_id").agg(F.collect_list("score").alias("positive_scores"))
    aimed = anchors.join(aims, anchors["vec_id"] == aims["anchor_id"]).drop("anchor_id")
    near = _meet(aimed, rows, partial(_in_windows, k=negatives, low=low, high=high), groups, blocks)

    entries = best.withColumn("negative", F.lit(0)).unionByName(near.withColumn("negative", F.lit(1)))
    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mined = (entries.rdd.map(lambda e: ((e["anchor_id"], -e["score"], e["negative"], e["vec_id"]), None))
             .repartitionAndSortWithinPartitions(parts, partial(_spread, parts))
             .mapPartitions(partial(open_windows, positives=positives, negatives=negatives, low=low, high=high)))
    return spark.createDataFrame(mined, MINED)
