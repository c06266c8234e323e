"""Mixing sources to target weights by Poisson replication.

Every document is repeated a random number of times whose mean is what its source
needs to reach its share of the mixture. The number comes from inverting the
Poisson distribution at a hash of the document, so it is the same in every run
and needs no coordination between tasks.
"""

from __future__ import annotations

from math import lgamma

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import small

#: A larger mean is the sum of several draws, each of at most this mean.
_DRAW_MEAN = 8.0
#: A draw of mean 8 exceeds this once in 10**15 times.
_DRAW_MAX = 40
#: Parts that a source's rows fall into where there are too many sources to broadcast.
_SALTS = 64


def _distribution(mean: Column) -> Column:
    """P(X <= k) of a Poisson variable for k from 0 to ``_DRAW_MAX``."""
    log_factorial = F.array(*[F.lit(lgamma(k + 1)) for k in range(_DRAW_MAX + 1)])
    return F.transform(F.sequence(F.lit(0), F.lit(_DRAW_MAX)), lambda k: F.aggregate(
        F.sequence(F.lit(0), k), F.lit(0.0), lambda total, j: total + F.exp(j * F.log(mean) - mean - log_factorial[j])))


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, smoothing: float = 0.5,
                     epochs: float = 1.0) -> DataFrame:
    """(source, rate): how often a document of each source appears on average.

    ``weights`` (source, weight) states each source's share of the mixture, in
    any unit; sources that it lacks are left out. Without it, a source weighs its
    number of documents to the power of ``smoothing``: 1 keeps the proportions, 0
    makes all sources equal. The mixture has ``epochs`` times as many documents
    as the weighted sources. A null source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("n", F.lit(smoothing)))
    else:
        w = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
        sizes = sizes.join(w, F.col("source").eqNullSafe(F.col("named"))).where("weight > 0").drop("named")
    total = sizes.agg(F.sum("n").alias("docs"), F.sum("weight").alias("weights")).first()
    return sizes.select("source", (F.lit(epochs) * (total["docs"] or 0) * F.col("weight")
                                   / F.lit(total["weights"] or 1.0) / F.col("n")).alias("rate"))


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0, max_broadcast: int = 100_000) -> DataFrame:
    """The columns of ``docs``, each row repeated to the rate of its source, in random order.

    The order is random over the whole result: rows are dealt to partitions by a
    hash of document and repetition, and sorted by it within. Rows of sources
    without a rate are left out. Rows equal in doc_id and text draw alike.
    """
    row = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("id"))
    draws = F.ceil(F.col("rate") / _DRAW_MEAN).cast("int")
    plan = rates.where("rate > 0").select(F.col("source").alias("named"), draws.alias("draws"),
                                          _distribution(F.col("rate") / draws).alias("distribution"))
    same = F.col("doc.source").eqNullSafe(F.col("named"))
    sent = small(plan, max_broadcast)
    if sent is plan:
        plan = plan.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
        rows = row.join(plan, same & (F.pmod("id", F.lit(_SALTS)) == F.col("salt")))
    else:
        rows = row.join(sent, same)

    def drawn(draw: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64("id", draw), 11) * F.lit(2.0 ** -53)
        return F.size(F.filter("distribution", lambda p: p <= uniform))

    times = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda total, draw: total + drawn(draw))
    copies = (rows.select("doc", "id", times.alias("times")).where("times > 0")
              .select("doc", "id", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
              .select("doc", F.xxhash64(F.lit(seed + 1), "id", "copy").alias("place")))
    return copies.repartition("place").sortWithinPartitions("place").select("doc.*")
