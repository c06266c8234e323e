"""Hopping, session and sliding windows per user, with no late drop.

Every window kind aggregates the same value: the BIGINT sum of weights, the
row count and the address (and timestamp text) of the row that arrived last.

Sessions and sliding windows depend on each user's rows in time order.  A
plain ``Window.partitionBy("username")`` would put a hot user in one task,
so both work on (user, time chunk) partitions and stitch the chunks together:
sessions through a small per-chunk table, sliding windows through halo rows
copied into the next chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOP_SIZE_MS, HOP_ADVANCE_MS = 5000, 4000
SESSION_GAP_MS = 5000
SLIDING_DIFF_MS = 5000
CHUNK_MS = 60_000


def _value_aggs(order: str = "seq"):
    return [F.sum(F.col("loginattempt").cast("long")).alias("failattemptCount"),
            F.count(F.lit(1)).alias("n_rows"),
            F.max_by(F.struct(F.col("ipadress").alias("ipAddress"), "timestamp"), order).alias("_last")]


def hopping_totals(rows: DataFrame, size_ms: int = HOP_SIZE_MS, advance_ms: int = HOP_ADVANCE_MS) -> DataFrame:
    """Windows ``[k * advance, k * advance + size)`` containing each row (one or more per row)."""
    return hops_with_arrival(rows, size_ms, advance_ms).drop("last_seq")


def hops_with_arrival(rows: DataFrame, size_ms: int = HOP_SIZE_MS, advance_ms: int = HOP_ADVANCE_MS) -> DataFrame:
    """As ``hopping_totals``, with the ``seq`` of the last arrival, by which totals can be merged."""
    t = F.col("event_ms")
    newest = t - F.pmod(t, F.lit(advance_ms))
    n = math.ceil(size_ms / advance_ms)
    starts = F.array(*[newest - F.lit(i * advance_ms) for i in range(n)])
    # Rows meet their window before they are sorted: few of them share one, and a task may read very many.
    exploded = (rows.withColumn("window_start_ms", F.explode(starts))
                .where(F.col("window_start_ms") + F.lit(size_ms) > t)
                .repartition("username", "window_start_ms"))
    return (exploded.groupBy("username", "window_start_ms").agg(*_value_aggs(), F.max("seq").alias("last_seq"))
            .select("username", "window_start_ms",
                    (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
                    "failattemptCount", "_last.ipAddress", "_last.timestamp", "last_seq"))


def session_totals(rows: DataFrame, gap_ms: int = SESSION_GAP_MS, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Sessions: a user's rows linked by steps of at most ``gap_ms``; bounds are first and last event."""
    return sessions_with_arrival(rows, gap_ms, chunk_ms).drop("last_seq")


def sessions_with_arrival(rows: DataFrame, gap_ms: int = SESSION_GAP_MS, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """As ``session_totals``, with the ``seq`` of the last arrival, by which sessions can be merged."""
    t = F.col("event_ms")
    in_chunk = Window.partitionBy("username", "_chunk").orderBy("event_ms")
    first = F.coalesce(t - F.lag("event_ms").over(in_chunk) > gap_ms, F.lit(True))
    parts = (rows.select("username", "event_ms", "seq", "loginattempt", "ipadress", "timestamp",
                         F.floor(t / F.lit(chunk_ms)).cast("long").alias("_chunk"))
             .withColumn("_first", first)
             .withColumn("_run", F.count_if("_first").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .groupBy("username", "_chunk", "_run")
             .agg(F.min("event_ms").alias("session_start_ms"), F.max("event_ms").alias("session_end_ms"), *_value_aggs(),
                  F.max("seq").alias("last_seq")))
    # a user's parts are few: between any two of a chunk lies a gap
    return merge_sessions(parts.select("username", "session_start_ms", "session_end_ms", "failattemptCount", "n_rows",
                                       "_last.ipAddress", "_last.timestamp", "last_seq"), gap_ms)


def merge_sessions(parts: DataFrame, gap_ms: int) -> DataFrame:
    """Join a user's sessions that are at most ``gap_ms`` apart."""
    earlier = Window.partitionBy("username").orderBy("session_start_ms", "session_end_ms")
    reached = F.max("session_end_ms").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    marked = parts.withColumn("_first", F.coalesce(F.col("session_start_ms") - reached > gap_ms, F.lit(True)))
    marked = marked.withColumn("_run", F.count_if("_first").over(
        earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (marked.groupBy("username", "_run")
            .agg(F.min("session_start_ms").alias("session_start_ms"), F.max("session_end_ms").alias("session_end_ms"),
                 F.sum("failattemptCount").alias("failattemptCount"), F.sum("n_rows").alias("n_rows"),
                 F.max_by(F.struct("ipAddress", "timestamp"), "last_seq").alias("_last"), F.max("last_seq").alias("last_seq"))
            .select("username", "session_start_ms", "session_end_ms", "failattemptCount", "n_rows",
                    "_last.ipAddress", "_last.timestamp", "last_seq"))


def sliding_totals(rows: DataFrame, diff_ms: int = SLIDING_DIFF_MS, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Sliding windows defined by each row at ``t``: ``[t - diff, t]`` and, when non-empty,
    ``[t + 1, t + diff + 1]``; both ends inclusive, equal bounds counted once.

    Both kinds are ``diff + 1`` ms long. Time is cut into stretches of that length, so a window
    that ends ``offset`` into a stretch holds the rows of that stretch up to ``offset`` and those
    of the stretch before it after ``offset``. Both parts are running totals, so the work
    grows with the rows and not with how many a window holds.

    A row at ``offset`` defines the windows that end there in its own stretch and in the next
    one. Consecutive stretches share a chunk, so most rows are sent to one chunk alone.
    """
    size = diff_ms + 1
    t = F.col("event_ms")
    own = F.floor(t / F.lit(size)).cast("long")

    def chunk(stretch: Column) -> Column:
        return F.floor(stretch / F.lit(max(1, chunk_ms // size))).cast("long")

    # rows of one user and millisecond define the same windows, so they are added up first
    moments = rows.groupBy("username", "event_ms").agg(
        F.sum(F.col("loginattempt").cast("long")).alias("weight"), F.count(F.lit(1)).alias("n"),
        F.max(F.struct("seq", "ipadress")).alias("last"))
    sides = (moments.withColumn("_chunk", F.explode(F.array_distinct(F.array(chunk(own), chunk(own + 1)))))
             .repartition("username", "_chunk")
             .withColumn("_stretch", F.explode(F.array(own, own + 1)))
             .where(chunk(F.col("_stretch")) == F.col("_chunk"))
             .withColumns({"_offset": F.pmod(t, F.lit(size)), "_ends_here": own == F.col("_stretch")}))
    stretch = Window.partitionBy("username", "_chunk", "_stretch")
    by_offset = stretch.orderBy("_offset")
    upto = by_offset.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = stretch.orderBy(F.desc("_offset")).rangeBetween(Window.unboundedPreceding, -1)

    def both(total: Callable[[Column], Column], name: str) -> tuple[Column, Column]:
        return (total(F.when(F.col("_ends_here"), F.col(name))).over(upto),
                total(F.when(~F.col("_ends_here"), F.col(name))).over(after))

    def added(name: str) -> Column:
        zero = F.lit(0).cast("long")
        return sum((F.coalesce(part, zero) for part in both(F.sum, name)), start=zero)

    end = F.col("_stretch") * F.lit(size) + F.col("_offset")
    return (sides.select("username", (end - F.lit(diff_ms)).alias("window_start_ms"), end.alias("window_end_ms"),
                         added("weight").alias("failattemptCount"), added("n").alias("n_rows"),
                         F.greatest(*both(F.max, "last"))["ipadress"].alias("ipAddress"),
                         F.lag("_offset").over(by_offset).eqNullSafe(F.col("_offset")).alias("_again"))
            .where(~F.col("_again") & (F.col("n_rows") > 0)).drop("_again"))
