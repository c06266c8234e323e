"""Which arrival closed each window, and which rows came before it.

A row is late exactly when an arrival up to its own had reached
``window_end + grace`` on its clock. So one value per clock and window decides
every row: the first such arrival. The table of these values has a row per clock
and window, however many rows arrive. It takes one partial aggregation to build, and
the rows are judged by a join with it, without being sorted or exchanged first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import GRACE_MS, WINDOW_MS
from ..session import run_dir
from .clock import arrival_order, small_broadcast, with_stream_time
from .grace import assign_window, late_rows

#: A closing table of up to this many rows (three numbers each) is broadcast.
BROADCAST_WINDOWS = 1_000_000


@dataclass
class Accepted:
    rows: DataFrame     # valid rows + window bounds and ``accepted``
    clocks: DataFrame   # clock columns, final ``stream_ms``
    clock_bound: int    # upper bound on the rows of ``clocks``


def closing_arrivals(valid: DataFrame, order_cols: list[str], clock_cols: list[str],
                     window_ms: int = WINDOW_MS, grace_ms: int | Column = GRACE_MS) -> DataFrame:
    """Per clock and window start: ``closed_at``, the first arrival that reached the window's end
    plus grace (null: still open), and ``top_ms``, the largest event time of the window's rows."""
    def start(t: Column) -> Column:
        return t - F.pmod(t, F.lit(window_ms))
    t = F.col("event_ms")
    grace = grace_ms if isinstance(grace_ms, Column) else F.lit(grace_ms)
    # an arrival at t closes every window that starts before start(t - grace)
    firsts = (valid.groupBy(*clock_cols, start(t).alias("own"), start(t - grace).alias("reached"))
              .agg(F.min(arrival_order(order_cols)).alias("first"), F.max(t).alias("top_ms")))
    # both windows of a group come from one pass over the rows
    def none(name: str) -> Column:
        return F.when(F.lit(False), F.col(name)).alias(name)
    per_window = (firsts.select(*clock_cols, F.inline(F.array(
                      F.struct(F.col("own").alias("window_start_ms"), none("first"), "top_ms"),
                      F.struct(F.col("reached").alias("window_start_ms"), "first", none("top_ms")))))
                  .groupBy(*clock_cols, "window_start_ms")
                  .agg(F.min("first").alias("first"), F.max("top_ms").alias("top_ms")))
    newer = (Window.partitionBy(*clock_cols).orderBy(F.desc("window_start_ms"))
             .rowsBetween(Window.unboundedPreceding, -1))
    return (per_window.withColumn("closed_at", F.min("first").over(newer)).drop("first")
            .where(F.col("top_ms").isNotNull()))


def accept_arrivals(valid: DataFrame, order_cols: list[str], clock_cols: list[str],
                    window_ms: int = WINDOW_MS, grace_ms: int | Column = GRACE_MS,
                    seed: DataFrame | None = None, keep_closing: bool = False) -> Accepted:
    """Window every valid row and decide whether it is accepted.

    ``seed`` (clock columns, ``stream_ms``) carries stream times reached before
    these rows. ``keep_closing`` leaves ``closed_at`` on the rows: the arrival that
    closed their window, null while it is open. The closing table is written to the shared folder, so that it is
    computed once and its size is known before it is broadcast.
    """
    spark = valid.sparkSession
    table = closing_arrivals(valid, order_cols, clock_cols, window_ms, grace_ms)
    path = run_dir(spark, "closing_arrivals")
    table.write.parquet(path)
    closings = spark.read.schema(table.schema).parquet(path)
    n = closings.count()
    clocks = closings.groupBy(*clock_cols).agg(F.max("top_ms").alias("stream_ms"))
    closings = closings.drop("top_ms")
    grace = grace_ms if isinstance(grace_ms, Column) else F.lit(grace_ms)
    accepted = F.col("closed_at").isNull() | (arrival_order(order_cols) < F.col("closed_at"))
    if seed is not None:
        seed = seed.select(*clock_cols, "stream_ms")
        clocks = clocks.unionByName(seed).groupBy(*clock_cols).agg(F.max("stream_ms").alias("stream_ms"))
        closings = closings.join(seed.withColumnRenamed("stream_ms", "_before"), clock_cols, "left")
        accepted &= F.col("_before").isNull() | (F.col("window_end_ms") + grace > F.col("_before"))
        seed_rows = seed.count()
    else:
        seed_rows = 0
    rows = (assign_window(valid, window_ms)
            .join(small_broadcast(closings, n, BROADCAST_WINDOWS), [*clock_cols, "window_start_ms"], "left")
            .withColumn("accepted", accepted).drop("_before"))
    return Accepted(rows if keep_closing else rows.drop("closed_at"), clocks, n + seed_rows)


def late_arrivals(judged: DataFrame, valid: DataFrame, order_cols: list[str], clock_col: str, grace_ms: int = GRACE_MS,
                  keys: tuple[str, ...] = ("seq",), seed: DataFrame | None = None,
                  bucket_key: Column | None = None) -> DataFrame:
    """The late rows of ``judged``, with the stream time that closed their window and by how much.

    ``judged`` are the rows of ``accept_arrivals`` over ``valid``. The late ones are written to the
    shared folder; only they are sorted by arrival.
    """
    late = judged.where("NOT accepted")
    path = run_dir(valid.sparkSession, "late_arrivals")
    late.write.parquet(path)
    late = valid.sparkSession.read.schema(late.schema).parquet(path)
    timed = with_stream_time(late, order_cols, clock_col, seed=seed, bucket_key=bucket_key, arrivals=valid)
    return late_rows(timed.rows, grace_ms, keys)
