"""The window table: one row per user and window with its accepted total.

The value of a window is the BIGINT sum of accepted weights (it never wraps)
with the address and original timestamp text of the accepted row that arrived
last.  ``max_by`` over the arrival order keeps that choice deterministic after
the shuffle, and partial aggregation keeps hot users cheap.  A window is final
once its clock's stream time reaches ``end + grace``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import GRACE_MS, WINDOW_MS
from .clock import arrival_order, small_broadcast
from .closing import accept_arrivals

TABLE_COLUMNS = ["username", "window_start_ms", "window_end_ms", "failattemptCount", "ipAddress", "timestamp"]


def aggregate_windows(accepted: DataFrame, order_cols: list[str], clock_col: str,
                      window_ms: int = WINDOW_MS, keys=("username", "window_start_ms")) -> DataFrame:
    """Sum and last arrival per (user, window) over accepted rows."""
    last = F.max_by(F.struct(F.col("ipadress").alias("ipAddress"), F.col("timestamp")), arrival_order(order_cols))
    return (accepted.groupBy(*keys).agg(
                F.sum(F.col("loginattempt").cast("long")).alias("failattemptCount"),
                last.alias("_last"),
                F.max(clock_col).alias(clock_col))
            .select(*keys, (F.col("window_start_ms") + F.lit(window_ms)).alias("window_end_ms"),
                    "failattemptCount", F.col("_last.ipAddress").alias("ipAddress"),
                    F.col("_last.timestamp").alias("timestamp"), clock_col))


def with_finality(windows: DataFrame, clocks: DataFrame, clock_col: str, grace_ms: int = GRACE_MS,
                  clock_bound: int | None = None) -> DataFrame:
    """Add ``is_final``: the window's clock has reached ``end + grace``.

    ``clock_bound`` is a measured upper bound on the clock rows; without one
    the clocks are counted (one row per stream clock) before broadcasting.
    """
    if clock_bound is None:
        clock_bound = clocks.count()
    c = small_broadcast(clocks.select(clock_col, F.col("stream_ms").alias("_clock_ms")), clock_bound)
    return (windows.join(c, clock_col, "left")
            .withColumn("is_final", F.coalesce(F.col("window_end_ms") + F.lit(grace_ms) <= F.col("_clock_ms"),
                                               F.lit(False)))
            .drop("_clock_ms"))


def build_window_table(valid: DataFrame, order_cols: list[str] = ("seq",), clock_col: str = "stream_partition",
                       window_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS) -> tuple[DataFrame, DataFrame]:
    """Window table (with ``is_final`` and the clock column) and the final clocks."""
    order_cols = list(order_cols)
    judged = accept_arrivals(valid, order_cols, [clock_col], window_ms, grace_ms)
    windows = aggregate_windows(judged.rows.where("accepted"), order_cols, clock_col, window_ms)
    return with_finality(windows, judged.clocks, clock_col, grace_ms, judged.clock_bound), judged.clocks


def so_far(rows: DataFrame, order_cols: list[str], stretch: Column) -> DataFrame:
    """Add ``total`` and ``last``: the sum of ``weight`` and the largest ``arrival`` of the rows
    of the same user and window up to each row, those equal in ``order_cols`` included.

    ``stretch`` never decreases along that order. It cuts a window into parts, so that
    one busy user's window spreads over tasks; each part starts from what those before
    it came to.
    """
    keys = ["username", "window_start_ms"]
    cut = rows.withColumn("_stretch", stretch)
    earlier = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (cut.groupBy(*keys, "_stretch").agg(F.sum("weight").alias("_weight"), F.max("arrival").alias("_arrival"))
               .select(*keys, "_stretch", F.sum("_weight").over(earlier).alias("_total"),
                       F.max("_arrival").over(earlier).alias("_last"))
               .where(F.col("_total").isNotNull()))
    upto = (Window.partitionBy(*keys, "_stretch").orderBy(*order_cols)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (cut.join(carried, [*keys, "_stretch"], "left")
            .select(*[F.col(c) for c in rows.columns],
                    (F.sum("weight").over(upto) + F.coalesce("_total", F.lit(0))).alias("total"),
                    F.greatest(F.max("arrival").over(upto), F.col("_last")).alias("last")))


def running_totals(judged_rows: DataFrame, stretch: int = 1_000_000) -> DataFrame:
    """The window value after each accepted arrival, summed in stretches of ``stretch`` arrivals."""
    rows = (judged_rows.where("accepted")
            .select("seq", "username", "window_start_ms", F.col("loginattempt").cast("long").alias("weight"),
                    F.col("ipadress").alias("ipAddress"), "timestamp", F.col("seq").alias("arrival")))
    return (so_far(rows, ["seq"], F.floor(F.col("seq") / F.lit(stretch)))
            .select("seq", "username", "window_start_ms", F.col("total").alias("failattemptCount"), "ipAddress", "timestamp"))


def retained(table: DataFrame, clocks: DataFrame, clock_col: str, retention_ms: int) -> DataFrame:
    """Windows whose start is within ``retention_ms`` before their clock's stream time."""
    c = small_broadcast(clocks.select(clock_col, F.col("stream_ms").alias("_clock_ms")), clocks.count())
    return (table.join(c, clock_col, "inner")
            .where(F.col("window_start_ms") > F.col("_clock_ms") - F.lit(retention_ms))
            .drop("_clock_ms"))


def merge_batch(table: DataFrame, clocks: DataFrame, batch_valid: DataFrame,
                window_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of later arrivals into a stored window table.

    ``table`` has the table columns plus ``stream_partition``; ``clocks`` has
    ``stream_partition, stream_ms, applied_seq``.  Batch rows at or below the
    applied arrival are ignored, so repeating a merge changes nothing.  Only
    open windows can change (a closed window rejects every later row), and
    the grace rule is seeded with the stored stream times.
    """
    clock_col = "stream_partition"
    applied = clocks.agg(F.max("applied_seq")).first()[0]
    batch = batch_valid if applied is None else batch_valid.where(F.col("seq") > F.lit(applied))
    judged = accept_arrivals(batch, ["seq"], [clock_col], window_ms, grace_ms, seed=clocks)
    delta = aggregate_windows(judged.rows.where("accepted"), ["seq"], clock_col, window_ms)
    t, d = table.alias("t"), delta.alias("d")
    has_d = F.col("d.failattemptCount").isNotNull()
    merged = t.join(d, ["username", "window_start_ms"], "full_outer").select(
        "username", "window_start_ms",
        (F.col("window_start_ms") + F.lit(window_ms)).alias("window_end_ms"),
        (F.coalesce(F.col("t.failattemptCount"), F.lit(0)) + F.coalesce(F.col("d.failattemptCount"), F.lit(0)))
        .cast("long").alias("failattemptCount"),
        F.when(has_d, F.col("d.ipAddress")).otherwise(F.col("t.ipAddress")).alias("ipAddress"),
        F.when(has_d, F.col("d.timestamp")).otherwise(F.col("t.timestamp")).alias("timestamp"),
        F.coalesce(F.col(f"d.{clock_col}"), F.col(f"t.{clock_col}")).alias(clock_col))
    batch_max = batch.agg(F.max("seq")).first()[0]
    new_applied = max(x for x in (applied, batch_max, -1) if x is not None)
    new_clocks = judged.clocks.withColumn("applied_seq", F.lit(new_applied).cast("long"))
    return with_finality(merged, new_clocks, clock_col, grace_ms, judged.clock_bound), new_clocks
