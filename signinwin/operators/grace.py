"""Tumbling windows, the grace rule and late rows.

A row belongs to the epoch-aligned window ``[start, start + size)``.  It is
*accepted* when ``window_end + grace > stream time`` at its arrival: lateness
is judged by the window's end, not by the row's own age.  Rows that fail the
test are *late* and add nothing to any total.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import GRACE_MS, WINDOW_MS
from .clock import with_stream_time


def assign_window(df: DataFrame, size_ms: int = WINDOW_MS, time_col: str = "event_ms") -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` of the epoch-aligned tumbling window."""
    t = F.col(time_col)
    return (df.withColumn("window_start_ms", t - F.pmod(t, F.lit(size_ms)))
              .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms)))


@dataclass
class Judged:
    rows: DataFrame    # valid rows + window bounds, stream_ms, accepted
    clocks: DataFrame  # clock column, final stream_ms


def judge_arrivals(valid: DataFrame, order_cols: list[str], clock_col: str,
                   window_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS,
                   seed: DataFrame | None = None, bucket_key: Column | None = None) -> Judged:
    """Window every valid row, give it its stream time and decide whether it is accepted.

    Where only the late rows need their stream time, ``closing.late_arrivals`` spares the others a shuffle.
    """
    clocked = with_stream_time(assign_window(valid, window_ms), order_cols, clock_col, seed=seed,
                               bucket_key=bucket_key)
    rows = clocked.rows.withColumn(
        "accepted", F.col("window_end_ms") + F.lit(grace_ms) > F.col("stream_ms"))
    return Judged(rows, clocked.clocks)


def late_rows(judged: DataFrame, grace_ms: int = GRACE_MS, keys: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Rows dropped as late, with the stream time that closed their window and by how much."""
    return (judged.where(~F.col("accepted"))
            .select(*keys, "username", "event_ms", "window_start_ms", "stream_ms",
                    (F.col("stream_ms") - F.col("window_end_ms") - F.lit(grace_ms)).alias("overdue_ms"),
                    "loginattempt"))


def late_drop_summary(judged: DataFrame) -> DataFrame:
    """Per user and window: rows and weight kept and dropped by the grace rule."""
    acc = F.col("accepted")
    w = F.col("loginattempt").cast("long")
    return judged.groupBy("username", "window_start_ms").agg(
        F.count(F.when(acc, 1)).alias("accepted_rows"),
        F.coalesce(F.sum(F.when(acc, w)), F.lit(0).cast("long")).alias("accepted_weight"),
        F.count(F.when(~acc, 1)).alias("late_rows"),
        F.coalesce(F.sum(F.when(~acc, w)), F.lit(0).cast("long")).alias("late_weight"),
    )
