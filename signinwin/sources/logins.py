"""Login rows with their event time.

``with_event_time`` adds ``event_ms`` (epoch ms, truncated), ``event_time``
(a TIMESTAMP built from ``event_ms``, so the session zone plays no part) and
``ts_reason`` (why the text gives no usable event time, else null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeparse import instant_ms, with_instant


def with_event_time(df: DataFrame, text_col: str = "timestamp") -> DataFrame:
    return with_instant(df, text_col).withColumn("event_time", F.timestamp_millis(F.col("event_ms")))


def valid_logins(df: DataFrame, text_col: str = "timestamp") -> DataFrame:
    """Rows whose timestamp is a valid instant, with ``event_ms`` and ``event_time``.

    Invalid rows are dropped by exploding an empty array rather than by a
    filter: Catalyst would push a filter below the projection and parse every
    timestamp again inside the predicate.  The generator runs in the same
    codegen stage as the scan and the parse runs once.
    """
    parsed = df.withColumn("_ms", instant_ms(F.col(text_col)))
    return (parsed.withColumn("event_ms", F.explode(F.when(F.col("_ms") >= 0, F.array(F.col("_ms")))))
            .drop("_ms")
            .withColumn("event_time", F.timestamp_millis(F.col("event_ms"))))


def timestamp_rejects(df: DataFrame, key_cols=("seq", "username"), text_col: str = "timestamp") -> DataFrame:
    """Rows whose timestamp text gives no usable event time, with the reason.

    As in ``valid_logins``, a generator keeps rows so the parse runs once.
    """
    parsed = with_instant(df, text_col)
    keep = F.explode(F.when(F.col("ts_reason").isNotNull(), F.array(F.col("ts_reason"))))
    return parsed.select(*key_cols, F.col(text_col).alias("timestamp"), keep.alias("reason"))


def event_times(df: DataFrame) -> DataFrame:
    """``seq, username, event_ms, event_time`` for every valid row."""
    return valid_logins(df).select("seq", "username", "event_ms", "event_time")
