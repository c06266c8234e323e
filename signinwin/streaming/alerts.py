"""Alerts on bursts of failed attempts, raised while the window is still filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.window_table import so_far
from .batches import BatchFolder

KEYS = ["username", "window_start_ms"]
ALERTS = ("username STRING, window_start_ms BIGINT, partition INT, offset BIGINT, broker_time TIMESTAMP, "
          "failattemptCount BIGINT, ipAddress STRING")


class BurstWatch:
    """One alert per user and window, for the first topic row that brings its total to ``threshold``.

    Each batch starts from the totals of the windows open before it. Windows that
    have had their alert are remembered while they are open, so that none is
    repeated even if negative weights take a total below the threshold again.
    """

    def __init__(self, root: str, threshold: int):
        if threshold < 1:
            raise ValueError("the threshold must be a positive number of attempts")
        self.threshold = threshold
        self.sink = BatchFolder(f"{root}/alerts", ALERTS)
        self.raised = BatchFolder(f"{root}/state/alerted", "username STRING, window_start_ms BIGINT")

    def __call__(self, accepted: DataFrame, open_windows: DataFrame, batch_id: int) -> None:
        spark = accepted.sparkSession
        before = open_windows.select(*KEYS, F.col("failattemptCount").alias("before"))
        raised = self.raised.read_batch(spark, batch_id - 1).join(before, KEYS, "left_semi")
        arrival = F.struct("broker_time", "partition", "offset", "ipadress")
        rows = accepted.select(*KEYS, "broker_time", "partition", "offset", arrival.alias("arrival"),
                               F.col("loginattempt").cast("long").alias("weight"))
        total = F.col("total") + F.coalesce("before", F.lit(0))
        reached = (so_far(rows, ["broker_time", "partition", "offset"], F.unix_seconds("broker_time"))
                   .join(before, KEYS, "left").where(total >= self.threshold)
                   .groupBy(*KEYS).agg(F.min_by(F.struct("arrival", total.alias("total")), "arrival").alias("first")))
        at = F.col("first.arrival")
        self.sink.write(reached.join(raised, KEYS, "left_anti").select(
            *KEYS, at["partition"].alias("partition"), at["offset"].alias("offset"),
            at["broker_time"].alias("broker_time"), F.col("first.total").alias("failattemptCount"),
            at["ipadress"].alias("ipAddress")), batch_id)
        self.raised.write(raised.unionByName(self.sink.read_batch(spark, batch_id).select(*KEYS)), batch_id)

    def alerts(self, spark: SparkSession) -> DataFrame:
        return self.sink.read(spark).drop("batch_id")
