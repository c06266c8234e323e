"""Stream time: the largest event time seen so far on a stream clock.

The naive form, ``max(event_ms) OVER (PARTITION BY clock ORDER BY seq)``,
sends every row of a clock to one task. But stream time is a staircase: it only
moves when an arrival has a larger event time than all before it. The steps are
found without sorting the arrivals:

1. Per event time, only its first arrival counts. That is one partial aggregation.
2. An event time is a step if no larger one arrived before it. Event times are
   compared within stretches of ten seconds; what arrived in later stretches is
   known from a small table with one row per stretch.

Only rows whose stream time is wanted, such as the late ones, are then put between the
steps, in parts of consecutive arrivals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import default_parallelism, run_dir

TARGET_ROWS_PER_PART = 500_000
BROADCAST_TABLE_ROWS = 200_000
STRETCH_MS = 10_000


@dataclass
class Clocked:
    rows: DataFrame      # input rows plus ``stream_ms``
    clocks: DataFrame    # one row per clock: clock column, ``stream_ms`` (final)


def arrival_order(order_cols: list[str]) -> Column:
    return F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)


def record_steps(rows: DataFrame, order_cols: list[str], clock_col: str, time_col: str = "event_ms") -> DataFrame:
    """The steps of each clock's stream time: clock, ``step_ms``, its first arrival ``since`` and the next step's ``until``."""
    t = F.col(time_col)
    firsts = (rows.groupBy(clock_col, t.alias("step_ms")).agg(F.min(arrival_order(order_cols)).alias("since"))
              .withColumn("_stretch", F.col("step_ms") - F.pmod("step_ms", F.lit(STRETCH_MS))))
    before = (Window.unboundedPreceding, -1)
    newer = Window.partitionBy(clock_col).orderBy(F.desc("_stretch")).rowsBetween(*before)
    later = (firsts.groupBy(clock_col, "_stretch").agg(F.min("since").alias("_first"))
             .select(clock_col, "_stretch", F.min("_first").over(newer).alias("_later")))
    larger = Window.partitionBy(clock_col, "_stretch").orderBy(F.desc("step_ms")).rowsBetween(*before)
    return (firsts.withColumn("_larger", F.min("since").over(larger)).join(later, [clock_col, "_stretch"])
            .select(clock_col, "step_ms", "since", F.least("_larger", "_later").alias("until"))
            .where(F.col("until").isNull() | (F.col("since") < F.col("until"))))


def with_stream_time(rows: DataFrame, order_cols: list[str], clock_col: str,
                     time_col: str = "event_ms", seed: DataFrame | None = None,
                     bucket_key: Column | None = None, arrivals: DataFrame | None = None,
                     target_rows_per_part: int = TARGET_ROWS_PER_PART) -> Clocked:
    """Add ``stream_ms``: the max ``time_col`` over arrivals of the same clock up to this row.

    ``order_cols`` give arrival order; rows equal in it arrive together. ``arrivals`` are all
    arrivals on the clocks, where ``rows`` are only some of them. ``bucket_key``
    is a numeric column that never decreases along the order (default: the
    first order column). ``seed`` (clock column, ``stream_ms``) carries stream
    times reached before these arrivals, e.g. by earlier micro-batches.
    """
    spark = rows.sparkSession
    steps = record_steps(arrivals if arrivals is not None else rows, order_cols, clock_col, time_col)
    path = run_dir(spark, "stream_time")
    steps.write.parquet(path)
    steps = spark.read.schema(steps.schema).parquet(path)
    clocks = steps.groupBy(clock_col).agg(F.max("step_ms").alias("stream_ms"))
    if seed is not None:
        seed = seed.select(clock_col, "stream_ms")
        clocks = clocks.unionByName(seed).groupBy(clock_col).agg(F.max("stream_ms").alias("stream_ms"))

    key = bucket_key if bucket_key is not None else F.col(order_cols[0]).cast("long")
    n, lo, hi = rows.agg(F.count(F.lit(1)), F.min(key), F.max(key)).first()
    if not n:
        return Clocked(rows.withColumn("stream_ms", F.lit(None).cast("long")), clocks)
    parts = max(math.ceil(n / target_rows_per_part), default_parallelism(spark))
    width = math.ceil((hi - lo + 1) / parts)

    def part(k: Column) -> Column:
        return F.floor((k - F.lit(lo)) / F.lit(width)).cast("long")

    for name in ("since", "until"):
        steps = _with_key(steps, name, order_cols, key)
    first, last = F.greatest("since_key", F.lit(lo)), F.least(F.coalesce("until_key", F.lit(hi)), F.lit(hi))
    # A step goes to every part that it reaches into, so each part knows what its first row finds.
    spread = (steps.where(first <= last)
              .select(F.col(clock_col), F.col("since").alias("_arrival"), F.col("step_ms").alias("_step"),
                      F.explode(F.sequence(part(first), part(last))).alias("_part")))
    every = (rows.withColumns({"_arrival": arrival_order(order_cols), "_part": part(key), "_row": F.lit(True)})
             .unionByName(spread, allowMissingColumns=True))
    # a range frame: rows tied in arrival order see each other, as "up to its own" requires
    upto = (Window.partitionBy(clock_col, "_part").orderBy("_arrival")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    out = every.withColumn("stream_ms", F.max("_step").over(upto)).where("_row")
    if seed is not None:
        s = small_broadcast(seed.withColumnRenamed("stream_ms", "_seed"), seed.count())
        out = out.join(s, clock_col, "left").withColumn("stream_ms", F.greatest("stream_ms", "_seed"))
    return Clocked(out.select(*rows.columns, "stream_ms"), clocks)


def _with_key(steps: DataFrame, arrival: str, order_cols: list[str], key: Column) -> DataFrame:
    """Add ``{arrival}_key``, the bucket key of an arrival given by its order columns."""
    named = steps.withColumns({c: F.col(arrival)[c] if len(order_cols) > 1 else F.col(arrival) for c in order_cols})
    return named.withColumn(f"{arrival}_key", key).drop(*order_cols)


def small_broadcast(df: DataFrame, bound_rows: int, max_rows: int = BROADCAST_TABLE_ROWS) -> DataFrame:
    """Broadcast ``df`` when its measured row bound is small; otherwise leave the join to the planner."""
    return F.broadcast(df) if bound_rows <= max_rows else df
