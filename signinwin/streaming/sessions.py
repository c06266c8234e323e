"""Sessions kept current across micro-batches.

Every batch's sessions are merged with the stored ones that they touch. The sink
is a log of upserts and deletes per batch, so a retried batch is harmless. A session is stored
under every hour that it reaches into, so that its neighbours in time find it without reading
other hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.windows import merge_sessions

OPS_SCHEMA = ("username STRING, op STRING, session_start_ms BIGINT, session_end_ms BIGINT, "
              "failattemptCount BIGINT, n_rows BIGINT, ipAddress STRING, timestamp STRING, last_seq BIGINT, part BIGINT")
KEYS = ["username", "session_start_ms"]
PART_MS = 3_600_000


def part_of(ms: str | Column) -> Column:
    """The hour, counted from 1970, by which stored rows are partitioned."""
    return F.floor((F.col(ms) if isinstance(ms, str) else ms) / F.lit(PART_MS)).cast("long")


def in_parts(rows: DataFrame, margin_ms: int = 0) -> DataFrame:
    """Each session once per hour that it reaches into, with a margin on both sides."""
    hours = F.sequence(part_of(F.col("session_start_ms") - margin_ms), part_of(F.col("session_end_ms") + margin_ms))
    return rows.withColumn("part", F.explode(hours))


def neighbours(stored: DataFrame, new: DataFrame, gap_ms: int) -> DataFrame:
    """The stored sessions (with ``part``) that lie within the gap of a new one of the same user."""
    near = in_parts(new, gap_ms).select(F.col("username").alias("_user"), F.col("part").alias("_part"),
                                        F.col("session_start_ms").alias("_start"), F.col("session_end_ms").alias("_end"))
    met = ((F.col("username") == F.col("_user")) & (F.col("part") == F.col("_part"))
           & (F.col("session_start_ms") - gap_ms <= F.col("_end")) & (F.col("session_end_ms") + gap_ms >= F.col("_start")))
    return stored.join(near, met, "left_semi").drop("part").dropDuplicates(KEYS)


def session_ops(touched: DataFrame, new: DataFrame, gap_ms: int) -> DataFrame:
    """Upserts of the sessions that ``new`` ones change or start, and deletes of the ``touched`` ones they swallow."""
    merged = merge_sessions(touched.unionByName(new), gap_ms)
    changed = merged.join(touched.select(*KEYS, "n_rows"), [*KEYS, "n_rows"], "left_anti")
    gone = touched.join(merged, KEYS, "left_anti")
    return changed.withColumn("op", F.lit("upsert")).unionByName(gone.withColumn("op", F.lit("delete")))


def current_sessions(latest_ops: DataFrame) -> DataFrame:
    """Current sessions, each once, from the latest op per user, start and hour."""
    return latest_ops.where((F.col("op") == "upsert") & (F.col("part") == part_of("session_start_ms"))).drop("op", "part")
