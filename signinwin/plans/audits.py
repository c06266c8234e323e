"""Jobs that audit deliveries and client addresses over landed login attempts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import GRACE_MS
from ..functions.networks import network_of
from ..operators.closing import accept_arrivals
from ..session import run_dir
from ..sources import logins, sinks
from ..sources.tables import read_table

CLOCK = "stream_partition"
GRACE_CHOICES_MS = (GRACE_MS, 1_000, 10_000, 60_000, 600_000)


def _weight() -> Column:
    return F.col("loginattempt").cast("long")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.valid_logins(read_table(spark, data_dir, "login_events"))


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return accept_arrivals(_valid(spark, data_dir), ["seq"], [CLOCK]).rows


def late_rows_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client address, the rows and weight dropped as late: shows which sources deliver late."""
    return (_judged(spark, data_dir).where("NOT accepted").groupBy(F.col("ipadress").alias("ipAddress"))
            .agg(F.count(F.lit(1)).alias("late_rows"), F.sum(_weight()).alias("late_weight")))


def shared_address_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts tried from each address that tried at least two, with the failed attempts on each.

    The totals per address and user are written once; the number of users is then
    counted from them and joined back, so no task holds all users of an address.
    """
    totals = (_judged(spark, data_dir).where("accepted").groupBy(F.col("ipadress").alias("ipAddress"), "username")
              .agg(F.sum(_weight()).alias("failattemptCount")))
    totals = sinks.write_parquet(totals, run_dir(spark, "shared_address_users"))
    shared = totals.groupBy("ipAddress").agg(F.count(F.lit(1)).alias("users")).where("users > 1")
    return totals.join(shared, "ipAddress").select("ipAddress", "username", "failattemptCount", "users")


def redelivery_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose total holds redelivered copies: the total, the copies and the total without them.

    A copy repeats user, address, weight and timestamp text of an earlier accepted row.
    """
    attempts = (_judged(spark, data_dir).where("accepted")
                .groupBy("username", "window_start_ms", "ipadress", "timestamp", _weight().alias("weight"))
                .agg(F.count(F.lit(1)).alias("n")))
    return (attempts.groupBy("username", "window_start_ms")
            .agg(F.sum(F.col("weight") * F.col("n")).alias("failattemptCount"),
                 F.sum(F.col("n") - 1).alias("copies"), F.sum("weight").alias("countWithoutCopies"))
            .where("copies > 0"))


def grace_period_tradeoff(spark: SparkSession, data_dir: str,
                          grace_periods_ms: tuple[int, ...] = GRACE_CHOICES_MS) -> DataFrame:
    """For each grace period: rows and weight dropped as late, windows they are missing from, and
    windows still open at the end of the input."""
    choices = spark.createDataFrame([(g,) for g in sorted(set(grace_periods_ms))], "grace_ms BIGINT")
    rows = _valid(spark, data_dir).select(
        "seq", CLOCK, "username", "loginattempt", "event_ms",
        F.explode(F.array(*[F.lit(g).cast("long") for g in sorted(set(grace_periods_ms))])).alias("grace_ms"))
    judged = accept_arrivals(rows, ["seq"], [CLOCK, "grace_ms"], grace_ms=F.col("grace_ms"), keep_closing=True).rows
    late, open_ = ~F.col("accepted"), F.col("closed_at").isNull()
    per_window = judged.groupBy("grace_ms", "username", "window_start_ms").agg(
        F.count(F.when(late, 1)).alias("late"), F.sum(F.when(late, _weight())).alias("weight"),
        F.max(open_).alias("open"))
    totals = per_window.groupBy("grace_ms").agg(
        F.sum("late").alias("late_rows"), F.sum("weight").alias("late_weight"),
        F.count_if(F.col("late") > 0).alias("short_windows"), F.count_if("open").alias("open_windows"))
    return choices.join(totals, "grace_ms", "left").na.fill(0)


def network_fail_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed attempts and accounts per network: shows attacks that spread over many addresses.

    Addresses are cleaned after they are added up, so that each spelling is read once per user.
    """
    sent = (_judged(spark, data_dir).where("accepted").groupBy("ipadress", "username").agg(F.sum(_weight()).alias("weight")))
    per_user = (sent.withColumn("network", network_of("ipadress")).groupBy("network", "username").agg(F.sum("weight").alias("weight")))
    return per_user.groupBy("network").agg(F.sum("weight").alias("failattemptCount"), F.count("*").alias("users"))
