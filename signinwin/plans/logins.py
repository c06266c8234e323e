"""Jobs over landed login attempts (``login_events``).

Arrival order is ``seq``; each ``stream_partition`` is its own stream clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import GRACE_MS, RETENTION_MS, WINDOW_MS
from ..operators import grace, joins, records, windows, window_table as wt
from ..operators.closing import accept_arrivals, late_arrivals
from ..operators.stats import lower_median
from ..session import run_dir
from ..sources import logins, sinks
from ..sources.tables import read_table
from ..sources.window_store import HourlyHistory, WindowStore

CLOCK = "stream_partition"
TABLE_COLS = wt.TABLE_COLUMNS + ["is_final"]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.valid_logins(_events(spark, data_dir))


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time (epoch ms and TIMESTAMP) of every login with a valid timestamp."""
    return logins.event_times(_events(spark, data_dir))


def timestamp_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins whose timestamp gives no usable event time, written to a quarantine table."""
    rejects = logins.timestamp_rejects(_events(spark, data_dir))
    return sinks.write_parquet(rejects, run_dir(spark, "timestamp_rejects"))


def window_assign(spark: SparkSession, data_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Epoch-aligned tumbling window of every valid login."""
    return (grace.assign_window(_valid(spark, data_dir), size_ms)
            .select("seq", "username", "event_ms", "window_start_ms", "window_end_ms"))


def tumbling_totals(spark: SparkSession, data_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per user and tumbling window: total weight, row count and last arrival, no late drop."""
    rows = grace.assign_window(_valid(spark, data_dir), size_ms)
    last = F.max_by(F.struct(F.col("ipadress").alias("ipAddress"), "timestamp"), "seq")
    return (rows.groupBy("username", "window_start_ms")
            .agg(F.sum(F.col("loginattempt").cast("long")).alias("failattemptCount"),
                 F.count(F.lit(1)).alias("n_rows"), last.alias("_last"))
            .select("username", "window_start_ms",
                    (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
                    "failattemptCount", "n_rows", "_last.ipAddress", "_last.timestamp"))


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid logins with their window and whether the grace rule accepts them."""
    return accept_arrivals(_valid(spark, data_dir), ["seq"], [CLOCK]).rows


def window_table_with_clocks(spark: SparkSession, data_dir: str, window_ms: int = WINDOW_MS,
                             grace_ms: int = GRACE_MS) -> tuple[DataFrame, DataFrame]:
    return wt.build_window_table(_valid(spark, data_dir), ["seq"], CLOCK, window_ms, grace_ms)


def window_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window table of open and closed windows, written partitioned by window date."""
    table, _ = window_table_with_clocks(spark, data_dir)
    out = table.select(*TABLE_COLS, sinks.window_date().alias("window_date"))
    stored = sinks.write_parquet(out, run_dir(spark, "window_table"), ["window_date"])
    return stored.select(*TABLE_COLS)


def final_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed windows with their totals; invalid timestamps go to a quarantine table.

    Timestamps are parsed once: valid and rejected rows are written as two partitions, from which the rest reads.
    """
    out = run_dir(spark, "final_totals")
    parsed = logins.with_event_time(_events(spark, data_dir)).drop("event_time")
    parsed = sinks.write_parquet(parsed.withColumn("rejected", F.col("ts_reason").isNotNull().cast("int")), f"{out}/parsed", ["rejected"])
    (parsed.where("rejected = 1").select("seq", "username", "timestamp", F.col("ts_reason").alias("reason"))
     .write.parquet(f"{out}/timestamp_rejects"))
    table, _ = wt.build_window_table(parsed.where("rejected = 0").drop("rejected", "ts_reason"), ["seq"], CLOCK)
    return table.where("is_final").select(*wt.TABLE_COLUMNS)


def open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows with accepted rows whose clock has not reached their end plus grace."""
    table, _ = window_table_with_clocks(spark, data_dir)
    return table.where(~F.col("is_final")).select(*wt.TABLE_COLUMNS)


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dropped by the grace rule, written to a side table."""
    out = run_dir(spark, "late_rows")
    # read several times, so the timestamps are parsed once
    valid = sinks.write_parquet(_valid(spark, data_dir).select("seq", CLOCK, "username", "event_ms", "loginattempt"), f"{out}/valid")
    late = late_arrivals(accept_arrivals(valid, ["seq"], [CLOCK]).rows, valid, ["seq"], CLOCK)
    return sinks.write_parquet(late, f"{out}/late")


def late_drop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and window: attempts and weight kept and dropped by the grace rule."""
    return grace.late_drop_summary(_judged(spark, data_dir))


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window's running total after each accepted arrival."""
    return wt.running_totals(_judged(spark, data_dir))


def stream_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream time reached by each clock at the end of the input."""
    rows = logins.with_event_time(_events(spark, data_dir))
    return (rows.groupBy(CLOCK)
            .agg(F.max("event_ms").alias("stream_ms"), F.count("event_ms").alias("valid_rows"),
                 F.max("seq").alias("last_seq"))
            .where(F.col("valid_rows") > 0))


def retained_windows(spark: SparkSession, data_dir: str, retention_ms: int = RETENTION_MS) -> DataFrame:
    """Window table without windows older than the retention period, rewritten in storage."""
    base = run_dir(spark, "retained_windows")
    table, clocks = window_table_with_clocks(spark, data_dir)
    stored = sinks.write_parquet(table.select(*TABLE_COLS, CLOCK), f"{base}/table")
    stored_clocks = sinks.write_parquet(clocks, f"{base}/clocks")
    kept = wt.retained(stored, stored_clocks, CLOCK, retention_ms)
    return sinks.write_parquet(kept.select(*TABLE_COLS), f"{base}/retained")


def _cutoff(spark: SparkSession, data_dir: str, cutoff: int | None) -> int:
    return cutoff if cutoff is not None else lower_median(_events(spark, data_dir), "seq")


def window_table_as_of(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    """The window table as it stood once the arrival ``cutoff`` (default: lower median seq) was processed."""
    c = _cutoff(spark, data_dir, cutoff)
    table, _ = wt.build_window_table(_valid(spark, data_dir).where(F.col("seq") <= F.lit(c)), ["seq"], CLOCK)
    return table.select(*TABLE_COLS)


def window_table_upsert(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    """Store the table at ``cutoff``, then merge the later arrivals into it; only dates with open windows are rewritten."""
    c = _cutoff(spark, data_dir, cutoff)
    store = WindowStore(spark, run_dir(spark, "window_table_upsert"))
    valid = _valid(spark, data_dir)
    store.merge(valid.where(F.col("seq") <= F.lit(c)))
    store.merge(valid)
    return store.read().select(*TABLE_COLS)


def hourly_user_history(spark: SparkSession, data_dir: str, root: str | None = None, runs: int = 3) -> DataFrame:
    """Hourly totals of closed windows per user, with the hour's busiest window, kept when old windows are gone.

    Arrivals are merged in ``runs`` stretches, and each adds the windows that it closed. Give the same
    ``root`` again to go on from the stored table and history.
    """
    out = run_dir(spark, "hourly_user_history")
    store = WindowStore(spark, root or f"{out}/store")
    history = HourlyHistory(store)
    # every merge reads its arrivals several times, so the timestamps are parsed once
    valid = sinks.write_parquet(_valid(spark, data_dir).drop("event_time"), f"{out}/valid")
    cuts = _events(spark, data_dir).approxQuantile("seq", [i / runs for i in range(1, runs)], 0.01) if runs > 1 else []
    for cut in [*sorted(set(cuts)), None]:
        store.merge(valid if cut is None else valid.where(F.col("seq") <= F.lit(int(cut))))
        history.update()
    return history.read()


def hopping_totals(spark: SparkSession, data_dir: str, size_ms: int = windows.HOP_SIZE_MS,
                   advance_ms: int = windows.HOP_ADVANCE_MS) -> DataFrame:
    """Per user, 5-second windows every 4 seconds, no late drop."""
    return windows.hopping_totals(_valid(spark, data_dir), size_ms, advance_ms)


def session_totals(spark: SparkSession, data_dir: str, gap_ms: int = windows.SESSION_GAP_MS) -> DataFrame:
    """Per user, sessions split by more than 5 seconds of inactivity."""
    return windows.session_totals(_valid(spark, data_dir), gap_ms)


def sliding_totals(spark: SparkSession, data_dir: str, diff_ms: int = windows.SLIDING_DIFF_MS) -> DataFrame:
    """Per user, sliding 5-second windows defined by its own attempts."""
    return windows.sliding_totals(_valid(spark, data_dir), diff_ms)


def windowed_self_join(spark: SparkSession, data_dir: str, diff_ms: int = joins.JOIN_DIFF_MS) -> DataFrame:
    """Pairs of one user's attempts at most 5 seconds apart."""
    return joins.windowed_self_join(_valid(spark, data_dir), diff_ms)


def output_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final totals as output-topic records, written to the output sink."""
    out = records.output_records(final_totals(spark, data_dir))
    return sinks.write_parquet(out, run_dir(spark, "output_records"))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window table entries as UTF-8 JSON values."""
    table, _ = window_table_with_clocks(spark, data_dir)
    return records.window_values(table)


def address_fail_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client address: accepted failed attempts, distinct users targeted, user windows touched,
    and the first and last event time.  One address trying many accounts is the credential-stuffing
    pattern; the counts use accepted rows only, as the window totals do."""
    acc = _judged(spark, data_dir).where("accepted").withColumnRenamed("ipadress", "ipAddress")
    # distinct counts as nested group-bys: every level is a hash aggregate, and the
    # hot address reaches the last level as one pre-combined row per user
    per_window = acc.groupBy("ipAddress", "username", "window_start_ms").agg(
        F.sum(F.col("loginattempt").cast("long")).alias("w"), F.count(F.lit(1)).alias("n"),
        F.min("event_ms").alias("lo"), F.max("event_ms").alias("hi"))
    per_user = per_window.groupBy("ipAddress", "username").agg(
        F.sum("w").alias("w"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("uw"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return per_user.groupBy("ipAddress").agg(
        F.sum("w").alias("failattemptCount"), F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_users"), F.sum("uw").alias("n_user_windows"),
        F.min("lo").alias("first_ms"), F.max("hi").alias("last_ms"))
