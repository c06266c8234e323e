"""The standing jobs, each run until the available input is consumed.

Every job takes ``(spark, data_dir)``; ``source_dir`` (default ``data_dir``)
is the folder whose new files form the stream, ``root`` the folder for the
checkpoint and outputs (default: a fresh folder under the checkpoint root),
and ``max_files_per_trigger`` bounds a micro-batch.  Calling a job again with
the same ``root`` resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import GRACE_MS, WINDOW_MS
from ..functions.jsonrec import login_value_json
from ..operators import joins, lookups, windows
from ..session import default_parallelism, run_dir
from ..sources import changelog, frames, lines, logins, sinks
from ..sources.tables import read_table, stream_table
from . import sessions
from .alerts import BurstWatch
from .batches import BatchFolder, UpsertTable, run_sink_to_end, run_to_end, start
from .exact import ExactWindowJob
from .service import LookupDesk

FRAME_ARRIVAL = ["broker_time", "partition", "offset"]
LANDED = ("partition INT, offset BIGINT, broker_time TIMESTAMP, username STRING, ipadress STRING, "
          "loginattempt INT, timestamp STRING, event_ms BIGINT")
FRAME_REJECTS = "partition INT, offset BIGINT, reason STRING, schema_id BIGINT, value BINARY"
TS_REJECTS = "partition INT, offset BIGINT, timestamp STRING, reason STRING"
LINE_ROWS = "file STRING, line_no BIGINT, username STRING, ipadress STRING, loginattempt INT, timestamp STRING"
LINE_REJECTS = "file STRING, line_no BIGINT, line STRING, reason STRING"
CHANGES = "partition INT, offset BIGINT, username STRING, window_start_ms BIGINT, value STRING"
ANSWERS = "request_id BIGINT, username STRING, window_start_ms BIGINT, failattemptCount BIGINT, ipAddress STRING"
REQ_REJECTS = "request_id BIGINT, reason STRING, range_from STRING, range_to STRING"


def _setup(spark: SparkSession, name: str, root: str | None) -> str:
    return root or run_dir(spark, name)


def _spread(batch: DataFrame, want: int | None = None) -> DataFrame:
    """A micro-batch read from few input partitions, spread over ``want`` ones (default: as many as a shuffle has)."""
    want = want or default_parallelism(batch.sparkSession)
    return batch.repartition(want) if batch.rdd.getNumPartitions() < want else batch


# ------------------------------------------------------------ exact windows

def _exact_logins_job(root: str) -> ExactWindowJob:
    return ExactWindowJob(root, ["seq"], "stream_partition")


def run_exact_logins(spark: SparkSession, data_dir: str, root: str,
                     source_dir: str | None = None, max_files_per_trigger: int | None = None) -> ExactWindowJob:
    job = _exact_logins_job(root)
    src = stream_table(spark, source_dir or data_dir, "login_events", max_files_per_trigger)
    rejects = BatchFolder(f"{root}/timestamp_rejects", "seq BIGINT, username STRING, timestamp STRING, reason STRING")

    def process(batch: DataFrame, batch_id: int) -> None:
        # parse once; every later pass of the exact engine reads the cached rows
        parsed = logins.with_event_time(_spread(batch)).persist()
        try:
            rejects.write(parsed.where(F.col("ts_reason").isNotNull())
                          .select("seq", "username", "timestamp", F.col("ts_reason").alias("reason")), batch_id)
            job.process(parsed.where(F.col("ts_reason").isNull()).drop("ts_reason"), batch_id)
        finally:
            parsed.unpersist()

    run_to_end(src, process, f"{root}/checkpoint")
    return job


def stream_exact_totals(spark: SparkSession, data_dir: str, root: str | None = None,
                        source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed attempts as a stream with the exact per-clock grace rule; the sink of closed windows."""
    root = _setup(spark, "stream_exact_totals", root)
    job = run_exact_logins(spark, data_dir, root, source_dir, max_files_per_trigger)
    return job.final_windows(spark)


def _frames_job(root: str) -> ExactWindowJob:
    return ExactWindowJob(root, FRAME_ARRIVAL, "_clock", "INT",
                          bucket_key=F.unix_micros(F.col("broker_time")), late_keys=("partition INT", "offset BIGINT"))


def run_frames(spark: SparkSession, data_dir: str, root: str, source_dir: str | None = None,
               max_files_per_trigger: int | None = None, watch: BurstWatch | None = None) -> ExactWindowJob:
    """The standing job over the input topic: decode, quarantine, window on one clock."""
    job = _frames_job(root)
    job.watch = watch
    src = stream_table(spark, source_dir or data_dir, "login_frames", max_files_per_trigger)
    run_to_end(src, _frame_batches(job, read_table(spark, data_dir, "schema_registry")), f"{root}/checkpoint")
    return job


def _frame_batches(job: ExactWindowJob, registry: DataFrame,
                   before: Callable[[DataFrame, int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """Feeds micro-batches of frames to ``job``; ``before`` sees each batch's valid rows first."""
    root = job.root
    bad_frames = BatchFolder(f"{root}/quarantine/frames", FRAME_REJECTS)
    bad_times = BatchFolder(f"{root}/quarantine/timestamps", TS_REJECTS)

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = logins.with_event_time(frames.classify_frames(_spread(batch), registry)).persist()
        try:
            bad_frames.write(classified.where(F.col("reason").isNotNull())
                             .select("partition", "offset", "reason", "schema_id", "value"), batch_id)
            decoded = classified.where(F.col("reason").isNull())
            bad_times.write(decoded.where(F.col("ts_reason").isNotNull()).select(
                "partition", "offset", "timestamp", F.col("ts_reason").alias("reason")), batch_id)
            valid = decoded.where(F.col("ts_reason").isNull()).select(
                "partition", "offset", "broker_time", *frames.LOGIN_FIELDS, "event_ms", "event_time")
            if before:
                before(valid, batch_id)
            job.process(valid.withColumn("_clock", F.lit(0)), batch_id)
        finally:
            classified.unpersist()

    return process


def start_lookup_service(spark: SparkSession, data_dir: str, root: str, source_dir: str | None = None,
                         max_files_per_trigger: int | None = None, every: str | None = "10 seconds") -> StreamingQuery:
    """Start the standing job over topic and lookup requests; it runs until stopped, or to the end of input without ``every``.

    Meanwhile ``running_table`` reads its window table. Started again with the same ``root`` it goes on where
    it stopped.
    """
    job, desk = _frames_job(root), LookupDesk(root)
    job.watch = desk.keep
    consume = _frame_batches(job, read_table(spark, data_dir, "schema_registry"), desk.mark)
    topic, requests = (stream_table(spark, source_dir or data_dir, name, max_files_per_trigger) for name in ("login_frames", "lookup_requests"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            arrived = batch.where("asks IS NULL").select(topic.columns)
            consume(arrived, batch_id)
            desk.serve(batch.where("asks").select(requests.columns), arrived, batch_id)
        finally:
            batch.unpersist()

    both = topic.unionByName(requests.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    return start(both, process, f"{root}/checkpoint", every)


def running_table(spark: SparkSession, root: str) -> DataFrame:
    """The window table of a job that runs, or ran, over the topic with ``root``: one row per user and window."""
    return _frames_job(root).window_table(spark)


def stream_lookup_service(spark: SparkSession, data_dir: str, root: str | None = None, source_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Every answerable request answered by the standing job from its own table as it stood at the request."""
    root = _setup(spark, "stream_lookup_service", root)
    start_lookup_service(spark, data_dir, root, source_dir, max_files_per_trigger, every=None).awaitTermination()
    return LookupDesk(root).all_answers(spark)


def stream_final_totals(spark: SparkSession, data_dir: str, root: str | None = None,
                        source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Output-topic records (key, JSON value) of every window closed by the standing job."""
    root = _setup(spark, "stream_final_totals", root)
    final = run_frames(spark, data_dir, root, source_dir, max_files_per_trigger).final_windows(spark)
    value = login_value_json(F.col("username"), F.col("ipAddress"), F.col("failattemptCount"), F.col("timestamp"))
    return final.select(F.col("username").alias("key"), value.alias("value"), "window_start_ms", "window_end_ms")


def stream_window_table(spark: SparkSession, data_dir: str, root: str | None = None,
                        source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The window table (open and closed) kept up to date by the standing job."""
    root = _setup(spark, "stream_window_table", root)
    return run_frames(spark, data_dir, root, source_dir, max_files_per_trigger).window_table(spark)


def stream_burst_alerts(spark: SparkSession, data_dir: str, root: str | None = None,
                        source_dir: str | None = None, max_files_per_trigger: int | None = None,
                        threshold: int = 5) -> DataFrame:
    """One alert per user and window once its failed attempts reach ``threshold``, before the window closes."""
    root = _setup(spark, "stream_burst_alerts", root)
    watch = BurstWatch(root, threshold)
    run_frames(spark, data_dir, root, source_dir, max_files_per_trigger, watch)
    return watch.alerts(spark)


def window_table_compaction(spark: SparkSession, data_dir: str, root: str | None = None,
                            stretches: int = 3) -> DataFrame:
    """Replay the archived topic in stretches, with the window table compacted after each.

    Every stretch is a micro-batch of the standing job. The snapshot replaces the
    stored upserts for readers; later stretches build on it.
    """
    root = _setup(spark, "window_table_compaction", root)
    archive = read_table(spark, data_dir, "login_frames")
    time = F.unix_micros("broker_time")
    cuts = archive.select(time.cast("double").alias("t")).approxQuantile(
        "t", [i / stretches for i in range(1, stretches)], 0.01)
    bounds = [None, *sorted({int(c) for c in cuts}), None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:], strict=False)):
        part = archive if lo is None else archive.where(time >= lo)
        part = part if hi is None else part.where(time < hi)
        part.write.mode("overwrite").parquet(f"{root}/input/login_frames-{i}.parquet")
        job = run_frames(spark, data_dir, root, source_dir=f"{root}/input")
        job.compact(spark)
    return job.window_table(spark)


# ------------------------------------------------------------ landing

def frame_landing(spark: SparkSession, data_dir: str, root: str | None = None,
                  source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the input topic as typed rows with event times; quarantine undecodable frames."""
    root = _setup(spark, "frame_landing", root)
    registry = read_table(spark, data_dir, "schema_registry")
    landed = BatchFolder(f"{root}/landed", LANDED)
    quarantine = BatchFolder(f"{root}/quarantine", FRAME_REJECTS)

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = frames.classify_frames(_spread(batch), registry).persist()
        try:
            quarantine.write(classified.where(F.col("reason").isNotNull())
                             .select("partition", "offset", "reason", "schema_id", "value"), batch_id)
            ok = classified.where(F.col("reason").isNull())
            landed.write(logins.with_event_time(ok).select(
                "partition", "offset", "broker_time", *frames.LOGIN_FIELDS, "event_ms"), batch_id)
        finally:
            classified.unpersist()

    src = stream_table(spark, source_dir or data_dir, "login_frames", max_files_per_trigger)
    run_to_end(src, process, f"{root}/checkpoint")
    return landed.read(spark).drop("batch_id")


FILE_BUCKETS = 64


def _file_bucket():
    return F.pmod(F.xxhash64(F.col("file")), F.lit(FILE_BUCKETS)).cast("int")


def jsonl_stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
                        source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest new JSON lines; each (file, line_no) lands once, invalid lines go to quarantine.

    Both outputs are partitioned by a hash bucket of the file name, so the
    check for lines landed by earlier batches reads only the buckets of the
    files in this batch, not the whole table.
    """
    root = _setup(spark, "jsonl_stream_ingest", root)
    target = BatchFolder(f"{root}/rows", LINE_ROWS + ", file_bucket INT")
    quarantine = BatchFolder(f"{root}/quarantine", LINE_REJECTS + ", file_bucket INT")

    def landed_keys(buckets: list[int], batch_id: int) -> DataFrame:
        parts = [f.read(spark).where(F.col("file_bucket").isin(buckets) & (F.col("batch_id") < batch_id))
                 .select("file", "line_no") for f in (target, quarantine)]
        return parts[0].unionByName(parts[1])

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = lines.distinct_lines(_spread(batch)).withColumn("file_bucket", _file_bucket()).persist()
        try:
            buckets = [r[0] for r in fresh.select("file_bucket").distinct().collect()]
            new = fresh.join(landed_keys(buckets, batch_id), ["file", "line_no"], "left_anti")
            checked = lines.checked_lines(new).persist()
            try:
                ok = checked.where(F.col("_chk.reason").isNull()).select(
                    "file", "line_no", "_chk.username", "_chk.ipadress", "_chk.loginattempt", "_chk.timestamp",
                    "file_bucket")
                bad = checked.where(F.col("_chk.reason").isNotNull()).select(
                    "file", "line_no", "line", F.col("_chk.reason").alias("reason"), "file_bucket")
                target.write(ok, batch_id, partition_by=["file_bucket"])
                quarantine.write(bad, batch_id, partition_by=["file_bucket"])
            finally:
                checked.unpersist()
        finally:
            fresh.unpersist()

    src = stream_table(spark, source_dir or data_dir, "login_lines", max_files_per_trigger)
    run_to_end(src, process, f"{root}/checkpoint")
    return target.read(spark).drop("batch_id", "file_bucket")


# ------------------------------------------------------------ window store

def stream_store_restore(spark: SparkSession, data_dir: str, root: str | None = None,
                         source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A standby window table fed by the change log stream; latest change per key wins."""
    root = _setup(spark, "stream_store_restore", root)
    store = BatchFolder(f"{root}/changes", CHANGES)

    def process(batch: DataFrame, batch_id: int) -> None:
        store.write(changelog.compact(batch), batch_id)

    src = stream_table(spark, source_dir or data_dir, "window_changelog", max_files_per_trigger)
    run_to_end(src, process, f"{root}/checkpoint")
    return changelog.restore(store.read(spark).drop("batch_id"))


def stream_lookup_answers(spark: SparkSession, data_dir: str, root: str | None = None,
                          source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer lookup requests as they arrive against the restored window table."""
    root = _setup(spark, "stream_lookup_answers", root)
    table = sinks.write_parquet(changelog.restore(read_table(spark, data_dir, "window_changelog")),
                                f"{root}/window_table")
    answers = BatchFolder(f"{root}/answers", ANSWERS)
    rejects = BatchFolder(f"{root}/rejects", REQ_REJECTS)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            answers.write(lookups.answer_requests(batch, table), batch_id)
            rejects.write(lookups.request_rejects(batch), batch_id)
        finally:
            batch.unpersist()

    src = stream_table(spark, source_dir or data_dir, "lookup_requests", max_files_per_trigger)
    run_to_end(src, process, f"{root}/checkpoint")
    return answers.read(spark).drop("batch_id")


# ------------------------------------------------------------ native streaming aggregates

def _valid_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return logins.valid_logins(stream_table(spark, source_dir, "login_events", max_files_per_trigger))


def stream_native_totals(spark: SparkSession, data_dir: str, root: str | None = None,
                         source_dir: str | None = None, max_files_per_trigger: int | None = None,
                         window_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS) -> DataFrame:
    """Tumbling totals with the engine's own watermark (grace as the delay) and append output."""
    root = _setup(spark, "stream_native_totals", root)
    rows = _valid_stream(spark, source_dir or data_dir, max_files_per_trigger)
    last = F.max_by(F.struct(F.col("ipadress").alias("ipAddress"), "timestamp"), "seq")
    agg = (rows.withWatermark("event_time", f"{grace_ms} milliseconds")
           .groupBy("username", F.window("event_time", f"{window_ms} milliseconds").alias("w"))
           .agg(F.sum(F.col("loginattempt").cast("long")).alias("failattemptCount"), last.alias("_last"))
           .select("username", F.unix_millis(F.col("w.start")).alias("window_start_ms"),
                   F.unix_millis(F.col("w.end")).alias("window_end_ms"), "failattemptCount",
                   "_last.ipAddress", "_last.timestamp"))
    run_sink_to_end(agg, f"{root}/sink", f"{root}/checkpoint", "append")
    return spark.read.parquet(f"{root}/sink")


SIDED = "side STRING, seq BIGINT, username STRING, event_ms BIGINT, ipadress STRING"
HOPPING = ("username STRING, window_start_ms BIGINT, window_end_ms BIGINT, failattemptCount BIGINT, "
           "ipAddress STRING, timestamp STRING, last_seq BIGINT, part BIGINT")


def stream_hopping_totals(spark: SparkSession, data_dir: str, root: str | None = None,
                          source_dir: str | None = None, max_files_per_trigger: int | None = None,
                          size_ms: int = windows.HOP_SIZE_MS, advance_ms: int = windows.HOP_ADVANCE_MS) -> DataFrame:
    """Hopping totals upserted per micro-batch; the sink keeps every window's latest value.

    A batch's totals are added to the stored ones of the same windows, so no row
    is ever too late.
    """
    root = _setup(spark, "stream_hopping_totals", root)
    keys = ["username", "window_start_ms"]
    out = UpsertTable(f"{root}/sink", HOPPING, [*keys, "part"], f"{root}/snapshots", "part")

    def process(batch: DataFrame, batch_id: int) -> None:
        # the rows are dealt out by window next, so it is enough that every task slot reads some
        new = (windows.hops_with_arrival(_spread(batch, spark.sparkContext.defaultParallelism), size_ms, advance_ms)
               .withColumn("part", sessions.part_of("window_start_ms")).persist())
        try:
            # only the hours of the batch's own windows are read
            old = out.state_before(spark, batch_id, [r[0] for r in new.select("part").distinct().collect()])
            both = new.unionByName(old.join(new.select(*keys), keys, "left_semi"))
            last = F.max_by(F.struct("ipAddress", "timestamp"), "last_seq").alias("_last")
            out.write(both.groupBy(*keys, "window_end_ms", "part")
                      .agg(F.sum("failattemptCount").alias("failattemptCount"), last, F.max("last_seq").alias("last_seq"))
                      .select(*keys, "window_end_ms", "failattemptCount", "_last.ipAddress", "_last.timestamp", "last_seq", "part"),
                      batch_id, ["part"])
        finally:
            new.unpersist()

    run_to_end(_valid_stream(spark, source_dir or data_dir, max_files_per_trigger), process, f"{root}/checkpoint")
    return out.newest(spark)[0].select(*keys, "window_end_ms", "failattemptCount", "ipAddress", "timestamp")


def stream_session_totals(spark: SparkSession, data_dir: str, root: str | None = None,
                          source_dir: str | None = None, max_files_per_trigger: int | None = None,
                          gap_ms: int = windows.SESSION_GAP_MS) -> DataFrame:
    """Session totals kept current per micro-batch; sessions merged by a later row replace their parts.

    However late a row is, it joins or bridges the stored sessions around it.
    """
    root = _setup(spark, "stream_session_totals", root)
    out = UpsertTable(f"{root}/sink", sessions.OPS_SCHEMA, [*sessions.KEYS, "part"], f"{root}/snapshots", "part")

    def process(batch: DataFrame, batch_id: int) -> None:
        # the rows are dealt out by user next, so it is enough that every task slot reads some
        new = windows.sessions_with_arrival(_spread(batch, spark.sparkContext.defaultParallelism), gap_ms).persist()
        try:
            # a session can only join stored ones within the gap, so only those hours are read
            hours = [r[0] for r in sessions.in_parts(new, gap_ms).select("part").distinct().collect()]
            old = out.state_before(spark, batch_id, hours).where("op = 'upsert'").drop("op")
            ops = sessions.session_ops(sessions.neighbours(old, new, gap_ms), new, gap_ms)
            out.write(sessions.in_parts(ops), batch_id, ["part"])
        finally:
            new.unpersist()

    run_to_end(_valid_stream(spark, source_dir or data_dir, max_files_per_trigger), process, f"{root}/checkpoint")
    return sessions.current_sessions(out.newest(spark)[0]).select(
        *sessions.KEYS, "session_end_ms", "failattemptCount", "n_rows", "ipAddress", "timestamp")


def stream_windowed_join(spark: SparkSession, data_dir: str, root: str | None = None,
                         source_dir: str | None = None, max_files_per_trigger: int | None = None,
                         diff_ms: int = joins.JOIN_DIFF_MS, allowed_lateness: str = "1 hour") -> DataFrame:
    """Same-user attempts within 5 s across two streams, bounded by watermarks on both sides.

    The watermark trails the slower stream's newest event by ``allowed_lateness``: later rows are dropped,
    and older ones are no longer read. The sink holds the pairs folded; they are laid out when it is read.
    """
    root = _setup(spark, "stream_windowed_join", root)
    left, right = (_valid_stream(spark, source_dir or data_dir, max_files_per_trigger)
                   .select(F.lit(side).alias("side"), "seq", "username", "event_ms", "ipadress") for side in "ab")
    attempts = BatchFolder(f"{root}/attempts", SIDED)
    clocks = BatchFolder(f"{root}/clocks", "side STRING, newest BIGINT")
    sink = BatchFolder(f"{root}/sink", joins.MEETINGS)

    def process(batch: DataFrame, batch_id: int) -> None:
        # the batch before this one doesn't count yet: rows of both may have arrived together
        trailing = F.unix_millis(F.timestamp_millis(F.min("newest")) - F.expr(f"INTERVAL {allowed_lateness}"))
        watermark = clocks.read_batch(spark, batch_id - 2).agg(F.when(F.count("*") == 2, trailing)).first()[0]
        fresh = batch if watermark is None else batch.where(F.col("event_ms") > watermark)
        attempts.write(_spread(fresh, spark.sparkContext.defaultParallelism), batch_id)
        new, earlier = attempts.read_batch(spark, batch_id), None
        if batch_id:
            earlier = attempts.read_batches(spark, list(range(batch_id)))
            earlier = earlier if watermark is None else earlier.where(F.col("event_ms") >= watermark - diff_ms)
        sink.write(joins.stream_time_join(new, earlier, diff_ms), batch_id)
        clocks.write(new.groupBy("side").agg(F.max("event_ms").alias("newest"))
                     .unionByName(clocks.read_batch(spark, batch_id - 1))
                     .groupBy("side").agg(F.max("newest").alias("newest")), batch_id)

    run_to_end(left.unionByName(right), process, f"{root}/checkpoint")
    return joins.meeting_pairs(sink.read(spark), diff_ms)
