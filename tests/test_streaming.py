import glob
import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from signinwin.operators import records, windows
from signinwin.plans import frames as frame_jobs
from signinwin.plans import logins as login_jobs
from signinwin.sources.logins import valid_logins
from signinwin.sources.tables import read_table
from signinwin.streaming import jobs

from .helpers import BASE_MS, login_rows


def split_table(src_dir: str, name: str, order: list[str], parts: int, dest: str, first: int = 0, last=None,
                tag: str = ""):
    """Write the table as ``parts`` files in arrival order; only files first..last-1 are written."""
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by([(c, "ascending") for c in order])
    n = t.num_rows
    for i in range(parts)[first:last]:
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts),
                       os.path.join(dest, f"{name}-{i:03d}{tag}.parquet"))
        time.sleep(0.05)  # distinct modification times keep the file order


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_exact_stream_equals_batch_across_restart(spark, tiny_dir):
    src = tempfile.mkdtemp(prefix="stream-src-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    split_table(tiny_dir, "login_events", ["seq"], 4, src, 0, 2)
    jobs.stream_exact_totals(spark, tiny_dir, root=root, source_dir=src, max_files_per_trigger=1)
    split_table(tiny_dir, "login_events", ["seq"], 4, src, 2, 4)
    got = jobs.stream_exact_totals(spark, tiny_dir, root=root, source_dir=src, max_files_per_trigger=1)
    want = login_jobs.final_totals(spark, tiny_dir)
    cols = want.columns
    assert rows(got, cols) == rows(want, cols)
    assert got.groupBy("username", "window_start_ms").count().where("count > 1").count() == 0
    late = jobs._exact_logins_job(root).late_rows(spark)
    assert late.count() == login_jobs.late_rows(spark, tiny_dir).count()


def test_frame_stream_matches_backfill(spark, tiny_dir):
    src = tempfile.mkdtemp(prefix="frames-src-")
    split_table(tiny_dir, "login_frames", ["broker_time", "partition", "offset"], 3, src)
    root = tempfile.mkdtemp(prefix="frames-out-")
    table = jobs.stream_window_table(spark, tiny_dir, root=root, source_dir=src, max_files_per_trigger=1)
    backfill = frame_jobs.frame_final_totals(spark, tiny_dir)
    cols = backfill.columns
    assert rows(table.where("is_final"), cols) == rows(backfill, cols)
    records = jobs.stream_final_totals(spark, tiny_dir, root=root, source_dir=src, max_files_per_trigger=1)
    decoded = records.select(
        F.col("key").alias("username"), "window_start_ms", "window_end_ms",
        F.get_json_object("value", "$.loginattempt").cast("long").alias("failattemptCount"),
        F.get_json_object("value", "$.ipadress").alias("ipAddress"),
        F.get_json_object("value", "$.timestamp").alias("timestamp"))
    assert rows(decoded, cols) == rows(backfill, cols)


def test_session_stream_replaces_merged_sessions(spark, tiny_dir):
    src = tempfile.mkdtemp(prefix="sessions-src-")
    split_table(tiny_dir, "login_events", ["seq"], 3, src)
    got = jobs.stream_session_totals(spark, tiny_dir, source_dir=src, max_files_per_trigger=1)
    want = login_jobs.session_totals(spark, tiny_dir)
    assert rows(got, want.columns) == rows(want, want.columns)


def test_frame_landing_survives_restart(spark, tiny_dir):
    src = tempfile.mkdtemp(prefix="land-src-")
    root = tempfile.mkdtemp(prefix="land-out-")
    order = ["partition", "offset"]
    split_table(tiny_dir, "login_frames", order, 4, src, 0, 2)
    jobs.frame_landing(spark, tiny_dir, root=root, source_dir=src, max_files_per_trigger=1)
    split_table(tiny_dir, "login_frames", order, 4, src, 2, 4)
    landed = jobs.frame_landing(spark, tiny_dir, root=root, source_dir=src, max_files_per_trigger=1)
    decoded = frame_jobs.avro_decode(spark, tiny_dir)
    assert rows(landed, order) == rows(decoded, order)
    quarantined = spark.read.parquet(f"{root}/quarantine").select(*order)
    assert quarantined.count() + landed.count() == read_table(spark, tiny_dir, "login_frames").count()


def test_streams_read_tables_stored_as_folders(spark, tiny_dir, tmp_path):
    spark.read.parquet(f"{tiny_dir}/login_events.parquet").repartition(3).write.parquet(str(tmp_path / "login_events.parquet"))
    got = jobs.stream_exact_totals(spark, tiny_dir, source_dir=str(tmp_path))
    assert got.count() == login_jobs.final_totals(spark, tiny_dir).count() > 0


def test_joined_streams_keep_their_pairs_folded(spark, tmp_path):
    hour = 3_600_000
    batches = [[(i, f"u{i % 2}", f"a{i}", 9 * hour + i * 37 % 7_000) for i in range(300)] + [(400, "u0", "x", 9 * hour - 1)],
               [(500, "u0", "b", 9 * hour + 9_000), (501, "v", "c", 12 * hour)],
               [(200_000, "v", "d", 11 * hour + 1), (250, "v", "e", 12 * hour - 5_000), (502, "v", "f", 12 * hour - 5_001)],
               [(503, "u0", "too late", 9 * hour), (504, "v", "g", 11 * hour + 5_001)]]
    src, root = tmp_path / "in", str(tmp_path / "join")
    src.mkdir()
    for i, b in enumerate(batches):
        login_rows(spark, b).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        (file,) = glob.glob(str(tmp_path / f"part{i}" / "*.parquet"))
        shutil.copy(file, src / f"login_events-{i}.parquet")
        # every file arrives after a restart
        pairs = jobs.stream_windowed_join(spark, "", root=root, source_dir=str(src))
    kept = [r for b in batches for r in b if r[2] != "too late"]
    want = [(a[0], b[0], a[1], BASE_MS + a[3], BASE_MS + b[3], a[2], b[2]) for a in kept for b in kept
            if a[1] == b[1] and a[0] < b[0] and abs(a[3] - b[3]) <= 5_000]
    assert sorted(map(tuple, pairs.collect())) == sorted(want)
    assert pairs.columns == ["a_seq", "b_seq", "username", "a_event_ms", "b_event_ms", "a_ipadress", "b_ipadress"]
    # what the sink holds grows with the attempts, not with their pairs
    assert spark.read.parquet(f"{root}/sink").count() < len(kept) < len(want) / 10


def test_compaction_keeps_the_window_table(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="compact-")
    got = jobs.window_table_compaction(spark, tiny_dir, root=root)
    want = jobs.stream_window_table(spark, tiny_dir)
    assert rows(got, want.columns) == rows(want, want.columns)
    job = jobs._frames_job(root)
    job.compact(spark)  # nothing new: no second snapshot
    assert len(os.listdir(f"{root}/snapshots")) == 3
    assert not any("/windows/" in f for f in job.window_table(spark).inputFiles())


@pytest.mark.parametrize("parts", [1, 4])
def test_lookup_service_answers_as_of_the_request(spark, tiny_dir, tmp_path, parts):
    src, root = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(src)
    split_table(tiny_dir, "login_frames", ["broker_time", "partition", "offset"], parts, src, 0, parts)
    split_table(tiny_dir, "lookup_requests", ["requested_at"], parts, src, 0, parts)
    got = jobs.stream_lookup_service(spark, tiny_dir, root=root, source_dir=src, max_files_per_trigger=1)
    want = frame_jobs.lookup_answers_at_request(spark, tiny_dir)
    assert rows(got, want.columns) == rows(want, want.columns)
    again = jobs.stream_lookup_service(spark, tiny_dir, root=root, source_dir=src)  # nothing new
    assert rows(again, got.columns) == rows(got, got.columns)
    table = jobs.running_table(spark, root)
    assert rows(table, table.columns) == rows(jobs.stream_window_table(spark, tiny_dir), table.columns)


def test_lookups_between_micro_batches_of_a_running_job(spark, tiny_dir, tmp_path):
    src, root = tmp_path / "in", str(tmp_path / "out")
    src.mkdir()

    def land(name, df):
        df.coalesce(1).write.parquet(str(tmp_path / name))
        (file,) = glob.glob(str(tmp_path / name / "*.parquet"))
        shutil.copy(file, src / f"{name}.part")
        os.rename(src / f"{name}.part", src / f"{name}.parquet")

    def frames(first, attempts):
        logins_ = login_rows(spark, [(i, user, address, i * 100) for i, (user, address) in enumerate(attempts, first)])
        return (records.login_frames(logins_, ["seq"]).select(
            F.lit(0).alias("partition"), F.col("seq").alias("offset"), F.timestamp_seconds("seq").alias("broker_time"), "key", "value"))

    def looked_up(total):
        until = time.monotonic() + 120
        while time.monotonic() < until:
            found = {r["username"]: r["failattemptCount"] for r in jobs.running_table(spark, root).collect()}
            if found == total:
                return True
            time.sleep(0.5)
        return False

    land("login_frames-0", frames(1, [("mike", "m1"), ("andrew", "a1"), ("mike", "m2"), ("andrew", "a2")]))
    land("lookup_requests-0", spark.read.parquet(f"{tiny_dir}/lookup_requests.parquet").limit(0))
    query = jobs.start_lookup_service(spark, tiny_dir, root, source_dir=str(src), every="1 second")
    try:
        assert looked_up({"mike": 2, "andrew": 2}) and query.isActive
        land("login_frames-1", frames(5, [("mike", "m3"), ("andrew", "a3"), ("mike", "m4"), ("andrew", "a4"), ("andrew", "a5")]))
        assert looked_up({"mike": 4, "andrew": 5}) and query.isActive
    finally:
        query.stop()
