"""Round trips and brute-force checks for jobs whose result SQL cannot state."""

import json

from pyspark.sql import functions as F

from signinwin.plans import frames, lines, logins
from signinwin.sources.tables import read_table
from signinwin.streaming import jobs


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def registry(spark, d):
    return read_table(spark, d, "schema_registry")


def as_frames(df, key):
    return df.select(F.lit(0).alias("partition"), F.col(key).alias("offset"),
                     F.lit(None).cast("timestamp").alias("broker_time"), "key", "value")


def test_lines_and_frames_are_covered_once(spark, tiny_dir):
    src = read_table(spark, tiny_dir, "login_lines").select("file", "line_no").distinct()
    ok, bad = lines.jsonl_ingest(spark, tiny_dir), lines.jsonl_rejects(spark, tiny_dir)
    assert ok.count() + bad.count() == src.count()
    assert ok.join(bad, ["file", "line_no"]).count() == 0
    f = read_table(spark, tiny_dir, "login_frames")
    assert frames.avro_decode(spark, tiny_dir).count() + frames.frame_rejects(spark, tiny_dir).count() == f.count()
    rekeyed = frames.rekey_by_username(spark, tiny_dir)
    assert rekeyed.where(F.decode("key", "UTF-8").isNull()).count() == 0
    dec = frames.avro_decode(spark, tiny_dir)
    joined = rekeyed.join(dec, ["partition", "offset"])
    assert joined.where(F.col("key") != F.encode("username", "UTF-8")).count() == 0


def test_output_records_parse_to_final_totals(spark, tiny_dir):
    recs = logins.output_records(spark, tiny_dir).collect()
    final = {(r.username, r.window_start_ms): r for r in logins.final_totals(spark, tiny_dir).collect()}
    assert len(recs) == len(final)
    for r in recs:
        v, f = json.loads(r["value"]), final[(r["key"], r["window_start_ms"])]
        assert v == {"username": f.username, "ipadress": f.ipAddress, "loginattempt": f.failattemptCount,
                     "timestamp": f.timestamp}


def test_as_of_at_the_end_is_the_table(spark, tiny_dir):
    last = read_table(spark, tiny_dir, "login_events").agg(F.max("seq")).first()[0]
    cols = ["username", "window_start_ms", "failattemptCount", "ipAddress", "timestamp", "is_final"]
    assert rows(logins.window_table_as_of(spark, tiny_dir, cutoff=last), cols) == \
        rows(logins.window_table(spark, tiny_dir), cols)


def test_landing_and_stream_join_match_batch(spark, tiny_dir):
    landed = jobs.frame_landing(spark, tiny_dir)
    dec = frames.avro_decode(spark, tiny_dir)
    assert landed.count() == dec.count() == landed.select("partition", "offset").distinct().count()
    times = logins.event_time_parse(spark, tiny_dir)
    assert landed.where(F.col("event_ms").isNotNull()).count() <= dec.count()
    assert times.count() > 0
    pairs = jobs.stream_windowed_join(spark, tiny_dir)
    batch = logins.windowed_self_join(spark, tiny_dir)
    assert rows(pairs, ["a_seq", "b_seq"]) == rows(batch, ["a_seq", "b_seq"])
