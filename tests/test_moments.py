"""Window totals at a moment, against a plain replay of the topic."""

import json
import os
import tempfile
from collections import defaultdict
from datetime import datetime

import pytest

from signinwin.functions.timeparse import instant_to_ms
from signinwin.plans import frames
from signinwin.sources.logins import valid_logins
from signinwin.sources.tables import read_table
from signinwin.streaming import jobs

from .test_streaming import split_table


@pytest.fixture(scope="module")
def accepted(spark, tiny_dir):
    """The topic's accepted rows in arrival order, judged one by one."""
    clock, out = 0, []
    rows = valid_logins(frames.avro_decode(spark, tiny_dir)).collect()
    for r in sorted(rows, key=lambda r: (r.broker_time, r.partition, r.offset)):
        clock = max(clock, r.event_ms)
        start = r.event_ms - r.event_ms % 10_000
        if start + 10_005 > clock:
            out.append((r, start))
    return out


def test_requests_see_windows_as_they_stood(spark, tiny_dir, accepted, tmp_path):
    requests = read_table(spark, tiny_dir, "lookup_requests").collect()
    # Requests at the moment of an attempt meet windows that are still filling.
    busy = [(10_000 + i, r.broker_time, None if i % 5 else r.username, "2026-11-02T08:00:00Z", "2026-11-02T10:00:00Z")
            for i, (r, _) in enumerate(accepted[::25])]
    schema = "request_id BIGINT, requested_at TIMESTAMP, username STRING, range_from STRING, range_to STRING"
    asked = [tuple(r) for r in requests] + busy
    spark.createDataFrame(asked, schema).coalesce(1).write.parquet(str(tmp_path / "lookup_requests.parquet"))
    for name in ("login_frames", "schema_registry"):
        os.symlink(f"{tiny_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    want = {}
    for request_id, at, user, lo, hi in asked:
        try:
            lo, hi = instant_to_ms(lo), instant_to_ms(hi)
        except (TypeError, ValueError):
            continue
        for r, start in accepted:
            if r.broker_time <= at and lo <= start <= hi and user in (None, r.username):
                total = want.get((request_id, r.username, start), (0, None))[0]
                want[request_id, r.username, start] = (total + r.loginattempt, r.ipadress)
    got = frames.lookup_answers_at_request(spark, str(tmp_path)).collect()
    assert len(got) == len(want)
    assert {(r.request_id, r.username, r.window_start_ms): (r.failattemptCount, r.ipAddress) for r in got} == want


@pytest.mark.parametrize("threshold", [2, 5])
def test_each_burst_alerts_once(spark, tiny_dir, accepted, threshold):
    totals, want = defaultdict(int), {}
    for r, start in accepted:
        totals[r.username, start] += r.loginattempt
        if totals[r.username, start] >= threshold:
            want.setdefault((r.username, start), (r.partition, r.offset, r.broker_time, totals[r.username, start], r.ipadress))
    src, root = tempfile.mkdtemp(prefix="burst-src-"), tempfile.mkdtemp(prefix="burst-out-")
    order = ["broker_time", "partition", "offset"]
    for first, last in ((0, 2), (2, 4)):  # a restart between the halves
        split_table(tiny_dir, "login_frames", order, 4, src, first, last)
        got = jobs.stream_burst_alerts(spark, tiny_dir, root=root, source_dir=src, max_files_per_trigger=1,
                                       threshold=threshold).collect()
    assert want and len(got) == len(want)
    assert {(r.username, r.window_start_ms): tuple(r)[2:] for r in got} == want
