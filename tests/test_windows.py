import re

from pyspark.sql import functions as F

from signinwin.operators import grace, windows, window_table as wt
from signinwin.sources import logins

from .helpers import BASE_MS, as_set, login_rows

COLS = ["username", "window_start_ms", "failattemptCount", "ipAddress"]


def table_of(df):
    t, clocks = wt.build_window_table(logins.valid_logins(df), ["seq"], "stream_partition")
    return t, clocks


def rel(ms):
    return ms - BASE_MS


def test_later_event_closes_other_users_window(spark):
    rows = [(1, "jean", "192.13.12.15", 0), (2, "jean", "192.13.12.15", 500), (3, "jean", "192.13.12.15", 1000),
            (4, "thomas", "192.13.14.15", 0), (5, "thomas", "192.13.14.15", 1000), (6, "jean", "", 15500)]
    table, _ = table_of(login_rows(spark, rows))
    final = {(r.username, r.failattemptCount, r.ipAddress, r.timestamp) for r in table.where("is_final").collect()}
    assert final == {("jean", 3, "192.13.12.15", "2021-03-17T09:02:01.000Z"),
                     ("thomas", 2, "192.13.14.15", "2021-03-17T09:02:01.000Z")}
    open_ = as_set(table.where(~F.col("is_final")), ["username", "window_start_ms", "failattemptCount"])
    assert open_ == {("jean", BASE_MS + 10000, 1)}


def test_grace_boundary_and_last_arrival(spark):
    rows = [(1, "u", "a", 1000), (2, "v", "x", 10004), (3, "u", "b", 500), (4, "v", "y", 10005),
            (5, "u", "c", 2000), (6, "v", "z", 20005)]
    df = login_rows(spark, rows)
    table, _ = table_of(df)
    final = {(r.username, rel(r.window_start_ms), r.failattemptCount, r.ipAddress)
             for r in table.where("is_final").collect()}
    assert final == {("u", 0, 2, "b"), ("v", 10000, 2, "y")}
    judged = grace.judge_arrivals(logins.valid_logins(df), ["seq"], "stream_partition")
    late = grace.late_rows(judged.rows).collect()
    assert [(r.seq, r.overdue_ms) for r in late] == [(5, 0)]


def test_clocks_are_per_partition(spark):
    a = login_rows(spark, [(1, "u", "a", 0), (3, "u", "b", 500)], clock=0)
    b = login_rows(spark, [(2, "w", "x", 30000)], clock=1)
    table, clocks = table_of(a.unionByName(b))
    assert {(r.username, r.failattemptCount, r.is_final) for r in table.collect()} == {("u", 2, False), ("w", 1, False)}


def test_hopping_and_session_examples(spark):
    # 1615971720000 is divisible by 4000, so offsets are window positions
    hop = login_rows(spark, [(i + 1, "u", "a", o) for i, o in enumerate([0, 999, 1000, 4000, 5000])])
    got = {(rel(r.window_start_ms), r.failattemptCount) for r in windows.hopping_totals(logins.valid_logins(hop)).collect()}
    assert got == {(-4000, 2), (0, 4), (4000, 2)}
    ses = login_rows(spark, [(1, "u", "a", 0), (2, "u", "b", 5000), (3, "u", "c", 10001)])
    got = {(rel(r.session_start_ms), rel(r.session_end_ms), r.failattemptCount, r.ipAddress)
           for r in windows.session_totals(logins.valid_logins(ses)).collect()}
    assert got == {(0, 5000, 2, "b"), (10001, 10001, 1, "c")}


def test_sessions_across_chunks_match_plain_sessionization(spark):
    offsets = [0, 4000, 8000, 12000, 59000, 61000, 64999, 70001, 119999, 124999, 190000, 190000, 195000]
    df = login_rows(spark, [(i + 1, "admin", "a", o) for i, o in enumerate(offsets)])
    got = {(rel(r.session_start_ms), rel(r.session_end_ms), r.n_rows)
           for r in windows.session_totals(logins.valid_logins(df), chunk_ms=10_000).collect()}
    expect, cur = set(), None
    for o in sorted(offsets):
        if cur and o - cur[1] <= 5000:
            cur = (cur[0], o, cur[2] + 1)
        else:
            if cur:
                expect.add(cur)
            cur = (o, o, 1)
    expect.add(cur)
    assert got == expect


def test_sliding_windows_brute_force(spark):
    offsets = [0, 1, 5000, 5001, 9000, 30000, 30000, 64000, 65000]
    df = login_rows(spark, [(i + 1, "u", f"ip{i}", o) for i, o in enumerate(offsets)])
    got = {(rel(r.window_start_ms), rel(r.window_end_ms), r.n_rows, r.ipAddress)
           for r in windows.sliding_totals(logins.valid_logins(df), chunk_ms=20_000).collect()}
    bounds = {(t - 5000, t) for t in offsets}
    bounds |= {(t + 1, t + 5001) for t in offsets if any(t + 1 <= o <= t + 5001 for o in offsets)}
    expect = set()
    for s, e in bounds:
        inside = [(i, o) for i, o in enumerate(offsets) if s <= o <= e]
        expect.add((s, e, len(inside), f"ip{max(inside)[0]}"))
    assert got == expect


def test_merging_a_batch_again_changes_nothing(spark):
    early = [(1, "ann", "a1", 0), (2, "bob", "b1", 500)]
    late = [(3, "ann", "a2", 900, 3), (4, "eve", "e1", 11_000), (5, "bob", "b2", 700)]  # bob's window has closed
    valid = logins.valid_logins(login_rows(spark, early + late))
    table, clocks = wt.build_window_table(valid.where("seq <= 2"), ["seq"], "stream_partition")
    once = wt.merge_batch(table, clocks.withColumn("applied_seq", F.lit(2).cast("long")), valid)
    twice = wt.merge_batch(once[0].drop("is_final"), once[1], valid)
    cols = ["username", "failattemptCount", "ipAddress", "is_final"]
    want = {("ann", 4, "a2", True), ("bob", 1, "b1", True), ("eve", 1, "e1", False)}
    assert as_set(once[0], cols) == as_set(twice[0], cols) == want


def test_sliding_windows_add_up_running_totals_only(spark):
    df = login_rows(spark, [(i + 1, "busy", f"ip{i}", i * 7 % 20_011, i % 3) for i in range(3_000)])
    got = windows.sliding_totals(logins.valid_logins(df))
    rows = [(i * 7 % 20_011, i) for i in range(3_000)]
    for r in got.where("window_start_ms % 97 = 0").collect():
        inside = [i for o, i in rows if rel(r.window_start_ms) <= o <= rel(r.window_end_ms)]
        assert (r.failattemptCount, r.n_rows, r.ipAddress) == (sum(i % 3 for i in inside), len(inside), f"ip{max(inside)}")
    frames = re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", got._jdf.queryExecution().optimizedPlan().toString())
    assert set(frames) == {"unboundedpreceding$()", "-1"}  # -1 is the row before


def test_sessions_read_their_rows_once(spark):
    df = login_rows(spark, [(1, "u", "a", 0), (2, "u", "b", 5000)])
    plan = windows.session_totals(logins.valid_logins(df))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") == 1


def test_hopping_rows_are_dealt_out_before_they_are_sorted(spark):
    df = login_rows(spark, [(1, "u", "a", 0), (2, "u", "b", 5000)])
    plan = windows.hopping_totals(logins.valid_logins(df))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("partial_sum") < plan.index("Exchange")
