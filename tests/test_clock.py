"""Stream time by record steps equals a plain running max, however the rows are parted."""

import random

from pyspark.sql import functions as F

from signinwin.operators.clock import with_stream_time
from signinwin.operators.closing import accept_arrivals
from signinwin.operators.window_table import running_totals


def brute_force(rows, seed):
    out = {}
    for clock in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == clock), key=lambda r: r[0])
        for r in mine:
            # every row whose seq is not above this one's, ties included
            out[(r[0], r[3])] = max([x[2] for x in mine if x[0] <= r[0]] + [seed.get(clock, -1)])
    return out


def test_record_steps_match_running_max(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        seq = rnd.randrange(0, 400) * 1000 + rnd.choice([0, 0, 7])  # gaps and some tied seq values
        rows.append((seq, rnd.randrange(0, 3), rnd.randrange(0, 50_000), i))
    df = spark.createDataFrame(rows, "seq BIGINT, clock INT, event_ms BIGINT, id INT")
    seed_map = {0: 30_000, 2: 60_000}
    seed = spark.createDataFrame(list(seed_map.items()), "clock INT, stream_ms BIGINT")
    for s, sm in ((None, {}), (seed, seed_map)):
        want = brute_force(rows, sm)
        for target in (7, 10_000_000):  # many tiny parts, then few
            got = with_stream_time(df, ["seq"], "clock", seed=s, target_rows_per_part=target)
            res = {(r["seq"], r["id"]): r["stream_ms"] for r in got.rows.collect()}
            assert res == want
            some = with_stream_time(df.where("id % 9 = 0"), ["seq"], "clock", seed=s, arrivals=df, target_rows_per_part=target)
            assert {(r["seq"], r["id"]): r["stream_ms"] for r in some.rows.collect()} == {k: v for k, v in want.items() if k[1] % 9 == 0}
            clocks = {r["clock"]: r["stream_ms"] for r in got.clocks.collect()}
            for c in {r[1] for r in rows}:
                assert clocks[c] == max([r[2] for r in rows if r[1] == c] + [sm.get(c, -1)])


def test_empty_input_keeps_the_seed(spark):
    df = spark.createDataFrame([], "seq BIGINT, clock INT, event_ms BIGINT")
    seed = spark.createDataFrame([(1, 5)], "clock INT, stream_ms BIGINT")
    got = with_stream_time(df, ["seq"], "clock", seed=seed)
    assert got.rows.count() == 0
    assert [tuple(r) for r in got.clocks.select("clock", F.col("stream_ms")).collect()] == [(1, 5)]


def test_closing_arrivals_accept_what_the_running_maximum_accepts(spark):
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), max(0, i * 40 + rng.randrange(-40_000, 4_000))) for i in range(3_000)]
    df = spark.createDataFrame(rows, "seq BIGINT, clock INT, event_ms BIGINT")
    seed = spark.createDataFrame([(1, 60_000), (7, 5)], "clock INT, stream_ms BIGINT")
    for carried in (None, seed):
        reached = {1: 60_000} if carried is not None else {}
        want = {}
        for seq, clock, t in rows:
            reached[clock] = max(reached.get(clock, t), t)
            want[seq] = t - t % 10_000 + 10_005 > reached[clock]
        got = accept_arrivals(df, ["seq"], ["clock"], seed=carried)
        assert {r["seq"]: r["accepted"] for r in got.rows.collect()} == want
        assert 0 < sum(want.values()) < len(want)
        clocks = {r["clock"]: r["stream_ms"] for r in got.clocks.collect()}
        assert clocks == reached | ({7: 5} if carried is not None else {})


def test_one_clock_per_row_is_judged(spark):
    rows = spark.range(150_000).selectExpr("id AS seq", "id AS clock", "id * 7 AS event_ms")
    assert accept_arrivals(rows, ["seq"], ["clock"]).rows.where("accepted").count() == 150_000


def test_running_totals_carry_over_stretches(spark):
    rows = spark.range(25).selectExpr("id AS seq", "'u' AS username", "0L AS window_start_ms", "2 AS loginattempt",
                                      "'ip' AS ipadress", "'t' AS timestamp", "true AS accepted")
    got = {r["seq"]: r["failattemptCount"] for r in running_totals(rows, stretch=10).collect()}
    assert got == {i: 2 * (i + 1) for i in range(25)}
