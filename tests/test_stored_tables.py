"""Merges into a stored window table, the hourly history, and answers and accounts in bounded parts."""

import glob
import json
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from signinwin.functions.networks import network
from signinwin.operators import linked
from signinwin.plans import audits, logins
from signinwin.sources.logins import valid_logins

DAY = 86_400_000
COLS = ["username", "window_start_ms", "failattemptCount", "ipAddress", "is_final"]


def files(root):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/merges/*/windows/*/*.parquet")}


def test_history_adds_up_final_totals(spark, tiny_dir, tmp_path):
    hours = defaultdict(list)
    for r in logins.final_totals(spark, tiny_dir).collect():
        hours[r["username"], r["window_start_ms"] // 3_600_000 * 3_600_000].append((r["failattemptCount"], -r["window_start_ms"]))
    want = {(*k, sum(n for n, _ in v), len(v), max(v)[0], -max(v)[1]) for k, v in hours.items()}
    for runs in (1, 4):
        got = logins.hourly_user_history(spark, tiny_dir, root=str(tmp_path / str(runs)), runs=runs)
        assert {tuple(r) for r in got.collect()} == want
    again = logins.hourly_user_history(spark, tiny_dir, root=str(tmp_path / "4"), runs=2)
    assert {tuple(r) for r in again.collect()} == want
    assert logins.hourly_user_history(spark, tiny_dir).columns == [
        "username", "hour_start_ms", "failattemptCount", "windows", "peak_count", "peak_start_ms"]


def test_linked_accounts_equal_plain_search(spark):
    rng = random.Random(11)
    rows = [(f"u{rng.randrange(120)}", f"a{rng.randrange(150)}") for _ in range(170)]
    rows += [(f"chain{i}", f"link{i + j}") for i in range(40) for j in (0, 1)]  # long chains need many passes
    rows += [("U1", None), ("none", None), ("Ü", ""), ("z", ""), ("dup", "d"), ("dup", "d")]
    users, where = defaultdict(set), defaultdict(set)
    for user, address in rows:
        users[user] |= {address} - {None}
        if address is not None:
            where[address].add(user)
    want = set()
    for user, addresses in users.items():
        group, todo = {user}, [user]
        while todo:
            new = {v for a in users[todo.pop()] for v in where[a]} - group
            group |= new
            todo += new
        want.add((user, min(group, key=str.encode), len(group), len(addresses), sum(len(where[a]) > 1 for a in addresses)))
    table = spark.createDataFrame(rows, "username STRING, ipAddress STRING")
    assert {tuple(r) for r in linked.linked_accounts(table).collect()} == want
    assert linked.linked_accounts(table.limit(0)).count() == 0


def test_networks_of_addresses(spark, tiny_dir):
    # Made-up spellings.
    cases = {"203.0.113.66": "203.0.113.0/24", " 203.0.113.66:4431 , 10.0.0.1": "203.0.113.0/24", "[2001:db8:bad::1]:443": "2001:db8:bad::/48",
             "[2001:DB8:BAD::1]": "2001:db8:bad::/48", "2001:db8:0:1::5": "2001:db8::/48", "::ffff:203.0.113.9": "203.0.113.0/24",
             "[::ffff:cb00:7109]:80": "203.0.113.0/24", "203.0.113.066": "unknown", "203.0.113.66:123456": "unknown", "": "unknown",
             "host:80": "unknown", "fe80::1%eth0": "unknown", "1.2.3": "unknown", ",1.2.3.4": "unknown", "0:0:1::": "0:0:1::/48"}
    assert {c: network(c) for c in cases} == cases
    totals = audits.network_fail_totals(spark, tiny_dir)
    assert totals.agg(F.sum("failattemptCount")).first() == logins.window_table(spark, tiny_dir).agg(F.sum("failattemptCount")).first()
    assert totals.groupBy("network").count().where("count > 1").isEmpty()


def test_hourly_history_parses_timestamps_once(spark, tiny_dir, monkeypatch):
    read = []
    monkeypatch.setattr(logins.WindowStore, "merge", lambda self, valid: read.extend(valid.inputFiles()))
    logins.hourly_user_history(spark, tiny_dir)
    assert read and not any("login_events" in path for path in read)
