"""Results do not depend on how many partitions the shuffles use."""

from signinwin.plans import logins


def test_window_table_is_independent_of_shuffle_partitions(spark, tiny_dir):
    cols = ["username", "window_start_ms", "failattemptCount", "ipAddress", "timestamp", "is_final"]
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    old_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        for parts, aqe in (("1", "false"), ("7", "false"), ("23", "true")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.enabled", aqe)
            table, _ = logins.window_table_with_clocks(spark, tiny_dir)
            results.append(sorted(tuple(r[c] for c in cols) for r in table.select(*cols).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.enabled", old_aqe)
    assert results[0] == results[1] == results[2]
    assert len(results[0]) > 0
