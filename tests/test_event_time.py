import pytest

from signinwin.functions.timeparse import instant_to_ms, with_instant

CASES = [
    ("2021-03-17T09:02:00.000Z", 1615971720000, None),
    ("2021-03-17T09:02:00Z", 1615971720000, None),
    ("2021-03-17T09:02:00.123999999Z", 1615971720123, None),
    ("2021-03-17T09:02:00.5Z", 1615971720500, None),
    ("2021-03-17T09:02:00.12Z", 1615971720120, None),
    ("2021-03-17T09:02:00", None, "bad_format"),
    ("2021-03-17 09:02:00", None, "bad_format"),
    ("2021-03-17", None, "bad_format"),
    ("2021-03-17T10:02:00+01:00", None, "bad_format"),
    (" 2021-03-17T09:02:00.000Z", None, "bad_format"),
    ("2021-03-17T09:02:00.000Z\n", None, "bad_format"),
    ("1615971720000", None, "bad_format"),
    ("", None, "bad_format"),
    ("N/A", None, "bad_format"),
    ("2021-03-17T09:02:00.0000000000Z", None, "bad_format"),
    ("2026-11-0#T08:30:00Z", None, "bad_format"),
    ("2021-02-30T09:02:00Z", None, "bad_date"),
    ("2021-13-02T09:02:00Z", None, "bad_date"),
    ("2021-03-17T24:00:00Z", None, "bad_date"),
    ("2020-02-29T00:00:00Z", 1582934400000, None),
    ("2100-02-29T00:00:00Z", None, "bad_date"),
    ("1969-12-31T23:59:59.000Z", None, "before_1970"),
    ("1970-01-01T00:00:00.000Z", 0, None),
    ("２021-03-17T09:02:00Z", None, "bad_format"),  # made-up text with a full-width digit
]


def test_event_time_rules(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES], "timestamp STRING")
    got = {r["timestamp"]: (r["event_ms"], r["ts_reason"]) for r in with_instant(df, "timestamp").collect()}
    for text, ms, reason in CASES:
        assert got[text] == (ms, reason), text


def test_session_time_zone_does_not_matter(spark):
    df = spark.createDataFrame([("2021-03-17T09:02:00.000Z",)], "timestamp STRING")
    for tz in ("UTC", "Asia/Kolkata", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        assert with_instant(df, "timestamp").first()["event_ms"] == 1615971720000
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_parameter_parsing():
    assert instant_to_ms("2021-03-17T09:02:00.000Z") == 1615971720000
    assert instant_to_ms("2026-11-02T08:30:00Z") == 1793608200000
    for bad in ("2021-03-17T09:02:00", "2021-02-30T00:00:00Z", "now", None):
        with pytest.raises(ValueError):
            instant_to_ms(bad)
