"""Small builders for test inputs."""

from __future__ import annotations

BASE = "2021-03-17T09:02:00.000Z"
BASE_MS = 1615971720000


def iso(offset_ms: int) -> str:
    """ISO text of BASE + offset (ms), always with three fraction digits."""
    import datetime as dt
    t = dt.datetime(2021, 3, 17, 9, 2, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=offset_ms)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


def login_rows(spark, rows, clock: int = 0):
    """rows: (seq, username, ipadress, offset_ms[, weight]) -> login_events-shaped DataFrame."""
    data = [(r[0], clock, r[1], r[2], r[4] if len(r) > 4 else 1, iso(r[3])) for r in rows]
    return spark.createDataFrame(
        data, "seq BIGINT, stream_partition INT, username STRING, ipadress STRING, loginattempt INT, timestamp STRING")


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}
