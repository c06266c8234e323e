"""ISO-8601 event-time parsing.

A timestamp is valid when the whole text is ``YYYY-MM-DDTHH:MM:SS``, an
optional fraction of 1 to 9 digits, then ``Z``; it must name a real UTC
calendar instant that is not before 1970.  The instant is truncated to whole
milliseconds.

The shape test maps every ASCII digit to ``#`` (and a ``#`` to a letter) with ``translate`` and compares
the result with the ten allowed shapes; a strict ``try_to_timestamp`` with an
explicit zone then rejects impossible dates and times.  No regular
expressions run per row and the session time zone plays no part.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON_BAD_FORMAT = "bad_format"
REASON_BAD_DATE = "bad_date"
REASON_BEFORE_1970 = "before_1970"

# Allowed shapes after digits become '#': no fraction, or a fraction of 1 to 9 digits.
VALID_SHAPES = ["####-##-##T##:##:##Z"] + ["####-##-##T##:##:##." + "#" * k + "Z" for k in range(1, 10)]

# Once the shape is checked, one strict parse validates the calendar fields; the
# zone designator in the pattern makes the result an absolute instant.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def shape_ok(text: Column) -> Column:
    return F.coalesce(F.translate(text, "0123456789#", "##########x").isin(*VALID_SHAPES), F.lit(False))


def instant_ms(text: Column) -> Column:
    """Epoch ms of a well-shaped, real instant (may be negative); null otherwise.

    Kept to two function calls so that a filter pushed below it stays small.
    """
    return F.when(shape_ok(text), F.unix_millis(F.try_to_timestamp(text, F.lit(ISO_PATTERN))))


def with_instant(df: DataFrame, text_col: str, ms_col: str = "event_ms",
                 reason_col: str = "ts_reason") -> DataFrame:
    """Add ``ms_col`` (epoch ms, null when invalid) and ``reason_col`` (null when valid)."""
    text = F.col(text_col)
    df = df.withColumns({"_ts_shape": shape_ok(text), "_ts_ms": instant_ms(text)})
    reason = (F.when(~F.col("_ts_shape"), F.lit(REASON_BAD_FORMAT))
              .when(F.col("_ts_ms").isNull(), F.lit(REASON_BAD_DATE))
              .when(F.col("_ts_ms") < 0, F.lit(REASON_BEFORE_1970)))
    return (df.withColumn(reason_col, reason)
              .withColumn(ms_col, F.when(F.col("_ts_ms") >= 0, F.col("_ts_ms")))
              .drop("_ts_shape", "_ts_ms"))


_PY_ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?Z", re.ASCII)


def instant_to_ms(text: str) -> int:
    """Parse a parameter such as a lookup bound with the same rules; raise on invalid text."""
    m = _PY_ISO.fullmatch(text) if isinstance(text, str) else None
    if m is None:
        raise ValueError(f"not an ISO-8601 UTC instant: {text!r}")
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    try:
        base = _dt.datetime(y, mo, d, h, mi, s, tzinfo=_dt.timezone.utc)
    except ValueError as exc:
        raise ValueError(f"not a real instant: {text!r}") from exc
    ms = int((m.group(7) or "0")[:3].ljust(3, "0"))
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (base - epoch) // _dt.timedelta(seconds=1) * 1000 + ms
