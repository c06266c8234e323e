"""JSON forms of login records.

* Line validation for landed JSON-lines files.  Spark's JSON readers are
  lenient (they accept a second value after the first object and normalise
  ``1.0`` to an integer), so the strict check runs Python's ``json`` module in
  an Arrow-batched pandas UDF: one small helper per line, no other logic.
* Decoding of window-store values (compact JSON objects) with ``VARIANT``.
* Encoding of aggregate rows as JSON values.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUIRED_TEXT_FIELDS = ("username", "ipadress", "timestamp")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

LINE_CHECK_TYPE = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("ipadress", T.StringType()),
    T.StructField("loginattempt", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
])

# Reasons a landed line is rejected, in the order they are checked.
REASONS = ("blank", "not_json", "not_object", "missing_field", "bad_type")


def _integer(digits: str) -> int:
    """``int(digits)``; beyond 64 bits any value that is out of range as well."""
    return int(digits[:20])


def _is_text(value) -> bool:
    """A string that UTF-8 can hold; escapes can spell half of a surrogate pair, which it can't."""
    return isinstance(value, str) and not any("\ud800" <= c <= "\udfff" for c in value)


def _reject_constant(name: str):
    raise ValueError(f"not a JSON literal: {name}")


def classify_line(line: str | None) -> tuple:
    """Return ``(reason, username, ipadress, loginattempt, timestamp)``; reason is None when valid."""
    if line is None:
        return ("blank", None, None, None, None)
    text = line[1:] if line.startswith("\ufeff") else line
    text = text.strip()
    if not text:
        return ("blank", None, None, None, None)
    try:
        obj = json.loads(text, parse_constant=_reject_constant, parse_int=_integer)
    except (ValueError, RecursionError):
        return ("not_json", None, None, None, None)
    if not isinstance(obj, dict):
        return ("not_object", None, None, None, None)
    fields = REQUIRED_TEXT_FIELDS + ("loginattempt",)
    if any(obj.get(k) is None for k in fields):
        return ("missing_field", None, None, None, None)
    att = obj["loginattempt"]
    if (any(not _is_text(obj[k]) for k in REQUIRED_TEXT_FIELDS)
            or isinstance(att, bool) or not isinstance(att, int) or not INT_MIN <= att <= INT_MAX):
        return ("bad_type", None, None, None, None)
    return (None, obj["username"], obj["ipadress"], att, obj["timestamp"])


@F.pandas_udf(LINE_CHECK_TYPE)
def _check_login_line(lines: pd.Series) -> pd.DataFrame:
    rows = [classify_line(x) for x in lines]
    out = pd.DataFrame(rows, columns=[f.name for f in LINE_CHECK_TYPE.fields])
    out["loginattempt"] = out["loginattempt"].astype("Int32")
    return out


# Filters on the result must not be pushed below it, or every line is checked twice.
check_login_line = _check_login_line.asNondeterministic()

# Ship the line checker to Python workers by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_login_value(value: Column) -> dict[str, Column]:
    """Typed columns of a JSON window value; see ``changelog_decode`` for the rules."""
    # The parser ignores what follows a first value. In brackets, a second value is an error or another
    # element; what closes the brackets early doesn't close an object around the value as well.
    v = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    alone = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull()
    is_object = F.coalesce(F.schema_of_variant(F.try_variant_get(v, "$[0]", "variant")).startswith("OBJECT")
                           & F.try_variant_get(v, "$[1]", "variant").isNull() & alone, F.lit(False))
    is_delete = value.isNull()
    is_corrupt = ~is_delete & ~is_object

    def field(name: str, typ: str, kind: str) -> Column:
        """The field's value if it has the right JSON type."""
        path = f"$[0].{name}"
        typed = F.schema_of_variant(F.try_variant_get(v, path, "variant")) == kind
        return F.when(is_object & typed, F.try_variant_get(v, path, typ))

    return {
        "is_delete": is_delete,
        "is_corrupt": is_corrupt,
        "value_username": field("username", "string", "STRING"),
        "ipadress": field("ipadress", "string", "STRING"),
        "loginattempt": F.when(is_object, F.coalesce(field("loginattempt", "bigint", "BIGINT"), F.lit(0).cast("long"))),
        "timestamp": field("timestamp", "string", "STRING"),
    }


def login_value_json(username: Column, ipadress: Column, loginattempt: Column, timestamp: Column) -> Column:
    """Compact JSON text of an aggregate Login (count as a JSON integer)."""
    return F.to_json(F.struct(
        username.alias("username"), ipadress.alias("ipadress"),
        loginattempt.cast("long").alias("loginattempt"), timestamp.alias("timestamp")))
