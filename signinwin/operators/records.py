"""Record encodings of logins and window values.

* Output-topic records: the bare username as key, the aggregate login as
  compact JSON text; window bounds stay as columns.
* Window-store values: the same JSON as UTF-8 bytes.
* Input-topic frames: registry-framed Avro with no key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import LOGIN_SCHEMA_ID
from ..functions.avro import encode_login_frame
from ..functions.jsonrec import login_value_json


def output_records(final: DataFrame) -> DataFrame:
    value = login_value_json(F.col("username"), F.col("ipAddress"), F.col("failattemptCount"), F.col("timestamp"))
    return final.select(F.col("username").alias("key"), value.alias("value"), "window_start_ms", "window_end_ms")


def window_values(table: DataFrame) -> DataFrame:
    value = login_value_json(F.col("username"), F.col("ipAddress"), F.col("failattemptCount"), F.col("timestamp"))
    return table.select("username", "window_start_ms", F.encode(value, "UTF-8").alias("value"))


def login_frames(rows: DataFrame, key_cols: list[str], schema_id: int = LOGIN_SCHEMA_ID) -> DataFrame:
    """Framed Avro values without a key, one per login row."""
    value = encode_login_frame(F.col("username"), F.col("ipadress"), F.col("loginattempt"), F.col("timestamp"),
                               schema_id)
    return rows.select(*key_cols, F.lit(None).cast("binary").alias("key"), value.alias("value"))
