"""Explicit-schema readers for the landed Parquet tables.

Every reader names its schema, so nothing is inferred and Parquet column
pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "login_events": "seq BIGINT, stream_partition INT, username STRING, ipadress STRING, "
                    "loginattempt INT, timestamp STRING",
    "login_frames": "partition INT, offset BIGINT, broker_time TIMESTAMP, key BINARY, value BINARY",
    "login_lines": "file STRING, line_no BIGINT, line STRING",
    "window_changelog": "partition INT, offset BIGINT, username STRING, window_start_ms BIGINT, value STRING",
    "lookup_requests": "request_id BIGINT, requested_at TIMESTAMP, username STRING, "
                       "range_from STRING, range_to STRING",
    "schema_registry": "schema_id INT, subject STRING, version INT, schema STRING",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a file stream: new files ``{name}*.parquet``, and new files in folders of such names, are new input."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")
