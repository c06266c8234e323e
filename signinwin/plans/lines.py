"""Jobs over landed JSON-lines files (``login_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import records
from ..session import run_dir
from ..sources import lines, sinks
from ..sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_lines")


def jsonl_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed login rows of valid lines; invalid lines are written to a quarantine table."""
    src = _lines(spark, data_dir)
    sinks.write_parquet(lines.rejected_lines(src), run_dir(spark, "jsonl_ingest_rejects"))
    return lines.valid_lines(src)


def jsonl_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that fail the login schema, with the first reason, in a quarantine table."""
    return sinks.write_parquet(lines.rejected_lines(_lines(spark, data_dir)), run_dir(spark, "jsonl_rejects"))


def login_file_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid lines as framed Avro records (no key); quarantine the rest."""
    src = _lines(spark, data_dir)
    base = run_dir(spark, "login_file_publish")
    sinks.write_parquet(lines.rejected_lines(src), f"{base}/rejects")
    return sinks.write_parquet(records.login_frames(lines.valid_lines(src), ["file", "line_no"]), f"{base}/topic")
