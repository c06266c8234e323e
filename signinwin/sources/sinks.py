"""Writing job outputs: tables, quarantines, side outputs, text and JSON files.

Writers overwrite their own target folder so that a retried job leaves the
same result, then hand back the written data read as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def window_date(start_ms: str | Column = "window_start_ms") -> Column:
    """UTC calendar date of a window start, independent of the session time zone."""
    days = F.floor((F.col(start_ms) if isinstance(start_ms, str) else start_ms) / F.lit(DAY_MS)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    r = spark.read
    if schema:
        r = r.schema(schema)
    return r.parquet(path)


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    df.select(column).write.mode("overwrite").text(path)


def write_json_records(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern``, on whatever file system holds it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().toString() for f in files.globStatus(path) or []]
