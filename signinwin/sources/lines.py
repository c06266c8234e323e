"""Landed JSON-lines login files.

Lines equal in (file, line_no) are one line: a file landed twice, or the
same line read twice, is kept once.  Each distinct line is either a typed
login row or a quarantined line with the first reason it fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsonrec import check_login_line


def distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.dropDuplicates(["file", "line_no"])


def checked_lines(lines: DataFrame) -> DataFrame:
    return distinct_lines(lines).withColumn("_chk", check_login_line(F.col("line")))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Typed login rows of the lines that satisfy the login schema."""
    return (checked_lines(lines).where(F.col("_chk.reason").isNull())
            .select("file", "line_no", "_chk.username", "_chk.ipadress", "_chk.loginattempt", "_chk.timestamp"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that fail the login schema, with the original text and the reason."""
    return (checked_lines(lines).where(F.col("_chk.reason").isNotNull())
            .select("file", "line_no", "line", F.col("_chk.reason").alias("reason")))
