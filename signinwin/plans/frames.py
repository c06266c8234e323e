"""Jobs over the raw input topic (``login_frames`` + ``schema_registry``).

Arrival order on the topic is (broker_time, partition, offset) and the
backfill runs on one stream clock, as the standing job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lookups, records, window_table as wt
from ..operators.closing import accept_arrivals
from ..session import run_dir
from ..sources import frames, logins, sinks
from ..sources.tables import read_table

ARRIVAL = ["broker_time", "partition", "offset"]


def _frames(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "login_frames"), read_table(spark, data_dir, "schema_registry")


def avro_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login rows of every decodable frame."""
    return frames.decoded_frames(*_frames(spark, data_dir))


def frame_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames that do not decode, with the reason, written to a quarantine table."""
    return sinks.write_parquet(frames.frame_rejects(*_frames(spark, data_dir)), run_dir(spark, "frame_rejects"))


def rekey_by_username(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable frames re-keyed by their username."""
    return frames.rekey_by_username(*_frames(spark, data_dir))


def decoded_valid(decoded: DataFrame) -> DataFrame:
    """Decoded frames with a valid event time, on one clock (``_clock`` = 0)."""
    return logins.valid_logins(decoded).withColumn("_clock", F.lit(0))


def final_totals_from_decoded(decoded: DataFrame) -> DataFrame:
    table, _ = wt.build_window_table(decoded_valid(decoded), ARRIVAL, "_clock")
    return table.where("is_final").select(*wt.TABLE_COLUMNS)


def frame_final_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: the closed windows the standing job emits for the archived topic.

    The typed rows are written first, since they are read twice and decoded only once.
    """
    decoded = sinks.write_parquet(frames.decoded_frames(*_frames(spark, data_dir)),
                                  run_dir(spark, "frame_final_totals"))
    return final_totals_from_decoded(decoded)


def lookup_answers_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request answered from the standing job's window table as it stood when the request came in.

    Frames and timestamps that can't be read, and requests that can't be answered, are
    written to quarantine tables with the reason.
    """
    base = run_dir(spark, "lookup_answers_at_request")
    requests = read_table(spark, data_dir, "lookup_requests")
    lookups.request_rejects(requests).write.parquet(f"{base}/quarantine/requests")
    read = sinks.write_parquet(frames.classify_frames(*_frames(spark, data_dir)), f"{base}/frames")
    (read.where("reason IS NOT NULL").select("partition", "offset", "reason", "schema_id", "value")
     .write.parquet(f"{base}/quarantine/frames"))
    decoded = read.where("reason IS NULL").select("partition", "offset", "broker_time", *frames.LOGIN_FIELDS)
    logins.timestamp_rejects(decoded, ("partition", "offset")).write.parquet(f"{base}/quarantine/timestamps")
    judged = accept_arrivals(decoded_valid(decoded), ARRIVAL, ["_clock"]).rows
    accepted = sinks.write_parquet(
        judged.where("accepted").select("username", "window_start_ms", *ARRIVAL, "loginattempt", "ipadress"),
        f"{base}/accepted")
    table = sinks.write_parquet(lookups.windows_by_arrival(accepted), f"{base}/windows")
    return lookups.answers_at_request(requests, accepted, table)


def avro_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login rows encoded as framed Avro records, written to a topic folder."""
    rows = read_table(spark, data_dir, "login_events")
    return sinks.write_parquet(records.login_frames(rows, ["seq"]), run_dir(spark, "avro_encode"))
