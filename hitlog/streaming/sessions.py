"""Per-client sessions computed continuously by event time.

Each batch's requests are merged into sessions of their own, and these are merged with those
of other batches when read.  Sessions that lie within the idle limit of each other are one,
in whatever order their parts come, so the result after any batch equals the batch computation
over the requests read so far.  Nothing is kept in state that a late request could miss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitlog.functions.times import utc_floor
from hitlog.operators.sessions import DEFAULT_GAP_MINUTES, merge_sessions
from hitlog.streaming.changelog import Merge, batch_writer, read_current
from hitlog.streaming.starting import start_stream


def _merging(gap_minutes: float) -> Merge:
    """Merge the parts that start in one hour first, which spreads a busy client over many tasks."""

    def merge(sessions: DataFrame) -> DataFrame:
        hourly = sessions.withColumn("_hour", utc_floor(F.col("session_start"), 3600))
        return merge_sessions(merge_sessions(hourly, gap_minutes, ("client", "_hour")).drop("_hour"), gap_minutes)

    return merge


def start_session_counts(
    requests: DataFrame, sink: str, checkpoint: str, gap_minutes: float = DEFAULT_GAP_MINUTES, available_now: bool = True
) -> StreamingQuery:
    """Start maintaining per-client sessions (idle limit ``gap_minutes``, inclusive)."""
    parts = requests.select(
        "client", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), F.lit(1).cast("bigint").alias("num_requests")
    )
    writer = parts.writeStream.foreachBatch(batch_writer(sink, _merging(gap_minutes))).option("checkpointLocation", checkpoint)
    return start_stream(requests.sparkSession, writer, available_now)


def read_session_counts(spark: SparkSession, sink: str, gap_minutes: float = DEFAULT_GAP_MINUTES) -> DataFrame:
    """All sessions: ``client, session_start, session_end, num_requests``."""
    return read_current(spark, sink, _merging(gap_minutes)).select("client", "session_start", "session_end", "num_requests")
