"""Hourly traffic maintained continuously from arriving requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitlog.functions.times import utc_floor
from hitlog.streaming.changelog import batch_writer, read_current
from hitlog.streaming.starting import start_stream


def _add_up(counts: DataFrame) -> DataFrame:
    """Requests and bytes per hour and client; with clients in the key, they are counted exactly."""
    return counts.groupBy("hour", "client").agg(
        F.sum("requests").cast("bigint").alias("requests"), F.sum("total_bytes").cast("bigint").alias("total_bytes")
    )


def start_hourly_traffic(requests: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per (hour, client) request and byte counts, added to as requests arrive.

    Each batch is counted by itself and the counts are added up when read.  So nothing is kept
    in state, and a request counts however late it comes or whatever date it carries.
    """
    counts = requests.select(
        utc_floor(F.col("ts"), 3600).alias("hour"),
        "client",
        F.lit(1).cast("bigint").alias("requests"),
        F.coalesce("size_in_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
    )
    writer = counts.writeStream.foreachBatch(batch_writer(sink, _add_up)).option("checkpointLocation", checkpoint)
    return start_stream(requests.sparkSession, writer, available_now)


def read_hourly_traffic(spark: SparkSession, sink: str) -> DataFrame:
    """Per hour: requests, bytes and distinct clients."""
    return read_current(spark, sink, _add_up).groupBy("hour").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("total_bytes").cast("bigint").alias("total_bytes"),
        F.count(F.lit(1)).cast("bigint").alias("clients"),
    )
