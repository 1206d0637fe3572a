"""Counts over the minutes before each request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlog.operators.ordering import floor_div


def rolling_counts(
    df: DataFrame, minutes: float, key: str = "client", ts_col: str = "datetime", bucket_minutes: float = 60
) -> DataFrame:
    """``(key, ts_col, requests, in_window)`` for each key and instant with requests.

    ``requests`` counts those at the instant, ``in_window`` those after the instant minus
    ``minutes`` and not after the instant.

    Requests of one instant are counted first.  A key's instants are then cut into time buckets,
    each its own task's work, and a bucket also gets the instants before it that its windows
    reach.  So the result doesn't depend on ``bucket_minutes``.
    """
    span, width = (int(round(m * 60_000_000)) for m in (minutes, bucket_minutes))
    counts = df.groupBy(key, ts_col).agg(F.count(F.lit(1)).alias("requests")).withColumn("_us", F.unix_micros(ts_col))
    own = floor_div(F.col("_us"), width)
    reached = F.sequence(own, floor_div(F.col("_us") + span - 1, width))
    counts = counts.select("*", F.explode(reached).alias("_bucket"))
    window = Window.partitionBy(key, "_bucket").orderBy("_us").rangeBetween(1 - span, 0)
    counts = counts.withColumn("in_window", F.sum("requests").over(window))
    return counts.where(F.col("_bucket") == own).select(key, ts_col, "requests", "in_window")


def clients_over_limit(requests: DataFrame, minutes: float = 5, limit: int = 20, bucket_minutes: float = 60) -> DataFrame:
    """Clients with more than ``limit`` requests in any ``minutes``, with their worst moment.

    ``requests`` has ``client`` and ``datetime``, one row per request.
    """
    over = rolling_counts(requests, minutes, bucket_minutes=bucket_minutes).where(F.col("in_window") > limit)
    return over.groupBy("client").agg(
        F.max("in_window").cast("bigint").alias("peak_requests"),
        F.min_by("datetime", F.struct(-F.col("in_window"), F.col("datetime"))).alias("peak_at"),
        F.min("datetime").alias("first_over_at"),
        F.sum("requests").cast("bigint").alias("requests_over"),
    )
