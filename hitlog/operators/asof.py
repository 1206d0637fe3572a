"""Joining each row with the latest earlier row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlog.operators.ordering import floor_div


def join_as_of(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, bucket_minutes: int = 60
) -> DataFrame:
    """``left`` with the columns of the ``right`` row that held at ``left_time``.

    That is the row with the same ``key`` and the latest ``right_time`` not after
    ``left_time``.  Of several with that time, the one whose other columns sort first holds.
    Every row of ``left`` appears once; without such a row, the columns of ``right`` are null.

    Both tables are merged in time order within ``(key, time bucket)`` groups, so one busy key
    is spread over many tasks.  What held at the end of a bucket is carried to the key's later
    ones by a table with one row per group.  ``left`` is read twice, so store it if it is
    costly to make.  Keys and times must be non-null.
    """
    width = bucket_minutes * 60_000_000
    others = [c for c in right.columns if c not in (key, right_time)]
    # One row per key and time: a map-side combine, and no tie is left for the merge.
    right = right.groupBy(F.col(key).alias("_key"), F.col(right_time).alias("_time")).agg(F.min(F.struct(*others)).alias("_others"))
    held = F.struct(F.col("_time").alias(right_time), *[F.col("_others")[c].alias(c) for c in others])
    right = right.select("_key", F.unix_micros("_time").alias("_us"), held.alias("_value"))
    rows = left.select(F.col(key).alias("_key"), F.unix_micros(left_time).alias("_us"), F.struct("*").alias("_row"))
    merged = rows.unionByName(right, allowMissingColumns=True).withColumn("_bucket", floor_div(F.col("_us"), width))

    # At the same instant the right row comes first, so it already holds.
    order = Window.partitionBy("_key", "_bucket").orderBy("_us", F.col("_row").isNotNull())
    rows = merged.withColumn("_held", F.last("_value", ignorenulls=True).over(order)).where(F.col("_row").isNotNull())
    last = F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_us")))
    ends = merged.select("_key", "_bucket", "_us", "_value").groupBy("_key", "_bucket").agg(last.alias("_end"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_key", "_bucket", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    carried = carried.where(F.col("_carried").isNotNull())
    found = rows.join(carried, ["_key", "_bucket"], "left").withColumn("_value", F.coalesce("_held", "_carried"))
    return found.select("_row.*", *[F.col("_value")[c].alias(c) for c in right.schema["_value"].dataType.names])
