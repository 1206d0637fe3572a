"""Distinct and returning clients of any span of days, from one stored summary per day.

A summary is a Theta sketch of the day's clients.  Sketches of several days can be united, and
two unions intersected, so no log is read again.  With 2**15 entries kept, a count is off by
about 0.6% (one standard deviation); smaller counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlog.functions.times import utc_day

#: Binary logarithm of the entries that a sketch keeps: at most 256 KB a day.
SKETCH_SIZE = 15


def add_log(requests: DataFrame, store: str, log_name: str) -> None:
    """Add the clients of a log to the daily summaries in the folder ``store``.

    ``requests`` has ``client`` and ``datetime``.  The summaries of each log are kept under its
    name, so adding a log again replaces them, and no other log is touched.
    """
    days = requests.groupBy(utc_day(F.col("datetime")).alias("day")).agg(
        # Hashed, since sketches skip empty texts.
        F.theta_sketch_agg(F.xxhash64("client"), SKETCH_SIZE).alias("clients")
    )
    days.write.mode("overwrite").parquet(f"{store}/log={log_name}")


def client_reach(spark: SparkSession, store: str) -> DataFrame:
    """Estimates for each pair of days with requests: ``first_day, last_day, clients_estimate, returning_estimate``.

    A client counts once in a span, on however many days it comes.  It returns if it also came
    before the span.  The tables here have a row per day or pair of days.
    """
    days = spark.read.parquet(store).groupBy("day").agg(F.theta_union_agg("clients", SKETCH_SIZE).alias("clients"))
    by_day = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(F.col("day").alias("first_day"), F.theta_union_agg("clients", SKETCH_SIZE).over(by_day).alias("before"))
    earliest = days.agg(F.min("day")).first()[0]
    spans = days.select("clients", F.col("day").alias("last_day"), F.explode(F.sequence(F.lit(earliest), "day")).alias("first_day"))
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = spans.join(before, "first_day").withColumn("span", F.theta_union_agg("clients", SKETCH_SIZE).over(so_far))
    both = F.when(F.col("first_day") > F.lit(earliest), F.theta_sketch_estimate(F.theta_intersection("span", "before")))
    return spans.select(
        "first_day",
        "last_day",
        F.theta_sketch_estimate("span").cast("double").alias("clients_estimate"),
        F.coalesce(both, F.lit(0)).cast("double").alias("returning_estimate"),
    )
