"""Watching traffic: hours that stand out, and features that have moved since a model was trained."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlog.functions.times import utc_day, utc_floor
from hitlog.operators.ordering import exclusive_prefix_sums

TEXT_FEATURES = ("method", "status", "country_code")
NUMBER_FEATURES = ("size_in_bytes", "datetime_delta_ms", "datetime_delta_ms_in_session")


def unusual_traffic_hours(requests: DataFrame, times: float = 5) -> DataFrame:
    """Hours in which a server had far more or fewer requests than it mostly has at that time of day.

    ``requests`` has ``source`` and ``datetime``.  Each server is judged for every hour of every
    UTC date on which any server had a request, so an outage without a single line is found.
    ``expected`` is the median of the same hour of all dates and ``spread`` the median distance
    from it; an hour is unusual when it is more than ``times`` the larger of ``spread`` and 1 away.
    """
    counts = requests.groupBy("source", utc_floor(F.col("datetime"), 3600).alias("hour")).agg(F.count(F.lit(1)).alias("requests"))
    # One value per date of the log.
    dates = [r[0] for r in counts.select(F.unix_date(utc_day(F.col("hour")))).distinct().collect()]
    seconds = F.explode(F.array(*[F.lit(d * 86_400) for d in dates]).cast("array<bigint>"))
    grid = counts.select("source").distinct().select("source", seconds.alias("day")).select("source", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("of_day"))
    hours = grid.withColumn("hour", F.timestamp_seconds(F.col("day") + F.col("of_day") * 3600)).join(counts, ["source", "hour"], "left")
    same = Window.partitionBy("source", "of_day")
    hours = hours.withColumn("requests", F.coalesce("requests", F.lit(0))).withColumn("expected", F.median("requests").over(same))
    away = F.abs(F.col("requests") - F.col("expected"))
    hours = hours.withColumn("spread", F.median(away).over(same)).where(away > times * F.greatest("spread", F.lit(1.0)))
    return hours.select("source", "hour", F.col("requests").cast("bigint").alias("requests"), "expected", "spread")


def _values(rows: DataFrame, log: str) -> DataFrame:
    """How often each value of each feature occurs in a log."""
    text = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("text"), F.lit(None).cast("double").alias("number")) for c in TEXT_FEATURES]
    numbers = [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("number")) for c in NUMBER_FEATURES]
    values = rows.select(F.inline(F.array(*text, *numbers))).where(F.col("feature").isin(*TEXT_FEATURES) | F.col("number").isNotNull())
    return values.groupBy("feature", "text", "number").agg(F.count(F.lit(1)).alias(log))


def feature_drift(history: DataFrame, new: DataFrame) -> DataFrame:
    """How far each feature of ``new`` has moved from ``history``, from 0 (not at all) to 1.

    For text it is half the sum of the differences between the shares of each value, null being
    one.  For numbers it is the largest difference between the shares of rows up to any value;
    nulls are left out.  It is null if either log has no rows to compare.  All values are
    counted first, and running totals go over ranges of the distinct ones.
    """
    both = _values(history, "h").unionByName(_values(new, "n"), allowMissingColumns=True)
    both = both.groupBy("feature", "text", "number").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in "hn"])
    both = exclusive_prefix_sums(both, ["feature", "number", "text"], ["h", "n"])
    starts = both.groupBy("feature").agg(
        *[F.sum(c).alias(f"{c}_rows") for c in "hn"], *[F.min(f"{c}_before").alias(f"{c}_start") for c in "hn"]
    )
    up_to = lambda c: F.try_divide(F.col(f"{c}_before") + F.col(c) - F.col(f"{c}_start"), F.col(f"{c}_rows"))
    share = lambda c: F.try_divide(F.col(c), F.col(f"{c}_rows"))
    moved = both.join(starts, "feature").groupBy("feature", "h_rows", "n_rows").agg(
        (F.sum(F.abs(share("h") - share("n"))) / 2).alias("text"), F.max(F.abs(up_to("h") - up_to("n"))).alias("numbers")
    )
    every = history.sparkSession.createDataFrame([(c,) for c in TEXT_FEATURES + NUMBER_FEATURES], "feature string")
    return every.join(moved, "feature", "left").select(
        "feature",
        F.coalesce("h_rows", F.lit(0)).cast("bigint").alias("history_rows"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("new_rows"),
        F.when(F.col("feature").isin(*TEXT_FEATURES), F.col("text")).otherwise(F.col("numbers")).alias("distance"),
    )
