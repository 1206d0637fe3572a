"""Whole lines from the start of a log within a byte budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlog.operators.ordering import DEFAULT_ORDER_BUCKET, floor_div, start_of
from hitlog.operators.parse import distinct_rows


def sample_by_bytes(
    lines: DataFrame, budget: int, order_col: str = "seq", bucket_width: int = DEFAULT_ORDER_BUCKET
) -> DataFrame:
    """Lines whose end offset is below ``min(budget, file size)``, with their ``order_col``.

    The log is the lines in ``order_col`` order, each as UTF-8 plus one newline
    byte; a line's end offset counts the bytes up to and including its newline.
    So the last line of the prefix is always cut, as ``head -c`` followed by
    dropping the last line would do.  Only the start of the log is read, as far as the
    budget reaches.  Running byte totals use order buckets: bucket sums first, then
    a running sum only inside buckets that start within the budget.
    """
    size = F.octet_length("line") + 1
    one_each = lambda rows: rows.groupBy(order_col).agg(F.min(size).alias("_size"))
    lines = start_of(lines, order_col, lambda rows: (one_each(rows).agg(F.sum("_size")).first()[0] or 0) >= budget, 1 << 14)
    sized = (
        lines.select(order_col, (F.octet_length("line") + 1).cast("bigint").alias("_bytes"))
        .groupBy(order_col)
        .agg(F.min("_bytes").alias("_bytes"))
        .withColumn("_ob", floor_div(F.col(order_col), bucket_width))
    )
    per_bucket = sized.groupBy("_ob").agg(F.sum("_bytes").alias("_bb"))
    # One row per bucket: a small table.
    every = Window.orderBy("_ob")
    starts = per_bucket.select(
        "_ob",
        F.coalesce(F.sum("_bb").over(every.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
        F.sum("_bb").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
    )
    limit = F.least(F.lit(int(budget)), F.col("_total"))
    rows = sized.join(starts.where(F.col("_start") < limit), "_ob")
    w = Window.partitionBy("_ob").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_end", F.col("_start") + F.sum("_bytes").over(w))
    last = rows.where(F.col("_end") < limit).agg(F.max(order_col)).first()[0]
    kept = lines.where(F.lit(False) if last is None else F.col(order_col) <= last)
    return distinct_rows(kept, order_col, "line")
