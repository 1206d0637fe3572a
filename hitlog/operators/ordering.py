"""Order-dependent computations spread over many tasks.

``Window.orderBy`` without ``partitionBy`` sends every row to one task.  The
helpers here give the same results with the rows split into order-preserving
buckets: each bucket is processed in parallel, and only a small table with one
row per bucket needs a global view.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per numeric order bucket: one bucket is one window task.
DEFAULT_ORDER_BUCKET = 1 << 20


def floor_div(value: Column, width: int) -> Column:
    """Exact floor division of an integral column, also for negative values."""
    return ((value - F.pmod(value, F.lit(width))) / F.lit(width)).cast("bigint")


def previous_in_order(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    bucket_width: int = DEFAULT_ORDER_BUCKET,
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row in ``order_col`` order.

    ``order_col`` is a unique integral key.  Rows are bucketed by
    ``order_col div bucket_width``; the lag is taken inside each bucket, and each
    bucket's first row takes the last value of the nearest earlier bucket from
    a table with one row per bucket.  The first row overall gets null.
    """
    ob = "_order_bucket"
    w = Window.partitionBy(ob).orderBy(order_col)
    rows = (
        df.withColumn(ob, floor_div(F.col(order_col), bucket_width))
        .withColumn("_prev_key", F.lag(order_col).over(w))
        .withColumn(out_col, F.lag(value_col).over(w))
    )
    tails = rows.groupBy(ob).agg(F.max_by(value_col, order_col).alias("_tail"))
    # One row per bucket: the only unpartitioned window, over a small table.
    carry = tails.select(ob, F.lag("_tail").over(Window.orderBy(ob)).alias("_carry"))
    return (
        rows.join(carry, ob, "left")
        .withColumn(
            out_col,
            F.when(F.col("_prev_key").isNull(), F.col("_carry")).otherwise(F.col(out_col)),
        )
        .drop(ob, "_prev_key", "_carry")
    )


def partitioned_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` stored in the checkpoint folder, with its partitioning and order still known to Spark.

    A join or a group on the same keys then leaves the rows where they are.  An adaptive plan
    doesn't tell how its result is partitioned, so this one job is planned without.
    """
    conf, name = df.sparkSession.conf, "spark.sql.adaptive.enabled"
    adaptive = conf.get(name)
    conf.set(name, "false")
    try:
        # A new DataFrame, since one that was run or explained before keeps its plan.
        return df.select("*").checkpoint(eager=True)
    finally:
        conf.set(name, adaptive)


def start_of(df: DataFrame, order_col: str, enough: Callable[[DataFrame], bool], width: int = 1 << 12) -> DataFrame:
    """The first rows of ``df`` in ``order_col`` order, as many as ``enough`` asks for, else all.

    The rows are a range of the whole-number column, widened until it holds enough.  The range is
    a filter that reaches the scan, so the rest of a sorted table isn't read.
    """
    first, last = df.agg(F.min(order_col), F.max(order_col)).first()
    while first is not None and first + width < last:
        rows = df.where(F.col(order_col) <= first + width)
        if enough(rows):
            return rows
        width *= 16
    return df


def default_groups(spark) -> int:
    """The shuffle partition count of the session: the default number of key ranges."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except ValueError:
        return 200


def exclusive_prefix_sums(
    table: DataFrame,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    groups: int | None = None,
    out_suffix: str = "_before",
    group_col: str | None = None,
) -> DataFrame:
    """Add ``<value><out_suffix>``: the sum of ``value`` over all earlier rows.

    Rows are ordered by ``order_cols`` ascending, nulls first; the order must
    be unique.  The table is cut into ``groups`` ranges of that order with
    about equal row counts, the way a global sort cuts it (Spark samples the
    keys), so many keys sharing a prefix never crowd one task.  Ranges are
    numbered in order, and the cut is stored once (checkpoint) so that the
    sums inside each range and the range totals see the same cut.  Sums inside
    a range run in one task per range; a table with one row per range supplies
    each range's offset.  ``groups`` defaults to the shuffle partition count.
    ``group_col`` names a stored column that already numbers such ranges (each
    key in one range, range numbers ascending with the keys); then the table
    is not cut again.
    """
    if group_col is None:
        ranged = (
            table.repartitionByRange(groups or default_groups(table.sparkSession), *order_cols)
            .withColumn("_grp", F.spark_partition_id())
            .checkpoint(eager=True)
        )
    else:
        ranged = table.withColumnRenamed(group_col, "_grp")
    earlier = Window.partitionBy("_grp").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    inner = ranged.select(
        "*",
        *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_in_{v}") for v in value_cols],
    )
    totals = ranged.groupBy("_grp").agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    # One row per range: the only unpartitioned window, over a small table.
    before_group = Window.orderBy("_grp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_grp",
        *[
            F.coalesce(F.sum(f"_tot_{v}").over(before_group), F.lit(0)).alias(f"_off_{v}")
            for v in value_cols
        ],
    )
    out = inner.join(offsets, "_grp", "left")
    for v in value_cols:
        out = out.withColumn(f"{v}{out_suffix}", F.col(f"_in_{v}") + F.col(f"_off_{v}"))
    return out.drop("_grp", *[f"_in_{v}" for v in value_cols], *[f"_off_{v}" for v in value_cols])
