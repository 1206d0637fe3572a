"""Approximate answers with bounded memory for very large logs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.functions.times import utc_day


def approx_distinct_per_day(
    rows: DataFrame, key_col: str = "client", ts_col: str = "ts", rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct ``key_col`` per UTC day (HyperLogLog++, ``rsd`` relative error).

    Copies of a row never change a distinct count, so no de-duplication is needed.
    """
    return rows.groupBy(utc_day(F.col(ts_col)).alias("day")).agg(
        F.approx_count_distinct(key_col, rsd).cast("double").alias("clients_estimate")
    )


def approx_heavy_hitters(
    rows: DataFrame, key_col: str = "client", share: float = 0.01, error: float = 0.0005
) -> DataFrame:
    """Keys holding more than ``share`` of the rows, with estimated counts.

    ``approx_top_k`` keeps a summary of bounded size in each task and merges them.
    At most ``2 / share`` keys can hold half of ``share``, so as many are asked for.
    The summary has room for several times ``1 / error`` keys, which keeps its counts
    within ``error`` of the row count; keys are reported from ``share - error`` on.
    """
    wanted, tracked = math.ceil(2 / share), math.ceil(4 / error)
    found = rows.agg(
        F.expr(f"approx_top_k(`{key_col}`, {wanted}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    each = found.select("n", F.inline("top").alias("item", "count"))
    return each.where(F.col("item").isNotNull() & (F.col("count") >= (share - error) * F.col("n"))).select(
        F.col("item").alias(key_col), F.col("count").cast("double").alias("requests_estimate")
    )


def approx_quantiles(
    values: DataFrame, column: str, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Row count and ``percentile_approx`` quantiles of one column, in one pass."""
    q = F.percentile_approx(F.col(column), list(probs), accuracy)
    return values.agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")).select(
        "n", *[F.col("_q")[i].cast("double").alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)]
    )
