"""Request gaps, sessions and positions.

Two orders matter:

* line order (``seq``): the gap to the request logged just before, from any
  client (:func:`add_request_delta`);
* client order, then time (``client``, instant, ``seq``): sessions split at idle
  gaps (:func:`sessionize`) and positions (:func:`add_client_time_position`).

Neither is computed with an unpartitioned window.  Client order is spread over
``(client, time bucket)`` groups, so one very busy client (a crawler, a shared
proxy) is split over many tasks; a table with one row per group carries the
state across group boundaries, and running numbers over all clients come from
two-level prefix sums over ranges of clients (:mod:`hitlog.operators.ordering`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlog.operators.ordering import (
    DEFAULT_ORDER_BUCKET,
    default_groups,
    exclusive_prefix_sums,
    floor_div,
    partitioned_checkpoint,
    previous_in_order,
)

DEFAULT_GAP_MINUTES = 20
# Width of the time buckets that split one client's requests over tasks.
DEFAULT_BUCKET_MINUTES = 10

_INTERNAL = ("_us", "_tb", "_prev", "_ib", "_rb", "_base", "_fb", "_prev_last")


def add_request_delta(
    df: DataFrame,
    ts_col: str = "datetime",
    order_col: str = "seq",
    out_col: str = "datetime_delta_ms",
    bucket_width: int = DEFAULT_ORDER_BUCKET,
) -> DataFrame:
    """Add milliseconds since the previous row in ``order_col`` order, any client.

    Null on the first row, 0 for equal instants, negative when the earlier line
    carries the later time.  ``ts_col`` must be non-null (filter first).
    """
    with_prev = previous_in_order(
        df.withColumn("_us", F.unix_micros(F.col(ts_col))), order_col, "_us", "_prev_us", bucket_width
    )
    return with_prev.withColumn(
        out_col, ((F.col("_us") - F.col("_prev_us")) / F.lit(1000.0)).cast("double")
    ).drop("_us", "_prev_us")


def _bucketed(df: DataFrame, client_col: str, ts_col: str, bucket_minutes: int) -> DataFrame:
    bucket_us = int(bucket_minutes) * 60 * 1_000_000
    return df.withColumn("_us", F.unix_micros(F.col(ts_col))).withColumn(
        "_tb", floor_div(F.col("_us"), bucket_us)
    )


def _sessions(
    df: DataFrame,
    gap_minutes: float,
    numbering: str | None,
    client_col: str,
    ts_col: str,
    order_col: str,
    bucket_minutes: int,
    client_groups: int | None,
    store: bool = True,
) -> DataFrame:
    limit_us = int(round(gap_minutes * 60 * 1_000_000))
    rows = _bucketed(df, client_col, ts_col, bucket_minutes)
    w = Window.partitionBy(client_col, "_tb").orderBy("_us", order_col)
    rows = rows.withColumn("_prev", F.lag("_us").over(w))
    rows = rows.withColumn(
        "_ib",
        (F.col("_prev").isNotNull() & ((F.col("_us") - F.col("_prev")) > limit_us)).cast("int"),
    ).withColumn(
        "_rb", F.sum("_ib").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    if store:
        # Read by the bucket table and by the final join: stored once, keeping
        # its (client, bucket) partitioning so the join does not move it again.
        rows = partitioned_checkpoint(rows)

    # One row per (client, bucket): its first and last instant and inner breaks.
    buckets = rows.groupBy(client_col, "_tb").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.sum("_ib").alias("_ibt")
    )
    ranged = numbering == "global" and store
    if ranged:
        # Ranges of clients instead of hashed clients: the per-client windows
        # below need no other shuffle, and the range number, stored with the
        # table, groups clients for the running count over all clients.
        groups = client_groups or default_groups(df.sparkSession)
        buckets = buckets.repartitionByRange(groups, client_col).withColumn("_grp", F.spark_partition_id())
    wb = Window.partitionBy(client_col).orderBy("_tb")
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(wb))
    buckets = buckets.withColumn(
        "_fb",
        (
            F.col("_prev_last").isNotNull() & ((F.col("_first") - F.col("_prev_last")) > limit_us)
        ).cast("int"),
    ).withColumn("_bb", F.col("_ibt") + F.col("_fb"))
    buckets = buckets.withColumn(
        "_before",
        F.coalesce(
            F.sum("_bb").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).cast("bigint"),
    )
    if store:
        buckets = buckets.checkpoint(eager=True)
    if numbering == "global":
        if ranged:
            clients = buckets.groupBy(client_col, "_grp").agg(F.sum("_bb").cast("bigint").alias("_cb"))
            clients = exclusive_prefix_sums(clients, [client_col], ["_cb"], group_col="_grp")
        else:
            clients = buckets.groupBy(client_col).agg(F.sum("_bb").cast("bigint").alias("_cb"))
            clients = exclusive_prefix_sums(clients, [client_col], ["_cb"], client_groups)
        clients = clients.select(client_col, "_cb_before")
        buckets = buckets.join(clients, client_col).withColumn(
            "_base", F.col("_cb_before") + F.col("_before")
        )
    else:
        buckets = buckets.withColumn("_base", F.col("_before"))
    buckets = buckets.select(client_col, "_tb", "_base", "_fb", "_prev_last")

    rows = rows.join(buckets, [client_col, "_tb"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    is_break = F.when(F.col("_prev").isNotNull(), F.col("_ib") == 1).otherwise(F.col("_fb") == 1)
    return (
        rows.withColumn("_gap_us", F.col("_us") - prev)
        .withColumn("_is_break", is_break)
        .withColumn("_n", (F.col("_base") + F.col("_fb") + F.col("_rb")).cast("bigint"))
    )


def sessionize(
    df: DataFrame,
    gap_minutes: float = DEFAULT_GAP_MINUTES,
    numbering: str = "global",
    id_col: str | None = None,
    client_col: str = "client",
    ts_col: str = "datetime",
    order_col: str = "seq",
    delta_col: str = "datetime_delta_ms_in_session",
    bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
    client_groups: int | None = None,
    keep_gap: bool = False,
    store: bool = True,
) -> DataFrame:
    """Label each request with its session and the gap within that session.

    Requests are ordered by client text (code point order), instant, then
    ``order_col``.  A request opens a new session when the idle time since the
    same client's previous request is strictly greater than ``gap_minutes``;
    sessions have no maximum length.

    ``numbering="global"`` (default) numbers sessions with one running count of
    breaks over all clients, so labels run ``a_0, a_1, b_1, b_2``;
    ``numbering="per_client"`` restarts at 0 for each client and groups rows
    identically.  ``delta_col`` is 0 on a session's first request and the gap
    in milliseconds elsewhere.  ``ts_col`` must be non-null.  With
    ``keep_gap`` the columns ``gap_ms`` (null on a client's first request) and
    ``is_break`` are kept.  With ``store`` (default) the windowed rows and the
    per-bucket table, each read by several branches of the plan, are stored
    once in the checkpoint folder; this runs a job when called.
    ``client_groups`` is the number of client ranges the global running count
    is split over (default: the shuffle partition count).
    """
    if numbering not in ("global", "per_client"):
        raise ValueError("numbering must be 'global' or 'per_client'")
    if id_col is None:
        id_col = "session_global_id" if numbering == "global" else "session_id"
    out = _sessions(
        df, gap_minutes, numbering, client_col, ts_col, order_col, bucket_minutes, client_groups, store
    )
    out = out.withColumn(
        id_col, F.concat(F.col(client_col), F.lit("_"), F.col("_n").cast("string"))
    ).withColumn(
        delta_col,
        F.when(F.col("_is_break") | F.col("_gap_us").isNull(), F.lit(0.0)).otherwise(
            F.col("_gap_us") / F.lit(1000.0)
        ),
    )
    if keep_gap:
        out = out.withColumn("gap_ms", F.col("_gap_us") / F.lit(1000.0)).withColumn(
            "is_break", F.col("_is_break")
        )
    return out.drop(*_INTERNAL, "_gap_us", "_is_break", "_n")


def add_client_gap(
    df: DataFrame,
    client_col: str = "client",
    ts_col: str = "datetime",
    order_col: str = "seq",
    out_col: str = "gap_ms",
    bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
) -> DataFrame:
    """Add milliseconds since the same client's previous request (null on its first)."""
    out = _sessions(
        df, DEFAULT_GAP_MINUTES, None, client_col, ts_col, order_col, bucket_minutes, None, False
    )
    return out.withColumn(out_col, F.col("_gap_us") / F.lit(1000.0)).drop(
        *_INTERNAL, "_gap_us", "_is_break", "_n"
    )


def add_client_time_position(
    df: DataFrame,
    client_col: str = "client",
    ts_col: str = "datetime",
    order_col: str = "seq",
    out_col: str = "pos",
    bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
    client_groups: int | None = None,
) -> DataFrame:
    """Add the 1-based position in (client, instant, ``order_col``) order.

    The global sort is never done in one task: positions inside each
    (client, time bucket) group are offset by the row counts of all earlier
    groups, found with two-level prefix sums.
    """
    rows = _bucketed(df, client_col, ts_col, bucket_minutes)
    w = Window.partitionBy(client_col, "_tb").orderBy("_us", order_col)
    rows = rows.withColumn("_rn", F.row_number().over(w))
    buckets = rows.groupBy(client_col, "_tb").agg(F.count(F.lit(1)).alias("_cnt"))
    wb = Window.partitionBy(client_col).orderBy("_tb")
    buckets = buckets.withColumn(
        "_before", F.coalesce(F.sum("_cnt").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    clients = buckets.groupBy(client_col).agg(F.sum("_cnt").alias("_cc"))
    clients = exclusive_prefix_sums(clients, [client_col], ["_cc"], client_groups).select(
        client_col, "_cc_before"
    )
    buckets = buckets.join(clients, client_col).select(
        client_col, "_tb", (F.col("_before") + F.col("_cc_before")).alias("_base")
    )
    return (
        rows.join(buckets, [client_col, "_tb"])
        .withColumn(out_col, (F.col("_base") + F.col("_rn")).cast("bigint"))
        .drop("_us", "_tb", "_rn", "_base")
    )


def add_time_position(df: DataFrame, ts_col: str, order_col: str = "seq", out_col: str = "pos") -> DataFrame:
    """Add the 1-based position in (instant, ``order_col``) order, null instants last.

    Rows are cut into ranges of that order with about equal counts, so requests
    of one busy moment are spread like any others; each range is numbered in its
    own task and offset by the counts of the earlier ones.
    """
    us = F.unix_micros(F.col(ts_col))
    rows = df.withColumn("_null_last", us.isNull()).withColumn("_us", F.coalesce(us, F.lit(0))).withColumn("_one", F.lit(1))
    rows = exclusive_prefix_sums(rows, ["_null_last", "_us", order_col], ["_one"])
    return rows.withColumn(out_col, (F.col("_one_before") + 1).cast("bigint")).drop("_null_last", "_us", "_one", "_one_before")


def add_previous_of_client(
    df: DataFrame,
    value_col: str,
    out_col: str,
    gap_minutes: float = DEFAULT_GAP_MINUTES,
    client_col: str = "client",
    ts_col: str = "datetime",
    order_col: str = "seq",
    bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous request in the same session, else null.

    ``value_col`` must be non-null.  As in :func:`sessionize`, time buckets spread a busy
    client over many tasks; the last value of each bucket is carried to the client's next one.
    """
    rows = _bucketed(df, client_col, ts_col, bucket_minutes)
    here = F.struct(F.col("_us").alias("us"), F.col(value_col).alias("value"))
    w = Window.partitionBy(client_col, "_tb").orderBy("_us", order_col)
    rows = rows.withColumn("_before", F.lag(here).over(w))
    tails = rows.groupBy(client_col, "_tb").agg(F.max_by(here, F.struct("_us", order_col)).alias("_tail"))
    carry = F.lag("_tail").over(Window.partitionBy(client_col).orderBy("_tb"))
    rows = rows.join(tails.select(client_col, "_tb", carry.alias("_carry")), [client_col, "_tb"])
    before = F.coalesce("_before", "_carry")
    near = F.col("_us") - before["us"] <= int(round(gap_minutes * 60 * 1_000_000))
    return rows.withColumn(out_col, F.when(near, before["value"])).drop("_us", "_tb", "_before", "_carry")


def merge_sessions(
    sessions: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES, keys: tuple[str, ...] = ("client",)
) -> DataFrame:
    """Join the sessions of each client (or other ``keys``) that overlap or lie at most ``gap_minutes`` apart.

    ``sessions`` has ``client, session_start, session_end, num_requests``.  A client has
    few sessions for its requests: those of one log are more than the idle limit apart.
    """
    w = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    latest = F.max(F.unix_micros("session_end")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - latest > int(round(gap_minutes * 60 * 1_000_000))
    rows = sessions.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("long"))
    rows = rows.withColumn("_n", F.sum("_apart").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return rows.groupBy(*keys, "_n").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("num_requests").cast("bigint").alias("num_requests"),
    ).drop("_n")
