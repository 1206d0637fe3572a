"""Joining intervals that overlap, and the error bursts of servers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlog.functions.times import utc_floor
from hitlog.operators.ordering import floor_div

#: Widths of the time bins in microseconds: one minute, then four times as wide each.
BIN_WIDTHS = tuple(60_000_000 * 4**k for k in range(16))


def _spans(df: DataFrame, start: str, end: str, name: str) -> DataFrame:
    """Rows as one struct, with their ends and their level: the least whose bins are as wide as they are."""
    rows = df.select(F.struct("*").alias(name), F.unix_micros(start).alias(f"{name}_from"), F.unix_micros(end).alias(f"{name}_to"))
    length = F.col(f"{name}_to") - F.col(f"{name}_from")
    widths = F.array(*[F.lit(w) for w in BIN_WIDTHS[:-1]])
    return rows.where(length >= 0).withColumn(f"{name}_level", F.size(F.filter(widths, lambda w: w < length)))


def _in_bins(rows: DataFrame, name: str, levels: set[int]) -> DataFrame:
    """Each row once per bin that it touches, on its own level and the wider ones among ``levels``."""

    def bins(level: int) -> Column:
        width = BIN_WIDTHS[level]
        touched = F.sequence(floor_div(F.col(f"{name}_from"), width), floor_div(F.col(f"{name}_to"), width))
        used = F.col(f"{name}_level") == level
        if level in levels:
            used = F.col(f"{name}_level") <= level
        return F.when(used, F.transform(touched, lambda b: F.struct(F.lit(level).alias("level"), b.alias("bin")))).otherwise(F.array())

    return rows.select("*", F.inline(F.flatten(F.array(*map(bins, range(len(BIN_WIDTHS)))))))


def join_overlapping(left: DataFrame, right: DataFrame, left_span: tuple[str, str], right_span: tuple[str, str]) -> DataFrame:
    """All pairs of a ``left`` and a ``right`` row whose spans share an instant, each pair once.

    A span is the names of its first and last instant, both of which belong to it.  Rows with
    a null end, or that end before they start, match nothing.  Column names must differ.

    Spans are joined by time bins.  A short span uses narrow bins and a long one wide bins, so
    each touches at most two bins a level, however long it is.  A pair meets on the level of
    its longer span, in the first bin that both touch.
    """
    left, right = _spans(left, *left_span, "l"), _spans(right, *right_span, "r")
    levels = [{r[0] for r in side.select(f"{name}_level").distinct().collect()} for side, name in ((left, "l"), (right, "r"))]
    pairs = _in_bins(left, "l", levels[1]).join(_in_bins(right, "r", levels[0]), ["level", "bin"])
    width = F.get(F.array(*[F.lit(w) for w in BIN_WIDTHS]), F.col("level"))
    latest = F.greatest("l_from", "r_from")
    first_bin = (latest - F.pmod(latest, width)) / width
    return pairs.where(
        (F.col("level") == F.greatest("l_level", "r_level"))
        & (F.col("bin") == first_bin.cast("bigint"))
        & (latest <= F.least("l_to", "r_to"))
    ).select("l.*", "r.*")


def error_minutes(requests: DataFrame, one_in: int = 5) -> DataFrame:
    """``(source, minute, burst_start, burst_end)`` for each bad minute of each server.

    A UTC minute is bad when more than one in ``one_in`` of the server's requests fail (status
    5xx).  A burst is an unbroken run of bad minutes; it ends where its last minute does.
    ``requests`` has ``source``, ``status`` and ``datetime``.
    """
    minutes = requests.groupBy("source", utc_floor(F.col("datetime"), 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.startswith("status", F.lit("5"))).alias("errors")
    )
    bad = minutes.where(F.col("errors") * one_in > F.col("n"))
    # A server has few bad minutes for its requests, so one task sees them all in order.
    number = F.unix_seconds("minute") / 60 - F.row_number().over(Window.partitionBy("source").orderBy("minute"))
    burst = Window.partitionBy("source", "_burst")
    return bad.withColumn("_burst", number.cast("bigint")).select(
        "source",
        "minute",
        F.min("minute").over(burst).alias("burst_start"),
        (F.max("minute").over(burst) + F.expr("INTERVAL 1 MINUTE")).alias("burst_end"),
    )


def sessions_in_error_bursts(requests: DataFrame, one_in: int = 5, id_col: str = "session_global_id") -> DataFrame:
    """Each error burst with every session under way during it, and the errors the session met.

    ``requests`` has ``source``, ``status``, ``datetime`` and the session of each request.  It
    is read several times, so store it first.
    """
    minutes = error_minutes(requests, one_in)
    bursts = minutes.select("source", "burst_start", "burst_end").distinct()
    sessions = requests.groupBy(id_col).agg(F.min("datetime").alias("_first"), F.max("datetime").alias("_last"))
    # The end is the first instant after the burst.
    bursts = bursts.withColumn("_within", F.col("burst_end") - F.expr("INTERVAL 1 MICROSECOND"))
    pairs = join_overlapping(bursts, sessions, ("burst_start", "_within"), ("_first", "_last"))

    errors = requests.where(F.startswith("status", F.lit("5"))).withColumn("minute", utc_floor(F.col("datetime"), 60))
    errors = errors.groupBy("source", "minute", id_col).agg(F.count(F.lit(1)).alias("n"))
    met = errors.join(minutes, ["source", "minute"]).groupBy("source", "burst_start", id_col).agg(F.sum("n").alias("errors_met"))
    return pairs.join(met, ["source", "burst_start", id_col], "left").select(
        "source", "burst_start", "burst_end", id_col, F.coalesce("errors_met", F.lit(0)).cast("bigint").alias("errors_met")
    )
