"""Parsing access-log lines into requests and setting bad lines aside.

Every distinct ``seq`` of the input ends up in exactly one of two tables: the
parsed requests or the rejects with a reason.  Both are narrow projections of
the input, so a job writing both needs no shuffle beyond removing copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlog.functions.grammar import (
    COMMON_FIELDS,
    COMMON_PATTERN,
    REQUEST_FIELDS,
    fields_from_parts,
    line_parts,
    parse_log_timestamp,
    size_value,
)
from hitlog.sources.tables import stored

REQUEST_COLUMNS = ("seq",) + REQUEST_FIELDS
REJECT_COLUMNS = ("seq", "line", "reason")

#: Repeated keys that are sent to every task at most, some tens of MB; more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000


def distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Rows of ``df`` restricted to ``columns``, each distinct row once.

    Rows that share a ``seq`` are copies of one line, so removing exact repeats
    of the projected columns keeps one row per ``seq``.  Spark plans this as a
    hash aggregate with a map-side combine: even a huge group of copies
    collapses inside each map task before the shuffle, and only the named
    columns travel.
    """
    return df.select(*columns).distinct()


def without_copies(df: DataFrame, *columns: str, then: Callable[[DataFrame], DataFrame] = lambda rows: rows, key: str = "seq") -> DataFrame:
    """``then`` of the named columns, each distinct row once, for wide rows of a stored table.

    ``then`` works on each row by itself and keeps ``key``.  Only rows whose ``key`` occurs more than
    once, or is null, can have copies.  So the keys alone are shuffled to find those, and all
    other rows stay where they are.  ``df`` is read several times, ``then`` runs once a row.
    """
    rows = df.select(*columns)
    repeated = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key)
    repeated = stored(repeated, "repeated")
    if repeated.count() <= BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    once = rows.where(F.col(key).isNotNull()).join(repeated, key, "left_anti").select(*columns)
    again = rows.join(repeated, key, "left_semi").select(*columns).unionByName(rows.where(F.col(key).isNull()))
    return then(once).unionByName(then(again).distinct())


def dedupe_log_lines(lines: DataFrame) -> DataFrame:
    """One row per ``seq`` of raw lines, the earliest received copy winning.

    Copies are expected to be identical; should they differ, the one with the
    earliest ``received_at`` (then source, then text) is kept, deterministically.
    """
    best = F.min(F.struct("received_at", "source", "line")).alias("_best")
    return lines.groupBy("seq").agg(best).select(
        "seq", "_best.source", "_best.received_at", "_best.line"
    )


def _classified(lines: DataFrame, line_col: str) -> DataFrame:
    line = F.col(line_col)
    ok_utf8 = F.is_valid_utf8(line)
    # The regex work happens once per line inside a generator: the optimizer
    # cannot inline a generator's output into later filters and projections,
    # which would otherwise evaluate the match and rewrite again per use.
    once = F.struct(
        ok_utf8.alias("_ok_utf8"),
        F.when(ok_utf8, line_parts(line)).alias("_parts"),
    )
    out = lines.select("*", F.inline(F.array(once)))
    out = out.withColumn("_f", fields_from_parts(line, F.col("_parts"))).drop("_parts")
    size = size_value(F.col("_f")[6])
    reason = (
        F.when(~F.col("_ok_utf8"), F.lit("bad_encoding"))
        .when(F.col("_f").isNull(), F.lit("no_match"))
        .when(size.isNull(), F.lit("bad_size"))
    )
    return out.withColumn("_size", size).withColumn("_reason", reason)


def _field_columns() -> list[Column]:
    return [
        (F.col("_size") if name == "size_in_bytes" else F.col("_f")[i]).alias(name)
        for i, name in enumerate(REQUEST_FIELDS)
    ]


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the nine request columns and ``reason`` (null when the line parses).

    ``reason`` is ``bad_encoding`` for text that is not valid UTF-8, else
    ``no_match`` when the grammar does not match, else ``bad_size`` when the
    size does not fit a BIGINT.  The request columns are null on rejected
    lines.  Input columns are kept.
    """
    c = _classified(lines, line_col)
    ok = F.col("_reason").isNull()
    fields = [
        F.when(ok, F.col("_size") if name == "size_in_bytes" else F.col("_f")[i]).alias(name)
        for i, name in enumerate(REQUEST_FIELDS)
    ]
    return c.select(*[F.col(n) for n in lines.columns], *fields, F.col("_reason").alias("reason"))


def recover_common_format(classified: DataFrame, line_col: str = "line") -> DataFrame:
    """Fill in the requests of classified lines that end after the size (Common Log Format).

    ``classified`` comes from :func:`classify_lines`.  Of its ``no_match`` lines, those get
    their seven fields, null ``referer`` and ``user_agent``, and no reason; a size beyond
    BIGINT makes the line ``bad_size`` instead.
    """
    line = F.col(line_col)
    found = (F.col("reason") == "no_match") & line.rlike(COMMON_PATTERN)
    texts = F.array(*[F.regexp_extract(line, COMMON_PATTERN, i + 1) for i in range(len(COMMON_FIELDS))])
    # A generator, so that the match runs once per line.
    rows = classified.select("*", F.inline(F.array(F.struct(F.when(found, texts).alias("_common")))))
    common = F.col("_common")
    size = size_value(common[COMMON_FIELDS.index("size_in_bytes")])
    fits = common.isNotNull() & size.isNotNull()
    made = {name: F.when(fits, size if name == "size_in_bytes" else common[i]) for i, name in enumerate(COMMON_FIELDS)}
    reason = F.when(fits, F.lit(None)).when(common.isNotNull(), F.lit("bad_size")).otherwise(F.col("reason"))
    filled = {name: F.coalesce(F.col(name), value) for name, value in made.items()} | {"reason": reason}
    return rows.select(*[filled.get(c, F.col(c)).alias(c) for c in classified.columns])


def parse_access_log(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Requests parsed from distinct-``seq`` lines: ``seq``, the nine fields, ``keep``.

    Lines that do not parse are left out; see :func:`rejected_lines`.
    """
    c = _classified(lines, line_col)
    return c.where(F.col("_reason").isNull()).select(
        "seq", *_field_columns(), *[F.col(k) for k in keep]
    )


def rejected_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines that do not parse, with ``reason``: ``(seq, line, reason)`` plus ``keep``."""
    c = _classified(lines, line_col)
    return c.where(F.col("_reason").isNotNull()).select(
        "seq", F.col(line_col).alias("line"), F.col("_reason").alias("reason"), *keep
    )


def with_instant(requests: DataFrame, text_col: str = "datetime", out_col: str = "ts") -> DataFrame:
    """Add the UTC instant of the timestamp text (null when invalid)."""
    return requests.withColumn(out_col, parse_log_timestamp(F.col(text_col)))


def valid_instant(text: Column) -> Column:
    """True when the timestamp text denotes a valid instant."""
    return parse_log_timestamp(text).isNotNull()
