"""Profiles of a table: missing values, numeric description, column info, shape, head.

Every profile is one or a few distributed aggregates; only their small results
reach the driver.  Exact quartiles avoid the single-group ``percentile``
aggregate: they rank the distinct values in ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)

from hitlog.operators.cleaning import is_missing
from hitlog.operators.ordering import exclusive_prefix_sums, start_of
from hitlog.sources.tables import stored

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)
QUARTILES = (0.25, 0.5, 0.75)
#: Share of a column's values on each side of a quantile among which its exact value is looked for.
PLACE_WIDTH = 0.001


def _round_half_even(x, digits: int = 2):
    scale = 10.0**digits
    return F.rint(x * scale) / scale


def missing_value_report(df: DataFrame) -> DataFrame:
    """One row per column, in column order: ``column_name, missing_count, missing_pct``.

    Missing means null, or NaN in a floating column.  ``missing_pct`` is
    ``100 * count / rows`` rounded to 2 decimals, halves to even, and null for
    an empty table.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)
    ]
    totals = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(c).alias("column_name"),
                F.col(f"_m{i}").cast("bigint").alias("missing_count"),
                _round_half_even(F.try_divide(F.col(f"_m{i}") * F.lit(100.0), F.col("_rows"))).alias(
                    "missing_pct"
                ),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return (
        totals.select(F.inline(entries))
        .orderBy("position")
        .select("column_name", "missing_count", "missing_pct")
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, SQL type name and non-missing count of every column."""
    counts = df.agg(
        *[F.count_if(~is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                F.col(f"_n{i}").cast("bigint").alias("non_missing"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return counts.select(F.inline(entries))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` (repeats included) and ``columns``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).withColumn(
        "columns", F.lit(len(df.columns)).cast("int")
    )


def _moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    parts = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`").cast("double")
        v = F.when(~F.isnan(v), v)
        parts += [
            F.count(v).alias(f"count{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    return df.agg(*parts)


def _describe_rows(columns, moments_row, quartiles) -> list[tuple]:
    rows = []
    for i, c in enumerate(columns):
        q = quartiles.get(c, (None, None, None))
        rows.append(
            (
                c,
                int(moments_row[f"count{i}"]),
                moments_row[f"mean{i}"],
                moments_row[f"std{i}"],
                moments_row[f"min{i}"],
                q[0],
                q[1],
                q[2],
                moments_row[f"max{i}"],
            )
        )
    return rows


DESCRIBE_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, "
    "q25 double, q50 double, q75 double, max double"
)


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float] = QUARTILES) -> list[float | None]:
    """Exact linearly interpolated quantiles of one column; see :func:`exact_quantiles_many`."""
    return exact_quantiles_many(df, [column], probs)[column]


def exact_quantiles_many(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES
) -> dict[str, list[float | None]]:
    """Exact linearly interpolated quantiles of several columns, without one big group.

    For ``n`` sorted values the p-quantile sits at position ``1 + p (n - 1)``.
    Approximate quantiles tell where in a column the wanted values lie.  All that
    lies between those places is only counted, in one row a gap, so few values are
    shuffled.  Should a wanted value lie in a gap after all, every value is ranked.
    """
    found = _ranked_quantiles(df, columns, probs, _places_of_quantiles(df, columns, probs))
    return found or _ranked_quantiles(df, columns, probs, [[] for _ in columns])


def _places_of_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> list[list[tuple[float, float]]]:
    """Per column, a lower and an upper bound of each quantile, very likely ones."""
    near = [min(1.0, max(0.0, p + off)) for p in probs for off in (-PLACE_WIDTH, PLACE_WIDTH)]
    values = [F.col(f"`{c}`").cast("double") for c in columns]
    found = df.agg(*[F.percentile_approx(F.when(~F.isnan(v), v), near, int(4 / PLACE_WIDTH)) for v in values]).first()
    return [list(zip(bounds[::2], bounds[1::2])) if bounds else [] for bounds in found]


def _ranked_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], places_of: list[list[tuple[float, float]]]
) -> dict[str, list[float | None]] | None:
    """The quantiles, or None if one lies outside the places given for its column.

    Equal values are counted first, so a value on a third of the rows is one row.  Running
    totals over ranges of the distinct values then give each value its positions, and only
    the values at the wanted ones reach the driver.  Without places all values are ranked.
    """

    def cell(i: int, column: str) -> Column:
        v = F.col(f"`{column}`").cast("double")
        inside = reduce(or_, [v.between(low, high) for low, high in places_of[i]], F.lit(not places_of[i]))
        # A gap sorts by the number of places below it, and before the values of the next place.
        below = sum([(v > high).cast("int") for _, high in places_of[i]], F.lit(0))
        usable = v.isNotNull() & ~F.isnan(v)
        return F.struct(F.lit(i).alias("c"), below.alias("gap"), F.when(inside, v).alias("v"), usable.alias("usable"))

    values = df.select(F.inline(F.array(*[cell(i, c) for i, c in enumerate(columns)]))).where("usable")
    counts = stored(values.groupBy("c", "gap", "v").agg(F.count(F.lit(1)).alias("n")), "value-counts")
    totals = {r["c"]: r["n"] for r in counts.groupBy("c").agg(F.sum("n").alias("n")).collect()}
    places: dict[tuple[int, float], tuple[int, int]] = {}
    before = 0
    for i in range(len(columns)):
        for p in probs if i in totals else ():
            h = 1 + p * (totals[i] - 1)
            places[i, p] = (before + math.floor(h), before + math.ceil(h))
        before += totals.get(i, 0)
    if not places:
        return {c: [None for _ in probs] for c in columns}
    ranked = exclusive_prefix_sums(counts, ["c", "gap", "v"], ["n"])
    wanted = F.array(*[F.lit(r).cast("long") for r in sorted({r for pair in places.values() for r in pair})])
    hit = F.filter(wanted, lambda r: (r > F.col("n_before")) & (r <= F.col("n_before") + F.col("n")))
    found = {r["rank"]: r["v"] for r in ranked.select("v", F.explode(hit).alias("rank")).collect()}
    if None in found.values():
        return None

    def value(i: int, p: float) -> float | None:
        if i not in totals:
            return None
        low, high = (found[r] for r in places[i, p])
        return low + (p * (totals[i] - 1)) % 1 * (high - low)

    return {c: [value(i, p) for p in probs] for i, c in enumerate(columns)}


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column."""
    spark = df.sparkSession
    columns = list(columns or numeric_columns(df))
    m = _moments(df, columns).collect()[0]
    quart = exact_quantiles_many(df, columns) if columns else {}
    return spark.createDataFrame(_describe_rows(columns, m, quart), DESCRIBE_SCHEMA)


def table_profile(
    df: DataFrame, skip: Sequence[str] = (), description: DataFrame | None = None, missing: DataFrame | None = None
) -> DataFrame:
    """Type, missing values and, for numbers, the description of every column but ``skip``.

    One row per column, numbered from 1 in table order.  ``description`` and ``missing`` are the
    results of :func:`describe_numeric` and :func:`missing_value_report` on ``df``, if they are
    there already.
    """
    df = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in skip])
    figures = (describe_numeric(df) if description is None else description).drop("count")
    missing = missing_value_report(df) if missing is None else missing
    # Each of the three has one row per column of the table.
    profile = column_info(df).join(missing, "column_name").join(figures, "column_name", "left")
    first = ("position", "column_name", "data_type", "non_missing", "missing_count", "missing_pct")
    return profile.select(*first, *figures.columns[1:])


def describe_numeric_approx(
    df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10_000
) -> DataFrame:
    """As :func:`describe_numeric`, with quartiles from ``percentile_approx``.

    One pass; rank error at most ``1 / accuracy`` of the row count.
    """
    columns = list(columns or numeric_columns(df))
    parts = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`").cast("double")
        v = F.when(~F.isnan(v), v)
        parts += [
            F.count(v).alias(f"count{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
            F.percentile_approx(v, list(QUARTILES), accuracy).alias(f"q{i}"),
        ]
    row = df.agg(*parts)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("_pos"),
                F.lit(c).alias("column_name"),
                F.col(f"count{i}").cast("bigint").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"std{i}").alias("std"),
                F.col(f"min{i}").alias("min"),
                F.col(f"q{i}")[0].alias("q25"),
                F.col(f"q{i}")[1].alias("q50"),
                F.col(f"q{i}")[2].alias("q75"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return row.select(F.inline(entries)).orderBy("_pos").drop("_pos")


def head_rows(df: DataFrame, k: int = 5, order_col: str = "seq") -> DataFrame:
    """Rows of the ``k`` smallest distinct ``order_col`` values, one row each, with ``pos``.

    Only the start of the table is read, as far as it takes to find ``k`` values.
    """
    rows = start_of(df, order_col, lambda start: start.select(order_col).distinct().limit(k).count() == k)
    keys = [r[0] for r in rows.select(order_col).distinct().where(F.col(order_col).isNotNull()).orderBy(order_col).limit(k).collect()]
    picked = rows.where(F.col(order_col) <= F.lit(keys[-1] if keys else None)).distinct()
    w = Window.orderBy(order_col)  # at most k rows
    return picked.select(F.row_number().over(w).cast("int").alias("pos"), *df.columns)
