"""What changed between two versions of a table.

Both versions are first reduced to one digest per range of the key, in which neither the order
of rows nor their files matter.  Only ranges whose digests differ are read again and compared
row by row, so a reload that changes little moves little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.operators.ordering import floor_div
from hitlog.sources.tables import stored


def _digests(rows: DataFrame, key: str, width: int) -> DataFrame:
    """Rows and a sum of row hashes per range of the key, in two halves that can't overflow."""
    # A null leaves a hash as it is, so where nulls are is hashed too.
    nulls = F.array(*[F.col(c).isNull() for c in rows.columns])
    hashed = rows.select(floor_div(F.col(key), width).alias("range"), F.xxhash64(*rows.columns, nulls).alias("h"))
    low, high = F.col("h").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftright("h", 32)
    return hashed.groupBy("range").agg(F.struct(F.count(F.lit(1)), F.sum(low), F.sum(high)).alias("digest"))


def changed_ranges(old: DataFrame, new: DataFrame, key: str, width: int = 1 << 12) -> DataFrame:
    """The ranges of ``width`` key values in which the versions differ."""
    a, b = (_digests(v, key, width).withColumnRenamed("digest", n) for v, n in ((old, "a"), (new, "b")))
    return a.join(b, "range", "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("range")


def _by_key(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Number of rows per key, and the different values of each other column."""
    others = [c for c in rows.columns if c != key]
    # Copies are counted before the shuffle, so a key holds only its different rows.
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    rows = rows.groupBy(key).agg(F.sum("_n").alias(f"{name}_copies"), F.collect_list(F.struct(*others, "_n")).alias("_rows"))
    values = [F.array_sort(F.array_distinct(F.col("_rows")[c])).alias(c) for c in others]
    return rows.select(key, f"{name}_copies", F.struct(*values).alias(name), F.array_sort("_rows").alias(f"{name}_rows"))


def compare_versions(old: DataFrame, new: DataFrame, key: str = "seq", width: int = 1 << 12) -> DataFrame:
    """One row per ``key`` whose rows differ between two versions with the same columns.

    ``change`` is ``added``, ``removed`` or ``changed``; ``old_copies`` and ``new_copies`` count
    the key's rows; ``changed_columns`` names the columns whose values differ, in table order.
    It is empty if only copies were added or lost, and null for added and removed keys.  Null
    equals null.  ``key`` is a whole number and never null.
    """
    new = new.select(*old.columns)
    ranges = stored(changed_ranges(old, new, key, width), "changed-ranges")
    sides = []
    for rows, name in ((old, "old"), (new, "new")):
        rows = rows.withColumn("_range", floor_div(F.col(key), width)).join(ranges, F.col("_range") == F.col("range"), "left_semi")
        sides.append(_by_key(rows.drop("_range"), key, name))
    both = sides[0].join(sides[1], key, "full")
    added, removed = F.col("old_copies").isNull(), F.col("new_copies").isNull()
    differ = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in old.columns if c != key]
    return both.where(~F.col("old_rows").eqNullSafe(F.col("new_rows"))).select(
        key,
        F.when(added, F.lit("added")).when(removed, F.lit("removed")).otherwise(F.lit("changed")).alias("change"),
        F.coalesce("old_copies", F.lit(0)).cast("bigint").alias("old_copies"),
        F.coalesce("new_copies", F.lit(0)).cast("bigint").alias("new_copies"),
        F.when(~(added | removed), F.array_compact(F.array(*differ))).alias("changed_columns"),
    )
