"""Removing incomplete rows and columns, and validating stored requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from hitlog.functions.grammar import parse_log_timestamp


def is_missing(df: DataFrame, name: str) -> Column:
    """True where ``name`` is null, or NaN in a floating column."""
    col = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no missing value in any column; repeated rows stay repeated.

    Text such as '-', '' or 'Unknown' is a value, not missing.
    """
    if not isinstance(df, DataFrame):
        raise TypeError("drop_incomplete_rows expects a DataFrame")
    if not df.columns:
        return df
    complete = reduce(lambda a, b: a & b, [~is_missing(df, c) for c in df.columns])
    return df.where(complete)


def drop_column(df: DataFrame, column: str) -> DataFrame:
    """Remove ``column``; the name must match exactly, case included.

    Spark's own ``drop`` ignores unknown names and case, so a misspelt name
    would silently return the table unchanged; this raises ``KeyError``.
    """
    if column not in df.columns:
        raise KeyError(f"no column named {column!r}; columns are {df.columns}")
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c != column])


# Rules a stored request must meet, checked in this order.
def request_violation(
    datetime_col: str = "datetime",
    method_col: str = "method",
    status_col: str = "status",
    size_col: str = "size_in_bytes",
) -> Column:
    """The first rule a request breaks, or null for a valid request.

    ``bad_timestamp``: the time text is not a valid time; ``bad_method``: the
    method is not one or more letters A-Z; ``bad_status``: the status is not
    exactly three ASCII digits; ``bad_size``: the size is negative.  Nulls in
    size, referer and agent are allowed.
    """
    method = F.col(method_col)
    status = F.col(status_col)
    return (
        F.when(parse_log_timestamp(F.col(datetime_col)).isNull(), F.lit("bad_timestamp"))
        .when(method.isNull() | ~method.rlike(r"^[A-Z]+\z"), F.lit("bad_method"))
        .when(status.isNull() | ~status.rlike(r"^[0-9]{3}\z"), F.lit("bad_status"))
        .when(F.col(size_col) < 0, F.lit("bad_size"))
    )


def split_valid_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into (clean rows, quarantine rows with ``reason``)."""
    checked = requests.withColumn("_violation", request_violation())
    clean = checked.where(F.col("_violation").isNull()).drop("_violation")
    quarantine = checked.where(F.col("_violation").isNotNull()).withColumnRenamed(
        "_violation", "reason"
    )
    return clean, quarantine
