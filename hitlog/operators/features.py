"""Min-max scaling and one-hot encoding, with separate fit and apply steps.

Fitting runs one aggregate and brings back a few numbers (bounds) or the list
of categories, which names the output columns; applying is a single projection, so a fitted encoding can
be stored and applied unchanged to new data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_CATEGORY = "nan"


def _clean_number(df: DataFrame, name: str) -> Column:
    v = F.col(f"`{name}`").cast("double")
    return F.when(~F.isnan(v), v)


@dataclass
class FittedFeatures:
    """Fitted scaling bounds and category lists, storable as JSON."""

    bounds: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    categories: dict[str, list[str | None]] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(
            {"bounds": {k: list(v) for k, v in self.bounds.items()}, "categories": self.categories},
            ensure_ascii=False,
        )

    @classmethod
    def from_json(cls, text: str) -> FittedFeatures:
        raw = json.loads(text)
        return cls(
            bounds={k: (v[0], v[1]) for k, v in raw.get("bounds", {}).items()},
            categories={k: list(v) for k, v in raw.get("categories", {}).items()},
        )

    def save(self, spark: SparkSession, path: str, mode: str = "errorifexists") -> str:
        """Store as a one-row text table at ``path``; returns the path."""
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode(
            mode
        ).text(path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedFeatures:
        rows = spark.read.text(path, wholetext=True).collect()
        return cls.from_json(rows[0]["value"])


def fit_min_max(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each column over non-missing values (one aggregate)."""
    aggs = []
    for i, c in enumerate(columns):
        v = _clean_number(df, c)
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def scaled(value: Column, lo: float | None, hi: float | None) -> Column:
    """(x - lo) / (hi - lo); 0.0 for a constant column; missing stays null."""
    v = F.when(~F.isnan(value.cast("double")), value.cast("double"))
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(0.0))
    return (v - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def apply_min_max(
    df: DataFrame, bounds: dict[str, tuple[float | None, float | None]], front: bool = True
) -> DataFrame:
    """Replace each bounded column by its scaled DOUBLE value.

    With ``front`` the scaled columns come first, in the order of ``bounds``.
    """
    names = list(bounds)
    new = {c: scaled(F.col(f"`{c}`"), *bounds[c]).alias(c) for c in names}
    if front:
        rest = [F.col(f"`{c}`") for c in df.columns if c not in new]
        return df.select(*[new[c] for c in names], *rest)
    return df.select(*[new.get(c, F.col(f"`{c}`")) for c in df.columns])


def min_max_scale(df: DataFrame, columns: Sequence[str], front: bool = True) -> DataFrame:
    """Scale ``columns`` to [0, 1], fitted on ``df`` itself."""
    return apply_min_max(df, fit_min_max(df, columns), front)


def fit_categories(
    df: DataFrame, columns: Sequence[str], max_categories: int | None = None
) -> dict[str, list[str | None]]:
    """Distinct values of each column in code point order, null last.

    Each value becomes a column, so the list comes back to the driver.  With
    ``max_categories`` more values than that are an error, never a silent cut.
    """
    out: dict[str, list[str | None]] = {}
    for c in columns:
        found = df.select(F.col(f"`{c}`").cast("string").alias("v")).distinct().orderBy(F.col("v").asc_nulls_last())
        vals = (found if max_categories is None else found.limit(max_categories + 1)).collect()
        if max_categories is not None and len(vals) > max_categories:
            raise ValueError(f"column {c!r} has more than {max_categories} distinct values")
        out[c] = [r["v"] for r in vals]
    return out


def indicator_name(column: str, value: str | None) -> str:
    return f"{column}_{NULL_CATEGORY if value is None else value}"


def indicators(categories: dict[str, list[str | None]]) -> list[Column]:
    """One 0/1 DOUBLE column per fitted category, in fitted order."""
    out = []
    for c, values in categories.items():
        src = F.col(f"`{c}`").cast("string")
        for v in values:
            hit = src.isNull() if v is None else src.eqNullSafe(F.lit(v))
            out.append(F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)).alias(indicator_name(c, v)))
    return out


def apply_one_hot(
    df: DataFrame, categories: dict[str, list[str | None]], front: bool = True
) -> DataFrame:
    """Replace each encoded column by one 0/1 DOUBLE column per fitted category.

    A value not among the fitted categories gives 0.0 in every column.  Values
    that differ only in case have a column each; to refer to one of those by
    name, set ``spark.sql.caseSensitive``.
    """
    rest = [F.col(f"`{c}`") for c in df.columns if c not in categories]
    made = indicators(categories)
    return df.select(*made, *rest) if front else df.select(*rest, *made)


def one_hot_encode(
    df: DataFrame, columns: Sequence[str], max_categories: int | None = None, front: bool = True
) -> DataFrame:
    """One 0/1 column per distinct value of each column, fitted on ``df``; no category dropped."""
    return apply_one_hot(df, fit_categories(df, columns, max_categories), front)


def fit_features(
    df: DataFrame, scale: Sequence[str], encode: Sequence[str], max_categories: int | None = None
) -> FittedFeatures:
    """Fit scaling bounds and category lists together."""
    return FittedFeatures(
        bounds=fit_min_max(df, scale) if scale else {},
        categories=fit_categories(df, encode, max_categories) if encode else {},
    )


def apply_features(df: DataFrame, fitted: FittedFeatures, first: Sequence[str] = ()) -> DataFrame:
    """Apply fitted encoding and scaling in one projection.

    The columns ``first`` come first, then indicators, scaled columns and the rest.
    """
    done = {*first, *fitted.categories, *fitted.bounds}
    return df.select(
        *[F.col(f"`{c}`") for c in first],
        *indicators(fitted.categories),
        *[scaled(F.col(f"`{c}`"), *fitted.bounds[c]).alias(c) for c in fitted.bounds],
        *[F.col(f"`{c}`") for c in df.columns if c not in done],
    )
