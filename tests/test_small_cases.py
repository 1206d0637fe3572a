"""Cleaning, profiling, scaling, encoding and sampling on tiny hand-made tables."""

import math

import pytest
from pyspark.sql import functions as F

from hitlog.operators.cleaning import drop_column, drop_incomplete_rows, split_valid_requests
from hitlog.operators.features import (
    apply_features,
    fit_features,
    min_max_scale,
    one_hot_encode,
)
from hitlog.operators.profiling import (
    column_info,
    describe_numeric,
    describe_numeric_approx,
    _ranked_quantiles,
    exact_quantiles,
    exact_quantiles_many,
    head_rows,
    missing_value_report,
    table_shape,
)
from hitlog.operators.sampling import sample_by_bytes
from hitlog.sources.tables import _STORED

NAN = float("nan")


def test_drop_incomplete_rows_drops_nan_and_null(spark):
    for b_missing in (NAN, None):
        df = spark.createDataFrame([(1.0, 4.0), (2.0, b_missing), (NAN, 6.0)], "A double, B double")
        assert [tuple(r) for r in drop_incomplete_rows(df).collect()] == [(1.0, 4.0)]


def test_drop_incomplete_rows_keeps_dash_and_empty(spark):
    df = spark.createDataFrame([("-", ""), ("Unknown", None)], "a string, b string")
    assert [tuple(r) for r in drop_incomplete_rows(df).collect()] == [("-", "")]


def test_drop_column_is_exact(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert drop_column(df, "a").columns == ["b"]
    for bad in ("c", "A"):
        with pytest.raises(KeyError):
            drop_column(df, bad)


def test_missing_value_report(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, NAN), (NAN, 6.0)], "A double, B double")
    got = [tuple(r) for r in missing_value_report(df).collect()]
    assert got == [("A", 1, 33.33), ("B", 1, 33.33)]
    one_in_32 = spark.createDataFrame([(None,)] + [(1,)] * 31, "x int")
    assert missing_value_report(one_in_32).first()["missing_pct"] == 3.12
    empty = spark.createDataFrame([], "x int")
    r = missing_value_report(empty).first()
    assert r["missing_count"] == 0 and r["missing_pct"] is None


def test_min_max_scale_cases(spark):
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert [r["x"] for r in min_max_scale(const, ["x"]).collect()] == [0.0, 0.0]
    mixed = spark.createDataFrame([(0, 0.0), (1, None), (2, NAN), (3, 10.0)], "i int, x double")
    got = [r["x"] for r in min_max_scale(mixed, ["x"]).orderBy("i").collect()]
    assert got == [0.0, None, None, 1.0]


def test_one_hot_null_is_last_category(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,)], "m string")
    enc = one_hot_encode(df, ["m"])
    assert enc.columns == ["m_a", "m_b", "m_nan"]
    assert all(sum(r) == 1.0 for r in enc.collect())


def test_fitted_features_apply_to_new_rows(spark):
    hist = spark.createDataFrame([("GET", 10), ("POST", 20)], "method string, size_in_bytes bigint")
    new = spark.createDataFrame([("GET", 30), ("PUT", 15)], "method string, size_in_bytes bigint")
    fitted = fit_features(hist, scale=["size_in_bytes"], encode=["method"])
    got = [tuple(r) for r in apply_features(new, fitted).collect()]
    assert got == [(1.0, 0.0, 2.0), (0.0, 0.0, 0.5)]


def test_describe_numeric(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x bigint")
    r = describe_numeric(df).first()
    assert (r["count"], r["mean"], round(r["std"], 6), r["min"], r["max"]) == (4, 2.5, 1.290994, 1.0, 4.0)
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 3.25)
    one = describe_numeric(spark.createDataFrame([(7,)], "x bigint")).first()
    assert one["std"] is None and one["q25"] == 7.0


def test_exact_quantiles_rank_few_values(spark):
    """Of 40,000 distinct values only those near the quartiles are ranked one by one."""
    df = spark.range(20_000).select("id", (F.pmod(F.col("id") * 7919, F.lit(20_000)) / 4).alias("x"))
    got = exact_quantiles_many(df, ["id", "x"])
    assert got == {"id": [4999.75, 9999.5, 14999.25], "x": [1249.9375, 2499.875, 3749.8125]}
    assert spark.read.parquet(_STORED[-1]).count() < 1000


def test_exact_quantiles_outside_the_expected_places(spark):
    df = spark.range(101)
    assert _ranked_quantiles(df, ["id"], (0.5,), [[(10.0, 20.0), (60.0, 70.0)]]) is None
    assert _ranked_quantiles(df, ["id"], (0.5,), [[(10.0, 20.0), (50.0, 50.0)]]) == {"id": [50.0]}
    assert _ranked_quantiles(df, ["id"], (0.5,), [[]]) == {"id": [50.0]}


def test_exact_quantiles_with_heavy_value(spark):
    values = [5] * 400 + list(range(300)) + [10_000] * 3
    df = spark.createDataFrame([(v,) for v in values], "x bigint").repartition(4)
    got = exact_quantiles(df, "x", (0.0, 0.1, 0.25, 0.5, 0.9, 1.0))
    srt = sorted(values)

    def expect(p):
        h = 1 + p * (len(srt) - 1)
        lo = math.floor(h)
        return srt[lo - 1] + (h - lo) * (srt[min(lo, len(srt) - 1)] - srt[lo - 1])

    assert got == [pytest.approx(expect(p)) for p in (0.0, 0.1, 0.25, 0.5, 0.9, 1.0)]


def test_describe_numeric_approx_ranks(spark):
    df = spark.createDataFrame([(i,) for i in range(1000)], "x bigint")
    r = describe_numeric_approx(df).first()
    assert r["count"] == 1000 and r["min"] == 0 and r["max"] == 999
    for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        assert abs(r[q] - p * 1000) <= 10


def test_column_info_and_shape(spark):
    df = spark.createDataFrame([(1, None, 1.5), (2, "x", NAN)], "a bigint, b string, c double")
    got = [tuple(r) for r in column_info(df).collect()]
    assert got == [(1, "a", "bigint", 2), (2, "b", "string", 1), (3, "c", "double", 1)]
    assert tuple(table_shape(df).first()) == (2, 3)


def test_head_rows_skips_copies(spark):
    rows = [(7, "x")] * 50 + [(3, "a"), (3, "a"), (9, "b"), (1, "c"), (5, "d"), (8, "e")]
    df = spark.createDataFrame(rows, "seq bigint, v string").repartition(5)
    got = [(r["pos"], r["seq"]) for r in head_rows(df).collect()]
    assert got == [(1, 1), (2, 3), (3, 5), (4, 7), (5, 8)]


@pytest.mark.parametrize("budget, kept", [(20, 1), (21, 2), (100, 2)])
def test_sample_by_bytes(spark, budget, kept):
    lines = spark.createDataFrame([(1, "a" * 9), (2, "b" * 9), (3, "c" * 9)], "seq bigint, line string")
    assert sample_by_bytes(lines, budget, bucket_width=2).count() == kept


def test_quarantine_rules(spark):
    rows = [
        (1, "22/Jan/2019:03:56:14 +0330", "GET", "200", 1),
        (2, "junk", "GET", "200", 1),
        (3, "22/Jan/2019:03:56:14 +0330", "get", "200", 1),
        (4, "22/Jan/2019:03:56:14 +0330", "GET", "20x", 1),
        (5, "22/Jan/2019:03:56:14 +0330", "GET", "200", -4),
        (6, "22/Jan/2019:03:56:14 +0330", "GET", "200", None),
    ]
    df = spark.createDataFrame(rows, "seq bigint, datetime string, method string, status string, size_in_bytes bigint")
    clean, bad = split_valid_requests(df)
    assert sorted(r["seq"] for r in clean.collect()) == [1, 6]
    assert {r["seq"]: r["reason"] for r in bad.collect()} == {
        2: "bad_timestamp", 3: "bad_method", 4: "bad_status", 5: "bad_size"
    }
