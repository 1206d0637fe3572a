"""Gaps and sessions on the hand-made eight-request log, and against a brute force."""

import datetime as dt

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hitlog.functions.grammar import parse_log_timestamp
from hitlog.operators.cleaning import drop_incomplete_rows
from hitlog.operators.features import min_max_scale, one_hot_encode
from hitlog.operators.ordering import exclusive_prefix_sums, partitioned_checkpoint
from hitlog.operators.reports import top_sessions
from hitlog.operators.sessions import (
    add_client_gap,
    add_client_time_position,
    add_request_delta,
    sessionize,
)

# seq, client, time of day on 22/Jan/2019 at +0330, method, size, then expected
# delta ms, session, in-session ms.
CASES = [
    (1, "10.0.0.2", "10:00:00", "GET", 100, None, "10.0.0.2_1", 0.0),
    (2, "10.0.0.1", "10:00:05", "GET", 200, 5000.0, "10.0.0.1_0", 0.0),
    (3, "10.0.0.1", "10:20:05", "POST", 300, 1200000.0, "10.0.0.1_0", 1200000.0),
    (4, "10.0.0.1", "10:40:06", "GET", 400, 1201000.0, "10.0.0.1_1", 0.0),
    (5, "10.0.0.2", "10:10:00", "HEAD", 0, -1806000.0, "10.0.0.2_1", 600000.0),
    (6, "10.0.0.10", "10:41:00", "GET", 500, 1860000.0, "10.0.0.10_1", 0.0),
    (7, "10.0.0.10", "10:41:00", "GET", 600, 0.0, "10.0.0.10_1", 0.0),
    (8, "10.0.0.2", "11:30:00", "POST", 1000, 2940000.0, "10.0.0.2_2", 0.0),
]

LAYOUTS = [
    {},
    {"bucket_minutes": 1, "client_groups": 1, "order_bucket": 2},
    {"bucket_minutes": 7, "client_groups": 3, "order_bucket": 3},
]


def _requests(spark):
    rows = [(s, c, f"22/Jan/2019:{t} +0330", m, z) for s, c, t, m, z, *_ in CASES]
    df = spark.createDataFrame(rows, "seq bigint, client string, datetime string, method string, size_in_bytes bigint")
    return df.withColumn("datetime", parse_log_timestamp(F.col("datetime")))


def _run(spark, layout):
    df = add_request_delta(_requests(spark), bucket_width=layout.get("order_bucket", 1 << 20))
    kw = {k: v for k, v in layout.items() if k in ("bucket_minutes", "client_groups")}
    return sessionize(df, 20, **kw)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_fixture_sessions(spark, layout):
    got = {r["seq"]: r for r in _run(spark, layout).collect()}
    for seq, _, _, _, _, delta, session, in_session in CASES:
        r = got[seq]
        assert r["datetime_delta_ms"] == delta
        assert r["session_global_id"] == session
        assert r["datetime_delta_ms_in_session"] == in_session


def test_fixture_features_and_ranking(spark):
    kept = drop_incomplete_rows(_run(spark, {}))
    assert sorted(r["seq"] for r in kept.collect()) == [2, 3, 4, 5, 6, 7, 8]
    scaled = {r["seq"]: r for r in min_max_scale(kept, ["size_in_bytes", "datetime_delta_ms"]).collect()}
    assert [scaled[s]["size_in_bytes"] for s in range(2, 9)] == [0.2, 0.3, 0.4, 0.0, 0.5, 0.6, 1.0]
    assert [round(scaled[s]["datetime_delta_ms"], 6) for s in range(2, 9)] == [
        0.381584, 0.633375, 0.633586, 0.0, 0.772440, 0.380531, 1.0
    ]
    enc = one_hot_encode(kept, ["method"])
    assert enc.columns[:3] == ["method_GET", "method_HEAD", "method_POST"]
    sums = enc.agg(*[F.sum(c) for c in enc.columns[:3]]).first()
    assert list(sums) == [4.0, 1.0, 2.0]
    top = [(r["session_global_id"], r["num_requests"]) for r in top_sessions(kept, 50).orderBy("rank").collect()]
    assert top == [("10.0.0.10_1", 2), ("10.0.0.1_0", 2), ("10.0.0.1_1", 1), ("10.0.0.2_1", 1), ("10.0.0.2_2", 1)]


def _brute_force(rows, gap_ms):
    pdf = pd.DataFrame(rows, columns=["seq", "client", "t"]).sort_values(["client", "t", "seq"], kind="stable")
    pdf["prev"] = pdf.groupby("client")["t"].shift()
    pdf["gap"] = (pdf["t"] - pdf["prev"]) * 1000.0
    pdf["brk"] = (pdf["gap"] > gap_ms).astype(int)
    pdf["n"] = pdf["brk"].cumsum()
    pdf["n_client"] = pdf.groupby("client")["brk"].cumsum()
    pdf["pos"] = range(1, len(pdf) + 1)
    pdf["in"] = pdf["gap"].where(pdf["brk"] == 0).fillna(0.0)
    return pdf.set_index("seq")


row_st = st.lists(
    st.tuples(st.sampled_from(["a", "b", "ab", "B", "a b", "ä", "10.0.0.1", "10.0.0.10"]), st.integers(0, 20_000)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=row_st, bucket=st.sampled_from([1, 3, 60]), groups=st.sampled_from([1, 2, 8]))
def test_sessions_match_brute_force(spark, rows, bucket, groups):
    base = dt.datetime(2026, 3, 2)
    data = [(i, c, base + dt.timedelta(seconds=s)) for i, (c, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, client string, datetime timestamp").repartition(3)
    exp = _brute_force([(i, c, s) for i, (c, s) in enumerate(rows)], 20 * 60 * 1000)
    g = sessionize(df, 20, bucket_minutes=bucket, client_groups=groups, keep_gap=True).collect()
    p = sessionize(df, 20, numbering="per_client", bucket_minutes=bucket, client_groups=groups).collect()
    pos = add_client_time_position(df, bucket_minutes=bucket, client_groups=groups).collect()
    gaps = add_client_gap(df, bucket_minutes=bucket).collect()
    for r in g:
        e = exp.loc[r["seq"]]
        assert r["session_global_id"] == f"{e['client']}_{e['n']}"
        assert r["datetime_delta_ms_in_session"] == e["in"]
    for r in p:
        e = exp.loc[r["seq"]]
        assert r["session_id"] == f"{e['client']}_{e['n_client']}"
    for r in pos:
        assert r["pos"] == exp.loc[r["seq"]]["pos"]
    for r in gaps:
        e = exp.loc[r["seq"]]
        assert (r["gap_ms"] is None and pd.isna(e["gap"])) or r["gap_ms"] == e["gap"]


def test_prefix_sums_over_shared_prefix_and_null_keys(spark):
    keys = [None] + [f"2001:db8::{i:x}" for i in range(300)]
    df = spark.createDataFrame([(k, i % 7) for i, k in enumerate(keys)], "k string, v bigint")
    got = {r["k"]: r["v_before"] for r in exclusive_prefix_sums(df, ["k"], ["v"], groups=4).collect()}
    ordered = [None] + sorted(k for k in keys if k is not None)
    value = {k: i % 7 for i, k in enumerate(keys)}
    running = 0
    for k in ordered:
        assert got[k] == running
        running += value[k]


def test_stored_rows_stay_where_they_are(spark):
    """Grouping stored rows by the keys that they were dealt by needs no shuffle."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    rows = partitioned_checkpoint(spark.range(1000).withColumn("k", F.col("id") % 7).repartition("k"))
    groups = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    assert "Exchange" not in groups._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["n"] for r in groups.collect()) == [142] + [143] * 6
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive
