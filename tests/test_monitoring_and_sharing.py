"""Feature drift and shared tables over made-up rows."""

import hashlib
import hmac
import random

import pytest
from pyspark.sql import functions as F

from hitlog.operators.monitoring import NUMBER_FEATURES, TEXT_FEATURES, feature_drift
from hitlog.operators.sharing import keyed_digest, shareable_requests


def test_drift_matches_plain_shares(spark):
    rng = random.Random(8)
    names = TEXT_FEATURES + NUMBER_FEATURES
    schema = ", ".join(f"{n} {'string' if n in TEXT_FEATURES else 'double'}" for n in names)

    def log(n, top):
        return [(*[rng.choice(["a", "b", None, "c"][:top]) for _ in TEXT_FEATURES], *[rng.choice([None, *range(top)]) for _ in NUMBER_FEATURES]) for _ in range(n)]

    old, new = log(300, 3), log(200, 4)
    frames = [spark.createDataFrame([tuple(float(v) if isinstance(v, int) else v for v in r) for r in rows], schema) for rows in (old, new)]
    got = {r.feature: r for r in feature_drift(*frames).collect()}
    for i, name in enumerate(names):
        a, b = ([r[i] for r in rows if name in TEXT_FEATURES or r[i] is not None] for rows in (old, new))
        if name in TEXT_FEATURES:
            distance = sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2
        else:
            distance = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})
        assert (got[name].history_rows, got[name].new_rows) == (len(a), len(b)) and got[name].distance == pytest.approx(distance)
    assert {r.distance for r in feature_drift(frames[0], frames[0]).collect()} == {0.0}
    assert {(r.new_rows, r.distance) for r in feature_drift(frames[0], frames[0].where("false")).collect()} == {(0, None)}


def test_shared_requests_hide_clients_and_rare_values(spark):
    rows = [(i, f"10.0.0.{i % 12}", "ES" if i % 12 < 9 else None, "GET", "/all?user=x" if i < 60 else "/rare", "200", 1, "agent") for i in range(66)]
    schema = "seq long, client string, country_code string, method string, request string, status string, size_in_bytes long, user_agent string"
    df = spark.createDataFrame(rows, schema).withColumn("datetime", F.current_timestamp())
    got = {r.seq: r for r in shareable_requests(df, "made-up key").collect()}
    assert len(got) == 66
    assert {r.path for r in got.values()} == {"/all", None} and got[65].path is None
    assert {r.country_code for r in got.values()} == {None} and {r.user_agent for r in got.values()} == {"agent"}
    for key in ("made-up key", "k" * 100):
        digest = spark.range(1).select(keyed_digest(F.lit("10.0.0.3"), key)).first()[0]
        assert digest == hmac.new(key.encode(), b"10.0.0.3", hashlib.sha256).hexdigest()
    assert got[3].client_id == got[15].client_id != got[4].client_id
    with pytest.raises(ValueError):
        shareable_requests(df, "")
