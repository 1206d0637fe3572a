"""Merging requests into sessions, chunk by chunk, equals one pass over all of them."""

import random

from pyspark.sql import functions as F

from hitlog.streaming.sessions import _merging

GAP = 20


def _batch(instants):
    out, start, prev, n = [], None, None, 0
    for t in sorted(instants):
        if prev is not None and t - prev > GAP * 60:
            out.append((start, prev, n))
            start, n = None, 0
        if start is None:
            start = t
        prev, n = t, n + 1
    return [*out, (start, prev, n)]


def test_chunked_merge_matches_batch(spark):
    """Two hundred made-up clients, each with up to six chunks that are merged one after another."""
    rng = random.Random(7)
    step = rng.choice
    cases = {f"c{i}": [[rng.randint(0, 25) * step([60, 600, 1199]) for _ in range(rng.randint(0, 12))] for _ in range(6)] for i in range(200)}
    cases["edge"] = [[0], [2401], [1200]]
    merge, merged = _merging(GAP), None
    for k in range(6):
        rows = [(c, t, t, 1) for c, chunks in cases.items() for t in (chunks[k] if k < len(chunks) else [])]
        new = spark.createDataFrame(rows, "client string, s long, e long, num_requests long").select(
            "client", F.timestamp_seconds("s").alias("session_start"), F.timestamp_seconds("e").alias("session_end"), "num_requests"
        )
        merged = merge(new if merged is None else merged.unionByName(merge(new))).checkpoint()
    got = {}
    for r in merged.select("client", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "num_requests").collect():
        got.setdefault(r[0], []).append(tuple(r)[1:])
    assert {c: sorted(s) for c, s in got.items()} == {c: _batch(sum(chunks, [])) for c, chunks in cases.items() if any(chunks)}
    assert sorted(got["edge"]) == [(0, 1200, 2), (2401, 2401, 1)]
