"""As-of joins, rolling counts and overlapping intervals against plain loops over made-up rows."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from hitlog.operators.asof import join_as_of
from hitlog.operators.intervals import join_overlapping, sessions_in_error_bursts
from hitlog.operators.rolling import clients_over_limit, rolling_counts

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _at(seconds):
    return START + timedelta(seconds=seconds)


def _back(ts):
    """Seconds since the start of a timestamp that Spark returned in local time."""
    return None if ts is None else round((ts.astimezone(timezone.utc) - START).total_seconds())


@pytest.mark.parametrize("bucket_minutes", [1, 60, 100_000])
def test_as_of_join_matches_plain_search(spark, bucket_minutes):
    rng = random.Random(1)
    left = [(i, "busy" if i % 3 else rng.choice("ab"), rng.randint(0, 40_000)) for i in range(600)]
    right = [(rng.choice(["busy", "a", "c"]), rng.choice([rng.randint(0, 40_000), left[rng.randint(0, 599)][2]]), rng.choice("xyz")) for _ in range(60)]
    right += [(right[0][0], right[0][1], label) for label in "zyx"]  # several at one time
    requests = spark.createDataFrame([(i, k, _at(t)) for i, k, t in left], "seq long, client string, datetime timestamp")
    verdicts = spark.createDataFrame([(k, _at(t), v) for k, t, v in right], "client string, reviewed_at timestamp, label string")
    found = join_as_of(requests, verdicts, "client", "datetime", "reviewed_at", bucket_minutes).collect()

    def held(client, t):
        known = [(-when, label) for k, when, label in right if k == client and when <= t]
        return (-min(known)[0], min(known)[1]) if known else (None, None)

    assert sorted((r.seq, _back(r.reviewed_at), r.label) for r in found) == [(i, *held(k, t)) for i, k, t in left]


def test_as_of_join_without_right_rows(spark):
    requests = spark.createDataFrame([(1, "a", _at(0))], "seq long, client string, datetime timestamp")
    none = spark.createDataFrame([], "client string, reviewed_at timestamp, label string")
    row = join_as_of(requests, none, "client", "datetime", "reviewed_at").first()
    assert (row.seq, row.label, row.reviewed_at) == (1, None, None)


@pytest.mark.parametrize("bucket_minutes", [1, 7, 60, 10_000])
def test_rolling_counts_do_not_depend_on_buckets(spark, bucket_minutes):
    rng = random.Random(2)
    rows = [("busy" if i % 4 else "other", rng.choice([rng.randint(0, 3000), 300, 600, 601])) for i in range(500)]
    df = spark.createDataFrame([(c, _at(t)) for c, t in rows], "client string, datetime timestamp")
    got = {(r.client, _back(r.datetime)): (r.requests, r.in_window) for r in rolling_counts(df, 5, bucket_minutes=bucket_minutes).collect()}
    assert got == {(c, t): (rows.count((c, t)), sum(k == c and t - 300 < u <= t for k, u in rows)) for c, t in set(rows)}


def test_exactly_the_limit_is_allowed(spark):
    rows = [("a", _at(0))] * 20 + [("b", _at(0))] * 20 + [("b", _at(299))] + [("c", _at(0))] * 20 + [("c", _at(300))]
    (row,) = clients_over_limit(spark.createDataFrame(rows, "client string, datetime timestamp"), 5, 20).collect()
    assert (row.client, row.peak_requests, row.requests_over, _back(row.peak_at)) == ("b", 21, 1, 299)


def test_overlaps_match_plain_search(spark):
    """Spans from none to years long, many of which only touch."""
    rng = random.Random(3)
    lengths = [0, 1, 59, 60, 61, 3600, 90_000, 90_000_000]
    spans = [[(i, s := rng.randint(-200, 4000) * 60, s + rng.choice(lengths)) for i in range(150)] for _ in range(2)]
    spans[0].append((500, 100, 50))  # ends before it starts
    left, right = (
        spark.createDataFrame([(i, _at(s), _at(e)) for i, s, e in side], f"{n} long, {n}_start timestamp, {n}_end timestamp")
        for n, side in zip("ab", spans)
    )
    found = join_overlapping(left, right, ("a_start", "a_end"), ("b_start", "b_end"))
    expected = [(i, j) for i, s, e in spans[0] if s <= e for j, t, f in spans[1] if s <= f and t <= e]
    assert sorted((r.a, r.b) for r in found.collect()) == sorted(expected)


def test_edges_of_error_bursts(spark):
    """One server fails in minutes 1, 2 and 4; minute 3 has no request."""
    rows = [("web", "200", 0, "early"), ("web", "500", 60, "hit"), ("web", "503", 125, "hit"), ("web", "500", 240, "late")]
    rows += [("other", "200", 60, "starts"), ("other", "200", 180, "ends"), ("other", "200", 179, "inside")]
    # A fifth of the requests failing is no burst.
    rows += [("calm", s, 60, "calm") for s in ("500", "200", "200", "200", "200")]
    df = spark.createDataFrame([(s, st, _at(t), n) for s, st, t, n in rows], "source string, status string, datetime timestamp, session_global_id string")
    got = {(_back(r.burst_start), _back(r.burst_end), r.session_global_id, r.errors_met) for r in sessions_in_error_bursts(df).collect()}
    assert got == {(60, 180, "hit", 2), (60, 180, "starts", 0), (60, 180, "inside", 0), (60, 180, "calm", 0), (240, 300, "late", 1)}
