"""Approximate answers stay within their stated error of the exact answer."""

import duckdb
import pytest

from hitlog.plans import table_jobs

from .compare import duckdb_result

TS = (
    "CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
    ":[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END"
)


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, tables_dir):
    return f"{tables_dir}/{request.param}"


def test_distinct_clients_per_day_within_5_percent(spark, folder):
    exact = duckdb_result(
        folder,
        f"SELECT CAST({TS} AS DATE) AS day, count(DISTINCT client) AS n FROM request_log "
        f"WHERE {TS} IS NOT NULL GROUP BY 1",
    )
    want = {r.day: r.n for r in exact.itertuples()}
    got = {r["day"]: r["clients_estimate"] for r in table_jobs.approx_distinct_clients_per_day(spark, folder).collect()}
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_heavy_clients_bounds(spark, folder):
    exact = duckdb_result(folder, "SELECT client, count(DISTINCT seq) AS n FROM request_log GROUP BY 1")
    counts = dict(zip(exact["client"], exact["n"]))
    total = sum(counts.values())
    got = {r["client"]: r["requests_estimate"] for r in table_jobs.approx_heavy_clients(spark, folder).collect()}
    for client, n in counts.items():
        if n > 0.01 * total:
            assert client in got
        if n < 0.005 * total:
            assert client not in got
    for client, est in got.items():
        assert abs(est - counts[client]) <= 0.001 * total


def test_session_size_quantiles_ranks(spark, folder):
    sizes = sorted(r["num_requests"] for r in table_jobs.requests_per_session(spark, folder).collect())
    row = table_jobs.approx_session_size_quantiles(spark, folder).first()
    assert row["sessions"] == len(sizes)
    n = len(sizes)
    for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        v = row[col]
        lo = sum(1 for s in sizes if s < v) + 1
        hi = sum(1 for s in sizes if s <= v)
        target = p * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_describe_approx_quartile_ranks(spark, folder):
    exact = duckdb_result(folder, "SELECT seq, size_in_bytes FROM request_log")
    got = {r["column_name"]: r for r in table_jobs.describe_numeric_approx(spark, folder).collect()}
    for col in ("seq", "size_in_bytes"):
        values = sorted(v for v in exact[col].dropna().tolist())
        n = len(values)
        r = got[col]
        assert r["count"] == n and r["min"] == values[0] and r["max"] == values[-1]
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            v = r[q]
            assert v in set(values)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def _path_class(request):
    path = request.split("?", 1)[0]
    ending = path.rsplit(".", 1)[-1].lower() if "." in path.rsplit("/", 1)[-1] else None
    if path.startswith("/static/") or ending in ("css", "js", "svg", "ico", "png", "jpg", "jpeg", "gif", "webp", "woff", "woff2", "map"):
        return "static"
    if path.startswith("/api/") or path == "/api":
        return "api"
    return "page"


def test_bytes_quantiles_by_path_class_ranks(spark, folder):
    exact = duckdb_result(
        folder, "SELECT DISTINCT seq, request, size_in_bytes FROM request_log WHERE size_in_bytes IS NOT NULL"
    )
    sizes = {}
    for r in exact.itertuples():
        if r.request is None:
            continue
        sizes.setdefault(_path_class(r.request), []).append(int(r.size_in_bytes))
    got = {r["path_class"]: r for r in table_jobs.bytes_quantiles_by_path_class(spark, folder).collect()}
    assert {k for k in got if k is not None} == set(sizes)
    for cls, values in sizes.items():
        values.sort()
        n = len(values)
        row = got[cls]
        assert row["requests"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = row[col]
            lo = sum(1 for s in values if s < v) + 1
            hi = sum(1 for s in values if s <= v)
            assert lo - 0.001 * n - 1 <= p * n <= hi + 0.001 * n + 1
