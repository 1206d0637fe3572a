"""Streams that stop and start again give what one pass over all requests gives."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hitlog.operators.sessions import sessionize
from hitlog.sources.tables import fresh_path
from hitlog.streaming import changelog, ingest, page_assets, sessions, starting, traffic

SCHEMA = "client string, ts timestamp, size_in_bytes long"
T0 = dt.datetime(2026, 3, 2)


def _rows(week):
    """A busy and a quiet client; each week's requests also reach a few hours into the week before."""
    busy = [("busy", T0 + dt.timedelta(days=7 * week, minutes=13 * i - 100), i) for i in range(60)]
    return busy + [("quiet", T0 + dt.timedelta(days=7 * week, minutes=50 * i), None) for i in range(4)]


def _run_weeks(spark, monkeypatch, module, start, weeks=4):
    # A snapshot after every second batch, so that reading goes through one.
    monkeypatch.setattr(module, "batch_writer", lambda sink, merge: changelog.batch_writer(sink, merge, 2))
    base = fresh_path(spark, "stream-test")
    for week in range(weeks):
        rows = _rows(week)
        if week == 1:  # dated years ahead, and years late
            rows += [("busy", T0 + dt.timedelta(days=2000), 7), ("quiet", T0 - dt.timedelta(days=2000), 7)]
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{base}/in/week={week}")
        query = start(spark.readStream.schema(SCHEMA).parquet(f"{base}/in/*"), f"{base}/out", f"{base}/checkpoint")
        ingest.await_all_rows(query)
        assert query.lastProgress["stateOperators"] == []
    return f"{base}/out", spark.read.schema(SCHEMA).parquet(f"{base}/in/*")


def test_hourly_traffic_resumes_and_counts_any_date(spark, monkeypatch):
    out, rows = _run_weeks(spark, monkeypatch, traffic, traffic.start_hourly_traffic)
    want = rows.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count("*"), F.sum(F.coalesce("size_in_bytes", F.lit(0))), F.count_distinct("client")
    )
    assert sorted(map(tuple, traffic.read_hourly_traffic(spark, out).collect())) == sorted(map(tuple, want.collect()))


def test_session_counts_resume_and_count_any_date(spark, monkeypatch):
    out, rows = _run_weeks(spark, monkeypatch, sessions, sessions.start_session_counts)
    rows = rows.select("client", F.col("ts").alias("datetime"), F.monotonically_increasing_id().alias("seq"))
    want = sessionize(rows, 20, "per_client").groupBy("client", "session_id")
    want = want.agg(F.min("datetime"), F.max("datetime"), F.count("*")).drop("session_id")
    assert sorted(map(tuple, sessions.read_session_counts(spark, out).collect())) == sorted(map(tuple, want.collect()))


def _pages_of(requests):
    """Each asset with its latest page, by plain search."""
    found = {}
    for seq, client, method, request, at, received in requests:
        path = request.split("?")[0]
        if path.endswith(page_assets.ASSET_ENDINGS) and received <= at + 172_800:
            pages = [
                (at2, seq2, request2.split("?")[0])
                for seq2, client2, method2, request2, at2, received2 in requests
                if client2 == client and method2 == "GET" and at - 30 <= at2 <= at and received2 <= at2 + 172_800
                and not request2.split("?")[0].endswith(page_assets.ASSET_ENDINGS)
            ]
            if pages:
                at2, seq2, page = max(pages)
                found[seq] = (seq2, client, page, path, (at - at2) * 1000)
    return found


def test_assets_meet_their_latest_page(spark):
    """Made-up requests in arrival order: late ones, copies, one dated years ahead; a restart after each batch."""
    rng, base = random.Random(6), fresh_path(spark, "assets")
    names = ["/a", "/b?x=1.js", "/c.js", "/d.png?v=2", "/E.JS"]
    requests = []
    for seq in range(900):
        received = seq * 600
        at = received - rng.choice([0, 5, 20, 30, 31, 600, 172_800, 172_801])
        requests.append((seq, rng.choice("xy"), rng.choice(["GET", "GET", "GET", "POST"]), rng.choice(names), at // 7200 * 7200 + rng.randint(-40, 0), received))
    requests[300] = (300, "x", "GET", "/ahead", 90_000_000, 180_000)
    requests[700] = (700, "x", "GET", "/ahead.js", 90_000_003, 420_000)
    schema = "seq long, client string, method string, request string, ts timestamp, received_at timestamp"
    held = []
    for i in range(0, 900, 225):
        rows = [(*r[:4], T0 + dt.timedelta(seconds=r[4]), T0 + dt.timedelta(seconds=r[5])) for r in [*requests[i : i + 225], *requests[max(i - 3, 0) : i]]]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/in")
        stream = spark.readStream.schema(schema).parquet(f"{base}/in")
        query = page_assets.start_page_assets(stream, f"{base}/out", f"{base}/checkpoint")
        ingest.await_all_rows(query)
        held.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
        ingest.await_all_rows(page_assets.start_late_requests(stream, f"{base}/late", f"{base}/checkpoint-late"))
    got = {r.asset_seq: tuple(r)[1:] for r in page_assets.read_page_assets(spark, f"{base}/out").collect()}
    assert got == _pages_of(requests) and got[700] == (300, "x", "/ahead", "/ahead.js", 3000) and len(got) > 50
    late = {r.seq for r in spark.read.parquet(f"{base}/late").collect()}
    assert late == {r[0] for r in requests if r[5] > r[4] + 172_800}
    # Old groups are released: state doesn't grow with the stream.
    assert held[-1] < 0.8 * 900


def test_lines_that_come_too_late_are_reported(spark):
    """Made-up lines: one comes 47 hours behind the newest, another five days."""
    base = fresh_path(spark, "late-lines")

    def arrive(*rows):
        lines = [(seq, "web-01", T0 + dt.timedelta(hours=hours), "x") for seq, hours in rows]
        spark.createDataFrame(lines, ingest.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
        stream = ingest.read_line_stream(spark, f"{base}/in")
        ingest.await_all_rows(ingest.start_ingest_stream(stream, f"{base}/out", f"{base}/checkpoint"))

    arrive((1, 200))
    arrive((2, 153), (3, 201))
    with pytest.raises(ingest.LateRowsError, match="1 rows"):
        arrive((4, 80), (5, 202))
    assert sorted(r.seq for r in ingest.read_ingested_rejects(spark, f"{base}/out").collect()) == [1, 2, 3, 5]


def test_many_small_files_make_one_batch(spark):
    """Made-up lines in twelve files: each batch saves state, so their number follows the bytes and not the files."""
    base = fresh_path(spark, "small-files")
    lines = spark.range(120).select(F.col("id").alias("seq"), F.lit("web-01").alias("source"), F.lit(T0).alias("received_at"), F.lit("x").alias("line"))
    lines.repartition(12).write.parquet(f"{base}/in")

    def batches(limit):
        stream = ingest.read_line_stream(spark, f"{base}/in", bytes_per_batch=limit)
        query = ingest.start_ingest_stream(stream, f"{base}/out-{limit}", f"{base}/checkpoint-{limit}")
        ingest.await_all_rows(query)
        assert ingest.read_ingested_rejects(spark, f"{base}/out-{limit}").count() == 120
        return sum(p["numInputRows"] > 0 for p in query.recentProgress)

    assert batches(1 << 20) == 1 and batches(8000) > 1


def test_batches_save_few_parts_and_none_without_rows(spark):
    """Made-up lines in two arrivals, in a session with many shuffle partitions."""
    base, name = fresh_path(spark, "few-parts"), "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "60")
    try:
        for day in (0, 5):
            lines = [(day + i, "web-01", T0 + dt.timedelta(days=day, hours=i), "x") for i in range(3)]
            spark.createDataFrame(lines, ingest.LINE_SCHEMA).write.mode("append").parquet(f"{base}/in")
            query = ingest.start_ingest_stream(ingest.read_line_stream(spark, f"{base}/in"), f"{base}/out", f"{base}/checkpoint")
            ingest.await_all_rows(query)
            assert [p["numInputRows"] for p in query.recentProgress if p["stateOperators"]] == [3]
            assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == starting.MAX_PARTS
        assert spark.conf.get(name) == "60"
    finally:
        spark.conf.set(name, before)
    assert ingest.read_ingested_rejects(spark, f"{base}/out").count() == 6


def test_ingest_keeps_state_on_disk_and_drops_copies_after_a_restart(spark):
    """Made-up lines; every seq of the first run comes again in the second."""
    base = fresh_path(spark, "disk-state")
    for run in (1, 2):
        rows = [(i, "web-01", T0 + dt.timedelta(minutes=i), "no request") for i in range(100 * run)]
        spark.createDataFrame(rows, ingest.LINE_SCHEMA).write.parquet(f"{base}/in/run={run}")
        query = ingest.start_ingest_stream(ingest.read_line_stream(spark, f"{base}/in/*"), f"{base}/out", f"{base}/checkpoint")
        ingest.await_all_rows(query)
        assert any("rocksdb" in name for name in query.lastProgress["stateOperators"][0]["customMetrics"])
        seqs = [r.seq for r in ingest.read_ingested_rejects(spark, f"{base}/out").collect()]
        assert sorted(seqs) == list(range(100 * run))


def test_asset_state_does_not_grow_with_clients(spark):
    """Three hundred made-up clients that each ask for a page and its script within one hour."""
    base = fresh_path(spark, "asset-clients")
    at = T0 + dt.timedelta(minutes=5)
    rows = [(2 * i + n, f"c{i}", "GET", path, at, at) for i in range(300) for n, path in enumerate(("/a", "/a.js"))]
    schema = "seq long, client string, method string, request string, ts timestamp, received_at timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/in")
    query = page_assets.start_page_assets(spark.readStream.schema(schema).parquet(f"{base}/in"), f"{base}/out", f"{base}/checkpoint")
    ingest.await_all_rows(query)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= page_assets.CLIENT_GROUPS
    got = {(r.asset_seq, r.page_seq) for r in page_assets.read_page_assets(spark, f"{base}/out").collect()}
    assert got == {(2 * i + 1, 2 * i) for i in range(300)}
