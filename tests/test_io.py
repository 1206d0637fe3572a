"""Text scanning, Parquet chunks, ingest jobs and history merges."""

import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hitlog.plans.ingest import (
    committed_table,
    ingest_in_batches,
    ingest_logs,
    lines_from_text,
    merge_requests_into_history,
)
from hitlog.sources.parquet_chunks import read_parquet_dir, write_parquet_chunks
from hitlog.sources.tables import fresh_path
from hitlog.sources.text import scan_log_lines

T = "[22/Jan/2019:03:56:14 +0330]"


def _local(spark, name):
    path = fresh_path(spark, name)
    assert path.startswith("/") or path.startswith("file:")
    return path.replace("file:", "")


def test_scan_numbers_lines_whatever_the_splits(spark):
    folder = _local(spark, "text")
    os.makedirs(folder)
    a = [f"line a{i} " + "x" * (i % 50) for i in range(3000)] + ["", "last"]
    with open(f"{folder}/web-01.log", "w") as f:
        f.write("\n".join(a) + "\n")
    with gzip.open(f"{folder}/edge-01.log.gz", "wt") as f:
        f.write("e1\n\ne3\n")
    results = []
    for split in (str(2 * 1024), str(128 * 1024 * 1024)):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            rows = scan_log_lines(spark, folder).select("source", "line_no", "line").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        results.append(sorted(tuple(r) for r in rows))
    assert results[0] == results[1]
    web = {r[1]: r[2] for r in results[0] if r[0] == "web-01"}
    assert [web[i + 1] for i in range(len(a))] == a
    assert sorted((r[1], r[2]) for r in results[0] if r[0] == "edge-01") == [(1, "e1"), (2, ""), (3, "e3")]


def test_only_line_feeds_end_lines(spark):
    folder = _local(spark, "returns")
    os.makedirs(folder)
    with open(f"{folder}/web.log", "wb") as out:
        out.write(b"one\rtwo\nthree\r\nfour")
    rows = scan_log_lines(spark, folder).select("line_no", "line").collect()
    assert sorted(map(tuple, rows)) == [(1, "one\rtwo"), (2, "three\r"), (3, "four")]


def test_chunks_keep_every_row(spark):
    df = spark.createDataFrame([(i,) for i in range(6)], "seq bigint").coalesce(1)
    path = fresh_path(spark, "chunks")
    write_parquet_chunks(df, path, rows_per_file=3)
    files = [f for f in os.listdir(path.replace("file:", "")) if f.endswith(".parquet")]
    assert len(files) == 2
    assert sorted(r["seq"] for r in read_parquet_dir(spark, path).collect()) == list(range(6))
    with pytest.raises(AnalysisException):
        write_parquet_chunks(df, path)


def test_ingest_text_files(spark):
    folder = _local(spark, "ingest-text")
    os.makedirs(folder)
    # Log lines made up for the test.
    with open(f"{folder}/web-01.log", "w") as f:
        f.write(f'192.0.2.1 - - {T} "GET /a HTTP/1.1" 200 5 "-" "ua"\nbroken\n')
    with open(f"{folder}/web-02.log", "w") as f:
        f.write(f'192.0.2.2 - - {T} "GET /b HTTP/1.1" 200 6 "-" "ua"\n')
    lines = lines_from_text(spark, folder)
    out = fresh_path(spark, "ingest-out")
    req = ingest_logs(lines, f"{out}/requests", f"{out}/rejects")
    assert sorted(r["request"] for r in req.collect()) == ["/a", "/b"]
    rej = spark.read.parquet(f"{out}/rejects").collect()
    assert [(r["line"], r["reason"]) for r in rej] == [("broken", "no_match")]
    seqs = sorted(r["seq"] for r in lines.collect())
    assert seqs[0] < seqs[1] < seqs[2]
    with pytest.raises(AnalysisException):
        ingest_logs(lines, f"{out}/requests", f"{out}/rejects")


def test_batch_ingest_resumes_without_loss_or_copies(spark):
    import datetime as dt

    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(40):
        line = f'192.0.2.{i % 5} - - {T} "GET /p{i} HTTP/1.1" 200 {i} "-" "ua"' if i % 7 else "junk line"
        rows.append((i, base + dt.timedelta(hours=3 * i), line))
    rows.append((5, base + dt.timedelta(hours=15), rows[5][2]))
    lines = spark.createDataFrame(rows, "seq bigint, received_at timestamp, line string")
    out = fresh_path(spark, "batches")
    req, rej, state = f"{out}/r", f"{out}/j", f"{out}/s"
    assert ingest_in_batches(lines, req, rej, state, batch_minutes=24 * 60, max_batches=2) == 2
    ingest_in_batches(lines, req, rej, state, batch_minutes=24 * 60, max_batches=1)
    ingest_in_batches(lines, req, rej, state, batch_minutes=24 * 60)
    assert ingest_in_batches(lines, req, rej, state, batch_minutes=24 * 60) == 0
    got = sorted(r["seq"] for r in committed_table(spark, req, state).collect())
    bad = sorted(r["seq"] for r in committed_table(spark, rej, state).collect())
    assert got == [i for i in range(40) if i % 7]
    assert bad == [i for i in range(40) if not i % 7]


def test_merge_into_history_is_idempotent(spark):
    cols = "seq bigint, v string, size_in_bytes bigint"
    hist = spark.createDataFrame([(1, "old", None), (2, "old", 5), (2, "old", 5)], cols)
    new = spark.createDataFrame([(2, "new", 6), (3, "new", 7)], cols)
    once = merge_requests_into_history(hist, new)
    twice = merge_requests_into_history(once, new)
    expected = [(1, "old", None), (2, "new", 6), (3, "new", 7)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected
