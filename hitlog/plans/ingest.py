"""Ingest jobs: lines to request and reject tables, resumable batches, upserts, validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.operators.cleaning import split_valid_requests
from hitlog.operators.parse import REJECT_COLUMNS, REQUEST_COLUMNS, classify_lines, distinct_rows, recover_common_format, without_copies
from hitlog.sources.parquet_chunks import write_parquet_chunks
from hitlog.sources.tables import path_exists, stored
from hitlog.sources.text import scan_log_lines, with_file_seq


def lines_from_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``(seq, source, line)`` from text files, globs or folders, in file order."""
    return with_file_seq(scan_log_lines(spark, paths)).select("seq", "source", "line")


def ingest_logs(
    lines: DataFrame,
    requests_path: str,
    rejects_path: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Parse ``(seq, line)`` rows into requests and rejects and write both; return requests read back.

    Copies of a ``seq`` count once.  Every distinct ``seq`` lands in exactly one
    table.  Lines are classified once and stored in the checkpoint folder, so
    the two writes share one parse.  Files hold at most 250,000 rows; existing
    outputs are an error unless ``mode`` says otherwise.
    """
    spark = lines.sparkSession
    classified = stored(classify_lines(without_copies(lines, "seq", "line")), "classified")
    ok = F.col("reason").isNull()
    write_parquet_chunks(classified.where(ok).select(*REQUEST_COLUMNS), requests_path, mode)
    write_parquet_chunks(classified.where(~ok).select(*REJECT_COLUMNS), rejects_path, mode)
    return spark.read.parquet(requests_path)


def ingest_all_servers(lines: DataFrame, requests_path: str, rejects_path: str, mode: str = "errorifexists") -> DataFrame:
    """As :func:`ingest_logs`, with the requests of servers that log no referer and agent.

    ``lines`` has ``source`` too, which both tables keep.  Recovered requests are those
    without a referer; lines that still don't parse keep or get a reason.
    """
    rows = stored(recover_common_format(classify_lines(without_copies(lines, "seq", "source", "line"))), "classified")
    parsed = F.col("reason").isNull()
    write_parquet_chunks(rows.where(parsed).drop("line", "reason"), requests_path, mode)
    write_parquet_chunks(rows.where(~parsed).select("seq", "source", "line", "reason"), rejects_path, mode)
    return lines.sparkSession.read.parquet(requests_path)


# ---- resumable batch ingest ---------------------------------------------------


def arrival_batches(lines: DataFrame, arrival_col: str = "received_at", batch_minutes: int = 60) -> DataFrame:
    """Add ``batch``: the arrival window of each line, a deterministic batch number."""
    width = int(batch_minutes) * 60 * 1_000_000
    return lines.withColumn(
        "batch", F.floor(F.unix_micros(F.col(arrival_col)) / F.lit(width)).cast("bigint")
    )


def _committed(spark: SparkSession, state_path: str) -> set[int]:
    if not path_exists(spark, state_path):
        return set()
    return {r["batch"] for r in spark.read.json(state_path).select("batch").collect()}


def ingest_in_batches(
    lines: DataFrame,
    requests_path: str,
    rejects_path: str,
    state_path: str,
    arrival_col: str = "received_at",
    batch_minutes: int = 60,
    max_batches: int | None = None,
) -> int:
    """Ingest lines batch by batch in arrival order; safe to stop and restart at any point.

    Each batch is written to its own ``batch=<n>`` folder of the request and
    reject tables with a dynamic partition overwrite, so a half-written batch
    is simply written again.  Only after both writes succeed is the batch
    recorded in ``state_path``; a restart skips recorded batches.  Lines whose
    ``seq`` an earlier recorded batch already wrote are dropped, so late copies
    add nothing.  ``max_batches`` limits the batches run by this call.
    Returns the number of batches written.
    """
    spark = lines.sparkSession
    width = int(batch_minutes) * 60 * 1_000_000
    server = F.col("source") if "source" in lines.columns else F.lit(None).cast("string")
    batched = arrival_batches(lines.select("seq", "line", arrival_col, server.alias("_server")), arrival_col, batch_minutes)
    # The batch list is one row per arrival window: small.
    all_batches = sorted(r["batch"] for r in batched.select("batch").distinct().collect())
    done = _committed(spark, state_path)
    written = 0
    for b in all_batches:
        if b in done:
            continue
        if max_batches is not None and written >= max_batches:
            break
        # The arrival window as a range of the arrival column, so the scan
        # reads only the row groups that can hold it.
        start, end = F.timestamp_micros(F.lit(b * width)), F.timestamp_micros(F.lit((b + 1) * width))
        window = (F.col(arrival_col) >= start) & (F.col(arrival_col) < end)
        batch = batched.where(window & (F.col("batch") == b))
        # A seq belongs to the earliest batch it arrives in.
        batch = stored(distinct_rows(batch, "seq", "line", "batch", "_server"), "arrivals")
        if done:
            seen = []
            for p in (requests_path, rejects_path):
                if path_exists(spark, p):
                    seen.append(
                        spark.read.parquet(p).where(F.col("batch").isin(sorted(done))).select("seq")
                    )
            # Each server numbers its lines in a range of its own: one range per server.
            ranges = batch.groupBy("_server").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).collect()
            if seen and ranges:
                prior = seen[0] if len(seen) == 1 else seen[0].unionByName(seen[1])
                # Written files are sorted by seq, so these ranges skip the row
                # groups of earlier batches that cannot hold a repeat.
                prior = prior.where(reduce(or_, [F.col("seq").between(r["lo"], r["hi"]) for r in ranges]))
                batch = batch.join(prior, "seq", "left_anti")
        classified = stored(classify_lines(batch.drop("_server")), "classified")
        ok = F.col("reason").isNull()
        (
            classified.where(ok)
            .select(*REQUEST_COLUMNS, "batch")
            .sortWithinPartitions("seq")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .option("maxRecordsPerFile", 250_000)
            .parquet(requests_path)
        )
        (
            classified.where(~ok)
            .select(*REJECT_COLUMNS, "batch")
            .sortWithinPartitions("seq")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(rejects_path)
        )
        spark.createDataFrame([(int(b),)], "batch bigint").coalesce(1).write.mode("append").json(state_path)
        done.add(b)
        written += 1
    return written


def committed_table(spark: SparkSession, path: str, state_path: str) -> DataFrame:
    """Rows of a batch-written table that belong to recorded batches."""
    done = sorted(_committed(spark, state_path))
    return spark.read.parquet(path).where(F.col("batch").isin(done)).drop("batch")


# ---- upsert and validation ----------------------------------------------------


def merge_requests_into_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per ``seq`` of either table; an update replaces the history row whole.

    Both sides keep one row per ``seq``.  Idempotent: merging the same updates
    again gives the same table.
    """
    cols = history.columns
    hist = without_copies(history, *cols)
    new = without_copies(updates, *cols)
    return hist.join(new.select("seq"), "seq", "left_anti").select(*cols).unionByName(new)


def write_history(merged: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a merged history table (a new version folder) and read it back."""
    write_parquet_chunks(merged, path, mode)
    return merged.sparkSession.read.parquet(path)


def quarantine_bad_requests(
    requests: DataFrame, clean_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Validate stored requests (one row per ``seq``); write clean rows and the quarantine.

    Returns the quarantine read back: ``seq``, the stored ``datetime`` and
    ``reason``.
    """
    spark = requests.sparkSession
    rows = requests.distinct()
    clean, quarantine = split_valid_requests(rows)
    write_parquet_chunks(clean, clean_path, mode)
    write_parquet_chunks(quarantine.select("seq", "datetime", "reason"), quarantine_path, mode)
    return spark.read.parquet(quarantine_path)
