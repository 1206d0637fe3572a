"""Continuous ingest: arriving log lines to request and reject tables.

Lines arrive as files of ``(seq, source, received_at, line)`` rows.  Copies of a
``seq`` are dropped with state kept for the allowed lateness, lines are
classified as in batch ingest, and both outcomes go to one Parquet sink
partitioned by ``outcome``.  The file sink and the checkpoint make the stream
exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitlog.operators.parse import REJECT_COLUMNS, REQUEST_COLUMNS, classify_lines
from hitlog.streaming.starting import start_stream

LINE_SCHEMA = "seq bigint, source string, received_at timestamp, line string"
DEFAULT_LATENESS = "48 hours"


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None, bytes_per_batch: int | None = None
) -> DataFrame:
    """Streaming DataFrame of arriving line files (Parquet) in ``folder``.

    Every batch saves state in each shuffle partition, however few lines it has.  So where files
    are small or many, limit batches by ``bytes_per_batch`` and not by files.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(folder)


def classified_line_stream(lines: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Distinct-``seq`` lines with the request fields, ``reason`` and ``outcome``.

    A copy of a ``seq`` arriving within ``lateness`` of the latest arrival time
    seen is dropped; state older than that is released.  A line that comes later than
    that is left out, which :func:`await_all_rows` reports.
    """
    deduped = lines.withWatermark("received_at", lateness).dropDuplicatesWithinWatermark(["seq"])
    c = classify_lines(deduped)
    return c.withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("parsed")).otherwise(F.lit("rejected"))
    )


def start_ingest_stream(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start writing classified lines to ``sink`` (Parquet, partitioned by outcome)."""
    writer = (
        classified_line_stream(lines, lateness)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .partitionBy("outcome")
        .outputMode("append")
    )
    return start_stream(lines.sparkSession, writer, available_now, processing_time, state_on_disk=True)


class LateRowsError(RuntimeError):
    """A stream left out rows that came later than its lateness allows."""


def await_all_rows(query: StreamingQuery, poll_seconds: int = 5) -> None:
    """Wait until ``query`` ends, and fail if rows came too late to be counted.

    Such rows are in neither output.  Their files are still in the input folder, so the
    batch ingest can add them.
    """
    late: dict[int, int] = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(poll_seconds)
        for progress in query.recentProgress:
            late[progress["batchId"]] = sum(s["numRowsDroppedByWatermark"] for s in progress["stateOperators"])
    if total := sum(late.values()):
        raise LateRowsError(f"{total} rows came too late; batches {sorted(b for b, n in late.items() if n)}")


def read_ingested_requests(spark: SparkSession, sink: str) -> DataFrame:
    """Committed request rows of an ingest sink."""
    return spark.read.parquet(sink).where(F.col("outcome") == "parsed").select(*REQUEST_COLUMNS)


def read_ingested_rejects(spark: SparkSession, sink: str) -> DataFrame:
    """Committed reject rows of an ingest sink."""
    return spark.read.parquet(sink).where(F.col("outcome") == "rejected").select(*REJECT_COLUMNS)


def request_stream(spark: SparkSession, sink: str, keep_source: bool = False) -> DataFrame:
    """The parsed requests of an ingest sink as a stream, with ``ts``, the instant.

    Reading the sink folder goes through its commit log, so only committed
    files are read, each once.  Rows with an invalid time are left out.
    """
    from hitlog.functions.grammar import parse_log_timestamp

    schema = (
        "seq bigint, source string, received_at timestamp, line string, client string, "
        "userid string, datetime string, method string, request string, status string, "
        "size_in_bytes bigint, referer string, user_agent string, reason string, outcome string"
    )
    rows = spark.readStream.schema(schema).parquet(sink).where(F.col("outcome") == "parsed")
    rows = rows.withColumn("ts", parse_log_timestamp(F.col("datetime"))).where(F.col("ts").isNotNull())
    cols = list(REQUEST_COLUMNS) + ["ts", "received_at"] + (["source"] if keep_source else [])
    return rows.select(*cols)
