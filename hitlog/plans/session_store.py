"""A stored table of sessions, brought up to date with each new log.

An update reads the stored sessions and the new requests, never the old requests.  It also
stores which ``seq`` it counted, so a log that comes again, whole or in part, adds nothing.
Each update writes new folders and is then recorded in ``<store>/updates``; what a stopped
update left is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.operators.sessions import DEFAULT_GAP_MINUTES, merge_sessions, sessionize
from hitlog.sources.tables import path_exists, stored


def _updates(spark: SparkSession, store: str) -> list[str]:
    """Names of the recorded updates, oldest first."""
    if not path_exists(spark, f"{store}/updates"):
        return []
    return [r["name"] for r in spark.read.schema("number long, name string").json(f"{store}/updates").orderBy("number").collect()]


def read_sessions(spark: SparkSession, store: str) -> DataFrame:
    """The sessions after the latest update: ``client, session_start, session_end, num_requests``."""
    return spark.read.parquet(f"{store}/sessions/{_updates(spark, store)[-1]}")


def update_sessions(spark: SparkSession, store: str, requests: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Add ``requests`` (``seq``, ``client`` and ``datetime``, an instant) to the sessions in ``store``.

    The first call makes the table.  New requests may start a session, lengthen one or
    join several; the order in which logs come makes no difference.  Use one idle limit
    for a store, and let one update run at a time.
    """
    done = _updates(spark, store)
    new = requests.select("seq", "client", "datetime").distinct()
    if done:
        new = stored(new, "new-requests")
        low, high = new.agg(F.min("seq"), F.max("seq")).first()
        counted = spark.read.parquet(*[f"{store}/counted/{name}" for name in done])
        # The files are sorted by seq, so the range skips most of them.
        new = new.join(counted.where(F.col("seq").between(low, high)), "seq", "left_anti")
    new = stored(new, "new-requests")
    name = uuid.uuid4().hex
    new.select("seq").repartitionByRange("seq").sortWithinPartitions("seq").write.parquet(f"{store}/counted/{name}")
    sessions = sessionize(new, gap_minutes, "per_client").groupBy("client", "session_id").agg(
        F.min("datetime").alias("session_start"),
        F.max("datetime").alias("session_end"),
        F.count(F.lit(1)).alias("num_requests"),
    ).drop("session_id")
    if done:
        sessions = merge_sessions(sessions.unionByName(read_sessions(spark, store)), gap_minutes)
    sessions.write.parquet(f"{store}/sessions/{name}")
    spark.createDataFrame([(len(done), name)], "number long, name string").coalesce(1).write.mode("append").json(f"{store}/updates")
    return read_sessions(spark, store)
