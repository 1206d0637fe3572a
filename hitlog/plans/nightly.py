"""The nightly job: history, rejects, sessions, country cache and day report from one new log.

Each run reads the tables of the run before and writes new ones into a folder of its own.  The
folder counts once the run is recorded in ``<store>/runs``, as its last step.  So a run that
stops anywhere leaves the earlier tables as they are, and starting it again, or giving it a
log that it had before, ends in the same tables.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.functions.geo_answers import ERROR, UNKNOWN
from hitlog.functions.grammar import REQUEST_FIELDS, parse_log_timestamp
from hitlog.functions.times import utc_day
from hitlog.operators.geo import merge_geo_cache, resolve_missing_ips
from hitlog.operators.parse import REJECT_COLUMNS, classify_lines, without_copies
from hitlog.operators.sessions import DEFAULT_GAP_MINUTES
from hitlog.plans.ingest import merge_requests_into_history
from hitlog.plans.session_store import read_sessions, update_sessions
from hitlog.sources.parquet_chunks import write_parquet_chunks
from hitlog.sources.tables import path_exists, stored

_RUNS = "number long, folder string"


@dataclass
class NightlyTables:
    requests: DataFrame
    rejects: DataFrame
    cache: DataFrame
    sessions: DataFrame
    report: DataFrame


def _runs(spark: SparkSession, store: str) -> list[str]:
    """Folders of the recorded runs, oldest first."""
    if not path_exists(spark, f"{store}/runs"):
        return []
    return [r["folder"] for r in spark.read.schema(_RUNS).json(f"{store}/runs").orderBy("number").collect()]


def read_latest(spark: SparkSession, store: str) -> NightlyTables:
    """The tables that the latest finished run wrote."""
    folder = f"{store}/{_runs(spark, store)[-1]}"
    tables = [spark.read.parquet(f"{folder}/{name}") for name in ("requests", "rejects", "cache")]
    return NightlyTables(*tables, read_sessions(spark, f"{store}/sessions"), spark.read.parquet(f"{folder}/report"))


def day_report(requests: DataFrame, sessions: DataFrame, cache: DataFrame) -> DataFrame:
    """Per UTC date: requests, clients, sessions that begin, server errors and clients with a known country.

    Requests are counted per date and client first, so the cache is joined to those counts alone.
    """
    rows = requests.select("client", "status", utc_day(parse_log_timestamp(F.col("datetime"))).alias("day")).where("day is not null")
    counts = rows.groupBy("day", "client").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.startswith("status", F.lit("5"))).alias("errors")
    )
    located = cache.where(~F.col("country_code").isin(UNKNOWN, ERROR)).select(F.col("ip").alias("client"), F.lit(1).alias("located"))
    days = counts.join(located, "client", "left").groupBy("day").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count(F.lit(1)).cast("bigint").alias("clients"),
        F.sum("errors").cast("bigint").alias("server_errors"),
        F.count("located").cast("bigint").alias("located_clients"),
    )
    begun = sessions.groupBy(utc_day(F.col("session_start")).alias("day")).agg(F.count(F.lit(1)).alias("sessions"))
    return days.join(begun, "day", "left").select(
        "day", "requests", "clients", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"), "server_errors", "located_clients"
    )


def _timed(requests: DataFrame) -> DataFrame:
    rows = requests.select("seq", "client", parse_log_timestamp(F.col("datetime")).alias("datetime"))
    return rows.where(F.col("datetime").isNotNull())


def update_from_log(
    spark: SparkSession,
    store: str,
    lines: DataFrame,
    service,
    history: DataFrame | None = None,
    cache: DataFrame | None = None,
    gap_minutes: float = DEFAULT_GAP_MINUTES,
) -> NightlyTables:
    """Bring the tables in ``store`` up to date with the ``seq, source, line`` rows of a new log.

    The first run starts from ``history`` and ``cache``; later ones go on from what is stored and
    ignore both.  Countries are looked up for all clients of the history that the cache lacks.
    Let one run work at a time.
    """
    runs = _runs(spark, store)
    columns = ("seq", "source", *REQUEST_FIELDS)
    rejects = None
    if runs:
        before = read_latest(spark, store)
        history, rejects, cache = before.requests, before.rejects, before.cache
    else:
        history = history.select(*columns)
        update_sessions(spark, f"{store}/sessions", _timed(history), gap_minutes)

    classified = stored(classify_lines(without_copies(lines, "seq", "source", "line")), "classified")
    parsed = classified.where(F.col("reason").isNull()).select(*columns)
    rejected = classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)

    name = f"run-{uuid.uuid4().hex}"
    folder = f"{store}/{name}"
    write_parquet_chunks(merge_requests_into_history(history, parsed), f"{folder}/requests")
    write_parquet_chunks((rejected if rejects is None else rejects.unionByName(rejected)).distinct(), f"{folder}/rejects")
    requests = spark.read.parquet(f"{folder}/requests")
    merge_geo_cache(cache, resolve_missing_ips(requests, cache, service)).write.parquet(f"{folder}/cache")
    # Sessions have a record of their own and skip requests that they have counted.
    sessions = update_sessions(spark, f"{store}/sessions", _timed(parsed), gap_minutes)
    day_report(requests, sessions, spark.read.parquet(f"{folder}/cache")).write.parquet(f"{folder}/report")
    spark.createDataFrame([(len(runs), name)], _RUNS).coalesce(1).write.mode("append").json(f"{store}/runs")
    return read_latest(spark, store)
