"""The whole feature job: raw lines to a scaled, encoded request table with profiles.

Steps, in order: parse lines (one row per ``seq``) and write requests and
rejects; set aside invalid times as ``bad_timestamp``; add each client's
country (cache first, then the lookup service, asking each uncached client
once) and save the merged cache; add the gap in line order; sessionize; drop
rows with any missing value; drop ``userid`` and ``client``; min-max scale the
three numeric columns; one-hot encode ``method``.  Profiles (missing values,
numeric description, column info) and the top sessions are written beside the table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.functions.grammar import REQUEST_FIELDS, parse_log_timestamp
from hitlog.operators.cleaning import drop_column, drop_incomplete_rows, is_missing
from hitlog.operators.features import (
    FittedFeatures,
    apply_features,
    fit_categories,
    fit_min_max,
)
from hitlog.operators.geo import add_country_code, merge_geo_cache, resolve_missing_ips
from hitlog.operators.parse import BROADCAST_KEYS, classify_lines, without_copies
from hitlog.operators.profiling import column_info, describe_numeric, missing_value_report, table_profile
from hitlog.operators.reports import requests_per_session, top_k
from hitlog.operators.sessions import DEFAULT_GAP_MINUTES, add_request_delta, sessionize
from hitlog.plans.ingest import lines_from_text
from hitlog.sources.geo_cache_file import load_geo_cache
from hitlog.sources.parquet_chunks import COMPRESSION, ROWS_PER_FILE, write_parquet_chunks
from hitlog.sources.tables import stored

SCALED = ("datetime_delta_ms", "datetime_delta_ms_in_session", "size_in_bytes")
TAIL = ("datetime", "request", "status", "referer", "user_agent", "country_code", "session_global_id")


@dataclass
class FeatureJobResult:
    table: DataFrame
    missing_report: DataFrame
    description: DataFrame
    column_info: DataFrame
    profile: DataFrame
    sessions: DataFrame
    busiest: DataFrame
    fitted: FittedFeatures
    requests_path: str
    rejects_path: str
    cache_path: str
    table_path: str


def write_lines(lines: DataFrame, requests_path: str, rejects_path: str, mode: str = "errorifexists", copies: bool = True) -> DataFrame:
    """Classify distinct-``seq`` lines, write them once, and return the requests read back.

    Say ``copies=False`` where every ``seq`` is unique already.

    ``requests_path`` gets all lines, partitioned by ``outcome``: ``parsed`` ones with a valid time
    as requests, ``rejected`` ones as text with a reason (``bad_timestamp`` included).  The
    rejected lines, few in any log, are copied to ``rejects_path``.
    """
    spark = lines.sparkSession
    c = classify_lines(without_copies(lines, "seq", "line") if copies else lines.select("seq", "line"))
    bad_time = F.when(parse_log_timestamp(F.col("datetime")).isNull(), F.lit("bad_timestamp"))
    c = c.withColumn("reason", F.coalesce("reason", bad_time)).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    c = c.withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("parsed")).otherwise(F.lit("rejected")))
    writer = c.write.mode(mode).partitionBy("outcome").option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.option("compression", COMPRESSION).parquet(requests_path)
    # The schema is given, since a log without lines leaves no file to read it from.
    written = spark.read.schema(c.schema).parquet(requests_path)
    write_parquet_chunks(written.where(F.col("outcome") == "rejected").select("seq", "line", "reason"), rejects_path, mode)
    return written.where(F.col("outcome") == "parsed").select("seq", *REQUEST_FIELDS)


def run_feature_job(
    spark: SparkSession,
    lines: DataFrame | str,
    output_dir: str,
    rejects_path: str,
    cache: DataFrame | str,
    service,
    cache_out: str,
    gap_minutes: float = DEFAULT_GAP_MINUTES,
    encode: bool = True,
    mode: str = "errorifexists",
) -> FeatureJobResult:
    """Run the feature job from log files or ``(seq, line)`` rows; see the module docstring.

    ``lines`` is a location of text logs (file, glob or folder) or a table of
    lines; ``cache`` is a location of a JSON cache, which may not exist yet, or a
    table ``(ip, country_code)``.  Writes below ``output_dir``: ``requests``,
    ``features`` and the profiles ``missing_values``, ``description``,
    ``column_info``, ``profile`` (all of these in one table), ``sessions`` and
    ``top_sessions``; also the rejects and, as Parquet to
    ``cache_out``, the merged cache.  Everything returned is read back from there.
    """
    # Lines of text files are numbered one by one, so there are no copies of a number.
    copies = not isinstance(lines, str)
    if isinstance(lines, str):
        lines = lines_from_text(spark, lines)
    if isinstance(cache, str):
        cache = load_geo_cache(spark, cache)
    out = output_dir.rstrip("/")
    requests_path, table_path = f"{out}/requests", f"{out}/features"
    requests = write_lines(lines, requests_path, rejects_path, mode, copies).withColumn("datetime", parse_log_timestamp(F.col("datetime")))

    resolved = resolve_missing_ips(requests, cache, service)
    merge_geo_cache(cache, resolved).write.mode(mode).parquet(cache_out)
    # Gaps, sessions, countries and all that is fitted need a few narrow columns.  The wide rows
    # join them once, on their way into the table.
    times = requests.select("seq", "client", "datetime")
    times = stored(add_country_code(sessionize(add_request_delta(times), gap_minutes), cache, resolved).drop("client", "datetime"), "sessions")
    # Most rows are complete, so what is fitted on the others' columns needs only the few that are not.
    left_out = stored(times.where(reduce(or_, [is_missing(times, c) for c in times.columns])).select("seq"), "left-out")
    if left_out.count() <= BROADCAST_KEYS:
        left_out = F.broadcast(left_out)
    times = drop_incomplete_rows(times)
    kept = drop_incomplete_rows(requests.select("seq", "method", "size_in_bytes")).join(left_out, "seq", "left_anti")
    fitted = FittedFeatures(
        bounds=fit_min_max(times, SCALED[:2]) | fit_min_max(kept, SCALED[2:]),
        categories=fit_categories(kept, ["method"]) if encode else {},
    )
    complete = drop_incomplete_rows(requests).join(times, "seq")
    rows = drop_column(drop_column(complete, "userid"), "client")
    tail = TAIL if encode else ("datetime", "method", *TAIL[1:])
    table = apply_features(rows.select("seq", *({"method"} if encode else ()), *SCALED, *tail), fitted, first=("seq",))
    write_parquet_chunks(table, table_path, mode)
    table = spark.read.parquet(table_path)

    def written(profile: DataFrame, name: str) -> DataFrame:
        profile.write.mode(mode).parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    description = written(describe_numeric(table), "description")
    # Columns that are gone or encoded had no missing value left; the others are counted in one pass.
    gone = [F.lit(0).alias(c) for c in complete.columns if c not in table.columns]
    missing = stored(missing_value_report(table.select("*", *gone)), "missing")
    sessions = written(requests_per_session(table), "sessions")
    return FeatureJobResult(
        table=table,
        missing_report=written(missing.where(F.col("column_name").isin(complete.columns)), "missing_values"),
        description=description,
        column_info=written(column_info(table), "column_info"),
        profile=written(table_profile(table, ("seq",), description, missing), "profile"),
        sessions=sessions,
        busiest=written(top_k(sessions, 50, "num_requests", "session_global_id"), "top_sessions"),
        fitted=fitted,
        requests_path=requests_path,
        rejects_path=rejects_path,
        cache_path=cache_out,
        table_path=table_path,
    )
