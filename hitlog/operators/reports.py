"""Traffic reports over requests and sessions.

Each report is one or two grouped aggregates.  Inputs are the stored tables,
which may hold copies of a line (same ``seq``): reports first keep one row per
``seq`` of just the columns they need, with a map-side combine, so copies never
reach a single task and only those columns are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlog.functions.grammar import parse_log_timestamp
from hitlog.functions.times import utc_day, utc_floor
from hitlog.operators.ordering import exclusive_prefix_sums
from hitlog.operators.parse import distinct_rows
from hitlog.operators.sessions import DEFAULT_GAP_MINUTES, add_previous_of_client
from hitlog.sources.tables import stored


def requests_with_instant(request_log: DataFrame, *columns: str, valid_only: bool = True) -> DataFrame:
    """One row per ``seq`` with ``columns`` and ``ts``, the instant of ``datetime``."""
    cols = ["seq"] + [c for c in columns if c not in ("seq", "datetime")] + ["datetime"]
    out = distinct_rows(request_log, *cols).withColumn("ts", parse_log_timestamp(F.col("datetime")))
    return out.where(F.col("ts").isNotNull()) if valid_only else out


def top_k(
    counts: DataFrame, k: int, by: str, key: str, rank_col: str = "rank"
) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties by ``key`` ascending, ranked 1..k.

    Spark plans order-by-limit as a per-task top-k merged once, so only
    ``k`` rows per task travel.
    """
    top = counts.orderBy(F.col(by).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(by).desc(), F.col(key).asc())  # at most k rows
    return top.select(F.row_number().over(w).cast("int").alias(rank_col), *counts.columns)


def top_clients(parsed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest clients of parsed requests (one row per seq) and their share."""
    counts = parsed.groupBy("client").agg(F.count(F.lit(1)).alias("requests"))
    # All requests, summed from the per-client counts as a scalar subquery.
    total = counts.agg(F.sum("requests")).scalar()
    top = top_k(counts, k, "requests", "client")
    return top.select(
        "rank", "client", F.col("requests").cast("bigint"), (F.col("requests") / total).alias("share")
    )


def requests_per_client(request_log: DataFrame) -> DataFrame:
    """Requests, bytes, and first and last valid instant of every client."""
    rows = requests_with_instant(request_log, "client", "size_in_bytes", valid_only=False)
    return rows.groupBy("client").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.sum("size_in_bytes").cast("bigint").alias("total_bytes"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def new_clients_per_day(request_log: DataFrame) -> DataFrame:
    """Per UTC day: distinct active clients, and clients seen for the first time."""
    rows = requests_with_instant(request_log, "client").withColumn("day", utc_day(F.col("ts")))
    active = rows.groupBy("day").agg(F.count_distinct("client").alias("active_clients"))
    first = (
        rows.groupBy("client")
        .agg(F.min("day").alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("new_clients"))
    )
    return active.join(first, "day", "left").select(
        "day",
        F.col("active_clients").cast("bigint"),
        F.coalesce(F.col("new_clients"), F.lit(0)).cast("bigint").alias("new_clients"),
    )


def hourly_traffic(request_log: DataFrame) -> DataFrame:
    """Per UTC hour: requests, bytes and distinct clients."""
    rows = requests_with_instant(request_log, "client", "size_in_bytes")
    return rows.groupBy(utc_floor(F.col("ts"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.sum("size_in_bytes").cast("bigint").alias("total_bytes"),
        F.count_distinct("client").cast("bigint").alias("clients"),
    )


def error_rate_by_hour(request_log: DataFrame) -> DataFrame:
    """Per UTC hour: requests, server errors (status 5xx) and their share."""
    rows = requests_with_instant(request_log, "status")
    out = rows.groupBy(utc_floor(F.col("ts"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(F.col("status").startswith("5")).cast("bigint").alias("server_errors"),
    )
    return out.withColumn("error_rate", F.col("server_errors") / F.col("requests"))


def status_distribution(request_log: DataFrame) -> DataFrame:
    """Requests per status text and their share of all requests."""
    rows = distinct_rows(request_log, "seq", "status")
    counts = rows.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))
    total = counts.agg(F.sum("requests")).scalar()
    return counts.select(
        "status", F.col("requests").cast("bigint"), (F.col("requests") / total).alias("share")
    )


def top_paths(request_log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested paths, compared exactly ('' is a path)."""
    rows = distinct_rows(request_log, "seq", "request")
    counts = rows.groupBy("request").agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
    return top_k(counts, k, "requests", "request")


def top_user_agents(request_log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` agents seen on most requests, with their distinct clients."""
    rows = distinct_rows(request_log, "seq", "user_agent", "client").where(
        F.col("user_agent").isNotNull()
    )
    counts = rows.groupBy("user_agent").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_distinct("client").cast("bigint").alias("clients"),
    )
    return top_k(counts, k, "requests", "user_agent")


def arrival_lag_by_source(parsed: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per server: lines, lines arriving over ``late_seconds`` late, and the largest lag.

    ``parsed`` holds ``source``, ``received_at`` and ``datetime`` text.
    """
    ts = parse_log_timestamp(F.col("datetime"))
    lag = (F.unix_micros("received_at") - F.unix_micros(ts)) / F.lit(1_000_000.0)
    rows = parsed.withColumn("_lag", lag).where(F.col("_lag").isNotNull())
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("_lag") > late_seconds).cast("bigint").alias("late_lines"),
        F.max("_lag").alias("max_lag_s"),
    )


def ingest_outcome(reason: Column, datetime_text: Column) -> Column:
    """Reject reason, else ``bad_timestamp`` for an invalid time, else ``parsed``."""
    return F.coalesce(
        reason,
        F.when(parse_log_timestamp(datetime_text).isNull(), F.lit("bad_timestamp")),
        F.lit("parsed"),
    )


def reject_reason_counts(classified: DataFrame) -> DataFrame:
    """Lines per (source, ingest outcome) of classified lines (one row per seq)."""
    return classified.groupBy(
        "source", ingest_outcome(F.col("reason"), F.col("datetime")).alias("outcome")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def clean_label(label: Column) -> Column:
    """Hand-typed label without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(label, r"(?U)^\s+|\s+$", ""))


def latest_client_labels(flags: DataFrame) -> DataFrame:
    """The latest verdict per client (ties: cleaned label first), with its review count.

    One grouped aggregate: ``min_by`` over (newest first, label) picks the
    winner without sorting a client's reviews in one task.
    """
    rows = flags.select(
        "client", "reviewed_at", clean_label(F.col("label")).alias("label")
    )
    order = F.struct(-F.unix_micros("reviewed_at"), F.col("label"))
    return rows.groupBy("client").agg(
        F.min_by("label", order).alias("label"),
        F.max("reviewed_at").alias("reviewed_at"),
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
    )


# ---- session reports -------------------------------------------------------


def requests_per_session(sessions: DataFrame, id_col: str = "session_global_id") -> DataFrame:
    """Rows per session as ``num_requests``."""
    return sessions.groupBy(id_col).agg(F.count(F.lit(1)).cast("bigint").alias("num_requests"))


def top_sessions(sessions: DataFrame, k: int = 50, id_col: str = "session_global_id") -> DataFrame:
    """The ``k`` sessions with most rows, ties by id ascending, ranked 1..k."""
    return top_k(requests_per_session(sessions, id_col), k, "num_requests", id_col)


def session_summary(
    sessions: DataFrame, id_col: str = "session_global_id", ts_col: str = "datetime"
) -> DataFrame:
    """Per session: client, start, end, duration, requests, bytes and distinct paths."""
    return sessions.groupBy(id_col).agg(
        F.first("client").alias("client"),
        F.min(ts_col).alias("session_start"),
        F.max(ts_col).alias("session_end"),
        ((F.max(F.unix_micros(ts_col)) - F.min(F.unix_micros(ts_col))) / 1000).cast("bigint").alias(
            "duration_ms"
        ),
        F.count(F.lit(1)).cast("bigint").alias("num_requests"),
        F.sum("size_in_bytes").cast("bigint").alias("total_bytes"),
        F.count_distinct("request").cast("bigint").alias("distinct_requests"),
    )


def sessions_per_day(sessions: DataFrame, id_col: str = "session_global_id", ts_col: str = "datetime") -> DataFrame:
    """Per UTC day of a session's first request: sessions, requests, mean duration."""
    per = sessions.groupBy(id_col).agg(
        F.min(ts_col).alias("_start"),
        F.count(F.lit(1)).alias("_n"),
        (F.max(F.unix_micros(ts_col)) - F.min(F.unix_micros(ts_col))).alias("_dur_us"),
    )
    return per.groupBy(utc_day(F.col("_start")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.sum("_n").cast("bigint").alias("requests"),
        (F.avg("_dur_us") / 1000.0).alias("mean_duration_ms"),
    )


def session_length_histogram(sessions: DataFrame, id_col: str = "session_global_id") -> DataFrame:
    """Number of sessions for each session length in requests."""
    return (
        requests_per_session(sessions, id_col)
        .groupBy("num_requests")
        .agg(F.count(F.lit(1)).cast("bigint").alias("sessions"))
    )


def sessions_by_gap_setting(
    gaps: DataFrame, gap_minutes: Sequence[int] = (5, 10, 20, 30, 60), gap_col: str = "gap_ms"
) -> DataFrame:
    """Sessions and mean requests per session for several idle limits, in one pass.

    ``gap_col`` is the gap to the same client's previous request (null on its
    first); a limit's session count is the first requests plus the gaps
    strictly above it.
    """
    g = F.col(gap_col)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(g.isNull() | (g > F.lit(m * 60_000.0))).alias(f"_s{m}") for m in gap_minutes
    ]
    row = gaps.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(m).cast("int").alias("gap_minutes"),
                F.col(f"_s{m}").cast("bigint").alias("sessions"),
                F.try_divide(F.col("_rows").cast("double"), F.col(f"_s{m}")).alias("mean_requests"),
            )
            for m in gap_minutes
        ]
    )
    return row.select(F.inline(entries))


def country_traffic(requests: DataFrame, country_col: str = "country_code") -> DataFrame:
    """Per country (null its own group): requests, distinct clients, bytes."""
    return requests.groupBy(country_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_distinct("client").cast("bigint").alias("clients"),
        F.sum("size_in_bytes").cast("bigint").alias("total_bytes"),
    )


def traffic_subtotals(requests: DataFrame) -> DataFrame:
    """Requests, distinct clients and bytes per server, status class and country, with all subtotals.

    ``requests`` has ``source, status, country_code, client`` and ``size_in_bytes``.  There is
    a row for each group of all eight subsets of the three columns.  ``all_sources``,
    ``all_statuses`` and ``all_countries`` tell a subtotal from a group whose value is null.

    Requests are counted per client first, so only those counts are repeated for the eight
    levels, and distinct clients are counted without another pass.
    """
    levels = {"source": "all_sources", "status_class": "all_statuses", "country_code": "all_countries"}
    counts = requests.groupBy("source", F.substring("status", 1, 1).alias("status_class"), "country_code", "client").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size_in_bytes").alias("bytes")
    )
    sets = [[F.col(c) for i, c in enumerate(levels) if kept >> i & 1] + [F.col("client")] for kept in range(8)]
    whole = [(F.grouping(c) == 1).alias(flag) for c, flag in levels.items()]
    per_client = counts.groupingSets(sets, *levels, "client").agg(*whole, F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
    return per_client.groupBy(*levels, *levels.values()).agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count(F.lit(1)).cast("bigint").alias("clients"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
    )


def top_paths_per_country(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` paths with most requests of each country, ties by path in code point order.

    ``counts`` has ``country_code, path, n``; several rows of a path add up.  Ranking has two
    steps: each task first keeps its own ``k`` best per country, so a country with many paths
    sends few of them to the task that ranks it.
    """
    paths = counts.groupBy("country_code", "path").agg(F.sum("n").cast("bigint").alias("requests"))
    order = Window.partitionBy("country_code").orderBy(F.desc("requests"), "path")
    ranked = paths.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("country_code", "rank", "path", "requests")


def sessions_per_country(
    sessions: DataFrame, country_col: str = "country_code", id_col: str = "session_global_id"
) -> DataFrame:
    """Per client country: sessions, their requests and mean requests per session."""
    per = sessions.groupBy(id_col, country_col).agg(F.count(F.lit(1)).alias("_n"))
    out = per.groupBy(country_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"), F.sum("_n").cast("bigint").alias("requests")
    )
    return out.withColumn("mean_requests", F.col("requests") / F.col("sessions"))


def path_of(request: Column) -> Column:
    """The path part of a request target: everything before the first ``?``."""
    return F.regexp_extract(request, r"^[^?]*", 0)


# File endings that mark a static asset, and the path prefixes of the asset
# folder and of the API.
STATIC_ENDINGS = ("css", "js", "svg", "ico", "png", "jpg", "jpeg", "gif", "webp", "woff", "woff2", "map")
STATIC_PREFIX = "/static/"
API_PREFIX = "/api/"


def path_class(request: Column) -> Column:
    """``static`` (asset folder or asset ending), ``api`` or ``page``; null for no request."""
    path = path_of(request)
    ending = "(?i)\\.(" + "|".join(STATIC_ENDINGS) + ")$"
    return (
        F.when(path.isNull(), F.lit(None).cast("string"))
        .when(path.startswith(STATIC_PREFIX) | path.rlike(ending), F.lit("static"))
        .when(path.startswith(API_PREFIX) | (path == F.lit(API_PREFIX.rstrip("/"))), F.lit("api"))
        .otherwise(F.lit("page"))
    )


def session_entry_exit_paths(
    sessions: DataFrame, id_col: str = "session_global_id", ts_col: str = "datetime"
) -> DataFrame:
    """Per path: sessions that start on it (``entries``) and end on it (``exits``).

    A session's first and last request follow (instant, ``seq``) order; the
    path is the request target before any ``?``.  The
    per-session step is a partial aggregate (``min_by``/``max_by``), so even
    one huge session is combined map-side before its shuffle.
    """
    path = path_of(F.col("request"))
    # The path itself breaks ties between copies of a line that disagree.
    order = F.struct(F.col(ts_col), F.col("seq"), path)
    ends = sessions.groupBy(id_col).agg(
        F.min_by(path, order).alias("_entry"), F.max_by(path, order).alias("_exit")
    )
    marks = ends.select(
        F.inline(
            F.array(
                F.struct(F.col("_entry").alias("path"), F.lit(1).alias("_in"), F.lit(0).alias("_out")),
                F.struct(F.col("_exit").alias("path"), F.lit(0).alias("_in"), F.lit(1).alias("_out")),
            )
        )
    )
    return marks.groupBy("path").agg(
        F.sum("_in").cast("bigint").alias("entries"), F.sum("_out").cast("bigint").alias("exits")
    )


def client_agent_changes(
    sessions: DataFrame, id_col: str = "session_global_id", agent_col: str = "user_agent"
) -> DataFrame:
    """Clients with a session whose user agent changes.

    Per client: its sessions, those with two or more distinct agents, and its
    distinct agents overall.  A missing agent (null) is not an agent.  Only
    clients with at least one such session are returned.  Both counts run on
    distinct (client, session, agent) triples, combined map-side first.
    """
    # Distinct (client, session, agent) triples, read by both counts below.
    triples = sessions.select("client", id_col, agent_col).distinct()
    per_client = (
        triples.groupBy("client", id_col)
        .agg(F.count(agent_col).alias("_agents"))
        .groupBy("client")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("sessions"),
            F.count_if(F.col("_agents") >= 2).cast("bigint").alias("sessions_with_agent_change"),
        )
        .where(F.col("sessions_with_agent_change") > 0)
    )
    agents = (
        triples.select("client", agent_col)
        .distinct()
        .groupBy("client")
        .agg(F.count(agent_col).cast("bigint").alias("distinct_agents"))
    )
    return per_client.join(agents, "client").select(
        "client", "sessions", "sessions_with_agent_change", "distinct_agents"
    )


def status_by_source_hour(request_log: DataFrame) -> DataFrame:
    """Per server and UTC hour: requests, server errors (5xx) and their share."""
    rows = requests_with_instant(request_log, "source", "status")
    out = rows.groupBy("source", utc_floor(F.col("ts"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(F.col("status").startswith("5")).cast("bigint").alias("server_errors"),
    )
    return out.withColumn("error_rate", F.col("server_errors") / F.col("requests"))


def bytes_quantiles_by_path_class(
    request_log: DataFrame, probs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per path class: requests with a size, and approximate size quantiles.

    ``percentile_approx`` keeps a mergeable sketch per task and class, so each
    class is summarised without gathering its values; a returned value's rank
    is within ``1/accuracy`` of the asked rank.  Rows without a size are left out.
    """
    rows = distinct_rows(request_log, "seq", "request", "size_in_bytes").where(
        F.col("size_in_bytes").isNotNull()
    )
    q = F.percentile_approx(F.col("size_in_bytes"), list(probs), accuracy)
    out = rows.groupBy(path_class(F.col("request")).alias("path_class")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"), q.alias("_q")
    )
    return out.select(
        "path_class",
        "requests",
        *[F.col("_q")[i].cast("bigint").alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)],
    )


def referer_host(referer: Column) -> Column:
    """Where a request came from: the lower-cased host of a referer URL.

    ``(direct)`` for ``-`` or an empty referer, ``(other)`` for text with no
    ``scheme://host`` part, null when the server logged no referer field.
    """
    host = F.lower(F.regexp_extract(referer, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return (
        F.when(referer.isNull(), F.lit(None).cast("string"))
        .when(referer.isin("-", ""), F.lit("(direct)"))
        .when(host == F.lit(""), F.lit("(other)"))
        .otherwise(host)
    )


def referer_sources(request_log: DataFrame) -> DataFrame:
    """Per referring host (see :func:`referer_host`): requests and distinct clients."""
    rows = distinct_rows(request_log, "seq", "client", "referer")
    return rows.groupBy(referer_host(F.col("referer")).alias("referer_host")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_distinct("client").cast("bigint").alias("clients"),
    )


def attribution_by_entry_referer(
    sessions: DataFrame, id_col: str = "session_global_id", ts_col: str = "datetime"
) -> DataFrame:
    """Per referring host of a session's first request: sessions and all of their requests.

    Later requests mostly name the site itself, so only the first one tells which
    link or campaign brought the visitor; see :func:`referer_host` for its values.
    """
    host = referer_host(F.col("referer"))
    # The host itself breaks ties between copies of a line that disagree.
    first = F.min_by(host, F.struct(F.col(ts_col), F.col("seq"), host))
    per = sessions.groupBy(id_col).agg(first.alias("entry_referer"), F.count(F.lit(1)).alias("_n"))
    return per.groupBy("entry_referer").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"), F.sum("_n").cast("bigint").alias("requests")
    )


def session_bounce_rate(
    sessions: DataFrame, id_col: str = "session_global_id", ts_col: str = "datetime"
) -> DataFrame:
    """Per UTC day of a session's first request: sessions, one-request sessions and their share."""
    per = sessions.groupBy(id_col).agg(F.min(ts_col).alias("_start"), F.count(F.lit(1)).alias("_n"))
    out = per.groupBy(utc_day(F.col("_start")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.count_if(F.col("_n") == 1).cast("bigint").alias("bounces"),
    )
    return out.withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))


# Paths that vulnerability scanners try: each matches itself and anything below it.
PROBE_PATHS = ("/.env", "/.git", "/wp-login.php", "/phpmyadmin", "/cgi-bin", "/admin")


def is_probe_path(request: Column) -> Column:
    """True when the request path is a scanner path or lies below one."""
    path = path_of(request)
    hit = F.lit(False)
    for p in PROBE_PATHS:
        hit = hit | (path == F.lit(p)) | path.startswith(p + "/")
    return hit


def suspicious_path_probes(request_log: DataFrame) -> DataFrame:
    """Clients that request scanner paths: probes, distinct probed paths, first and last time.

    Only requests with a valid time count.  The filter runs before the
    per-``seq`` de-duplication, so only probe rows are shuffled.
    """
    probes = request_log.where(is_probe_path(F.col("request")))
    rows = requests_with_instant(probes, "client", "request")
    return rows.groupBy("client").agg(
        F.count(F.lit(1)).cast("bigint").alias("probes"),
        F.count_distinct(path_of(F.col("request"))).cast("bigint").alias("distinct_paths"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def bounce_rate_by_country(
    sessions: DataFrame, country_col: str = "country_code", id_col: str = "session_global_id"
) -> DataFrame:
    """Per client country (null its own group): sessions, one-request sessions and their share."""
    per = sessions.groupBy(id_col, country_col).agg(F.count(F.lit(1)).alias("_n"))
    out = per.groupBy(country_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.count_if(F.col("_n") == 1).cast("bigint").alias("bounces"),
    )
    return out.withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))


def client_request_rate_peaks(request_log: DataFrame) -> DataFrame:
    """Per client: requests, active UTC minutes, and its busiest minute with its requests.

    Ties go to the earliest minute.  Requests are counted per (client,
    minute) first, combined map-side, so a crawler's rows never meet in one
    task; only one row per active minute reaches the per-client step.
    """
    rows = requests_with_instant(request_log, "client")
    per_minute = rows.groupBy("client", utc_floor(F.col("ts"), 60).alias("_minute")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_minute.groupBy("client").agg(
        F.sum("_n").cast("bigint").alias("requests"),
        F.count(F.lit(1)).cast("bigint").alias("active_minutes"),
        F.min_by("_minute", F.struct(-F.col("_n"), F.col("_minute"))).alias("peak_minute"),
        F.max("_n").cast("bigint").alias("peak_requests"),
    )


def status_changes(request_log: DataFrame, released_at: Column) -> DataFrame:
    """Per server: requests, server errors and their share before and from ``released_at`` on.

    A side without requests has a null share.
    """
    rows = requests_with_instant(request_log, "source", "status")
    failed = F.col("status").startswith("5")
    sides = {"before": F.col("ts") < released_at, "after": F.col("ts") >= released_at}
    counts = rows.groupBy("source").agg(
        *[F.count_if(side).alias(f"requests_{name}") for name, side in sides.items()],
        *[F.count_if(side & failed).alias(f"errors_{name}") for name, side in sides.items()],
    )
    columns = []
    for name in sides:
        requests, errors = F.col(f"requests_{name}"), F.col(f"errors_{name}")
        columns += [requests, errors, F.try_divide(errors, requests).alias(f"error_share_{name}")]
    return counts.select("source", *columns)


def rank_paths_by_size(requests: DataFrame) -> DataFrame:
    """All paths ranked by mean response size, largest first, ties by path.

    ``requests`` has one row per ``seq``.  Sums are decimals, so they stay exact beyond
    BIGINT.  Ranks come from ranges of paths, so no task holds them all.
    """
    size = F.coalesce(F.col("size_in_bytes"), F.lit(0))
    paths = requests.groupBy(path_of(F.col("request")).alias("path")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(size.cast("decimal(19,0)")).alias("_total"),
        F.max(size).alias("max_bytes"),
    )
    paths = paths.withColumn("mean_bytes", F.expr("_total div requests"))
    paths = paths.withColumn("_order", -F.col("mean_bytes")).withColumn("_one", F.lit(1))
    ranked = exclusive_prefix_sums(paths, ["_order", "path"], ["_one"])
    rank = (F.col("_one_before") + 1).cast("bigint").alias("rank")
    return ranked.select(rank, "path", "requests", "mean_bytes", "max_bytes")


def page_transitions(requests: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES) -> DataFrame:
    """How often each path follows another within a session, and its share of what leaves that path.

    ``requests`` has ``seq``, ``client``, ``datetime`` (an instant) and ``request``.  Two
    requests of a client that follow each other are in one session unless the gap between
    them exceeds ``gap_minutes``.
    """
    rows = requests.withColumn("to_path", path_of(F.col("request")))
    rows = add_previous_of_client(rows, "to_path", "from_path", gap_minutes)
    pairs = rows.where(F.col("from_path").isNotNull()).groupBy("from_path", "to_path")
    counts = stored(pairs.agg(F.count(F.lit(1)).alias("transitions")), "transitions")
    leaving = counts.groupBy("from_path").agg(F.sum("transitions").alias("_leaving"))
    return counts.join(leaving, "from_path").select(
        "from_path", "to_path", "transitions", (F.col("transitions") / F.col("_leaving")).alias("share")
    )
