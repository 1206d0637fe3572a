"""Jobs over a folder of stored tables, one function per question.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``access_lines``, ``request_log``, ``geo_cache``, ``geo_responses``,
``client_flags``) and returns a DataFrame.  Jobs that write do so in fresh
folders below the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.functions.grammar import parse_log_timestamp as timestamp_of
from hitlog.operators import approx, cleaning, features, geo, intervals, models, monitoring, parse, path_templates, profiling, reach, reports, rolling, sharing
from hitlog.operators.asof import join_as_of
from hitlog.operators.sampling import sample_by_bytes as _sample_by_bytes
from hitlog.operators.sessions import (
    add_client_gap,
    add_client_time_position,
    add_request_delta,
    add_time_position,
    sessionize as _sessionize,
)
from hitlog.plans import flagship, ingest, nightly, session_store
from hitlog.plans.feature_job import run_feature_job
from hitlog.sources.geo_cache_file import save_geo_cache as write_geo_cache_json
from hitlog.sources.parquet_chunks import write_parquet_chunks as _write_chunks
from hitlog.sources.tables import checkpoint_root, fresh_path, read_table, stored

GAP_MINUTES = 20
HOT_CLIENT = "100.64.0.10"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_root(spark)  # jobs store steps there, so it has to be set
    return read_table(spark, folder, name)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "access_lines")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "request_log")


def _timed_log(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """request_log, one row per seq, valid time only, ``datetime`` as the instant.

    Stored once: the order-dependent steps read it several times.
    """
    rows = reports.requests_with_instant(_log(spark, folder), "client", *columns)
    return stored(rows.withColumn("datetime", F.col("ts")).drop("ts"), "timed")


def _sessions(spark: SparkSession, folder: str, *columns: str, numbering: str = "global") -> DataFrame:
    """Requests with their sessions; other columns join the result once instead of going through each step."""
    rows = _timed_log(spark, folder, *columns)
    sessions = _sessionize(rows.select("seq", "client", "datetime"), GAP_MINUTES, numbering)
    return sessions.join(rows.select("seq", *columns), "seq") if columns else sessions


def _service(spark: SparkSession, folder: str) -> geo.RecordedLookupService:
    return geo.RecordedLookupService(_t(spark, folder, "geo_responses"))


def _resolved(spark: SparkSession, folder: str) -> DataFrame:
    clients = _log(spark, folder).select("client")
    return geo.resolve_missing_ips(clients, _t(spark, folder, "geo_cache"), _service(spark, folder))


def _parsed_lines(spark: SparkSession, folder: str, *keep: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Requests of the raw log, one row per seq; with few ``fields``, copies are removed after parsing, on those alone."""
    lines = _lines(spark, folder)
    if not fields:
        return parse.without_copies(lines, "seq", "line", *keep, then=lambda rows: parse.parse_access_log(rows, keep=keep))
    return parse.distinct_rows(parse.parse_access_log(lines.select("seq", "line", *keep), keep=keep), *fields)


# ---- parsing and ingest --------------------------------------------------------


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed_lines(spark, folder)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejects table, one row per seq, and read it back."""
    rejects = parse.rejected_lines(_lines(spark, folder).select("seq", "line"))
    out = fresh_path(spark, "rejects")
    _write_chunks(parse.distinct_rows(rejects, "seq", "line", "reason"), out)
    return spark.read.parquet(out)


def dedupe_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parse.dedupe_log_lines(_lines(spark, folder))


def parse_log_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    rows = parse.distinct_rows(_log(spark, folder), "seq", "datetime")
    return rows.select(
        "seq", F.col("datetime").alias("datetime_text"), timestamp_of(F.col("datetime")).alias("ts")
    )


def ingest_logs(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_path(spark, "ingest")
    return ingest.ingest_logs(_lines(spark, folder), f"{out}/requests", f"{out}/rejects")


def write_parquet_chunks(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_path(spark, "chunks")
    _write_chunks(_log(spark, folder), out)
    return spark.read.parquet(out)


def merge_requests_into_history(spark: SparkSession, folder: str) -> DataFrame:
    updates = stored(_parsed_lines(spark, folder, "source"), "updates")
    merged = ingest.merge_requests_into_history(_log(spark, folder), updates)
    return ingest.write_history(merged, fresh_path(spark, "history"))


def quarantine_bad_requests(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_path(spark, "quarantine")
    return ingest.quarantine_bad_requests(_log(spark, folder), f"{out}/clean", f"{out}/quarantine")


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    lines = parse.classify_lines(_lines(spark, folder).select("seq", "source", "line"))
    return reports.reject_reason_counts(parse.distinct_rows(lines, "seq", "source", "reason", "datetime"))


def arrival_lag_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return reports.arrival_lag_by_source(_parsed_lines(spark, folder, "source", "received_at", fields=("seq", "source", "received_at", "datetime")))


def sample_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    return _sample_by_bytes(_lines(spark, folder), 1_000_000)


def recover_common_format_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the log with all servers; returns the requests that came without referer and agent."""
    out = fresh_path(spark, "all-servers")
    requests = ingest.ingest_all_servers(_lines(spark, folder), f"{out}/requests", f"{out}/rejects")
    return requests.where(F.col("referer").isNull())


def update_session_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sessions of the earlier log, then add the new log to them."""
    store = fresh_path(spark, "session-store")
    session_store.update_sessions(spark, store, _timed_log(spark, folder), GAP_MINUTES)
    new = flagship.timed_requests(_lines(spark, folder), "seq", "client", "datetime")
    return session_store.update_sessions(spark, store, new, GAP_MINUTES)


# ---- table profiles and cleaning -----------------------------------------------


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_incomplete_rows(_log(spark, folder))


def drop_column(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_column(_log(spark, folder), "userid")


def missing_value_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missing_value_report(_log(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_numeric(_log(spark, folder))


def describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_numeric_approx(_log(spark, folder))


def column_info(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_info(_log(spark, folder))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.table_shape(_log(spark, folder))


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.head_rows(_log(spark, folder))


def min_max_scale(spark: SparkSession, folder: str) -> DataFrame:
    return features.min_max_scale(_log(spark, folder).select("seq", "size_in_bytes"), ["size_in_bytes"], front=False)


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    return features.one_hot_encode(_log(spark, folder).select("seq", "method"), ["method"], front=False)


def apply_fitted_features(spark: SparkSession, folder: str) -> DataFrame:
    fitted = features.fit_features(_log(spark, folder), scale=["size_in_bytes"], encode=["method"])
    fitted.save(spark, fresh_path(spark, "fitted-features"))
    new = _parsed_lines(spark, folder, fields=("seq", "method", "size_in_bytes"))
    return features.apply_features(new, fitted, first=("seq",))


# ---- time order and sessions ---------------------------------------------------


def request_delta_ms(spark: SparkSession, folder: str) -> DataFrame:
    return add_request_delta(_timed_log(spark, folder)).select("seq", "client", "datetime", "datetime_delta_ms")


def sessionize(spark: SparkSession, folder: str) -> DataFrame:
    return _sessions(spark, folder).select(
        "seq", "client", "datetime", "session_global_id", "datetime_delta_ms_in_session"
    )


def sessionize_per_client(spark: SparkSession, folder: str) -> DataFrame:
    return _sessions(spark, folder, numbering="per_client").select(
        "seq", "client", "datetime", "session_id", "datetime_delta_ms_in_session"
    )


def session_delta_ms(spark: SparkSession, folder: str) -> DataFrame:
    return _sessions(spark, folder).select("seq", "session_global_id", "datetime_delta_ms_in_session")


def sort_by_client_time(spark: SparkSession, folder: str) -> DataFrame:
    return add_client_time_position(_timed_log(spark, folder)).select("pos", "seq", "client", "datetime")


def requests_per_session(spark: SparkSession, folder: str) -> DataFrame:
    return reports.requests_per_session(_sessions(spark, folder))


def top_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return flagship.top_sessions_from_lines(_lines(spark, folder), GAP_MINUTES, 50)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.session_summary(_sessions(spark, folder, "size_in_bytes", "request"))


def sessions_by_gap_setting(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sessions_by_gap_setting(add_client_gap(_timed_log(spark, folder)))


def sessions_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sessions_per_day(_sessions(spark, folder))


def session_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.session_length_histogram(_sessions(spark, folder))


def session_entry_exit_paths(spark: SparkSession, folder: str) -> DataFrame:
    return reports.session_entry_exit_paths(_sessions(spark, folder, "request"))


def attribution_by_entry_referer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.attribution_by_entry_referer(_sessions(spark, folder, "referer"))


def client_agent_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_agent_changes(_sessions(spark, folder, "user_agent"))


def session_bounce_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.session_bounce_rate(_sessions(spark, folder))


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.page_transitions(_timed_log(spark, folder, "request"), GAP_MINUTES)


def group_sessions_by_behaviour(spark: SparkSession, folder: str, groups: int = 8) -> DataFrame:
    """Fit the groups, save them for later sessions, and assign every session."""
    sessions = stored(session_summary(spark, folder), "sessions")
    model = models.SessionGroups.fit(sessions, groups)
    model.save(spark, fresh_path(spark, "session-groups"))
    return model.assign(sessions)


def client_activity(spark: SparkSession, folder: str, client: str = HOT_CLIENT) -> DataFrame:
    rows = parse.distinct_rows(
        _log(spark, folder).where(F.col("client") == F.lit(client)),
        "seq", "datetime", "method", "request", "status", "size_in_bytes",
    ).withColumn("ts", timestamp_of(F.col("datetime")))
    return add_time_position(rows, "ts").select(
        "pos", "seq", "datetime", "ts", "method", "request", "status", "size_in_bytes"
    )


def sessions_in_error_bursts(spark: SparkSession, folder: str) -> DataFrame:
    rows = _sessions(spark, folder, "source", "status").select("source", "status", "datetime", "session_global_id")
    return intervals.sessions_in_error_bursts(stored(rows, "sessions"), one_in=5)


def verdict_at_request(spark: SparkSession, folder: str) -> DataFrame:
    """Each request with the verdict on its client that held then, for training without later knowledge."""
    requests = stored(flagship.timed_requests(_lines(spark, folder), "seq", "client", "datetime"), "timed")
    flags = _t(spark, folder, "client_flags").select("client", "reviewed_at", reports.clean_label(F.col("label")).alias("label"))
    return join_as_of(requests, flags, "client", "datetime", "reviewed_at").select("seq", "client", "datetime", "label", "reviewed_at")


def clients_over_rate_limit(spark: SparkSession, folder: str, minutes: float = 5, limit: int = 20) -> DataFrame:
    requests = flagship.timed_requests(_lines(spark, folder), "seq", "client", "datetime")
    return rolling.clients_over_limit(requests, minutes, limit)


def client_reach_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the clients of both logs, one after the other, and answer all spans from the summaries."""
    store = fresh_path(spark, "client-days")
    history = reports.requests_with_instant(_log(spark, folder), "client").select("client", F.col("ts").alias("datetime"))
    reach.add_log(history, store, "history")
    reach.add_log(flagship.timed_requests(_lines(spark, folder), "seq", "client", "datetime"), store, "new")
    return reach.client_reach(spark, store)


# ---- traffic reports -----------------------------------------------------------


def top_clients(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_clients(_parsed_lines(spark, folder, fields=("seq", "client")))


def requests_per_client(spark: SparkSession, folder: str) -> DataFrame:
    return reports.requests_per_client(_log(spark, folder))


def new_clients_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.new_clients_per_day(_log(spark, folder))


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_traffic(_log(spark, folder))


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_distribution(_log(spark, folder))


def top_paths(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_paths(_log(spark, folder))


def top_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_user_agents(_log(spark, folder))


def error_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.error_rate_by_hour(_log(spark, folder))


def status_by_source_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_by_source_hour(_log(spark, folder))


def bytes_quantiles_by_path_class(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bytes_quantiles_by_path_class(_log(spark, folder))


def referer_sources(spark: SparkSession, folder: str) -> DataFrame:
    return reports.referer_sources(_log(spark, folder))


def suspicious_path_probes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.suspicious_path_probes(_log(spark, folder))


def client_request_rate_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_request_rate_peaks(_log(spark, folder))


def status_changes_after_deploy(spark: SparkSession, folder: str, released_at: str = "2026-02-23 00:00:00 UTC") -> DataFrame:
    """Server errors per server before and after a release, given with its time zone."""
    return reports.status_changes(_log(spark, folder), F.lit(released_at).cast("timestamp"))


def slow_paths(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rank_paths_by_size(_parsed_lines(spark, folder, fields=("seq", "request", "size_in_bytes")))


def page_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Learn the templates of all pages found, save them, and count requests with what was saved."""
    requests = stored(parse.distinct_rows(_log(spark, folder), "seq", "request", "status"), "requests")
    pages = requests.where(F.col("status") != "404").select(path_templates.path_of(F.col("request")).alias("path"))
    saved = fresh_path(spark, "page-templates")
    path_templates.save_templates(path_templates.learn_templates(pages, most_values=50), saved)
    return path_templates.requests_per_template(requests, path_templates.load_templates(spark, saved))


def latest_client_labels(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_client_labels(_t(spark, folder, "client_flags"))


# ---- approximate answers ---------------------------------------------------------


def approx_distinct_clients_per_day(spark: SparkSession, folder: str) -> DataFrame:
    rows = _log(spark, folder).select("client", timestamp_of(F.col("datetime")).alias("ts"))
    return approx.approx_distinct_per_day(rows.where(F.col("ts").isNotNull()))


def approx_heavy_clients(spark: SparkSession, folder: str) -> DataFrame:
    rows = parse.distinct_rows(_log(spark, folder), "seq", "client")
    return approx.approx_heavy_hitters(rows, "client", share=0.01, error=0.0005)


def approx_session_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    counts = reports.requests_per_session(_sessions(spark, folder))
    q = approx.approx_quantiles(counts, "num_requests", (0.5, 0.9, 0.99))
    return q.select(F.col("n").alias("sessions"), "p50", "p90", "p99")


# ---- countries -------------------------------------------------------------------


def resolve_missing_ips(spark: SparkSession, folder: str) -> DataFrame:
    return _resolved(spark, folder)


def add_country_code(spark: SparkSession, folder: str) -> DataFrame:
    cache = _t(spark, folder, "geo_cache")
    resolved = _resolved(spark, folder)
    geo.merge_geo_cache(cache, resolved).write.parquet(fresh_path(spark, "geo-cache"))
    rows = parse.distinct_rows(_log(spark, folder), "seq", "client")
    return geo.add_country_code(rows, cache, resolved).select("seq", "client", "country_code")


def merge_geo_cache(spark: SparkSession, folder: str) -> DataFrame:
    return geo.merge_geo_cache(_t(spark, folder, "geo_cache"), _resolved(spark, folder))


def save_geo_cache(spark: SparkSession, folder: str) -> DataFrame:
    merged = geo.merge_geo_cache(_t(spark, folder, "geo_cache"), _resolved(spark, folder))
    path = write_geo_cache_json(merged, fresh_path(spark, "geo-cache"))
    return spark.read.text(path, wholetext=True).select(F.col("value").alias("cache"))


def refresh_geo_cache(spark: SparkSession, folder: str) -> DataFrame:
    cache = _t(spark, folder, "geo_cache")
    clients = parse.parse_access_log(_lines(spark, folder).select("seq", "line")).select("client")
    resolved = geo.resolve_missing_ips(clients, cache, _service(spark, folder))
    merged = geo.merge_geo_cache(cache, resolved)
    out = fresh_path(spark, "geo-cache")
    merged.write.parquet(out)
    return spark.read.parquet(out)


def retry_error_lookups(spark: SparkSession, folder: str) -> DataFrame:
    updated = geo.retry_error_lookups(_t(spark, folder, "geo_cache"), _service(spark, folder))
    out = fresh_path(spark, "geo-cache")
    updated.write.parquet(out)
    return spark.read.parquet(out)


def lookup_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    return geo.lookup_outcome_counts(_log(spark, folder), _t(spark, folder, "geo_cache"), _resolved(spark, folder))


def _with_country(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    return geo.add_country_code(rows, _t(spark, folder, "geo_cache"), _resolved(spark, folder))


def country_traffic(spark: SparkSession, folder: str) -> DataFrame:
    rows = parse.distinct_rows(_log(spark, folder), "seq", "client", "size_in_bytes")
    return reports.country_traffic(_with_country(spark, folder, rows))


def traffic_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    rows = parse.distinct_rows(_log(spark, folder), "seq", "source", "status", "client", "size_in_bytes")
    return reports.traffic_subtotals(_with_country(spark, folder, rows))


def top_paths_per_country(spark: SparkSession, folder: str) -> DataFrame:
    rows = parse.distinct_rows(_log(spark, folder), "seq", "client", "request")
    counts = rows.groupBy("client", path_templates.path_of(F.col("request")).alias("path")).agg(F.count(F.lit(1)).alias("n"))
    return reports.top_paths_per_country(_with_country(spark, folder, counts), 20)


def sessions_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sessions_per_country(_with_country(spark, folder, _sessions(spark, folder)))


def bounce_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bounce_rate_by_country(_with_country(spark, folder, _sessions(spark, folder)))


def share_request_table(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Write the new log's requests without addresses, user names and rare values, linked under a secret key."""
    rows = stored(flagship.timed_requests(_lines(spark, folder)), "timed")
    cache = _t(spark, folder, "geo_cache")
    resolved = geo.resolve_missing_ips(rows, cache, _service(spark, folder))
    located = stored(geo.add_country_code(rows, cache, resolved), "located")
    out = fresh_path(spark, "shared-requests")
    _write_chunks(sharing.shareable_requests(located, key), out)
    return spark.read.parquet(out)


def unusual_traffic_hours(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.unusual_traffic_hours(_timed_log(spark, folder, "source"))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the features of the new log have moved from the history, gaps and sessions taken in each alone."""
    columns = ("seq", "client", "datetime", "method", "status", "size_in_bytes")
    logs = [_timed_log(spark, folder, *columns[3:]), stored(flagship.timed_requests(_lines(spark, folder), *columns), "timed")]
    cache = _t(spark, folder, "geo_cache")
    clients = logs[0].select("client").unionByName(logs[1].select("client"))
    resolved = geo.resolve_missing_ips(clients, cache, _service(spark, folder))
    features = []
    for rows in logs:
        times = _sessionize(add_request_delta(rows.select(*columns[:3])), GAP_MINUTES).drop("client", "datetime")
        rows = rows.withColumn("size_in_bytes", F.coalesce("size_in_bytes", F.lit(0))).join(times, "seq")
        features.append(geo.add_country_code(rows, cache, resolved))
    return monitoring.feature_drift(*features)


# ---- whole jobs -------------------------------------------------------------------


def _feature_job(spark: SparkSession, folder: str, encode: bool):
    out = fresh_path(spark, "features")
    return run_feature_job(
        spark,
        _lines(spark, folder),
        output_dir=out,
        rejects_path=f"{out}/rejects",
        cache=_t(spark, folder, "geo_cache"),
        service=_service(spark, folder),
        cache_out=f"{out}/geo_cache",
        gap_minutes=GAP_MINUTES,
        encode=encode,
    )


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_job(spark, folder, encode=True).table


def exploration_table(spark: SparkSession, folder: str) -> DataFrame:
    return _feature_job(spark, folder, encode=False).table


def nightly_log_update(spark: SparkSession, folder: str) -> DataFrame:
    """Bring stored tables up to date with the new log; returns the day report."""
    tables = nightly.update_from_log(
        spark, fresh_path(spark, "nightly"), _lines(spark, folder), _service(spark, folder), _log(spark, folder), _t(spark, folder, "geo_cache"), GAP_MINUTES
    )
    return tables.report


# ---- models ------------------------------------------------------------------------


def _with_session_gap(requests: DataFrame, key: str) -> DataFrame:
    """Stored features of timed requests with the gap in their session; only times go through the steps of the sessions."""
    times = _sessionize(requests.select(*{key, "seq", "client", "datetime"}), GAP_MINUTES)
    return requests.drop("client", "datetime").join(times.select(key, "datetime_delta_ms_in_session"), key)


def _error_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    def timed(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("datetime", timestamp_of(F.col("datetime")))
        return rows.where(F.col("datetime").isNotNull())

    used = ("seq", "client", "method", "request", "status", "size_in_bytes", "referer", "user_agent", "datetime")
    rows = parse.without_copies(_log(spark, folder), *used, then=timed)
    rows = stored(models.own_request_features(rows, "seq", "client", "datetime", "method", "status"), "features")
    return _with_session_gap(rows, "seq")


def train_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    rows = stored(_error_training_rows(spark, folder), "training")
    model = models.ServerErrorModel.train(rows)
    return models.confusion_matrix(models.ServerErrorModel.label(model.predict(rows)))


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    rows = stored(_error_training_rows(spark, folder), "training")
    model = models.ServerErrorModel.train(rows)
    path = model.save(spark, fresh_path(spark, "server-error-model"))
    loaded = models.ServerErrorModel.load(spark, path)
    before = model.predict(rows).select("seq", F.col("prediction").alias("prediction_before"))
    after = loaded.predict(rows).select("seq", F.col("prediction").alias("prediction_after"))
    return before.join(after, "seq")


def model_predict(spark: SparkSession, folder: str) -> DataFrame:
    rows = stored(_error_training_rows(spark, folder), "training")
    model = models.ServerErrorModel.train(rows)
    new = models.own_request_features(flagship.timed_requests(_lines(spark, folder)), "seq", "client", "datetime", "method")
    new = stored(new.withColumn("row", F.monotonically_increasing_id()), "new-features")
    return model.predict(_with_session_gap(new, "row")).select("seq", "probability", "prediction")


def _client_requests(requests: DataFrame) -> DataFrame:
    return requests.withColumn("ts", timestamp_of(F.col("datetime")))


def _labelled_clients(spark: SparkSession, folder: str) -> DataFrame:
    labels = reports.latest_client_labels(_t(spark, folder, "client_flags")).select(
        "client", (F.col("label") == "bot").cast("double").alias("label")
    )
    rows = parse.distinct_rows(
        _log(spark, folder),
        "seq", "client", "datetime", "method", "request", "status", "size_in_bytes", "referer", "user_agent",
    )
    feats = models.client_features(_client_requests(rows))
    return feats.join(labels, "client")


def train_bot_classifier(spark: SparkSession, folder: str) -> DataFrame:
    labelled = stored(_labelled_clients(spark, folder), "labelled")
    model = models.train_client_model(labelled)
    scored = model.transform(labelled)
    return models.confusion_matrix(scored)


def cross_validate_bot_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Write every labelled client's held-out score, and how good they are; returns the scores."""
    out = fresh_path(spark, "bot-validation")
    models.cross_validate_clients(_labelled_clients(spark, folder)).write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    models.bot_metrics(scores).write.parquet(f"{out}/metrics")
    return scores


def predict_bot_clients(spark: SparkSession, folder: str) -> DataFrame:
    labelled = stored(_labelled_clients(spark, folder), "labelled")
    model = models.train_client_model(labelled)
    new = _parsed_lines(spark, folder)
    feats = models.client_features(_client_requests(new))
    return models.score_clients(model, feats)
