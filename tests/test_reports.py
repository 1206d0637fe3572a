"""Session and traffic reports on tiny hand-made tables, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from hitlog.operators.reports import (
    bytes_quantiles_by_path_class,
    client_agent_changes,
    client_request_rate_peaks,
    is_probe_path,
    path_class,
    referer_host,
    session_bounce_rate,
    session_entry_exit_paths,
    status_by_source_hour,
)
from hitlog.operators.sessions import sessionize

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _sessions(spark, rows):
    df = spark.createDataFrame(rows, "seq long, client string, datetime timestamp, request string, user_agent string")
    return sessionize(df, 20)


def test_entry_and_exit_paths(spark):
    rows = [
        (1, "a", _at(0), "/landing?utm=x", "A"),
        (2, "a", _at(5), "/products/1", "A"),
        # Same instant as seq 2: seq decides the order, so this is the exit.
        (3, "a", _at(5), "/cart", "A"),
        # Later than the idle limit: a new session of one request.
        (4, "a", _at(60), "/landing", "A"),
        (5, "b", _at(1), "", None),
    ]
    got = {r["path"]: (r["entries"], r["exits"]) for r in session_entry_exit_paths(_sessions(spark, rows)).collect()}
    assert got == {"/landing": (2, 1), "/cart": (0, 1), "": (1, 1)}


def test_agent_changes(spark):
    rows = [
        (1, "a", _at(0), "/", "A"),
        (2, "a", _at(1), "/", "B"),
        (3, "a", _at(90), "/", "A"),
        # A missing agent is not a change.
        (4, "b", _at(0), "/", "C"),
        (5, "b", _at(1), "/", None),
        (6, "c", _at(0), "/", "D"),
        (7, "c", _at(1), "/", "D"),
    ]
    got = [tuple(r) for r in client_agent_changes(_sessions(spark, rows)).collect()]
    assert got == [("a", 2, 1, 2)]


def test_status_by_source_hour_skips_copies_and_bad_times(spark):
    rows = [
        (1, "web-01", "02/Mar/2026:10:15:00 +0000", "500"),
        (1, "web-01", "02/Mar/2026:10:15:00 +0000", "500"),
        (2, "web-01", "02/Mar/2026:11:15:00 +0100", "200"),
        (3, "web-02", "02/Mar/2026:10:59:59 +0000", "503"),
        (4, "web-02", "31/Feb/2026:10:00:00 +0000", "500"),
    ]
    df = spark.createDataFrame(rows, "seq long, source string, datetime string, status string")
    got = {
        (r["source"], r["hour"]): (r["requests"], r["server_errors"], r["error_rate"])
        for r in status_by_source_hour(df).collect()
    }
    assert got == {("web-01", T0): (2, 1, 0.5), ("web-02", T0): (1, 1, 1.0)}


def test_path_classes(spark):
    cases = [
        ("/static/app.bundle", "static"),
        ("/favicon.ico", "static"),
        ("/img/Logo.PNG?v=2", "static"),
        ("/api", "api"),
        ("/api/cart?id=1", "api"),
        ("/apix", "page"),
        ("/products/1?ref=a.css", "page"),
        ("", "page"),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "request string, want string")
    got = df.select(path_class(F.col("request")).alias("got"), "want").collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_bytes_quantiles_by_path_class_small(spark):
    rows = [(i, "/static/x.js", i * 10) for i in range(1, 101)] + [(200, "/api/a", 7), (201, "/api/a", None)]
    df = spark.createDataFrame(rows, "seq long, request string, size_in_bytes long")
    got = {r["path_class"]: tuple(r)[1:] for r in bytes_quantiles_by_path_class(df).collect()}
    assert got == {"static": (100, 500, 900, 990), "api": (1, 7, 7, 7)}


def test_referer_hosts(spark):
    cases = [
        ("https://WWW.Shop.example/products/1", "www.shop.example"),
        ("https://search.example/?q=lamp", "search.example"),
        ("http://user@mail.example:8080/x", "mail.example"),
        ("android-app://com.shop.example.app", "com.shop.example.app"),
        ("-", "(direct)"),
        ("", "(direct)"),
        ("not a url", "(other)"),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "referer string, want string")
    got = df.select(referer_host(F.col("referer")).alias("got"), "want").collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_probe_paths(spark):
    cases = [
        ("/.env", True),
        ("/.git/HEAD", True),
        ("/wp-login.php?redirect=1", True),
        ("/admin/config.php", True),
        ("/administrator", False),
        ("/static/.env.js", False),
        ("/cgi-bin", True),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "request string, want boolean")
    got = df.select(is_probe_path(F.col("request")).alias("got"), "want").collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_bounce_rate(spark):
    rows = [
        (1, "a", _at(0), "/", "A"),
        (2, "a", _at(1), "/", "A"),
        (3, "b", _at(2), "/", "A"),
        # A new session for b the next day, of one request.
        (4, "b", _at(24 * 60), "/", "A"),
    ]
    got = {r["day"]: tuple(r)[1:] for r in session_bounce_rate(_sessions(spark, rows)).collect()}
    assert got == {T0.date(): (2, 1, 0.5), (T0 + dt.timedelta(days=1)).date(): (1, 1, 1.0)}


def test_rate_peaks_earliest_minute_on_ties(spark):
    rows = [
        (1, "a", "02/Mar/2026:10:00:10 +0000"),
        (2, "a", "02/Mar/2026:10:00:50 +0000"),
        (3, "a", "02/Mar/2026:09:01:00 -0100"),
        (4, "a", "02/Mar/2026:10:01:59 +0000"),
        (4, "a", "02/Mar/2026:10:01:59 +0000"),
        (5, "a", "bad time"),
        (6, "b", "02/Mar/2026:11:00:00 +0000"),
    ]
    df = spark.createDataFrame(rows, "seq long, client string, datetime string")
    got = {r["client"]: tuple(r)[1:] for r in client_request_rate_peaks(df).collect()}
    assert got == {"a": (4, 2, T0, 2), "b": (1, 1, T0 + dt.timedelta(hours=1), 1)}
