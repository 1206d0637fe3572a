"""Inputs that once broke a job: many categories, case, broken JSON, line ends, busy moments."""

from pyspark.sql import functions as F

from hitlog.functions.geo_answers import country_from_body
from hitlog.operators.cleaning import split_valid_requests
from hitlog.operators.features import one_hot_encode
from hitlog.operators.geo import HttpLookupService, RecordedLookupService
from hitlog.operators.parse import distinct_rows, without_copies
from hitlog.operators.reports import clean_label
from hitlog.operators.sessions import add_time_position
from hitlog.plans.feature_job import run_feature_job
from hitlog.plans.table_jobs import model_predict
from hitlog.sources.geo_cache_file import load_geo_cache
from hitlog.sources.text import scan_log_lines


def test_many_categories_and_case(spark):
    df = spark.range(1001).select(F.col("id").cast("string").alias("m"))
    assert len(one_hot_encode(df, ["m"]).columns) == 1001
    both = one_hot_encode(spark.createDataFrame([("GET",), ("get",)], "m string"), ["m"])
    assert both.columns == ["m_GET", "m_get"]
    assert sorted(map(tuple, both.collect())) == [(0.0, 1.0), (1.0, 0.0)]


def test_text_after_a_json_object_is_broken(spark, tmp_path):
    """Made-up lookup answers and cache file."""
    bodies = ['{"country_code":"ES"}', '{"country_code":"ES"}{}', '{"country_code":"ES"} junk}', " {} ", "[]", None]
    bodies += ["{'country_code':'ES'}", '{"country_code":"ES"}]{}', '{"country_code":"ES"}}', '{"country_code":"ES","n":NaN}', "{", '{"a":{"b":[1]}}\n']
    df = spark.createDataFrame([(b,) for b in bodies], "b string").select(country_from_body(F.col("b")))
    assert [r[0] for r in df.collect()] == ["ES", "Error", "Error", "Unknown", *["Error"] * 7, "Unknown"]
    for broken in ('{"a":"ES"} junk', "{'1.2.3.4':'ES'}"):
        (tmp_path / "cache.json").write_text(broken)
        assert load_geo_cache(spark, str(tmp_path / "cache.json")).count() == 0


def test_line_ends_and_blanks(spark):
    rows = [(1, "02/Mar/2026:00:00:00 +0000", m, s, 1) for m, s in (("GET", "200"), ("GET\n", "200"), ("GET", "200\n"))]
    df = spark.createDataFrame(rows, "seq long, datetime string, method string, status string, size_in_bytes long")
    assert split_valid_requests(df)[0].count() == 1
    assert spark.range(1).select(clean_label(F.lit(" Bot "))).first()[0] == "bot"


def test_client_text_cannot_change_the_lookup_address(spark):
    """No request is sent: the fetch function returns the address it was given."""
    fetch = lambda url, token, timeout: (200, url)
    service = HttpLookupService("https://geo.example/{ip}/json", "made-up", delay=0, fetch=fetch)
    asked = service.lookup(spark.createDataFrame([("../z?y",)], "ip string")).first()
    assert asked.body == "https://geo.example/..%2Fz%3Fy/json"


def test_positions_within_one_busy_minute(spark):
    df = spark.range(5000).select(F.col("id").alias("seq"), F.when(F.col("id") > 9, F.timestamp_seconds(F.col("id") % 60)).alias("ts"))
    got = [(r.ts is None, r.ts, r.seq) for r in add_time_position(df, "ts").orderBy("pos").collect()]
    assert got == sorted(got, key=lambda x: (x[0], x[1].timestamp() if x[1] else 0, x[2]))


def test_feature_job_from_locations(spark, tmp_path):
    """Made-up log of one client with a pause, and a broken line."""
    line = '10.0.0.1 - - [02/Mar/2026:00:{:02d}:00 +0000] "GET /{} HTTP/1.1" 200 {} "-" "x"'
    (tmp_path / "a.log").write_text("\n".join([line.format(m, m, m) for m in (0, 1, 2, 40)] + ["broken", ""]))
    service = RecordedLookupService(spark.createDataFrame([("10.0.0.1", 200, '{"country_code":"ES"}')], "ip string, http_status int, body string"))
    out = str(tmp_path / "out")
    result = run_feature_job(spark, str(tmp_path / "a.log"), out, f"{out}/rejects", str(tmp_path / "none.json"), service, f"{out}/cache")
    rows = result.table.orderBy("seq").collect()
    assert [r.session_global_id for r in rows] == ["10.0.0.1_0", "10.0.0.1_0", "10.0.0.1_1"]
    assert [r.size_in_bytes for r in rows] == [0.0, 1 / 39, 1.0] and {r.country_code for r in rows} == {"ES"}
    for name in ("missing_values", "description", "column_info", "sessions", "cache", "rejects"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0
    assert [(r["rank"], r.num_requests) for r in result.busiest.orderBy("rank").collect()] == [(1, 2), (2, 1)]


def test_predictions_for_new_rows(spark, tables_dir):
    got = model_predict(spark, f"{tables_dir}/sf0.001")
    wrong = got.where("not probability between 0 and 1 or (probability > 0.5) != (prediction = 1)")
    assert got.count() == got.select("seq").distinct().count() > 1000 and wrong.count() == 0


def test_only_repeated_rows_are_shuffled_to_drop_copies(spark, monkeypatch):
    """Made-up lines: copies, one number with two texts, null numbers, and lines that differ only before ``then``."""
    rows = [(i, f"line {i}") for i in range(50)] + [(3, "line 3")] * 4 + [(4, "other"), (5, "LINE 5"), (None, "x"), (None, "x"), (None, "y")]
    df = spark.createDataFrame(rows, "seq long, line string")

    def lower(lines):
        return lines.select("seq", F.lower("line").alias("line"))

    want = sorted(map(str, distinct_rows(lower(df), "seq", "line").collect()))
    for most in (100, 0):  # repeated numbers are sent to all tasks, or joined by a shuffle
        monkeypatch.setattr("hitlog.operators.parse.BROADCAST_KEYS", most)
        assert sorted(map(str, without_copies(df, "seq", "line", then=lower).collect())) == want
    assert len(want) == 53


def test_numbering_text_lines_shuffles_no_line(spark, tmp_path):
    (tmp_path / "a.log").write_text("one\ntwo\n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent unasked
    try:
        plan = scan_log_lines(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
