"""Country lookup with a starting cache and a recorded service, no network."""

from pyspark.sql import functions as F

from hitlog.operators.geo import (
    HttpLookupService,
    RecordedLookupService,
    add_country_code,
    merge_geo_cache,
    resolve_missing_ips,
    retry_error_lookups,
)
from hitlog.sources.geo_cache_file import cache_as_json, load_geo_cache, save_geo_cache
from hitlog.sources.tables import fresh_path

CACHE = [("192.0.2.1", "XA"), ("192.0.2.2", "Error")]
# Service answers made up for the test.
ANSWERS = [
    ("192.0.2.3", 200, '{"country_code": "XB"}'),
    ("192.0.2.4", 200, "{}"),
    ("192.0.2.5", 200, '{"country_code": null}'),
    ("192.0.2.6", None, None),
    ("192.0.2.7", 502, "<html>"),
    ("192.0.2.2", 200, '{"country_code": "XC"}'),
]
CLIENTS = ["192.0.2.1", "192.0.2.2", "192.0.2.3", "192.0.2.3", "192.0.2.3", "192.0.2.4", "192.0.2.5", "192.0.2.6", "192.0.2.7"]
EXPECTED = {
    "192.0.2.1": "XA",
    "192.0.2.2": "Error",
    "192.0.2.3": "XB",
    "192.0.2.4": "Unknown",
    "192.0.2.5": None,
    "192.0.2.6": "Error",
    "192.0.2.7": "Error",
}


class CountingService(RecordedLookupService):
    """Recorded answers; remembers which IPs were asked."""

    def __init__(self, answers):
        super().__init__(answers)
        self.asked = []

    def lookup(self, ips):
        out = super().lookup(ips).checkpoint(eager=True)
        self.asked += [r["ip"] for r in out.select("ip").collect()]
        return out


def _frames(spark):
    cache = spark.createDataFrame(CACHE, "ip string, country_code string")
    answers = spark.createDataFrame(ANSWERS, "ip string, http_status int, body string")
    requests = spark.createDataFrame(list(enumerate(CLIENTS)), "seq bigint, client string")
    return cache, answers, requests


def test_lookup_cases_and_single_call_per_ip(spark):
    cache, answers, requests = _frames(spark)
    service = CountingService(answers)
    resolved = resolve_missing_ips(requests, cache, service)
    rows = add_country_code(requests, cache, resolved).collect()
    assert len(rows) == len(CLIENTS)
    assert {r["client"]: r["country_code"] for r in rows} == EXPECTED
    assert sorted(service.asked) == ["192.0.2.3", "192.0.2.4", "192.0.2.5", "192.0.2.6", "192.0.2.7"]
    merged = merge_geo_cache(cache, resolved)
    assert merged.count() == 7
    again = CountingService(answers)
    resolve_missing_ips(requests, merged, again).collect()
    assert again.asked == []


def test_retry_error_lookups(spark):
    cache, answers, _ = _frames(spark)
    got = {r["ip"]: r["country_code"] for r in retry_error_lookups(cache, RecordedLookupService(answers)).collect()}
    assert got == {"192.0.2.1": "XA", "192.0.2.2": "XC"}


def test_json_cache_round_trip(spark):
    cache = spark.createDataFrame(
        [("192.0.2.1", "XA"), ("192.0.2.5", None), ("host.example", "Ü")], "ip string, country_code string"
    )
    text = cache_as_json(cache).first()["cache"]
    import json

    assert json.loads(text) == {"192.0.2.1": "XA", "192.0.2.5": None, "host.example": "Ü"}
    path = fresh_path(spark, "cache-test")
    save_geo_cache(cache, path)
    back = {r["ip"]: r["country_code"] for r in load_geo_cache(spark, path).collect()}
    assert back == {"192.0.2.1": "XA", "192.0.2.5": None, "host.example": "Ü"}


def test_missing_or_broken_cache_file_is_empty(spark):
    assert load_geo_cache(spark, fresh_path(spark, "absent")).count() == 0
    path = fresh_path(spark, "broken")
    spark.createDataFrame([("[1, 2",)], "v string").coalesce(1).write.text(path)
    assert load_geo_cache(spark, path).count() == 0


def test_http_service_with_injected_fetch(spark):
    # A stand-in for the HTTP call, made up for the test: answers from a dict.
    table = {"https://geo.example/192.0.2.3": (200, '{"country_code": "XB"}')}

    def fetch(url, token, timeout):
        return table.get(url, (None, None))

    service = HttpLookupService("https://geo.example/{ip}", token="t", delay=0.0, partitions=2, fetch=fetch)
    ips = spark.createDataFrame([("192.0.2.3",), ("192.0.2.9",)], "ip string")
    got = {r["ip"]: r["body"] for r in service.lookup(ips).collect()}
    assert got == {"192.0.2.3": '{"country_code": "XB"}', "192.0.2.9": None}
    plan = service.lookup(ips)._jdf.queryExecution().toString()
    assert '"t"' not in plan and "Bearer" not in plan
