"""Country of each client IP: a cache first, a lookup service for the rest.

The lookup is an equi-join in effect.  Each distinct uncached client is asked
once; the answers are stored (checkpointed to the cluster's shared folder)
before they are joined back, so a recomputed partition never asks again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.functions.geo_answers import ERROR, UNKNOWN, country_from_body
from hitlog.sources.tables import stored

ANSWER_SCHEMA = "ip string, http_status int, body string"
CACHE_SCHEMA = "ip string, country_code string"


class RecordedLookupService:
    """The lookup service as a table of its recorded answers ``(ip, http_status, body)``.

    Asking is a join: an IP without a recorded answer gets a null body, as a
    call that timed out would.
    """

    def __init__(self, answers: DataFrame):
        self.answers = answers.select("ip", F.col("http_status").cast("int"), "body")

    def lookup(self, ips: DataFrame) -> DataFrame:
        return ips.select("ip").join(self.answers, "ip", "left")


class HttpLookupService:
    """Asks an HTTP endpoint, one GET per IP, from Python workers.

    ``url_template`` holds ``{ip}``; the token is sent as a bearer header and
    never stored in a column or a plan.  Each of ``partitions`` tasks waits
    ``delay`` seconds after every answered call, so the overall rate stays
    under ``partitions / delay`` calls per second.  A 401 or 403 answer fails
    the job, since every later call would fail alike.  ``fetch`` replaces the
    HTTP call (for tests).
    """

    def __init__(
        self,
        url_template: str,
        token: str,
        timeout: float = 5.0,
        delay: float = 0.005,
        partitions: int = 8,
        fetch: Callable[[str, str, float], tuple[int | None, str | None]] | None = None,
    ):
        self.url_template = url_template
        self._token = token
        self.timeout = timeout
        self.delay = delay
        self.partitions = partitions
        self._fetch = fetch or _http_get

    def lookup(self, ips: DataFrame) -> DataFrame:
        url_template, token, timeout, delay, fetch = (
            self.url_template,
            self._token,
            self.timeout,
            self.delay,
            self._fetch,
        )

        def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                statuses, bodies = [], []
                for ip in pdf["ip"]:
                    status, body = fetch(url_template.format(ip=quote(ip, safe="")), token, timeout)
                    if status in (401, 403):
                        raise PermissionError(f"lookup service refused the token ({status})")
                    statuses.append(status)
                    bodies.append(body)
                    if body is not None:
                        time.sleep(delay)
                yield pd.DataFrame({"ip": pdf["ip"], "http_status": statuses, "body": bodies})

        return ips.select("ip").repartition(self.partitions).mapInPandas(ask, ANSWER_SCHEMA)


def _http_get(url: str, token: str, timeout: float) -> tuple[int | None, str | None]:
    import urllib.error
    import urllib.request

    req = urllib.request.Request(url, headers={"Authorization": f"Bearer {token}"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except Exception:
        return None, None


def uncached_ips(clients: DataFrame, cache: DataFrame, client_col: str = "client") -> DataFrame:
    """Distinct client texts that are not exactly an ``ip`` of the cache."""
    ips = clients.select(F.col(client_col).alias("ip")).where(F.col("ip").isNotNull()).distinct()
    return ips.join(cache.select("ip"), "ip", "left_anti")


def stored_answers(answers: DataFrame) -> DataFrame:
    """Write service answers once to the shared folder and read them back.

    Later stages read the stored answers, so no recomputation asks again.
    """
    return stored(answers, "lookup-answers")


def resolve_missing_ips(
    clients: DataFrame, cache: DataFrame, service, client_col: str = "client", store: bool = True
) -> DataFrame:
    """``(ip, country_code)`` for each distinct uncached client, asked once each."""
    answers = service.lookup(uncached_ips(clients, cache, client_col))
    if store:
        answers = stored_answers(answers)
    return answers.select("ip", country_from_body(F.col("body")).alias("country_code"))


def merge_geo_cache(cache: DataFrame, resolved: DataFrame) -> DataFrame:
    """The cache plus new lookups; an IP already cached keeps its cached value."""
    cache = cache.select("ip", "country_code")
    fresh = resolved.select("ip", "country_code").join(cache.select("ip"), "ip", "left_anti")
    return cache.unionByName(fresh)


def add_country_code(
    requests: DataFrame,
    cache: DataFrame,
    resolved: DataFrame,
    client_col: str = "client",
    out_col: str = "country_code",
) -> DataFrame:
    """Left-join each request to its client's country; the row count is unchanged.

    A cached value wins, even null, ``Error`` or ``Unknown``; other clients take
    their resolved value.  The lookup table is unique on ``ip``.  The planner
    broadcasts it when small; otherwise adaptive execution splits the
    partitions of very busy clients.
    """
    lookup = merge_geo_cache(cache, resolved).select(
        F.col("ip").alias("_ip"), F.col("country_code").alias(out_col)
    )
    joined = requests.join(lookup, requests[client_col] == lookup["_ip"], "left")
    return joined.drop("_ip")


def retry_error_lookups(cache: DataFrame, service, store: bool = True) -> DataFrame:
    """Ask again for cache entries that are exactly ``Error``; others keep their value.

    An entry whose new answer is missing or unusable stays ``Error``.
    """
    cache = cache.select("ip", "country_code")
    errors = cache.where(F.col("country_code") == F.lit(ERROR)).select("ip")
    answers = service.lookup(errors)
    if store:
        answers = stored_answers(answers)
    fresh = answers.select(
        F.col("ip").alias("_ip"), country_from_body(F.col("body")).alias("_new"), F.lit(True).alias("_asked")
    )
    out = cache.join(fresh, cache["ip"] == fresh["_ip"], "left")
    return out.select(
        "ip",
        F.when(F.col("_asked").isNotNull(), F.col("_new")).otherwise(F.col("country_code")).alias(
            "country_code"
        ),
    )


def lookup_outcome_counts(
    requests: DataFrame, cache: DataFrame, resolved: DataFrame, client_col: str = "client"
) -> DataFrame:
    """Per outcome (cached, answered, null, unknown, error): distinct clients and requests.

    ``requests`` counts distinct ``seq`` of each client's rows.
    """
    per_client = requests.groupBy(F.col(client_col).alias("ip")).agg(
        F.count_distinct("seq").alias("_req")
    )
    cached = cache.select("ip", F.lit("cached").alias("_cached"))
    code = F.col("country_code")
    outcome_of = resolved.select(
        "ip",
        F.when(code.isNull(), F.lit("null"))
        .when(code == F.lit(UNKNOWN), F.lit("unknown"))
        .when(code == F.lit(ERROR), F.lit("error"))
        .otherwise(F.lit("answered"))
        .alias("_resolved"),
    )
    joined = per_client.join(cached, "ip", "left").join(outcome_of, "ip", "left")
    outcome = F.coalesce(F.col("_cached"), F.col("_resolved"), F.lit("error"))
    return joined.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).cast("bigint").alias("clients"), F.sum("_req").cast("bigint").alias("requests")
    )
