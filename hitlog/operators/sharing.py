"""Request tables that can be handed on without naming clients."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_digest(text: Column, key: str) -> Column:
    """HMAC-SHA-256 of a text as hex digits: without the key it can't be found by trying texts."""
    if not key:
        raise ValueError("a secret key is needed")
    secret = key.encode()
    secret = (sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in secret)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def hide_rare_values(requests: DataFrame, columns: tuple[str, ...], least_clients: int = 10) -> DataFrame:
    """Make null each value of ``columns`` that fewer than ``least_clients`` different clients have.

    Each column is judged by itself.  A client's requests with a value are counted once before
    the clients of a value are, so a value on most rows isn't gathered anywhere.
    """
    out = requests
    for c in columns:
        common = requests.select(c, "client").distinct().groupBy(c).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_clients)
        common = common.select(F.col(c).alias("_value"))
        out = out.join(common, out[c] == common["_value"], "left").withColumn(c, F.col("_value")).drop("_value")
    return out


def shareable_requests(requests: DataFrame, key: str, least_clients: int = 10) -> DataFrame:
    """Requests with a keyed digest for each client, and without queries, user names and rare values.

    ``requests`` has ``seq, client, datetime, country_code, method, request, status,
    size_in_bytes`` and ``user_agent``.  Equal clients get equal digests in every log shared
    under the same key.
    """
    digest = keyed_digest(F.col("client"), key)
    rows = requests.withColumn("path", F.substring_index("request", "?", 1))
    rows = hide_rare_values(rows, ("path", "user_agent", "country_code"), least_clients)
    return rows.select(
        "seq", digest.alias("client_id"), "datetime", "country_code", "method", "path", "status", "size_in_bytes", "user_agent"
    )
