"""Countries of clients from a table of address networks."""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _bits(text: str | None) -> str | None:
    """``4`` or ``6`` and the bits of an IP address; null for other text and for zones."""
    try:
        ip = ipaddress.ip_address(text or "")
    except ValueError:
        return None
    if getattr(ip, "scope_id", None) is not None:
        return None
    return f"{ip.version}{int(ip):0{ip.max_prefixlen}b}"


@F.pandas_udf(StringType())
def address_bits(texts: pd.Series) -> pd.Series:
    """The IP version and the address as binary digits, so that networks are prefixes.

    Spark has no function for IPv6 text, which can shorten zeros in many ways.
    """
    return texts.map(_bits)


def country_by_network(clients: DataFrame, networks: DataFrame) -> DataFrame:
    """Per distinct ``client``: country and length of the longest network that contains it.

    ``networks`` has ``network`` (such as ``192.0.2.0/24``; prefixes of any length, nested or
    not) and ``country_code``; of several codes for a network the first in order counts.
    Clients in no network, and those that are no address, get ``Unknown`` and null.

    A client is looked up once per prefix length that occurs, by equality, so no row
    meets more networks than there are lengths.
    """
    parts = F.split("network", "/")
    known = networks.select(address_bits(parts[0]).alias("bits"), parts[1].cast("int").alias("length"), "country_code")
    known = known.select(F.expr("left(bits, length + 1)").alias("prefix"), "length", "country_code").where("prefix is not null")
    known = known.groupBy("prefix", "length").agg(F.min("country_code").alias("country_code"))
    # At most 33 lengths for IPv4 and 129 for IPv6.
    lengths = F.array(*[F.lit(r["length"]) for r in known.select("length").distinct().collect()]).cast("array<int>")
    addresses = clients.select("client").distinct().withColumn("bits", address_bits("client"))
    tries = addresses.select("client", F.explode_outer(F.filter(lengths, lambda n: n < F.length("bits"))).alias("n"), "bits")
    tries = tries.select("client", F.expr("left(bits, n + 1)").alias("prefix"))
    found = tries.join(known, "prefix", "left").groupBy("client")
    best = found.agg(F.max_by("country_code", "length").alias("country_code"), F.max("length").alias("prefix_length"))
    return best.select("client", F.coalesce("country_code", F.lit("Unknown")).alias("country_code"), "prefix_length")
