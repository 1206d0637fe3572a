"""The IP-to-country cache as one JSON object, for exchange between runs.

At scale keep the cache as a Parquet table ``(ip, country_code)``; the JSON
object form is for handing a cache to and from other tools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.functions.geo_answers import is_one_object
from hitlog.sources.tables import path_exists

CACHE_SCHEMA = "ip string, country_code string"


def load_geo_cache(spark: SparkSession, path: str) -> DataFrame:
    """``(ip, country_code)`` from a JSON object file; empty if missing or not an object.

    JSON null values stay null.
    """
    if not path or not path_exists(spark, path):
        return spark.createDataFrame([], CACHE_SCHEMA)
    text = spark.read.text(path, wholetext=True).where(is_one_object(F.col("value")))
    parsed = text.select(F.from_json("value", "map<string,string>").alias("m"))
    return parsed.select(F.explode("m").alias("ip", "country_code"))


def cache_as_json(cache: DataFrame) -> DataFrame:
    """One row, one column ``cache``: a JSON object with one member per entry.

    Each task renders its entries as JSON members; only the final
    concatenation is one value, which is the format asked for.
    """
    member = F.regexp_replace(
        F.to_json(F.create_map(F.col("ip"), F.col("country_code"))), r"^\{|\}$", ""
    )
    joined = cache.select(member.alias("m")).agg(F.listagg("m", ",").alias("_members"))
    return joined.select(F.concat(F.lit("{"), F.coalesce(F.col("_members"), F.lit("")), F.lit("}")).alias("cache"))


def save_geo_cache(cache: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write the cache as one JSON object to ``path`` (a new location by default).

    A failed write raises.
    """
    cache_as_json(cache).coalesce(1).write.mode(mode).text(path)
    return path
