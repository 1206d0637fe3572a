"""Country codes for arriving requests, asking the lookup service once per client."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitlog.functions.geo_answers import country_from_body
from hitlog.sources.tables import path_exists
from hitlog.streaming.starting import start_stream


def _country_batch(spark: SparkSession, cache: DataFrame, service, answers_path: str, sink: str):
    cache = cache.select("ip", "country_code")

    def process(batch: DataFrame, batch_id: int) -> None:
        own = f"{answers_path}/batch_id={batch_id}"
        if not path_exists(spark, f"{own}/_SUCCESS"):
            ips = batch.select(F.col("client").alias("ip")).distinct().join(cache.select("ip"), "ip", "left_anti")
            if path_exists(spark, answers_path):
                earlier = spark.read.parquet(answers_path).where(F.col("batch_id") < batch_id).select("ip")
                ips = ips.join(earlier, "ip", "left_anti")
            service.lookup(ips).write.mode("overwrite").parquet(own)
        answers = spark.read.parquet(answers_path).where(F.col("batch_id") <= batch_id)
        resolved = answers.select("ip", country_from_body(F.col("body")).alias("country_code"))
        lookup = cache.unionByName(resolved).select(
            F.col("ip").alias("_ip"), F.col("country_code")
        )
        out = batch.join(lookup, batch["client"] == lookup["_ip"], "left").select("seq", "client", "country_code")
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return process


def start_country_codes(
    requests: DataFrame,
    cache: DataFrame,
    service,
    answers_path: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Add ``country_code`` to each arriving request and write ``(seq, client, country_code)``.

    Clients not in the cache and not asked in an earlier batch are asked once;
    their answers are stored per batch in ``answers_path`` before being joined,
    and a replayed batch reuses its stored answers.
    """
    spark = requests.sparkSession
    writer = (
        requests.select("seq", "client")
        .writeStream.foreachBatch(_country_batch(spark, cache, service, answers_path, sink))
        .option("checkpointLocation", checkpoint)
    )
    return start_stream(spark, writer, available_now)


def read_country_codes(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop("batch_id")
