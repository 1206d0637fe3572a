"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of all text to the wanted
weight.  Each document is repeated a Poisson number of times with that mean, found by
inverting the distribution at a hash of the document, and all copies are then dealt out
in a random order.  Nothing depends on the order or the partitions of the input.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.sources.tables import stored

#: One draw has at most this mean; larger ones are sums of several draws, which has the same law.
MEAN_PER_DRAW = 16
#: So many sources at most (short names and a few numbers each) are sent to every task.
BROADCAST_SOURCES = 20_000


def repetition_rates(
    df: DataFrame,
    weights: Mapping[str, float] | None = None,
    smoothing: float = 0.7,
    epochs: float = 1.0,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``source``, ``chars``, target ``weight`` and mean repetition ``rate`` of each source.

    ``weights`` are relative targets by source; sources it doesn't name get 0.  Without
    it a source weighs its characters to the power ``smoothing``, which lifts small
    sources.  The mix is ``epochs`` times as long as the input.  A source without any
    text can't reach a weight, so its documents are repeated ``epochs`` times on average.
    """
    sizes = df.groupBy(F.col(source_col).alias("source")).agg(
        F.coalesce(F.sum(F.length(text_col)), F.lit(0)).cast("double").alias("chars")
    )
    sizes = stored(sizes, "source-sizes")
    weight = F.when(F.col("chars") > 0, F.pow("chars", F.lit(smoothing))).otherwise(0.0)
    if weights is not None:
        targets = df.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, target double")
        sizes = sizes.join(targets, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
        weight = F.when(F.col("chars") > 0, F.coalesce("target", F.lit(0.0))).otherwise(0.0)
    sizes = sizes.select("source", "chars", weight.alias("weight"))
    total = sizes.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    wanted = F.col("weight") / F.lit(total["weight"] or 1.0)
    rate = F.when(F.col("chars") > 0, epochs * wanted * F.lit(total["chars"] or 0.0) / F.col("chars"))
    return sizes.select("source", "chars", wanted.alias("weight"), F.coalesce(rate, F.lit(float(epochs))).alias("rate"))


def _poisson_steps(rate: str) -> str:
    """SQL for the cumulative Poisson probabilities of 0, 1, 2 ... with mean ``rate``."""
    return f"""aggregate(sequence(1, {4 * MEAN_PER_DRAW}),
        named_struct('p', exp(-{rate}), 'steps', array(exp(-{rate}))),
        (s, k) -> named_struct('p', s.p * {rate} / k,
            'steps', concat(s.steps, array(element_at(s.steps, -1) + s.p * {rate} / k)))).steps"""


def mix_sources(
    df: DataFrame,
    weights: Mapping[str, float] | None = None,
    smoothing: float = 0.7,
    epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``df`` with each row repeated to its source's rate, in a random order.

    Columns are those of ``df``.  See ``repetition_rates`` for the parameters.  Rows that
    are equal in id and text are repeated equally often.  Null sources form a source of
    their own, and a null id or text is a value like any other.
    """
    rates = repetition_rates(df, weights, smoothing, epochs, source_col, text_col)
    rates = stored(
        rates.select(F.col("source").alias("_source"), "rate")
        .withColumn("_draws", F.greatest(F.ceil(F.col("rate") / MEAN_PER_DRAW), F.lit(1)).cast("int"))
        .withColumn("_mean", F.col("rate") / F.col("_draws"))
        .select("_source", "_draws", F.expr(_poisson_steps("_mean")).alias("_steps")),
        "rates",
    )
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # 53 bits of a hash make an even number from 0 to below 1 for each draw.
    copies = F.expr(
        f"""aggregate(sequence(1, _draws), 0, (n, draw) -> n + size(filter(_steps, p ->
            p <= shiftrightunsigned(xxhash64({int(seed)}, draw, _row), 11) / 9007199254740992D)))"""
    )
    rows = df.withColumn("_row", F.xxhash64(F.col(id_col).cast("string"), text_col))
    rows = rows.join(rates, F.col(source_col).eqNullSafe(F.col("_source")))
    rows = rows.withColumn("_copies", copies).where("_copies > 0")
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    rows = rows.withColumn("_place", F.xxhash64(F.lit(int(seed) + 1), "_row", "_copy"))
    return rows.repartition("_place").sortWithinPartitions("_place").select(*df.columns)
