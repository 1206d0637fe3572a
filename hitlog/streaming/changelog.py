"""An idempotent changelog sink for streaming results.

Every micro-batch writes its rows to ``<sink>/changes/batch_id=<n>`` with overwrite, so
a batch replayed after a failure replaces its own output instead of adding to
it.  Reading merges the batches.  Every so many batches, what they come to is written to a
snapshot, and readers then skip the batches before it.  A snapshot counts once it is recorded
in ``<sink>/snapshot_log``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.sources.tables import path_exists

#: Brings rows of any number of batches together.  Rows that are merged already may be merged
#: again with others, in any order.
Merge = Callable[[DataFrame], DataFrame]


def batch_writer(sink: str, merge: Merge, snapshot_every: int = 50) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch, merged, as its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        merge(batch).write.mode("overwrite").parquet(f"{sink}/changes/batch_id={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            spark, name = batch.sparkSession, uuid.uuid4().hex
            read_current(spark, sink, merge).write.parquet(f"{sink}/snapshots/{name}")
            done = spark.createDataFrame([(batch_id, name)], "batch_id long, name string")
            done.coalesce(1).write.mode("append").json(f"{sink}/snapshot_log")

    return write


def read_current(spark: SparkSession, sink: str, merge: Merge) -> DataFrame:
    """What all batches come to, from the latest snapshot and the batches after it."""
    changes = spark.read.parquet(f"{sink}/changes").withColumn("batch_id", F.col("batch_id").cast("long"))
    snapshot = None
    if path_exists(spark, f"{sink}/snapshot_log"):
        log = spark.read.schema("batch_id long, name string").json(f"{sink}/snapshot_log")
        last = log.orderBy(F.desc("batch_id")).first()
        if last:
            snapshot = spark.read.parquet(f"{sink}/snapshots/{last['name']}")
            changes = changes.where(F.col("batch_id") > last["batch_id"])
    changes = changes.drop("batch_id")
    return merge(changes.unionByName(snapshot) if snapshot else changes)
