"""Starting a stream with settings that keep the fixed cost of each batch low."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Parts of a stream's state and shuffles at most.  Every batch writes files for each part, however
#: few rows it has.  A checkpoint keeps the number that it was first started with.
MAX_PARTS = 24

#: Keeps state on local disk with a bounded cache, not in the heap of the executors.
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    available_now: bool = True,
    processing_time: str | None = None,
    max_parts: int = MAX_PARTS,
    state_on_disk: bool = False,
) -> StreamingQuery:
    """Start ``writer`` with at most ``max_parts`` shuffle partitions and no batches without rows.

    A batch without rows would only release old state, and save all parts again for it; the next
    batch with rows releases it as well.  The session's own settings stay as they are.  With ``state_on_disk`` a new
    checkpoint keeps its state on disk, for state with a row per line; an older one stays as it was started.
    """
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max_parts)
    settings = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if state_on_disk:
        settings["spark.sql.streaming.stateStore.providerClass"] = DISK_STATE
    before = {name: spark.conf.get(name) for name in settings}
    # A stream copies the session's settings when it starts.
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
