"""Reading the stored tables and the shared work folder of a session."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


#: Folders that ``stored`` made in this process and nobody has removed yet.
_STORED: list[str] = []


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    This is what the cluster names in ``spark.checkpoint.dir``, so a lost
    executor never takes written state with it.  Where that is unset, a folder
    below the session's warehouse directory is used and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_hitlog_steps"
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/hitlog-{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps read only the columns they need, and nothing before this point
    runs again.  ``drop_stored`` removes the files.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    _STORED.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_stored(spark: SparkSession) -> int:
    """Remove the steps that ``stored`` wrote in this process; returns how many.

    Call it once the results built on them have been written.
    """
    count = 0
    while _STORED:
        path = spark._jvm.org.apache.hadoop.fs.Path(_STORED.pop())
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        count += files.delete(path, True)
    return count


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a file or a folder) exists where Spark reads it.

    Spark's file reader lists the path when the DataFrame is defined, and a
    missing path fails there with ``PATH_NOT_FOUND``; no job runs.
    """
    try:
        spark.read.format("text").load(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True
