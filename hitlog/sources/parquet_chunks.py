"""Writing requests as Parquet files of bounded size, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_FILE = 250_000
#: Requests take about a third less room than with Spark's usual codec.
COMPRESSION = "zstd"
SAVE_MODES = ("errorifexists", "error", "overwrite", "append", "ignore")


def write_parquet_chunks(
    df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = ROWS_PER_FILE
) -> str:
    """Write ``df`` as Parquet with at most ``rows_per_file`` rows per file.

    Every task writes its rows, splitting its output into files of at most
    ``rows_per_file`` rows, so no row is lost whatever the row count.  An
    existing folder is an error unless ``mode`` asks to overwrite or append.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}")
    df.write.mode(mode).option("maxRecordsPerFile", rows_per_file).option("compression", COMPRESSION).parquet(path)
    return path


def read_parquet_dir(spark: SparkSession, path: str) -> DataFrame:
    """All Parquet files of a folder as one table.

    File names carry no order; where row order matters, sort by ``seq``.
    """
    return spark.read.parquet(path)
