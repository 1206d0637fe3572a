"""Reading plain-text log files line by line, in file order.

Text files carry no row index.  Lines are numbered without sorting a file in
one task: each file split is read by one task in line order, so a line's index
inside its split is its offset from the split's smallest
``monotonically_increasing_id``; a table with one row per split gives each
split's first line number, and is sent to every task, so the lines are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bits of ``seq`` that hold the line number; higher bits hold the file's rank.
LINE_BITS = 39


def scan_log_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``(source, file, line_no, line)`` for every line of the given files, globs or folders.

    Only a line feed ends a line.  ``source`` is the file's base name without extensions, ``line_no`` the
    1-based line number within the file; empty lines are kept as ''.  The
    result does not depend on how files are split into tasks.  Compressed
    files are read whole, as Hadoop codecs allow.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths, lineSep="\n").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = raw.groupBy("file", "_split").agg(
        F.min("_mid").alias("_first_mid"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file",
        "_split",
        "_first_mid",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"),
    )
    numbered = raw.join(F.broadcast(splits), ["file", "_split"]).select(
        F.regexp_extract(F.col("file"), r"([^/]+?)(\.[^/]*)?$", 1).alias("source"),
        "file",
        (F.col("_before") + F.col("_mid") - F.col("_first_mid") + 1).cast("bigint").alias("line_no"),
        "line",
    )
    return numbered


def with_file_seq(lines: DataFrame) -> DataFrame:
    """Add ``seq``: files in path order, then line order, as one increasing number.

    ``seq = file rank << 39 | line_no``; the file ranks come from the small
    table of distinct file paths.
    """
    files = lines.select("file").distinct()
    ranked = files.select("file", F.row_number().over(Window.orderBy("file")).alias("_rank"))
    return lines.join(F.broadcast(ranked), "file").withColumn(
        "seq", (F.shiftleft(F.col("_rank").cast("bigint"), LINE_BITS) + F.col("line_no")).cast("bigint")
    ).drop("_rank")
