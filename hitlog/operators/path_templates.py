"""Learning which paths are one page with changing parts, such as /item/123 and /item/77.

Paths form a tree of segments.  Where a node has too many different next segments, the segment
is a parameter, and what lies below them all is one node.  The tree is read from the root, one
level at a time, and each level is a grouped count over the distinct paths.  Paths that share
their node with few others can hold no further parameter and are set aside, so deep paths cost
no levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.sources.tables import stored

PARAMETER = "*"


def path_of(request: Column) -> Column:
    """The request text before its first question mark."""
    return F.substring_index(request, "?", 1)


def _start(paths: DataFrame) -> DataFrame:
    """Paths with their segments and the template of those read so far, none at first."""
    return paths.withColumn("_segments", F.split("path", "/", -1)).withColumn("_node", F.lit(""))


def _segment(depth: int) -> Column:
    """The segment at ``depth``, null where the path ends before."""
    return F.get("_segments", F.lit(depth))


def _step(rows: DataFrame, nodes: DataFrame, depth: int) -> DataFrame:
    """Extend each path's template by one segment: a parameter below ``nodes``, else its own."""
    marked = rows.join(nodes.select("_node", F.lit(True).alias("_parameter")), "_node", "left")
    segment = F.when(F.col("_parameter"), F.lit(PARAMETER)).otherwise(_segment(depth))
    longer = F.when(_segment(depth).isNotNull(), F.concat("_node", F.lit("/"), segment))
    return marked.withColumn("_node", F.coalesce(longer, "_node")).drop("_parameter")


def learn_templates(paths: DataFrame, most_values: int = 50) -> DataFrame:
    """``(depth, node)`` of each place where paths have more than ``most_values`` next segments.

    ``paths`` has the column ``path``; repeats don't matter.  ``node`` is the template of the
    segments before the parameter, each led by a slash.
    """
    rows = _start(paths.select("path").distinct())
    spark, found = paths.sparkSession, []
    depth = 0
    while True:
        # Only a node with many paths can have many next segments.
        values = rows.groupBy("_node", _segment(depth).alias("_value")).agg(F.count(F.lit(1)).alias("n"))
        nodes = values.groupBy("_node").agg(F.count("_value").alias("values"), F.sum("n").alias("paths"))
        nodes = stored(nodes.where(F.col("paths") > most_values), "path-nodes")
        if nodes.isEmpty():
            break
        parameters = nodes.where(F.col("values") > most_values)
        found.append(parameters.select(F.lit(depth).alias("depth"), F.col("_node").alias("node")))
        rows = rows.join(nodes.select("_node"), "_node", "left_semi").where(_segment(depth).isNotNull())
        rows = stored(_step(rows, parameters, depth), "open-paths")
        depth += 1
    out = spark.createDataFrame([], "depth int, node string")
    for part in found:
        out = out.unionByName(part)
    return out


def save_templates(templates: DataFrame, location: str) -> None:
    """Write learned templates, so that later requests can be assigned to them."""
    templates.write.parquet(location)


def load_templates(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema("depth int, node string").parquet(location)


def assign_templates(df: DataFrame, templates: DataFrame) -> DataFrame:
    """``df`` with ``template`` for its column ``path``; null for a null path.

    One join per depth at which any template has a parameter.
    """
    rows = _start(df)
    read = 0
    for (depth,) in templates.select("depth").distinct().orderBy("depth").collect():
        rows = _through(rows, read, depth)
        rows = _step(rows, templates.where(F.col("depth") == depth).select(F.col("node").alias("_node")), depth)
        read = depth + 1
    rows = _through(rows, read, None)
    # Each segment is led by a slash, so the first one is not part of the template.
    return rows.withColumn("template", F.when(F.col("path").isNotNull(), F.expr("substring(_node, 2)"))).drop("_segments", "_node")


def _through(rows: DataFrame, first: int, last: int | None) -> DataFrame:
    """Extend templates by the segments from ``first`` up to ``last``, as they are."""
    size = F.size("_segments")
    count = F.greatest((F.least(F.lit(last), size) if last is not None else size) - first, F.lit(0))
    own = F.transform(F.slice("_segments", F.lit(first + 1), count), lambda s: F.concat(F.lit("/"), s))
    return rows.withColumn("_node", F.concat("_node", F.array_join(own, "")))


def requests_per_template(requests: DataFrame, templates: DataFrame) -> DataFrame:
    """Distinct paths and requests per template; requests that found no page (404) share a null one.

    ``requests`` has ``request`` and ``status``, one row per request.
    """
    found = F.col("status") != "404"
    paths = requests.groupBy(path_of(F.col("request")).alias("path"), F.coalesce(found, F.lit(True)).alias("found")).agg(
        F.count(F.lit(1)).alias("n")
    )
    template = F.when(F.col("found"), F.col("template")).alias("template")
    return assign_templates(paths, templates).groupBy(template).agg(
        F.count(F.lit(1)).cast("bigint").alias("paths"), F.sum("n").cast("bigint").alias("requests")
    )
