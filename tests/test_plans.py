"""Plan checks over every query a job runs, read from Spark's event log.

Two rules hold for the jobs over request rows: no row-at-a-time or Arrow
Python UDF runs, and whatever Spark gathers into one partition (global
aggregates, unpartitioned windows, top-k) is an aggregated table, never the
request rows themselves.
"""

import glob
import json
import os
import re

import pytest

from hitlog.plans import table_jobs

JOBS = [
    "parse_access_log",
    "rejected_lines",
    "dedupe_log_lines",
    "request_delta_ms",
    "sessionize",
    "sessionize_per_client",
    "session_delta_ms",
    "sort_by_client_time",
    "requests_per_session",
    "top_sessions",
    "session_summary",
    "sessions_by_gap_setting",
    "session_entry_exit_paths",
    "attribution_by_entry_referer",
    "client_agent_changes",
    "client_activity",
    "add_country_code",
    "hourly_traffic",
    "error_rate_by_hour",
    "top_clients",
    "sample_by_bytes",
    "status_by_source_hour",
    "referer_sources",
    "session_bounce_rate",
    "bounce_rate_by_country",
    "suspicious_path_probes",
    "client_request_rate_peaks",
    "bytes_quantiles_by_path_class",
    "sessions_per_country",
    "country_traffic",
    "verdict_at_request",
    "clients_over_rate_limit",
    "sessions_in_error_bursts",
    "traffic_subtotals",
    "top_paths_per_country",
    "unusual_traffic_hours",
]

PASS_THROUGH = {
    "Project", "Filter", "Sort", "Window", "ColumnarToRow", "InputAdapter", "AQEShuffleRead",
    "ShuffleQueryStage", "WholeStageCodegen",
}
AGGREGATES = {"HashAggregate", "ObjectHashAggregate", "SortAggregate"}
PYTHON_UDFS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
NODE = re.compile(r"^(?P<indent>[ :|+-]*)(?:\* )?(?P<name>[A-Za-z]+) \((?P<id>\d+)\)")


def _event_log(spark):
    folder = spark.conf.get("spark.eventLog.dir").replace("file:", "")
    files = glob.glob(os.path.join(folder, f"{spark.sparkContext.applicationId}*"))
    assert len(files) == 1
    return files[0]


def _plans(path, skip_lines):
    out = []
    with open(path, encoding="utf-8") as fh:
        lines = fh.readlines()
    for line in lines[skip_lines:]:
        event = json.loads(line)
        if event["Event"].endswith("SQLExecutionStart"):
            out.append(event["physicalPlanDescription"])
    return out, len(lines)


def _tree_and_details(plan):
    head, _, body = plan.partition("\n\n\n")
    nodes = []
    for line in head.splitlines()[1:]:
        m = NODE.match(line)
        if m:
            nodes.append((len(m.group("indent")), m.group("name"), m.group("id")))
    details = {}
    for block in body.split("\n\n"):
        first, _, rest = block.strip().partition("\n")
        m = re.match(r"\((\d+)\) ", first)
        if m:
            details[m.group(1)] = rest
    return nodes, details


def _first_child(nodes, i):
    depth = nodes[i][0]
    if i + 1 < len(nodes) and nodes[i + 1][0] > depth:
        return i + 1
    return None


def _single_partition_inputs(plan):
    """Name and keys of the first row-changing operator below each gather into one partition."""
    nodes, details = _tree_and_details(plan)
    found = []
    for i, (_, name, node_id) in enumerate(nodes):
        gathers = name == "Exchange" and "SinglePartition" in details.get(node_id, "")
        if not gathers:
            continue
        j = _first_child(nodes, i)
        while j is not None and nodes[j][1] in PASS_THROUGH:
            j = _first_child(nodes, j)
        if j is None:
            found.append(("?", ""))
            continue
        found.append((nodes[j][1], details.get(nodes[j][2], "")))
    return found


@pytest.mark.parametrize("name", JOBS)
def test_job_plans(spark, tables_dir, name):
    path = _event_log(spark)
    _, before = _plans(path, 0)
    getattr(table_jobs, name)(spark, f"{tables_dir}/odd").write.format("noop").mode("overwrite").save()
    plans, _ = _plans(path, before)
    assert plans
    for plan in plans:
        for udf in PYTHON_UDFS:
            assert udf not in plan, f"{name} runs a Python UDF"
        for op, info in _single_partition_inputs(plan):
            assert op in AGGREGATES or op == "TakeOrderedAndProject", f"{name} gathers {op} rows in one task"
            keys = re.search(r"Keys \[\d+\]: \[(.*)\]", info)
            if keys:
                assert "seq#" not in keys.group(1), f"{name} gathers per-request rows in one task"


def test_checks_catch_rows_in_one_task_and_python_udfs(spark, tables_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    path = _event_log(spark)
    _, before = _plans(path, 0)
    rows = spark.read.parquet(f"{tables_dir}/odd/request_log.parquet")
    numbered = rows.withColumn("n", F.row_number().over(Window.orderBy("seq")))
    numbered.withColumn("u", F.udf(lambda s: s, "string")("client")).write.format("noop").mode(
        "overwrite"
    ).save()
    plans, _ = _plans(path, before)
    inputs = [op for plan in plans for op, _ in _single_partition_inputs(plan)]
    assert inputs and not all(op in AGGREGATES for op in inputs)
    assert any("BatchEvalPython" in plan for plan in plans)
