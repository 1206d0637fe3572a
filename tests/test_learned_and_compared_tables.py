"""Path templates, stored client summaries and table versions against plain Python over made-up rows."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from hitlog.operators.path_templates import assign_templates, learn_templates, load_templates, requests_per_template, save_templates
from hitlog.operators.reach import add_log, client_reach
from hitlog.operators.reports import top_paths_per_country
from hitlog.operators.versions import changed_ranges, compare_versions
from hitlog.sources.tables import fresh_path


def _templates(paths, limit):
    """The template of each path, one level after the other."""
    known = {p: ((), tuple(p.split("/"))) for p in paths}
    for depth in range(max(len(s) for _, s in known.values())):
        values = defaultdict(set)
        for node, segments in known.values():
            if len(segments) > depth:
                values[node].add(segments[depth])
        for p, (node, segments) in known.items():
            if len(segments) > depth:
                known[p] = (node + ("*" if len(values[node]) > limit else segments[depth],), segments)
    return {p: "/".join(node) for p, (node, _) in known.items()}


def test_templates_match_plain_rule(spark):
    rng = random.Random(4)
    paths = {"", "/", "//", "*", "/item", "/item/", "/a" * 400}
    for _ in range(900):
        part = rng.choice(["item", "user", "static", "x"])
        id_ = rng.randint(0, 300 if part != "static" else 3)
        paths.add(f"/{part}/{id_}" + rng.choice(["", "/edit", "/view", f"/{rng.randint(0, 9)}", f"/v/{rng.randint(0, 99)}/é"]))
    df = spark.createDataFrame([(p,) for p in [*paths, *paths]], "path string")
    learned = learn_templates(df, most_values=8)
    saved = fresh_path(spark, "templates")
    save_templates(learned, saved)
    expected = _templates(paths, 8)
    got = {r.path: r.template for r in assign_templates(df, load_templates(spark, saved)).collect()}
    assert got == expected and len(set(expected.values())) < len(paths) / 4

    new = spark.createDataFrame([("/item/never-seen/edit",), ("/elsewhere/1",), (None,)], "path string")
    assert {r.template for r in assign_templates(new, learned).collect()} == {"/item/*/*", "/elsewhere/1", None}


def test_missing_pages_shape_no_template(spark):
    rows = [(f"/probe/{i}?q", "404") for i in range(100)] + [("/a?x=/1", "200"), ("/a", "200"), ("/a", "404"), ("", "500")]
    df = spark.createDataFrame(rows, "request string, status string")
    learned = learn_templates(df.where("status != '404'").select(F.substring_index("request", "?", 1).alias("path")))
    got = {r.template: (r.paths, r.requests) for r in requests_per_template(df, learned).collect()}
    assert got == {None: (101, 101), "/a": (1, 2), "": (1, 1)}


def test_client_reach_from_stored_days(spark):
    """60,000 clients, so that summaries are estimates; the second log comes twice."""
    start, days = datetime(2026, 3, 1, 12, tzinfo=timezone.utc), [0, 1, 4]
    clients = {0: range(0, 40_000), 1: range(30_000, 50_000), 4: range(45_000, 60_000)}
    store = fresh_path(spark, "reach")
    frame = lambda d: spark.range(clients[d].start, clients[d].stop).select(
        F.concat(F.lit("c"), "id").alias("client"), F.lit(start + timedelta(days=d)).alias("datetime")
    )
    add_log(frame(0).unionAll(frame(1)), store, "first")
    for _ in range(2):
        add_log(frame(4).unionAll(frame(1).limit(100)), store, "second")
    got = {(r.first_day, r.last_day): r for r in client_reach(spark, store).collect()}
    day = lambda d: date(2026, 3, 1) + timedelta(days=d)
    assert len(got) == 6
    for i, a in enumerate(days):
        before = set().union(*[clients[d] for d in days[:i]])
        for j in range(i, len(days)):
            span = set().union(*[clients[d] for d in days[i : j + 1]])
            row = got[day(a), day(days[j])]
            assert abs(row.clients_estimate - len(span)) <= 0.05 * len(span)
            assert abs(row.returning_estimate - len(span & before)) <= 0.05 * len(span | before)
    assert got[day(0), day(4)].returning_estimate == 0


def test_versions_match_plain_comparison(spark):
    rng = random.Random(5)
    row = lambda seq: (seq, rng.choice(["a", "b", None]), rng.choice([1, None]))
    old = [row(rng.randint(-50, 400)) for _ in range(500)]
    new = [r for r in old if rng.random() > 0.1] + [row(rng.randint(-50, 450)) for _ in range(40)]
    old, new = old + [(7000 + i, "same", i) for i in range(99)], [(7000 + i, "same", i) for i in range(99)] + new
    rng.shuffle(new)
    schema = "seq long, name string, size long"
    a, b = spark.createDataFrame(old, schema).repartition(3), spark.createDataFrame(new, schema)

    expected = []
    for seq in {r[0] for r in old + new}:
        x, y = (sorted((r for r in rows if r[0] == seq), key=repr) for rows in (old, new))
        if x != y:
            columns = [n for i, n in ((1, "name"), (2, "size")) if {r[i] for r in x} != {r[i] for r in y}]
            change = "added" if not x else "removed" if not y else "changed"
            expected.append((seq, change, len(x), len(y), columns if change == "changed" else None))
    tell = lambda df: sorted((r.seq, r.change, r.old_copies, r.new_copies, r.changed_columns) for r in df.collect())
    assert tell(compare_versions(a, b, width=64)) == sorted(expected)
    assert compare_versions(a, a.repartition(5)).count() == 0
    # Equal parts of the table aren't compared row by row.
    assert {r.range for r in changed_ranges(a, b, "seq", 64).collect()} == {seq // 64 for seq, *_ in expected}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert tell(compare_versions(b, a)) == sorted((s, swapped[c], n, o, k) for s, c, o, n, k in expected)


def test_top_paths_are_ranked_in_two_steps(spark):
    counts = spark.createDataFrame([("ES", "/b", 2), ("ES", "/a", 1), ("ES", "/a", 1), ("ES", "/c", 1), (None, "", 5)], "country_code string, path string, n long")
    top = top_paths_per_country(counts, 2)
    assert {(r.country_code, r["rank"], r.path, r.requests) for r in top.collect()} == {("ES", 1, "/a", 2), ("ES", 2, "/b", 2), (None, 1, "", 5)}
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
