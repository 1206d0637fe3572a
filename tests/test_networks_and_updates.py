"""Countries by network, session updates, line recovery, held-out scores and session groups."""

import datetime as dt
import ipaddress

import pytest
from pyspark.sql import functions as F

from hitlog.operators.models import SessionGroups, bot_metrics, cross_validate_clients
from hitlog.operators.models import CLIENT_FEATURES
from hitlog.operators.networks import country_by_network
from hitlog.operators.parse import classify_lines, recover_common_format
from hitlog.operators.profiling import table_profile
from hitlog.operators.sessions import sessionize
from hitlog.plans import table_jobs
from hitlog.plans.session_store import read_sessions, update_sessions
from hitlog.sources.tables import fresh_path

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def test_longest_network_wins(spark):
    networks = [
        ("0.0.0.0/0", "AA"),
        ("192.0.2.0/24", "BB"),
        ("192.0.2.4/30", "CC"),
        ("192.0.2.9/32", "DD"),
        ("2001:db8::/32", "EE"),
        ("2001:db8:0:1::/64", "FF"),
    ]
    clients = [
        *("192.0.2.5", "192.0.2.8", "192.0.2.9", "198.51.100.1", "2001:DB8::1", "2001:0db8:0000:0001::7"),
        *("::ffff:192.0.2.5", "192.0.2.05", "192.0.2.5 ", "fe80::1%eth0", "host.example", "", None),
    ]
    got = country_by_network(
        spark.createDataFrame([(c,) for c in clients * 2], "client string"),
        spark.createDataFrame(networks, "network string, country_code string"),
    ).collect()

    def brute(text):
        try:
            ip = ipaddress.ip_address(text)
        except ValueError:
            return ("Unknown", None)
        if "%" in text:
            return ("Unknown", None)
        nets = [(ipaddress.ip_network(n), c) for n, c in networks]
        hits = [(n.prefixlen, c) for n, c in nets if n.version == ip.version and ip in n]
        return max(hits)[::-1] if hits else ("Unknown", None)

    assert {r.client: (r.country_code, r.prefix_length) for r in got} == {c: brute(c) for c in clients}
    assert len(got) == len(clients)


def test_no_networks(spark):
    got = country_by_network(
        spark.createDataFrame([("192.0.2.1",)], "client string"), spark.createDataFrame([], "network string, country_code string")
    )
    assert [tuple(r) for r in got.collect()] == [("192.0.2.1", "Unknown", None)]


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 0, 1, 2)])
def test_session_updates_in_any_order_and_twice(spark, order):
    minutes = [0, 20, 41, 55, 70, 95, 116, 117, 200, 10, 150, 30]
    rows = [(i, "ab"[i % 5 == 0], T0 + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    # Repeated rows, also in different pieces.
    pieces = [rows[0::3] + rows[:1], rows[1::3] + rows[:2], rows[2::3]]
    schema = "seq long, client string, datetime timestamp"
    store = fresh_path(spark, "sessions-test")
    for k in order:
        update_sessions(spark, store, spark.createDataFrame(pieces[k], schema))
    whole = sessionize(spark.createDataFrame(rows, schema), 20, "per_client").groupBy("client", "session_id")
    want = whole.agg(F.min("datetime"), F.max("datetime"), F.count("*")).drop("session_id")
    assert sorted(map(tuple, read_sessions(spark, store).collect())) == sorted(map(tuple, want.collect()))


def test_common_format_lines_are_recovered(spark):
    start = '192.0.2.1 - - [02/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 '
    # Made-up lines: whole, with a dash, too large, cut, with a trailing blank or line break, and combined format.
    lines = [start + end for end in ("12", "-", "9" * 25, "", "12 ", "12\n", '12 "-" "agent"')]
    df = classify_lines(spark.createDataFrame(list(enumerate(lines)), "seq long, line string"))
    got = {r.seq: (r.reason, r.client, r.size_in_bytes, r.user_agent) for r in recover_common_format(df).collect()}
    no = lambda reason: (reason, None, None, None)
    assert got == {
        0: (None, "192.0.2.1", 12, None),
        1: (None, "192.0.2.1", 0, None),
        2: no("bad_size"),
        **{k: no("no_match") for k in (3, 4, 5)},
        6: (None, "192.0.2.1", 12, "agent"),
    }


def _clients(spark, labels):
    rows = [(f"client-{i}", float(y), *[y + (i * k % 7) / 10 for k in range(len(CLIENT_FEATURES))]) for i, y in enumerate(labels)]
    return spark.createDataFrame(rows, "client string, label double, " + ", ".join(f"{c} double" for c in CLIENT_FEATURES))


def test_own_label_does_not_change_own_fold(spark):
    labels = [i % 3 == 0 for i in range(60)]
    first = {r.client: r for r in cross_validate_clients(_clients(spark, labels), params={"numTrees": 5}).collect()}
    assert len(first) == 60 and {r.fold for r in first.values()} <= set(range(5))
    changed = _clients(spark, labels).withColumn("label", F.when(F.col("client") == "client-4", 1 - F.col("label")).otherwise(F.col("label")))
    second = {r.client: r for r in cross_validate_clients(changed, params={"numTrees": 5}).collect()}
    own = first["client-4"].fold
    assert all(r.bot_probability == second[c].bot_probability for c, r in first.items() if r.fold == own)
    metrics = bot_metrics(spark.createDataFrame(list(first.values()))).first()
    assert metrics.clients == 60 and metrics.accuracy > 0.9 and metrics.recall > 0.9


@pytest.mark.parametrize("labels, answer", [([1], 0.5), ([1] * 9, 1.0), ([0] * 9, 0.0)])
def test_folds_with_one_label_or_none(spark, labels, answer):
    got = cross_validate_clients(_clients(spark, labels)).collect()
    assert [r.bot_probability for r in got] == [answer] * len(labels)


def test_session_groups(spark):
    rows = [(f"s{i}", 1 + i % 4 * 100, i % 4 * 10**6, None if i % 4 == 0 else i % 4 * 1000, 1) for i in range(40)]
    sessions = spark.createDataFrame(rows, "session_global_id string, num_requests long, duration_ms long, total_bytes long, distinct_requests long")
    model = SessionGroups.fit(sessions, 8)
    groups = {r.session_global_id: r.group_id for r in model.assign(sessions).collect()}
    assert len(groups) == 40
    assert len({(i % 4, groups[f"s{i}"]) for i in range(40)}) == 4
    again = SessionGroups.load(spark, model.save(spark, fresh_path(spark, "groups-test")))
    assert {r.session_global_id: r.group_id for r in again.assign(sessions).collect()} == groups
    assert SessionGroups.fit(sessions.limit(0), 8).assign(sessions.limit(0)).collect() == []


def test_session_groups_are_close(spark, tables_dir):
    """Over a whole log, sessions are nearest to their own group's mean, and groups explain most of the spread."""
    import numpy as np

    folder = f"{tables_dir}/sf0.01"
    found = table_jobs.group_sessions_by_behaviour(spark, folder).toPandas().set_index("session_global_id")["group_id"]
    figures = table_jobs.session_summary(spark, folder).toPandas().set_index("session_global_id")
    x = np.log1p(figures[list(SessionGroups.FIGURES)].fillna(0).astype(float))
    x = ((x - x.min()) / (x.max() - x.min())).to_numpy()
    group = found.loc[figures.index].to_numpy()
    means = np.stack([x[group == g].mean(axis=0) for g in sorted(set(group))])
    far = ((x[:, None] - means) ** 2).sum(axis=2)
    own = far[np.arange(len(x)), np.searchsorted(sorted(set(group)), group)]
    assert own.sum() <= ((x - x.mean(axis=0)) ** 2).sum() / 2
    assert (far.min(axis=1) < own - 1e-12).mean() <= 0.05


def test_table_profile(spark):
    df = spark.createDataFrame([(1, 1.0, "a"), (2, 3.0, None)], "seq long, x double, t string")
    got = [tuple(r) for r in table_profile(df, skip=("seq",)).orderBy("position").collect()]
    assert got[0][:7] == (1, "x", "double", 2, 0, 0.0, 2.0) and got[0][8:] == (1.0, 1.5, 2.0, 2.5, 3.0)
    assert got[1] == (2, "t", "string", 1, 1, 50.0, *[None] * 7)
