"""The nightly job: pieces in any order, repeated and stopped runs end in the same tables."""

import pytest

from hitlog.operators.geo import RecordedLookupService
from hitlog.plans.nightly import read_latest, update_from_log
from hitlog.sources.tables import fresh_path, read_table


class BrokenService:
    """A made-up lookup service that fails, so that a run stops halfway."""

    def lookup(self, ips):
        raise ConnectionError("made-up failure")


def _content(tables):
    parts = (tables.requests, tables.rejects, tables.cache, tables.sessions, tables.report)
    return [sorted(map(repr, (tuple(r[c] for c in sorted(r.asDict())) for r in part.collect()))) for part in parts]


def test_pieces_repeats_and_stops_change_nothing(spark, tables_dir):
    folder = f"{tables_dir}/odd"
    lines, history, cache, answers = (read_table(spark, folder, n) for n in ("access_lines", "request_log", "geo_cache", "geo_responses"))
    service = RecordedLookupService(answers)
    whole, pieces = fresh_path(spark, "nightly"), fresh_path(spark, "nightly")
    expected = _content(update_from_log(spark, whole, lines, service, history, cache))
    assert all(expected)

    late, early = lines.where("seq % 3 = 0"), lines.where("seq % 3 != 0")
    first = _content(update_from_log(spark, pieces, late, service, history, cache))
    with pytest.raises(ConnectionError):
        update_from_log(spark, pieces, early, BrokenService())
    assert _content(read_latest(spark, pieces)) == first
    assert _content(update_from_log(spark, pieces, early, service)) == expected
