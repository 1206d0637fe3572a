"""From raw log lines to the busiest sessions, in one call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.operators.parse import REQUEST_COLUMNS, distinct_rows, parse_access_log, without_copies
from hitlog.operators.reports import top_sessions
from hitlog.operators.sessions import DEFAULT_GAP_MINUTES, sessionize
from hitlog.functions.grammar import parse_log_timestamp
from hitlog.sources.tables import stored


def timed_requests(lines: DataFrame, *columns: str) -> DataFrame:
    """Parsed requests of distinct-``seq`` lines whose time is valid.

    ``datetime`` becomes the UTC instant; ``columns`` name the parsed fields to
    keep besides ``seq``, ``client`` and ``datetime`` (all by default).
    """
    keep = ["seq", "client", "datetime"] + [c for c in columns if c not in ("seq", "client", "datetime")]
    if not columns:
        keep = list(REQUEST_COLUMNS)

    def timed(rows: DataFrame) -> DataFrame:
        # A generator, so that the filter doesn't read the time's text once more.
        time = F.inline(F.array(F.struct(parse_log_timestamp(F.col("datetime")).alias("_time"))))
        timed = parse_access_log(rows).select(*keep).select("*", time).where(F.col("_time").isNotNull())
        return timed.withColumn("datetime", F.col("_time")).drop("_time")

    if not columns:
        return without_copies(lines, "seq", "line", then=timed)
    # Copies are removed after parsing, so only the columns kept are shuffled.
    return distinct_rows(timed(lines.select("seq", "line")), *keep)


def top_sessions_from_lines(
    lines: DataFrame, gap_minutes: float = DEFAULT_GAP_MINUTES, k: int = 50
) -> DataFrame:
    """The ``k`` sessions with most requests, ranked, from raw ``(seq, line)`` rows.

    Parse (one row per ``seq``), drop invalid times, sessionize with global numbering,
    count per session and rank.  The first request in line order doesn't count: it has
    no gap to an earlier one, which makes it incomplete.  Only ``seq``, ``client`` and the
    time travel through the shuffles.  The parsed rows are stored once because several
    steps read them.
    """
    rows = stored(timed_requests(lines, "seq", "client", "datetime"), "timed")
    first = rows.agg(F.min("seq")).first()[0]
    return top_sessions(sessionize(rows, gap_minutes).where(F.col("seq") != F.lit(first)), k)
