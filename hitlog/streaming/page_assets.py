"""Matching arriving page requests with the scripts, styles and images they load.

Clients are dealt to a few groups, and each group's pages and assets are kept in state for each hour
of request time.  So the number of states follows the hours that the log covers, not the number of
clients.  A page near the end of its hour is also kept with the next.  How long state lives goes by
when lines arrive, not by the times they carry, so a request dated years ahead releases nothing early.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hitlog.operators.ordering import floor_div
from hitlog.streaming.changelog import batch_writer, read_current
from hitlog.streaming.ingest import DEFAULT_LATENESS
from hitlog.streaming.starting import start_stream

ASSET_ENDINGS = (".js", ".css", ".svg", ".png", ".jpg", ".ico")
SLOT_US = 3_600_000_000
#: Groups of clients in each hour; a state is read and saved whole, which costs more than a request.
CLIENT_GROUPS = 8

_MATCHES = "asset_seq long, page_seq long, client string, page_path string, asset_path string, page_us long, delay_ms long"
_MATCH_COLUMNS = [field.split()[0] for field in _MATCHES.split(",")]
#: By page and asset: instant, line number, client and path; for assets also the page matched last, null for none.
_STATE = (
    "page_us array<long>, page_seq array<long>, page_client array<string>, page_path array<string>, "
    "asset_us array<long>, asset_seq array<long>, asset_client array<string>, asset_path array<string>, matched array<long>"
)


def _too_late(lateness: str):
    return F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {lateness}")


def _matcher(within_us: int, lateness_ms: int):
    """Add new requests to a group's state and return the assets whose latest page has changed."""

    def match(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        slot = int(key[1])
        held = state.get if state.exists else ([],) * 9
        pages = {seq: (us, client, path) for us, seq, client, path in zip(*held[:4])}
        assets = {seq: (us, client, path, page) for us, seq, client, path, page in zip(*held[4:])}
        for new in batches:
            for us, seq, client, path, is_page in zip(*(new[c].tolist() for c in ("us", "seq", "client", "path", "is_page"))):
                if is_page:
                    pages.setdefault(seq, (us, client, path))
                else:
                    assets.setdefault(seq, (us, client, path, None))

        # The latest page of the client not after each asset; of pages at one instant, the last line.
        ordered: dict[str, list[tuple[int, int]]] = {}
        for us, seq, client in sorted((us, seq, client) for seq, (us, client, _) in pages.items()):
            ordered.setdefault(client, []).append((us, seq))
        changed = []
        for seq, (us, client, path, matched) in assets.items():
            own = ordered.get(client, [])
            at = bisect_right(own, (us, math.inf)) - 1
            if at >= 0 and us - own[at][0] <= within_us and own[at][1] != matched:
                page_us, page = own[at]
                assets[seq] = (us, client, path, page)
                changed.append((seq, page, client, pages[page][2], path, page_us, (us - page_us) // 1000))

        page_rows = [(us, seq, client, path) for seq, (us, client, path) in pages.items()]
        asset_rows = [(us, seq, client, path, page) for seq, (us, client, path, page) in assets.items()]
        state.update(tuple([row[i] for row in page_rows] for i in range(4)) + tuple([row[i] for row in asset_rows] for i in range(5)))
        ends = (slot + 1) * SLOT_US // 1000 + lateness_ms
        state.setTimeoutTimestamp(max(ends, state.getCurrentWatermarkMs()) + 1)
        if changed:
            yield pd.DataFrame(changed, columns=_MATCH_COLUMNS)

    return match


def start_page_assets(
    requests: DataFrame, sink: str, checkpoint: str, within_seconds: int = 30, lateness: str = DEFAULT_LATENESS, available_now: bool = True
) -> StreamingQuery:
    """Start matching assets with the latest page that the client asked for at most ``within_seconds`` earlier.

    ``requests`` has ``seq, client, method, request, ts`` and ``received_at``.  An asset may
    arrive before its page, and a better page later; each change is passed on.  Requests that
    arrive more than ``lateness`` after their time are left out (:func:`start_late_requests`).
    State is dropped once no request that can still come needs it.
    """
    path = F.substring_index("request", "?", 1)
    is_asset = path.rlike("(" + "|".join(ASSET_ENDINGS).replace(".", "[.]") + r")\z")
    us, within_us = F.unix_micros("ts"), within_seconds * 1_000_000
    own = floor_div(us, SLOT_US)
    slots = F.when(is_asset, F.array(own)).otherwise(F.array_distinct(F.array(own, floor_div(us + within_us, SLOT_US))))
    rows = requests.where(~_too_late(lateness) & (is_asset | (F.col("method") == "GET"))).withWatermark("received_at", lateness)
    rows = rows.select("received_at", "client", "seq", us.alias("us"), path.alias("path"), (~is_asset).alias("is_page"), F.explode(slots).alias("slot"))
    rows = rows.withColumn("clients", F.pmod(F.xxhash64("client"), F.lit(CLIENT_GROUPS)))
    lateness_ms = int(pd.Timedelta(lateness).total_seconds() * 1000)
    matches = rows.groupBy("clients", "slot").applyInPandasWithState(
        _matcher(within_us, lateness_ms), _MATCHES, _STATE, "update", GroupStateTimeout.EventTimeTimeout
    )
    writer = matches.writeStream.outputMode("update").foreachBatch(batch_writer(sink, _latest_page)).option("checkpointLocation", checkpoint)
    return start_stream(requests.sparkSession, writer, available_now)


def start_late_requests(requests: DataFrame, sink: str, checkpoint: str, lateness: str = DEFAULT_LATENESS, available_now: bool = True) -> StreamingQuery:
    """Write the requests that :func:`start_page_assets` leaves out to a table of their own."""
    writer = requests.where(_too_late(lateness)).writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return start_stream(requests.sparkSession, writer, available_now)


def _latest_page(matches: DataFrame) -> DataFrame:
    """Each asset with the latest page found for it in any batch."""
    names = [c for c in matches.columns if c != "asset_seq"]
    best = F.max_by(F.struct(*names), F.struct("page_us", "page_seq")).alias("best")
    return matches.groupBy("asset_seq").agg(best).select("asset_seq", "best.*")


def read_page_assets(spark: SparkSession, sink: str) -> DataFrame:
    """One row per asset that has a page."""
    found = read_current(spark, sink, _latest_page)
    return found.select("asset_seq", "page_seq", "client", "page_path", "asset_path", "delay_ms")
