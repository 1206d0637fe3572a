"""UTC hours and days of instants, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_floor(ts: Column, seconds: int) -> Column:
    """The instant rounded down to a whole number of ``seconds`` since the epoch."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def utc_day(ts: Column) -> Column:
    """The UTC date of an instant."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(86_400_000_000))) / F.lit(86_400_000_000)
    return F.date_from_unix_date(days.cast("int"))
