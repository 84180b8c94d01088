"""Tumbling batch boundaries and their labels.

Batches are fixed windows of event time counted from 1970-01-01 00:00:00 UTC,
so the expressions do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of one dashboard batch in seconds.
BATCH_SECONDS = 60


def batch_start(ts: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """The start of the batch holding `ts`; a time on a boundary starts a batch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def batch_end(ts: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """The end of the batch holding `ts` (exclusive)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)) + F.lit(width))


def time_of_day_label(ts: Column | str) -> Column:
    """UTC time of day as HH:MM:SS, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    secs = F.pmod(F.floor(F.unix_micros(c) / F.lit(1_000_000)), F.lit(86400))
    return F.format_string("%02d:%02d:%02d",
                           (secs / 3600).cast("int"),
                           ((secs % 3600) / 60).cast("int"),
                           (secs % 60).cast("int"))


def minute_index(end: Column | str) -> Column:
    """Number of a 60-second batch: the minutes from 1970 to its end."""
    return F.floor(F.unix_seconds(end) / 60).cast("bigint")


def minute_end(index: Column) -> Column:
    """The end of the batch with this number."""
    return F.timestamp_seconds(index * 60)
