"""Epoch-second time helpers.

All event and ingest times are epoch seconds in UTC.  Days are UTC days;
nothing here depends on the session time zone.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlog.functions.arith import floor_div

DAY = 86400



def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def previous_day_bounds(as_of: int) -> tuple[int, int]:
    """(start, end) epoch seconds of the UTC day before ``as_of``.

    ``end`` is the UTC midnight at or before ``as_of``; a time exactly at
    midnight reports the day that just ended.
    """
    end = as_of - as_of % DAY
    return end - DAY, end


def day_end_of(t: Column | str) -> Column:
    """The UTC midnight at or before epoch seconds ``t``."""
    c = _col(t)
    return c - F.pmod(c, F.lit(DAY))


def day_bounds(t: Column | str) -> tuple[Column, Column]:
    """Column form of ``previous_day_bounds``: (day_start, day_end)."""
    end = day_end_of(t)
    return end - F.lit(DAY), end


def in_window(t: Column | str, start, end, closed: str = "neither") -> Column:
    """``start < t < end``, or ``start <= t < end`` with ``closed='left'``.

    Both bounds are open by default, so a time exactly at midnight belongs
    to no day.
    """
    c = _col(t)
    lo = F.lit(start) if not isinstance(start, Column) else start
    hi = F.lit(end) if not isinstance(end, Column) else end
    if closed == "neither":
        return (c > lo) & (c < hi)
    if closed == "left":
        return (c >= lo) & (c < hi)
    raise ValueError(f"closed must be 'neither' or 'left', not {closed!r}")


def utc_day(t: Column | str) -> Column:
    """The UTC date containing epoch seconds ``t`` (midnight starts a day)."""
    return F.date_from_unix_date(floor_div(_col(t), DAY).cast("int"))


def day_start_seconds(t: Column | str) -> Column:
    """Epoch seconds of the UTC midnight starting the day of ``t``."""
    return day_end_of(t)


def epoch_to_iso(t: Column | str, tz: str = "UTC") -> Column:
    """Epoch seconds as ``YYYY-MM-DDTHH:MM:SS`` wall-clock time in ``tz``.

    The instant is converted with the zone rules of ``tz`` (daylight saving
    included) and is independent of the session time zone.  A value of 0,
    which marks an absent time, is written ``'0'``; NULL stays NULL.
    """
    c = _col(t)
    utc_wall = F.timestamp_add("SECOND", c, _epoch_ntz())
    local = utc_wall if tz.upper() == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    text = F.translate(local.cast("string"), " ", "T")
    return F.when(c == 0, F.lit("0")).otherwise(text)


def lookback_block(head: Column | str, hours: Column | str, block_seconds: float | str = 6.5) -> Column:
    """``max(0, head - floor(hours * 3600 / block_seconds))`` in exact arithmetic.

    The division is done in decimals, so 24 hours at 6.5 s give exactly
    13,292 blocks.
    """
    seconds = (_col(hours).cast("decimal(20,0)") * F.lit(3600)).cast("decimal(24,0)")
    per_block = F.lit(Decimal(str(block_seconds))).cast("decimal(20,6)")
    blocks = F.floor(seconds / per_block).cast("bigint")
    return F.greatest(F.lit(0).cast("bigint"), _col(head) - blocks)
