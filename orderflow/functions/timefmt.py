"""Time helpers: exact integer differences, ISO text and backoff arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def utc_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal; naive values and text are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def to_utc(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def int_div(numerator: Column, denominator: int) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", numerator, F.lit(denominator))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return int_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    return int_div(F.unix_micros(end) - F.unix_micros(start), 3600 * MICROS_PER_SECOND)


def iso_utc(ts: Column) -> Column:
    """``datetime.isoformat()`` of a UTC timestamp: six fractional digits and ``+00:00``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def add_seconds(ts: Column, seconds: Column) -> Column:
    """``ts`` plus a fractional number of seconds, at microsecond precision."""
    return F.timestamp_micros(F.unix_micros(ts) + F.round(seconds * MICROS_PER_SECOND).cast("bigint"))


def parse_lookback(since: str) -> dt.timedelta:
    """A look-back such as ``24h`` or ``7d``; anything else is rejected."""
    unit, value = since[-1:], since[:-1]
    if unit not in ("h", "d") or not value.isascii() or not value.lstrip("-").isdigit():
        raise ValueError(f"invalid look-back {since!r}: use '<int>h' or '<int>d'")
    amount = int(value)
    return dt.timedelta(hours=amount) if unit == "h" else dt.timedelta(days=amount)
