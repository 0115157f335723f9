"""Epoch conversions. The session time zone is UTC (see ``exposure.session``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NANOS_PER_MILLI = 1_000_000


def ms_to_ts(ms: Column) -> Column:
    """Millisecond epoch to a timestamp; NULL stays NULL."""
    return F.timestamp_millis(ms)


def nanos_to_ts(nanos: Column) -> Column:
    """Nanosecond epoch to a timestamp, truncated to microseconds."""
    micros = F.floor(nanos.cast("decimal(20,0)") / F.lit(1000)).cast("long")
    return F.timestamp_micros(micros)


def to_nanos(moment: dt.datetime) -> int:
    """A UTC datetime as a nanosecond epoch (exact integer arithmetic)."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000_000 + delta.microseconds * 1000


def to_millis(moment: dt.datetime) -> int:
    """A UTC datetime as a millisecond epoch."""
    return to_nanos(moment) // NANOS_PER_MILLI


def ts_literal(moment: dt.datetime) -> Column:
    """A UTC datetime as a timestamp literal, independent of the driver's zone."""
    return F.timestamp_micros(F.lit(to_nanos(moment) // 1000))


def epoch_any_to_time(value: Column, default: Column | None = None) -> Column:
    """Epoch of unknown unit to a timestamp, judged by size.

    Above 1e10 the value is read as milliseconds, otherwise as seconds; NULL or
    values out of the supported range give the default.
    """
    fallback = default if default is not None else F.lit(None).cast("timestamp")
    as_ms = F.when(value.between(F.lit(10_000_000_001), F.lit(253_402_300_799_999)),
                   F.timestamp_millis(value))
    as_s = F.when(value.between(F.lit(-62_135_596_800), F.lit(10_000_000_000)),
                  F.timestamp_seconds(value))
    return F.coalesce(F.when(value > 10_000_000_000, as_ms).otherwise(as_s), fallback)


def epoch_text_to_time(text: Column) -> Column:
    """Epoch as text to a timestamp, with the unit told by the number of digits.

    10 digits are seconds, 13 milliseconds, 16 microseconds and 19 nanoseconds, which are
    cut to microseconds; any other text gives NULL.
    """
    number = F.when(text.rlike("^[0-9]+$") & (F.length(text) <= 19), text).cast("decimal(19,0)")
    digits = F.length(text)
    micros = (F.when(digits == 10, number * 1_000_000).when(digits == 13, number * 1000)
              .when(digits == 16, number).when(digits == 19, F.floor(number / 1000)))
    return F.timestamp_micros(micros.cast("long"))


def days_between(earlier: Column, later: Column) -> Column:
    """Whole days from one timestamp to another, rounded down."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")
