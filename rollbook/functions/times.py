"""UTC timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def resolve_load_time(now: datetime | None = None) -> Column:
    """Return one timestamp literal for a whole load. ``now`` must be timezone-aware and defaults to the current time."""
    now = now or datetime.now(timezone.utc)
    if now.tzinfo is None:
        raise ValueError(f"{now} has no time zone.")
    return F.timestamp_micros(F.lit((now - _EPOCH) // timedelta(microseconds=1)))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the start timestamp of an epoch hour (see :func:`to_epoch_hour`)."""
    return F.timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC as ``2024-01-01 00:00:07.120000+00:00``, omitting the microseconds if zero."""
    # date_format uses the session time zone; casting a TIMESTAMP_NTZ does not.
    utc_ntz = F.timestamp_add(
        "SECOND",
        F.unix_seconds(timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    micros = F.pmod(F.unix_micros(timestamp), MICROS_PER_SECOND)
    fraction = F.when(micros == 0, "").otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
    return F.concat(utc_ntz.cast("string"), fraction, F.lit("+00:00"))
