"""UTC time arithmetic on epoch microseconds."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Sentinel later than any real timestamp; can be negated or shifted by a period without overflow.
MAX_EPOCH_MICROS = 2**62


def duration_to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def from_micros(epoch_micros: int) -> datetime:
    return EPOCH + epoch_micros * MICROSECOND


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive datetimes as UTC."""
    return duration_to_micros(
        (dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)) - EPOCH
    )


def timestamp_literal(dt: datetime) -> str:
    """Return ``dt`` as a SQL timestamp literal."""
    return f"timestamp_micros({to_micros(dt)}L)"


def period_number(epoch_micros: str, period: timedelta) -> str:
    """Return the number of periods since the epoch, rounded down; negative before the epoch."""
    period_micros = f"{duration_to_micros(period)}L"
    return f"(({epoch_micros} - pmod({epoch_micros}, {period_micros})) DIV {period_micros})"


def floor_to(ts: str, period: timedelta) -> str:
    """Round ``ts`` down to a multiple of ``period``."""
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {duration_to_micros(period)}L))"


def ceil_to(ts: str, period: timedelta) -> str:
    """Round ``ts`` up to a multiple of ``period``."""
    return f"timestamp_micros(unix_micros({ts}) + pmod(-unix_micros({ts}), {duration_to_micros(period)}L))"


def shift_timestamp(ts: str, offset: timedelta) -> str:
    return f"timestamp_micros(unix_micros({ts}) + {duration_to_micros(offset)}L)"


def utc_date(ts: str) -> str:
    return f"date_from_unix_date(int({period_number(f'unix_micros({ts})', DAY)}))"


def utc_hour_of_day(ts: str) -> str:
    return f"int(pmod({period_number(f'unix_micros({ts})', HOUR)}, 24))"


def seconds_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"
