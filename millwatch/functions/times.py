"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_literal(value: datetime) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def interval_literal(duration: timedelta) -> str:
    """Build an interval literal."""
    return f"INTERVAL '{duration.total_seconds():.6f}' SECOND"


def to_micros(ts: str, since: str = EPOCH) -> str:
    """Return the number of whole microseconds from ``since`` to ``ts``."""
    return f"(({ts} - {since}) div {_MICROSECOND})"


def from_micros(micros: str) -> str:
    """Convert microseconds since the epoch to a timestamp."""
    return f"({EPOCH} + {_MICROSECOND} * bigint({micros}))"


def seconds_between(start: str, end: str) -> str:
    """Return the fractional number of seconds from ``start`` to ``end``."""
    return f"({to_micros(end, since=start)} / 1e6)"


def floor_time(ts: str, step: timedelta) -> str:
    """Round a timestamp down to a multiple of ``step``."""
    return f"({ts} - {_MICROSECOND} * pmod({to_micros(ts)}, {step // timedelta(microseconds=1)}L))"


def week_start(ts: str) -> str:
    """Return the date of the Monday that starts the timestamp's week."""
    return f"date_sub(date({ts}), weekday({ts}))"


def calendar(ts: str) -> dict[str, str]:
    """Return calendar feature expressions keyed by column name. Monday is day 0."""
    return {
        "hour_of_day": f"tinyint(hour({ts}))",
        "day_of_week": f"tinyint(weekday({ts}))",
        "is_weekend": f"tinyint(weekday({ts}) >= 5)",
    }
