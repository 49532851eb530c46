"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. A naive ``dt`` is assumed to be in UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat()}'")


def to_utc_ntz(timestamp: str) -> Column:
    """Convert a timezone-aware ``timestamp`` to ``timestamp_ntz`` in UTC."""
    since_epoch = f"INTERVAL '0.000001' SECOND * unix_micros({timestamp})"
    return expr(f"{_EPOCH} + {since_epoch}")


def micros_between(start: str, end: str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return expr(f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)")


def epoch_micros(timestamp: str) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp)


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"
    return expr(f"{midnight} + make_dt_interval(0, hour({timestamp}))")
