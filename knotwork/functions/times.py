"""SQL expressions for TIMESTAMP_NTZ values, which are treated as UTC regardless of the session time zone."""

from datetime import datetime

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def time_literal(timestamp: datetime) -> str:
    if timestamp.tzinfo:
        timestamp = timestamp.replace(tzinfo=None) - timestamp.utcoffset()
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def seconds_since(origin: str, timestamp: str) -> str:
    """Return the exact, signed number of seconds from `origin` to `timestamp`."""
    return f"CAST({timestamp} - {origin} AS decimal(18, 6))"


def epoch_seconds(timestamp: str) -> str:
    """Return the seconds since the Unix epoch, rounded down to an integer."""
    return f"bigint(floor({seconds_since(EPOCH, timestamp)}))"


def add_seconds(origin: str, seconds: str) -> str:
    return f"({origin} + INTERVAL '1' SECOND * ({seconds}))"


def period_start(timestamp: str, seconds: int) -> str:
    """Return the start of the epoch-aligned tumbling window of length `seconds` that contains `timestamp`."""
    elapsed = epoch_seconds(timestamp)
    return add_seconds(EPOCH, f"{elapsed} - pmod({elapsed}, {seconds})")


def as_instant(timestamp: str) -> str:
    """Convert to a time-zone-aware timestamp, as required for watermarks."""
    return f"timestamp_seconds({seconds_since(EPOCH, timestamp)})"
