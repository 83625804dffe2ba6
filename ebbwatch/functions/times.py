"""UTC timestamp helpers that are independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from ebbwatch.functions.quoting import literal

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ISO_LOCAL = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_ISO_WITHOUT_ZONE = literal(_ISO_LOCAL + r"\z")
_ISO_WITH_ZONE = literal(_ISO_LOCAL + r"(?:Z|[+-][0-9]{2}(?::?[0-5][0-9])?)\z")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def from_unix_micros(micros: int | None) -> datetime | None:
    """Convert a collected `unix_micros` value to a UTC datetime."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime | None = None) -> str:
    """Render a timezone-aware datetime (default: now) as a constant, so retried tasks see the same value."""
    return (
        f"timestamp_micros({to_micros((dt or datetime.now(timezone.utc)) - _EPOCH)}L)"
    )


def window_start(timestamp: str, duration: timedelta) -> str:
    """Return the start of the tumbling window that contains the timestamp."""
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {to_micros(duration)}L))"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of the timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def parse_iso(text: str) -> str:
    """Parse an ISO 8601 timestamp with seconds, assuming UTC if it has no offset. Return NULL on invalid input."""
    return (
        f"try_cast(CASE WHEN {text} RLIKE {_ISO_WITHOUT_ZONE} THEN concat({text}, 'Z')"
        f" WHEN {text} RLIKE {_ISO_WITH_ZONE} THEN {text} END AS TIMESTAMP)"
    )


def format_iso(timestamp: str) -> str:
    """Format a timestamp as ISO 8601 in UTC with no offset, appending six fractional digits unless all are zero."""
    whole_seconds = f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    fraction = f"pmod(unix_micros({timestamp}), 1000000)"
    return (
        f"concat(replace(CAST({whole_seconds} AS STRING), ' ', 'T'),"
        f" IF({fraction} = 0, '', concat('.', lpad(CAST({fraction} AS STRING), 6, '0'))))"
    )
