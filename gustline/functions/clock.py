"""Date and time expressions for hours, months and seasons, all in UTC."""

from __future__ import annotations


def epoch_hour(timestamp: str) -> str:
    """Return whole hours since the Unix epoch, so consecutive hours are consecutive integers."""
    return f"floor(unix_seconds({timestamp}) / 3600)"


def from_epoch_hour(hours: str) -> str:
    return f"timestamp_seconds(({hours}) * 3600)"


def hour_start(timestamp: str) -> str:
    """Equivalent to ``date_trunc('hour', timestamp)`` in UTC, with no per-row time zone lookup."""
    return from_epoch_hour(epoch_hour(timestamp))


def add_hours(timestamp: str, hours: str) -> str:
    return f"timestamp_micros(unix_micros({timestamp}) + ({hours}) * 3600000000L)"


def month_start(timestamp: str) -> str:
    return f"trunc({timestamp}, 'month')"


def season(timestamp: str) -> str:
    """Return the meteorological season as its month initials: DJF, MAM, JJA or SON."""
    return f"array('DJF', 'MAM', 'JJA', 'SON')[int(month({timestamp}) % 12 div 3)]"
