"""SQL expressions for strict timestamp parsing and UTC arithmetic, ignoring the session time zone."""

from __future__ import annotations

from waybill.functions.sql import literal

# Require a full date, time and UTC offset, with optional fractional seconds. Spark's own cast is
# much more lenient.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def parse_timestamp(text: str) -> str:
    """Parse `YYYY-MM-DDThh:mm:ss[.f](Z|+hh:mm|-hh:mm)` as a timestamp; other input gives null.

    Spark's cast supports UTC offsets of up to 18 hours, so larger ones are subtracted as an interval.
    """
    large_offset_fallback = (
        f"try_cast(concat(left({text}, length({text}) - 6), 'Z') AS timestamp)"
        f" - try_cast(right({text}, 6) AS interval hour to minute)"
    )
    return (
        f"CASE WHEN {text} RLIKE {literal(_TIMESTAMP_PATTERN)}"
        f" THEN coalesce(try_cast({text} AS timestamp), {large_offset_fallback}) END"
    )


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def truncate_to_utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from `start` to `end`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return the number of seconds from `start` to `end`, including the fractional part."""
    return f"({micros_between(start, end)} / 1000000)"


def floor_to_seconds(micros: str) -> str:
    """Convert microseconds to whole seconds, rounding towards negative infinity."""
    return f"(({micros} - pmod({micros}, 1000000)) DIV 1000000)"
