"""Timestamp parsing and formatting. Dates and hours are UTC regardless of the session time zone."""

from newsloom.functions.text import strip_white_space

# RFC 822 time zone names. Each maps to a fixed offset, regardless of daylight saving time.
ZONE_OFFSETS = {
    "GMT": "+0000",
    "UT": "+0000",
    "UTC": "+0000",
    "Z": "+0000",
    "EDT": "-0400",
    "EST": "-0500",
    "CDT": "-0500",
    "CST": "-0600",
    "MDT": "-0600",
    "MST": "-0700",
    "PDT": "-0700",
    "PST": "-0800",
}

_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_DATE_TIME = _DATE + r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_RFC_822 = (
    r"\A(?:[A-Z]+[\s,]+)?(\d\d?)\s+([A-Z]{3})[A-Z]*\s+((?!0000)\d{4})"
    r"\s+(\d\d:\d\d(?::\d\d)?)\s*([+-]\d{4}|[A-Z]+)\z"
)


def to_utc_timestamp_ntz(timestamp: str) -> str:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC date and time."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"CAST({to_utc_timestamp_ntz(timestamp)} AS DATE)"


def utc_hour(timestamp: str) -> str:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return f"CAST(hour({to_utc_timestamp_ntz(timestamp)}) AS BIGINT)"


def floor_time(timestamp: str, interval_s: int) -> str:
    """Round a timestamp down to a multiple of ``interval_s`` seconds since the epoch."""
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} - pmod({micros}, {interval_s * 1_000_000}))"


def seconds_between(start: str, end: str) -> str:
    """Return fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"


def format_utc_timestamp(timestamp: str) -> str:
    """Format a timestamp in UTC, such as ``2026-06-28 09:05:00``."""
    return f"left(CAST({to_utc_timestamp_ntz(timestamp)} AS STRING), 19)"


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp as ISO 8601 (``2026-06-28T09:05:00.120000Z``), omitting a zero fraction."""
    micros = f"nullif(pmod(unix_micros({timestamp}), 1000000), 0)"
    fraction = f"coalesce('.' || lpad(CAST({micros} AS STRING), 6, '0'), '')"
    return (
        f"concat(replace({format_utc_timestamp(timestamp)}, ' ', 'T'), {fraction}, 'Z')"
    )


def null_if_year_out_of_range(timestamp: str) -> str:
    """Null out a timestamp whose UTC year is outside 1 to 9999, as it cannot be ISO-formatted."""
    min_ts = "TIMESTAMP '0001-01-01 00:00:00Z'"
    max_ts = "TIMESTAMP '9999-12-31 23:59:59.999999Z'"
    return f"IF({timestamp} BETWEEN {min_ts} AND {max_ts}, {timestamp}, NULL)"


def parse_iso_time(text: str) -> str:
    """Parse an ISO 8601 date-time, truncated to microseconds and defaulting to UTC.

    Any other input yields null. The format is validated first because a cast alone would also
    accept ``2026`` or ``10:30``.
    """
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'{_DATE_TIME}{_ISO_ZONE}\z' THEN {text}
        WHEN {text} RLIKE r'{_DATE_TIME}\z' THEN {text} || 'Z'
    END AS TIMESTAMP)"""


def normalize_feed_time(text: str) -> str:
    """Trim and uppercase a feed's date string and remove fractional seconds."""
    return rf"regexp_replace(upper({strip_white_space(text)}), r'(?<=:\d\d)\.\d+', '')"


def parse_feed_time(text: str) -> str:
    """Parse an RFC 822 or ISO 8601 date from :func:`normalize_feed_time`; null if invalid.

    The weekday is ignored, as publishers often get it wrong. Date-only values become midnight UTC.
    """
    offsets = ", ".join(
        f"'{zone}', '{offset}'" for zone, offset in ZONE_OFFSETS.items()
    )
    zone = f"regexp_extract({text}, r'{_RFC_822}', 5)"
    local_time = f"regexp_replace({text}, r'{_RFC_822}', '$1 $2 $3 $4 ')"
    with_offset = (
        f"{local_time} || coalesce(try_element_at(map({offsets}), {zone}), {zone})"
    )
    return rf"""CASE
        WHEN {text} RLIKE r'{_RFC_822}'
            THEN try_to_timestamp({with_offset}, 'd MMM yyyy HH:mm[:ss] Z')
        WHEN {text} RLIKE r'{_DATE}\z' THEN try_cast({text} || 'T00:00:00Z' AS TIMESTAMP)
        ELSE {parse_iso_time(text)}
    END"""
