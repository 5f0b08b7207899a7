"""UTC timestamp parsing and formatting. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import matches

YEAR = r"(?!0000)\d{4}"
ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

_SHEET_TIME = rf"{YEAR}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?"
_ISO_TIME = rf"{YEAR}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?{ZONE}"
_ANY_ISO_TIME = rf"{YEAR}(?:-\d\d-\d\d|\d{{4}})T\d\d(?:(?::\d\d:\d\d|\d{{4}})(?:[.,]\d+)?|:?\d\d)?{ZONE}"
_VALID_MONTH = rf"{YEAR}(?:0[1-9]|1[0-2])"


def parse_sheet_time(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as a UTC timestamp; all fields except the year may be single-digit."""
    return F.when(
        matches(text, _SHEET_TIME), F.concat(text, F.lit("Z")).try_cast("timestamp_ltz")
    )


def parse_iso_time(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp ending in ``Z`` or an offset, truncating to microseconds.

    Also accepts the basic format, hour or minute precision, and a comma as the decimal separator.
    """
    digits = F.rpad(
        F.translate(F.regexp_extract(text, r"\A[\d-]+T[\d:]+", 0), "-T:", ""), 14, "0"
    )
    datetime_text = F.regexp_replace(
        digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    normalized = F.concat(
        datetime_text, F.translate(F.regexp_extract(text, r"T[\d:]+(.*)", 1), ",", ".")
    )
    iso_text = F.when(matches(text, _ISO_TIME), F.concat(text)).when(
        matches(text, _ANY_ISO_TIME), normalized
    )
    return iso_text.try_cast("timestamp_ltz")


def _to_utc_ntz(time: Column | str) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch)


def format_iso_time(time: Column | str) -> Column:
    """``2026-06-02T00:00:00Z``, with six fraction digits unless all of them are zero."""
    utc_text = _to_utc_ntz(time).cast("string")
    fraction = F.when(
        F.length(utc_text) > 19, F.rpad(F.substring(utc_text, 20, 7), 7, "0")
    )
    date_part = F.substring(utc_text, 1, 10)
    time_part = F.substring(utc_text, 12, 8)
    return F.concat(
        date_part, F.lit("T"), time_part, F.concat_ws("", fraction, F.lit("Z"))
    )


def calendar_date(time: Column | str, utc_offset_hours: int = 0) -> Column:
    """Return the date of a timestamp in UTC or at a fixed UTC offset."""
    days = F.floor((F.unix_seconds(time) + utc_offset_hours * 3600) / 86400)
    return F.date_from_unix_date(days.cast("int"))


def month_number(time: Column | str) -> Column:
    """Return the UTC month of a timestamp, numbered so that consecutive months differ by one."""
    date = calendar_date(time)
    return F.year(date) * 12 + F.month(date) - 1


def label_month_number(label: Column | str) -> Column:
    """Convert a ``YYYYMM`` label to a month number; return null unless it is a valid month in ASCII digits."""
    year = F.substring(label, 1, 4).try_cast("int")
    month = F.substring(label, 5, 2).try_cast("int")
    return F.when(matches(label, _VALID_MONTH), year * 12 + month - 1)


def month_text(number: Column) -> Column:
    """Format a month number as ``YYYYMM``."""
    return F.lpad((F.floor(number / 12) * 100 + number % 12 + 1).cast("string"), 6, "0")


def utc_month(time: Column | str) -> Column:
    """Return the UTC month of a timestamp as ``YYYYMM``."""
    return F.replace(F.substring(calendar_date(time).cast("string"), 1, 7), F.lit("-"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.unix_seconds(F.timestamp_micros(micros))
