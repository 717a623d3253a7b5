"""Helpers for time-of-day strings and naive timestamps (no time zone or daylight saving time).

Timestamps are integer seconds since 1970-01-01 00:00:00, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    pmod,
    regexp_extract,
    substring,
    substring_index,
    timestamp_add,
    unix_date,
    when,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Time-of-day bands with their inclusive hour ranges, and the fallback band for unparseable times.
TIME_BANDS = {
    "Notte": (0, 5),
    "Mattina": (6, 11),
    "Pomeriggio": (12, 17),
    "Sera": (18, 23),
}
UNKNOWN_BAND = "Sconosciuta"

_VALID_TIME_PATTERN = r"\A *(?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d)? *\z"
_PADDED_TIME_PATTERN = r"\A\d\d:\d\d:\d\d\z"
_LENIENT_TIME_PATTERN = r"\A *([+-]?\d+)[^:]*: *([+-]?\d+)[^:]*: *([+-]?\d+)"


def is_valid_time(text: Column) -> Column:
    """Check for a valid ``H:M`` or ``H:M:S`` time of day: one or two digits per field, optional surrounding spaces."""
    return text.rlike(_VALID_TIME_PATTERN)


def _extract_time_part(text: Column, position: int) -> Column:
    prefix = substring_index(text, ":", position)
    return (prefix if position == 1 else substring_index(prefix, ":", -1)).try_cast(
        "int"
    )


def _to_seconds(hours: Column, minutes: Column, seconds: Column) -> Column:
    return hours * SECONDS_PER_HOUR + minutes * SECONDS_PER_MINUTE + seconds


def extract_hour(text: Column) -> Column:
    """Extract the hour from a time string, or return null if the time is invalid."""
    return when(is_valid_time(text), _extract_time_part(text, 1))


def extract_minute(text: Column) -> Column:
    """Extract the minute from a time string, or return null if the time is invalid."""
    return when(is_valid_time(text), _extract_time_part(text, 2))


def second_of_day(text: Column) -> Column:
    """Return the seconds since midnight, or null if the time is invalid. A missing seconds field defaults to 0."""
    seconds = when(substring_index(text, ":", 2) == text, 0).otherwise(
        _extract_time_part(text, 3)
    )
    return when(
        is_valid_time(text),
        _to_seconds(_extract_time_part(text, 1), _extract_time_part(text, 2), seconds),
    )


def meter_seconds(text: Column) -> Column:
    """Parse a taximeter time into seconds using the cleaning job's lenient rules.

    Each of the first three colon-separated fields must start with an integer. There is no range check, so
    ``25:10:00`` parses while ``8:15`` does not. Nearly all values are ``HH:mm:ss`` and skip regex extraction.
    """
    fixed_width_seconds = _to_seconds(
        *(substring(text, start, 2).cast("bigint") for start in (1, 4, 7))
    )
    lenient_seconds = _to_seconds(
        *(
            regexp_extract(text, _LENIENT_TIME_PATTERN, n).try_cast("bigint")
            for n in (1, 2, 3)
        )
    )
    return when(text.rlike(_PADDED_TIME_PATTERN), fixed_width_seconds).when(
        text.rlike(_LENIENT_TIME_PATTERN), lenient_seconds
    )


def time_band(hour: Column) -> Column:
    """Return the name of the time-of-day band that contains ``hour``."""
    bands = (
        when(hour.between(first, last), name)
        for name, (first, last) in TIME_BANDS.items()
    )
    return coalesce(*bands, lit(UNKNOWN_BAND))


def build_timestamp(date: Column, seconds: Column) -> Column:
    """Combine ``date`` and ``seconds`` since midnight into epoch seconds."""
    return unix_date(date).cast("bigint") * SECONDS_PER_DAY + seconds


def extract_timestamp_hour(at: Column) -> Column:
    """Extract the hour of the day (0 to 23) from epoch seconds."""
    return (pmod(at, lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def as_timestamp(at: Column) -> Column:
    """Convert epoch seconds to ``TIMESTAMP_NTZ``."""
    return timestamp_add("SECOND", at, _epoch())
