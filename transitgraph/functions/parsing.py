"""Strict parsers for the feeds' string fields. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Passenger counts use a right single quotation mark (U+2019) as the thousands separator, as in 12’300.
THOUSANDS_SEPARATOR = "’"

# Zero-padded dates that are valid in every year (excludes 29 February).
_STANDARD_DAY_PATTERN = r"(?:(?:0[1-9]|1\d|2[0-8])\.(?:0[1-9]|1[0-2])|(?:29|30)\.(?:0[13-9]|1[0-2])|31\.(?:0[13578]|1[02]))\.[1-9]\d\d\d"


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null, leaving all other values unchanged."""
    return F.when(text != "", text)


def parse_day(text: Column) -> Column:
    """Parse ``26.03.2026`` or ``1.4.2026`` as a date."""
    return _to_iso_string(text, padded_clock="", loose_clock="").try_cast("date")


def parse_minute(text: Column) -> Column:
    """Parse ``26.03.2026 08:05`` or ``1.4.2026 8:05`` as a ``timestamp_ntz``."""
    return _to_iso_string(text, r" \d\d:\d\d", r" \d\d?:\d\d").try_cast("timestamp_ntz")


def parse_second(text: Column) -> Column:
    """Parse ``26.03.2026 08:05:30`` or ``1.4.2026 8:05:30`` as a ``timestamp_ntz``."""
    return _to_iso_string(text, r" \d\d:\d\d:\d\d", r" \d\d?:\d\d:\d\d").try_cast(
        "timestamp_ntz"
    )


def matches_day_pattern(text: Column) -> Column:
    """Check cheaply whether ``parse_day`` accepts the text. Matches most valid values and no invalid ones."""
    return text.rlike(rf"\A{_STANDARD_DAY_PATTERN}\z")


def matches_minute_pattern(text: Column) -> Column:
    """Check cheaply whether ``parse_minute`` accepts the text. Matches most valid values and no invalid ones."""
    return text.rlike(rf"\A{_STANDARD_DAY_PATTERN} (?:[01]\d|2[0-3]):[0-5]\d\z")


def _to_iso_string(text: Column, padded_clock: str, loose_clock: str) -> Column:
    """Reformat ``day.month.year`` and an optional time in ISO order, leaving date validation to the cast.

    Nearly all values are zero-padded, and slicing those at fixed byte offsets is much cheaper than ``regexp_replace``.
    """
    padded_pattern = rf"\A\d\d\.\d\d\.(?!0000)\d\d\d\d{padded_clock}\z"
    loose_pattern = rf"\A(\d\d?)\.(\d\d?)\.(?!0000)(\d\d\d\d)({loose_clock})\z"
    raw, dash = text.cast("binary"), F.lit(b"-")
    padded_iso = F.concat(
        raw.substr(7, 4),
        dash,
        raw.substr(4, 2),
        dash,
        raw.substr(1, 2),
        raw.substr(11, 9),
    ).cast("string")
    return F.when(text.rlike(padded_pattern), padded_iso).when(
        text.rlike(loose_pattern), F.regexp_replace(text, loose_pattern, "$3-$2-$1$4")
    )


def parse_digits(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a long."""
    return F.when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("long"))


def parse_grouped_integer(text: Column) -> Column:
    """Parse a passenger count such as ``12’300``; placeholders such as ``<50`` return null."""
    return parse_digits(F.trim(F.replace(text, F.lit(THOUSANDS_SEPARATOR), F.lit(""))))


def parse_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case."""
    return F.when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def parse_date_from_file_name(path: Column) -> Column:
    """Extract the first ISO date from a file name such as ``2026-03-26_extra.csv``."""
    return F.regexp_extract(
        F.substring_index(path, "/", -1), r"\d{4}-\d\d-\d\d", 0
    ).try_cast("date")


def format_feed_time(time: Column, length: int) -> Column:
    """Format a date or ``timestamp_ntz`` in the feed format, truncated to the day (length 10), minute (16) or second (19)."""
    return F.regexp_replace(
        time.cast("string").substr(1, length), r"(\d+)-(\d+)-(\d+)", "$3.$2.$1"
    )
