"""Expressions for times, dates and periods of the day. All are wall-clock values, independent of the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal, lookup_value
from wherewhen.functions.numbers import parse_number
from wherewhen.functions.text import ascii_capitals
from wherewhen.settings import PERIOD_PREFIXES, PERIODS

HOURS = range(24)

FIXED_WIDTH_TIME_PATTERN = r"(?s)^([01]\d|2[0-3]).([0-5]\d).([0-5]\d).*"
STRICT_TIME_PATTERN = r"^(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"
TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"

# Years outside this range are treated as typos.
FIRST_YEAR, LAST_YEAR = "1678", "2261"


def normalize_clock(text: Column) -> Column:
    """Build `HH:mm:ss` from characters 1-2, 4-5 and 7-8, ignoring separators and fractional seconds."""
    return F.when(
        text.rlike(FIXED_WIDTH_TIME_PATTERN),
        F.regexp_replace(text, FIXED_WIDTH_TIME_PATTERN, "$1:$2:$3"),
    )


def hour_and_minute(text: Column) -> tuple[Column, Column]:
    """Extract the hour and minute from a valid `H:M:S` string. Incomplete times such as `19:00` return null."""
    is_valid = text.rlike(STRICT_TIME_PATTERN)
    hour = F.substring_index(text, ":", 1)
    minute = F.substring_index(F.substring_index(text, ":", 2), ":", -1)
    return F.when(is_valid, hour.try_cast("int")), F.when(
        is_valid, minute.try_cast("int")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd` or `yyyy-MM-dd HH:mm:ss`, returning null for invalid values and out-of-range years."""
    is_valid = text.rlike(TIMESTAMP_PATTERN) & F.substring(text, 1, 4).between(
        FIRST_YEAR, LAST_YEAR
    )
    return F.when(is_valid, text.try_cast("timestamp_ntz"))


def reported_period(text: Column) -> Column:
    """Parse the period from free text, ignoring case, accents, punctuation and trailing words."""
    return lookup_value(
        F.regexp_extract(ascii_capitals(text), f"^ ?({'|'.join(PERIOD_PREFIXES)})", 1),
        PERIOD_PREFIXES,
    )


def period_of(hour: Column) -> Column:
    """Return the name of the period that contains the hour."""
    return F.get(
        collection_literal([PERIODS[h // 6].name for h in HOURS], "array<string>"), hour
    )


def period_label(period: Column) -> Column:
    """Return the display label for a period."""
    return lookup_value(period, {p.name: p.label for p in PERIODS})


def period_midpoint(period: Column) -> Column:
    """Return the midpoint hour of a period, or null if the period is uncertain."""
    return lookup_value(period, {p.name: p.midpoint for p in PERIODS}, "int")


def zero_pad_hour(hour: Column) -> Column:
    """Format an hour as `00` to `23`."""
    return F.lpad(hour.cast("string"), 2, "0")


def hour_label(hour: Column) -> Column:
    """Format an hour for display as `00h` to `23h`."""
    return F.concat(zero_pad_hour(hour), F.lit("h"))


def hour_encodings(hour: Column) -> dict[str, Column]:
    """Return the hour scaled to [0, 1] and its cyclical sine/cosine encoding, in which 23 and 0 are adjacent."""
    angle = hour * (2 * math.pi) / 24
    return {"hour_norm": hour / 23, "hour_sin": F.sin(angle), "hour_cos": F.cos(angle)}


def requested_hour(text: Column) -> Column:
    """Parse the truncated hour from `19`, `19.9`, `19:05` or `19:05:07`, returning null outside 0 to 23."""
    number = parse_number(F.regexp_replace(text, r"(?s)^( *[+-]?\d+ *):.*", "$1"))
    return F.when((number > -1) & (number < 24), number.try_cast("int"))
