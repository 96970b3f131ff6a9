"""Parse numbers from strings. Regexes validate the input because a bare cast would accept `1d`, `0x1p3` or `NaN`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
POINT_OR_COMMA_NUMBER_PATTERN = NUMBER_PATTERN.replace(r"\.", "[.,]")

# Fast path for the common coordinate format, which has too few integer digits to overflow.
SHORT_DECIMAL_PATTERN = r"^-?\d{1,9}(?:[.,]\d*)?\z"

LARGEST_EXACT_DOUBLE = float(2**53)


def is_finite(number: Column) -> Column:
    """Check whether a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def parse_number(text: Column) -> Column:
    """Parse a double from ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double, accepting a point or a comma as the decimal separator."""
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    return F.when(
        text.rlike(SHORT_DECIMAL_PATTERN)
        | (text.rlike(POINT_OR_COMMA_NUMBER_PATTERN) & is_finite(number)),
        number,
    )


def whole_or_zero(text: Column) -> Column:
    """Parse a bigint, truncating toward zero. Return 0 for null, non-numeric text and values that overflow 64 bits."""
    number = parse_number(text)
    magnitude = F.abs(number)
    truncated = F.when(
        magnitude < LARGEST_EXACT_DOUBLE, number.try_cast("bigint")
    ).when(magnitude < 1e19, text.try_cast("decimal(38,18)").try_cast("bigint"))
    return F.coalesce(truncated, F.lit(0))
