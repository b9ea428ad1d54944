"""Parse raw string fields into typed values.

Leading and trailing spaces are trimmed. Blank or malformed input returns null and never raises.
Spark's casts are too permissive (they accept "2026" as a date and non-ASCII digits as a price),
so each value is validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trim, when

PRICE_TYPE = "decimal(18,4)"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)"
_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)"


def _matches_pattern(field: Column, pattern: str) -> Column:
    return field.rlike(rf"^ *+{pattern} *\z")


def _cast_if_matches(field: Column, pattern: str, data_type: str) -> Column:
    return when(_matches_pattern(field, pattern), trim(field).try_cast(data_type))


def read_text(field: Column) -> Column:
    return when(trim(field) != "", trim(field))


def read_whole(field: Column) -> Column:
    """Parse an optionally signed bigint. Return null on overflow or for input like ``12.0`` and ``1,200``."""
    return _cast_if_matches(field, _INTEGER_PATTERN, "bigint")


def read_price(field: Column) -> Column:
    """Parse a decimal with an optional exponent, rounding half away from zero to four decimal places."""
    price = trim(field).try_cast(PRICE_TYPE)
    # Short-circuit tiny values to zero: rescaling 1e-999999999 as a decimal would take minutes.
    scientific = when(
        F.abs(field.try_cast("double")) < 1e-5, lit(0).cast(PRICE_TYPE)
    ).otherwise(price)
    return when(_matches_pattern(field, _DECIMAL_PATTERN), price).when(
        _matches_pattern(field, _DECIMAL_PATTERN + r"[eE][+-]?\d+"), scientific
    )


def read_date(field: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(field, _DATE_PATTERN, "date")


def read_time(field: Column) -> Column:
    """Parse a valid ``yyyy-MM-ddTHH:mm:ss`` timestamp with up to six fractional digits and ``Z`` or an offset."""
    return _cast_if_matches(field, _TIMESTAMP_PATTERN, "timestamp")


PARSERS_BY_TYPE = {
    "string": read_text,
    "bigint": read_whole,
    PRICE_TYPE: read_price,
    "date": read_date,
    "timestamp": read_time,
}
