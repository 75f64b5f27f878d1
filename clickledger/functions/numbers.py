"""Strict number parsing and formatting. Invalid input yields null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.functions import ColumnOrName, as_column

_DIGITS = r"\A\d++\z"
_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Doubles at or above this magnitude have no significant digits after the decimal point.
_LARGE_DOUBLE_THRESHOLD = 1e16


def _parse(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse_id(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign as an exact 64-bit integer."""
    return _parse(text, _INTEGER, "long")


def parse_count(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a non-negative 64-bit integer."""
    return _parse(text, _DIGITS, "long")


def parse_price(text: ColumnOrName) -> Column:
    """Parse a decimal number with an optional exponent as a double."""
    return _parse(text, _DECIMAL, "double")


def usable_price(price: ColumnOrName = "price") -> Column:
    """Return the price if it is finite and positive, else null. Spark orders NaN above infinity."""
    price = as_column(price)
    return F.when((price > 0) & (price < float("inf")), price)


def format_price(price: ColumnOrName) -> Column:
    """Format a price in fixed-point notation with two decimals, rounding half away from zero.

    Non-finite prices yield null.
    """
    price = as_column(price)
    magnitude = F.abs(price)
    sign = F.when(price < 0, "-").otherwise("")
    return F.when(
        magnitude < _LARGE_DOUBLE_THRESHOLD,
        price.try_cast("decimal(19,2)").cast("string"),
    ).when(
        magnitude < float("inf"),
        F.concat(sign, _format_large_double(magnitude), F.lit(".00")),
    )


def _format_large_double(magnitude: Column) -> Column:
    """Format a large double using the fewest digits that round-trip, right-padded with zeros."""
    candidates = [
        F.format_string(f"%.{precision}e", magnitude) for precision in (14, 15, 16)
    ]
    shortest = F.coalesce(
        *[F.when(text.try_cast("double") == magnitude, text) for text in candidates]
    )
    digits = F.replace(F.substring_index(shortest, "e", 1), F.lit("."))
    return F.rpad(digits, F.substring_index(shortest, "e", -1).try_cast("int") + 1, "0")
