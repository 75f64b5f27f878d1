"""Predicates, aggregates and conversions for event columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.functions import ColumnOrName, as_column
from clickledger.functions.numbers import (
    format_price,
    parse_id,
    parse_price,
    usable_price,
)
from clickledger.functions.text import empty_if_null
from clickledger.schema import COUNT_COLUMNS, ID_COLUMNS, PURCHASE, SHOP_TYPES


def is_type(*event_types: str) -> Column:
    """Check whether `event_type` exactly matches one of the given types."""
    return F.col("event_type").isin(*event_types)


def type_counts() -> list[Column]:
    """Return the `view_count`, `cart_count` and `purchase_count` aggregates."""
    return [
        F.count_if(is_type(event_type)).alias(name)
        for event_type, name in zip(SHOP_TYPES, COUNT_COLUMNS, strict=True)
    ]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over rows matching `condition`, defaulting to 0."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))


def parsed_numbers() -> dict[str, Column]:
    """Return a `withColumns` mapping that parses the string id and price columns as numbers."""
    return {name: parse_id(name) for name in ID_COLUMNS} | {
        "price": parse_price("price")
    }


def to_wire_string(name: str) -> Column:
    """Serialize a typed event column to the non-null string used in messages."""
    text = format_price(name) if name == "price" else F.col(name).cast("string")
    return empty_if_null(text).alias(name)


def revenue() -> Column:
    """Sum the finite, positive purchase prices as `revenue`, defaulting to 0."""
    return sum_if(is_type(PURCHASE), usable_price()).alias("revenue")
