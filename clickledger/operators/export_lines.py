"""Parse and validate raw CSV lines, given as rows of `file_id`, `is_header` and `line_text`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions import evaluate_once
from clickledger.functions.events import parsed_numbers
from clickledger.functions.text import (
    csv_fields,
    empty_if_null,
    is_non_empty,
    null_if_empty,
)
from clickledger.functions.times import event_time_ms
from clickledger.operators.messages import keyless_message_columns
from clickledger.operators.skew import skew_safe_join
from clickledger.schema import EVENT_COLUMNS, SHOP_TYPES
from clickledger.session import materialize


def parse_fields_by_position(lines: DataFrame) -> DataFrame:
    """Split data lines into the nine event columns as strings. Empty or missing fields are null."""
    return _with_event_columns(lines).select(*EVENT_COLUMNS)


def parse_events_by_position(lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed event by field position, ignoring the header."""
    return parse_fields_by_position(lines).withColumns(parsed_numbers())


def parse_checked_events(lines: DataFrame) -> DataFrame:
    """Parse lines like `parse_events_by_position`, adding `file_id` and a `malformed` flag.

    A line is malformed if it does not have exactly nine fields or a numeric field fails to parse.
    """
    numeric_columns = parsed_numbers()
    is_malformed = F.size("fields") != len(EVENT_COLUMNS)
    for name, parsed in numeric_columns.items():
        is_malformed |= F.col(name).isNotNull() & parsed.isNull()
    flagged = _with_event_columns(lines).withColumns(
        {"malformed": is_malformed, **numeric_columns}
    )
    return flagged.select("file_id", *EVENT_COLUMNS, "malformed")


def build_messages_by_header(lines: DataFrame) -> DataFrame:
    """Build one event message per data line, taking field names from the file's CSV header.

    Values remain strings, and short lines are padded with nulls. Files with no header, or with
    empty or duplicate column names, are skipped. The `file_id` message header records the source.
    """
    names = F.col("names")
    valid_headers = materialize(
        lines.filter("is_header")
        .select("file_id", csv_fields("line_text").alias("names"))
        .filter(~F.array_contains(names, "") & (F.array_distinct(names) == names))
    )
    padding = F.array_repeat(F.lit(None).cast("string"), F.size(names))
    values = F.slice(F.concat(csv_fields("line_text"), padding), 1, F.size(names))
    message_headers = F.create_map(F.lit("file_id"), F.col("file_id").cast("string"))
    joined = skew_safe_join(lines.filter(_is_data_line()), valid_headers, ["file_id"])
    return joined.select(
        *keyless_message_columns(F.map_from_arrays(names, values)),
        message_headers.alias("headers"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each file's header and count the lines that fail each data quality check."""
    expected_field_count = len(EVENT_COLUMNS)
    violations = {
        "short_lines": F.size("fields") < expected_field_count,
        "long_lines": F.size("fields") > expected_field_count,
        "bad_time_lines": event_time_ms(_field("event_time")).isNull(),
        "unknown_type_lines": ~empty_if_null(_field("event_type")).isin(*SHOP_TYPES),
        "no_brand_lines": empty_if_null(_field("brand")) == "",
    }
    is_expected_header = F.col("is_header") & (
        F.col("fields") == F.lit(list(EVENT_COLUMNS))
    )
    return (
        _with_fields(lines)
        .groupBy("file_id")
        .agg(
            F.bool_or(is_expected_header).alias("header_ok"),
            F.count_if(~F.col("is_header") & ~is_non_empty("line_text")).alias(
                "empty_lines"
            ),
            F.count_if(_is_data_line()).alias("data_lines"),
            *[
                F.count_if(_is_data_line() & condition).alias(name)
                for name, condition in violations.items()
            ],
        )
    )


def _is_data_line() -> Column:
    return ~F.col("is_header") & is_non_empty("line_text")


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", evaluate_once(csv_fields("line_text")))


def _with_event_columns(lines: DataFrame) -> DataFrame:
    columns = {name: null_if_empty(_field(name)) for name in EVENT_COLUMNS}
    return _with_fields(lines.filter(_is_data_line())).withColumns(columns)


def _field(name: str) -> Column:
    return F.get("fields", EVENT_COLUMNS.index(name))
