"""String predicates and helpers for category paths, CSV records and JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickledger.functions import ColumnOrName, as_column

# Any non-whitespace character by Java's definition. This includes U+0085 and no-break spaces.
_NON_WHITESPACE = r"\P{javaWhitespace}"

# One RFC 4180 field and its trailing comma, capturing the value without enclosing quotes.
# Possessive quantifiers prevent backtracking on long fields.
_CSV_FIELD = r'"?((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*+)"?,'

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_FLAT_OBJECT = rf'\A[ \t\r\n]*+\{{(?:[^"{{}}]++|{_JSON_STRING})*+\}}[ \t\r\n]*+\z'
# Captures the text from the previous match to the next unquoted number, then the number itself.
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_JSON_STRING})*+)({_JSON_NUMBER})(?!\s*+:)'


def is_non_empty(text: ColumnOrName) -> Column:
    """Return a filter predicate for strings that are neither null nor empty."""
    return as_column(text) != ""


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace nulls with the empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def has_text(text: ColumnOrName) -> Column:
    """Return a filter predicate for strings that contain a non-whitespace character."""
    return as_column(text).rlike(_NON_WHITESPACE)


def top_category(code: ColumnOrName = "category_code") -> Column:
    """Return a dotted code's first segment, untrimmed and possibly empty; null for a blank code."""
    return F.when(has_text(code), F.substring_index(code, ".", 1))


def csv_fields(line: ColumnOrName) -> Column:
    """Parse a CSV record with any number of fields into an array.

    `from_csv` needs the field count in advance and cannot tell a missing field from an empty one.
    """
    line = as_column(line)
    escaped = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD))
    unescaped = F.transform(
        escaped, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    return F.when(line.contains('"'), unescaped).otherwise(F.split(line, ","))


def is_one_flat_object(json: ColumnOrName) -> Column:
    """Check that a JSON string has one pair of unquoted braces with only whitespace around them.

    `from_json` stops at the end of the first value, so it does not detect trailing content.
    """
    return as_column(json).rlike(_FLAT_OBJECT)


def with_quoted_numbers(json: ColumnOrName) -> Column:
    """Quote the numeric literals in a JSON string so that parsing preserves their original text."""
    return F.regexp_replace(json, _NEXT_NUMBER, '$1"$2"')
