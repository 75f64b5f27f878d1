"""Table-driven tests for column expressions."""

from datetime import date

from pyspark.sql import functions as F

from clickledger.functions import numbers, text, times
from tests.samples import START_MS, make_df

NAN, INF = float("nan"), float("inf")


def assert_cases(spark, column_fn, cases, input_type="string"):
    """Assert that `column_fn` maps each input in `cases` to its expected value."""
    cases = list(cases.items()) if isinstance(cases, dict) else cases
    input_df = make_df(spark, [(value,) for value, _ in cases], f"value {input_type}")
    results = [row[0] for row in input_df.select(column_fn(F.col("value"))).collect()]
    assert results == [expected for _, expected in cases]


def test_event_time_parses_only_valid_timestamps_in_exact_format(spark):
    valid = {
        "2024-01-01 00:00:01 UTC": START_MS + 1000,
        "2024-02-29 00:00:00 UTC": START_MS + 59 * times.DAY_MS,
        "1969-12-31 23:59:59 UTC": -1000,
    }
    invalid = [
        None,
        "",
        "2023-02-29 00:00:00 UTC",
        "0000-01-01 00:00:00 UTC",
        "2024-01-01 24:00:00 UTC",
        "2024-01-01 00:00:60 UTC",
        "2024-01-01 00:00:00",
        "2024-01-01 00:00:00 GMT",
        "2024-01-01 00:00:00.5 UTC",
        " 2024-01-01 00:00:00 UTC",
        "2024-01-01 00:00:00 UTC\n",
    ]
    assert_cases(spark, times.event_time_ms, valid | dict.fromkeys(invalid))


def test_window_start_is_inclusive_before_and_after_epoch(spark):
    assert_cases(
        spark,
        times.window_end,
        {0: 2000, 1999: 2000, 2000: 4000, -1: 0, -2001: -2000},
        "long",
    )


def test_dates_and_weeks_are_utc(spark):
    monday = date(2024, 1, 1)
    sunday = date(2023, 12, 31)
    dates = {START_MS: monday, START_MS - 1: sunday, -1: date(1969, 12, 31)}
    assert_cases(spark, times.utc_date, dates, "long")
    assert_cases(
        spark, times.week_start, {monday: monday, sunday: date(2023, 12, 25)}, "date"
    )
    assert times.midnight_ms(monday) == START_MS


def test_time_keys(spark):
    assert_cases(spark, times.time_key, {START_MS: "1704067200000 ms"}, "long")
    invalid = dict.fromkeys(
        ["1704067200000", "704067200000 ms", "latest", "1704067200000 ms\n"]
    )
    assert_cases(spark, times.time_key_ms, {"1704067200000 ms": START_MS} | invalid)


def test_top_category(spark):
    non_blank = {
        "a": "a",
        "a.": "a",
        "a.b.c": "a",
        " a.b": " a",
        ".a": "",
        ".": "",
        "\xa0": "\xa0",
    }
    non_blank |= {space: space for space in "\x85\u2007\u202f"}
    blank = [None, "", " \t", "　\n", "\x1c\x1f\u1680\u2028\u205f"]
    assert_cases(spark, text.top_category, non_blank | dict.fromkeys(blank))


def test_json_numbers_are_quoted_only_in_value_positions(spark):
    cases = {
        '{"a":1.73E+18,"b":[-0, 1.50]}': '{"a":"1.73E+18","b":["-0", "1.50"]}',
        '{"t":"00:12\\":3","n":null, "c" : 7 }': '{"t":"00:12\\":3","n":null, "c" : "7" }',
        "{12:3}": "{12:3}",
    }
    assert_cases(spark, text.with_quoted_numbers, cases)


def test_csv_fields(spark):
    long_field = 'x""' * 50_000
    cases = {
        "": [""],
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""","", c ': ["a,b", 'say "hi"', "", " c "],
        '"ends\\",x': ["ends\\", "x"],
        '""""': ['"'],
        f'"{long_field}",y': [long_field.replace('""', '"'), "y"],
    }
    assert_cases(spark, text.csv_fields, cases)


def test_parse_id_preserves_int64_precision(spark):
    valid = {
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "+007": 7,
    }
    invalid = ["9223372036854775808", "", "1.0", "1.73E+18", " 1", "1\n", "٣", None]
    assert_cases(spark, numbers.parse_id, valid | dict.fromkeys(invalid))


def test_parse_count_accepts_only_unsigned_integers(spark):
    assert_cases(
        spark,
        numbers.parse_count,
        {"0" * 30 + "5": 5, "+5": None, "-5": None, "2.5": None},
    )


def test_parse_price_accepts_only_decimal_numbers(spark):
    valid = {"12.50": 12.5, "-.5": -0.5, "3.": 3.0, "1E+2": 100.0}
    invalid = ["12,50", "n/a", "1d", "NaN", "Infinity", "0x1p3", ".", ""]
    assert_cases(spark, numbers.parse_price, valid | dict.fromkeys(invalid))


def test_usable_prices_are_finite_and_positive(spark):
    invalid = dict.fromkeys([0.0, -1.0, NAN, INF, None])
    assert_cases(spark, numbers.usable_price, {0.01: 0.01} | invalid, "double")


def test_format_price_uses_two_decimal_places(spark):
    cases = [
        (15.0, "15.00"),
        (1.005, "1.01"),
        (-2.675, "-2.68"),
        (-0.004, "0.00"),
        (-0.0, "0.00"),
        (1e-30, "0.00"),
        (12345678.9, "12345678.90"),
        (2e23, "2" + "0" * 23 + ".00"),
        (-1.2345678901234568e17, "-123456789012345680.00"),
        (1e300, "1" + "0" * 300 + ".00"),
        (NAN, None),
        (-INF, None),
    ]
    assert_cases(spark, numbers.format_price, cases, "double")
