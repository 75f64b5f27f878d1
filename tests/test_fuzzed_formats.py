"""Fuzz CSV and JSON parsing against Python's csv and json modules using synthetic input."""

import csv
import io
import json
import random

import pytest

from clickledger.functions.text import csv_fields
from clickledger.operators.export_lines import parse_fields_by_position
from clickledger.operators.messages import decode_counts, inspect_events
from clickledger.sources.exports import read_checked_events_csv, read_export_lines
from tests.comparing import assert_rows
from tests.samples import HEADER, make_df, message, make_messages_df, write_csv


def random_records(count):
    rng = random.Random(8)
    records = [["x"] * 150_000]
    for _ in range(count):
        lengths = rng.choices(range(4), k=rng.randint(2, 11))
        records.append(
            ["".join(rng.choices("a\",\\ \t#'é😀", k=length)) for length in lengths]
        )
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
    return records, buffer.getvalue().splitlines()


def by_position(record):
    return [field or None for field in (record + [""] * 9)[:9]]


def generate_mutations(text, count):
    """Yield `count` copies of `text` with random character deletions, insertions or replacements."""
    rng = random.Random(9)
    for _ in range(count):
        characters = list(text)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(characters))
            characters[index : index + rng.randint(0, 1)] = rng.choice(
                [*"{}[]\",:\\'-+.0e/ \t\n", ""]
            )
        yield "".join(characters)


def parse_leading_object(text):
    try:
        value, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_parses_fuzzed_csv_lines(spark):
    records, csv_lines = random_records(3000)
    lines_df = make_df(
        spark,
        [(False, line) for line in csv_lines],
        "is_header boolean, line_text string",
    )
    assert_rows(
        lines_df.select(csv_fields("line_text")), [(record,) for record in records]
    )
    assert_rows(parse_fields_by_position(lines_df), map(by_position, records))


def test_reads_fuzzed_csv_files(spark, tmp_path):
    records, csv_lines = random_records(3000)
    folder = write_csv(tmp_path / "random.csv", HEADER, *csv_lines)
    lines_df = read_export_lines(spark, folder).filter("NOT is_header")
    assert_rows(lines_df.select("line_text"), [(line,) for line in csv_lines])
    events_df = read_checked_events_csv(spark, folder)
    assert_rows(
        events_df.select(
            "event_time", "event_type", "category_code", "brand", "user_session"
        ),
        [
            [by_position(record)[index] for index in (0, 1, 4, 5, 8)]
            for record in records
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_quoted_line_breaks_across_input_splits(spark, tmp_path, line_end):
    rng = random.Random(3)
    fields = ["".join(rng.choices('a",\n\r ', k=rng.randrange(6))) for _ in range(900)]
    records = [fields[start : start + 3] for start in range(0, len(fields), 3)]
    records.insert(100, ["longer than a split\n" * 80, "x"])
    with open(tmp_path / "broken.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [["two\nlines", "b"], *records, [" "]]
        )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines_df = read_export_lines(small_split_session, str(tmp_path), multiline=True)
    assert_rows(lines_df.filter("is_header").select("line_text"), [('"two\nlines",b',)])
    assert_rows(parse_fields_by_position(lines_df), map(by_position, [*records, [" "]]))


def test_parses_fuzzed_event_payloads(spark):
    payloads = list(
        generate_mutations(
            '{"n": [1, {"x": -2.5e3}], "event_type": "vi\\"ew", "b": null}', 5000
        )
    )
    inspected_df = inspect_events(
        make_messages_df(spark, [message(0, 0, payload) for payload in payloads])
    )
    expected = [
        (payload, (parse_leading_object(payload) or {}).get("event_type"))
        for payload in payloads
    ]
    assert_rows(inspected_df.select("msg_value", "event_type"), expected)


def test_parses_fuzzed_count_payloads(spark):
    payloads = list(generate_mutations('{"view": 170, "cart": -2, "other": 3}', 5000))
    payloads += [
        '{"view":1}}',
        '{"view":1} x',
        '{"view":1}{"view":2}',
        ' {"}{\\"":1}\r\n',
    ]
    messages_df = make_messages_df(
        spark, [message(0, 0, payload, "event_type_agg") for payload in payloads]
    )

    def parse_counts(payload):
        try:
            parsed = json.loads(payload)
        except ValueError:
            return None
        return parsed if all(type(value) is int for value in parsed.values()) else None

    decoded = dict(decode_counts(messages_df).select("msg_value", "counts").collect())
    assert decoded == {payload: parse_counts(payload) for payload in payloads}
