"""A small shop dataset of edge cases. All values, including the corrupted ones, are synthetic.

Values are sampled from short lists so that ties, duplicates and boundary values are common.
"""

import csv
import io
import json
import random

from clickledger.schema import EVENT_COLUMNS
from tests.samples import DAY, HEADER, datetime_at, epoch_ms_at, time_text

LISTED_BRANDS = [(4, "acme"), (1, 'o "neil", ltd'), (9, "café"), (2, "never sold")]

_BAD_TIMES = [
    None,
    "",
    "2024-02-30 10:00:00 UTC",
    "2024-01-01 24:00:00 UTC",
    "2024-01-01 23:59:60 UTC",
    "2024-1-1 0:00:00 UTC",
    "2024-01-01 00:00:00",
    "2024-01-01 00:00:00 UTC\n",
    "2024-01-01T00:00:00Z",
    "２０２４-01-01 00:00:00 UTC",
]
_OUTLIER_TIMES = [
    "1969-12-31 23:59:59 UTC",
    "1970-01-01 00:00:00 UTC",
    "2024-02-29 12:00:00 UTC",
]
_OUTLIER_TIMES += [
    "1000-01-01 00:00:00 UTC",
    "1582-10-10 00:00:00 UTC",
    "9999-12-31 23:59:59 UTC",
]
_DAYS = [0, 1, 6, 7, 8, 14, 27, 28, 62, 63, 70]
_SECONDS = [0, 0, 1, 2, 59, 60, 119, 120, 1199, 1200, 1800, 1801, 3600, 3602, DAY - 1]
_TYPES = (
    ["view"] * 8
    + ["cart"] * 4
    + ["purchase"] * 3
    + [None, "", "VIEW", "cart ", "😀", "ﬁ"]
)
_IDS = [*range(1, 9), None, 0, -5, 2**63 - 1, 2**63 - 2, -(2**63)]
_CODES = [
    None,
    "",
    " \t",
    "　",
    " ",
    ".",
    ".a",
    "a",
    "a.",
    "a.b",
    "a..b",
    " a.b",
    "A.b",
]
_CODES += ["b.c.d", "b.c", "😀.x", "ﬁ.x", ".".join("x" * 40)]
_BRANDS = ["acme"] * 4 + ["acme ", "ACME", None, "", 'o "neil", ltd', "café", "café"]
_BRANDS += ["back\\slash\\", "😀", "ﬁ", "tab\t"]
_PRICES = [
    9.99,
    9.99,
    10.0,
    1.005,
    0.125,
    2.675,
    1e9,
    12345678.9,
    0.0,
    -0.0,
    -0.001,
    -3.5,
    None,
]
_PRICES += [float("nan"), float("inf")]
_BAD_NUMBERS = [
    "n/a",
    "12,50",
    "1.73E+18",
    "9" * 21,
    "+7",
    "007",
    "1.",
    ".5",
    "1d",
    "0x1F",
    "-",
]
_BAD_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "ping",
    "[]",
    "{}",
    '"{}"',
    '{"event_type":null}',
]
_BAD_PAYLOADS += [
    '[{"event_type":"view"}]',
    "{'event_type':'view'}",
    '{"event_type":"view"',
]
_BAD_PAYLOADS += ['{"event_type":"view",}', '{"event_type":"view","price":NaN}']
_BAD_PAYLOADS += [
    '{"Event_Type":"view"}',
    '{"inner":{"event_type":"view"}}',
    '{"event_type":7}',
]
_BAD_COUNTS = [
    None,
    "",
    "{}",
    '[{"view":1}]',
    '{"view":2.5}',
    '{"view":"3"}',
    '{"view":null}',
]
_BAD_COUNTS += ['{"view":1,"cart":', '{"view":9223372036854775808}', '{"cart":-4,"":2}']
_CELL_VALUES = [
    "1",
    "2",
    "3",
    "17",
    "007",
    "0",
    "",
    "n/a",
    "2.5",
    "-1",
    "+1",
    " 1",
    "9" * 20,
    "٣",
]
_VERDICTS = ["scraping", "fraud", "ordinary", None, "Fraud", "fraud ", "unclear"]
_SCRAPED_ONLY = (None, "view", 1, 1, "a", "only scraped", 1.0, 1, "scraper")


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows for every table in a data folder, keyed by table name."""
    rng = random.Random(seed)
    events = (
        [_event(rng) for _ in range(900)] + _crawler_events(rng) + _brand_spike_events()
    )
    events += rng.choices(events, k=60)
    exported_events = rng.choices(events, k=150) + [_event(rng) for _ in range(150)] * 2
    return {
        "shop_events": events
        + [(None,) * 9, (None, "view", 1, 1, "a\r\nb", "acme", 1.0, 1, " ")],
        "export_lines": _export_lines(rng, exported_events),
        "event_messages": _messages(
            rng, [_payload(rng, row) for row in exported_events] + _BAD_PAYLOADS
        ),
        "count_messages": _count_messages(rng),
        "history_cells": _history_cells(rng),
        "report_cells": _report_cells(rng),
        "listed_brands": LISTED_BRANDS,
        "app_events": [_event(rng) for _ in range(200)] + [_SCRAPED_ONLY],
        "session_reviews": _reviews(rng),
    }


def _event(rng: random.Random) -> tuple:
    day, user_id = rng.choice(_DAYS), rng.choice(_IDS)
    event_time = time_text(day * DAY + rng.choice(_SECONDS))
    multi_day_id = f"s{user_id}-{rng.randrange(3)}"
    daily_id = f"d{user_id}-{day}"
    shared_id = f"x{(user_id or 0) // 3}"
    session_id = rng.choice([multi_day_id] * 9 + [daily_id] * 3 + [shared_id, None, ""])
    return (
        rng.choice(_BAD_TIMES + _OUTLIER_TIMES) if rng.random() < 0.06 else event_time,
        rng.choice(_TYPES),
        rng.choice(_IDS + [1] * 8),
        rng.choice([None, -1, 3_120_000_000_000_000_001, 3_120_000_000_000_000_002]),
        rng.choice(_CODES),
        rng.choice(_BRANDS),
        rng.choice(_PRICES),
        user_id,
        session_id,
    )


def _crawler_events(rng: random.Random) -> list[tuple]:
    """Generate 20 views per user, spanning 59 seconds for user 101 and 60 seconds for user 102."""
    return [
        (
            time_text(3570 + second),
            "view",
            rng.choice(_IDS),
            None,
            "a",
            "acme",
            1.0,
            user_id,
            session_id,
        )
        for user_id, last_second in [(101, 59), (102, 60)]
        for second, session_id in zip(
            [*range(19), last_second], ["", "bot", None, "BOT"] * 5, strict=True
        )
    ]


def _brand_spike_events() -> list[tuple]:
    """Generate views of one brand in the same hour of the day across multiple days."""
    views_per_day = [4, 0, 4, 9, 1, 4, 0, 12, 13, 30]
    return [
        (time_text(day * DAY + 7200), "view", 2, None, None, "rush", None, None, None)
        for day, view_count in enumerate(views_per_day)
        for _ in range(view_count)
    ]


def _reviews(rng: random.Random) -> list[tuple]:
    reviews = [(_event(rng)[-1], rng.choice(_VERDICTS)) for _ in range(120)]
    reviews += [
        ("scraper", "scraping"),
        ("", "fraud"),
        (None, "fraud"),
        ("unknown", "fraud"),
    ]
    return [(review_id, *review) for review_id, review in enumerate(reviews, start=-5)]


def _field_texts(rng: random.Random, row: tuple) -> list[str]:
    fields = ["" if value is None else str(value).replace("\n", "") for value in row]
    if rng.random() < 0.2:
        fields[rng.choice([2, 3, 6, 7])] = rng.choice(_BAD_NUMBERS)
    return fields


def _export_lines(rng: random.Random, events: list[tuple]) -> list[tuple]:
    swapped_header = HEADER.replace("category_code,brand", "brand,category_code")
    quoted_header = ",".join(f'"{name}"' for name in EVENT_COLUMNS)
    headers = [HEADER, swapped_header, quoted_header, f'{HEADER},"a ""b"""']
    headers += ["x,event_type", "a,a", "a,,b", "", " "]
    header_lines = [(-1, 1, HEADER)] + [
        (file_id, 1, header) for file_id, header in enumerate(headers)
    ]
    records = [_csv_record(rng, row) for row in events]
    records += ["", "", " ", "\t", '""', ",", "# a remark", HEADER, HEADER, ",,,,,,,,"]
    return header_lines + [
        (rng.choice([0, 0, 0, *range(len(headers) + 1)]), line_no, record)
        for line_no, record in enumerate(records, start=2)
    ]


def _csv_record(rng: random.Random, row: tuple) -> str:
    fields = (_field_texts(rng, row) + ["extra", ""])[
        : rng.choice([9] * 10 + [2, 6, 8, 10, 11])
    ]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _payload(rng: random.Random, row: tuple) -> str:
    fields: dict[str, object] = dict(
        zip(EVENT_COLUMNS, _field_texts(rng, row), strict=True)
    )
    if rng.random() < 0.5:
        second = DAY + rng.choice([-3600, -1801, -1800, -2, -1, 0, 1, 1800])
        fields["event_time"] = time_text(second)
        fields["user_id"] = rng.choice([1, "1", "2", 2**63 - 1])
    if rng.random() < 0.1:
        del fields[rng.choice(EVENT_COLUMNS)]
    if rng.random() < 0.1:
        fields = {
            "extra": {"brand": "acme"},
            **dict(sorted(fields.items())),
            "brand": None,
        }
    return json.dumps(fields, indent=rng.choice([None] * 9 + [1]))


def _messages(rng: random.Random, values: list, keys: tuple = (None,)) -> list[tuple]:
    arrival_seconds = [
        -600,
        -2,
        -0.001,
        0,
        0,
        1.999,
        2,
        4,
        4.000001,
        6,
        600,
        600.000001,
        1200,
        1801,
    ]
    rows = [(8, 5, datetime_at(DAY), None, None)]
    for i, value in enumerate(values + rng.choices(values, k=len(values) // 2)):
        partition = rng.choice([0, 0, 1, 7])
        offset = 300 * i + rng.randrange(3)
        rows.append(
            (
                partition,
                offset,
                datetime_at(DAY + rng.choice(arrival_seconds)),
                rng.choice(keys),
                value,
            )
        )
    return rows


def _count_messages(rng: random.Random) -> list[tuple]:
    event_types = ["view", "cart", "purchase", "VIEW"]
    counts = [
        {event_type: rng.randint(1, 3) for event_type in rng.sample(event_types, 2)}
        for _ in range(30)
    ]
    keys = ("event_type_agg",) * 12 + (None, "", "event_type_agg ", "EVENT_TYPE_AGG")
    return _messages(
        rng, [json.dumps(count) for count in counts] + _BAD_COUNTS * 2, keys
    )


def _cells(
    rng: random.Random, row_keys: list, families: list, qualifiers: list
) -> list[tuple]:
    key_choices = [row_keys, families, qualifiers, [-1, 5, 6, 2**62]]
    versions = {
        tuple(map(rng.choice, key_choices)): rng.choice(_CELL_VALUES)
        for _ in range(150)
    }
    cells = [(*cell_key, value) for cell_key, value in versions.items()]
    return cells + rng.choices(cells, k=20)


def _history_cells(rng: random.Random) -> list[tuple]:
    row_keys = [
        f"{epoch_ms_at(DAY + second)} ms"
        for second in [-60, -2, 0, 2, 4, 7, 11, 600, 3 * DAY]
    ]
    row_keys += [
        str(epoch_ms_at(0)),
        "latest",
        "12 ms",
        f"{epoch_ms_at(0)} ms\n",
        "0000000000000 ms",
    ]
    return _cells(
        rng,
        row_keys,
        ["events"] * 5 + ["debug"],
        ["view", "cart", "purchase", "VIEW", ""],
    )


def _report_cells(rng: random.Random) -> list[tuple]:
    qualifiers = ["view_count", "cart_count", "purchase_count", "remark"]
    brands = ["acme", "acme ", "ACME", "", 'o "neil", ltd', "café", "gone"]
    return _cells(rng, brands, ["report"] * 4 + ["draft"], qualifiers)
