"""Test message encoding, decoding and validation. The malformed payloads are synthetic."""

import json

from clickledger.operators import messages
from tests.comparing import assert_rows
from tests.samples import event, make_events_df, make_df, message, make_messages_df


def test_inspect_events_reports_rejection_reasons(spark):
    expected_reasons = {
        None: "empty",
        "": "empty",
        " ": "not_object",
        "null": "not_object",
        '[{"event_type":"view"}]': "not_object",
        "{'event_type':'view'}": "not_object",
        '{"event_type":"view","brand":"cut': "not_object",
        '{"event_type":"view","other":NaN}': "not_object",
        '{"event_type":"view","other":"raw\ttab"}': "not_object",
        "{}": "no_event_type",
        '{"event_type":null}': "no_event_type",
        '{"EVENT_TYPE":"view"}': "no_event_type",
        '{"event_type":""}': None,
        '\n{"event_type":"wishlist","price":"n/a","_unparsed":"x"}': None,
    }
    inspected_df = messages.inspect_events(
        make_messages_df(spark, [message(0, 0, v) for v in expected_reasons])
    )
    assert_rows(inspected_df.select("msg_value", "reason"), expected_reasons.items())


def test_event_message_has_nine_string_fields_and_null_key(spark):
    row = event(
        3, product_id=103, category_id=2000000000000000003, brand='é"\x01\n', price=15.0
    )
    expected_payload = (
        '{"event_time":"2024-01-01 00:00:03 UTC","event_type":"view","product_id":"103",'
        '"category_id":"2000000000000000003","category_code":"","brand":"é\\"\\u0001\\n",'
        '"price":"15.00","user_id":"","user_session":""}'
    )
    assert_rows(
        messages.encode_events(make_events_df(spark, [row])), [(None, expected_payload)]
    )


def test_event_encoding_round_trip(spark):
    rows = [
        ("soon", "", -(2**63), 2**63 - 1, " a.b", 'a,"b"\\', -3.5, None, "😀\r\n"),
        (
            "2024-01-01 00:00:00 UTC",
            "cart",
            1,
            None,
            "",
            "",
            None,
            1730000000000000001,
            "s",
        ),
    ] * 2
    assert_rows(
        messages.decode_events(messages.encode_events(make_events_df(spark, rows))),
        rows,
    )


def test_encodes_one_message_per_window_regardless_of_partitioning(spark):
    event_types = ["view", "cart", "VIEW", "", "😀", "ﬁ"]
    rows = [(2000, event_type, n) for n, event_type in enumerate(event_types, start=1)]
    counts_df = make_df(
        spark, rows, "window_end_ms long, event_type string, event_count long"
    )
    counts_by_type = dict(sorted((event_type, n) for _, event_type, n in rows))
    expected_payload = json.dumps(
        counts_by_type, ensure_ascii=False, separators=(",", ":")
    )
    latest_df = messages.get_latest_count_messages(
        messages.encode_counts(counts_df.repartition(5))
    )
    assert_rows(latest_df, [(2000, "event_type_agg", expected_payload)])


def test_chart_counts_are_zero_if_missing_and_null_if_malformed(spark):
    payloads = ['{"view":3,"other":9}', "{}", '{"view":"3"}', '{"view":1,"cart":null}']
    rows = [
        message(n, 0, payload, "event_type_agg") for n, payload in enumerate(payloads)
    ]
    wrong_key_rows = [message(8, 0, "{}"), message(9, 0, "{}", "event_type_agg ")]
    points_df = messages.build_chart_points(
        make_messages_df(spark, rows + wrong_key_rows)
    )
    malformed_point = (False, None, None, None)
    assert_rows(
        points_df.drop("msg_partition", "received_ms"),
        [
            (0, True, 3, 0, 0),
            (1, True, 0, 0, 0),
            (2, *malformed_point),
            (3, *malformed_point),
        ],
    )
