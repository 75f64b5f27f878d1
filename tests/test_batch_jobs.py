"""Tests for how batch jobs update stored tables, with a focus on idempotent reruns."""

import json
import re
from datetime import date

import pytest

from clickledger.plans import brand_report, event_log, exports, purge, quality
from clickledger.plans.catalog import ProductCatalog
from clickledger.sources.cells import CellTable
from clickledger.sources.dataset import ShopData, create_brand_list
from clickledger.sources.exports import read_events_csv
from clickledger.sources.tables import Table
from clickledger.sources.topics import FolderTopic
from tests import small_export
from tests.comparing import assert_rows
from tests.measuring import measure_scanned_rows
from tests.samples import (
    DAY,
    HEADER,
    event,
    make_events_df,
    make_df,
    message,
    make_messages_df,
    epoch_ms_at,
    payload,
    write_csv,
)


@pytest.fixture
def csv_path(tmp_path):
    return write_csv(tmp_path / "exports" / "day.csv", *small_export.LINES)


@pytest.fixture
def report(spark, tmp_path):
    return CellTable(spark, tmp_path / "report")


def test_refresh_fully_overwrites_previous_report(
    spark, odd_dir, csv_path, report, capsys
):
    report.replace(ShopData(spark, odd_dir).report_cells())
    assert brand_report.refresh_report(spark, csv_path, report) == 1
    assert_rows(brand_report.read_report(report.read()), small_export.REPORT)
    assert report.read().count() == 7
    stdout = capsys.readouterr().out
    assert "user_session: string" in stdout
    assert stdout.index("samsung") < stdout.index("apple") < stdout.index("cart_count")


def test_single_column_is_refreshed_and_served_in_list_order(spark, csv_path, report):
    brand_report.refresh_report(spark, csv_path, report, show=False)
    brands = ["samsung"] * 9 + ["", None]
    events_df = make_events_df(
        spark, [event(brand=b) for b in brands] + [event(0, "cart", brand="msi")]
    )
    for _ in range(2):
        assert brand_report.refresh_column(events_df, report, "view") == 2
    brand_list_df = create_brand_list(spark, ["sony", "samsung", "msi"])
    result_df = brand_report.lookup_report(report.read(), brand_list_df)
    assert result_df.collect() == [
        (1, "sony", 0, 0, 0),
        (2, "samsung", 9, 1, 1),
        (3, "msi", 1, 1, 0),
    ]
    with pytest.raises(ValueError, match="wishlist"):
        brand_report.refresh_column(events_df, report, "wishlist")


def test_extract_overwrites_previous_output_and_is_readable_by_csv_jobs(
    spark, csv_path, tmp_path
):
    path = str(tmp_path / "extract")
    for brands in (["samsung"], ["msi", "apple"]):
        exports.extract_brands(
            read_events_csv(spark, csv_path), create_brand_list(spark, brands), path
        )
    assert_rows(
        read_events_csv(spark, path).groupBy("brand").count(),
        [("msi", 2), ("apple", 1)],
    )


def test_report_and_publish_scans_for_headers_once(spark, tmp_path, report):
    records = ["t,view,1,2,a,msi,3,4,s"] * 2000
    input_dir = write_csv(tmp_path / "in" / "day.csv", HEADER, *records)
    topic = FolderTopic(spark, tmp_path / "topic")
    with measure_scanned_rows(spark) as input_counts:
        exports.report_and_publish(spark, input_dir, report, topic, show=False)
    # One shared scan to find the headers, plus one scan per job.
    assert sum(input_counts) // len(records) == 3
    assert_rows(brand_report.read_report(report.read()), [("msi", len(records), 0, 0)])
    assert topic.read().count() == len(records)


def test_report_and_publish_handles_malformed_lines(spark, tmp_path, report):
    # The malformed files are synthetic test data.
    row = "x,view,,,,msi"
    write_csv(
        tmp_path / "in" / "odd.csv", "a,b", row, row, "", " ", " ", "a,b", ",cart"
    )
    write_csv(tmp_path / "in" / "no header.csv", "", row)
    write_csv(tmp_path / "in" / "blank header.csv", " ", row)
    write_csv(tmp_path / "in" / "only a header.csv", "a,view,c,d,e,msi")
    write_csv(tmp_path / "in" / "empty.csv")
    topic = FolderTopic(spark, tmp_path / "topic")
    exports.report_and_publish(spark, str(tmp_path / "in"), report, topic, show=False)
    assert_rows(brand_report.read_report(report.read()), [("msi", 4, 0, 0)])
    expected = ['{"a":"x","b":"view"}', '{"a":" ","b":null}'] * 2
    expected += ['{"a":"a","b":"b"}', '{"a":"","b":"cart"}', '{" ":"x"}']
    assert_rows(topic.read().select("msg_value"), [(value,) for value in expected])


@pytest.mark.parametrize("multiline", [False, True])
def test_report_and_publish_writes_no_rows_for_empty_file(
    spark, tmp_path, report, multiline
):
    input_dir = write_csv(tmp_path / "in" / "empty.csv")
    topic = FolderTopic(spark, tmp_path / "topic")
    exports.report_and_publish(
        spark, input_dir, report, topic, show=False, multiline=multiline
    )
    assert_rows(report.read(), [])
    assert_rows(topic.read(), [])


def test_report_and_publish_detects_multiline_record_boundaries_once(
    spark, tmp_path, report
):
    records = ['t,view,1,2,"a\nb",msi,3,4,s'] * 2000
    input_dir = write_csv(tmp_path / "in" / "day.csv", HEADER, *records)
    small_split_spark = spark.newSession()
    small_split_spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    topic = FolderTopic(spark, tmp_path / "topic")
    with measure_scanned_rows(spark) as input_counts:
        exports.report_and_publish(
            small_split_spark, input_dir, report, topic, show=False, multiline=True
        )
    # Two shared scans to find the record boundaries, plus one scan per job.
    assert sum(input_counts) // (2 * len(records)) == 4
    assert_rows(brand_report.read_report(report.read()), [("msi", len(records), 0, 0)])
    assert topic.read().count() == len(records)


@pytest.mark.parametrize("name", ["b", "b\nc", "b\n" * 40])
def test_report_and_publish_handles_malformed_multiline_records(
    spark, tmp_path, report, name
):
    # The malformed files are synthetic test data.
    row = '"x\r\ny",view,,,,msi'
    write_csv(tmp_path / "in" / "odd.csv", f'a,"{name}"\r', row, row, "", " ", ",cart")
    write_csv(tmp_path / "in" / "no header.csv", "", row)
    write_csv(tmp_path / "in" / "only a header.csv", "a,view,c,d,e,msi")
    write_csv(tmp_path / "in" / "empty.csv")
    small_split_spark = spark.newSession()
    small_split_spark.conf.set("spark.sql.files.maxPartitionBytes", "30")
    input_dir = str(tmp_path / "in")
    topic = FolderTopic(spark, tmp_path / "topic")
    exports.report_and_publish(
        small_split_spark, input_dir, report, topic, show=False, multiline=True
    )
    assert_rows(brand_report.read_report(report.read()), [("msi", 3, 0, 0)])
    expected_fields = [
        ("x\r\ny", "view"),
        ("x\r\ny", "view"),
        (" ", None),
        ("", "cart"),
    ]
    expected = [
        (json.dumps({"a": a, name: b}, separators=(",", ":")),)
        for a, b in expected_fields
    ]
    assert_rows(topic.read().select("msg_value"), expected)


def test_each_file_is_published_with_its_own_header(spark, tmp_path):
    write_csv(
        tmp_path / "in" / "one.csv", "a,b", '1," x,""y"""', "", "2", ",", "3,4,5", "a,b"
    )
    write_csv(tmp_path / "in" / "two.csv", '"b",a,c', "6,7,8")
    write_csv(tmp_path / "in" / "repeated.csv", "a,a", "0,0")
    write_csv(tmp_path / "in" / "unnamed.csv", "a,", "0,0")
    topic = FolderTopic(spark, tmp_path / "topic")
    exports.publish_exports(spark, str(tmp_path / "in"), topic)
    expected = [
        '{"a":"1","b":" x,\\"y\\""}',
        '{"a":"2","b":null}',
        '{"a":"","b":""}',
        '{"a":"3","b":"4"}',
        '{"a":"a","b":"b"}',
        '{"b":"6","a":"7","c":"8"}',
    ]
    assert_rows(
        topic.read().select("msg_key", "msg_value"),
        [(None, value) for value in expected],
    )


def test_merge_inserts_only_missing_copies_and_is_idempotent(spark, tmp_path):
    existing_event = event(0, brand="")
    undated_event = event(event_time="soon")
    new_event = event(DAY)
    table = event_log.event_table(spark, tmp_path)
    event_log.append_events(
        table, make_events_df(spark, [existing_event, undated_event, undated_event])
    )
    incoming_df = make_events_df(
        spark, [event(0)] * 3 + [undated_event, new_event, new_event]
    )
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    merge_stats_df = event_log.merge_events(table, incoming_df)
    assert_rows(
        merge_stats_df, [(first_day, 1, 2, 3), (second_day, 0, 2, 2), (None, 2, 0, 2)]
    )
    merge_stats_df = event_log.merge_events(table, incoming_df)
    assert_rows(
        merge_stats_df, [(first_day, 3, 0, 3), (second_day, 2, 0, 2), (None, 2, 0, 2)]
    )


def test_late_events_backfill_catalog_without_overwriting_newer_values(spark, tmp_path):
    newer_events = [
        event(50, product_id=1, brand="new", category_code="", price=float("nan"))
    ]
    late_events = [
        event(10, product_id=1, brand="old", category_code=code, price=2.0)
        for code in "ba"
    ]
    catalog = ProductCatalog(spark, tmp_path)
    for batch in (newer_events, late_events, late_events):
        catalog.merge(make_events_df(spark, batch))
    assert_rows(
        catalog.read(), [(1, epoch_ms_at(10), epoch_ms_at(50), None, "b", "new", 2.0)]
    )


def test_strict_quarantine_raises_after_storing_rejected_messages(spark, tmp_path):
    table = Table(spark, tmp_path)
    valid_message = message(0, 0, payload())
    quality.quarantine_messages(
        make_messages_df(spark, [valid_message]), table, strict=True
    )
    mixed_df = make_messages_df(spark, [valid_message, message(1, 0, "{")])
    with pytest.raises(quality.RejectedMessagesError):
        quality.quarantine_messages(mixed_df, table, strict=True)
    assert_rows(table.read(), [(0, 1, "not_object", "{")])


def test_reconcile_matches_unquoted_json_numbers_to_export_text(spark):
    export_rows = [(False, "t,view,1.73E+18,,,,,-0,1.50")]
    lines_df = make_df(spark, export_rows, "is_header boolean, line_text string")
    json_payload = """{"event_time": "t", "event_type": "view",
               "product_id": 1.73E+18, "user_id": -0, "user_session": 1.50}"""
    result_df = quality.reconcile(
        lines_df, make_messages_df(spark, [message(0, 0, json_payload)])
    )
    assert_rows(result_df, [("t", "view", 1, 1, 1, 0, 0)])


def test_purge_repairs_stale_report_and_is_idempotent(spark, report, tmp_path):
    retained_events = [
        event(0, brand="a"),
        event(event_time="soon", brand="a", user_session="good"),
    ]
    type_by_brand = {"a": "wishlist", "b": "cart"}
    abusive_events = [
        event(DAY, event_type, brand=brand, user_session="bad")
        for brand, event_type in type_by_brand.items()
    ]
    log_table = event_log.event_table(spark, tmp_path / "log")
    sessions_df = make_df(spark, [("bad",)], "user_session string")
    with pytest.raises(FileNotFoundError):
        purge.purge_sessions(log_table, report, sessions_df)
    event_log.append_events(
        log_table, make_events_df(spark, retained_events + abusive_events)
    )

    for expected_removed in ([("a", 1), ("b", 1)], []):
        brand_report.reconcile_report(
            make_events_df(spark, retained_events + abusive_events), report
        )
        assert_rows(
            purge.purge_sessions(log_table, report, sessions_df), expected_removed
        )
        assert_rows(log_table.read().drop("event_date"), retained_events)
        assert_rows(
            brand_report.read_report(report.read()), [("a", 2, 0, 0), ("b", 0, 0, 0)]
        )
    paths_before = sorted(tmp_path.rglob("*"))
    purge.purge_sessions(log_table, report, sessions_df)
    assert sorted(tmp_path.rglob("*")) == paths_before
