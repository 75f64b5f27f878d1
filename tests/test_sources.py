"""Test reading and writing tables, topics and CSV files."""

from datetime import date
from hashlib import sha256
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickledger import session
from clickledger.schema import CELL_SCHEMA, DEFAULT_BRANDS
from clickledger.sources import exports, tables, topics
from clickledger.sources.cells import CellTable, get_current_values
from clickledger.sources.dataset import ShopData, create_brand_list
from clickledger.sources.folders import Folder
from tests.comparing import assert_rows
from tests.measuring import measure_output_rows
from tests.samples import HEADER, make_events_df, make_df, write_csv


def test_table_self_overwrite_preserves_existing_readers(spark, tmp_path):
    table = tables.Table(spark, tmp_path, "id BIGINT")
    assert_rows(table.read(), [])
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 10))
    table.append(spark.range(1))
    assert_rows(table.read(), [(10,), (11,), (0,)])
    table.clear()
    assert_rows(table.read(), [])
    assert_rows(snapshot_df, [(0,), (1,)])


def test_failed_overwrite_leaves_table_unchanged(spark, tmp_path):
    table = tables.Table(spark, tmp_path)
    table.replace(spark.range(1), tag="first")
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()), tag="second"
        )
    assert_rows(table.read(), [(0,)])
    assert table.has_tag("first")
    assert not table.has_tag("second")
    table.replace(spark.range(5, 6))
    assert_rows(table.read(), [(5,)])


def test_append_does_not_commit_files_staged_by_failed_write(spark, tmp_path):
    table = tables.Table(spark, tmp_path)
    table.append(spark.range(1))
    spark.range(7, 8).write.parquet(
        f"{table.location()}/_temporary/0/task_20240101_0001_m_000000"
    )
    table.append(spark.range(1, 2))
    assert_rows(table.read(), [(0,), (1,)])


def test_retention_only_deletes_generations_written_by_same_instance(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "KEPT_GENERATIONS", 2)
    (tmp_path / "notes.txt").write_text("not part of the table")
    tables.Table(spark, tmp_path).replace(spark.range(1))
    table = tables.Table(spark, tmp_path)
    for _ in range(4):
        table.replace(spark.range(1))
    remaining_names = sorted(path.name for path in tmp_path.iterdir())
    assert remaining_names == [
        "generation=1",
        "generation=4",
        "generation=5",
        "notes.txt",
    ]


def test_replace_days_overwrites_only_target_partitions(spark, tmp_path):
    schema = "event_date DATE, n BIGINT"
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    table = tables.DailyTable(spark, str(tmp_path), schema, sort_by=["n"])
    table.replace_days(
        make_df(spark, [(day1, 1), (day2, 2), (day2, 3), (day3, 4)], schema)
    )
    table.replace_days(make_df(spark, [(day2, 20)], schema))
    assert_rows(table.read(), [(day1, 1), (day2, 20), (day3, 4)])
    table.replace_days(
        make_df(spark, [(day1, 10), (day2, 99)], schema), days=[day1, day3]
    )
    assert_rows(table.read(), [(day1, 10), (day2, 20)])


@pytest.mark.parametrize("stored_version", [-7, 2**62, 2**63 - 1])
def test_upsert_supersedes_any_stored_version(spark, tmp_path, stored_version):
    existing_cells = [("a", "f", name, stored_version, "old") for name in ("x", "y")]
    table = CellTable(spark, tmp_path)
    table.replace(make_df(spark, existing_cells, CELL_SCHEMA))
    for value in ("z first", "new"):
        table.upsert(
            make_df(spark, [("a", "f", "x", 0, value)], CELL_SCHEMA).drop("version_ms")
        )
    assert_rows(
        get_current_values(table.read()),
        [("a", "f", "x", "new"), ("a", "f", "y", "old")],
    )


def test_folder_topic_assigns_unique_message_ids(spark, tmp_path):
    topic = topics.open_topic(spark, str(tmp_path / "topic"))
    assert_rows(topic.read(), [])
    for _ in range(2):
        topic.publish(
            make_df(spark, [("k", "v")] * 3, "msg_key string, msg_value string")
        )
    ids_df = topic.read().select("msg_partition", "msg_offset").distinct()
    assert ids_df.count() == topic.read().count() == 6


def test_missing_topic_archive_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="event_messages"):
        ShopData(spark, str(tmp_path)).event_topic()


def test_parses_kafka_url_into_connector_options(spark):
    topic = topics.open_topic(
        spark, "kafka://one:9092,two:9092/events?maxOffsetsPerTrigger=5"
    )
    expected = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }
    assert expected.items() <= topic.read_options.items()
    assert topic.write_options["topic"] == "events"


def test_kafka_record_round_trip(spark):
    rows = [(None, "é", None), ("key", None, {"window_end_ms": "2000"})]
    messages_df = make_df(
        spark, rows, "msg_key string, msg_value string, headers map<string,string>"
    )
    records_df = topics.to_kafka_records(messages_df)
    assert records_df.dtypes == [
        ("key", "binary"),
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    consumed_df = records_df.withColumns(
        {
            "partition": F.lit(0),
            "offset": F.lit(1),
            "timestamp": F.current_timestamp(),
            "headers": F.concat("headers", "headers"),
        }
    )
    assert_rows(
        topics.from_kafka_records(consumed_df).select(messages_df.columns), rows
    )


def test_csv_reader_maps_fields_by_position_and_flags_malformed_rows(spark, tmp_path):
    # The malformed lines are synthetic test data.
    folder = write_csv(
        tmp_path / "export.csv",
        "any,other,names",
        't,view,1,9223372036854775807,"a,b","say ""hi""",1e2,-3, s ',
        "",
        't,cart,1.73E+18,,"",b,"12,50",3,s',
        "t,cart",
        "t,cart,1,2,c,b,3,4,s,surplus",
    )
    events_df = exports.read_checked_events_csv(spark, folder)
    assert events_df.filter("malformed").count() == 3
    assert_rows(
        events_df.drop("source_file"),
        [
            ("t", "view", 1, 2**63 - 1, "a,b", 'say "hi"', 100.0, -3, " s ", False),
            ("t", "cart", None, None, None, "b", None, 3, "s", True),
            ("t", "cart", *[None] * 7, True),
            ("t", "cart", 1, 2, "c", "b", 3.0, 4, "s", True),
        ],
    )


def test_only_first_line_of_multi_split_file_is_header(spark, tmp_path):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    small_split_session.conf.set("spark.sql.files.openCostInBytes", "0")
    write_csv(tmp_path / "large.csv", HEADER, *["row", HEADER, ""] * 40)
    write_csv(tmp_path / "below" / "small one.csv", "a,b", "1,2")
    lines_df = exports.read_export_lines(small_split_session, str(tmp_path))
    expected_data = [
        (False, "row", 40),
        (False, HEADER, 40),
        (False, "", 40),
        (False, "1,2", 1),
    ]
    expected_headers = [(True, HEADER, 1), (True, "a,b", 1)]
    assert_rows(
        lines_df.groupBy("is_header", "line_text").count(),
        expected_headers + expected_data,
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_blank_lines_are_preserved_as_data_or_headers(spark, tmp_path, multiline):
    files = {
        "a": [HEADER, " ", "row", "\t", " ", ""],
        "b": [" ", "row", " "],
        "c": ["", "", "row"],
    }
    for name, lines in files.items():
        write_csv(tmp_path / name, *lines)
    lines_df = exports.read_export_lines(spark, str(tmp_path), multiline)
    expected = [
        (name, n == 0, line)
        for name, lines in files.items()
        for n, line in enumerate(lines)
    ]
    assert_rows(lines_df.withColumn("file_id", F.right("file_id", F.lit(1))), expected)


@pytest.fixture
def broken_records(tmp_path):
    """Write a CSV of synthetic three-line records and return its folder and the expected rows."""
    records = [
        f'{n},"{sha256(bytes(n)).hexdigest()}\n""\r\nend",x' for n in range(3000)
    ]
    folder = write_csv(tmp_path / "broken.csv", HEADER, *records)
    return folder, [(True, HEADER), *[(False, record) for record in records]]


def test_records_within_split_are_not_shuffled_or_materialized(spark, broken_records):
    folder, expected = broken_records
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    small_split_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    with measure_output_rows(spark) as output_row_counts:
        lines_df = exports.read_export_lines(
            small_split_session, folder, multiline=True
        )
        assert_rows(lines_df.drop("file_id"), expected)
    assert 0 < sum(output_row_counts) < len(expected) / 10
    assert lines_df.sparkSession is small_split_session
    assert lines_df.rdd.getNumPartitions() >= 8


def test_records_stay_intact_when_split_size_changes_between_scans(
    spark, broken_records
):
    folder, expected = broken_records
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    lines_df = exports.read_export_lines(reader_session, folder, multiline=True)
    reader_session.conf.set("spark.sql.files.maxPartitionBytes", "17000")
    assert_rows(lines_df.drop("file_id"), expected)


def test_unclosed_quote_ends_at_file_boundary(spark, tmp_path):
    files = {"a": ["h", '"open\nrest'], "b": ['"h\ni"', "row"], "c": ['"h\nrest']}
    for name, lines in files.items():
        write_csv(tmp_path / name, *lines)
    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.files.minPartitionNum", "1")
    lines_df = exports.read_export_lines(
        single_partition_session, str(tmp_path), multiline=True
    )
    expected = [
        (name, n == 0, line)
        for name, lines in files.items()
        for n, line in enumerate(lines)
    ]
    assert_rows(lines_df.withColumn("file_id", F.right("file_id", F.lit(1))), expected)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = ["a\r\nb", "\r", "\n", " a ", "\t", '"', '""', "a\\", '\\"']
    texts += ["#a", "null", "a,b", "\x00"]
    rows = [
        (text, text, 2**63 - 1, None, text, text, 0.1 + 0.2, -1, text) for text in texts
    ]
    assert_rows(
        exports.write_events_csv(make_events_df(spark, rows), str(tmp_path)).read(),
        rows,
    )
    assert_rows(exports.read_events_csv(spark, str(tmp_path)), rows)


def test_default_brand_list_is_numbered_in_order(spark):
    assert_rows(create_brand_list(spark), enumerate(DEFAULT_BRANDS, start=1))


def test_scratch_space_uses_shared_folder_and_cleans_up_on_exit(spark):
    with session.scratch_space(spark):
        file = session.materialize(spark.range(1)).inputFiles()[0]
        assert Path(session.get_shared_folder(spark)) in Path(file).parents
    assert not Folder(spark, file).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
