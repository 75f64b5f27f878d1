"""Test streaming jobs with out-of-order data, restarts and replayed micro-batches."""

import random
from pathlib import Path

import pytest

from clickledger.operators.messages import encode_counts, get_latest_count_messages
from clickledger.plans.brand_report import read_report
from clickledger.portable_sql import load_sql
from clickledger.sources.cells import HistoryTable
from clickledger.sources.tables import Table
from clickledger.sources.topics import FolderTopic
from clickledger.streaming import queries
from clickledger.streaming.keyed_table import KeyedTable
from clickledger.streaming.recent_activity import RecentActivity
from tests import odd_shop
from tests.comparing import assert_matches_sql, assert_rows
from tests.samples import datetime_at, make_df, write_rows

REJECTED_SQL = load_sql("clickledger.plans", "quarantine_event_messages")


class StreamHarness:
    """A file-backed topic with one micro-batch per delivery, plus a folder for the consuming job."""

    def __init__(self, spark, folder: Path):
        self.job_folder = str(folder / "job")
        self._files = folder / "topic"
        self._topic = FolderTopic(spark, self._files, {"maxFilesPerTrigger": "1"})
        self._deliveries = 0

    def deliver(self, rows):
        self._deliveries += 1
        write_rows(self._files / f"{self._deliveries}.parquet", "event_messages", rows)

    def stream(self):
        return self._topic.stream()

    def in_disorder(self, job_factory, rows):
        """Process rows in random order over three runs, replaying the last batch on each restart."""
        rows = random.Random(7).sample(rows, len(rows))
        for run_index in range(3):
            self.deliver(rows[run_index::3])
            job = job_factory(self.job_folder).catch_up(self.stream())
            if run_index < 2:
                lose_last_commit(job)
        return job


def lose_last_commit(job):
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and commit."""
    commits_dir = Path(job.path("progress"), "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def load_streaming_sql(name):
    return load_sql("clickledger.streaming", name)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def history(spark, tmp_path):
    return HistoryTable(spark, tmp_path / "history")


@pytest.fixture
def counts(spark, tmp_path):
    return FolderTopic(spark, tmp_path / "counts")


@pytest.fixture
def opened(monkeypatch):
    """Record the input files of each table read."""
    files_per_read, original_load = [], Table._load

    def spy_load(*args, **kwargs):
        df = original_load(*args, **kwargs)
        files_per_read.append(df.inputFiles())
        return df

    monkeypatch.setattr(Table, "_load", spy_load)
    return files_per_read


def test_points_without_window_are_ordered_by_arrival(spark, feed, odd_dir):
    rows = odd_shop.generate_tables()["count_messages"]
    series_df = feed.in_disorder(
        lambda folder: RecentActivity(spark, folder), rows
    ).series()
    assert_matches_sql(
        series_df.drop("window_end_ms"),
        odd_dir,
        load_streaming_sql("recent_activity_job"),
    )


def test_republished_window_replaces_existing_point(spark, feed, counts):
    schema = "window_end_ms long, event_type string, event_count long"
    job = RecentActivity(spark, feed.job_folder)
    for window_end_ms, view_count in [(2000, 1), (4000, 2), (4000, 5)]:
        counts.publish(
            encode_counts(make_df(spark, [(window_end_ms, "view", view_count)], schema))
        )
        job.catch_up(counts.stream())
    assert_rows(job.series().select("point_no", "view_count"), [(1, 1), (2, 5)])
    assert_rows(job.totals(), [(6, 0, 0)])


def test_keyed_table_prunes_partitions_and_compacts_safely(spark, tmp_path):
    def make_batch_df(*rows):
        return make_df(spark, rows, "at BIGINT, n BIGINT")

    table = KeyedTable(
        spark, tmp_path, "at BIGINT, n BIGINT", ["at"], time="at", slot_length=10
    )
    table.upsert(make_batch_df((-5, 1), (5, 1), (6, 1), (15, 1), (95, 1)), 0)
    table.upsert(make_batch_df((5, 2)), 1)
    table.upsert(make_batch_df((5, 3)), 2)
    table.compact()
    assert_rows(table.read(), [(-5, 1), (5, 3), (6, 1), (15, 1), (95, 1)])
    assert_rows(table.read(start=16), [(95, 1)])
    matched_df = table.near(make_batch_df((5, 0), (7, 0)), batch_id=2, matching=["at"])
    assert_rows(matched_df, [(5, 2)])
    assert all("/slot=0/" in file for file in matched_df.inputFiles())
    plan = matched_df._jdf.queryExecution().analyzed().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")
    scanned_files = table.near(
        make_batch_df((5, 0)), batch_id=3, matching=["at"], reach=1
    ).inputFiles()
    assert {Path(file).parent.name for file in scanned_files} == {
        "slot=-10",
        "slot=0",
        "slot=10",
    }
    multi_slot_df = make_batch_df(*[(time, 0) for time in range(15, 2000, 10)])
    assert_rows(
        table.near(multi_slot_df, batch_id=3, matching=["at"]), [(15, 1), (95, 1)]
    )
    assert_rows(table.since(15, batch_id=3), [(15, 1), (95, 1)])
