"""Test that copy, load and merge jobs never lose or duplicate rows, even when interrupted."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import stopping_at
from tests.tables import action, at, list_data_files, day, message, write_tables
from tidegauge import Warehouse
from tidegauge.jobs import feed_merge, summaries
from tidegauge.jobs.daily_copy import copy_by_day
from tidegauge.jobs.errors import ReconciliationError
from tidegauge.jobs.export_ingest import ExportIngest
from tidegauge.jobs.feed_merge import DeduplicatedFeed
from tidegauge.operators.estimates import users_from_sketches
from tidegauge.plans.ingest import FEED_REDELIVERY_MERGE_SQL, feed_redelivery_merge
from tidegauge.sinks.ledger import MarkerStore
from tidegauge.sinks.partitioned import PartitionedTable
from tidegauge.sinks.snapshots import SnapshotTable
from tidegauge.sources.exports import read_export_lines
from tidegauge.sources.schemas import PRUNING_FIELDS

HEADER = "user_id\ttime\taction\tgender\tage\tos\tsource"
LINE = "5\t2025-01-01 10:00:00\tview\t1\t30\tiOS\tads"


def test_daily_copy_matches_source_after_failure_and_retry(spark, warehouse, tmp_path):
    row_with_nulls = (
        None,
        at("2025-01-02"),
        None,
        None,
        None,
        None,
        None,
        at("2025-01-09"),
    )
    feed = [action("2025-01-01 23:59:59.999999", os="")] * 2 + [row_with_nulls]
    messages = [message("2025-01-01", None, None)]
    sources = warehouse(feed_actions=feed, message_actions=messages)

    with stopping_at(PartitionedTable, "replace", call=2):
        copy_by_day(sources, tmp_path)
    copy_by_day(sources, tmp_path)

    target = Warehouse.in_folder(spark, tmp_path)
    assert_same_rows(target.feed.drop(*PRUNING_FIELDS), feed)
    assert_same_rows(target.messages.drop(*PRUNING_FIELDS), messages)
    assert list_data_files(tmp_path / "feed_actions.parquet" / "event_date=2025-01-02")


def test_daily_copy_fails_on_partition_row_count_mismatch(warehouse, tmp_path):
    copy_by_day(warehouse(feed_actions=[action("2025-01-01")]), tmp_path)
    with pytest.raises(
        ReconciliationError, match="feed on 2025-01-01 has 0 rows, its copy 1"
    ):
        copy_by_day(warehouse(feed_actions=[action("2025-01-02")]), tmp_path)


def test_export_files_are_loaded_exactly_once(spark, tmp_path):
    export_dir = tmp_path / "files"
    job = ExportIngest(spark, tmp_path / "target")
    export_dir.mkdir()
    # The truncated line is synthetic test data.
    (export_dir / "a.tsv").write_text("\n".join([HEADER, LINE, LINE, "5\t2025-"]))

    def load():
        return job.load(read_export_lines(spark, str(export_dir)))

    with stopping_at(PartitionedTable, "insert_missing", call=2):
        load()
    assert load().count() == 4
    (export_dir / "b.tsv").write_text(LINE)
    assert load().count() == 1

    uri_a, uri_b = (f"file:{export_dir}/{name}" for name in ("a.tsv", "b.tsv"))
    stored = job.actions.read().select("file_name", "line_id", "user_id")
    assert_same_rows(stored, [(uri_a, 2, 5), (uri_a, 3, 5), (uri_b, 1, 5)])
    assert_same_rows(job.quarantine.read(), [(uri_a, 4, "5\t2025-", "bad_shape")])
    receipts = job.receipts.read().drop("loaded_on", "checksum")
    assert_same_rows(receipts, [(uri_a, 4, 2, 1, 1), (uri_b, 1, 1, 0, 0)])


def test_ingest_allows_reused_names_skips_moved_files_and_rejects_modified_files(
    spark, tmp_path
):
    job = ExportIngest(spark, tmp_path / "target")

    def load(folder, *lines):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / "feed.tsv").write_text("\n".join(lines))
        return job.load(read_export_lines(spark, f"{tmp_path}/{folder}")).count()

    assert [load("one", LINE), load("two", HEADER, LINE), load("moved", LINE)] == [
        1,
        2,
        0,
    ]
    with pytest.raises(ReconciliationError, match="one/feed.tsv has changed"):
        load("one", LINE, LINE)
    assert job.actions.read().count() == 2


def test_no_receipt_is_written_on_line_count_mismatch(
    spark, warehouse, tmp_path, monkeypatch
):
    sources = warehouse(feed_export_lines=[(1, "a.tsv", LINE), (2, "a.tsv", "")])
    job = ExportIngest(spark, tmp_path)
    monkeypatch.setattr(job.quarantine, "insert_missing", lambda *args, **kwargs: None)
    with pytest.raises(
        ReconciliationError, match="a.tsv has 2 lines, but 1 good and 0 bad"
    ):
        job.load(sources.table("feed_export_lines"))
    assert job.receipts.read().count() == 0


@pytest.mark.parametrize(
    "stop",
    [(SnapshotTable, "commit"), (PartitionedTable, "replace"), (MarkerStore, "record")],
)
def test_merge_is_idempotent_after_failure_at_any_step(
    spark, warehouse, tmp_path, stop
):
    def merge(delivery_id, *rows):
        DeduplicatedFeed(spark, tmp_path).merge(
            warehouse(feed_actions=list(rows)).feed, delivery_id
        )

    old = action("2025-01-01")
    anonymous = action("2025-01-02", None, os=None)
    redelivered = action("2025-01-02", None, os=None, ingested="2025-01-05")
    merge("first", old, redelivered)
    untouched_files = list_data_files(tmp_path / "event_date=2025-01-01")

    with stopping_at(*stop):
        merge("second", anonymous, anonymous)
    merge("third", redelivered)
    merge("second", anonymous, anonymous)
    merge("first", old, redelivered)

    assert_same_rows(
        DeduplicatedFeed(spark, tmp_path).read(), [(*old, 1), (*anonymous, 4)]
    )
    assert untouched_files <= list_data_files(tmp_path)


def test_merge_splits_large_partition_into_small_tasks_even_for_one_late_row(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(feed_merge, "MOST_ROWS_PER_TASK", 100)
    user_rows = [
        action(at("2025-01-01") + dt.timedelta(seconds=n)) for n in range(3000)
    ]
    target = DeduplicatedFeed(spark, tmp_path)
    for delivery_id, rows in (("day", user_rows), ("late", user_rows[:1])):
        target.merge(warehouse(feed_actions=rows).feed, delivery_id)
        file_times = [
            pq.read_table(file)["time"].to_pylist()
            for file in list_data_files(tmp_path)
        ]
        assert max(map(len, file_times)) < 300
        assert all(times == sorted(times) for times in file_times)
    assert_same_rows(
        target.read(), [(*user_rows[0], 2), *((*row, 1) for row in user_rows[1:])]
    )


def test_merge_deduplicates_rows_with_nulls_when_partitions_are_split(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feed_merge, "MOST_ROWS_PER_TASK", 7)
    feed = [
        action(
            time,
            user,
            kind,
            gender=None,
            age=None,
            os=None,
            source=None,
            ingested=ingested,
        )
        for time in (
            "1969-12-31 23:59",
            "2025-01-01",
            "2025-01-01 23:59:59.999999",
            "2025-01-02",
        )
        for user in (None, 1)
        for kind in (None, "", "view", "View")
        for ingested in ("2025-01-02", "2025-01-02", "2025-01-05")
    ]
    folder = write_tables(tmp_path, feed_actions=feed)
    cutoffs_with_empty_batches = [at("2025-01-01"), at("2025-01-03"), at("2025-01-04")]
    merged = feed_redelivery_merge(spark, folder, cutoffs_with_empty_batches)
    assert (
        assert_matches_sql(merged, folder, FEED_REDELIVERY_MERGE_SQL) == len(feed) // 3
    )


def test_first_seen_upsert_backdates_on_late_rows_and_is_retry_safe(
    spark, warehouse, tmp_path
):
    recent = warehouse(
        feed_actions=[action("2025-01-05", source=None), action("2025-01-05", None)]
    )
    late = warehouse(message_actions=[message("2025-01-02", source=None)])
    summaries.upsert_first_seen(recent.activity, tmp_path)

    with stopping_at(SnapshotTable, "commit"):
        summaries.upsert_first_seen(late.activity, tmp_path)
    stored = SnapshotTable(spark, tmp_path, summaries.FIRST_SEEN_SCHEMA).read()
    assert_same_rows(stored, [(1, None, day("2025-01-05"), day("2025-01-05"))])

    for _ in range(2):
        stored = summaries.upsert_first_seen(late.activity, tmp_path)
        assert_same_rows(stored, [(1, None, day("2025-01-02"), day("2025-01-05"))])


def test_daily_sketches_roll_up_to_weekly_user_counts(warehouse, tmp_path):
    for date, users in (
        ("2024-12-31", [1, 2]),
        ("2025-01-01", [9]),
        ("2025-01-01", [2, 3, None]),
    ):
        feed = warehouse(feed_actions=[action(date, user) for user in users]).feed
        sketches = summaries.store_user_sketches(feed, tmp_path)
    weekly_users = users_from_sketches(sketches).filter("grain = 'week'")
    assert_same_rows(weekly_users, [("week", day("2024-12-30"), 3)])
