"""Tests that sink writes are idempotent, recover from failures and preserve unrelated data."""

import json

import pytest

from tests.compare import assert_same_rows
from tests.tables import list_data_files, day
from tidegauge.sinks.ledger import MarkerStore
from tidegauge.sinks.outbox import Outbox
from tidegauge.sinks.partitioned import PartitionedTable, StepTable
from tidegauge.sinks.snapshots import RETAINED_OLD_VERSIONS, SnapshotTable
from tidegauge.sources.schemas import SchemaError, to_ddl

SCHEMA = {"id": "bigint", "event_date": "date"}
FIRST = day("2025-01-01")
SECOND = day("2025-01-02")
THIRD = day("2025-01-03")


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), to_ddl(SCHEMA)).coalesce(1)


def test_replace_overwrites_only_target_partitions(spark, frame, tmp_path):
    table = PartitionedTable(spark, tmp_path, SCHEMA)
    assert table.replace(frame((1, FIRST), (2, SECOND), (3, THIRD))) == [
        FIRST,
        SECOND,
        THIRD,
    ]
    untouched_files = list_data_files(tmp_path / f"event_date={FIRST}")

    table.replace(frame((20, SECOND)), covering=[SECOND, THIRD])

    assert_same_rows(table.read(), [(1, FIRST), (20, SECOND)])
    assert_same_rows(spark.read.parquet(str(tmp_path)), table.read())
    assert_same_rows(table.read([SECOND, day("2030-01-01")]), [(20, SECOND)])
    assert untouched_files <= list_data_files(tmp_path)


def test_failed_write_preserves_existing_rows(spark, frame, tmp_path):
    table = PartitionedTable(spark, tmp_path, SCHEMA)
    table.replace(frame((1, FIRST)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            frame((0, FIRST)).selectExpr("1 div id AS id", "event_date"), [FIRST]
        )
    assert_same_rows(table.read(), [(1, FIRST)])


def test_replace_rejects_directory_with_unrelated_files(spark, frame, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(SchemaError, match="not partitioned"):
        PartitionedTable(spark, tmp_path, SCHEMA).replace(frame((1, FIRST)))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_create_rejects_schema_mismatch(spark, frame, tmp_path):
    mismatched_schema = {"name": "string", "event_date": "date"}
    PartitionedTable(spark, tmp_path / "ours", SCHEMA).create()
    frame((1, FIRST)).write.partitionBy("event_date").parquet(str(tmp_path / "theirs"))
    for name in ("ours", "theirs"):
        with pytest.raises(SchemaError):
            PartitionedTable(spark, tmp_path / name, mismatched_schema).create()
        PartitionedTable(spark, tmp_path / name, SCHEMA).create()


def test_insert_missing_adds_each_key_once(spark, frame, tmp_path):
    table = PartitionedTable(spark, tmp_path, SCHEMA)
    table.insert_missing(frame((1, FIRST)), ["id"])
    initial_files = list_data_files(tmp_path)
    table.insert_missing(
        frame((1, FIRST), (2, FIRST), (3, SECOND)), ["id"], [FIRST, SECOND]
    )
    assert_same_rows(table.read(), [(1, FIRST), (2, FIRST), (3, SECOND)])
    assert initial_files < list_data_files(tmp_path)


def test_insert_missing_ignores_temporary_files_from_aborted_append(
    spark, frame, tmp_path
):
    orphaned_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    )
    frame((1, FIRST)).write.partitionBy("event_date").parquet(str(orphaned_task_dir))
    table = PartitionedTable(spark, tmp_path, SCHEMA)
    table.insert_missing(frame((1, FIRST)), ["id"])
    assert_same_rows(table.read(), [(1, FIRST)])


def test_repeated_step_overwrites_its_previous_output(spark, frame, tmp_path):
    table = StepTable(spark, tmp_path, SCHEMA)
    for step, row in ((0, (1, FIRST)), (1, (2, FIRST)), (1, (3, FIRST))):
        table.put(frame(row), step)
    assert_same_rows(table.read(), [(1, FIRST), (3, FIRST)])


def test_uncommitted_snapshot_is_not_visible(spark, frame, tmp_path):
    interrupted_table = SnapshotTable(spark, tmp_path, SCHEMA)
    assert_same_rows(interrupted_table.read(), [])
    interrupted_table.write(frame((1, FIRST)), batch_id=4)
    interrupted_table.draft(frame((2, FIRST)))

    reopened_table = SnapshotTable(spark, tmp_path, SCHEMA)
    assert reopened_table.latest().note == {"batch_id": 4}
    reopened_table.write(reopened_table.read().union(frame((3, FIRST))))
    assert_same_rows(reopened_table.read(), [(1, FIRST), (3, FIRST)])


def test_retention_only_expires_snapshots_from_current_run(spark, frame, tmp_path):
    SnapshotTable(spark, tmp_path, SCHEMA).write(frame((0, FIRST)))
    previous_run_paths = set(tmp_path.iterdir())
    table = SnapshotTable(spark, tmp_path, SCHEMA)
    for _ in range(RETAINED_OLD_VERSIONS + 3):
        table.write(table.read())
    assert previous_run_paths < set(tmp_path.iterdir())
    assert (
        len(set(tmp_path.iterdir()) - previous_run_paths) == 1 + RETAINED_OLD_VERSIONS
    )
    assert_same_rows(table.read(), [(0, FIRST)])


def test_marker_store_round_trips_arbitrary_strings(spark, tmp_path):
    entries = {"2025-01-03T13:00:00", "s3a://bucket/in/../a b", "_hidden", "100%"}
    for entry in [*entries, *entries]:
        MarkerStore(spark, tmp_path).record(entry)
    assert MarkerStore(spark, tmp_path).entries() == entries
    assert "100%" in MarkerStore(spark, tmp_path) and "100" not in MarkerStore(
        spark, tmp_path
    )


def test_outbox_does_not_overwrite_existing_message(spark, tmp_path):
    for text in ("first\nwording", "second wording"):
        messages_df = spark.createDataFrame(
            [("report", text)], "subject string, text string"
        )
        Outbox(spark, tmp_path, "news").post(FIRST, messages_df)
    (file,) = list_data_files(tmp_path)
    assert json.loads(file.read_text()) == {
        "message_id": "news/2025-01-01/report",
        "text": "first\nwording",
    }
