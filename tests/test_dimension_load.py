"""Tests for partition overwrites and retries in daily, backfill, recovery and incremental loads."""

import pytest

from tests.compare import assert_same_rows
from tests.faults import stopping_at
from tests.tables import action, at, list_data_files, day, message
from tidegauge.jobs import dimension_load as load
from tidegauge.session import CHECKPOINT_DIR_KEY, session_settings
from tidegauge.sinks.catalog import OVERWRITE_MODE_KEY
from tidegauge.sinks.ledger import MarkerStore
from tidegauge.sources.schemas import DIMENSION_TOTALS_SCHEMA, SchemaError, to_ddl

DAYS = [day(f"2025-01-0{n}") for n in range(1, 5)]
AS_OF = at("2025-01-03 13:00")


@pytest.fixture(scope="module")
def sources(warehouse):
    """Build source tables where day n has n views and only day 2 has a successful load."""
    runs = [
        (
            1,
            "dimension_load",
            at("2025-01-02 13:00"),
            1,
            at("2025-01-02 13:00"),
            None,
            None,
        ),
        (2, "dimension_load", AS_OF, 1, AS_OF, None, "failed"),
        (3, "dimension_load", AS_OF, 2, AS_OF, None, "success"),
    ]
    feed = [action(f"{date} 12:00") for date in DAYS for _ in range(date.day)]
    return warehouse(feed_actions=feed, job_runs=runs)


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that reads sorted (day of month, measure) pairs from the target table."""

    def read_measure(measure="views"):
        rows = (
            load.get_totals_table(spark, tmp_path)
            .read()
            .filter("dimension = 'os'")
            .collect()
        )
        return sorted((row.event_date.day, row[measure]) for row in rows)

    return read_measure


def test_daily_load_into_new_target_is_idempotent(spark, sources, stored, tmp_path):
    for _ in range(2):
        assert load.load_yesterday(sources, tmp_path, AS_OF) == DAYS[1]
    assert stored() == [(2, 2)]
    assert dict(spark.read.parquet(str(tmp_path)).dtypes) == DIMENSION_TOTALS_SCHEMA


def test_partition_without_feed_rows_is_cleared(sources, warehouse, stored, tmp_path):
    load.backfill(sources, tmp_path)
    load.load_yesterday(
        warehouse(message_actions=[message("2025-01-02")]), tmp_path, AS_OF
    )
    assert stored() == [(1, 1), (3, 3), (4, 4)]


def test_retry_overwrites_partial_output(sources, stored, tmp_path):
    load.backfill(sources, tmp_path)
    # Simulate a truncated file left by an interrupted load.
    (tmp_path / "event_date=2025-01-02" / "part-cut-short.parquet").write_bytes(b"PAR1")
    load.load_yesterday(sources, tmp_path, AS_OF)
    assert stored() == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_backfill_overwrites_only_requested_date_range(
    sources, warehouse, stored, tmp_path
):
    assert load.backfill(sources, tmp_path, first=DAYS[1]) == DAYS[1:]
    assert load.backfill(warehouse(), tmp_path, first=DAYS[0], last=DAYS[2]) == []
    assert stored() == [(4, 4)]


def test_supports_catalog_table_target(spark, sources, warehouse, tmp_path):
    target = "catalog:default.daily_totals"
    assert load.load_arrivals(sources, target) == DAYS
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}):
            assert load.load_arrivals(sources, target) == []
    load.backfill(
        warehouse(feed_actions=[action("2025-01-03")]), target, DAYS[1], DAYS[2]
    )
    assert_same_rows(
        spark.sql(
            "SELECT day(event_date), views FROM daily_totals WHERE dimension = 'os'"
        ),
        [(1, 1), (3, 1), (4, 4)],
    )
    assert load.get_totals_table(spark, target).read().columns == list(
        DIMENSION_TOTALS_SCHEMA
    )
    assert spark.conf.get(OVERWRITE_MODE_KEY, None) is None


def test_rejects_unpartitioned_catalog_table(spark, sources):
    spark.sql(
        f"CREATE TABLE flat_totals ({to_ddl(DIMENSION_TOTALS_SCHEMA)}) USING parquet"
    )
    with pytest.raises(SchemaError, match="not partitioned by event_date"):
        load.load_yesterday(sources, "catalog:flat_totals", AS_OF)


def test_recovery_resumes_with_pending_days(sources, stored, tmp_path):
    def recover():
        return load.recover(sources, tmp_path, DAYS[0], DAYS[-1], days_per_pass=1)

    with stopping_at(MarkerStore, "record", call=2):
        recover()
    assert recover() == DAYS[2:]
    assert recover() == []
    assert stored() == [(1, 1), (3, 3), (4, 4)]


def test_incremental_load_rewrites_only_affected_partitions(
    warehouse, stored, tmp_path
):
    sources = warehouse(
        feed_actions=[action("2025-01-01"), action("2025-01-02")],
        message_actions=[message("2025-01-02", ingested=AS_OF)],
    )
    assert load.load_arrivals(sources, tmp_path, until=AS_OF) == DAYS[:2]
    assert stored("messages_sent") == [(1, 0), (2, 0)]
    unaffected_files = list_data_files(tmp_path / "event_date=2025-01-01")

    with stopping_at(MarkerStore, "record"):
        load.load_arrivals(sources, tmp_path)
    assert load.load_arrivals(sources, tmp_path) == [DAYS[1]]
    assert stored("messages_sent") == [(1, 0), (2, 1)]

    files = list_data_files(tmp_path)
    assert load.load_arrivals(sources, tmp_path) == []
    assert load.load_arrivals(sources, tmp_path, until=at("2025-01-02")) == []
    assert unaffected_files < files == list_data_files(tmp_path)


def test_incremental_load_includes_new_row_at_high_watermark(
    warehouse, stored, tmp_path
):
    first_row, tied_row = (
        action(date, ingested=AS_OF) for date in ("2025-01-01", "2025-01-02")
    )
    assert load.load_arrivals(warehouse(feed_actions=[first_row]), tmp_path) == DAYS[:1]
    updated_sources = warehouse(feed_actions=[first_row, tied_row])
    assert load.load_arrivals(updated_sources, tmp_path) == DAYS[:2]
    assert load.load_arrivals(updated_sources, tmp_path) == []
    assert stored() == [(1, 1), (2, 1)]
