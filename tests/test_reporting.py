"""Tests for the content and idempotency of the report and alert jobs."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.faults import stopping_at
from tests.tables import action, at, list_data_files, day, message
from tidegauge import Warehouse
from tidegauge.functions.timeparts import DAY, WEEK
from tidegauge.jobs import dashboard, reporting
from tidegauge.jobs.errors import ReconciliationError
from tidegauge.jobs.summaries import upsert_first_seen
from tidegauge.sinks.outbox import Outbox

MORNING = at("2025-01-03 11:00")
EVENING = at("2025-01-03 19:10")
JOBS = {
    "feed_report": reporting.feed_report,
    "app_report": reporting.app_report,
    "slot_alert": reporting.alert_check,
}


@pytest.fixture
def posted(spark, tmp_path):
    outboxes = [Outbox(spark, tmp_path, topic) for topic in JOBS]
    return lambda: sorted(
        row.text for outbox in outboxes for row in outbox.read().collect()
    )


@pytest.fixture
def charts(spark, tmp_path):
    return lambda topic: spark.read.parquet(reporting.chart_path(tmp_path, topic))


def test_feed_report_is_posted_once_per_day(warehouse, posted, charts, tmp_path):
    feed = [action("2025-01-02", n % 3) for n in range(1600)]
    feed += [action("2025-01-02", kind="like")] * 200 + [action("2025-01-03 09:00")]
    sources = warehouse(feed_actions=feed)

    with stopping_at(Outbox, "post"):
        reporting.feed_report(sources, tmp_path, MORNING)
    for as_of in (MORNING, at("2025-01-03 11:05")):
        reporting.feed_report(sources, tmp_path, as_of)

    assert posted() == [
        "Feed report for 2025-01-02\nDAU: 3\nViews: 1,600\nLikes: 200\nCTR: 12%"
    ]
    assert_same_rows(
        charts("feed_report").select("name", "metric"),
        [("dau", 3.0), ("views", 1600.0), ("likes", 200.0), ("ctr", 0.125)],
    )
    reporting.feed_report(sources, tmp_path, MORNING + DAY)
    assert len(posted()) == 2


def test_app_report_handles_year_boundary(warehouse, posted, charts, tmp_path):
    sources = warehouse(
        feed_actions=[action("2024-12-28", n) for n in range(4)]
        + [action("2025-01-02", 0), action("2025-01-02", 9), action(MORNING, 50)],
        message_actions=[message("2025-01-02", 20)],
    )
    for _ in range(2):
        reporting.app_report(sources, tmp_path, MORNING)

    (text,) = posted()
    assert text.splitlines() == [
        "App report for 2025-01-02",
        "Monthly users: 2, previously 4, change -50%",
        "Weekly users: 2, previously 4, change -50%",
        "Daily users: 3, previously 4, change -25%",
        "New users from ads: 1, previously 4, change -75%",
        "New organic users: 1",
        "Sticky factor: 40%",
        "Share using the feed: 67%",
        "Share using the messenger: 33%",
    ]
    assert_same_rows(
        charts("app_report").filter("chart = 'dau'").drop("chart", "run_date"),
        [(day("2024-12-28"), 6, 52, 4.0), (day("2025-01-02"), 4, 1, 3.0)],
    )


def test_app_report_skips_empty_months_and_supports_first_seen_table(
    warehouse, tmp_path
):
    visits = {"2024-06-01": [5], "2024-09-09": [1, 2, 3, 4], "2025-01-02": [1, 7]}
    sources = warehouse(
        feed_actions=[action(t, user) for t in visits for user in visits[t]]
    )
    kpis = reporting.app_report(sources, tmp_path, MORNING)
    assert_same_rows(
        kpis.filter("kpi IN ('mau', 'new_ads')").select(
            "kpi", "current_value", "previous_value"
        ),
        [("mau", 2.0, 4.0), ("new_ads", 1.0, None)],
    )

    first_seen_path = f"{tmp_path}/first_seen"
    with pytest.raises(FileNotFoundError):
        reporting.app_report(sources, tmp_path, MORNING, first_seen_path)
    upsert_first_seen(sources.activity, first_seen_path)
    assert_same_rows(
        reporting.app_report(sources, tmp_path, MORNING, first_seen_path), kpis
    )


def test_app_report_rejects_stale_first_seen_table_but_accepts_newer(
    warehouse, tmp_path
):
    old_rows = [action("2024-06-01", 1)]
    first_seen_path = f"{tmp_path}/first_seen"
    new_rows = [
        action("2024-10-01", 2),
        *(action("2025-01-03 10:59", user) for user in (1, 2, 3)),
    ]
    sources = warehouse(
        feed_actions=[*old_rows, *new_rows, action("2025-01-03 11:01", 4)]
    )
    upsert_first_seen(warehouse(feed_actions=old_rows).activity, first_seen_path)
    with pytest.raises(ReconciliationError, match="is behind"):
        reporting.app_report(sources, tmp_path, MORNING, first_seen_path)

    upsert_first_seen(sources.activity, first_seen_path)
    kpis = reporting.app_report(sources, tmp_path, MORNING, first_seen_path)
    assert_same_rows(kpis.filter("kpi = 'new_ads'").select("current_value"), [(1.0,)])


def test_chart_tables_are_stored_in_date_order(spark, awkward, tmp_path):
    reporting.feed_report(Warehouse.in_folder(spark, awkward), tmp_path, MORNING)
    (file,) = list_data_files(tmp_path / "charts")
    dates = pq.ParquetFile(file).read()["date"].to_pylist()
    assert dates == sorted(dates) and dates[0].year < dates[-1].year


def test_export_overwrites_all_previous_series(warehouse, tmp_path):
    dashboard.export_series(warehouse(feed_actions=[action("2024-06-01")]), tmp_path)
    messages = [
        message("2025-01-01", 1),
        message("2025-01-01", 2),
        message("2024-12-31", 1),
    ]
    exported_df = dashboard.export_series(warehouse(message_actions=messages), tmp_path)
    assert_same_rows(
        exported_df.filter("series NOT LIKE '%share'"),
        [
            ("dau", day("2024-12-31"), 1, 1.0),
            ("dau", day("2025-01-01"), 2, 2.0),
            ("new_organic", day("2024-12-31"), 1, 1.0),
            ("new_organic", day("2025-01-01"), 2, 1.0),
        ],
    )


def test_alert_is_posted_once_per_metric_across_retries(warehouse, posted, tmp_path):
    slot = at("2025-01-03 19:00")
    baseline = [
        action(slot - weeks_ago * WEEK) for weeks_ago in range(8) for _ in range(4)
    ]
    sources = warehouse(feed_actions=baseline + [action(slot)] * 5)
    for _ in range(2):
        results_df = reporting.alert_check(
            sources, tmp_path, EVENING, dashboard_url="https://example.com/board"
        )
    assert results_df.count() == 4
    assert posted() == [
        "Metric views count: current value 9.00, median 4.00, deviation 125.00%.\n"
        "A probable outlier in the slot from 2025-01-03 19:00:00.\n"
        "Dashboard: https://example.com/board"
    ]


def test_concurrent_jobs_can_share_output_dir(spark, awkward, tmp_path):
    def run_job(job):
        job(Warehouse.in_folder(spark, awkward), tmp_path, EVENING)

    with ThreadPoolExecutor() as pool:
        list(pool.map(run_job, JOBS.values()))
    assert {
        row.topic for row in spark.read.json(f"{tmp_path}/outbox").collect()
    } == set(JOBS)


@pytest.mark.parametrize("job", JOBS.values())
def test_empty_input_posts_no_messages(warehouse, posted, tmp_path, job):
    assert job(warehouse(), tmp_path, EVENING).count() == 0
    assert posted() == []
