"""Test the physical plan properties that let queries scale to large, skewed data."""

import re

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from tests.compare import assert_same_rows
from tests.tables import action, at, list_data_files, day, message, write_tables
from tidegauge.functions.timeparts import SLOT, WEEK
from tidegauge.jobs.daily_copy import copy_by_day
from tidegauge.jobs.feed_merge import CLEAN_FEED, merge_duplicates
from tidegauge.operators import dimensions
from tidegauge.operators.messaging import compute_reply_latencies
from tidegauge.plans import all_plans
from tidegauge.session import session_settings
from tidegauge.sinks.partitioned import PartitionedTable, create_empty_df
from tidegauge.sources.filters import filter_by_ingest_time, build_pruning_columns
from tidegauge.sources.warehouse import Warehouse
from tidegauge.streaming.closing import UserSessions
from tidegauge.streaming.loads import DimensionTotals
from tidegauge.streaming.tallies import HourlyAudience

PLANS = all_plans()


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def find_file_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line]


def sum_plan_metric(df, node_name: str, metric: str) -> int:
    """Run the query and sum a Spark SQL metric over nodes whose name starts with `node_name`."""

    def sum_tree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_tree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_tree(node.plan())
        value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_name)
            else 0
        )
        return value + sum(
            sum_tree(node.children().apply(n)) for n in range(node.children().size())
        )

    df.collect()
    return sum_tree(df._jdf.queryExecution().executedPlan())


def count_scanned_rows(df) -> int:
    return sum_plan_metric(df, "Scan parquet", "numOutputRows")


def count_shuffled_rows(df) -> int:
    return sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


@pytest.fixture(scope="module")
def verbose(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return session


@pytest.mark.parametrize(
    "name, tables, shuffles",
    [
        ("user_day_messages", 1, 2),
        ("daily_app_share", 2, 2),
        ("sticky_factor", 1, 2),
        ("slot_metrics", 2, 2),
        ("slot_alert_backtest", 2, 3),
        ("segment_slot_alerts", 1, 3),
        ("trimmed_slot_fences", 2, 3),
        ("segment_cube", 1, 3),
        ("rolling_active_users", 1, 4),
        ("dimension_cube", 2, 5),
        ("dimension_totals_single_count", 2, 4),
        ("heavy_user_outliers", 2, 4),
        ("alert_threshold_sweep", 3, 6),
    ],
)
def test_each_table_is_scanned_once_with_bounded_shuffles(
    spark, awkward, name, tables, shuffles
):
    plan = get_executed_plan(PLANS[name](spark, awkward))
    assert len(find_file_scans(plan)) == tables
    assert len(re.findall(r"- Exchange ", plan)) <= shuffles
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize("users, tasks", [(200, 6), (800, 24)])
def test_dimension_totals_partition_count_scales_with_users(
    warehouse, monkeypatch, users, tasks
):
    monkeypatch.setattr(dimensions, "ROWS_PER_VOTE_TASK", 100)
    sources = warehouse(
        feed_actions=[action("2025-01-01", user) for user in range(users)],
        message_actions=[message("2025-01-01", user, 0) for user in range(users)],
    )
    totals = dimensions.deduplicated_dimension_totals(sources.feed, sources.messages)
    assert re.search(rf"user_id#\w+, {tasks}\), REPARTITION", get_executed_plan(totals))
    assert_same_rows(
        totals.drop("event_date", "dimension"),
        [(value, users, users, 0, users, users) for value in ("iOS", "male", "30")],
    )


def test_reply_latencies_scan_messages_once(spark, awkward):
    latencies = compute_reply_latencies(Warehouse.in_folder(spark, awkward).messages)
    assert len(find_file_scans(get_executed_plan(latencies))) == 1


@pytest.mark.parametrize(
    "name",
    ["feed_daily_metrics", "dimension_cube", "sticky_factor", "slot_outlier_stats"],
)
def test_unused_columns_are_pruned(verbose, awkward, name):
    for scan in find_file_scans(get_executed_plan(PLANS[name](verbose, awkward))):
        assert not re.search("source|ingested_at", scan.split("ReadSchema")[1])


def test_jobs_prune_date_partitions_of_daily_copy(spark, awkward, tmp_path):
    copy_by_day(Warehouse.in_folder(spark, awkward), tmp_path)
    # Corrupt a Saturday partition that none of these plans needs, so that reading it fails.
    corrupt_files = [
        file
        for file in list_data_files(tmp_path)
        if "event_date=2024-12-21" in file.parts
    ]
    assert len(corrupt_files) == 2
    for file in corrupt_files:
        file.write_bytes(b"junk, made up for this test")
    names = (
        "feed_daily_metrics",
        "dimension_cube",
        "slot_pace_check",
        "alert_segment_drilldown",
    )
    for name in names:
        assert_same_rows(PLANS[name](spark, tmp_path), PLANS[name](spark, awkward))


def test_slot_and_ingest_time_filters_skip_most_rows_of_daily_copy(
    spark, warehouse, tmp_path
):
    fridays = [at("2025-01-03") - weeks_ago * WEEK for weeks_ago in range(8)]
    rows = [
        action(start + n * SLOT / 50, n % 7) for start in fridays for n in range(4800)
    ]
    rows += [
        action(start + 76 * SLOT, ingested="2025-01-03 23:00") for start in fridays
    ]
    sources = warehouse(feed_actions=rows, message_actions=[message("2025-01-03")])
    with session_settings(spark, {"parquet.page.row.count.limit": "100"}):
        copy_by_day(sources, tmp_path)

    for name in ("slot_outlier_stats", "slot_pace_check", "alert_segment_drilldown"):
        assert 0 < count_scanned_rows(PLANS[name](spark, tmp_path)) < len(rows) / 10
    since = at("2025-01-03 18:00")
    new_df = filter_by_ingest_time(Warehouse.in_folder(spark, tmp_path).activity, since)
    assert_same_rows(
        new_df.select(sources.feed.columns), filter_by_ingest_time(sources.feed, since)
    )
    assert count_scanned_rows(new_df) < new_df.count() + 100 * (len(fridays) + 1)


def test_app_report_scans_each_table_once(spark, awkward, monkeypatch):
    df_class, plans = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    plans.append(get_executed_plan(PLANS["app_report_text"](spark, awkward)))
    assert len(find_file_scans("\n".join(plans))) == 2


def test_activation_does_not_shuffle_raw_rows(spark, tmp_path):
    likes = [action(at("2025-01-01") + n * SLOT / 50, 1, "like") for n in range(3000)]
    folder = write_tables(tmp_path, feed_actions=[*likes, action("2025-01-01 09:00")])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(PLANS["new_user_activation"](spark, folder)) < 30


def test_merge_duplicates_uses_single_shuffle(spark, warehouse):
    incoming = warehouse(feed_actions=[action("2025-01-01")] * 2).feed.withColumns(
        build_pruning_columns()
    )
    merged = merge_duplicates(
        create_empty_df(spark, CLEAN_FEED), incoming, {day("2025-01-01"): 2}
    )
    assert get_executed_plan(merged).count("- Exchange ") == 1


def test_sessions_job_reads_batch_only_twice(spark, warehouse, tmp_path):
    job = UserSessions(spark, tmp_path)
    read_count = spark.sparkContext.accumulator(0)
    batch = job.transform(warehouse(feed_actions=[action("2025-01-01")]))
    job.write_batch(
        batch.rdd.map(lambda row: read_count.add(1) or row).toDF(batch.schema), 0
    )
    assert read_count.value == 2


def test_closed_sessions_are_not_scanned_by_next_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    job, scanned = UserSessions(spark, tmp_path), []
    closed_rows = [action("2025-01-01", user) for user in range(100)]
    sources = warehouse(
        feed_actions=[*closed_rows, action("2025-01-02")],
        message_actions=[message("2025-01-02")],
    )
    job.write_batch(job.transform(sources), 0)
    absorb = job.absorb
    monkeypatch.setattr(
        job,
        "absorb",
        lambda state, batch: scanned.append(count_scanned_rows(state))
        or absorb(state, batch),
    )
    job.write_batch(
        job.transform(warehouse(feed_actions=[action("2025-01-02 00:05")])), 1
    )
    assert (job.result().count(), scanned) == (100, [1])


@pytest.mark.parametrize("job_type", [DimensionTotals, HourlyAudience])
def test_late_row_upsert_does_not_shuffle_unaffected_users(
    spark, warehouse, tmp_path, job_type
):
    job = job_type(spark, tmp_path)
    sources = warehouse(
        feed_actions=[action("2025-01-01 12:00", user) for user in range(2000)]
    )
    job.write_batch(job.transform(sources), 0)
    late_batch = job.transform(warehouse(message_actions=[message("2025-01-01 12:00")]))
    assert count_shuffled_rows(job.upsert(job.table.read(), late_batch, 1)) < 100


def test_subtotals_for_new_day_are_scanned_about_once(spark, warehouse, tmp_path):
    job = DimensionTotals(spark, tmp_path)
    users = range(30_000)
    job.write_batch(job.transform(warehouse(feed_actions=[action("2025-01-01")])), 0)
    sources = warehouse(
        feed_actions=[
            action("2025-01-01"),
            *(action("2025-01-02", user) for user in users),
        ],
        message_actions=[message("2025-01-02", user, 0) for user in users],
    )
    with session_settings(spark, job.settings):
        totals = job.upsert(job.table.read(), job.transform(sources), 1)
    assert count_scanned_rows(totals) < 1.5 * job.subtotals.of(1).count()


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    offset = when(col("id") % 3 == 0, 0).otherwise(col("id") % 4 + 1).cast("int")
    df = session.range(0, 150_000, 1, 8).withColumn(
        "event_date", date_add(lit(day("2025-01-01")), offset)
    )
    PartitionedTable(session, tmp_path, dict(df.dtypes)).replace(df)
    assert len(list_data_files(tmp_path / "event_date=2025-01-01")) > 1
