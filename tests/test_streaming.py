"""Tests that streaming results are independent of batch boundaries, source lag and restarts."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import stopping_at
from tests.tables import action, at, day, message, write_table, write_tables
from tidegauge import Warehouse
from tidegauge.functions.timeparts import SLOT, WEEK
from tidegauge.operators.outliers import AlertRule
from tidegauge.operators.sessions import SESSIONS
from tidegauge.plans import ingest, streams
from tidegauge.sinks import batch_log
from tidegauge.sinks.outbox import Outbox
from tidegauge.sinks.partitioned import PartitionedTable
from tidegauge.sinks.snapshots import SnapshotTable
from tidegauge.sources.schemas import SchemaError, to_ddl
from tidegauge.streaming.arrivals import ArrivalVolume
from tidegauge.streaming.closing import (
    AlertOutbox,
    ArrivalOrder,
    WatermarkJob,
    WatermarkState,
    SlotAlerts,
    SlotMetrics,
    UserSessions,
)
from tidegauge.streaming.inbox import read_inbox_streams
from tidegauge.streaming.loads import DimensionTotals, QueueIngest
from tidegauge.streaming.tallies import FeedDailyMetrics, HourlyAudience, NewUsers

JOBS = {
    SlotMetrics: streams.STREAM_SLOT_METRICS_SQL,
    SlotAlerts: streams.STREAM_SLOT_ALERTS_SQL,
    UserSessions: streams.STREAM_USER_SESSIONS_SQL,
    FeedDailyMetrics: streams.STREAM_FEED_DAILY_METRICS_SQL,
    HourlyAudience: streams.STREAM_HOURLY_AUDIENCE_SQL,
    NewUsers: streams.STREAM_NEW_USERS_SQL,
    DimensionTotals: streams.STREAM_DIMENSION_TOTALS_SQL,
    ArrivalVolume: streams.STREAM_ARRIVAL_VOLUME_SQL,
    QueueIngest: ingest.MESSAGE_QUEUE_INGEST_SQL,
}


class StreamingJobHarness:
    """Write inbox files and run a job, using a new instance per run to simulate a restart."""

    def __init__(self, spark, base_dir, job_type):
        self.spark = spark
        self.folder = base_dir
        self.job_type = job_type
        self.files = 0

    def deliver(self, **tables):
        for name, rows in tables.items():
            self.files += 1
            write_table(
                self.folder / "inbox" / name / f"{self.files:03d}.parquet", name, rows
            )
        return self

    def run(self, **options):
        job = self.job_type(self.spark, f"{self.folder}/job")
        job.start(
            read_inbox_streams(self.spark, f"{self.folder}/inbox", options)
        ).awaitTermination()
        return job


def make_uneven_batches(job_type):
    """Return three batches with different split points per table, shuffled if the job allows it."""
    rng = random.Random(4)
    tables = generate_edge_case_tables()
    batches = [{}, {}, {}]
    for name, split_fractions in zip(job_type.tables, [(0.5, 0.9), (0.2, 0.7)]):
        rows = rng.sample(tables[name], len(tables[name]))
        if issubclass(job_type, WatermarkJob):
            rows.sort(key=lambda row: row[-1])
        boundaries = [
            0,
            *(int(fraction * len(rows)) for fraction in split_fractions),
            len(rows),
        ]
        for batch, start, end in zip(batches, boundaries, boundaries[1:]):
            batch[name] = rows[start:end]
    return batches


@pytest.mark.parametrize("job_type", JOBS)
def test_batch_reprocessing_is_idempotent(spark, awkward, tmp_path, job_type):
    harness = StreamingJobHarness(spark, tmp_path, job_type)
    first, second, third = make_uneven_batches(job_type)
    harness.deliver(**first).run()
    with stopping_at(job_type, "write_batch", after=True):
        harness.deliver(**second).run()
    job = harness.deliver(**third).run()
    job.caught_up()
    assert_matches_sql(job.result(), awkward, JOBS[job_type])


@pytest.mark.parametrize(
    "job_type, commit", [(SlotAlerts, 2), (UserSessions, 1), (NewUsers, 1)]
)
def test_retry_after_mid_batch_failure_is_idempotent(
    spark, awkward, tmp_path, job_type, commit
):
    harness = StreamingJobHarness(spark, tmp_path, job_type)
    first, second, third = make_uneven_batches(job_type)
    harness.deliver(**first).run()
    with stopping_at(SnapshotTable, "commit", call=commit):
        harness.deliver(**second).deliver(**third).run()
    job = harness.run()
    job.caught_up()
    assert_matches_sql(job.result(), awkward, JOBS[job_type])


def test_interrupted_replay_resumes_from_checkpoint(spark, awkward, tmp_path):
    def replay():
        return FeedDailyMetrics(spark, tmp_path).replay(
            Warehouse.in_folder(spark, awkward)
        )

    with stopping_at(SnapshotTable, "commit", call=2):
        replay()
    assert_matches_sql(replay(), awkward, JOBS[FeedDailyMetrics])
    assert any(
        (tmp_path / "checkpoint" / "state").rglob("*.changelog")
    ), "state is not in RocksDB"


def test_job_processes_live_rows_after_replaying_history(spark, warehouse, tmp_path):
    history = warehouse(feed_actions=[action("2025-01-01 10:00", 1)])
    SlotMetrics(spark, tmp_path).replay(history, complete=False)

    times = ("2025-01-01 10:05", "2025-01-01 12:00")
    for name, row_fn in (("feed_actions", action), ("message_actions", message)):
        write_table(
            tmp_path / "inbox" / name / "live.parquet",
            name,
            [row_fn(t, 2) for t in times],
        )
    job = SlotMetrics(spark, tmp_path)
    job.start(read_inbox_streams(spark, tmp_path / "inbox")).awaitTermination()
    assert_same_rows(
        job.result().filter("name = 'dau'"), [("dau", at("2025-01-01 10:00"), 2.0)]
    )


def test_watermark_waits_for_both_sources_and_ignores_future_event_times(
    spark, tmp_path
):
    def get_dau(job):
        return job.result().filter("name = 'dau'").drop("name")

    harness = StreamingJobHarness(spark, tmp_path, SlotMetrics)
    future_event = action("2025-01-01 18:00", 9, ingested="2025-01-01 10:02")
    harness.deliver(
        feed_actions=[
            action("2025-01-01 10:01", 1),
            future_event,
            action("2025-01-01 12:00", 1),
        ],
        message_actions=[message("2025-01-01 10:03", 2)],
    )
    assert_same_rows(get_dau(harness.run()), [])

    on_time = message("2025-01-01 10:05", 3, ingested="2025-01-01 11:05")
    late = message("2025-01-01 10:05", 4, ingested="2025-01-01 11:05:01")
    job = harness.deliver(
        message_actions=[on_time, late, message("2025-01-01 11:16")]
    ).run()
    assert_same_rows(get_dau(job), [(at("2025-01-01 10:00"), 3.0)])
    assert_same_rows(job.late_rows.read().select("origin", "user_id"), [("message", 4)])


def test_out_of_order_file_fails_batch_unless_quarantined(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, SlotMetrics)
    job = harness.deliver(
        message_actions=[message("2025-01-01"), message("2025-01-02")]
    ).run()
    job.caught_up()
    finalized_rows = job.result().collect()

    with pytest.raises(StreamingQueryException, match="1 row.* came out of order"):
        harness.deliver(
            message_actions=[message("2025-01-01", 5)], feed_actions=[]
        ).run()
    assert job.late_rows.read().isEmpty()
    harness.job_type = partial(SlotMetrics, order=ArrivalOrder(set_aside=True))
    job = harness.run()
    assert_same_rows(job.result(), finalized_rows)
    assert (len(finalized_rows), job.late_rows.read().count()) == (2, 1)


@pytest.mark.parametrize(
    "job_type, options",
    [(SlotMetrics, {}), (ArrivalVolume, {"maxFilesPerTrigger": "1"})],
)
def test_interleaved_files_cause_no_data_loss(
    spark, awkward, tmp_path, job_type, options
):
    harness = StreamingJobHarness(spark, tmp_path, job_type)
    tables = generate_edge_case_tables()
    for writer_id in range(3):
        harness.deliver(
            **{name: tables[name][writer_id::3] for name in job_type.tables}
        )
    job = harness.run(**options)
    job.caught_up()
    assert_matches_sql(job.result(), awkward, JOBS[job_type])


def test_future_event_time_does_not_close_slot_at_end_of_replay(
    spark, warehouse, tmp_path
):
    rows = [
        action("2025-01-01 10:00"),
        action("2025-01-01 18:00", ingested="2025-01-01 11:14"),
    ]
    assert (
        SlotMetrics(spark, tmp_path).replay(warehouse(feed_actions=rows), 1).collect()
        == []
    )


def test_joint_ordering_lets_either_source_close_slot_one_hour_after_it_ends(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark, tmp_path, partial(SlotMetrics, order=ArrivalOrder(joint=True))
    )
    harness.deliver(
        feed_actions=[action("2025-01-01 10:00"), action("2025-01-01 11:15")]
    ).run()
    boundary_event = message("2025-01-01 10:15", 2, ingested="2025-01-01 11:15")
    dau_df = (
        harness.deliver(message_actions=[boundary_event])
        .run()
        .result()
        .filter("name = 'dau'")
    )
    assert_same_rows(dau_df, [("dau", at("2025-01-01 10:00"), 1.0)])


def test_arrival_volume_is_zero_filled_for_stalled_source(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, ArrivalVolume)
    harness.deliver(message_actions=[message("2025-01-01 10:05")] * 2).run()
    late = action("2025-01-01 08:00", ingested="2025-01-01 10:31")
    job = harness.deliver(feed_actions=[action("2025-01-01 10:20"), late]).run()
    assert_same_rows(
        job.result(),
        [
            ("message", at("2025-01-01 10:00"), 2, 0, at("2025-01-01 10:05")),
            ("message", at("2025-01-01 10:15"), 0, 0, None),
            ("message", at("2025-01-01 10:30"), 0, 0, None),
            ("feed", at("2025-01-01 10:00"), 0, 0, None),
            ("feed", at("2025-01-01 10:15"), 1, 0, at("2025-01-01 10:20")),
            ("feed", at("2025-01-01 10:30"), 1, 1, at("2025-01-01 08:00")),
        ],
    )


def test_streaming_alert_is_posted_once_across_restart(spark, tmp_path):
    slot = at("2025-01-03 19:00")
    rule = AlertRule(min_diff=0.25)
    job_type = partial(
        AlertOutbox, rule=rule, dashboard_url="https://example.com/board"
    )
    baseline = [
        action(slot - weeks_ago * WEEK) for weeks_ago in range(8) for _ in range(4)
    ]
    harness = StreamingJobHarness(spark, tmp_path, job_type).deliver(
        feed_actions=[*baseline, action(slot), action("2025-01-03 20:16")],
        message_actions=[message("2025-01-03 20:16")],
    )
    with stopping_at(Outbox, "post", after=True):
        harness.run()
    text = (
        "Metric views count: current value 5.00, median 4.00, deviation 25.00%.\n"
        "A probable outlier in the slot from 2025-01-03 19:00:00.\n"
        "Dashboard: https://example.com/board"
    )
    assert_same_rows(
        harness.run().result(), [("views count", slot, 5.0, 4.0, "probable", text)]
    )


def test_batch_log_compacts_batches_into_fewer_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_log, "FAN_IN", 2)
    log = batch_log.BatchLog(
        spark, tmp_path, {"id": "bigint", "n": "bigint"}, {"n": F.sum}
    )
    for batch_id in (0, 1, 2, 3, 3, 4):
        log.add(spark.range(1).withColumn("n", lit(10**batch_id)), batch_id)
    assert_same_rows(log.before(5), [(0, 1111), (0, 10_000)])
    assert_same_rows(log.before(3), [(0, 11), (0, 100)])
    assert len(log.before(4).inputFiles()) == 1


def test_delayed_event_merges_two_sessions(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, UserSessions)
    harness.deliver(
        feed_actions=[action("2025-01-01 10:00"), action("2025-01-01 11:00")]
    ).run()
    delayed_event = message("2025-01-01 10:30", ingested="2025-01-01 11:30")
    job = harness.deliver(
        message_actions=[delayed_event, message("2025-01-01 12:30", 2)]
    ).run()
    job.caught_up()
    assert_same_rows(
        job.result(), [(1, at("2025-01-01 10:00"), at("2025-01-01 11:00"), 2, 0, 1)]
    )


def test_open_sessions_persist_across_batches_without_valid_rows(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, UserSessions)
    late = action("2025-01-01 08:00", os=None, ingested="2025-01-01 10:30")
    for rows in (
        [],
        [action("2025-01-01 10:00")] * 2 + [action("2025-01-01 10:20", kind=None)],
        [action("2025-01-01 10:25", None)],
        [late] * 2,
    ):
        harness.deliver(feed_actions=rows).run()
    job = harness.deliver(message_actions=[message("2025-01-01 11:50", 2, None)]).run()
    job.caught_up()
    assert_same_rows(
        job.result(), [(1, at("2025-01-01 10:00"), at("2025-01-01 10:20"), 2, 0, 0)]
    )
    assert_same_rows(job.late_rows.read(), [("feed", *late, None)] * 2)


def test_failed_out_of_order_batch_writes_no_late_rows(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, UserSessions)
    job = harness.deliver(feed_actions=[action("2025-01-02")]).run()
    job.caught_up()
    rows = [action("2025-01-01"), action("2025-01-01", ingested="2025-01-03")]
    with pytest.raises(StreamingQueryException, match="1 row.* came out of order"):
        harness.deliver(feed_actions=rows).run()
    assert job.late_rows.read().isEmpty()


def test_job_resumes_from_state_without_status_column(spark, tmp_path):
    earlier = at("2025-01-01 08:00")
    now = at("2025-01-01 12:00")
    emitted_session = (1, earlier, earlier, 1, 0, 0)
    open_session = (2, now, now, 1, 0, 0)
    state_df = spark.createDataFrame([emitted_session, open_session], to_ddl(SESSIONS))
    SnapshotTable(spark, f"{tmp_path}/job/open", SESSIONS).write(
        state_df, progress=WatermarkState(now, now, now).as_note()
    )
    harness = StreamingJobHarness(spark, tmp_path, UserSessions)
    job = harness.deliver(feed_actions=[action("2025-01-02")]).run()
    job.caught_up()
    assert_same_rows(job.result(), [open_session])


def test_dimension_totals_match_sql_after_each_edge_case_batch(spark, tmp_path):
    null_dims_action = partial(action, "2025-01-01", gender=None, age=None, os=None)
    user_pairs = [(1, 2), (1, 2), (2, 1), (1, 1), (3, None), (None, 1), (None, None)]
    messages = [message("2025-01-01", *pair) for pair in user_pairs]
    batches = [
        ([], []),
        ([], messages),
        ([null_dims_action(1), null_dims_action(None), action("2025-01-02", 2)], []),
        ([null_dims_action(user) for user in (None, 2, 3, 3)], messages),
    ]
    harness, cumulative = StreamingJobHarness(spark, tmp_path, DimensionTotals), {}
    for batch in batches:
        tables = dict(zip(DimensionTotals.tables, batch))
        cumulative = {
            name: cumulative.get(name, []) + rows for name, rows in tables.items()
        }
        totals = harness.deliver(**tables).run().result()
        assert_matches_sql(
            totals, write_tables(tmp_path / "all", **cumulative), JOBS[DimensionTotals]
        )


def test_aggregated_dates_are_written_to_target_after_restart(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, DimensionTotals)
    with stopping_at(PartitionedTable, "replace"):
        harness.deliver(feed_actions=[action("2025-01-01")]).run()
    views_df = harness.run().result().select("event_date", "views")
    assert_same_rows(views_df, [(day("2025-01-01"), 1)] * 3)


def test_late_event_backdates_new_user_and_removes_empty_date(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, NewUsers)
    for date in ("2025-01-05", "2025-01-02"):
        job = harness.deliver(feed_actions=[action(date, source=None)]).run()
        assert_same_rows(job.result(), [(day(date), None, 1)])


def test_hourly_audience_keeps_one_state_entry_per_user_and_day(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, HourlyAudience)
    harness.deliver(feed_actions=[action("2025-01-02 00:20", 1)]).run()
    job = harness.deliver(
        feed_actions=[action("2025-01-02 00:25", 1)],
        message_actions=[message("2025-01-02 00:05", 1)],
    ).run()
    assert_same_rows(
        job.result(),
        [
            (at("2025-01-01 23:15"), 1, 0.0, 1.0),
            (at("2025-01-01 23:30"), 1, 1.0, 1.0),
            (at("2025-01-01 23:45"), 1, 1.0, 1.0),
            (at("2025-01-02 00:00"), 1, 1.0, 1.0),
            (at("2025-01-02 00:15"), 1, 1.0, 0.0),
        ],
    )
    assert {entry.name for entry in (tmp_path / "job").iterdir()} == {
        "checkpoint",
        "result",
    }
    state_df = spark.read.format("statestore").load(f"{job.folder}/checkpoint")
    assert_same_rows(
        state_df.select("key.*"), [(day("2025-01-01"), 1), (day("2025-01-02"), 1)]
    )


def test_hourly_audience_counts_late_rows_in_every_slot_of_the_day(spark, tmp_path):
    times = [at("2025-01-01 23:00") + n * SLOT for n in range(104)]
    feed = [
        action(time + lag * SLOT, user)
        for lag in (0, -2)
        for user, time in enumerate(times)
    ]
    messages = [
        message(time + user % 5 * SLOT, user) for user, time in enumerate(times)
    ]
    harness = StreamingJobHarness(spark, tmp_path, HourlyAudience)
    harness.deliver(feed_actions=feed[:104], message_actions=messages[::2]).run()
    job = harness.deliver(feed_actions=feed[104:], message_actions=messages).run()
    source_dir = write_tables(
        tmp_path / "whole", feed_actions=feed, message_actions=messages
    )
    assert_matches_sql(job.result(), source_dir, JOBS[HourlyAudience])


def test_hourly_audience_avoids_sort_based_aggregation_with_many_users(spark, tmp_path):
    rows = [action("2025-01-01 12:00", user) for user in range(2000)]
    StreamingJobHarness(spark, tmp_path, HourlyAudience).deliver(feed_actions=rows)
    query = HourlyAudience(spark, tmp_path).start(
        read_inbox_streams(spark, tmp_path / "inbox")
    )
    query.awaitTermination()

    def get_fallback_counts(node) -> list[int]:
        metric = node.metrics().get("numTasksFallBacked")
        children = node.children()
        counts = [
            n
            for i in range(children.size())
            for n in get_fallback_counts(children.apply(i))
        ]
        return [metric.get().value(), *counts] if metric.isDefined() else counts

    assert set(
        get_fallback_counts(query._jsq.streamingQuery().lastExecution().executedPlan())
    ) == {0}


def test_inbox_rejects_schema_mismatch(spark, tmp_path):
    write_table(tmp_path / "feed_actions" / "1.parquet", "message_actions", [])
    with pytest.raises(SchemaError, match="action is missing"):
        read_inbox_streams(spark, tmp_path).table("feed_actions")
