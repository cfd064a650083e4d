"""Run a tidegauge job, stream or query. Jobs may be retried with the same arguments."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidegauge.jobs import daily_copy, dashboard, dimension_load, reporting, summaries
from tidegauge.jobs.export_ingest import ExportIngest
from tidegauge.jobs.feed_merge import DeduplicatedFeed
from tidegauge.operators.outliers import DEFAULT_RULE, AlertRule
from tidegauge.plans import all_plans
from tidegauge.session import build_session
from tidegauge.sources.exports import read_export_lines
from tidegauge.sources.filters import filter_by_ingest_time, filter_by_dates
from tidegauge.sources.warehouse import CATALOG_PREFIX, Warehouse, parse_catalog_name
from tidegauge.streaming import closing, loads, tallies
from tidegauge.streaming.arrivals import ArrivalVolume
from tidegauge.streaming.inbox import read_inbox_streams
from tidegauge.streaming.job import NUM_REPLAY_BATCHES, StreamingJob

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

STREAMS = {
    "slot-metrics": closing.SlotMetrics,
    "slot-alerts": closing.SlotAlerts,
    "alert-outbox": closing.AlertOutbox,
    "user-sessions": closing.UserSessions,
    "feed-daily-metrics": tallies.FeedDailyMetrics,
    "hourly-audience": tallies.HourlyAudience,
    "new-users": tallies.NewUsers,
    "dimension-totals": loads.DimensionTotals,
    "message-queue": loads.QueueIngest,
    "arrival-volume": ArrivalVolume,
}


def time_without_zone(text: str) -> dt.datetime:
    """Parse an ISO timestamp, which must be timezone-naive to match the tables."""
    timestamp = dt.datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise argparse.ArgumentTypeError(
            "the tables' times have no zone, so leave it out"
        )
    return timestamp


TIME = {"type": time_without_zone, "metavar": "TIME"}
DATE = {"type": dt.date.fromisoformat, "metavar": "DATE"}
FLAG = {"action": "store_true"}
OPTIONS: dict[str, dict[str, Any]] = {
    "source": {"help": f"folder of <table>.parquet, or {CATALOG_PREFIX}<database>"},
    "target": {"help": "folder of the table to write"},
    "output": {"help": "folder to write to"},
    "as-of": {**TIME, "help": "when the run was due, such as '2025-01-03 11:00'"},
    "first": {**DATE, "help": "first day"},
    "last": {**DATE, "help": "last day"},
    "day": {**DATE, "help": "the one day to work on"},
    "since": {**TIME, "help": "use rows ingested at or after this"},
    "until": {**TIME, "help": "use rows ingested before this"},
    "inner-factor": {
        "type": float,
        "default": DEFAULT_RULE.inner_factor,
        "help": "inner fence",
    },
    "outer-factor": {
        "type": float,
        "default": DEFAULT_RULE.outer_factor,
        "help": "outer fence",
    },
    "min-diff": {
        "type": float,
        "default": DEFAULT_RULE.min_diff,
        "help": "least move from median",
    },
    "same-minutes": {**FLAG, "help": "cut earlier weeks off where the current slot is"},
    "first-seen": {
        "help": "folder of the first-seen table, to spare a pass over all history"
    },
    "dashboard-url": {"help": "a link to put under each alert"},
    "outbox": {"help": "folder whose outbox takes the live alerts, if not --output"},
    "joint-order": {
        **FLAG,
        "help": "the tables arrive in step: do not wait for a silent one",
    },
    "set-aside": {
        **FLAG,
        "help": "file rows that come out of order as late, and do not fail",
    },
    "files": {"help": "folder of tab-separated export files"},
    "delivery": {
        "help": "Parquet file or folder of feed rows; its path names the delivery"
    },
    "job": {"choices": sorted(STREAMS)},
    "inbox": {"help": "folder in which each table's files arrive under <table>/"},
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "batch-bytes": {
        "type": int,
        "help": "about how much of a table one batch reads at most",
    },
    "deliveries": {
        "type": int,
        "default": NUM_REPLAY_BATCHES,
        "help": "number of batches",
    },
    "complete": {
        **FLAG,
        "help": "no more rows will come: do not wait for a quiet table",
    },
    "name": {
        "choices": list(all_plans()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    if database := parse_catalog_name(args.source):
        return Warehouse.in_catalog(spark, database)
    return Warehouse.in_folder(spark, args.source)


def _build_alert_rule(args: Arguments) -> AlertRule:
    return AlertRule(args.inner_factor, args.outer_factor, args.min_diff)


def _build_streaming_job(spark: SparkSession, args: Arguments) -> StreamingJob:
    """Build the selected streaming job, exiting if it is given an unsupported option."""
    job_cls = STREAMS[args.job]
    policy = closing.ArrivalOrder(args.joint_order, args.set_aside)
    options = {
        "outbox": args.outbox,
        "dashboard_url": args.dashboard_url,
        "rule": (
            None if _build_alert_rule(args) == DEFAULT_RULE else _build_alert_rule(args)
        ),
        "order": None if policy == closing.ArrivalOrder() else policy,
    }
    job_kwargs = {name: value for name, value in options.items() if value}
    if unsupported := sorted(
        job_kwargs.keys() - inspect.signature(job_cls).parameters.keys()
    ):
        raise SystemExit(f"{args.job} takes no {', '.join(unsupported)}")
    return job_cls(spark, args.output, **job_kwargs)


def _sort_for_display(df: DataFrame) -> DataFrame:
    """Sort by date and timestamp columns, then by the remaining columns in schema order."""
    time_columns = [
        name for name, dtype in df.dtypes if dtype in ("date", "timestamp_ntz")
    ]
    return df.orderBy(*dict.fromkeys([*time_columns, *df.columns]))


def daily_load(spark: SparkSession, args: Arguments) -> None:
    """Overwrite yesterday's totals by os, gender and age."""
    dimension_load.load_yesterday(_open_warehouse(spark, args), args.target, args.as_of)


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the totals for all history or for a date range."""
    dimension_load.backfill(
        _open_warehouse(spark, args), args.target, args.first, args.last
    )


def recover(spark: SparkSession, args: Arguments) -> None:
    """Load the totals for days with no successful load in the run log."""
    dimension_load.recover(
        _open_warehouse(spark, args), args.target, args.first, args.last
    )


def load_arrivals(spark: SparkSession, args: Arguments) -> None:
    """Reload the totals for event dates with rows ingested since the last run."""
    dimension_load.load_arrivals(_open_warehouse(spark, args), args.target, args.until)


def feed_report(spark: SparkSession, args: Arguments) -> None:
    """Publish the morning feed report and write its chart table."""
    reporting.feed_report(_open_warehouse(spark, args), args.output, args.as_of)


def app_report(spark: SparkSession, args: Arguments) -> None:
    """Publish the morning app report and write its chart table."""
    reporting.app_report(
        _open_warehouse(spark, args), args.output, args.as_of, args.first_seen
    )


def alert_check(spark: SparkSession, args: Arguments) -> None:
    """Check the current 15-minute slot for outliers and publish any alerts."""
    warehouse = _open_warehouse(spark, args)
    rule = _build_alert_rule(args)
    reporting.alert_check(
        warehouse, args.output, args.as_of, rule, args.dashboard_url, args.same_minutes
    )


def export_series(spark: SparkSession, args: Arguments) -> None:
    """Export the full history of the report time series, sorted by date, for a dashboard."""
    dashboard.export_series(_open_warehouse(spark, args), args.output)


def copy_by_day(spark: SparkSession, args: Arguments) -> None:
    """Copy both activity tables into daily partitions and reconcile row counts."""
    daily_copy.copy_by_day(_open_warehouse(spark, args), args.target)


def ingest_exports(spark: SparkSession, args: Arguments) -> None:
    """Ingest new export files and quarantine invalid lines."""
    ExportIngest(spark, args.target).load(read_export_lines(spark, args.files))


def merge_feed(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of feed rows into the deduplicated feed table."""
    DeduplicatedFeed(spark, args.target).merge(
        spark.read.parquet(args.delivery), args.delivery
    )


def first_seen(spark: SparkSession, args: Arguments) -> None:
    """Upsert each user's first-seen and last-seen dates per source."""
    batch_df = filter_by_ingest_time(
        _open_warehouse(spark, args).activity, args.since, args.until
    )
    summaries.upsert_first_seen(batch_df, args.target)


def sketch_users(spark: SparkSession, args: Arguments) -> None:
    """Write a distinct-count sketch of feed users for one day or for every day."""
    feed_df = _open_warehouse(spark, args).feed
    summaries.store_user_sketches(
        filter_by_dates(feed_df, [args.day]) if args.day else feed_df, args.target
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job. Without --every, process the available data and stop."""
    trigger = {"processingTime": args.every} if args.every else {}
    rate_limits = (
        {"maxBytesPerTrigger": str(args.batch_bytes)} if args.batch_bytes else {}
    )
    job = _build_streaming_job(spark, args)
    if rate_limits and job.needs_whole_deliveries:
        raise SystemExit(
            f"{args.job} takes no --batch-bytes, which could cut a delivery in two"
        )
    job.start(
        read_inbox_streams(spark, args.inbox, rate_limits), **trigger
    ).awaitTermination()
    if args.complete:
        job.caught_up()


def replay(spark: SparkSession, args: Arguments) -> None:
    """Replay historical data through a streaming job, which can then resume from <output>/inbox."""
    _build_streaming_job(spark, args).replay(
        _open_warehouse(spark, args), args.deliveries, args.complete
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a directory; print its earliest rows or write it as Parquet."""
    plan = all_plans()[args.name]
    if bool(args.as_of) != ("as_of" in inspect.signature(plan).parameters):
        raise SystemExit(f"{args.name} {'takes no' if args.as_of else 'needs'} --as-of")
    result_df = plan(
        spark, args.source, **({"as_of": args.as_of} if args.as_of else {})
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _sort_for_display(result_df).show(truncate=False)


ALERT_OPTIONS = "inner-factor outer-factor min-diff dashboard-url"
STREAM_OPTIONS = f"complete joint-order set-aside outbox {ALERT_OPTIONS}"

# Maps each command to its (required, optional) options.
COMMANDS: dict[Command, tuple[str, str]] = {
    daily_load: ("source target as-of", ""),
    backfill: ("source target", "first last"),
    recover: ("source target first last", ""),
    load_arrivals: ("source target", "until"),
    feed_report: ("source output as-of", ""),
    app_report: ("source output as-of", "first-seen"),
    alert_check: ("source output as-of", f"same-minutes {ALERT_OPTIONS}"),
    export_series: ("source output", ""),
    copy_by_day: ("source target", ""),
    ingest_exports: ("files target", ""),
    merge_feed: ("delivery target", ""),
    first_seen: ("source target", "since until"),
    sketch_users: ("source target", "day"),
    stream: ("job inbox output", f"every batch-bytes {STREAM_OPTIONS}"),
    replay: ("job source output", f"deliveries {STREAM_OPTIONS}"),
    query: ("name source", "as-of output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per entry in :data:`COMMANDS`."""
    parser = argparse.ArgumentParser(prog="tidegauge", description=__doc__)
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for command, (required, optional) in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subcommand = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subcommand.set_defaults(run=command)
        for option in required.split():
            subcommand.add_argument(f"--{option}", required=True, **OPTIONS[option])
        for option in optional.split():
            subcommand.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tidegauge").setLevel(logging.INFO)
    args.run(build_session(f"tidegauge {args.command}"), args)
