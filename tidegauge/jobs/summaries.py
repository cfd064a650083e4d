"""Summary tables that let other jobs avoid a full history scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.jobs.errors import ReconciliationError
from tidegauge.operators.audience import first_seen, merge_first_seen
from tidegauge.operators.estimates import daily_user_sketches
from tidegauge.sinks.partitioned import PartitionedTable
from tidegauge.sinks.snapshots import Snapshot, SnapshotTable
from tidegauge.sources.filters import filter_by_ingest_time, before, filter_signed_in
from tidegauge.sources.schemas import Schema

FIRST_SEEN_SCHEMA: Schema = {
    "user_id": "bigint",
    "source": "string",
    "reg_day": "date",
    "last_day": "date",
}
USER_SKETCHES_SCHEMA: Schema = {"sketch": "binary", "event_date": "date"}


def upsert_first_seen(delivery: DataFrame, target: str) -> DataFrame:
    """Upsert each user's first and last active day per source and return the updated table.

    Only the existing rows and the delivery are read. The merge uses min and max, so the result does
    not depend on how deliveries are batched, ordered or replayed.
    """
    table = SnapshotTable(delivery.sparkSession, target, FIRST_SEEN_SCHEMA)
    snapshot = table.latest()
    max_ingested_at = delivery.agg(F.max("ingested_at")).first()[0] or dt.datetime.min
    table.write(
        merge_first_seen(table.read(snapshot), first_seen(delivery)),
        newest_arrival=max(
            max_ingested_at, _get_arrival_watermark(snapshot)
        ).isoformat(),
    )
    return table.read()


def read_first_seen(
    activity: DataFrame, target: str, complete_before: dt.datetime
) -> DataFrame:
    """Read the table maintained by :func:`upsert_first_seen`, checking that it is not stale.

    Raises if ``activity`` has signed-in rows before ``complete_before`` ingested after the watermark.
    """
    table = SnapshotTable(activity.sparkSession, target, FIRST_SEEN_SCHEMA)
    snapshot = table.latest()
    if not snapshot.version:
        raise FileNotFoundError(f"{target} holds no first-seen table")
    watermark = _get_arrival_watermark(snapshot)
    unprocessed = filter_by_ingest_time(
        before(activity, complete_before), watermark + dt.timedelta.resolution
    )
    if not filter_signed_in(unprocessed).isEmpty():
        raise ReconciliationError(
            f"{target} is behind: add the rows ingested after {watermark}"
        )
    return table.read(snapshot)


def _get_arrival_watermark(snapshot: Snapshot) -> dt.datetime:
    return dt.datetime.fromisoformat(
        snapshot.note.get("newest_arrival", str(dt.datetime.min))
    )


def store_user_sketches(df: DataFrame, target: str) -> DataFrame:
    """Write daily user sketches and return all stored sketches. ``df`` must hold complete days."""
    table = PartitionedTable(
        df.sparkSession, target, USER_SKETCHES_SCHEMA, file_per_partition=True
    )
    table.replace(daily_user_sketches(df))
    return table.read()
