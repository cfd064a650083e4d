"""Streaming jobs that emit each time slot or session once, after it is finalized.

A row is late if it was ingested more than an hour after its event time; all other rows must be
counted. Spark's event-time watermark cannot guarantee this: a device with a fast clock, or one
table running ahead of the other, advances it past rows that are still on time, and those would be
dropped depending on micro-batch boundaries.

These jobs derive their own watermark from ingestion time instead. Each table arrives in
``ingested_at`` order, so once both have passed a timestamp, any new row more than an hour older is
late. Until then, rows are kept pre-aggregated in a state table, which holds little more than the
last hour's users.

Files within a delivery may overlap in ingestion time, so a batch must contain whole deliveries. If
an on-time row still arrives behind the watermark, the batch fails without losing data.
"""

from __future__ import annotations

import datetime as dt
from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    least,
    lit,
    substring_index,
    when,
)

from tidegauge.functions.measures import (
    activity_flags,
    is_feed,
    is_message,
    sum_columns,
)
from tidegauge.functions.timeparts import (
    DAY,
    SLOT,
    day_of,
    moment,
    slot_of,
    slot_of_week,
)
from tidegauge.jobs.errors import ReconciliationError
from tidegauge.operators.outliers import (
    DEFAULT_RULE,
    AlertRule,
    filter_alerts,
    classify_outliers,
)
from tidegauge.operators.quality import ALLOWED_DELAY, is_late
from tidegauge.operators.reports import alert_text
from tidegauge.operators.sessions import (
    SESSION_GAP,
    SESSIONS,
    merge_session_fragments,
    build_session_fragments,
)
from tidegauge.operators.slots import (
    USER_SLOT_COUNTS,
    unpivot_slot_metrics,
    slot_counts,
)
from tidegauge.sinks.outbox import Outbox
from tidegauge.sinks.partitioned import StepTable, create_empty_df
from tidegauge.sinks.snapshots import SnapshotTable
from tidegauge.sources.filters import filter_signed_in
from tidegauge.sources.schemas import (
    FEED_ACTIONS_SCHEMA,
    MESSAGE_ACTIONS_SCHEMA,
    Schema,
)
from tidegauge.sources.warehouse import Warehouse
from tidegauge.streaming.job import STATE_STORE_SETTINGS, StreamingJob

LATE_ROWS_SCHEMA: Schema = {
    "origin": "string",
    **FEED_ACTIONS_SCHEMA,
    **MESSAGE_ACTIONS_SCHEMA,
}
SLOT_METRICS_SCHEMA: Schema = {
    "name": "string",
    "slot_start": "timestamp_ntz",
    "metric": "double",
}
ALERTS_SCHEMA: Schema = {
    **SLOT_METRICS_SCHEMA,
    "median": "double",
    "severity": "string",
}

LIVE_ALERT = "live_alert"

# Values of the state table's ``status`` partition column.
OPEN, CLOSED = "open", "closed"

MIN_TIMESTAMP = dt.datetime.min + DAY


@dataclass(frozen=True)
class ArrivalOrder:
    """A job's assumptions about arrival order, and how it handles out-of-order rows.

    With ``joint``, ordering holds across both tables, as in a replay, so either table can advance
    the watermark while the other is idle. With ``set_aside``, out-of-order rows are written to the
    late rows table; use it to recover from a batch that failed because of them.
    """

    joint: bool = False
    set_aside: bool = False


@dataclass(frozen=True)
class WatermarkState:
    """The time up to which each table is fully ingested, and the maximum time of accepted rows."""

    feed_arrival: dt.datetime = MIN_TIMESTAMP
    message_arrival: dt.datetime = MIN_TIMESTAMP
    greatest_time: dt.datetime = MIN_TIMESTAMP

    @classmethod
    def from_note(cls, metadata: Mapping[str, str]) -> WatermarkState:
        """Deserialize the output of :meth:`as_note`."""
        return cls(
            **{name: dt.datetime.fromisoformat(text) for name, text in metadata.items()}
        )

    def as_note(self) -> dict[str, str]:
        """Serialize the timestamps as ISO 8601 strings."""
        return {name: value.isoformat() for name, value in asdict(self).items()}

    @property
    def horizon(self) -> dt.datetime:
        """The watermark: rows at or before this event time are no longer accepted."""
        return (
            min(self.feed_arrival, self.message_arrival, self.greatest_time)
            - ALLOWED_DELAY
        )

    def advanced(self, **seen: dt.datetime | None) -> WatermarkState:
        """Return a copy updated with any later timestamps in ``seen``; values never decrease."""
        updates = {
            name: ts for name, ts in seen.items() if ts and ts > getattr(self, name)
        }
        return replace(self, **updates)


def _just_before(timestamp: Column) -> Column:
    return timestamp - lit(dt.timedelta.resolution)


class WatermarkJob(StreamingJob):
    """Base class for jobs that keep state between steps and emit the rows the watermark closes.

    Each step writes its outputs to directories keyed by step number and commits its state last, so
    a retried step overwrites only its own outputs. State is partitioned by status, so the output
    scans only closed rows and the next step scans only open ones.
    """

    open_schema: Schema
    needs_whole_deliveries = True

    # Allowing more concurrent writers than there are statuses avoids a per-task sort by status.
    settings = STATE_STORE_SETTINGS | {"spark.sql.maxConcurrentOutputFileWriters": "3"}

    def __init__(
        self, spark: SparkSession, folder: str, order: ArrivalOrder = ArrivalOrder()
    ):
        super().__init__(spark, folder)
        self._order = order
        self._work = SnapshotTable(
            spark,
            f"{folder}/open",
            {**self.open_schema, "status": "string"},
            ["status"],
        )
        self.late_rows = self.step_table("late_rows", LATE_ROWS_SCHEMA)

    def clock(self) -> Column:
        """Return the row timestamp that advances the watermark, which trails it by an hour."""
        return col("time")

    @abstractmethod
    def absorb(self, open_df: DataFrame, activity_df: DataFrame) -> DataFrame:
        """Merge new activity into the open state."""

    @abstractmethod
    def reach(self) -> Column:
        """Return the latest event time that could still belong to an open state row."""

    @abstractmethod
    def emit(self, closed_df: DataFrame, step: int) -> None:
        """Write the output for the rows closed in this step."""

    def step_table(self, name: str, schema: Schema) -> StepTable:
        """Return an output table under the job's folder."""
        return StepTable(self.spark, f"{self.folder}/{name}", schema)

    def transform(self, inbox: Warehouse) -> DataFrame:
        return inbox.activity

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id, watermark, open_df = self._resume()
        if batch_id <= last_batch_id:
            return
        batch_df = batch_df.withColumn("is_late", is_late())
        is_accepted = ~col("is_late") & (col("time") > moment(watermark.horizon))
        new_watermark = self._advance(watermark, batch_df, is_accepted, batch_id)
        # A second, column-pruned scan is faster than caching the batch.
        self._close(
            self.absorb(open_df, batch_df.filter(is_accepted)), new_watermark, batch_id
        )

    def caught_up(self) -> None:
        """At the end of the input, close rows that were held back only by an idle table."""
        batch_id, watermark, open_df = self._resume()
        max_time = watermark.greatest_time
        final_watermark = watermark.advanced(
            feed_arrival=max_time, message_arrival=max_time
        )
        if final_watermark.horizon > watermark.horizon:
            self._close(open_df, final_watermark, batch_id)

    def _advance(
        self,
        watermark: WatermarkState,
        batch_df: DataFrame,
        is_accepted: Column,
        batch_id: int,
    ) -> WatermarkState:
        """Write the batch's late rows and compute the new watermark state in the same pass.

        Out-of-order rows roll back that write and fail the batch, unless ``set_aside`` is enabled.
        """
        observation = Observation()
        observed_df = batch_df.observe(
            observation,
            count_if(~is_accepted & ~col("is_late")).alias("behind"),
            self._fully_arrived(is_feed()).alias("feed_arrival"),
            self._fully_arrived(is_message()).alias("message_arrival"),
            F.max(when(is_accepted, self.clock())).alias("greatest_time"),
        )
        self.late_rows.put(observed_df.filter(~is_accepted), batch_id)
        metrics = dict(observation.get)
        if (out_of_order_count := metrics.pop("behind")) and not self._order.set_aside:
            self.late_rows.put(create_empty_df(self.spark, LATE_ROWS_SCHEMA), batch_id)
            raise ReconciliationError(
                f"{out_of_order_count} row(s) came out of order: they are on time, "
                f"but everything up to {watermark.horizon} is closed"
            )
        return watermark.advanced(**metrics)

    def _fully_arrived(self, in_table: Column) -> Column:
        """Return the time just before a table's max ``ingested_at``, which may recur next batch."""
        ingested_at = when(in_table | lit(self._order.joint), col("ingested_at"))
        return _just_before(F.max(ingested_at))

    def _is_closed(self, watermark: WatermarkState) -> Column:
        return self.reach() <= moment(watermark.horizon)

    def _resume(self) -> tuple[int, WatermarkState, DataFrame]:
        snapshot = self._work.latest()
        watermark = WatermarkState.from_note(snapshot.note.get("progress", {}))
        # Rows stored without a status are classified by the watermark alone.
        is_open = ~col("status").eqNullSafe(CLOSED) & ~self._is_closed(watermark)
        open_df = self._work.read(snapshot).filter(is_open).drop("status")
        return snapshot.note.get("batch_id", -1), watermark, open_df

    def _close(
        self, state_df: DataFrame, watermark: WatermarkState, batch_id: int
    ) -> None:
        status = when(self._is_closed(watermark), CLOSED).otherwise(OPEN)
        staged_snapshot = self._work.draft(state_df.withColumn("status", status))
        closed_df = (
            self._work.read(staged_snapshot)
            .filter(col("status") == CLOSED)
            .drop("status")
        )
        self.emit(closed_df, staged_snapshot.version)
        self._work.commit(
            staged_snapshot, batch_id=batch_id, progress=watermark.as_note()
        )


class SlotJob(WatermarkJob):
    """Base class for jobs whose state is the per-user counts for each open slot."""

    open_schema = {
        "slot_start": "timestamp_ntz",
        "user_id": "bigint",
        **dict.fromkeys(USER_SLOT_COUNTS, "bigint"),
    }

    # Whether an event time later than its ingestion time can close slots when the input ends.
    trusts_devices = False

    def absorb(self, open_df: DataFrame, activity_df: DataFrame) -> DataFrame:
        # Convert rows to 0/1 counts so a single shuffle aggregates them and merges the state.
        indicators = [
            flag.cast("long").alias(name) for name, flag in activity_flags().items()
        ]
        counts_df = activity_df.select(
            slot_of().alias("slot_start"), "user_id", *indicators
        )
        grouped = counts_df.unionByName(open_df).groupBy("slot_start", "user_id")
        return grouped.agg(*sum_columns(USER_SLOT_COUNTS))

    def reach(self) -> Column:
        return _just_before(col("slot_start") + lit(SLOT))

    def clock(self) -> Column:
        event_ts = col("time")
        return _just_before(
            event_ts if self.trusts_devices else least(event_ts, "ingested_at")
        )


class SlotMetrics(SlotJob):
    """Appends the five monitored metrics for each slot an hour after it ends."""

    def __init__(
        self, spark: SparkSession, folder: str, order: ArrivalOrder = ArrivalOrder()
    ):
        super().__init__(spark, folder, order)
        self.slots = self.step_table("slots", SLOT_METRICS_SCHEMA)

    def emit(self, closed_df: DataFrame, step: int) -> None:
        self.slots.put(unpivot_slot_metrics(slot_counts(closed_df)), step)

    def result(self) -> DataFrame:
        return self.slots.read()


class SlotAlerts(SlotJob):
    """Checks each newly closed slot for outliers against the stored history and appends alerts.

    The history grows by 480 rows a day regardless of traffic, so it is kept as one compact table.
    """

    trusts_devices = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: AlertRule = DEFAULT_RULE,
        order: ArrivalOrder = ArrivalOrder(),
    ):
        super().__init__(spark, folder, order)
        self.rule = rule
        self.history = SnapshotTable(
            spark, f"{folder}/history", {**SLOT_METRICS_SCHEMA, "step": "bigint"}
        )
        self.alerts = self.step_table("alerts", {**ALERTS_SCHEMA, "med_diff": "double"})

    def emit(self, closed_df: DataFrame, step: int) -> None:
        new_df = unpivot_slot_metrics(slot_counts(closed_df)).withColumn(
            "step", lit(step).cast("long")
        )
        previous_df = self.history.read().filter(col("step") < step)
        self.history.write(previous_df.unionByName(new_df).hint("rebalance"))

        is_new = col("step") == step
        is_affected = bool_or(is_new).over(Window.partitionBy("name", slot_of_week()))
        series_df = (
            self.history.read().withColumn("touched", is_affected).filter("touched")
        )
        self.alerts.put(
            filter_alerts(classify_outliers(series_df, self.rule)).filter(is_new), step
        )

    def result(self) -> DataFrame:
        return self.alerts.read().select(*ALERTS_SCHEMA)


class AlertOutbox(SlotAlerts):
    """An alerts job that also publishes each alert once, with its metrics, to an outbox.

    The ``outbox`` path defaults to the job's folder. Messages are stored by slot date.
    """

    trusts_devices = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: AlertRule = DEFAULT_RULE,
        outbox: str | None = None,
        dashboard_url: str | None = None,
        order: ArrivalOrder = ArrivalOrder(),
    ):
        super().__init__(spark, folder, rule, order)
        self.outbox = Outbox(spark, outbox or folder, LIVE_ALERT, ALERTS_SCHEMA)
        self._dashboard_url = dashboard_url

    def emit(self, closed_df: DataFrame, step: int) -> None:
        super().emit(closed_df, step)
        message_cols = {
            "subject": concat_ws("/", substring_index("slot_start", " ", -1), "name"),
            "text": alert_text(self._dashboard_url),
        }
        self.outbox.post(
            day_of("slot_start"), self.alerts.read([step]).withColumns(message_cols)
        )

    def result(self) -> DataFrame:
        return self.outbox.read().select(
            *ALERTS_SCHEMA, col("text").alias("alert_text")
        )


class UserSessions(WatermarkJob):
    """Sessionizes user activity and appends each session once it can no longer be extended."""

    open_schema = SESSIONS

    def __init__(
        self, spark: SparkSession, folder: str, order: ArrivalOrder = ArrivalOrder()
    ):
        super().__init__(spark, folder, order)
        self.sessions = self.step_table("sessions", SESSIONS)

    def transform(self, inbox: Warehouse) -> DataFrame:
        return filter_signed_in(inbox.activity)

    def absorb(self, open_df: DataFrame, activity_df: DataFrame) -> DataFrame:
        return merge_session_fragments(
            build_session_fragments(activity_df).unionByName(open_df)
        )

    def reach(self) -> Column:
        return col("session_end") + lit(SESSION_GAP)

    def emit(self, closed_df: DataFrame, step: int) -> None:
        self.sessions.put(closed_df, step)

    def result(self) -> DataFrame:
        return self.sessions.read()
