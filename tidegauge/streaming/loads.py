"""Streaming loads into date-partitioned tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    struct,
)

from tidegauge.functions.measures import activity_flags, gender_label, sum_columns
from tidegauge.functions.timeparts import day_of
from tidegauge.jobs.dimension_load import get_totals_table
from tidegauge.operators.dimensions import LOAD_MEASURES, SEGMENT, roll_up
from tidegauge.operators.skew import filter_by_keys
from tidegauge.operators.user_days import (
    join_message_metrics,
    aggregate_message_metrics,
)
from tidegauge.sinks.batch_log import BatchLog
from tidegauge.sinks.partitioned import PartitionedTable, get_partition_values
from tidegauge.sources.queue import OK, parse_queue_records
from tidegauge.sources.schemas import (
    DAY_PARTITION,
    DIMENSION_TOTALS_SCHEMA,
    MESSAGE_FIELDS,
    MESSAGE_QUEUE_SCHEMA,
    Schema,
)
from tidegauge.sources.warehouse import Warehouse
from tidegauge.streaming.job import STATE_STORE_SETTINGS, StreamingJob
from tidegauge.streaming.tallies import IncrementalAggregationJob

SUBTOTAL_KEYS: Schema = {
    "event_date": "date",
    "user_id": "bigint",
    "reciever_id": "bigint",
    "gender": "string",
    "age": "int",
    "os": "string",
}
SUBTOTAL_COUNTS = ("feed_rows", "message_rows", "views", "likes")
SUBTOTALS_SCHEMA: Schema = {**SUBTOTAL_KEYS, **dict.fromkeys(SUBTOTAL_COUNTS, "bigint")}

QUEUED_MESSAGES_SCHEMA: Schema = {
    "record_id": "bigint",
    **MESSAGE_FIELDS,
    "queued_at": "timestamp_ntz",
    DAY_PARTITION: "date",
}
BAD_RECORDS_SCHEMA: Schema = {**MESSAGE_QUEUE_SCHEMA, "reason": "string"}


class DimensionTotals(IncrementalAggregationJob):
    """Streaming version of the daily dimension load.

    Daily totals are not additive over rows, because one feed row can pull in all of its user's
    earlier messages. They are additive over users, though. Each batch is therefore logged as
    subtotals per user and day, the affected users are aggregated with and without the batch, and
    the delta is added to the totals.
    """

    schema = DIMENSION_TOTALS_SCHEMA

    # Parquet skips data by page, so small pages reduce unneeded reads when scanning the log.
    settings = STATE_STORE_SETTINGS | {"parquet.page.row.count.limit": "2000"}

    def __init__(self, spark: SparkSession, folder: str, target: str | None = None):
        super().__init__(spark, folder)
        self.totals = get_totals_table(spark, target or f"{folder}/totals")
        # Feed and message subtotals are aggregated separately. This sort order lets each scan skip
        # the other type.
        self.subtotals = BatchLog(
            spark,
            f"{folder}/subtotals",
            SUBTOTALS_SCHEMA,
            dict.fromkeys(SUBTOTAL_COUNTS, F.sum),
            sort_by=[col("feed_rows") > 0, col("message_rows") == 0, DAY_PARTITION],
        )
        self._last_days: dict[int, list[dt.date]] = {}

    def transform(self, inbox: Warehouse) -> DataFrame:
        indicators = {
            name: flag.cast("long") for name, flag in activity_flags().items()
        }
        derived_cols = {DAY_PARTITION: day_of(), "gender": gender_label(), **indicators}
        return inbox.activity.withColumns(derived_cols).select(*SUBTOTALS_SCHEMA)

    def upsert(
        self, existing_df: DataFrame, changes_df: DataFrame, batch_id: int
    ) -> DataFrame:
        observation = Observation()
        day = col(DAY_PARTITION)
        new_df = self.subtotals.add(changes_df, batch_id, observation)
        row_count = observation.get["count"]
        days = sorted(observation.get["values"])
        self._last_days = {batch_id: days}

        # Only look up users for days that are already in the log.
        previous_df = self.subtotals.before(batch_id).filter(day.isin(days))
        affected_df = _explode_by_owner(
            new_df.filter(day.isin(get_partition_values(previous_df)))
        )
        previous_df = filter_by_keys(
            _explode_by_owner(previous_df),
            affected_df.select(day, "owner"),
            2 * row_count,
        )

        # Aggregate old and new versions together by using (day, owner, sign) as the day key.
        signed_df = previous_df.withColumn("sign", explode(lit([-1, 1]))).unionByName(
            _explode_by_owner(new_df).withColumn("sign", lit(1))
        )
        facts_df = _aggregate_daily_facts(
            signed_df.withColumn(DAY_PARTITION, struct(DAY_PARTITION, "owner", "sign"))
        )
        group_key = col(DAY_PARTITION)
        delta_cols = {name: col(name) * group_key["sign"] for name in LOAD_MEASURES}
        delta_df = roll_up(
            facts_df.withColumns(
                {**delta_cols, DAY_PARTITION: group_key[DAY_PARTITION]}
            )
        )
        return (
            delta_df.unionByName(existing_df)
            .groupBy(DAY_PARTITION, *SEGMENT)
            .agg(*sum_columns(LOAD_MEASURES))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(batch_df, batch_id)
        # If the batch was aggregated before a restart, its days are only available from the log.
        days = self._last_days.get(batch_id) or get_partition_values(
            self.subtotals.of(batch_id)
        )
        self.totals.replace(
            self.table.read().filter(col(DAY_PARTITION).isin(days)), days
        )

    def result(self) -> DataFrame:
        return self.totals.read()


def _explode_by_owner(subtotals_df: DataFrame) -> DataFrame:
    """Explode each subtotal into one row per distinct ``owner``: its user and its receiver."""
    owners = array_distinct(array("user_id", coalesce("reciever_id", "user_id")))
    return subtotals_df.withColumn("owner", explode(owners))


def _aggregate_daily_facts(subtotals_df: DataFrame) -> DataFrame:
    """Aggregate subtotals into daily facts for the ``owner`` in their ``event_date`` struct."""
    actions_df = (
        subtotals_df.filter(col("feed_rows") > 0)
        .groupBy("event_date", col("user_id").alias("uid"), "gender", "age", "os")
        .agg(*sum_columns(["likes", "views"]))
    )
    pairs_df = (
        subtotals_df.filter(col("message_rows") > 0)
        .groupBy("event_date", "user_id", "reciever_id")
        .agg(*sum_columns(["message_rows"]))
    )
    # Keep only the owner's metrics; the other user in each pair is aggregated under their own key.
    metrics_df = aggregate_message_metrics(pairs_df).filter(
        col("uid") == col("event_date.owner")
    )
    return join_message_metrics(actions_df, metrics_df)


class QueueIngest(StreamingJob):
    """Ingests and deduplicates message events from an at-least-once queue.

    Records are deduplicated against the target tables. A redelivered record has the same payload,
    so only its day partition or the quarantine table is searched. There is no streaming state to
    grow or expire, and batch retries are idempotent.
    """

    tables = ("message_queue",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.messages = PartitionedTable(
            spark, f"{folder}/messages", QUEUED_MESSAGES_SCHEMA, sort_by=["time"]
        )
        self.quarantine = PartitionedTable(
            spark, f"{folder}/quarantine", BAD_RECORDS_SCHEMA, partition_by=["reason"]
        )

    def transform(self, inbox: Warehouse) -> DataFrame:
        return inbox.table("message_queue")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_queue_records(batch_df.distinct()).persist()
        try:
            status = col("status")
            valid_df = parsed_df.filter(status == OK).withColumn(
                DAY_PARTITION, day_of()
            )
            self.messages.insert_missing(
                valid_df, ["record_id"], look_in=get_partition_values(valid_df)
            )
            invalid_df = parsed_df.filter(status != OK).withColumn("reason", status)
            self.quarantine.insert_missing(invalid_df, ["record_id"])
        finally:
            parsed_df.unpersist()

    def result(self) -> DataFrame:
        valid_df = self.messages.read().withColumn("status", lit(OK))
        invalid_df = self.quarantine.read().withColumnRenamed("reason", "status")
        return valid_df.unionByName(invalid_df, allowMissingColumns=True).select(
            "record_id", "status", *MESSAGE_FIELDS
        )
