"""An outbox of reports and alerts for a chat bot or mailer to deliver."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from tidegauge.sinks.partitioned import PartitionedTable, get_partition_values
from tidegauge.sources.schemas import Schema

log = logging.getLogger(__name__)

OUTBOX_SCHEMA: Schema = {"message_id": "string", "text": "string", "run_date": "date"}


class Outbox:
    """One topic's messages, as JSON lines in ``<output>/outbox/topic=<topic>/run_date=<date>``.

    Writes are append-only and idempotent, so a sender that watches for new files delivers each
    message once even if the posting job is retried. Each topic is a separate table, so concurrent
    jobs can share an output folder. ``extra_fields`` declares additional columns stored with the
    topic's messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        topic: str,
        extra_fields: Schema | None = None,
    ):
        self._topic = topic
        path = f"{output}/outbox/topic={topic}"
        schema = {**(extra_fields or {}), **OUTBOX_SCHEMA}
        self._table = PartitionedTable(
            spark, path, schema, partition_by=["run_date"], file_format="json"
        )

    def post(self, run_date: dt.date | Column, messages_df: DataFrame) -> None:
        """Append messages, skipping subjects already posted for the same date.

        ``messages_df`` needs ``subject`` and ``text`` columns. ``run_date`` is either one date for
        all rows or a column expression evaluated per row.
        """
        df = messages_df.withColumn("run_date", lit(run_date))
        dates = (
            get_partition_values(df, "run_date")
            if isinstance(run_date, Column)
            else [run_date]
        )
        if dates:
            message_id = concat_ws("/", lit(self._topic), "run_date", "subject")
            df = df.withColumn("message_id", message_id)
            self._table.insert_missing(df, ["message_id"], look_in=dates)
            log.info("the %s outbox is up to date for %s", self._topic, dates[-1])

    def read(self) -> DataFrame:
        """Read all posted messages."""
        return self._table.read()
