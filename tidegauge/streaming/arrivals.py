"""Streaming metrics for monitoring ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tidegauge.functions.measures import FEED, MESSAGE, sum_columns
from tidegauge.functions.timeparts import SLOT, slot_of
from tidegauge.operators.quality import is_late
from tidegauge.operators.slots import generate_slots
from tidegauge.sources.warehouse import Warehouse
from tidegauge.streaming.tallies import IncrementalAggregationJob


class ArrivalVolume(IncrementalAggregationJob):
    """Count rows per table and 15-minute ingest slot, to tell a stalled pipeline from low traffic.

    Neither table blocks the other, and files may arrive out of order. The result covers every slot
    up to the latest arrival in either table, so a stalled table shows zeros. The latest slot is
    still incomplete.
    """

    schema = {
        "origin": "string",
        "slot_start": "timestamp_ntz",
        "row_count": "bigint",
        "late_rows": "bigint",
        "oldest_time": "timestamp_ntz",
    }

    def transform(self, source: Warehouse) -> DataFrame:
        return source.activity.select(
            "origin",
            slot_of("ingested_at").alias("slot_start"),
            lit(1).alias("row_count"),
            is_late().cast("int").alias("late_rows"),
            col("time").alias("oldest_time"),
        )

    def upsert(
        self, existing_df: DataFrame, updates_df: DataFrame, batch_id: int
    ) -> DataFrame:
        return (
            updates_df.unionByName(existing_df)
            .groupBy("origin", "slot_start")
            .agg(
                *sum_columns(["row_count", "late_rows"]),
                F.min("oldest_time").alias("oldest_time"),
            )
        )

    def result(self) -> DataFrame:
        counts_df = self.table.read()
        first_slot, last_slot = counts_df.agg(
            F.min("slot_start"), F.max("slot_start")
        ).first()
        if first_slot is None:
            return counts_df
        return (
            generate_slots(self.spark, first_slot, last_slot + SLOT)
            .withColumn("origin", explode(lit([FEED, MESSAGE])))
            .join(counts_df, ["origin", "slot_start"], "left")
            .fillna(0)
        )
