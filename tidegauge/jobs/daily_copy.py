"""Copy the activity tables into daily partitions.

The copy is itself a warehouse, with added pruning columns. Jobs that read from it can skip the
days, slots and previously ingested rows they do not need. Files are sorted by ingestion date and
then event time, so late-arriving rows follow those ingested on the event date.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidegauge.functions.timeparts import day_of
from tidegauge.jobs.errors import ReconciliationError
from tidegauge.operators.quality import daily_manifest
from tidegauge.session import materialize
from tidegauge.sinks.partitioned import PartitionedTable
from tidegauge.sources.filters import build_pruning_columns
from tidegauge.sources.schemas import DAY_PARTITION, PRUNING_FIELDS, TABLE_SCHEMAS
from tidegauge.sources.warehouse import Warehouse, build_activity_log, get_table_path

log = logging.getLogger(__name__)

MAX_REPORTED_MISMATCHES = 5


def copy_by_day(warehouse: Warehouse, target: str) -> DataFrame:
    """Copy both tables, reconcile daily row counts and return the manifest of the copy."""
    source_dfs = {
        name: warehouse.table(name) for name in ("feed_actions", "message_actions")
    }
    copied_dfs = []
    sort_keys = [day_of("ingested_at"), "time"]
    for name, df in source_dfs.items():
        schema = {**TABLE_SCHEMAS[name], **PRUNING_FIELDS}
        table = PartitionedTable(
            warehouse.spark, get_table_path(target, name), schema, sort_by=sort_keys
        )
        written_days = table.replace(df.withColumns(build_pruning_columns()))
        log.info("copied %d day(s) of %s to %s", len(written_days), name, target)
        copied_dfs.append(table.read())
    manifest_df = materialize(daily_manifest(build_activity_log(*copied_dfs)))
    _check_row_counts(warehouse.activity, manifest_df)
    return manifest_df


def _check_row_counts(activity_df: DataFrame, manifest_df: DataFrame) -> None:
    expected_df = activity_df.groupBy("origin", day_of().alias(DAY_PARTITION)).count()
    mismatches = (
        expected_df.join(manifest_df, ["origin", DAY_PARTITION], "full")
        .select("origin", DAY_PARTITION, "count", "row_count")
        .fillna(0)
        .filter(col("count") != col("row_count"))
        .take(MAX_REPORTED_MISMATCHES)
    )
    if mismatches:
        details = "; ".join(
            f"{origin} on {day} has {expected_count} rows, its copy {actual_count}"
            for origin, day, expected_count, actual_count in mismatches
        )
        raise ReconciliationError(f"the copy differs from its source: {details}")
