"""Ingest tab-separated feed exports into a typed table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    count_if,
    current_date,
    substring_index,
    when,
    xxhash64,
)

from tidegauge.functions.timeparts import day_of
from tidegauge.jobs.errors import ReconciliationError
from tidegauge.operators.skew import filter_by_keys
from tidegauge.session import materialize, materialize_with_summary
from tidegauge.sinks.partitioned import PartitionedTable
from tidegauge.sources.exports import HEADER, OK, parse_export_lines
from tidegauge.sources.schemas import (
    DAY_PARTITION,
    FEED_EXPORT_LINES_SCHEMA,
    FEED_FIELDS,
    Schema,
    validate_schema,
)

log = logging.getLogger(__name__)

LINE_KEY_SCHEMA: Schema = {"file_name": "string", "line_id": "bigint"}
ACTIONS_SCHEMA: Schema = {**LINE_KEY_SCHEMA, **FEED_FIELDS, DAY_PARTITION: "date"}
QUARANTINE_SCHEMA: Schema = {**LINE_KEY_SCHEMA, "line": "string", "reason": "string"}
RECEIPTS_SCHEMA: Schema = {
    "file_name": "string",
    "lines": "bigint",
    "good": "bigint",
    "headers": "bigint",
    "bad": "bigint",
    "checksum": "bigint",
    "loaded_on": "date",
}


def _checksum() -> Column:
    """Return an aggregate checksum of a file's lines and base name, ignoring its directory."""
    base_name = substring_index("file_name", "/", -1)
    return bit_xor(xxhash64(base_name, "line_id", "line")).alias("checksum")


class ExportIngest:
    """Load exports into ``actions`` (by day), ``quarantine`` and ``receipts`` under ``target``.

    A receipt is written once a file's line counts reconcile. Later loads skip that file, even if it
    moves to another directory. A different file with the same name is loaded as new, but modifying
    a file in place is an error. Inserts are idempotent, so a partially failed load is safe to
    retry.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.actions = PartitionedTable(
            spark, f"{target}/actions", ACTIONS_SCHEMA, sort_by=["time"]
        )
        self.quarantine = PartitionedTable(
            spark, f"{target}/quarantine", QUARANTINE_SCHEMA, partition_by=["reason"]
        )
        self.receipts = PartitionedTable(
            spark, f"{target}/receipts", RECEIPTS_SCHEMA, partition_by=["loaded_on"]
        )

    def load(self, lines: DataFrame) -> DataFrame:
        """Load new files and return each of their parsed lines with its status."""
        validate_schema(lines, FEED_EXPORT_LINES_SCHEMA, "export lines")
        new_lines = self._not_yet_loaded(lines)
        status = col("status")
        is_valid = status == OK
        is_invalid = ~status.isin(OK, HEADER)
        parsed, summary = materialize_with_summary(
            parse_export_lines(new_lines).withColumn(DAY_PARTITION, day_of()),
            days=collect_set(DAY_PARTITION),
            good=count_if(is_valid),
            bad=count_if(is_invalid),
        )
        self.actions.insert_missing(
            parsed.filter(is_valid), LINE_KEY_SCHEMA, look_in=summary["days"]
        )
        self.quarantine.insert_missing(
            parsed.filter(is_invalid).withColumn("reason", status), LINE_KEY_SCHEMA
        )
        self._issue_receipts(parsed, self.actions.read(summary["days"]))
        log.info(
            "loaded %d line(s) and quarantined %d", summary["good"], summary["bad"]
        )
        return parsed.select(*LINE_KEY_SCHEMA, "status", *FEED_FIELDS)

    def _not_yet_loaded(self, lines: DataFrame) -> DataFrame:
        receipts = self.receipts.read()
        new_files, summary = materialize_with_summary(
            lines.groupBy("file_name")
            .agg(_checksum())
            .join(receipts, "checksum", "left_anti")
            .join(receipts.select("file_name", "loaded_on"), "file_name", "left"),
            files=count("*"),
            changed=F.min(when(col("loaded_on").isNotNull(), col("file_name"))),
        )
        if summary["changed"]:
            raise ReconciliationError(
                f"{summary['changed']} has changed since it was loaded"
            )
        return filter_by_keys(lines, new_files.select("file_name"), summary["files"])

    def _issue_receipts(self, parsed: DataFrame, stored_actions: DataFrame) -> None:
        def count_by_file(df: DataFrame, count_col: str) -> DataFrame:
            return df.groupBy("file_name").agg(count("*").alias(count_col))

        is_header = col("status") == HEADER
        receipts = materialize(
            parsed.groupBy("file_name")
            .agg(
                count("*").alias("lines"),
                count_if(is_header).alias("headers"),
                _checksum(),
            )
            .join(count_by_file(stored_actions, "good"), "file_name", "left")
            .join(count_by_file(self.quarantine.read(), "bad"), "file_name", "left")
            .fillna(0)
            .withColumn("loaded_on", current_date())
        )
        mismatch = receipts.filter("good + headers + bad != lines").first()
        if mismatch:
            raise ReconciliationError(
                f"{mismatch.file_name} has {mismatch.lines} lines, but {mismatch.good} good and {mismatch.bad} "
                f"bad ones are stored beside {mismatch.headers} header(s)"
            )
        self.receipts.insert_missing(receipts, ["file_name"])
