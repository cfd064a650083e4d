"""Export the full history of the report time series as files a dashboard can plot directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from tidegauge.operators.reports import HISTORY_SERIES, series_history
from tidegauge.sinks.partitioned import PartitionedTable, create_empty_df
from tidegauge.sources.schemas import Schema
from tidegauge.sources.warehouse import Warehouse

SERIES_SCHEMA: Schema = {"series": "string", "period_start": "date", "metric": "double"}
INDEXED_SERIES_SCHEMA: Schema = {
    "series": "string",
    "period_start": "date",
    "position": "bigint",
    "metric": "double",
}


def _table(spark: SparkSession, output_path: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        output_path,
        SERIES_SCHEMA,
        partition_by=["series"],
        sort_by=["period_start"],
        file_per_partition=True,
    )


def export_series(warehouse: Warehouse, output_path: str) -> DataFrame:
    """Overwrite each series with one date-sorted Parquet file and return :func:`read_series`.

    A series has at most one row per day, so it fits in one file regardless of event volume.
    """
    history_df = (
        series_history(warehouse.activity)
        .select("kpi", "date", "value")
        .toDF(*SERIES_SCHEMA)
    )
    _table(warehouse.spark, output_path).replace(history_df, covering=HISTORY_SERIES)
    return read_series(warehouse.spark, output_path)


def read_series(spark: SparkSession, output_path: str) -> DataFrame:
    """Read an export, adding each row's 1-based ``position`` within its series in file order."""
    df = _table(spark, output_path).read()
    if not df.inputFiles():
        return create_empty_df(spark, INDEXED_SERIES_SCHEMA)
    with_metadata_df = df.select(
        *SERIES_SCHEMA, "_metadata.file_name", "_metadata.row_index"
    )
    position = row_number().over(
        Window.partitionBy("series").orderBy("file_name", "row_index")
    )
    return with_metadata_df.withColumn("position", position.cast("long")).select(
        *INDEXED_SERIES_SCHEMA
    )
