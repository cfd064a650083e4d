"""A date-partitioned table in one of the session's catalogs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tidegauge.session import materialize, session_settings, get_shuffle_partitions
from tidegauge.sinks.partitioned import get_partition_values
from tidegauge.sources.schemas import (
    DAY_PARTITION,
    Schema,
    SchemaError,
    validate_schema,
    to_ddl,
)

OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"


class CatalogTable:
    """The catalog counterpart of ``PartitionedTable``, for small tables queried by name."""

    def __init__(self, spark: SparkSession, name: str, schema: Schema):
        self.spark = spark
        self.name = name
        self.schema = schema

    def create(self) -> None:
        """Create the table if it does not exist, and validate its schema and partitioning."""
        self._run(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(self.schema)}) "
            f"USING parquet PARTITIONED BY ({DAY_PARTITION})"
        )
        validate_schema(self.spark.table(self.name), self.schema, self.name)
        columns = self.spark.catalog.listColumns(self.name)
        if [column.name for column in columns if column.isPartition] != [DAY_PARTITION]:
            raise SchemaError(
                f"{self.name} is not partitioned by {DAY_PARTITION} alone"
            )

    def location(self) -> str:
        """Return the table's storage location, creating the table if it does not exist."""
        self.create()
        metadata_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", args={"name": self.name}
        )
        return {row.col_name: row.data_type for row in metadata_df.collect()}[
            "Location"
        ]

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self.spark.table(self.name).select(*self.schema)

    def replace(
        self, df: DataFrame, covering: Collection[dt.date] = ()
    ) -> list[dt.date]:
        """Overwrite the partitions present in ``df`` and return their dates.

        Partitions in ``covering`` that receive no rows are truncated.
        """
        self.create()
        df = materialize(df.select(*self.spark.table(self.name).columns))
        repartitioned_df = df.repartition(
            get_shuffle_partitions(self.spark), DAY_PARTITION
        )
        with session_settings(self.spark, {OVERWRITE_MODE_KEY: "dynamic"}):
            repartitioned_df.write.insertInto(self.name, overwrite=True)

        written_dates = get_partition_values(df)
        nulls = ", ".join("NULL" for name in df.columns if name != DAY_PARTITION)
        with session_settings(self.spark, {OVERWRITE_MODE_KEY: "static"}):
            for day in set(covering).difference(written_dates):
                self._run(
                    f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION ({DAY_PARTITION} = '{day}') "
                    f"SELECT {nulls} WHERE false"
                )
        return written_dates

    def _run(self, statement: str) -> None:
        self.spark.sql(statement, args={"name": self.name})
