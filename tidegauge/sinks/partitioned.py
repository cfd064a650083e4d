"""File-based tables partitioned by date or by any other column."""

from __future__ import annotations

import json
import secrets
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import collect_set, lit

from tidegauge.session import get_shuffle_partitions
from tidegauge.sinks.files import Folder
from tidegauge.sources.schemas import (
    DAY_PARTITION,
    Schema,
    SchemaError,
    validate_schema,
    to_ddl,
)

SCHEMA_FILE = "_schema.json"

# Hadoop's committer commits all task output under its attempt ID, even that of a killed job. A
# unique ID per append avoids committing that stale output and duplicating rows.
COMMIT_ATTEMPT_KEY = "mapreduce.job.application.attempt.id"


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from unions and joins."""
    columns = [lit(None).cast(dtype).alias(name) for name, dtype in schema.items()]
    return spark.range(0).select(*columns).filter(lit(False))


def get_partition_values(df: DataFrame, column: str = DAY_PARTITION) -> list:
    """Return the sorted distinct values of a partition column, which are few enough to collect."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


class PartitionedTable:
    """A Hive-style partitioned table with a declared schema, readable by any engine.

    ``partition_by`` lists the partition columns; a "partition" below is a value of the first. Rows
    are sorted by ``sort_by`` within each file. Spark splits a large partition across several
    writers unless ``file_per_partition`` is set, which suits small aggregate tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        *,
        partition_by: Sequence[str] = (DAY_PARTITION,),
        sort_by: Sequence[Column | str] = (),
        file_per_partition: bool = False,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self._partition_by = tuple(partition_by)
        self._partition = partition_by[0]
        self._sort_by = tuple(sort_by)
        self._file_per_partition = file_per_partition
        self._format = file_format

    def create(self) -> None:
        """Create the table if it does not exist, rejecting an incompatible schema or layout."""
        if self.folder.has(SCHEMA_FILE):
            stored_schema = json.loads(self.folder.read_text(SCHEMA_FILE))
            if stored_schema != dict(self.schema):
                raise SchemaError(
                    f"{self.folder.path} is a table of {to_ddl(stored_schema)}"
                )
            return
        names = self.folder.names()
        if any(not name.startswith(f"{self._partition}=") for name in names):
            raise SchemaError(
                f"{self.folder.path} is not partitioned by {self._partition}"
            )
        if names:
            existing_df = self.spark.read.format(self._format).load(self.folder.path)
            validate_schema(existing_df, self.schema, self.folder.path)
        self.folder.write_text(SCHEMA_FILE, json.dumps(dict(self.schema)))

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        if partitions is None:
            paths = [self.folder.path] if self.folder.names() else []
        else:
            folder_names = sorted({self._folder_name(value) for value in partitions})
            paths = [
                self.folder.child(name)
                for name in folder_names
                if self.folder.has(name)
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.format(self._format).schema(to_ddl(self.schema))
        return (
            reader.option("basePath", self.folder.path).load(paths).select(*self.schema)
        )

    def replace(
        self, df: DataFrame, covering: Collection = (), spread: bool = True
    ) -> list:
        """Overwrite the partitions present in ``df`` and return their values.

        Partitions in ``covering`` that receive no rows are truncated; all others are unchanged.
        Spark swaps folders only after every task has finished, so a failed job changes nothing, and
        a retry recovers from an interrupted swap. Pass ``spread=False`` to avoid a shuffle when
        ``df`` is already distributed by the partition columns.
        """
        self.create()
        observation = Observation()
        output_df = self._spread(df) if spread else self._checked(df)
        output_df = output_df.observe(
            observation, collect_set(self._partition).alias("values")
        )
        writer = self._writer(output_df).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").save(self.folder.path)
        written_partitions = sorted(observation.get["values"])
        for value in set(covering).difference(written_partitions):
            self._clear(value)
        return written_partitions

    def insert_missing(
        self,
        df: DataFrame,
        key_columns: Collection[str],
        look_in: Collection | None = None,
    ) -> None:
        """Append rows whose key is not yet in the table, leaving existing files untouched.

        Keys must be non-null and unique in ``df``. ``look_in`` limits the lookup to the given
        partitions and must include any that could hold these keys; by default all are searched.
        """
        self.create()
        df = df.join(
            self.read(look_in).select(*key_columns), list(key_columns), "left_anti"
        )
        writer = self._writer(self._spread(df)).option(
            COMMIT_ATTEMPT_KEY, secrets.randbits(31)
        )
        writer.mode("append").save(self.folder.path)

    def _folder_name(self, value: object) -> str:
        return f"{self._partition}={value}"

    def _checked(self, df: DataFrame) -> DataFrame:
        validate_schema(df, self.schema, f"rows for {self.folder.path}")
        return df.select(*self.schema)

    def _spread(self, df: DataFrame) -> DataFrame:
        df = self._checked(df)
        if self._file_per_partition:
            return df.repartition(
                get_shuffle_partitions(self.spark), *self._partition_by
            )
        return df.hint("rebalance", *self._partition_by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
        return sorted_df.write.format(self._format).partitionBy(*self._partition_by)

    def _clear(self, value: object) -> None:
        """Truncate one partition, which a dynamic overwrite cannot do."""
        name = self._folder_name(value)
        if self.folder.has(name):
            empty_df = create_empty_df(self.spark, self.schema).drop(self._partition)
            writer = empty_df.write.format(self._format).partitionBy(
                *self._partition_by[1:]
            )
            writer.option("partitionOverwriteMode", "static")
            writer.mode("overwrite").save(self.folder.child(name))


class StepTable:
    """A table that a stream appends to, one ``step=<n>`` partition at a time.

    Rewriting a step overwrites its partition, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._schema = schema
        self._table = PartitionedTable(
            spark, path, {**schema, "step": "int"}, partition_by=["step"]
        )

    def put(self, df: DataFrame, step: int) -> None:
        """Write one step's partition without a shuffle."""
        self._table.create()
        validate_schema(df, self._schema, f"rows for {self._table.folder.path}")
        writer = df.select(*self._schema).write.mode("overwrite")
        writer.parquet(self._table.folder.child(f"step={step}"))

    def read(self, steps: Collection[int] | None = None) -> DataFrame:
        """Read the given steps, or all steps by default."""
        return self._table.read(steps).drop("step")
