"""Partial aggregates that a stream writes per micro-batch and reads back in later batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count

from tidegauge.sinks.partitioned import StepTable, create_empty_df
from tidegauge.sources.schemas import Schema

FAN_IN = 16


class BatchLog:
    """A log of per-batch, re-aggregatable ``measures``, keyed by the remaining columns.

    Compaction is tiered: every ``FAN_IN`` directories at one level are merged into one at the next,
    so reading a year of one-minute batches touches at most 70 directories. Writes are determined
    by the batch ID alone, so replaying a batch is idempotent.

    Files are sorted by ``sort_by``, which defaults to the first key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        measures: Mapping[str, Callable[[str], Column]],
        sort_by: Sequence[Column | str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._measures = measures
        self._keys = [name for name in schema if name not in measures]
        self._sort_by = list(sort_by) or self._keys[:1]

    def add(
        self, df: DataFrame, batch_id: int, observation: Observation | None = None
    ) -> DataFrame:
        """Aggregate a batch to one row per key, write it and return the stored rows.

        If given, ``observation`` collects the ``count`` of rows written and the distinct
        ``values`` of the first key column.
        """
        aggregated_df = self._merged(df)
        if observation is not None:
            key_values = collect_set(self._keys[0]).alias("values")
            aggregated_df = aggregated_df.observe(
                observation, count("*").alias("count"), key_values
            )
        self._level(0).put(aggregated_df, batch_id)
        level, num_steps = 0, batch_id + 1
        while num_steps % FAN_IN == 0:
            df = self._level(level).read(range(num_steps - FAN_IN, num_steps))
            level, num_steps = level + 1, num_steps // FAN_IN
            self._level(level).put(self._merged(df), num_steps - 1)
        return self.of(batch_id)

    def of(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        return self._level(0).read([batch_id])

    def before(self, batch_id: int) -> DataFrame:
        """Read all batches before ``batch_id``. The result may contain multiple rows per key."""
        df = create_empty_df(self._spark, self._schema)
        level = 0
        num_steps = batch_id
        while num_steps:
            uncompacted_steps = range(num_steps - num_steps % FAN_IN, num_steps)
            df = df.union(self._level(level).read(uncompacted_steps))
            level, num_steps = level + 1, num_steps // FAN_IN
        return df

    def _level(self, level: int) -> StepTable:
        return StepTable(self._spark, f"{self._path}/level-{level}", self._schema)

    def _merged(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key, sorted to enable data skipping on the sort columns."""
        agg_exprs = (
            agg_fn(name).alias(name) for name, agg_fn in self._measures.items()
        )
        return (
            df.groupBy(*self._keys).agg(*agg_exprs).sortWithinPartitions(*self._sort_by)
        )
