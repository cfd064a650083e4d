"""The app's tables, each validated against its declared schema on first access."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidegauge.functions.measures import FEED, MESSAGE
from tidegauge.sources.filters import build_pruning_columns
from tidegauge.sources.schemas import (
    PRUNING_FIELDS,
    TABLE_SCHEMAS,
    validate_schema,
    get_schema,
)

# A source or target with this prefix is a catalog identifier; anything else is a folder path.
CATALOG_PREFIX = "catalog:"


def parse_catalog_name(location: str) -> str | None:
    """Return the name from a ``catalog:<name>`` location, or None for a folder path."""
    text = str(location)
    return (
        text.removeprefix(CATALOG_PREFIX) if text.startswith(CATALOG_PREFIX) else None
    )


def get_table_path(folder: str, name: str) -> str:
    """Return the path of a warehouse table, either a single Parquet file or a folder of them."""
    return f"{folder}/{name}.parquet"


def build_activity_log(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Union the feed and message rows, tagging each with its ``origin``.

    A column present in only one input is null for the other, except for pruning columns. Those are
    derived where missing, so that filters on them are correct for both inputs.
    """
    dfs_by_origin = {FEED: feed_df, MESSAGE: messages_df}
    pruning_columns = PRUNING_FIELDS.keys() & {*feed_df.columns, *messages_df.columns}

    def prepare_input(origin: str) -> DataFrame:
        missing = {
            name: build_pruning_columns()[name]
            for name in pruning_columns.difference(dfs_by_origin[origin].columns)
        }
        return dfs_by_origin[origin].withColumns({"origin": lit(origin), **missing})

    return prepare_input(FEED).unionByName(
        prepare_input(MESSAGE), allowMissingColumns=True
    )


class Warehouse:
    """Access to input tables by name, through a pluggable ``loader``."""

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = loader
        self._checked: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Create a warehouse over ``<folder>/<name>.parquet`` tables, flat or date-partitioned."""
        return cls(spark, lambda name: spark.read.parquet(get_table_path(folder, name)))

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> Warehouse:
        """Create a warehouse over a database in any of the session's catalogs."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"))

    def table(self, name: str) -> DataFrame:
        """Return a validated table with its declared columns and any pruning columns it has."""
        if name not in self._checked:
            df = self._load(name)
            schema = dict(TABLE_SCHEMAS[name])
            validate_schema(df, schema, name)
            pruning_columns = [
                column
                for column, dtype in get_schema(df).items()
                if PRUNING_FIELDS.get(column) == dtype
            ]
            self._checked[name] = df.select(*schema | dict.fromkeys(pruning_columns))
        return self._checked[name]

    @property
    def feed(self) -> DataFrame:
        """One row per feed action."""
        return self.table("feed_actions")

    @property
    def messages(self) -> DataFrame:
        """One row per message."""
        return self.table("message_actions")

    @property
    def activity(self) -> DataFrame:
        """The union of feed actions and messages; see :func:`build_activity_log`."""
        return build_activity_log(self.feed, self.messages)
