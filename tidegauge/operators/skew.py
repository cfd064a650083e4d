"""Join helpers for skewed keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, so
it does not apply when one side is cached or was just aggregated. These helpers use salting instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tidegauge.session import get_shuffle_partitions

# Row count above which a key is hot, meaning too large for a single task.
HOT_KEY_ROWS = 200_000

# If the table size is known, a key is also hot above both this count and the mean partition size.
WARM_KEY_ROWS = 100

# Maximum number of keys to salt. Any remaining key holds less than 0.1% of the rows.
MOST_HOT_KEYS = 1000

# Number of salt buckets per day or slot. Must be a power of two.
CALENDAR_SALTS = 32

# Maximum number of keys to broadcast, assuming a few short columns per key.
MOST_BROADCAST_KEYS = 1_000_000


def broadcast_if_small(keys_df: DataFrame, key_count: int) -> DataFrame:
    """Add a broadcast hint if ``key_count`` is within the broadcast limit."""
    return broadcast(keys_df) if key_count <= MOST_BROADCAST_KEYS else keys_df


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, which has at most ``key_count`` keys."""
    return df.join(broadcast_if_small(keys_df, key_count), keys_df.columns, "left_semi")


def join_by_period(
    df: DataFrame, periods: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Join ``df`` to a table with a few rows per day or slot, salting to handle skewed periods.

    Spark broadcasts ``periods`` if it is small enough. Otherwise, a salt hashed from the ``by``
    column distributes each period's rows across tasks.
    """
    # Use a bitmask because modulo is nullable. The null filter Spark would infer from it prevents
    # shuffle reuse between ``df`` and ``periods`` when both come from the same aggregation.
    salt = F.hash(by).bitwiseAND(CALENDAR_SALTS - 1)
    all_salts = explode(sequence(lit(0), lit(CALENDAR_SALTS - 1)))
    salted_df = df.withColumn("salt", salt)
    return salted_df.join(periods.withColumn("salt", all_salts), [*keys, "salt"]).drop(
        "salt"
    )


def frequent_keys(key: str) -> Column:
    """Return an aggregate of the most frequent ``key`` values, using a bounded top-k sketch."""
    return call_function("approx_top_k", col(key), lit(MOST_HOT_KEYS))


@dataclass(frozen=True)
class SaltedJoin:
    """A join to a lookup table with one row per ``key``, salted on the given hot keys.

    All other keys use a single salt, so replication adds little to a large lookup table.
    """

    key: str
    hot: Sequence[int]
    salts: int

    @classmethod
    def from_counts(
        cls, df: DataFrame, key: str, key_counts: Sequence[Row], size: int | None = None
    ) -> SaltedJoin:
        """Build a salted join from :func:`frequent_keys` output and an optional total row count."""
        num_partitions, threshold = (
            get_shuffle_partitions(df.sparkSession),
            HOT_KEY_ROWS,
        )
        if size is not None:
            threshold = min(threshold, max(WARM_KEY_ROWS, size // num_partitions))
        hot_keys = [
            value
            for value, count in key_counts
            if count > threshold and value is not None
        ]
        return cls(key, hot_keys, num_partitions)

    @classmethod
    def measure(cls, df: DataFrame, key: str) -> SaltedJoin:
        """Build a salted join by scanning ``df`` once to detect hot keys."""
        return cls.from_counts(df, key, df.agg(frequent_keys(key)).first()[0])

    @property
    def join_keys(self) -> list[str]:
        """The join columns, including the salt if there are hot keys."""
        return [self.key, "salt"] if self.hot else [self.key]

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt the rows of hot keys using a row hash, which is deterministic on task retries."""
        if not self.hot:
            return df
        return df.withColumn("salt", pmod(xxhash64(*df.columns), self._salt_count()))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row once per salt."""
        if not self.hot:
            return lookup
        return lookup.withColumn(
            "salt", explode(sequence(lit(0), self._salt_count() - 1))
        )

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to ``lookup`` on the key. Supports inner and left joins."""
        return (
            self.scatter(df)
            .join(self.replicate(lookup), self.join_keys, how)
            .drop("salt")
        )

    def _salt_count(self) -> Column:
        return when(col(self.key).isin(*self.hot), self.salts).otherwise(1).cast("long")
