"""Stable sharding with jump consistent hashing, using only Spark SQL expressions.

Based on Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). Each key
seeds an increasing pseudorandom sequence of shard numbers and is assigned to the last one in range.
No hash ring is stored, and adding a shard moves a proportional share of keys to it and no others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tidegauge.llm.frames import hash_range_bucket, number_rows, quoted

# The multiplier of the paper's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757

MAX_SHARDS = 2**31 - 1

# A key needs about ln(num_shards) jumps. The probability that any of the 2**64 keys exceeds this
# limit is below 1e-30.
MAX_JUMPS = 128

_UINT32_MASK = 2**32 - 1


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``state * LCG_MULTIPLIER + 1`` mod 2**64 in 32-bit halves to avoid SQL overflow errors."""
    low_factor = (LCG_MULTIPLIER & _UINT32_MASK) - 2**32
    high_factor = (LCG_MULTIPLIER - low_factor) >> 32
    product = low * low_factor + 1
    cross_terms = (high * low_factor).bitwiseAND(_UINT32_MASK) + low * high_factor
    return (cross_terms + shiftright(product, 32)).bitwiseAND(
        _UINT32_MASK
    ), product.bitwiseAND(_UINT32_MASK)


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a 64-bit integer, or null if the input is null."""
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")

    def make_state(*values: Column) -> Column:
        names = ("high", "low", "shard", "target")
        return struct(
            *(value.cast("long").alias(name) for name, value in zip(names, values))
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_random(state["high"], state["low"])
        target = (state["target"] + 1) * (float(2**31) / (shiftright(high, 1) + 1))
        next_state = make_state(high, low, state["target"], target)
        return when(state["target"] < num_shards, next_state).otherwise(state)

    seed = seed.cast("long")
    initial_state = make_state(
        shiftrightunsigned(seed, 32), seed.bitwiseAND(_UINT32_MASK), lit(0), lit(0)
    )
    steps = sequence(lit(1), lit(min(num_shards, MAX_JUMPS)))
    return when(
        seed.isNotNull(), aggregate(steps, initial_state, jump)["shard"].cast("int")
    )


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return a key's shard. Keys are hashed as strings, so 7 and '7' share a shard, as do all nulls."""
    return jump_hash(xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", identity: Sequence[str] = ()
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Slots are ordered by a hash of the key and ``identity`` columns, which gives each shard a
    pseudorandom order independent of partitioning. For a skewed key, pass the columns that
    distinguish its rows as ``identity`` to spread it across many tasks.

    Rows with equal keys, including null, share a shard, and duplicate rows get adjacent slots.
    Existing ``shard`` and ``slot`` columns are replaced. Empty input returns no rows.
    """
    sort_key = xxhash64(lit("slot"), key, *identity)
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    wrapped_df = df.select(
        struct("*").alias("row"),
        shard_for_key(col(key), num_shards).alias("shard"),
        sort_key.alias("place"),
        xxhash64(*map(quoted, hashable_cols)).alias("tie"),
    )
    bucket = hash_range_bucket(df.sparkSession, col("place"))
    numbered_df = number_rows(wrapped_df, "slot", "shard", bucket, ["place", "tie"])
    other_cols = df.drop("shard", "slot").columns
    return numbered_df.select(
        *(col("row")[name].alias(name) for name in other_cols), "shard", "slot"
    )


def shard_moves(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``from_shard`` and ``to_shard``."""
    shard_cols = {
        "from_shard": shard_for_key(col(key), num_shards),
        "to_shard": shard_for_key(col(key), new_num_shards),
    }
    return df.withColumns(shard_cols).filter(col("from_shard") != col("to_shard"))
