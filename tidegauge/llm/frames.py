"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from tidegauge.llm.staging import ScratchSpace
from tidegauge.session import get_shuffle_partitions


def text_or_empty(text: Column | str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(text, lit("")).cast("string")


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``id``, cast to long, and ``text``, with nulls replaced by empty strings."""
    return docs.select(col(id_col).cast("long"), text_or_empty(text_col)).toDF(
        "id", "text"
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a helper column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def hash_range_bucket(spark: SparkSession, hash_value: Column) -> Column:
    """Map a 64-bit hash to an equal-width, order-preserving bucket, with a few buckets per task."""
    return shiftright(hash_value, 64 - (2 * get_shuffle_partitions(spark)).bit_length())


def number_rows(
    df: DataFrame,
    name: str,
    group_col: str,
    bucket: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Number each group's rows consecutively from 0, ordered by ``bucket`` and then ``order``.

    To avoid sending a whole group to one task, rows are ranked within their bucket and offset by
    the sizes of preceding buckets. ``df`` is read twice. Groups and buckets must not be null.
    """
    bucket_col = unique_column_name(df, "section")
    offset_col = unique_column_name(df, "before")
    bucketed = df.withColumn(bucket_col, bucket)
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy(group_col, bucket_col)
        .agg(count("*").alias(offset_col))
        .withColumn(
            offset_col, coalesce(F.sum(offset_col).over(preceding_window), lit(0))
        )
    )
    rank = row_number().over(Window.partitionBy(group_col, bucket_col).orderBy(*order))
    numbered = bucketed.join(offsets, [group_col, bucket_col]).withColumn(
        name, col(offset_col) + rank - 1
    )
    return numbered.select(*map(quoted, dict.fromkeys([*df.columns, name])))


def salt_by_key(
    scratch: ScratchSpace, df: DataFrame, key: str, row_weight: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt each key's rows by ``id`` hash. ``row_weight`` is the fraction of a bucket a row fills.

    Returns the rows with their salt in ``part``, and the keys with their salt count in ``parts``.
    """
    salt_counts = scratch.table(
        df.groupBy(key).agg(ceil(F.sum(row_weight)).alias("parts")), "parts"
    )
    salt = pmod(xxhash64("id"), col("parts"))
    return df.join(salt_counts, key).withColumn("part", salt).drop("parts"), salt_counts


def salt_and_replicate(
    scratch: ScratchSpace,
    bounded_df: DataFrame,
    skewed_df: DataFrame,
    key: str,
    row_weight: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``part`` salt to both sides of a skewed join to bound the size of each group.

    ``bounded_df`` must have a bounded number of rows per key; ``skewed_df`` may have any number.
    The skewed side is salted by :func:`salt_by_key`, and the other is replicated for every salt.
    """
    skewed_df, salt_counts = salt_by_key(scratch, skewed_df, key, row_weight)
    all_salts = explode(sequence(lit(0).cast("long"), col("parts") - 1))
    return (
        bounded_df.join(salt_counts, key).withColumn("part", all_salts).drop("parts"),
        skewed_df,
    )


def quoted(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")
