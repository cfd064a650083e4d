"""Pack documents into training sequences with little padding and no unnecessary splits.

The planner only sees a histogram of chunk lengths. Its plan defines the slots available for each
length, and each chunk is mapped to a slot by its row number among chunks of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidegauge.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from tidegauge.llm.frames import hash_range_bucket, select_id_and_text, number_rows
from tidegauge.llm.packing_plan import Configuration, plan_sequences
from tidegauge.llm.staging import stage_table
from tidegauge.llm.tokenizing import encode_documents, load_tokenizer, sanitize_text

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_RUN_COLUMNS = ("length", "first", "stop", "copies", "first_sequence", "first_offset")


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into chunks; see ``CHUNK_SCHEMA``.

    Only documents longer than ``capacity`` are split, and every chunk after the first is full. A
    null or empty text yields one chunk containing only the end id. Null ids and duplicate rows are
    chunked like any other row. Other columns are ignored, and empty input returns no chunks.
    """
    tokenizer_factory = load_tokenizer(tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, doc_lengths, token_ids in encode_documents(
            batches, tokenizer_factory, end_id
        ):
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_ends = (
                doc_lengths[doc_indices]
                - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
            )
            chunk_lengths = np.minimum(chunk_ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_ends - chunk_lengths,
                    "length": chunk_lengths,
                    "ids": to_binary_array(
                        token_ids, lengths_to_offsets(chunk_lengths)
                    ),
                }
            )

    text_df = select_id_and_text(docs, id_col, text_col).withColumn(
        "text", sanitize_text("text")
    )
    return text_df.mapInArrow(chunk_batches, CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame, capacity: int, identity: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    The ``length`` column must be between 1 and ``capacity``. Chunks of equal length are ordered by
    a hash of the ``identity`` columns, so the result is independent of partitioning and a skewed
    length is spread across all tasks. Duplicate rows each get their own slot. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and empty input returns no rows.
    """
    spark = chunks.sparkSession
    chunks = stage_table(chunks.drop("sequence_id", "offset"), "pieces")
    length = col("length").cast("long")
    valid_length = when(length.between(1, capacity), length)
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    runs = np.array(
        list(_iter_plan_runs(plan_sequences(histogram, capacity))), np.int64
    )
    runs = pa.table(dict(zip(_RUN_COLUMNS, runs.reshape(-1, len(_RUN_COLUMNS)).T)))
    wrapped_df = chunks.select(
        struct("*").alias("row"),
        length.alias("length"),
        xxhash64(*identity).alias("place"),
    )
    bucket = hash_range_bucket(spark, col("place"))
    numbered_df = number_rows(wrapped_df, "number", "length", bucket, ["place"])
    index_in_run = col("number") - col("first")
    # Safe to broadcast: each pricing round adds at most one configuration per length, so the
    # number of runs is bounded by the capacity alone.
    return (
        numbered_df.join(broadcast(spark.createDataFrame(runs)), "length")
        .filter((index_in_run >= 0) & (col("number") < col("stop")))
        .select(
            "row.*",
            expr("first_sequence + (number - first) div copies").alias("sequence_id"),
            (col("first_offset") + index_in_run % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids`` and per-chunk ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _iter_plan_runs(plan: Mapping[Configuration, int]) -> Iterator[tuple[int, ...]]:
    """Yield a row-number range and its placement per configuration and length; see ``_RUN_COLUMNS``."""
    assigned_counts: Counter[int] = Counter()
    sequence_id = 0
    for configuration, count in sorted(plan.items()):
        offset = 0
        for length, copies in configuration:
            start = assigned_counts[length]
            assigned_counts[length] += copies * count
            yield length, start, assigned_counts[length], copies, sequence_id, offset
            offset += copies * length
        sequence_id += count
