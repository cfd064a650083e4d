"""Exact deduplication, salted to avoid skew when one text dominates the corpus.

Duplicates are merged in three stages: within each batch, within each (digest, salt) group, and
across the salts of each digest. Digests are only used to co-locate candidates. Every stage compares
the full texts, so a hash collision cannot merge distinct documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc_nulls_last,
    lit,
    pmod,
    posexplode,
    sha2,
    size,
    struct,
    when,
)

from tidegauge.llm.arrays import lengths_to_offsets, distinct_rows
from tidegauge.llm.frames import select_id_and_text, text_or_empty
from tidegauge.llm.staging import stage_table

NUM_SALTS = 64


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``digest`` of each input row.

    Texts are duplicates only if they match exactly, with null treated as empty. Each group keeps
    exactly one row: the one with the largest id, nulls last. Repeated rows all count towards the
    group size, and at most one of them is kept. Other columns are ignored, and empty input produces
    empty output.

    Each text is shuffled once. Only the representative of a salted group whose digest spans several
    salts is shuffled again, so the final stage sees at most ``salts`` rows per text.
    """
    hashed_docs = select_id_and_text(docs, id_col, text_col).withColumns(
        {
            "digest": digest(col("text")).cast("string"),
            "salt": pmod(F.hash("id"), lit(salts)),
        }
    )
    batch_deduped = hashed_docs.mapInArrow(
        _deduplicate_batches,
        "id long, text string, digest string, salt int, members array<long>",
    ).withColumn("size", size("members").cast("long"))

    salted = _merge_duplicate_groups(
        batch_deduped.join(
            _find_cross_salt_digests(hashed_docs), ["digest", "salt"], "left"
        ),
        ["digest", "salt"],
    )
    needs_final_merge = col("wins") & col("contested")
    salted = stage_table(
        salted.withColumn("text", when(needs_final_merge, col("text"))), "salted-copies"
    )

    join_keys = ["digest", "salt", "variant"]
    representatives = salted.filter(needs_final_merge).withColumnRenamed(
        "variant", "salt_variant"
    )
    final_groups = _merge_duplicate_groups(representatives, ["digest"]).select(
        "digest", "salt", "salt_variant", struct("id", "size", "wins")
    )
    resolved_group = coalesce("final", struct("id", "size", "wins"))
    return (
        salted.join(final_groups.toDF(*join_keys, "final"), join_keys, "left")
        .withColumn("group", resolved_group)
        .select(
            "digest", "wins", "group", posexplode("members").alias("place", "member")
        )
        .select(
            col("member").alias(id_col),
            col("group.id").alias("keep_id"),
            col("group.size").alias("group_size"),
            ((col("place") == 0) & col("wins") & col("group.wins")).alias("kept"),
            "digest",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicates`, with all their columns.

    Rows with the same id and text count as one document, and an arbitrary one is kept.
    """

    def build_doc_key(doc_id: Column, digest: Column) -> Column:
        return struct(doc_id.cast("long").alias("id"), digest.alias("digest")).alias(
            "identity"
        )

    deduped = exact_duplicates(select_id_and_text(docs, id_col, text_col), "id").filter(
        "kept"
    )
    keyed_docs = docs.select(
        struct("*").alias("row"),
        build_doc_key(col(id_col), sha256(text_or_empty(text_col))),
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    return (
        keyed_docs.join(
            deduped.select(build_doc_key(col("id"), col("digest"))),
            "identity",
            "left_semi",
        )
        .withColumn("occurrence", row_number)
        .filter(col("occurrence") == 1)
        .select("row.*")
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the max-id row per text and salt in each batch, listing member ids in descending order.

    Rows are never merged across salts, so each reaches the same task even if a retry rebatches them.
    """
    for batch in batches:
        text_codes = batch["text"].dictionary_encode().indices
        _, group_ids = distinct_rows([text_codes.to_numpy(), batch["salt"].to_numpy()])
        sort_keys = pa.table({"variant": group_ids, "id": batch["id"]})
        order = pc.sort_indices(
            sort_keys, [("variant", "ascending"), ("id", "descending")]
        )
        offsets = lengths_to_offsets(np.bincount(group_ids))
        members = pa.ListArray.from_arrays(offsets, batch["id"].take(order))
        yield batch.take(order.take(offsets[:-1])).append_column("members", members)


def _find_cross_salt_digests(df: DataFrame) -> DataFrame:
    """Return the (digest, salt) pairs whose digest spans several salts, without shuffling text."""
    salt_count = count("*").over(Window.partitionBy("digest"))
    groups = df.select("digest", "salt").distinct()
    return groups.withColumn("contested", salt_count > 1).filter("contested")


def _merge_duplicate_groups(
    representatives: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Group the previous stage's representative rows by ``keys`` and text.

    Each row gets the group's max ``id`` and total ``size``, a ``wins`` flag marking the new
    representative, and a ``variant`` number that distinguishes texts sharing the same keys.
    """
    group_window = Window.partitionBy(*keys, "text")
    return representatives.withColumns(
        {
            "wins": F.row_number().over(group_window.orderBy(desc_nulls_last("id")))
            == 1,
            "id": F.max("id").over(group_window),
            "size": F.sum("size").over(group_window),
            "variant": dense_rank().over(Window.partitionBy(*keys).orderBy("text")),
        }
    )
