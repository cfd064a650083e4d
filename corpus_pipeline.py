"""Corpus preprocessing pipeline: language filtering, exact and near deduplication, and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last filters rows and preserves the input schema. Empty input produces empty
output at every stage, and extra columns are passed through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.llm.exact_dedup import drop_exact_duplicates
from tidegauge.llm.language_id import filter_by_language, train_identifier
from tidegauge.llm.near_dedup import drop_near_duplicates
from tidegauge.llm.queries import pack_documents, read_table
from tidegauge.llm.staging import ScratchSpace, stage_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on rows with a ``lang`` label and drop unidentified documents.

    This drops null texts, texts with no letters, and the few the identifier cannot classify.
    """
    return filter_by_language(docs, train_identifier(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest ``doc_id`` (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest ``doc_id`` in each cluster.

    Documents are matched on five-word shingles with a similarity threshold of 0.8. Rows with no
    words or a null ID never match and are always kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return one row per document segment."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for name, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir), name)
        return stage_table(final_stage(spark, docs, sf_dir), final_name)
