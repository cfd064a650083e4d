"""Shared fixtures providing small corpora for the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.texts import CONFLICTING_COLUMN_NAMES, make_dataframe


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a ``(doc_id, text)`` DataFrame factory. Extra null columns expose name collisions."""

    def build(rows, partitions: int = 3) -> DataFrame:
        docs = make_dataframe(spark, rows, "doc_id long, text string", partitions)
        return docs.withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit(None).cast("string"))
        )

    return build


@pytest.fixture(scope="session")
def sample_texts(sample):
    """Return a function that reads the sample texts for a scale factor, keyed by ``doc_id``."""

    def read(scale: float) -> dict[int, str]:
        table = pq.read_table(f"{sample(scale)}/documents.parquet").to_pydict()
        return dict(zip(table["doc_id"], table["text"]))

    return read
