"""Test exact deduplication against SQL and Python reference implementations."""

import pytest
from pyspark.sql.functions import length

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS
from tidegauge.llm import queries
from tidegauge.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, sha256

ROWS = EDGE_CASE_ROWS + [
    (None, "One"),
    (None, "a row without an id"),
    (7, "one"),
    (8, "One "),
]
ROWS += [(n, "hot" if n % 3 else f"text {n % 50}") for n in range(100, 700)]


def reference_exact_duplicates(rows) -> list[tuple]:
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    ranked_groups = [
        sorted(ids, key=lambda i: (i is None, -(i or 0)))
        for ids in ids_by_text.values()
    ]
    return [
        (i, ids[0], len(ids), rank == 0)
        for ids in ranked_groups
        for rank, i in enumerate(ids)
    ]


def test_matches_sql_on_sample_documents(spark, sample):
    actual = queries.exact_duplicates(spark, sample(0.01))
    assert (
        assert_matches_sql(actual, sample(0.01), queries.EXACT_DUPLICATES_SQL) == 1000
    )


@pytest.mark.parametrize(
    ("salts", "digest"),
    [(64, sha256), (1, sha256), (4, lambda text: length(text) % 2)],
    ids=["usual", "one salt", "colliding digests"],
)
def test_handles_edge_cases_and_skewed_keys(corpus, salts, digest):
    actual = exact_duplicates(corpus(ROWS), salts=salts, digest=digest)
    assert_same_rows(actual.drop("digest"), reference_exact_duplicates(ROWS))


def test_deduplication_keeps_one_row_per_text_and_preserves_schema(corpus):
    docs = corpus(ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in reference_exact_duplicates(ROWS) if row[-1]],
    )


def test_handles_empty_input(corpus):
    assert exact_duplicates(corpus([])).collect() == []
