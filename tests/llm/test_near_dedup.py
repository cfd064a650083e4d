"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, random_words, split_words
from tidegauge.llm import queries
from tidegauge.llm.minhash import MinHash
from tidegauge.llm.near_dedup import drop_near_duplicates, near_duplicates


def brute_force_near_duplicates(rows, shingle_size: int) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (split_words(text) for _, text in rows)
    ]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    valid_docs = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
        if shingles and doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(valid_docs, 2):
        if roots[left_id] != roots[right_id] and 100 * len(left & right) >= 80 * len(
            left | right
        ):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (i, len(shingles), roots[i], roots[i] == i)
        for (i, _), shingles in zip(rows, shingle_sets)
    ]


def replace_random_words(words: list[str], num_edits: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"x{seed}" if i in positions else word for i, word in enumerate(words)
    )


def test_sample_documents_match_brute_force(spark, sample, sample_texts):
    expected = brute_force_near_duplicates(list(sample_texts(0.001).items()), 4)
    assert_same_rows(queries.near_duplicates(spark, sample(0.001)), expected)
    assert not all(kept for *_, kept in expected)


def test_components_spanning_many_blocks_stay_connected(corpus):
    popular, star, chain, passage = (random_words(seed, 400) for seed in range(4))
    texts = [" ".join(popular[:150])] * 60
    texts += [replace_random_words(popular[:150], 1 + n % 6, n) for n in range(120)]
    texts += [" ".join(star[:100])] + [
        replace_random_words(star[:100], 2, n) for n in range(40)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(passage[:60] + random_words(n, 2 + n % 14)) for n in range(10, 70)
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_near_duplicates(rows, 5)
    assert_same_rows(near_duplicates(corpus(rows), block_bytes=8000), expected)
    component_sizes = Counter(component for _, _, component, _ in expected).values()
    assert {1, 30, 41} <= set(component_sizes) and max(component_sizes) > 100


def test_edge_case_rows_and_similarity_threshold_boundary(corpus):
    words_a = random_words(1, 104)
    words_b = random_words(2, 104)
    boundary_docs = [words_a, words_a[:84], words_b, words_b[:83]]
    rows = EDGE_CASE_ROWS + [
        (20 + n, " ".join(words)) for n, words in enumerate(boundary_docs)
    ]
    rows += [(30, "a row without an id"), (31, "ÄB"), (32, "äb"), (33, " one\n")]
    result_df = near_duplicates(corpus(rows))
    assert_same_rows(result_df, brute_force_near_duplicates(rows, 5))
    assert {row.doc_id for row in result_df.collect() if not row.kept} == {6, 21, 33}


def test_deduplication_keeps_one_document_per_component_and_preserves_schema(corpus):
    words = random_words(3, 200)
    docs = corpus(
        [
            (7, " ".join(words)),
            (3, replace_random_words(words, 1, 0)),
            (5, None),
            (None, "alone"),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert {row.doc_id for row in deduplicated_df.collect()} == {3, 5, None}


def test_empty_input(corpus):
    assert near_duplicates(corpus([])).collect() == []


def test_minhash_match_counts_have_binomial_mean_and_variance():
    texts = []
    for seed in range(400):
        words = random_words(seed, 104)
        texts += [" ".join(words), " ".join(words[:84])]
    minhash = MinHash()
    signatures = np.array(minhash.sign(pa.array(texts)).field("tokens").to_pylist())
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(64 * 0.8, abs=0.5)
    assert matches.var() == pytest.approx(64 * 0.8 * 0.2, rel=0.25)
    assert 32 < minhash.least_matches < matches.min()


@pytest.mark.parametrize(
    "settings", [{"shingle_words": 0}, {"threshold": 0.1}, {"threshold": 2}]
)
def test_rejects_invalid_minhash_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
