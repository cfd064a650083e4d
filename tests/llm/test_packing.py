"""Tests that packing produces complete, valid sequences and comes close to known optima."""

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_dataframe,
    id_bytes,
    reference_token_ids,
)
from tidegauge.llm import queries
from tidegauge.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tidegauge.llm.packing_plan import (
    best_fit_decreasing,
    find_max_value_configurations,
    plan_sequences,
)
from tidegauge.llm.tokenizing import get_vocabulary_path


def reference_chunks(rows, capacity: int):
    doc_ids, texts = zip(*rows)
    for doc_id, ids in zip(doc_ids, reference_token_ids(texts)):
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, id_bytes(ids[start:end])


def validate_and_group_sequences(chunks, capacity: int) -> list[list]:
    """Group chunks by sequence, asserting that each sequence is contiguous and within capacity."""
    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    sequences = [
        list(group)
        for _, group in groupby(sorted_chunks, lambda chunk: chunk.sequence_id)
    ]
    for sequence in sequences:
        *offsets, total = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets and total <= capacity
    return sequences


def count_planned_lengths(plan) -> Counter:
    lengths = Counter()
    for configuration, count in plan.items():
        for length, copies in configuration:
            lengths[length] += copies * count
    return lengths


def test_sample_documents_are_packed_near_optimally(spark, sample, sample_texts):
    actual = queries.packed_documents(spark, sample(0.01)).collect()
    chunks = reference_chunks(sample_texts(0.01).items(), 1024)
    assert_same_rows(
        [row[:5] for row in actual], [(*c[:4], zlib.crc32(c[4])) for c in chunks]
    )
    assert (
        len(validate_and_group_sequences(actual, 1024))
        <= 1.005 * sum(row.length for row in actual) / 1024
    )


def test_assembled_sequences_preserve_all_tokens_of_edge_case_rows(corpus):
    chunks_df = chunk_documents(
        corpus(EDGE_CASE_ROWS),
        get_vocabulary_path(queries.TOKENIZER),
        queries.END_ID,
        32,
    )
    packed_df = pack_chunks(chunks_df, 32)
    actual = packed_df.collect()
    assert_same_rows([row[:5] for row in actual], reference_chunks(EDGE_CASE_ROWS, 32))
    expected = enumerate(
        b"".join(chunk.ids for chunk in sequence)
        for sequence in validate_and_group_sequences(actual, 32)
    )
    assert_same_rows(
        assemble_sequences(packed_df).select("sequence_id", "ids"), expected
    )


def test_packs_any_dataframe_with_length_column(spark):
    df = make_dataframe(spark, enumerate([6, 4] * 20), "item long, length int")
    df = df.withColumns(
        dict.fromkeys(["offset", "number", "first", "place"], lit("other"))
    )
    assert (
        len(validate_and_group_sequences(pack_chunks(df, 10, ["item"]).collect(), 10))
        == 20
    )
    with pytest.raises(ValueError, match="20 pieces"):
        pack_chunks(df, 5, ["item"])


def test_empty_input(corpus):
    assert queries.pack_documents(corpus([])).collect() == []


def test_plan_is_near_optimal_on_best_fit_decreasing_worst_case():
    histogram = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    plan = plan_sequences(histogram, 100)
    assert count_planned_lengths(plan) == histogram
    assert (
        plan.total() <= 9 * 10**9 + 2
        and best_fit_decreasing({}, histogram, 100).total() == 11 * 10**9
    )


@pytest.mark.parametrize("seed", range(4))
def test_plan_is_near_optimal_on_triplet_instances(seed):
    rng, histogram = random.Random(seed), Counter()
    for _ in range(50_000):
        first = rng.randint(76, 98)
        second = rng.randint(51, (200 - first) // 2)
        histogram.update([first, second, 200 - first - second])
    plan = plan_sequences(histogram, 200)
    assert count_planned_lengths(plan) == histogram
    assert all(
        sum(length * copies for length, copies in configuration) <= 200
        for configuration in plan
    )
    assert (
        plan.total() <= 50_100
        and best_fit_decreasing({}, histogram, 200).total() > 55_000
    )


@pytest.mark.parametrize("seed", range(5))
def test_pricing_solves_knapsack_problem(seed):
    rng = np.random.default_rng(seed)
    prices = np.arange(41) * rng.uniform(0.7, 1.3, 41) * (rng.random(41) < 0.4)
    max_values = [0.0]
    for capacity in range(1, 41):
        max_values.append(
            max(
                max_values[capacity - length] + prices[length]
                for length in range(1, capacity + 1)
            )
        )
    for length, (value, configuration) in find_max_value_configurations(prices).items():
        lengths, copies = np.array(configuration).T
        assert length in lengths and lengths @ copies <= 40
        assert value == pytest.approx(prices[lengths] @ copies)
        assert value == pytest.approx(prices[length] + max_values[40 - length])
