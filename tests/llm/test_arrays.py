"""Test sorting, counting and lookup of integer rows against pure Python equivalents."""

import random
from collections import Counter

import numpy as np
import pytest

from tidegauge.llm.arrays import (
    count_distinct_rows,
    find_rows,
    factorize_rows,
    argsort_rows,
)

pytestmark = [
    pytest.mark.parametrize("size", [0, 1, 400]),
    pytest.mark.parametrize(
        ("bits", "kind"), [(8, np.uint8), (32, np.uint32), (62, np.int64)]
    ),
]


def random_rows(size: int, bits: int) -> list[tuple]:
    rng = random.Random(bits)
    values = [0, 2**bits - 1, *(rng.getrandbits(bits) for _ in range(6))]
    return [tuple(rng.choices(values, k=3)) for _ in range(size)]


def to_columns(rows, dtype) -> list[np.ndarray]:
    return list(np.array(rows, dtype).reshape(-1, 3).T)


def test_argsort_rows_is_stable(size, bits, kind):
    rows = random_rows(size, bits)
    assert argsort_rows(to_columns(rows, kind)).tolist() == sorted(
        range(size), key=rows.__getitem__
    )


def test_count_distinct_rows_returns_sorted_rows_with_counts(size, bits, kind):
    rows = random_rows(size, bits)
    distinct, counts = count_distinct_rows(to_columns(rows, kind))
    assert list(zip(zip(*distinct), counts)) == sorted(Counter(rows).items())


@pytest.mark.parametrize("most_bits", [19, 21, 62])
def test_factorize_rows_returns_distinct_rows_and_inverse_indices(
    size, bits, kind, most_bits
):
    rows = random_rows(size, min(bits, most_bits))
    distinct, inverse = factorize_rows(to_columns(rows, kind))
    expected = sorted(set(rows))
    assert list(zip(*distinct)) == expected
    assert inverse.tolist() == [expected.index(row) for row in rows]


def test_find_rows_returns_index_or_missing_sentinel(size, bits, kind):
    rows = list(dict.fromkeys(random_rows(size, bits)))
    lookup_rows = random_rows(800, bits) + [(1, 2, 3)]
    expected = [rows.index(row) if row in rows else len(rows) for row in lookup_rows]
    assert (
        find_rows(to_columns(rows, kind), to_columns(lookup_rows, kind)).tolist()
        == expected
    )
