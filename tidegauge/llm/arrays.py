"""Arrow and NumPy steps that several operators use inside their tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Tasks work through their texts in slices of this size, which bounds their memory.
SLICE_BYTES = 4 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions that several runs cover, one run after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and their bounds. Null is empty."""
    if not len(values):
        return np.zeros(0, np.uint8), lengths_to_offsets([])
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``items``, cut into one binary value between each two bounds."""
    offsets = pa.py_buffer((bounds * items.itemsize).astype(np.int32))
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole values with at most ``size`` bytes. A larger value is a run of its own."""
    bounds = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def map_slices(
    values: Column,
    prepare: Callable[[], ArrayFunction],
    returns: str,
    size: int = SLICE_BYTES,
) -> Column:
    """A column computed from slices of texts or binaries, by a function prepared once per task."""

    def sliced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for batch in batches:
            for part in iter_slices(batch, size):
                yield function(batch[part])

    return arrow_udf(sliced, returns)(values)


def stable_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers in order, and where each came from. Equal ones keep their order."""
    shift = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + shift > 64:
        order = np.argsort(values, kind="stable")
        return values[order], order
    # Sorting values that carry their place is several times faster than an argsort.
    placed = values.astype(np.uint64)
    placed <<= shift
    placed |= np.arange(len(values), dtype=np.uint64)
    placed.sort()
    return (placed >> shift).view(np.int64), (placed & ((1 << shift) - 1)).view(
        np.int64
    )


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of non-negative integers first occurs, in sorted order.

    Also returns each row's index among those.
    """
    *leading, last = _compact_key_columns(columns)
    values, order = stable_sort(last)
    in_order = [values]
    for column in reversed(leading):
        values, moved = stable_sort(column[order])
        order, in_order = order[moved], [values, *(other[moved] for other in in_order)]
    is_new = np.zeros(len(order), bool)
    is_new[:1] = True
    for values in in_order:
        is_new[1:] |= values[1:] != values[:-1]
    index = np.empty_like(order)
    index[order] = np.cumsum(is_new) - 1
    return order[is_new], index


def argsort_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """The places of rows of non-negative integers in sorted order. Equal ones keep their order."""
    lowered = [column - column.min() if len(column) else column for column in columns]
    *leading, last = _compact_key_columns(lowered)
    _, order = stable_sort(last)
    for column in reversed(leading):
        order = order[stable_sort(column[order])[1]]
    return order


def run_starts(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Where each run of equal rows starts."""
    is_new = np.zeros(len(columns[0]), bool)
    is_new[:1] = True
    for column in columns:
        is_new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_new)


def count_distinct_rows(
    columns: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of non-negative integers in sorted order, and how often each occurs."""
    size = len(columns[0])
    widths = [int(own.max(initial=0)).bit_length() for own in columns]
    if sum(widths) > 63:
        first, index = distinct_rows(columns)
        return [column[first] for column in columns], np.bincount(index)
    # Rows that need not carry their place fit in one number, so one sort is enough.
    packed = _pack_columns(columns, widths)
    packed.sort()
    starts = run_starts([packed])
    return _unpack_columns(packed[starts], widths), np.diff(starts, append=size)


def factorize_rows(
    columns: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of non-negative integers in sorted order, and each row's index in those."""
    size = len(columns[0])
    widths = [int(own.max(initial=0)).bit_length() for own in columns]
    room = 63 - size.bit_length()
    if sum(widths) > min(63, room + 16):
        first, index = distinct_rows(columns)
        return [column[first] for column in columns], index
    # Rows are first dealt out by their leading bits. The rest can carry its place through a sort.
    packed = _pack_columns(columns, widths)
    leading = (packed >> room).astype(np.uint16)
    order = np.argsort(leading, kind="stable")
    leading = leading.take(order)
    placed = packed.take(order)
    placed &= (1 << room) - 1
    placed <<= 63 - room
    placed |= order
    for part in np.split(placed, run_starts([leading])[1:]):
        part.sort()
    rest = placed >> (63 - room)
    is_new = np.ones(size, bool)
    is_new[1:] = (rest[1:] != rest[:-1]) | (leading[1:] != leading[:-1])
    placed &= (1 << (63 - room)) - 1
    index = np.empty(size, np.min_scalar_type(size))
    index[placed] = np.cumsum(is_new, dtype=index.dtype) - 1
    rest |= leading.astype(np.int64) << room
    return _unpack_columns(rest.compress(is_new), widths), index


def _pack_columns(columns: Sequence[np.ndarray], widths: Sequence[int]) -> np.ndarray:
    packed = np.zeros(len(columns[0]), np.int64)
    for column, width in zip(columns, widths):
        packed <<= width
        packed |= column
    return packed


def _unpack_columns(packed: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    columns = []
    for width in reversed(widths[1:]):
        columns.insert(0, packed & ((1 << width) - 1))
        packed = packed >> width
    return [packed, *columns]


def find_rows(rows: Sequence[np.ndarray], wanted: Sequence[np.ndarray]) -> np.ndarray:
    """The place of each wanted row of integers among distinct ``rows``, or else their number.

    It is fastest where both are nearly sorted.
    """
    size = len(rows[0])
    if not size or not len(wanted[0]):
        return np.full(len(wanted[0]), size)
    keys = np.append(rows[0], wanted[0]).astype(np.int64, copy=False)
    for column in map(np.append, rows[1:], wanted[1:]):
        keys -= keys.min()
        base = int(column.max()) + 1
        if (int(keys.max()) + 1) * base >= 2**63:
            keys = _search_sorted(np.sort(keys[:size]), keys)
        if (int(keys.max()) + 1) * base >= 2**63:
            column, base = distinct_rows([column])[1], len(column)
        keys *= base
        keys += column
    order = np.argsort(keys[:size], kind="stable")
    return np.append(order, size)[_search_sorted(keys[order], keys[size:])]


def _search_sorted(in_order: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value first stands in a sorted array, or else the length of that array."""
    places = np.searchsorted(in_order, values)
    places[in_order.take(places, mode="clip") != values] = len(in_order)
    return places


def _compact_key_columns(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Neighbouring columns as digits of one number, as far as that can still carry its place."""
    merged = []
    span = 0
    most = 1 << (64 - len(columns[0]).bit_length())
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if merged and span * base < most:
            merged[-1], span = merged[-1] * np.int64(base) + column, span * base
        else:
            merged, span = [*merged, column], base
    return merged


class EncodedWords(NamedTuple):
    """The words of several texts: text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``.

    Equal words have equal codes within these texts; ``hashes[code]`` is the same everywhere.
    """

    codes: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Lower-case A to Z and split at ASCII white space. No text may be null."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    parts = lists.flatten().cast(pa.large_binary())
    filled = pc.binary_length(parts).to_numpy() > 0
    words = parts.filter(filled).dictionary_encode()
    spellings = words.dictionary.to_numpy(zero_copy_only=False)
    return EncodedWords(
        codes=words.indices.to_numpy(),
        bounds=lengths_to_offsets(filled)[
            lengths_to_offsets(lists.value_lengths().to_numpy())
        ],
        hashes=np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        ),
    )
