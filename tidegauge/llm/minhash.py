"""Compute MinHash signatures and find near-duplicate texts within a block of bounded size."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidegauge.llm.arrays import (
    lengths_to_offsets,
    distinct_rows,
    concat_ranges,
    split_words,
)

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Number of hash values computed per batch; small enough to fit in the CPU cache.
_HASHES_PER_STEP = 1 << 16

# After this many long posting lists, prune candidates that can no longer reach the match threshold.
_LISTS_PER_SKIP = 12


@dataclass(frozen=True)
class MinHash:
    """Detect texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    The false negative rate is at most ``miss_rate`` for pairs exactly at the threshold, and much
    lower for more similar pairs. Pairs below the threshold are never linked.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not self.least_matches
        ):
            raise ValueError(f"{self} cannot tell similar texts from others")

    @property
    def least_matches(self) -> int:
        """The number of signature values that must match, set as high as ``miss_rate`` allows."""
        n, p = self.coordinates, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's ``n_shingles`` and signature ``tokens``, empty if it has no words."""
        shingles = _build_shingles(texts, self.shingle_words)
        hashes, offsets = shingles.hashes, shingles.bounds
        for start, stop in zip(offsets, offsets[1:]):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        distinct_counts = np.diff(lengths_to_offsets(is_first)[offsets])
        tokens = pa.ListArray.from_arrays(
            lengths_to_offsets((distinct_counts > 0) * self.coordinates),
            self._tokens(shingles).ravel(),
        )
        return pa.StructArray.from_arrays(
            [pa.array(distinct_counts), tokens], ["n_shingles", "tokens"]
        )

    def link(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        probe_mask: np.ndarray,
        target_mask: np.ndarray,
    ) -> np.ndarray:
        """Compare probes with targets and merge similar texts' clusters under the smallest label.

        Texts that already share a label are skipped, so a block of duplicates needs only one probe.
        Every text must contain a word. ``probe_mask`` and ``target_mask`` are boolean arrays.
        """
        shingles = _build_shingles(texts, self.shingle_words)
        index = _InvertedIndex(self._tokens(shingles))
        shingle_sets = _ShingleSets(shingles)
        min_matches = self.least_matches
        min_similarity = Fraction(str(self.threshold))
        labels = labels.copy()
        target_mask = target_mask.copy()
        for probe in np.flatnonzero(probe_mask):
            target_mask[probe] = False
            eligible = target_mask & (labels != labels[probe])
            if eligible.any() and len(
                candidates := index.colliding(probe, eligible, min_matches)
            ):
                linked_labels = labels[
                    [probe, *shingle_sets.similar(probe, candidates, min_similarity)]
                ]
                labels[np.isin(labels, linked_labels)] = linked_labels.min()
        return labels

    def _tokens(self, shingles: _Shingles) -> np.ndarray:
        """Pack each MinHash value and its coordinate into one integer, for each text with words."""
        hashes = shingles.hashes
        num_permutations = self.coordinates
        starts = np.unique(shingles.bounds)[:-1]
        coordinates = np.arange(num_permutations, dtype=np.uint64)
        multipliers = (_mix_hashes(coordinates + 1) | 1)[:, None]
        batch_size = max(1, _HASHES_PER_STEP // max(1, len(hashes)))
        min_hashes = np.concatenate(
            [
                np.minimum.reduceat(
                    multipliers[i : i + batch_size] * hashes, starts, axis=1
                )
                for i in range(0, num_permutations, batch_size)
            ]
        ).T
        return (min_hashes - min_hashes % num_permutations + coordinates).view(np.int64)


class _Shingles(NamedTuple):
    """Shingles for a batch of texts, as ``words`` (one array per position) and as ``hashes``."""

    words: list[np.ndarray]
    hashes: np.ndarray
    bounds: np.ndarray


def _build_shingles(texts: pa.Array, width: int) -> _Shingles:
    """Build word shingles. A text with fewer than ``width`` words gives one zero-padded shingle."""
    codes, offsets, word_hashes = split_words(texts)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    padded = np.insert(codes + 1, np.repeat(offsets[1:], width - 1), 0)
    starts = concat_ranges(
        offsets[:-1] + (width - 1) * np.arange(len(word_counts)), shingle_counts
    )
    words = [padded[starts + position] for position in range(width)]
    word_hashes = np.insert(word_hashes, 0, 0)
    hashes = np.zeros(len(starts), np.uint64)
    for word in words:
        hashes = _mix_hashes(hashes + word_hashes[word])
    return _Shingles(words, hashes, lengths_to_offsets(shingle_counts))


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


class _InvertedIndex:
    """An index from each signature token to a sorted posting list of the block's texts."""

    def __init__(self, tokens: np.ndarray):
        self.texts = len(tokens)
        _, list_ids, self.lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self.lists_of = list_ids.reshape(tokens.shape)
        self.starts = lengths_to_offsets(self.lengths)
        self.postings = np.sort(
            self.lists_of * self.texts + np.arange(self.texts)[:, None], None
        )

    def colliding(
        self, probe: int, eligible: np.ndarray, min_matches: int
    ) -> np.ndarray:
        """Return the eligible texts found in at least ``min_matches`` of the probe's posting lists.

        Any such text must appear in a list other than the ``min_matches - 1`` longest. Only the
        short lists are merged; the long ones are binary searched (DivideSkip; Li, Lu and Lu, 2008).
        """
        list_ids = self.lists_of[probe]
        list_ids = list_ids[np.argsort(self.lengths[list_ids])]
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - min_matches + 1])
        doc_indices = (
            self.postings[
                concat_ranges(self.starts[short_lists], self.lengths[short_lists])
            ]
            % self.texts
        )
        candidates, match_counts = np.unique(
            doc_indices[eligible[doc_indices]], return_counts=True
        )
        while len(long_lists) and len(candidates):
            keys = long_lists[:_LISTS_PER_SKIP, None] * self.texts + candidates
            long_lists = long_lists[_LISTS_PER_SKIP:]
            found_keys = self.postings.take(
                np.searchsorted(self.postings, keys), mode="clip"
            )
            match_counts += (found_keys == keys).sum(axis=0)
            can_reach_threshold = match_counts + len(long_lists) >= min_matches
            candidates = candidates[can_reach_threshold]
            match_counts = match_counts[can_reach_threshold]
        return candidates


class _ShingleSets:
    """Exact shingle sets for a block's texts, compared by their words to avoid hash collisions."""

    def __init__(self, shingles: _Shingles):
        num_texts = len(shingles.bounds) - 1
        distinct_shingles, shingle_ids = distinct_rows(shingles.words)
        doc_indices = np.repeat(np.arange(num_texts), np.diff(shingles.bounds))
        unique_rows, _ = distinct_rows(
            [doc_indices * len(distinct_shingles) + shingle_ids]
        )
        self.members = shingle_ids[unique_rows]
        self.sizes = np.bincount(doc_indices[unique_rows], minlength=num_texts)
        self.starts = lengths_to_offsets(self.sizes)
        self.marked = np.zeros(len(distinct_shingles), bool)

    def similar(
        self, probe: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to the probe is at least ``threshold``."""
        probe_set = self.members[self.starts[probe] : self.starts[probe + 1]]
        sizes = self.sizes[candidates]
        self.marked[probe_set] = True
        is_shared = self.marked[
            self.members[concat_ranges(self.starts[candidates], sizes)]
        ]
        self.marked[probe_set] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        ).astype(object)
        return candidates[
            overlap * threshold.denominator
            >= (len(probe_set) + sizes - overlap) * threshold.numerator
        ]
